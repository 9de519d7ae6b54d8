"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents, labels and benchmark> <new output folder>

Each stage consumes the previous stage's output. Results are written to the shared checkpoint directory and read back,
so losing an executor only recomputes part of one stage. All stages accept null and empty text, null ids, duplicate
rows, arbitrarily named extra columns and empty tables; see each operator for how these are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from quayside.functions.names import column_named
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.documents import passing
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.packing import assemble_sequences, pack_pieces
from quayside.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    fit_corpus_toxicity_model,
    read_table,
    training_pieces,
)
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.toxicity import score_toxicity
from quayside.session import build_session, new_scratch_dir, spread


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the corpus labels. Documents with no words are kept."""
    model = fit_corpus_toxicity_model(spark, sf_dir)
    return passing(
        spread(docs),
        lambda df: score_toxicity(df, model).where(
            col("toxicity") < TOXICITY_THRESHOLD
        ),
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document. Keeps every document and updates ``n_chars`` if the text changes."""
    other_columns = struct(*map(column_named, docs.drop("text").columns))
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", other_columns.alias("others"))
    )
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    for name, new_value in (
        ("text", col("kept_text")),
        ("n_chars", length("kept_text")),
    ):
        if name in columns:
            columns[name] = when(size("dropped_lines") > 0, new_value).otherwise(
                columns[name]
            )
    return deduped_df.select(*[column.alias(name) for name, column in columns.items()])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and assign each chunk a position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("best_fit_packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Use ``assemble_sequences`` to get one row per sequence."""
    df = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    arguments = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), arguments.data_dir)
    ).write.parquet(arguments.output)
