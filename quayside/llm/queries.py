"""Corpus reports that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as ``{name}.parquet``. Texts and ids
are reported as checksums, so two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from quayside.llm.decontamination import find_benchmark_passages
from quayside.llm.documents import repartition_to_cores, text_or_empty
from quayside.llm.language_id import fit_language_model, identify_languages
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.packing import pack_pieces, tokenize_into_pieces
from quayside.llm.quality import fit_quality_rules, apply_quality_rules, measure_quality
from quayside.llm.simhash import group_near_duplicates
from quayside.llm.substring_dedup import remove_duplicate_substrings
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer import get_tokenizer_path
from quayside.llm.top_k import quantise_vector, top_k_search
from quayside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from quayside.operators.joins import dimension_join
from quayside.session import checkpoint_rows, spread

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _size(values: Column | str) -> Column:
    return size(values).cast("bigint")


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("bigint").alias("n_bytes")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector(col("embedding")).alias("vector")
    )
    return top_k_search(vectors.where("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 20"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: the number of words covered by benchmark 10-grams and the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    search_results, group_members = find_benchmark_passages(
        _read_documents(spark, data_dir), benchmark, window=10
    )
    overlap = checkpoint_rows(
        search_results.select("doc_id", "n_words", "n_hit", "item_groups")
    )
    # Documents with the same groups match the same items, so collect the items once per distinct set of groups.
    groups = (
        overlap.select("item_groups")
        .distinct()
        .withColumn("item_group", explode("item_groups"))
    )
    items = sort_array(collect_set(struct(col("item_id").cast("string").alias("id"))))[
        "id"
    ]
    grouped = dimension_join(groups, group_members, ["item_group"], "inner").groupBy(
        "item_groups"
    )
    checksums = grouped.agg(
        _size(items).alias("n_items"),
        sha2(array_join(items, ","), 256).alias("checksum"),
    )
    return dimension_join(overlap, checkpoint_rows(checksums), ["item_groups"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        zeroifnull("n_items").alias("n_items"),
        coalesce("checksum", sha2(lit(""), 256)).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_ASCII_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_CASES}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark WHERE len(words) > 0),
    item_windows AS (
        SELECT item_id, size,
            unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
        FROM items
    ), doc_windows AS (
        SELECT doc_id, unnest(range(len(words) - size + 1)) AS first,
            unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
        FROM docs, (SELECT DISTINCT size FROM items)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
        FROM doc_windows JOIN item_windows USING (passage)
    ), totals AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS found FROM hits GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
        sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN totals USING (doc_id)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return grouped.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document deduplication stats, keeping each 50-byte substring only in the first document with it."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte size and byte-level BPE token count, flagging those over ``TOKEN_LIMIT``."""
    # Compute the byte size first so the text column can be pruned before token counts are joined to the documents.
    docs = _read_documents(spark, data_dir).withColumn("n_bytes", _n_bytes())
    token_counts = count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json"))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are marked ``held_out`` and not used in training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        _size("language_spans").alias("n_spans"),
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the third that ``document_toxicity`` holds out."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(1, 3))
        .select("doc_id", "toxic")
    )
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    return fit_toxicity(dimension_join(texts, labels, ["doc_id"], "inner"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` documents."""
    return score_toxicity(
        _read_documents(spark, data_dir), fit_corpus_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document deduplication stats, keeping each shared line only in the first document with it."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, data_dir), min_documents=2, min_chars=10
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _size("dropped_lines").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_ASCII_CASES}) AS key
        FROM lines
    ), judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of word-level token ids that fit a training sequence, and add ``ids_crc32``."""
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    return pack_pieces(
        training_pieces(_read_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, bounding false rejections at 5% per language."""
    docs = repartition_to_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    )
    metrics_df = checkpoint_rows(measure_quality(docs).drop("text"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = fit_quality_rules(
        metrics_df.join(labels, "doc_id"), strata=["lang"], risk=0.05, confidence=0.95
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(metrics_df, rules).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_COUNTS_SQL = r"""
    WITH docs AS (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^ \x09-\x0D]+') AS words,
            list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^ \x09-\x0D]')) AS lines
        FROM documents
    ), windows AS (
        SELECT row_no, unnest(range(len(words) - 2)) AS place,
            unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1:i + 3])) AS phrase
        FROM docs
    ), repeats AS (
        SELECT row_no, count(DISTINCT place + step) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(3) steps(step)
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[ \x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM docs LEFT JOIN repeats USING (row_no)"""
