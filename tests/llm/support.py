"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """doc version _doc _version _found _record original row place places line line_hash keeper spans start end
    bytes pieces hashes root first match pre_token tokens rows salt rank count col pos label word
    a.b odd`name""".split()


def doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sha",
        "to",
        "vü",
        "el",
        "an",
        "or",
        "ix",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build a corpus of edge cases.

    Covers exact duplicates, near duplicates and shared lines; null, empty and very long texts; and null, negative and
    duplicate IDs.
    """
    rng = random.Random(seed)
    shared_lines = [generate_text(rng, rng.randint(3, 30)) for _ in range(5)]

    def generate_document() -> str:
        return "\n".join(
            rng.choice([generate_text(rng, 25), rng.choice(shared_lines)])
            for _ in range(rng.randint(1, 8))
        )

    texts = [generate_document() for _ in range(40)]
    long_text = "\n".join(generate_text(rng, 40) for _ in range(700))
    texts += [
        texts[0],
        texts[0],
        texts[1].upper(),
        texts[2].replace("ka", "ko", 1),
        f" {shared_lines[0]}\t\r\n\n",
    ]
    texts += [
        long_text,
        long_text[50_000:130_000] + " end",
        "a" * 300,
        "a " * 300,
        "ab" * 90,
        "日本語のテキスト 😀 " * 12,
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one",
        "two words",
        f"{shared_lines[1]}\n{shared_lines[1]}",
    ]
    rng.shuffle(texts)
    rows = list(zip(range(-5, len(texts)), texts))
    medium_rows = [row for row in rows if row[1] and 200 < len(row[1]) < 2000]
    return [
        *rows,
        medium_rows[0],
        medium_rows[9],
        (medium_rows[3][0], medium_rows[4][1]),
        (None, medium_rows[5][1]),
        (None, generate_document()),
        (None, None),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*",
        *[lit(name).alias(name) for name in CONFLICTING_COLUMNS],
        create_map().alias("no_order"),
    )


def assert_preserves_other_columns(
    result_df: DataFrame, replaced_columns: tuple[str, ...] = ()
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        tuple(row[name] for name in preserved_columns)
        for row in result_df.drop("text").collect()
    } == {tuple(preserved_columns)}
