"""Rules that reject junk documents, with cutoffs that provably spare good ones. Built-in functions only.

``measure_quality`` counts, ``fit_quality_rules`` sets each stratum's cutoffs on labelled documents as ``risk_control``
describes, and ``judge_quality`` applies them. Only the first reads text, and it shuffles nothing.
``audit_quality_rules`` tests on later labels whether the guarantee still holds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from quayside.functions.names import column_named
from quayside.llm.documents import (
    WORD,
    unused_column_name,
    let,
    valid_utf8_text,
    with_struct_fields,
)
from quayside.llm.risk_control import level_of, select_cutoffs, with_risk_verdicts
from quayside.operators.joins import dimension_join
from quayside.session import checkpoint_rows

# Each rule's score as SQL over the measures; higher is worse. Strata with few labels get only the first rules.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """What ``fit_quality_rules`` has chosen. ``cutoffs`` is the table that ``select_cutoffs`` describes."""

    scores: Mapping[str, str]
    strata: Sequence[str]
    cutoffs: DataFrame


def _sorted_windows(words: Column) -> Column:
    """Every window as its ``phrase`` and ``place``. Sorting brings equal ones together in n log n comparisons."""
    count = greatest(size(words) - _WINDOW_WORDS + 1, lit(0))

    def window(first: Column, place: Column) -> Column:
        phrase = concat_ws(
            " ", first, *[words[place + step] for step in range(1, _WINDOW_WORDS)]
        )
        return struct(phrase.alias("phrase"), place.alias("place"))

    return sort_array(transform(F.slice(words, 1, count), window))


def _count_words_in_repeats(windows: Column) -> Column:
    def recurs(window: Column, rank: Column) -> Column:
        before, after = (get(windows, rank + step)["phrase"] for step in (-1, 1))
        return (window["phrase"] == before) | (window["phrase"] == after)

    def places(window: Column) -> Column:
        return array(*[window["place"] + step for step in range(_WINDOW_WORDS)])

    return size(array_distinct(flatten(transform(F.filter(windows, recurs), places))))


def _quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_sorted_windows(words), _count_words_in_repeats),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def measure_quality(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add the counts that the rules go by, and ``base_failed`` for a text with too few or too repetitive words.

    Words lie between ASCII white space. The counts are ``n_words``, ``word_chars`` (their code points), ``n_symbols``
    (of ``#*$%&|<>``), ``n_capitals``, ``n_lines`` (with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (in a window of three words that the text has twice or more, the first time included).

    A null or empty text counts 0 throughout, and so fails. Null ids, repeated rows, other columns and empty tables are
    treated as ``documents`` describes.
    """

    def of_text(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD), 0)
        lines = split(text, "\n")
        filled = F.filter(lines, lambda line: line.rlike(WORD))
        return let(
            words,
            lambda found: let(filled, lambda kept: _quality_metrics(text, found, kept)),
        )

    # As the output of a generator, the counts are not computed again for each later use.
    name = unused_column_name(docs, "measures")
    holding = docs.withColumn(
        name, explode(transform(array(valid_utf8_text()), of_text))
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return (
        with_struct_fields(holding, col(name))
        .drop(name)
        .withColumn("base_failed", failed)
    )


def _stratum_key(strata: Sequence[str]) -> Column:
    """The values as one text, so that null is a stratum like any other."""
    return to_json(
        array(*[column_named(name).cast("string") for name in strata]).cast(
            "array<string>"
        )
    )


def _is_good() -> Column:
    label = col("quality").try_cast("double")
    return when(label.isin(0, 1), label == 1)


def fit_quality_rules(
    labelled: DataFrame,
    strata: Sequence[str] = (),
    risk: float = 0.05,
    confidence: float = 0.95,
    scores: Mapping[str, str] = RULES,
) -> QualityRules:
    """Choose cutoffs from measured documents with a ``quality`` of 1 (good) or 0; any other label is ignored.

    If the labelled documents are a random sample, then with the given confidence there is no stratum in which the rules
    reject more than a share ``risk`` of the good documents that pass the base rules. A stratum is a combination of
    values of the ``strata`` columns, null included. All rows are used, and repeated rows count each time. A stratum
    with too few good examples for the guarantee gets no cutoffs, and neither does one without bad examples.
    """
    is_good = _is_good()
    columns = {name: expr(score) for name, score in scores.items()}
    cutoffs = select_cutoffs(
        labelled.where("NOT base_failed"),
        _stratum_key(strata),
        is_good,
        columns,
        risk,
        confidence,
    )
    return QualityRules(dict(scores), tuple(strata), checkpoint_rows(cutoffs))


def apply_quality_rules(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``failed_rules``, those whose score is above the stratum's cutoff, and ``kept`` if no rule at all failed.

    A score at the cutoff passes. A stratum without cutoffs is judged by the base rules alone. Null ids, repeated rows,
    other columns and empty tables are treated as ``documents`` describes. Cutoffs are broadcast if their measured size
    allows, and large strata are salted otherwise.
    """
    row, stratum, levels = (
        unused_column_name(measured, name) for name in ("row", "stratum", "levels")
    )
    by_rule = map_from_entries(collect_list(struct("rule", "level"))).alias("cutoffs")
    cutoffs = rules.cutoffs.groupBy(col("stratum").alias(stratum)).agg(by_rule)
    scored = measured.select(
        struct("*").alias(row),
        _stratum_key(rules.strata).alias(stratum),
        array(*[level_of(expr(score)) for score in rules.scores.values()]).alias(
            levels
        ),
    )
    above = [
        when(col(levels)[place] > col("cutoffs")[name], name)
        for place, name in enumerate(rules.scores)
    ]
    judged = dimension_join(scored, cutoffs, [stratum]).select(
        f"{row}.*", array_compact(array(*above)).alias(row)
    )
    kept = ~col("base_failed") & (size(row) == 0)
    return judged.withColumns({"failed_rules": col(row), "kept": kept}).drop(row)


def audit_quality_rules(
    labelled: DataFrame,
    rules: QualityRules,
    strata: Sequence[str] | None = None,
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Test the rules on measured and labelled documents that they were not fitted on, such as those of a later crawl.

    Gives one row per ``stratum``, by default of the rules' own strata, with ``n_good``, ``good_rejected``, ``n_bad``,
    ``bad_rejected`` and the ``verdict`` of ``with_verdicts``. Fit the rules anew if any is 'exceeded'. As in fitting,
    documents that fail the base rules or have no label of 0 or 1 take no part, null is a stratum, and repeated rows
    count each time. An empty table gives no rows.
    """
    judged = apply_quality_rules(
        labelled.where(_is_good().isNotNull() & ~col("base_failed")), rules
    )
    counts = [
        count
        for kind, is_kind in {"good": _is_good(), "bad": ~_is_good()}.items()
        for count in (
            count_if(is_kind).alias(f"n_{kind}"),
            count_if(is_kind & ~col("kept")).alias(f"{kind}_rejected"),
        )
    ]
    stratum = _stratum_key(rules.strata if strata is None else strata).alias("stratum")
    return with_risk_verdicts(judged.groupBy(stratum).agg(*counts), risk, confidence)
