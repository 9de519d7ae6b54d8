"""Test quality counts against a Python reference, and cutoffs against exact binomial sums and a known distribution."""

import random
import unicodedata
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, product, rand, spark_partition_id, when

from quayside.llm import queries
from quayside.llm.documents import repartition_to_cores
from quayside.llm.quality import (
    audit_quality_rules,
    fit_quality_rules,
    apply_quality_rules,
    measure_quality,
)
from quayside.llm.risk_control import (
    binomial_budgets,
    select_cutoffs,
    with_risk_verdicts,
)
from quayside.session import checkpoint_rows
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_folder,
    executed_plans,
    get_query_plan,
    collect_rows,
)

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string, quality int"
COUNT_COLUMNS = "n_words word_chars n_symbols n_capitals n_lines n_dup_lines n_repeat_words base_failed".split()


def reference_counts(text):
    words = support.split_words(text)
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, n_capitals = sum(c in "#*$%&|<>" for c in chars), sum(
        unicodedata.category(c) == "Lu" for c in chars
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len(chars),
        n_symbols,
        n_capitals,
        len(lines),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_budget(n, risk, alpha):
    budget, tail = 0, (term := (1 - risk) ** n)
    while tail <= alpha:
        term *= Fraction(n - budget, budget + 1) * risk / (1 - risk)
        budget, tail = budget + 1, tail + term
    return budget


def test_counts_match_reference(frame):
    words = [f"w{i}" for i in range(50)]
    texts = [
        "a b",
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx\r",
        "<É># $ %|&*😀",
        " ".join(words),
        " ".join(words[1:]),
    ]
    texts += [" ".join(words[:45] + words[:size]) for size in (15, 16)]
    rows = support.make_edge_case_corpus() + list(enumerate(texts, 100))
    metrics_df = measure_quality(
        support.with_conflicting_columns(frame(DOCS_SCHEMA, rows)).withColumn(
            "n_words", lit("old")
        )
    )
    assert_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    support.assert_preserves_other_columns(metrics_df)
    assert "Exchange" not in get_query_plan(metrics_df)


@pytest.mark.parametrize("risk", [Fraction(1, 100), Fraction(1, 20), Fraction(9, 10)])
def test_budgets_match_exact_binomial_sums(frame, risk):
    sizes = [1, 2, 85, 86, 125, 400, 3000]
    strata_df = frame("stratum bigint, n_good bigint", list(zip(sizes, sizes)))
    budgets_df = binomial_budgets(strata_df, float(risk), 0.0125).select(
        "n_good", "budget"
    )
    assert_rows(
        budgets_df, [(n, reference_budget(n, risk, Fraction(1, 80))) for n in sizes]
    )


def test_billion_row_budget_matches_normal_approximation(frame):
    (row,) = binomial_budgets(
        frame("stratum int, n_good bigint", [(1, 10**9)]), 0.05, 0.025
    ).collect()
    assert (
        row.budget == pytest.approx(5e7 - 1.959964 * (5e7 * 0.95) ** 0.5, abs=3)
        and row.tail <= 0.025
    )


def test_false_rejection_rate_is_within_risk_for_every_stratum(spark):
    """Good scores are uniform, so the true false rejection rate is known. High-scoring bad rows lower every cutoff."""
    is_good = col("id") % 80_000 < 40_000
    scores = {
        name: when(is_good, rand(seed)).otherwise(1 - rand(seed) / 2)
        for seed, name in enumerate("ab", 50)
    }
    holdout_df = spark.range(0, 240_000, 1, 1).withColumns(scores)
    cutoffs_df = select_cutoffs(
        holdout_df,
        col("id") % 200,
        is_good,
        {name: col(name) for name in scores},
        0.3,
        0.95,
    )
    stratum_stats = collect_rows(
        cutoffs_df.groupBy("stratum").agg(
            product("cutoff"), F.sum("good_rejected"), F.max("budget")
        )
    )
    _, retention_rate, rejected, budget = np.array(stratum_stats).T
    assert (
        len(stratum_stats) == 200
        and (
            budget == reference_budget(600, Fraction(3, 10), Fraction(1, 20 * 200))
        ).all()
    )
    assert (
        (rejected + 2 <= budget).all()
        and retention_rate.min() >= 0.7
        and retention_rate.mean() < 0.83
    )


def test_cutoffs_are_fitted_per_stratum(frame, either_join):
    rng = random.Random(0)

    def make_text(suffix="", transform=str):
        return transform(
            " ".join(support.generate_text(rng, 1) + suffix for _ in range(60))
        )

    # Synthetic texts: symbols indicate low quality in two strata but are normal in 'code'; 'rare' has too few labels.
    rows = [(make_text(), lang, 1) for lang in ("en", None) for _ in range(140)] + [
        (make_text("<>"), "code", 1)
    ] * 140
    rows += [(make_text(), "rare", 1)] * 20 + [
        (make_text("<>"), lang, 0) for lang in ("en", None, "rare")
    ] * 5
    rows += [
        (make_text("", str.upper), "code", 0),
        (make_text("<>"), "en", None),
        (make_text("<>"), "en", 7),
        (None, "en", 1),
    ]
    rules = fit_quality_rules(
        measure_quality(frame(LABELLED_SCHEMA, [(0, *row) for row in rows])), ["lang"]
    )

    cases = [(make_text("<>"), lang, ["symbols"]) for lang in ("en", None)] * 2
    cases += [(make_text("<>"), lang, []) for lang in ("code", "rare", "new")] + [
        ("too short", "en", []),
        (None, None, []),
    ]
    cases += [(make_text(), "en", []), (make_text("", str.upper), "code", ["capitals"])]
    docs_df = support.with_conflicting_columns(
        frame(f"{DOCS_SCHEMA}, lang string", [(None, *case[:2]) for case in cases])
    )
    docs_df = docs_df.withColumns(dict.fromkeys(["cutoffs", "kept", "_salt"], lit(1)))
    result = apply_quality_rules(measure_quality(docs_df), rules)
    expected = [
        (
            text,
            lang,
            failed_rules,
            not failed_rules and not reference_counts(text)[-1],
            1,
        )
        for text, lang, failed_rules in cases
    ]
    assert_rows(
        result.select("text", "lang", "failed_rules", "kept", "cutoffs"), expected
    )
    support.assert_preserves_other_columns(result)


@pytest.mark.parametrize(
    ("kind", "good", "bad", "others"),
    [("string", "1", "0", ["?", ""]), ("double", 1, 0, [0.9, 1.5])],
)
def test_labels_other_than_0_and_1_are_ignored(frame, kind, good, bad, others):
    rows = [(False, 1, good)] * 100 + [(False, 9, label) for label in (bad, *others)]
    labelled_df = frame(f"base_failed boolean, score int, quality {kind}", rows)
    cutoffs_df = fit_quality_rules(labelled_df, scores={"score": "score"}).cutoffs
    assert_rows(
        cutoffs_df.select("n_good", "good_rejected", "bad_rejected"), [(100, 0, 1)]
    )


def test_verdicts_match_exact_binomial_sums(frame):
    outcomes = [(n, rejected) for n in (0, 1, 20, 90) for rejected in range(n + 1)]
    risk = Fraction(1, 5)
    alpha = Fraction(1, 20 * (len(outcomes) - 1))

    def reference_verdict(n, rejected):
        terms = [
            comb(n, count) * risk**count * (1 - risk) ** (n - count)
            for count in range(n + 1)
        ]
        if sum(terms[: rejected + 1]) <= alpha:
            return "within"
        return "exceeded" if sum(terms[rejected:]) <= alpha else "undecided"

    rows = [(stratum, *outcome) for stratum, outcome in enumerate(outcomes)]
    result = with_risk_verdicts(
        frame("stratum int, n_good bigint, good_rejected bigint", rows),
        float(risk),
        0.95,
    )
    assert_rows(result, [(*row, reference_verdict(*row[1:])) for row in rows])


def test_audit_detects_drifted_stratum(frame):
    def make_labelled_df(*groups):
        rows = [(False, *row) for *row, copies in groups for _ in range(copies)]
        return frame(
            "base_failed boolean, stratum string, score int, quality int",
            [*rows, (True, "en", 9, 1)],
        )

    baseline = [
        (stratum, *group)
        for stratum in ("en", "de", None)
        for group in ((1, 1, 200), (9, 0, 5))
    ]
    rules = fit_quality_rules(
        make_labelled_df(*baseline), ["stratum"], scores={"score": "score"}
    )
    drifted_df = make_labelled_df(
        *baseline,
        ("de", 9, 1, 40),
        (None, 9, 1, 10),
        ("new", 9, 0, 3),
        ("en", 9, None, 50),
    )
    expected = [
        ('["en"]', 200, 0, 5, 5, "within"),
        ('["de"]', 240, 40, 5, 5, "exceeded"),
        ("[null]", 210, 10, 5, 5, "undecided"),
        ('["new"]', 0, 0, 3, 0, "undecided"),
    ]
    assert_rows(
        audit_quality_rules(support.with_conflicting_columns(drifted_df), rules),
        expected,
    )


def test_empty_input(frame):
    rules = fit_quality_rules(measure_quality(frame(LABELLED_SCHEMA, [])))
    assert_rows(
        audit_quality_rules(measure_quality(frame(LABELLED_SCHEMA, [])), rules), []
    )
    assert_rows(apply_quality_rules(measure_quality(frame(DOCS_SCHEMA, [])), rules), [])
    low_quality_df = frame(DOCS_SCHEMA, [(1, " ".join(f"#{i}" for i in range(50)))])
    assert_rows(
        apply_quality_rules(measure_quality(low_quality_df), rules).select("kept"),
        [(True,)],
    )


def test_repartitions_only_underpartitioned_input_without_reading_text(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "documents")
    spark.range(0, 1000, 1, 1).selectExpr("string(id) AS text").write.parquet(path)
    with executed_plans(spark) as plans:
        docs_df = repartition_to_cores(spark.read.parquet(path))
    assert plans and all("ReadSchema: struct<>" in plan for plan in plans)
    assert docs_df.select(spark_partition_id()).distinct().count() == cores
    assert "Exchange" not in get_query_plan(
        repartition_to_cores(spark.range(0, 1000, 1, cores))
    )


def test_report_matches_sql_without_python_udfs(spark, data_dir):
    with executed_plans(spark) as plans:
        report_df = queries.document_quality(spark, data_dir)
        assert report_df.where(
            "kept != (NOT base_failed AND failed_rules = '')"
        ).isEmpty()
    assert not [plan for plan in plans if "Python" in plan or "Arrow" in plan]
    assert_matches_sql(
        report_df.drop("kept", "failed_rules"), data_dir, queries.QUALITY_COUNTS_SQL
    )


def test_rules_generalize_to_held_out_documents(spark):
    docs_df, labels_df = (
        queries.read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    metrics_df = checkpoint_rows(
        measure_quality(docs_df.join(labels_df, "doc_id").repartition(8))
    )
    rules = fit_quality_rules(metrics_df.where("doc_id % 3 > 0"), ["lang"])
    result = apply_quality_rules(
        metrics_df.where("doc_id % 3 = 0 AND NOT base_failed"), rules
    )
    for quality, _, retention_rate in collect_rows(
        result.groupBy("quality", "lang").agg(avg(col("kept").cast("int")))
    ):
        assert retention_rate >= 0.98 if quality else retention_rate <= 0.1
