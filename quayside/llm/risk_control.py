"""Cutoffs for several scores that provably reject few good rows in every stratum, with built-in functions only.

Take ``n`` good rows drawn at random, and give each score a cutoff with fewer than ``b`` of them above it, where the
``b`` of all scores add up to ``B``. Whatever the scores' distribution, and however they depend on each other, the
chance that the cutoffs together reject more than a share ``risk`` of all good rows is at most P(Binomial(n, risk) < B)
(Wald, "An extension of Wilks' method for setting tolerance limits", 1943). A stratum's *budget* is the largest ``B``
for which that exact tail is within its Bonferroni share of the allowed chance.

Any looser cutoff keeps the guarantee, so bad rows may decide how much of the budget is worth spending.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    posexplode,
    sequence,
    sqrt,
    when,
)

from quayside.session import checkpoint_rows, checkpoint_with_metric

# Cutoffs lie on a fixed grid with steps of 2 %, so a stratum of any size has a histogram of some thousand rows at most.
_LEVELS_PER_DOUBLING = 32
_DOUBLINGS = 40


def level_of(score: Column) -> Column:
    """A score's place on the grid, rounded up. Null, zero and negative scores get the lowest."""
    within = least(
        greatest(score.cast("double"), lit(2.0**-_DOUBLINGS)), lit(2.0**_DOUBLINGS)
    )
    return ceil(log2(within) * _LEVELS_PER_DOUBLING)


def binomial_budgets(strata: DataFrame, risk: float, chance: float) -> DataFrame:
    """For rows of ``stratum`` and ``n_good``: the largest ``budget`` whose ``tail`` is at most the chance.

    The tail is summed term by term, each from the one before. Terms more than ten standard deviations and 40 from the
    mean weigh less than 1e-21 together and vanish in a double, so a billion rows need only some 100,000 terms.
    """
    n, count = col("n_good"), col("count")
    reach = 10 * sqrt(n * risk * (1 - risk)) + 40
    counts = sequence(
        greatest(floor(n * risk - reach), lit(0)), least(ceil(n * risk + reach), n)
    )
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy("count")
    log_ratio = when(
        count > 0, log((n - count + 1) / count * risk / (1 - risk))
    ).otherwise(0.0)
    terms = strata.withColumn("count", explode(counts)).withColumn(
        "log_term", F.sum(log_ratio).over(so_far)
    )
    terms = terms.withColumn(
        "term", exp(col("log_term") - F.max("log_term").over(whole))
    )
    tails = terms.withColumn(
        "tail", F.sum("term").over(so_far) / F.sum("term").over(whole)
    )
    budget, tail = (
        F.max(when(col("tail") <= chance, value).otherwise(0))
        for value in (count + 1, col("tail"))
    )
    return tails.groupBy("stratum", "n_good").agg(
        budget.alias("budget"), tail.alias("tail")
    )


def select_cutoffs(
    holdout: DataFrame,
    stratum: Column,
    is_good: Column,
    scores: Mapping[str, Column],
    risk: float,
    confidence: float,
) -> DataFrame:
    """One row per ``stratum`` and ``rule`` that is worth applying: reject a row whose score is above the ``level``.

    With the given confidence, the rules together reject at most a share ``risk`` of the good rows in all strata at
    once. The budget is dealt to the scores in turn, so a small stratum gets only the first ones, or none. Of a rule's
    allowed cutoffs, the one is taken at which ``bad_rejected`` most exceeds ``good_rejected``, and the loosest of
    several. It lies midway between two scores of the holdout. Rows for which ``is_good`` is null are ignored.
    """
    if not (0 < risk < 1 and 0 < confidence < 1 and scores):
        raise ValueError(
            "Risk and confidence must lie between 0 and 1, and there must be a score"
        )
    labelled = holdout.where(is_good.isNotNull()).select(
        stratum.alias("stratum"),
        is_good.alias("is_good"),
        posexplode(array(*map(level_of, scores.values()))).alias("rule", "level"),
    )
    counts = count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    histogram = checkpoint_rows(
        labelled.groupBy("stratum", "rule", "level").agg(*counts)
    )
    strata = (
        histogram.where("rule = 0 AND good > 0")
        .groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
    )
    budgets = binomial_budgets(strata, risk, (1 - confidence) / max(strata.count(), 1))

    downwards = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    above = downwards.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.select(
        "stratum",
        "rule",
        floor((col("level") + lag("level").over(downwards)) / 2).alias("level"),
        *[
            F.sum(kind).over(above).alias(f"{kind}_rejected")
            for kind in ("good", "bad")
        ],
    )
    share = f"(budget + {len(scores) - 1} - rule) div {len(scores)}"
    allowed = candidates.join(budgets, "stratum").where(
        f"good_rejected < least({share}, bad_rejected)"
    )
    best = expr(
        "max(struct(bad_rejected - good_rejected AS gain, level, good_rejected, bad_rejected)) AS best"
    )
    chosen = allowed.groupBy("stratum", "rule", "n_good", "budget", "tail").agg(best)
    return chosen.select(
        "stratum",
        get(lit(list(scores)), "rule").alias("rule"),
        "best.level",
        F.pow(2, col("best.level") / _LEVELS_PER_DOUBLING).alias("cutoff"),
        "best.good_rejected",
        "best.bad_rejected",
        "n_good",
        "budget",
        "tail",
    )


def with_risk_verdicts(
    outcomes: DataFrame, risk: float, confidence: float
) -> DataFrame:
    """Add to one row per ``stratum``, with ``n_good`` and ``good_rejected``, what exact binomial tests say of its loss.

    The ``verdict`` is 'within' if a loss above ``risk`` would hardly reject so few rows, 'exceeded' if a loss up to it
    would hardly keep so few, and otherwise 'undecided'. Only one of the first two can be wrong for a stratum, so with
    the given confidence none is wrong in any stratum.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("Risk and confidence must lie between 0 and 1")
    outcomes, tested = checkpoint_with_metric(outcomes, count_if(col("n_good") > 0))
    strata = outcomes.select("stratum", "n_good")
    chance = (1 - confidence) / max(tested, 1)
    for name, share in {"few_rejected": risk, "few_kept": 1 - risk}.items():
        budgets = binomial_budgets(strata, share, chance).select(
            "stratum", col("budget").alias(name)
        )
        outcomes = outcomes.join(budgets, "stratum")
    verdict = """CASE WHEN good_rejected < few_rejected THEN 'within'
        WHEN n_good - good_rejected < few_kept THEN 'exceeded' ELSE 'undecided' END"""
    return outcomes.withColumn("verdict", expr(verdict)).drop(
        "few_rejected", "few_kept"
    )
