"""Health over time: prior-month health of movements, early warnings, tier transitions,
current health, the tier Markov chain and a least-squares fit of churn on the score terms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start, months_between_starts
from revpulse.functions.numeric import half_up_ratio
from revpulse.operators.health import DEFAULT_HEALTH, HealthConfig, score_terms

SCORED_TIERS = ("healthy", "at_risk", "critical")


def prior_month_health_movements(movements: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each MRR movement with the account's health score and tier in the month before it."""
    prior = scorecard.select(
        "account_id",
        F.add_months("report_month", 1).alias("report_month"),
        F.col("health_score").alias("prior_health_score"),
        F.col("health_tier").alias("prior_health_tier"),
    )
    return movements.select("report_month", "account_id", "movement_type", "mrr_change").join(
        prior, ["account_id", "report_month"], "left"
    ).select("report_month", "account_id", "movement_type", "mrr_change", "prior_health_score", "prior_health_tier")


def contraction_prior_health(prior: DataFrame) -> DataFrame:
    """Per month and movement type: accounts, how many were scored, their mean prior score
    and how many were critical the month before."""
    score = F.col("prior_health_score")
    grouped = prior.groupBy("report_month", "movement_type").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count(score).alias("scored_accounts"),
        F.sum(score.cast("decimal(12,2)")).alias("_sum"),
        F.count_if(F.col("prior_health_tier") == "critical").alias("critical_prior_accounts"),
    )
    return grouped.select(
        "report_month",
        "movement_type",
        "account_count",
        "scored_accounts",
        half_up_ratio("_sum", "scored_accounts", 3).alias("avg_prior_health_score"),
        "critical_prior_accounts",
    )


def expansion_churn_follow_up(movements: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Expansions of accounts in critical health the month before, and the next month they churn.

    The next churn comes from a window over the account's own movements; only expansions are
    then joined to the scorecard.
    """
    later = Window.partitionBy("account_id").orderBy("report_month").rowsBetween(1, Window.unboundedFollowing)
    churned = F.when(F.col("movement_type") == "churn", F.col("report_month"))
    expanded = movements.withColumn("next_churn_month", F.min(churned).over(later)).where("movement_type = 'expansion'")
    critical = scorecard.where(F.col("health_tier") == "critical").select(
        "account_id", F.add_months("report_month", 1).alias("report_month"), F.col("health_score").alias("prior_health_score")
    )
    return expanded.join(critical, ["account_id", "report_month"]).select(
        "account_id",
        "report_month",
        "mrr_change",
        "prior_health_score",
        "next_churn_month",
        months_between_starts("next_churn_month", "report_month").alias("months_to_churn"),
    )


def early_warning_accounts(scorecard: DataFrame, churned: DataFrame) -> DataFrame:
    """Critical account-months, flagged when the account churns in the following month.

    ``churned`` is ``revenue.churn_months`` output.
    """
    critical = scorecard.where(F.col("health_tier") == "critical").select("account_id", "report_month", "health_score")
    following = churned.select(
        "account_id", F.add_months("report_month", -1).alias("report_month"), F.lit(True).alias("_churned")
    )
    joined = critical.join(following, ["account_id", "report_month"], "left")
    return joined.select(
        "account_id", "report_month", "health_score", F.coalesce("_churned", F.lit(False)).alias("churned_next_month")
    )


def health_tier_transitions(scorecard: DataFrame) -> DataFrame:
    """Accounts moving from each tier (or 'absent') to each tier (or 'absent') per month.

    Every scorecard row is emitted twice - as the 'to' side of its own month and the
    'from' side of the next - and paired by one aggregation per account and month,
    which replaces a self-join on the previous month.
    """
    sides = scorecard.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.col("report_month").alias("m"), F.lit(None).cast("string").alias("f"), F.col("health_tier").alias("t")),
                F.struct(F.add_months("report_month", 1).alias("m"), F.col("health_tier").alias("f"), F.lit(None).cast("string").alias("t")),
            )
        ).alias("s"),
    ).select("account_id", "s.m", "s.f", "s.t")
    paired = sides.groupBy("account_id", "m").agg(
        F.max("f").alias("from_tier"), F.max("t").alias("to_tier"), F.count_if(F.col("f").isNotNull()).alias("_has_from")
    )
    paired = paired.where(F.col("to_tier").isNotNull() | (F.col("_has_from") > 0))
    return (
        paired.select(
            F.col("m").alias("report_month"),
            F.coalesce("from_tier", F.lit("absent")).alias("from_tier"),
            F.coalesce("to_tier", F.lit("absent")).alias("to_tier"),
        )
        .groupBy("report_month", "from_tier", "to_tier")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def current_account_health(scorecard: DataFrame, as_of) -> DataFrame:
    """Each account's latest scored month up to the month of ``as_of``, its score and tier."""
    h = month_start(date_lit(as_of))
    scored = scorecard.where(F.col("health_score").isNotNull() & (F.col("report_month") <= h))
    latest = scored.groupBy("account_id").agg(
        F.max(F.struct("report_month", "health_score", "health_tier")).alias("_last"),
        F.count(F.lit(1)).alias("scored_months"),
    )
    return latest.select(
        "account_id",
        F.col("_last.report_month").alias("latest_month"),
        F.col("_last.health_score").alias("health_score"),
        F.col("_last.health_tier").alias("health_tier"),
        months_between_starts(h, "_last.report_month").alias("months_since"),
        "scored_months",
    )


def tier_markov_steady_state(spark: SparkSession, transitions: DataFrame) -> DataFrame:
    """Long-run tier shares implied by month-to-month transitions among the scored tiers.

    Transition counts are aggregated on the cluster into a 3 x 3 matrix; only those
    nine numbers reach the driver, where the stationary distribution is solved.
    """
    counts = (
        transitions.where(F.col("from_tier").isin(*SCORED_TIERS) & F.col("to_tier").isin(*SCORED_TIERS))
        .groupBy("from_tier", "to_tier")
        .agg(F.sum("accounts").alias("n"))
        .collect()
    )
    index = {t: i for i, t in enumerate(SCORED_TIERS)}
    matrix = np.zeros((3, 3))
    for row in counts:
        matrix[index[row["from_tier"]], index[row["to_tier"]]] = float(row["n"])
    pi = stationary_distribution(matrix)
    return spark.createDataFrame(
        [(t, float(pi[i])) for t, i in index.items()], "tier string, probability double"
    )


def stationary_distribution(counts: np.ndarray) -> np.ndarray:
    """A distribution ``pi`` with ``pi P = pi`` for the row-normalised count matrix.

    States that are never left from (empty rows) are treated as absorbing.
    """
    k = counts.shape[0]
    totals = counts.sum(axis=1, keepdims=True)
    p = np.where(totals > 0, counts / np.where(totals > 0, totals, 1), np.eye(k))
    a = np.vstack([p.T - np.eye(k), np.ones((1, k))])
    b = np.concatenate([np.zeros(k), [1.0]])
    pi, *_ = np.linalg.lstsq(a, b, rcond=None)
    pi = np.clip(pi, 0, None)
    return pi / pi.sum()


WEIGHT_TERMS = ("intercept", "engagement", "reliability", "satisfaction", "calm")


def health_weight_regression(
    spark: SparkSession, scorecard: DataFrame, churned: DataFrame, config: HealthConfig = DEFAULT_HEALTH
) -> DataFrame:
    """Least-squares coefficients of next-month churn (0/1) on the four score terms.

    The normal equations need only the 5 x 5 Gram matrix and the 5 products with the
    label, which one aggregation computes; the minimum-norm solution is then taken with
    a pseudo-inverse on the driver.
    """
    following = churned.select(
        "account_id", F.add_months("report_month", -1).alias("report_month"), F.lit(1.0).alias("_y")
    )
    rows = scorecard.where(F.col("health_score").isNotNull()).join(following, ["account_id", "report_month"], "left")
    terms = score_terms(config)
    xs = [F.lit(1.0)] + [terms[name] for name in ("engagement", "reliability", "satisfaction", "calm")]
    y = F.coalesce(F.col("_y"), F.lit(0.0))
    sums = []
    for i in range(5):
        for j in range(i, 5):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"g{i}{j}"))
        sums.append(F.sum(xs[i] * y).alias(f"b{i}"))
    sums.append(F.count(F.lit(1)).alias("n"))
    agg = rows.agg(*sums).collect()[0]
    n = int(agg["n"])
    gram = np.zeros((5, 5))
    rhs = np.zeros(5)
    for i in range(5):
        rhs[i] = float(agg[f"b{i}"] or 0.0)
        for j in range(i, 5):
            gram[i, j] = gram[j, i] = float(agg[f"g{i}{j}"] or 0.0)
    coef = np.linalg.pinv(gram) @ rhs if n else np.full(5, np.nan)
    return spark.createDataFrame(
        [(name, float(c), n) for name, c in zip(WEIGHT_TERMS, coef)], "term string, coefficient double, n_rows bigint"
    )
