"""Revenue reports derived from account MRR, movements and the monthly summary.

Per-account reports work from MRR segments (stretches of constant MRR) rather than
from one row per account-month; per-month reports work on month-sized frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start, months_between_starts
from revpulse.functions.numeric import half_up_ratio
from revpulse.operators.revenue import MONEY, paid_subscriptions


def _as_of_month(as_of) -> F.Column:
    return month_start(date_lit(as_of))


def account_revenue_to_date(segments: DataFrame, as_of) -> DataFrame:
    """Per paying account: revenue billed through the month of ``as_of``, paying months,
    first and last paying month (the latter may lie after ``as_of``).

    Each segment contributes its MRR times its months up to that month, so no
    account-month rows are made.
    """
    upto = F.least(F.col("segment_end"), _as_of_month(as_of))
    months = F.greatest(months_between_starts(upto, "segment_start") + 1, F.lit(0))
    return segments.groupBy("account_id").agg(
        F.sum(F.col("mrr") * months).cast("decimal(38,2)").alias("revenue_to_date"),
        F.sum(months).cast("long").alias("paying_months"),
        F.min("segment_start").alias("first_paid_month"),
        F.max("segment_end").alias("last_paid_month"),
    )


def arr_as_of(staged_subs: DataFrame, as_of) -> DataFrame:
    """ARR and MRR per account from paid subscription rows in force on ``as_of``."""
    day = date_lit(as_of)
    in_force = paid_subscriptions(staged_subs).where(
        (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") > day))
        & F.col("account_id").isNotNull()
    )
    return in_force.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.sum("mrr_amount").cast(MONEY).alias("mrr"),
        F.sum("arr_amount").cast(MONEY).alias("arr"),
    )


def mrr_quick_ratio(summary: DataFrame) -> DataFrame:
    """Gained MRR (new, expansion, reactivation) over lost MRR (contraction, churn) per month."""
    gained = (F.col("new_mrr") + F.col("expansion_mrr") + F.col("reactivation_mrr")).cast(MONEY)
    lost = F.abs(F.col("contraction_mrr") + F.col("churn_mrr")).cast(MONEY)
    return summary.select(
        "report_month",
        gained.alias("gained_mrr"),
        lost.alias("lost_mrr"),
    ).withColumn("quick_ratio", half_up_ratio("gained_mrr", "lost_mrr", 2))


def net_revenue_retention(summary: DataFrame) -> DataFrame:
    """Net and gross retention of each month's starting MRR; new and reactivated MRR excluded."""
    begin = F.col("beginning_mrr")
    kept = begin + F.col("contraction_mrr") + F.col("churn_mrr")
    return summary.where(begin > 0).select(
        "report_month",
        "beginning_mrr",
        half_up_ratio(kept + F.col("expansion_mrr"), begin, 2, scale=100).alias("net_retention_pct"),
        half_up_ratio(kept, begin, 2, scale=100).alias("gross_retention_pct"),
    )


def mrr_waterfall_by_industry(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """The waterfall split by the account's stored industry (NULL for unknown accounts).

    Movements come out of a window partitioned by account, so the join to accounts on
    the same key reuses that partitioning for the movement side.
    """
    industry = accounts.select("account_id", "industry")
    joined = movements.join(industry, "account_id", "left")
    return joined.groupBy("report_month", "industry", "movement_type").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("mrr_change").cast(MONEY).alias("mrr_change"),
    )


def cohort_revenue_retention(segments: DataFrame) -> DataFrame:
    """Revenue and account retention of each monthly cohort of first-paying accounts.

    Each segment becomes two cohort-level change rows (start: +MRR, +1 account; month
    after its end: -MRR, -1), summed per cohort and month, so the work before the
    final running sums is proportional to segments, and everything after it is
    cohort-by-month sized.
    """
    seg = segments.withColumnRenamed("first_active_month", "cohort_month")
    deltas = seg.select(
        "cohort_month",
        F.explode(
            F.array(
                F.struct(
                    F.col("segment_start").alias("month"),
                    F.col("mrr").cast(MONEY).alias("d_mrr"),
                    F.lit(1).cast("long").alias("d_acc"),
                ),
                F.struct(
                    F.add_months("segment_end", 1).alias("month"),
                    (-F.col("mrr")).cast(MONEY).alias("d_mrr"),
                    F.lit(-1).cast("long").alias("d_acc"),
                ),
            )
        ).alias("c"),
    ).select("cohort_month", "c.month", "c.d_mrr", "c.d_acc")
    per = deltas.groupBy("cohort_month", "month").agg(
        F.sum("d_mrr").alias("d_mrr"), F.sum("d_acc").alias("d_acc")
    )
    sizes = (
        segments.where(F.col("segment_start") == F.col("first_active_month"))
        .groupBy(F.col("first_active_month").alias("cohort_month"))
        .agg(F.count_distinct("account_id").alias("cohort_accounts"))
    )
    last_month = segments.agg(F.max("segment_end")).scalar()
    grid = sizes.select(
        "cohort_month",
        "cohort_accounts",
        F.explode(F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    dense = grid.join(per, ["cohort_month", "month"], "left")
    upto = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    first = Window.partitionBy("cohort_month").orderBy("month")
    running = dense.withColumn("cohort_mrr", F.coalesce(F.sum("d_mrr").over(upto), F.lit(0)).cast(MONEY)).withColumn(
        "retained_accounts", F.coalesce(F.sum("d_acc").over(upto), F.lit(0)).cast("long")
    )
    with_start = running.withColumn("start_mrr", F.first("cohort_mrr").over(first).cast(MONEY))
    return with_start.select(
        "cohort_month",
        months_between_starts("month", "cohort_month").alias("months_since"),
        "cohort_accounts",
        "retained_accounts",
        "cohort_mrr",
        "start_mrr",
        half_up_ratio("cohort_mrr", "start_mrr", 2, scale=100).alias("revenue_retention_pct"),
    )


def cohort_logo_retention(segments: DataFrame, first_plans: DataFrame) -> DataFrame:
    """Accounts of each monthly cohort and first plan tier that still pay, month by month.

    ``first_plans`` is ``revenue.first_plan_tiers`` output. Each segment adds an account where it
    starts and takes one away after its end; running sums per cohort and tier give the counts.
    """
    keys = ["cohort_month", "plan_tier"]
    rows = segments.withColumnRenamed("first_active_month", "cohort_month").join(first_plans, "account_id")
    change = F.array(
        F.struct(F.col("segment_start").alias("month"), F.lit(1).alias("accounts")),
        F.struct(F.add_months("segment_end", 1).alias("month"), F.lit(-1).alias("accounts")),
    )
    changes = rows.select(*keys, F.explode(change).alias("c")).select(*keys, "c.month", "c.accounts")
    last_month = segments.agg(F.max("segment_end")).scalar()
    every_month = F.explode(F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month")
    calendar = rows.select(*keys).distinct().select(*keys, every_month, F.lit(0).alias("accounts"))
    monthly = changes.unionByName(calendar).groupBy(*keys, "month").agg(F.sum("accounts").alias("accounts"))
    upto = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counted = monthly.withColumn("retained_accounts", F.sum("accounts").over(upto)).withColumn(
        "cohort_accounts", F.first("retained_accounts").over(upto)
    )
    return counted.where(F.col("month") <= last_month).select(
        *keys,
        months_between_starts("month", "cohort_month").alias("months_since"),
        "cohort_accounts",
        "retained_accounts",
        half_up_ratio("retained_accounts", "cohort_accounts", 2, scale=100).alias("retention_pct"),
    )


def mrr_restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and movement types in which two revenue waterfalls differ, and by how much.

    A side without the month and type counts as 0.
    """
    keys = ["report_month", "movement_type"]
    sides = before.select(
        *keys, F.col("account_count").alias("accounts_before"), F.col("mrr_change").alias("mrr_before")
    ).unionByName(
        after.select(*keys, F.col("account_count").alias("accounts_after"), F.col("mrr_change").alias("mrr_after")),
        allowMissingColumns=True,
    )
    both = sides.groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("accounts_before", "accounts_after")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("mrr_before", "mrr_after")],
    )
    difference = (F.col("mrr_after") - F.col("mrr_before")).cast(MONEY)
    return both.withColumn("mrr_difference", difference).where(
        (F.col("accounts_before") != F.col("accounts_after")) | (F.col("mrr_difference") != 0)
    )


def top_accounts_by_mrr(account_mrr: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` accounts by MRR in each month with their share of the month's MRR.

    The rank filter lets Spark keep only the top rows of each month inside every task
    before the shuffle, so a month with many accounts never lands whole in one task.
    """
    order = Window.partitionBy("report_month").orderBy(F.col("mrr").desc(), F.col("account_id").asc())
    ranked = account_mrr.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    totals = account_mrr.groupBy("report_month").agg(F.sum("mrr").alias("_total"))
    return ranked.join(F.broadcast(totals), "report_month").select(
        "report_month",
        F.col("rank").cast("int").alias("rank"),
        "account_id",
        F.col("mrr").cast(MONEY).alias("mrr"),
        half_up_ratio("mrr", "_total", 2, scale=100).alias("share_pct"),
    )


def reactivation_gaps(changes: DataFrame, movements: DataFrame) -> DataFrame:
    """For each reactivation: the last paying month before it, the gap, MRR before and after.

    ``changes`` are the account change months (``revenue.account_changes``); the last
    paying stretch before a month is found with a window over the same account.
    """
    by_account = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    paying = F.when(
        F.col("current_mrr") > 0,
        F.struct(F.add_months("next_month", -1).alias("last_paid_month"), F.col("current_mrr").alias("mrr_before")),
    )
    before = changes.withColumn("_prior", F.last(paying, ignorenulls=True).over(by_account)).select(
        "account_id", F.col("month").alias("report_month"), "_prior"
    )
    react = movements.where(F.col("movement_type") == "reactivation").select(
        "account_id", "report_month", F.col("current_mrr").alias("mrr_after")
    )
    joined = react.join(before, ["account_id", "report_month"], "left")
    return joined.select(
        "account_id",
        "report_month",
        F.col("_prior.last_paid_month").alias("last_paid_month"),
        (months_between_starts("report_month", "_prior.last_paid_month") - 1).alias("gap_months"),
        F.col("_prior.mrr_before").cast(MONEY).alias("mrr_before"),
        F.col("mrr_after").cast(MONEY).alias("mrr_after"),
    )


def mrr_by_plan_month(spine: DataFrame) -> DataFrame:
    """Spine rows, distinct accounts and MRR per month and stored plan tier."""
    return spine.groupBy("report_month", "plan_tier").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("mrr_amount").cast(MONEY).alias("mrr"),
    )


def churn_spike_alerts(summary: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Months whose churned MRR exceeds the mean month by more than ``sigmas`` standard deviations."""
    amount = (-F.col("churn_mrr")).cast("double")
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stats = summary.select("report_month", amount.alias("churn_amount"))
    stats = stats.withColumn("mean_churn", F.avg("churn_amount").over(every)).withColumn(
        "stddev_churn", F.stddev_samp("churn_amount").over(every)
    )
    spike = F.coalesce(F.col("churn_amount") > F.col("mean_churn") + F.lit(sigmas) * F.col("stddev_churn"), F.lit(False))
    return stats.select("report_month", "churn_amount", "mean_churn", "stddev_churn", spike.alias("is_spike"))


def mrr_forecast(summary: DataFrame, as_of, horizon: int = 12) -> DataFrame:
    """Linear-trend forecast of total MRR for the ``horizon`` months after the month of ``as_of``.

    The trend is the least-squares line through the ending MRR of all
    summary months up to the month of ``as_of``; the fit uses month-level sums, so its
    cost is independent of the number of accounts. Returns ``report_month, months_ahead,
    forecast_mrr, trend_slope, base_months``.
    """
    h = _as_of_month(as_of)
    hist = summary.where((F.col("report_month") <= h) & F.col("ending_mrr").isNotNull())
    hist = hist.withColumn("_k", months_between_starts("report_month", h))
    x = F.col("_k").cast("double")
    y = F.col("ending_mrr").cast("double")
    fit = hist.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.where(F.col("n") > 0).select(
        F.col("n").alias("base_months"),
        slope.alias("trend_slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    return ahead.select(
        F.add_months(h, F.col("months_ahead")).alias("report_month"),
        "months_ahead",
        F.round(F.col("intercept") + F.col("trend_slope") * F.col("months_ahead"), 2).alias("forecast_mrr"),
        "trend_slope",
        "base_months",
    )
