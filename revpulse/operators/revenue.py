"""Recurring revenue: calendar, subscription spine, account MRR, movements and the waterfall.

Revenue changes only in the month a paid subscription starts and in the month it stops
billing. Instead of expanding every subscription into one row per month and comparing
each account-month with the one before (a self-join over the spine), the movement
operators work on those change points:

1. each paid subscription emits ``+mrr`` in its start month and ``-mrr`` in its stop
   month (the month after ``as_of`` while it is open);
2. the changes are summed per account and month - a partially aggregated shuffle that
   stays balanced even when one account holds a large share of subscriptions;
3. a running sum over each account's change months gives its MRR in every month.

That moves two rows per subscription instead of one per subscription-month. Everything
after step 3 is either per account-month or per month; month-level frames are bounded
by the calendar (a few hundred rows), which is what makes them safe to broadcast or
to order in a single partition.

Revenue is kept in decimals throughout: double sums would leave residues that look
like movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start
from revpulse.functions.numeric import half_up_ratio

MOVEMENT_TYPES = ("new", "expansion", "contraction", "churn", "reactivation")
MONEY = "decimal(28,2)"


# --------------------------------------------------------------------------- paid rows


def paid_subscriptions(subs: DataFrame) -> DataFrame:
    """Rows that bill: not a trial and MRR above 0. NULL flags or amounts do not bill."""
    return subs.where((F.col("is_trial") == F.lit(False)) & (F.col("mrr_amount") > 0))


def _start_month() -> F.Column:
    return month_start("start_date")


def _stop_month(as_of) -> F.Column:
    """First month a row no longer bills: its end month, or the month after ``as_of``."""
    open_stop = F.add_months(month_start(date_lit(as_of)), 1)
    return F.when(F.col("end_date").isNull(), open_stop).otherwise(month_start("end_date"))


def _billing_rows(subs: DataFrame, as_of) -> DataFrame:
    """Paid rows with a non-empty billing range; NULL starts and reversed ranges drop out."""
    return (
        paid_subscriptions(subs)
        .withColumn("_start_month", _start_month())
        .withColumn("_stop_month", _stop_month(as_of))
        .where(F.col("_start_month") < F.col("_stop_month"))
    )


def _calendar_cap(subs: DataFrame, max_months: int | None):
    """First month beyond the calendar's ``max_months`` months, as a scalar subquery."""
    if max_months is None:
        return None
    lo = paid_subscriptions(subs).agg(F.min(_start_month())).scalar()
    return F.add_months(lo, int(max_months))


# --------------------------------------------------------------------------- calendar and spine


def month_calendar(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """Every month from the earliest paid start to the latest paid end (open rows: ``as_of``).

    One aggregate row is expanded into months, so the frame is bounded by the calendar.
    With ``max_months`` only the first ``max_months`` months are kept.
    """
    end = F.coalesce(F.col("end_date"), date_lit(as_of))
    bounds = paid_subscriptions(subs).agg(
        F.min(_start_month()).alias("lo"),
        F.max(month_start(end)).alias("hi"),
    )
    bounds = bounds.where(F.col("lo").isNotNull() & (F.col("hi") >= F.col("lo")))
    if max_months is not None:
        bounds = bounds.withColumn(
            "hi", F.least(F.col("hi"), F.add_months(F.col("lo"), int(max_months) - 1))
        )
    return bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


SPINE_COLUMNS = (
    "subscription_id",
    "account_id",
    "report_month",
    "plan_tier",
    "seats",
    "mrr_amount",
    "start_date",
    "end_date",
    "upgrade_flag",
    "downgrade_flag",
    "churn_flag",
    "billing_frequency",
)


def subscription_spine(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """One row per paid subscription row per month it bills.

    The start month counts, the end month does not; open rows bill through the month of
    ``as_of``, and end dates after ``as_of`` extend past it. Each row expands its own
    month range, so the spine needs no join and no shuffle.
    """
    rows = _billing_rows(subs, as_of)
    last = F.add_months(F.col("_stop_month"), -1)
    cap = _calendar_cap(subs, max_months)
    if cap is not None:
        last = F.least(last, F.add_months(cap, -1))
        rows = rows.where(F.col("_start_month") < cap)
    spine = rows.withColumn(
        "report_month", F.explode(F.sequence(F.col("_start_month"), last, F.expr("INTERVAL 1 MONTH")))
    )
    return spine.select(*SPINE_COLUMNS)


# --------------------------------------------------------------------------- change points


def churn_months(churn: DataFrame) -> DataFrame:
    """Distinct account-months with a churn event not marked as a reactivation.

    Accepts churn events or churn facts: only ``account_id``, ``churn_date`` and
    ``is_reactivation`` are read. A NULL reactivation mark counts as unmarked.
    """
    return (
        churn.where(~F.coalesce(F.col("is_reactivation"), F.lit(False)))
        .where(F.col("account_id").isNotNull() & F.col("churn_date").isNotNull())
        .select("account_id", month_start("churn_date").alias("report_month"))
        .distinct()
    )


def _change_rows(rows: DataFrame) -> DataFrame:
    """Two rows per billing range: (+mrr, +1) at the start month, (-mrr, -1) at the stop."""
    return rows.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(
                    F.col("_start_month").alias("month"),
                    F.col("mrr_amount").cast(MONEY).alias("mrr_delta"),
                    F.lit(1).cast("long").alias("sub_delta"),
                ),
                F.struct(
                    F.col("_stop_month").alias("month"),
                    (-F.col("mrr_amount")).cast(MONEY).alias("mrr_delta"),
                    F.lit(-1).cast("long").alias("sub_delta"),
                ),
            )
        ).alias("c"),
    ).select("account_id", "c.month", "c.mrr_delta", "c.sub_delta")


def account_changes(subs: DataFrame, churn: DataFrame | None, as_of) -> DataFrame:
    """Per non-NULL account and change month: the MRR before and after the month.

    Columns: ``account_id, month, mrr_delta, sub_delta, has_churn_event, current_mrr,
    previous_mrr, first_active_month, next_month``. Months with only a churn event
    appear with a zero delta so the churn lookup needs no separate join. The window
    holds one account's change months, which the calendar bounds.
    """
    changes = _change_rows(_billing_rows(subs, as_of).where(F.col("account_id").isNotNull())).withColumn(
        "_churn", F.lit(False)
    )
    if churn is not None:
        marks = churn_months(churn).select(
            "account_id",
            F.col("report_month").alias("month"),
            F.lit(0).cast(MONEY).alias("mrr_delta"),
            F.lit(0).cast("long").alias("sub_delta"),
            F.lit(True).alias("_churn"),
        )
        changes = changes.unionByName(marks)
    per_month = changes.groupBy("account_id", "month").agg(
        F.sum("mrr_delta").cast(MONEY).alias("mrr_delta"),
        F.sum("sub_delta").alias("sub_delta"),
        F.bool_or("_churn").alias("has_churn_event"),
    )
    by_account = Window.partitionBy("account_id").orderBy("month")
    running = by_account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    current = F.sum("mrr_delta").over(running).cast(MONEY)
    return (
        per_month.withColumn("current_mrr", current)
        .withColumn("previous_mrr", (F.col("current_mrr") - F.col("mrr_delta")).cast(MONEY))
        .withColumn("first_active_month", F.min(F.when(F.col("current_mrr") > 0, F.col("month"))).over(whole))
        .withColumn("next_month", F.lead("month").over(by_account))
    )


def _paying_months(subs: DataFrame, as_of, max_months: int | None) -> DataFrame:
    """Change months in which at least one non-NULL account pays (month-sized frame)."""
    rows = _billing_rows(subs, as_of).where(F.col("account_id").isNotNull())
    per_month = _change_rows(rows).groupBy("month").agg(F.sum("sub_delta").alias("sub_delta"))
    active = per_month.withColumn(
        "_active", F.sum("sub_delta").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("_active") > 0)
    cap = _calendar_cap(subs, max_months)
    if cap is not None:
        active = active.where(F.col("month") < cap)
    return active.select("month")


# --------------------------------------------------------------------------- account MRR


def account_mrr_segments(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """Stretches of months with constant positive MRR per non-NULL account.

    Columns ``account_id, segment_start, segment_end`` (inclusive) and ``mrr``. Each
    account's segments cover exactly its paying months; consecutive segments may touch.
    Reports that need sums or counts over account-months use these without expanding
    them into one row per month.
    """
    changes = account_changes(subs, None, as_of).where(F.col("current_mrr") > 0)
    last = F.add_months(F.col("next_month"), -1)
    cap = _calendar_cap(subs, max_months)
    if cap is not None:
        last = F.least(last, F.add_months(cap, -1))
        changes = changes.where(F.col("month") < cap)
    return changes.select(
        "account_id",
        F.col("month").alias("segment_start"),
        last.alias("segment_end"),
        F.col("current_mrr").alias("mrr"),
        "first_active_month",
    )


def account_monthly_mrr(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """MRR per non-NULL account and month it pays, summed over overlapping subscriptions.

    Each segment of constant MRR is expanded into its months inside the task that
    computed it, so only paying account-months are made and nothing more is shuffled.
    """
    segments = account_mrr_segments(subs, as_of, max_months)
    return segments.select(
        "account_id",
        F.explode(F.sequence("segment_start", "segment_end", F.expr("INTERVAL 1 MONTH"))).alias("report_month"),
        "mrr",
    )


def first_plan_tiers(subs: DataFrame, as_of) -> DataFrame:
    """Each paying account's plan tier in its first paying month; the greatest if it has several.

    Whatever bills in an account's first month also starts in it, so start months suffice.
    """
    rows = _billing_rows(subs, as_of).where(F.col("account_id").isNotNull())
    per_month = rows.groupBy("account_id", "_start_month").agg(F.max("plan_tier").alias("plan_tier"))
    return per_month.groupBy("account_id").agg(F.min_by("plan_tier", "_start_month").alias("plan_tier"))


def classify_movement() -> F.Column:
    """The first rule that holds: churn, new, reactivation, expansion, contraction."""
    cur, prev = F.col("current_mrr"), F.col("previous_mrr")
    month, first = F.col("report_month"), F.col("first_active_month")
    return (
        F.when(F.col("has_churn_event") & (prev > 0) & (cur < prev), F.lit("churn"))
        .when((prev == 0) & (cur > 0) & (month == first), F.lit("new"))
        .when((prev == 0) & (cur > 0) & (month > first), F.lit("reactivation"))
        .when((cur > prev) & (prev > 0), F.lit("expansion"))
        .when((cur < prev) & (prev > 0), F.lit("contraction"))
        .otherwise(F.lit("retained"))
    )


def paying_months(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """Months in which some non-NULL account pays, among the months where billing changes."""
    return _paying_months(subs, as_of, max_months)


def mrr_movements(
    subs: DataFrame,
    churn: DataFrame,
    as_of,
    max_months: int | None = None,
    months: DataFrame | None = None,
) -> DataFrame:
    """Each account's month-over-month MRR change, classified.

    A row exists for every account-month whose MRR differs from the calendar month
    before, restricted to months in which some account pays: a fall into a month with
    no payer is not reported. ``months`` (see ``paying_months``) may be passed when
    ``subs`` covers only some accounts but the paying months are company-wide.
    """
    changes = account_changes(subs, churn, as_of).where(F.col("mrr_delta") != 0)
    if months is None:
        months = _paying_months(subs, as_of, max_months)
    moved = changes.join(F.broadcast(months), "month", "left_semi").withColumnRenamed("month", "report_month")
    return moved.select(
        "report_month",
        "account_id",
        "current_mrr",
        "previous_mrr",
        F.col("mrr_delta").alias("mrr_change"),
        "has_churn_event",
        "first_active_month",
        classify_movement().alias("movement_type"),
    )


def mrr_waterfall(movements: DataFrame) -> DataFrame:
    """Accounts and summed MRR change per month and movement type.

    Movements are unique per account and month, so a plain count is the distinct
    account count without the extra shuffle a distinct aggregate needs.
    """
    return movements.groupBy("report_month", "movement_type").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("mrr_change").cast(MONEY).alias("mrr_change"),
    )


# --------------------------------------------------------------------------- month totals


def ending_mrr(subs: DataFrame, as_of, max_months: int | None = None) -> DataFrame:
    """Total MRR (NULL accounts included) and distinct paying accounts per spine month.

    Computed from month-level running sums of the change points, without the spine:
    the revenue total from every billing range, and the paying-account count from the
    months in which accounts go from 0 to paying and back.
    """
    rows = _billing_rows(subs, as_of)
    totals = _change_rows(rows).groupBy("month").agg(
        F.sum("mrr_delta").alias("mrr_delta"), F.sum("sub_delta").alias("sub_delta")
    )
    acct = account_changes(subs, None, as_of)
    joins = (
        acct.select(
            "month",
            (
                F.when((F.col("previous_mrr") == 0) & (F.col("current_mrr") > 0), 1)
                .when((F.col("previous_mrr") > 0) & (F.col("current_mrr") == 0), -1)
                .otherwise(0)
            ).alias("acct_delta"),
        )
        .groupBy("month")
        .agg(F.sum("acct_delta").alias("acct_delta"))
    )
    monthly = totals.join(joins, "month", "full").na.fill(0, ["sub_delta", "acct_delta"])
    monthly = monthly.withColumn("mrr_delta", F.coalesce(F.col("mrr_delta"), F.lit(0).cast(MONEY)))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = grid.join(monthly, "month", "left").na.fill(0, ["sub_delta", "acct_delta"])
    dense = dense.withColumn("mrr_delta", F.coalesce(F.col("mrr_delta"), F.lit(0).cast(MONEY)))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = (
        dense.withColumn("ending_mrr", F.sum("mrr_delta").over(upto).cast(MONEY))
        .withColumn("_subs", F.sum("sub_delta").over(upto))
        .withColumn("active_accounts", F.sum("acct_delta").over(upto).cast("long"))
        .where(F.col("_subs") > 0)
    )
    cap = _calendar_cap(subs, max_months)
    if cap is not None:
        out = out.where(F.col("month") < cap)
    return out.select(F.col("month").alias("report_month"), "ending_mrr", "active_accounts")


def _pivot_waterfall(waterfall: DataFrame) -> DataFrame:
    aggs = []
    for kind in MOVEMENT_TYPES:
        hit = F.col("movement_type") == kind
        aggs.append(F.sum(F.when(hit, F.col("mrr_change")).otherwise(0)).cast(MONEY).alias(f"{kind}_mrr"))
        aggs.append(F.sum(F.when(hit, F.col("account_count")).otherwise(0)).cast("long").alias(f"{kind}_accounts"))
    aggs.append(F.sum("mrr_change").cast(MONEY).alias("net_mrr_change"))
    return waterfall.groupBy("report_month").agg(*aggs)


def mrr_summary(waterfall: DataFrame, ending: DataFrame) -> DataFrame:
    """One row per month with movements: beginning, the five buckets, ending and two rates.

    ``beginning_mrr`` is the previous output row's ending MRR, even across months
    without movements. Both rates are exact, rounded half up to 2 places, and NULL
    unless the beginning MRR is positive. Every frame here is month-sized.
    """
    joined = _pivot_waterfall(waterfall).join(ending, "report_month", "left")
    beginning = F.lag("ending_mrr").over(Window.orderBy("report_month"))
    with_begin = joined.withColumn("beginning_mrr", beginning.cast(MONEY))
    positive = F.col("beginning_mrr") > 0
    return with_begin.select(
        "report_month",
        "active_accounts",
        "beginning_mrr",
        "new_mrr",
        "expansion_mrr",
        "reactivation_mrr",
        "contraction_mrr",
        "churn_mrr",
        "net_mrr_change",
        "ending_mrr",
        "new_accounts",
        "expansion_accounts",
        "reactivation_accounts",
        "contraction_accounts",
        "churn_accounts",
        F.when(positive, half_up_ratio("net_mrr_change", "beginning_mrr", 2, scale=100)).alias(
            "net_mrr_growth_rate_pct"
        ),
        F.when(positive, half_up_ratio(F.abs(F.col("churn_mrr")), "beginning_mrr", 2, scale=100)).alias(
            "gross_mrr_churn_rate_pct"
        ),
    )
