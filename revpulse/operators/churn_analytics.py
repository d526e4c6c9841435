"""Churn reports: reason trends, survival of paying accounts and trial conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.functions.dates import date_lit, month_start, months_between_starts
from revpulse.functions.numeric import half_up_ratio
from revpulse.functions.text import is_blank, normalized_label
from revpulse.operators.revenue import MONEY


def churn_reason_trends(churn_facts: DataFrame) -> DataFrame:
    """Per churn month and normalised reason: events, accounts, refunds, reactivations and
    events with written feedback."""
    events = churn_facts.where(F.col("churn_month").isNotNull()).withColumn("reason", normalized_label("reason_code"))
    return events.groupBy("churn_month", "reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum("refund_amount_usd"), F.lit(0)).cast(MONEY).alias("refunds"),
        F.count_if(F.col("is_reactivation")).alias("reactivations"),
        F.count_if(~is_blank("feedback_text")).alias("with_feedback"),
    )


def churn_survival_curve(segments: DataFrame, as_of) -> DataFrame:
    """Kaplan-Meier survival of paying without a gap, by months since the first paying month.

    Per account, the first month after its first paying month without MRR (up to the
    month of ``as_of``) is the event; accounts still paying are censored. Segments are
    reduced to one (T, event) pair per account, then to one row per T, so the final
    product runs over at most a few hundred rows.
    """
    h = month_start(date_lit(as_of))
    by_account = Window.partitionBy("account_id").orderBy("segment_start")
    seg = segments.where(F.col("first_active_month") <= h)
    seg = seg.withColumn("_prev_end", F.lag("segment_end").over(by_account))
    gap = F.when(
        F.col("_prev_end").isNotNull() & (F.col("segment_start") > F.add_months("_prev_end", 1)),
        F.add_months("_prev_end", 1),
    )
    per_account = seg.groupBy("account_id").agg(
        F.min("first_active_month").alias("f"),
        F.min(gap).alias("_gap"),
        F.max("segment_end").alias("_last_end"),
    )
    first_gap = F.coalesce(F.col("_gap"), F.add_months("_last_end", 1))
    event = first_gap <= h
    lifetimes = per_account.select(
        F.when(event, months_between_starts(first_gap, "f")).otherwise(months_between_starts(h, "f") + 1).alias("t"),
        event.alias("event"),
    )
    per_t = lifetimes.groupBy("t").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("event")).alias("events")
    )
    ks = per_t.agg(F.max("t").alias("_top")).select(F.explode(F.sequence(F.lit(1), "_top")).alias("months_since"))
    ks = ks.join(per_t, ks.months_since == per_t.t, "left").select(
        "months_since", F.coalesce("_n", F.lit(0)).alias("_n"), F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )
    later = Window.orderBy(F.col("months_since").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ks.withColumn("at_risk", F.sum("_n").over(later).cast("long"))
    step = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    return at_risk.withColumn("survival", F.product(step).over(upto)).select(
        F.col("months_since").cast("int"), "at_risk", "events", "survival"
    )


def trial_conversion(staged_subs: DataFrame) -> DataFrame:
    """Per month of an account's first trial start: trialing accounts, how many later
    started a paid subscription, and the conversion rate."""
    rows = staged_subs.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    paid = (F.col("is_trial") == F.lit(False)) & (F.col("mrr_amount") > 0)
    per_account = rows.groupBy("account_id").agg(
        F.min(F.when(F.col("is_trial"), F.col("start_date"))).alias("_trial_start"),
        F.max(F.when(paid, F.col("start_date"))).alias("_last_paid_start"),
    )
    trials = per_account.where(F.col("_trial_start").isNotNull())
    converted = F.coalesce(F.col("_last_paid_start") >= F.col("_trial_start"), F.lit(False))
    grouped = trials.groupBy(month_start("_trial_start").alias("trial_month")).agg(
        F.count(F.lit(1)).alias("trial_accounts"), F.count_if(converted).alias("converted_accounts")
    )
    return grouped.withColumn(
        "conversion_pct", half_up_ratio("converted_accounts", "trial_accounts", 2, scale=100)
    )


def churn_event_reconciliation(movements: DataFrame, churned: DataFrame, as_of) -> DataFrame:
    """Churn months without lost revenue, and months that lose all revenue without a churn event.

    ``churned`` is ``revenue.churn_months`` output. ``nearest_month`` is the account's closest month
    of the missing kind (the earlier of two), which tells a misdated event from a missing one. Both
    inputs are folded into one row per account and month, so a window finds the months around it.
    """
    h = month_start(date_lit(as_of))
    keys = ["account_id", "report_month"]
    losses = movements.where(F.col("mrr_change") < 0).select(*keys, "previous_mrr", (F.col("current_mrr") == 0).alias("_all"))
    events = churned.select(*keys, F.lit(True).alias("_event"))
    months = (
        losses.unionByName(events, allowMissingColumns=True)
        .where(F.col("report_month") <= h)
        .groupBy(*keys)
        .agg(F.max("previous_mrr").alias("_lost"), F.max("_all").alias("_all"), F.max("_event").alias("_event"))
    )
    by_account = Window.partitionBy("account_id").orderBy("report_month")
    before, after = by_account.rowsBetween(Window.unboundedPreceding, -1), by_account.rowsBetween(1, Window.unboundedFollowing)
    month = F.col("report_month")
    loss, event = F.when(F.col("_lost").isNotNull(), month), F.when(F.col("_event"), month)
    around = months.select(
        "*",
        *[F.max(kind).over(before).alias(f"_{name}_before") for name, kind in (("loss", loss), ("event", event))],
        *[F.min(kind).over(after).alias(f"_{name}_after") for name, kind in (("loss", loss), ("event", event))],
    )
    unmatched_event = F.col("_event").isNotNull() & F.col("_lost").isNull()
    found = around.where(unmatched_event | (F.col("_event").isNull() & F.col("_all"))).select(
        *keys,
        F.when(unmatched_event, "event_without_loss").otherwise("loss_without_event").alias("issue"),
        F.coalesce("_lost", F.lit(0)).cast(MONEY).alias("lost_mrr"),
        F.when(unmatched_event, F.col("_loss_before")).otherwise(F.col("_event_before")).alias("_before"),
        F.when(unmatched_event, F.col("_loss_after")).otherwise(F.col("_event_after")).alias("_after"),
    )
    later_is_nearer = months_between_starts("_after", month) < months_between_starts(month, "_before")
    nearest = F.when(F.col("_before").isNull() | later_is_nearer, F.col("_after")).otherwise(F.col("_before"))
    return found.withColumn("nearest_month", nearest).select(
        *keys, "issue", "lost_mrr", "nearest_month", months_between_starts("nearest_month", month).alias("months_apart")
    )
