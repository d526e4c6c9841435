"""As-of joins: rows beside the state that was in force at their time.

``asof_join`` matches each row with the latest earlier row of another table. On top of it,
``ticket_plan_and_revenue`` puts the plan and revenue of an account beside its support tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.operators.changes import VALUE_COLUMNS, base_state, valid_changes
from revpulse.operators.revenue import MONEY
from revpulse.sources.schemas import SUBSCRIPTION_COLUMNS


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, values: Sequence[str]) -> DataFrame:
    """Every row of ``left`` with ``values`` of the latest ``right`` row of its key up to its own time.

    A row at the very same time counts; of several, that with the greatest values. Rows without a
    key, a time or an earlier match get NULLs.

    Both sides are sorted by time within each key and month, so a very frequent key is spread over
    its months. What was in force when a month began comes from a small table of the months' last rows.
    """
    state = F.struct(*values)
    month = lambda time: F.trunc(F.to_date(time), "month")
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), month(right_time).alias("_month"), F.col(right_time).alias("_time"), state.alias("_state")
    )
    asked = left.select(
        F.col(key).alias("_key"), month(left_time).alias("_month"), F.col(left_time).alias("_time"), F.struct("*").alias("_row")
    )
    last = known.groupBy("_key", "_month").agg(F.max(F.struct("_time", "_state")).alias("_last"))
    months = last.select("_key", "_month", F.col("_last._state").alias("_state")).unionByName(
        asked.select("_key", "_month").distinct(), allowMissingColumns=True
    ).groupBy("_key", "_month").agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.withColumn("_state", F.last("_state", ignorenulls=True).over(earlier)).where("_state IS NOT NULL")
    rows = known.unionByName(carried, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    order = Window.partitionBy("_key", "_month").orderBy(
        F.col("_time").asc_nulls_first(), F.col("_row").isNotNull(), "_state"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.select("_row", F.last("_state", ignorenulls=True).over(order).alias("_state"))
    return matched.where("_row IS NOT NULL").select("_row.*", *(F.col(f"_state.{c}").alias(c) for c in values))


def account_revenue_timeline(subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Plan and revenue of each account from each instant ``at`` which they change.

    A subscription is in force from its start date until its end date while its latest change says
    so: not deleted, not a trial, and with revenue. ``active_subscriptions`` and ``mrr`` sum up those in
    force, and ``plan_tier`` is the greatest of their plans. Only changes are compared, never
    subscriptions with each other.
    """
    base = base_state(subs.select(*SUBSCRIPTION_COLUMNS)).withColumn("_delete", F.lit(False))
    at_once = valid_changes(changes).groupBy("subscription_id", "updated_at").agg(F.max(F.struct("_delete", *VALUE_COLUMNS)).alias("_row"))
    versions = base.unionByName(at_once.select("subscription_id", "updated_at", "_row.*"), allowMissingColumns=True)
    following = F.lead("updated_at").over(Window.partitionBy("subscription_id").orderBy(F.col("updated_at").asc_nulls_first()))
    instant = lambda column: F.col(column).cast("timestamp_ntz")
    billed = versions.withColumn("_next", following).where(
        "NOT _delete AND NOT is_trial AND mrr_amount > 0 AND start_date IS NOT NULL AND account_id IS NOT NULL"
    ).select(
        "account_id", "plan_tier", "mrr_amount",
        F.greatest("updated_at", instant("start_date")).alias("since"),
        F.least("_next", instant("end_date")).alias("until"),
    ).where("until IS NULL OR since < until")
    step = lambda time, sign: F.struct(F.col(time).alias("at"), F.lit(sign).alias("n"), (sign * F.col("mrr_amount")).cast(MONEY).alias("mrr"))
    steps = billed.select("account_id", "plan_tier", F.inline(F.array(step("since", 1), step("until", -1)))).where("at IS NOT NULL")
    steps = steps.groupBy("account_id", "plan_tier", "at").agg(F.sum("n").alias("n"), F.sum("mrr").alias("mrr"))
    # An account's few plans are counted side by side at each of its changes.
    plans = steps.groupBy("account_id").agg(F.collect_set("plan_tier").alias("plans"))
    by_plan = steps.join(plans, "account_id").select(
        "account_id", "at", "n", "mrr", F.explode_outer("plans").alias("plan"),
        F.when(F.col("plan") == F.col("plan_tier"), F.col("n")).otherwise(0).alias("plan_n"),
    ).groupBy("account_id", "plan", "at").agg(F.sum("n").alias("n"), F.sum("mrr").alias("mrr"), F.sum("plan_n").alias("plan_n"))
    so_far = Window.partitionBy("account_id", "plan").orderBy("at")
    running = by_plan.select("account_id", "at", "plan", *(F.sum(c).over(so_far).alias(c) for c in ("n", "mrr", "plan_n")))
    return running.groupBy("account_id", "at").agg(
        F.max(F.when(F.col("plan_n") > 0, F.col("plan"))).alias("plan_tier"),
        F.max("n").alias("active_subscriptions"), F.max("mrr").cast(MONEY).alias("mrr"),
    )


def ticket_plan_and_revenue(tickets: DataFrame, subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ticket with its account's plan, paid subscriptions and revenue when it was submitted.

    ``changes`` is the change feed of ``subs``; a change counts from its own instant on. Tickets of
    unknown accounts, and those before the first paid subscription, have no plan and 0 revenue.
    """
    rows = tickets.select("ticket_id", "account_id", "submitted_at")
    timeline = account_revenue_timeline(subs, changes)
    found = asof_join(rows, timeline, "account_id", "submitted_at", "at", ["plan_tier", "active_subscriptions", "mrr"])
    return found.select(
        *rows.columns, "plan_tier",
        F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
        F.coalesce("mrr", F.lit(0)).cast(MONEY).alias("mrr"),
    )
