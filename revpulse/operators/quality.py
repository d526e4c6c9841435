"""Data-quality checks. Each check returns its violations, so an empty result passes.

The declared checks (keys, required columns, accepted values and parent references of
the raw sources and of the built models) are kept here as data, and the report
evaluates them with one aggregation per model plus one grouped count per key check,
so only one small row per check reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted values of the categorical source columns.
INDUSTRIES = ("DevTools", "EdTech", "FinTech", "HealthTech", "Cybersecurity")
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
BILLING_FREQUENCIES = ("monthly", "annual")
PRIORITIES = ("low", "medium", "high", "urgent")
SUBSCRIPTION_STATUSES = ("trial", "churned", "active", "inactive")
SPEED_TIERS = ("fast", "normal", "slow", "very_slow")
HEALTH_TIERS = ("healthy", "at_risk", "critical", "no_activity")
MOVEMENT_TYPES = ("new", "expansion", "contraction", "churn", "reactivation")

SOURCE_KEYS = (
    ("accounts", "account_id"),
    ("subscriptions", "subscription_id"),
    ("feature_usage", "usage_id"),
    ("support_tickets", "ticket_id"),
    ("churn_events", "churn_event_id"),
)

SOURCE_REQUIRED = (
    ("accounts", "account_id"),
    ("subscriptions", "subscription_id"),
    ("subscriptions", "account_id"),
    ("subscriptions", "mrr_amount"),
    ("feature_usage", "usage_id"),
    ("feature_usage", "subscription_id"),
    ("support_tickets", "ticket_id"),
    ("support_tickets", "account_id"),
    ("churn_events", "churn_event_id"),
    ("churn_events", "account_id"),
)

SOURCE_ACCEPTED = (
    ("accounts", "industry", INDUSTRIES),
    ("accounts", "plan_tier", PLAN_TIERS),
    ("subscriptions", "plan_tier", PLAN_TIERS),
    ("subscriptions", "billing_frequency", BILLING_FREQUENCIES),
    ("support_tickets", "priority", PRIORITIES),
)

SOURCE_PARENTS = (("subscriptions", "account_id"), ("churn_events", "account_id"))


# --------------------------------------------------------------------------- building blocks


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.col(column).cast("string").alias("value"), "occurrences")
    )


def unaccepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.col(column).cast("string").alias("value"), "occurrences")
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``key``."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def _labelled(df: DataFrame, **labels) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- source checks


def check_unique(sources: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once in each raw source (NULLs ignored)."""
    return _union(
        [
            _labelled(duplicate_values(sources[t], c), table_name=t, column_name=c)
            for t, c in SOURCE_KEYS
        ]
    )


def check_not_null(sources: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the required source columns; one row per check, passing or not.

    Each table is scanned once for all of its required columns.
    """
    frames = []
    tables = dict.fromkeys(t for t, _ in SOURCE_REQUIRED)
    for table in tables:
        cols = [c for t, c in SOURCE_REQUIRED if t == table]
        counts = sources[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("s")
        ).select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows")
        frames.append(stacked)
    return _union(frames)


def check_accepted_values(sources: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared lists, per table and column, with their row counts."""
    return _union(
        [
            _labelled(unaccepted_values(sources[t], c, v), table_name=t, column_name=c)
            for t, c, v in SOURCE_ACCEPTED
        ]
    )


def check_relationship(sources: dict[str, DataFrame]) -> DataFrame:
    """Subscription and churn rows whose account does not exist (one row per child row)."""
    frames = []
    for table, column in SOURCE_PARENTS:
        child = sources[table]
        first = child.columns[0]
        orphans = orphan_rows(child, column, sources["accounts"], "account_id")
        frames.append(
            orphans.select(
                F.lit(table).alias("table_name"),
                F.col(first).cast("string").alias("row_id"),
                F.col(column).alias("account_id"),
            )
        )
    return _union(frames)


def _reference_profile(child: DataFrame, column: str, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Row, NULL and orphan counts of one reference.

    The child is first counted per key (partial aggregation collapses a hot key inside
    each task), so the join to the parent keys moves one row per distinct key.
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
    marked = per_key.join(parents.withColumn("_found", F.lit(True)), column, "left")
    orphan = F.col(column).isNotNull() & F.col("_found").isNull()
    return marked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "null_rows", "orphan_rows", "orphan_keys")


def check_undeclared_parents(sources: dict[str, DataFrame]) -> DataFrame:
    """Orphan rates of the two references the declarations leave untested."""
    return _reference_profile(
        sources["feature_usage"], "subscription_id", sources["subscriptions"], "subscription_id",
        "feature_usage.subscription_id",
    ).unionByName(
        _reference_profile(
            sources["support_tickets"], "account_id", sources["accounts"], "account_id", "support_tickets.account_id"
        )
    )


# --------------------------------------------------------------------------- model checks


def check_waterfall_balances(summary: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Months where ending MRR is more than ``tolerance`` away from beginning plus net change."""
    discrepancy = F.abs(F.col("ending_mrr") - (F.col("beginning_mrr") + F.col("net_mrr_change")))
    return (
        summary.where(F.col("beginning_mrr").isNotNull())
        .select("report_month", "beginning_mrr", "net_mrr_change", "ending_mrr", discrepancy.cast("decimal(28,2)").alias("discrepancy"))
        .where(F.col("discrepancy") > tolerance)
    )


def check_no_negative_mrr(spine: DataFrame) -> DataFrame:
    """Spine rows with negative MRR."""
    return spine.where(F.col("mrr_amount") < 0).select("subscription_id", "report_month", "mrr_amount")


# The declared checks of the built models: model -> list of (check_type, column, argument).
MODEL_CHECKS: dict[str, list[tuple]] = {
    "stg_accounts": [
        ("unique", "account_id", None),
        ("not_null", "account_id", None),
        ("accepted_values", "industry", INDUSTRIES),
        ("accepted_values", "initial_plan_tier", PLAN_TIERS),
    ],
    "stg_subscriptions": [
        ("unique", "subscription_id", None),
        ("not_null", "subscription_id", None),
        ("not_null", "account_id", None),
        ("relationships", "account_id", ("stg_accounts", "account_id")),
        ("accepted_values", "plan_tier", PLAN_TIERS),
        ("accepted_values", "billing_frequency", BILLING_FREQUENCIES),
        ("not_null", "mrr_amount", None),
    ],
    "stg_feature_usage": [
        ("unique", "usage_id", None),
        ("not_null", "usage_id", None),
        ("not_null", "subscription_id", None),
    ],
    "stg_support_tickets": [
        ("unique", "ticket_id", None),
        ("not_null", "ticket_id", None),
        ("not_null", "account_id", None),
        ("accepted_values", "priority", PRIORITIES),
    ],
    "stg_churn_events": [
        ("unique", "churn_event_id", None),
        ("not_null", "churn_event_id", None),
        ("not_null", "account_id", None),
        ("relationships", "account_id", ("stg_accounts", "account_id")),
    ],
    "dim_accounts": [("unique", "account_id", None), ("not_null", "account_id", None)],
    "fct_subscriptions": [
        ("unique", "subscription_id", None),
        ("not_null", "subscription_id", None),
        ("accepted_values", "subscription_status", SUBSCRIPTION_STATUSES),
    ],
    "fct_feature_usage": [("unique", "usage_id", None), ("not_null", "usage_id", None)],
    "fct_support_tickets": [
        ("unique", "ticket_id", None),
        ("not_null", "ticket_id", None),
        ("accepted_values", "resolution_speed_tier", SPEED_TIERS),
    ],
    "fct_churn_events": [("unique", "churn_event_id", None), ("not_null", "churn_event_id", None)],
    "monthly_subscription_spine": [
        ("not_null", "subscription_id", None),
        ("not_null", "report_month", None),
        ("no_negative_mrr", "mrr_amount", None),
    ],
    "fct_account_health_scorecard": [
        ("not_null", "account_id", None),
        ("not_null", "report_month", None),
        ("accepted_values", "health_tier", HEALTH_TIERS),
    ],
    "reporting_mrr_waterfall": [
        ("not_null", "report_month", None),
        ("not_null", "movement_type", None),
        ("accepted_values", "movement_type", MOVEMENT_TYPES),
        ("not_null", "account_count", None),
    ],
    "reporting_mrr_summary": [
        ("unique", "report_month", None),
        ("not_null", "report_month", None),
        ("waterfall_balances", "discrepancy", None),
    ],
    "reporting_account_health_summary": [("unique", "report_month", None), ("not_null", "report_month", None)],
}


def _row_checks(model: str, df: DataFrame, checks: list[tuple]) -> DataFrame | None:
    """Not-null, accepted-value and negative-MRR checks of one model in one aggregation."""
    exprs = []
    for kind, column, arg in checks:
        c = F.col(column)
        if kind == "not_null":
            exprs.append(F.count_if(c.isNull()))
        elif kind == "accepted_values":
            exprs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*arg), c)))
        elif kind == "no_negative_mrr":
            exprs.append(F.count_if(c < 0))
        else:
            continue
        exprs[-1] = F.struct(
            F.lit(kind).alias("check_type"), F.lit(column).alias("column_name"), exprs[-1].cast("long").alias("failures")
        )
    if not exprs:
        return None
    return df.agg(F.array(*exprs).alias("_c")).select(F.explode("_c").alias("c")).select(
        F.lit(model).alias("model_name"), "c.check_type", "c.column_name", "c.failures"
    )


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Pass or fail of every declared check on the built models, one row per check.

    ``models`` maps each model name of ``MODEL_CHECKS`` to its built table. Failures
    count offending distinct values for unique and accepted-values checks, offending
    rows for not-null, relationship and negative-MRR checks, and failing months for
    the balance check.
    """
    frames = []
    for model, checks in MODEL_CHECKS.items():
        df = models[model]
        rows = _row_checks(model, df, checks)
        if rows is not None:
            frames.append(rows)
        for kind, column, arg in checks:
            if kind == "unique":
                failures = duplicate_values(df, column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            elif kind == "relationships":
                parent, key = arg
                failures = orphan_rows(df, column, models[parent], key).agg(
                    F.count(F.lit(1)).cast("long").alias("failures")
                )
            elif kind == "waterfall_balances":
                failures = check_waterfall_balances(df).agg(F.count(F.lit(1)).cast("long").alias("failures"))
            else:
                continue
            frames.append(
                failures.select(
                    F.lit(model).alias("model_name"),
                    F.lit(kind).alias("check_type"),
                    F.lit(column).alias("column_name"),
                    "failures",
                )
            )
    report = _union(frames)
    return report.withColumn("passed", F.col("failures") == 0)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two quality reports side by side, with a ``status`` that says what became of each check."""
    check = ["model_name", "check_type", "column_name"]
    both = before.select(*check, F.col("failures").alias("failures_before")).join(
        after.select(*check, F.col("failures").alias("failures_after")), check
    )
    was, now = F.col("failures_before") > 0, F.col("failures_after") > 0
    status = F.when(was & now, "failing").when(was, "fixed").when(now, "broken").otherwise("passing")
    return both.withColumn("status", status)
