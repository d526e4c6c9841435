"""Jobs that load, build, validate and refresh stored tables.

Each job takes the folder of raw tables (``location``), writes named tables in schemas that begin
with ``prefix``, and returns a DataFrame that reads back what it wrote. Heavy intermediate results
are written and re-read rather than cached, so a lost executor re-reads a table instead of replaying
the whole lineage. Jobs that write the same tables must run one after another.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse.functions.dates import date_lit, resolve_as_of
from revpulse.operators import changes as change_ops
from revpulse.operators import facts, health, quality, revenue
from revpulse.operators.staging import staging_sql
from revpulse.plans.models import ModelSet
from revpulse.sources.readers import Sources, check_schema, load_csv, read_source, table_path
from revpulse.sources.schemas import MODEL_SOURCES, RAW_TABLES, SUBSCRIPTION_COLUMNS, schema_of
from revpulse.sources.warehouse import PREFIX, append_rows, replace_parts, replace_table, replace_view

STAGING = ("stg_accounts", "stg_subscriptions", "stg_feature_usage", "stg_support_tickets", "stg_churn_events")
TRANSFORM = (
    "account_dimension",
    "subscription_facts",
    "usage_facts",
    "ticket_facts",
    "churn_facts",
    "subscription_spine",
    "health_scorecard",
)
REPORTING = ("mrr_waterfall", "mrr_summary", "health_summary")

# Stored name -> name under which the declared checks know the model.
CHECK_NAMES = {
    "stg_accounts": "stg_accounts",
    "stg_subscriptions": "stg_subscriptions",
    "stg_feature_usage": "stg_feature_usage",
    "stg_support_tickets": "stg_support_tickets",
    "stg_churn_events": "stg_churn_events",
    "account_dimension": "dim_accounts",
    "subscription_facts": "fct_subscriptions",
    "usage_facts": "fct_feature_usage",
    "ticket_facts": "fct_support_tickets",
    "churn_facts": "fct_churn_events",
    "subscription_spine": "monthly_subscription_spine",
    "health_scorecard": "fct_account_health_scorecard",
    "mrr_waterfall": "reporting_mrr_waterfall",
    "mrr_summary": "reporting_mrr_summary",
    "health_summary": "reporting_account_health_summary",
}


LAYERS = {"staging": STAGING, "transform": TRANSFORM, "reporting": REPORTING}


def relation(prefix: str, model: str) -> str:
    """The name under which a model is stored, such as ``analytics_transform.dim_accounts``."""
    layer = next(layer for layer, names in LAYERS.items() if model in names)
    return f"{prefix}_{layer}.{CHECK_NAMES[model]}"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- loading


def run_load_raw_sources(spark: SparkSession, location: str, prefix: str = PREFIX) -> DataFrame:
    """Copy the six raw tables into the raw layer, enforcing their declared schemas.

    Every schema is checked before anything is written, so a mismatch fails the job with an error
    naming the table, and all tables stay as they were. Rows are kept exactly as delivered. Returns
    ``table_name, row_count, null_key_rows`` read back from the written tables.
    """
    frames = {}
    for name in RAW_TABLES:
        df = spark.read.parquet(table_path(location, name))
        check_schema(name, df.schema)
        frames[name] = df
    counts = []
    for name, df in frames.items():
        written = replace_table(df, f"{prefix}_raw.{name}")
        missing = F.count_if(F.col(written.columns[0]).isNull()).alias("null_key_rows")
        counts.append(written.agg(F.count("*").alias("row_count"), missing).select(F.lit(name).alias("table_name"), "row_count", "null_key_rows"))
    return _union(counts)


def load_csv_sources(spark: SparkSession, folder: str, prefix: str = PREFIX) -> DataFrame:
    """Load ``<table>.csv`` of the five source tables from ``folder`` into the raw layer.

    A file whose header or values don't fit the declared columns fails the load with an error that
    names it, and its table stays as it was. Returns rows, NULLs and characters per table and column,
    read back from the written tables.
    """
    frames = []
    for name in MODEL_SOURCES:
        path = f"{folder}/{name}.csv"
        try:
            written = replace_table(load_csv(spark, name, path), f"{prefix}_raw.{name}")
        except Exception as error:
            raise ValueError(f"{path} can't be loaded as {name}: {error}") from error
        columns = []
        for field in schema_of(name):
            size = F.sum(F.length(field.name)) if field.dataType == T.StringType() else F.lit(None)
            columns.append(F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
                                    F.count_if(F.col(field.name).isNull()).alias("null_count"), size.cast("bigint").alias("text_length")))
        frames.append(written.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return _union(frames)


def run_source_freshness(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Latest event date or time of each raw table and its age in days at ``as_of``."""
    as_of = resolve_as_of(as_of)
    columns = {
        "accounts": "signup_date",
        "subscriptions": "start_date",
        "feature_usage": "usage_date",
        "support_tickets": "submitted_at",
        "churn_events": "churn_date",
        "subscription_updates": "updated_at",
    }
    frames = []
    for name, column in columns.items():
        latest = read_source(spark, name, location).agg(F.max(F.col(column)).cast("timestamp_ntz").alias("latest_value"))
        frames.append(
            latest.select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("freshness_column"),
                "latest_value",
                F.datediff(date_lit(as_of), F.to_date("latest_value")).cast("int").alias("age_days"),
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------- full builds


def deduplicated_events(prefix: str) -> str:
    """The name under which a build stores usage events after their deduplication."""
    return f"{prefix}_deduplicated.feature_usage"


def build_models(
    models: ModelSet, prefix: str, stored: dict[str, str] | None = None, events: str | None = None
) -> dict[str, DataFrame]:
    """Replace the five staging views, seven transform and three reporting tables; each as stored.

    The views read the files of the raw tables, or the named tables that ``stored`` gives for some of
    them. Usage events are deduplicated once, into a table that their view shows; ``events`` names that
    of an earlier build from the same usage. Later models are computed from earlier ones as written,
    which cuts their lineage.
    """
    spark, sources = models.spark, models.sources
    relations = {name: f"parquet.`{table_path(sources.location, name)}`" for name in MODEL_SOURCES} | (stored or {})
    views = {name: staging_sql(name, source) for name, source in relations.items()}
    if events is None:
        events = deduplicated_events(prefix)
        replace_table(models.stg_feature_usage, events)
    usage = spark.table(events)
    views["feature_usage"] = f"SELECT * FROM {events}"
    built = {f"stg_{name}": replace_view(spark, relation(prefix, f"stg_{name}"), query) for name, query in views.items()}

    def store(name: str, df: DataFrame) -> None:
        built[name] = replace_table(df, relation(prefix, name))

    for name in TRANSFORM[:-1]:
        store(name, facts.usage_facts(usage, models.subscriptions) if name == "usage_facts" else getattr(models, name))
    usage, support = health.monthly_usage_of_facts(built["usage_facts"], models.subscriptions), health.monthly_support(built["ticket_facts"])
    store("health_scorecard", health.health_scorecard(usage, support, models.health_config))
    store("mrr_waterfall", models.mrr_waterfall)
    store("mrr_summary", revenue.mrr_summary(built["mrr_waterfall"], models.ending_mrr))
    store("health_summary", health.health_summary(built["health_scorecard"]))
    return built


def store_quality_report(built: dict[str, DataFrame], prefix: str, as_of: dt.date) -> DataFrame:
    """Run the declared checks on the stored models and add the report to the history of runs.

    ``run_id`` tells runs apart, and ``as_of`` and ``checked_at`` say what they were about. Returns the
    rows of this run.
    """
    run = uuid.uuid4().hex
    report = quality.quality_report({CHECK_NAMES[k]: v for k, v in built.items()})
    stamped = report.select("*", F.lit(run).alias("run_id"), date_lit(as_of).alias("as_of"), F.current_timestamp().alias("checked_at"))
    return append_rows(stamped, f"{prefix}_quality.runs").where(F.col("run_id") == run).select(report.columns)


def run_quality_report(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Build all models, then run the 49 declared checks on the stored tables.

    The report joins the history of runs with its ``as_of``; returns one row per check.
    """
    models = ModelSet.at(spark, location, as_of)
    return store_quality_report(build_models(models, prefix), prefix, models.as_of)


def run_track_quality_runs(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Which declared checks break or are fixed when the subscription change feed is merged.

    The models are built and checked before and after the merge, and both reports join the history.
    The merge leaves usage events as they are, so both builds share their deduplication.
    """
    models = ModelSet.at(spark, location, as_of)
    before = store_quality_report(build_models(models, prefix), prefix, models.as_of)
    feed = read_source(spark, "subscription_updates", location)
    table = f"{prefix}_merged_raw.subscriptions"
    merged = replace_table(change_ops.merge_subscription_state(models.subscriptions, feed).select(*SUBSCRIPTION_COLUMNS), table)
    changed = ModelSet(Sources(spark, location, frames={"subscriptions": merged}), models.as_of)
    built = build_models(changed, f"{prefix}_merged", {"subscriptions": table}, deduplicated_events(prefix))
    return quality.compare_reports(before, store_quality_report(built, prefix, models.as_of))


def run_build_all_models(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Full rebuild: 5 staging views, 7 transform and 3 reporting tables, then the 49
    declared checks, stored with the run's ``as_of``. Failing checks are reported, not
    fatal. Returns ``model_name, layer, row_count`` per built relation."""
    models = ModelSet.at(spark, location, as_of)
    built = build_models(models, prefix)
    store_quality_report(built, prefix, models.as_of)
    return _union([
        built[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("model_name"), F.lit(layer).alias("layer"), "row_count")
        for layer, names in LAYERS.items() for name in names
    ])


def run_publish_named_layers(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Build all models and list them as a session that didn't build them finds them, with their rows."""
    build_models(ModelSet.at(spark, location, as_of), prefix)
    other = spark.newSession()
    found = []
    for layer in LAYERS:
        schema = f"{prefix}_{layer}"
        for table in other.catalog.listTables(schema):
            kind = "view" if table.tableType == "VIEW" else "table"
            found.append((schema.lower(), table.name.lower(), kind, other.table(f"{schema}.{table.name}").count()))
    return spark.createDataFrame(found, "schema_name string, relation_name string, relation_type string, row_count bigint")


def run_build_revenue_reports(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Revenue job: write the spine, the waterfall and the summary; return the
    summary's month, accounts, beginning, net change and ending MRR."""
    models = ModelSet.at(spark, location, as_of)
    replace_table(models.subscription_spine, relation(prefix, "subscription_spine"))
    waterfall = replace_table(models.mrr_waterfall, relation(prefix, "mrr_waterfall"))
    summary = replace_table(revenue.mrr_summary(waterfall, models.ending_mrr), relation(prefix, "mrr_summary"))
    return summary.select("report_month", "active_accounts", "beginning_mrr", "net_mrr_change", "ending_mrr")


def run_build_health_reports(spark: SparkSession, location: str, prefix: str = PREFIX) -> DataFrame:
    """Health job: write usage and ticket facts, the scorecard and the health summary;
    return the summary's counts, mean and median."""
    models = ModelSet.at(spark, location)
    usage = replace_table(models.usage_facts, relation(prefix, "usage_facts"))
    tickets = replace_table(models.ticket_facts, relation(prefix, "ticket_facts"))
    monthly = health.monthly_usage_of_facts(usage, models.subscriptions)
    scorecard = health.health_scorecard(monthly, health.monthly_support(tickets))
    scorecard = replace_table(scorecard, relation(prefix, "health_scorecard"))
    return replace_table(health.health_summary(scorecard), relation(prefix, "health_summary")).select(
        "report_month",
        "total_accounts",
        "healthy_accounts",
        "at_risk_accounts",
        "critical_accounts",
        "avg_health_score",
        "median_health_score",
    )


# --------------------------------------------------------------------------- validation


# Declared row checks per source: (check name, kind, column, accepted values).
ROW_CHECKS = {
    "accounts": [
        ("not_null:account_id", "not_null", "account_id", None),
        ("accepted:industry", "accepted", "industry", quality.INDUSTRIES),
        ("accepted:plan_tier", "accepted", "plan_tier", quality.PLAN_TIERS),
    ],
    "subscriptions": [
        ("not_null:subscription_id", "not_null", "subscription_id", None),
        ("not_null:account_id", "not_null", "account_id", None),
        ("not_null:mrr_amount", "not_null", "mrr_amount", None),
        ("accepted:plan_tier", "accepted", "plan_tier", quality.PLAN_TIERS),
        ("accepted:billing_frequency", "accepted", "billing_frequency", quality.BILLING_FREQUENCIES),
        ("relationship:account_id", "relationship", "account_id", None),
    ],
    "feature_usage": [
        ("not_null:usage_id", "not_null", "usage_id", None),
        ("not_null:subscription_id", "not_null", "subscription_id", None),
    ],
    "support_tickets": [
        ("not_null:ticket_id", "not_null", "ticket_id", None),
        ("not_null:account_id", "not_null", "account_id", None),
        ("accepted:priority", "accepted", "priority", quality.PRIORITIES),
    ],
    "churn_events": [
        ("not_null:churn_event_id", "not_null", "churn_event_id", None),
        ("not_null:account_id", "not_null", "account_id", None),
        ("relationship:account_id", "relationship", "account_id", None),
    ],
}


def _failing(kind: str, column: str, values) -> F.Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "accepted":
        return c.isNotNull() & ~c.isin(*values)
    return c.isNotNull() & F.col("_parent").isNull()


def split_by_checks(df: DataFrame, checks: list[tuple], parents: DataFrame | None = None) -> DataFrame:
    """``df`` with ``failed_checks``: the names of the row checks each row fails.

    Parent lookups join the distinct parent keys, so each child row matches at most once.
    """
    cols = df.columns
    if parents is not None:
        keys = parents.select(F.col("account_id").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        df = df.join(keys.withColumn("_parent", F.lit(True)), F.col("account_id") == F.col("_pk"), "left")
    failed = F.filter(
        F.array(*[F.when(_failing(kind, col, vals), F.lit(name)) for name, kind, col, vals in checks]),
        lambda x: x.isNotNull(),
    )
    return df.select(*cols, failed.alias("failed_checks"))


def run_validate_and_quarantine_sources(spark: SparkSession, location: str, prefix: str = PREFIX) -> DataFrame:
    """Split each raw source into clean rows and a quarantine carrying the failed check
    names; clean plus quarantined rows equal the input. Returns the failing row count
    of every declared check (zero included)."""
    accounts = read_source(spark, "accounts", location)
    frames = []
    for table, checks in ROW_CHECKS.items():
        df = read_source(spark, table, location)
        needs_parent = any(kind == "relationship" for _, kind, _, _ in checks)
        marked = split_by_checks(df, checks, accounts if needs_parent else None)
        stored = replace_table(marked, f"{prefix}_validated.{table}")
        replace_table(stored.where(F.size("failed_checks") == 0).drop("failed_checks"), f"{prefix}_clean.{table}")
        replace_table(stored.where(F.size("failed_checks") > 0), f"{prefix}_quarantine.{table}")
        counts = stored.agg(
            *[F.count_if(F.array_contains("failed_checks", name)).alias(f"c{i}") for i, (name, *_) in enumerate(checks)]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failing_rows"))
                            for i, (name, *_) in enumerate(checks)
                        ]
                    )
                ).alias("s")
            ).select(F.lit(table).alias("table_name"), "s.check_name", "s.failing_rows")
        )
    return _union(frames)


# --------------------------------------------------------------------------- change feed


def run_merge_subscription_state(spark: SparkSession, location: str, prefix: str = PREFIX) -> DataFrame:
    """Upsert the change feed into the stored subscription state and return it.

    Every run starts from the given subscriptions, so a replaced table is taken up and a
    rerun gives the same state.
    """
    subs, feed = read_source(spark, "subscriptions", location), read_source(spark, "subscription_updates", location)
    return replace_table(change_ops.merge_subscription_state(subs, feed), f"{prefix}_state.subscriptions")


def run_snapshot_subscription_history(spark: SparkSession, location: str, prefix: str = PREFIX) -> DataFrame:
    """Type-2 history of plan, seats, MRR, end date and trial flag from the base table
    and the change feed; it replaces the stored one and is returned."""
    subs, feed = read_source(spark, "subscriptions", location), read_source(spark, "subscription_updates", location)
    return replace_table(change_ops.subscription_history(subs, feed), f"{prefix}_state.subscription_history")


def touched_months(old_rows: DataFrame, new_rows: DataFrame, as_of) -> list[dt.date]:
    """Months billed, before or after a change, by the changed or deleted subscriptions.

    The result is month-sized (bounded by the calendar), so it is brought to the driver
    to drive the partition rewrite.
    """
    spans = revenue.subscription_spine(old_rows, as_of).select("report_month").unionByName(
        revenue.subscription_spine(new_rows, as_of).select("report_month")
    )
    return sorted(r["report_month"] for r in spans.distinct().collect())


def refresh_spine(table: str, base: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Merge ``feed`` into ``base`` and rewrite only the months of the stored spine that changes touch.

    ``table`` holds the spine of ``base``, partitioned by month. Returns it after the refresh.
    """
    merged = change_ops.merge_subscription_state(base, feed).select(*SUBSCRIPTION_COLUMNS)
    changed_ids = change_ops.valid_changes(feed).select("subscription_id").distinct()
    months = touched_months(base.join(changed_ids, "subscription_id", "left_semi"), merged.join(changed_ids, "subscription_id", "left_semi"), as_of)
    if months:
        replace_parts(revenue.subscription_spine(merged, as_of), table, "report_month", months)
    return feed.sparkSession.table(table).select(*revenue.SPINE_COLUMNS)


def run_incremental_subscription_spine(spark: SparkSession, location: str, as_of=None, prefix: str = PREFIX) -> DataFrame:
    """Store the spine of the subscriptions, then refresh it after the change feed month by month."""
    as_of = resolve_as_of(as_of)
    base = change_ops.base_state(read_source(spark, "subscriptions", location))
    table = f"{prefix}_incremental.subscription_spine"
    replace_parts(revenue.subscription_spine(base, as_of), table, "report_month")
    return refresh_spine(table, base, read_source(spark, "subscription_updates", location), as_of)
