"""Staging: the raw tables with light renaming, an activity flag and usage deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revpulse.sources.schemas import columns_of

USAGE_TIE_ORDER = (
    "subscription_id",
    "feature_name",
    "usage_count",
    "usage_duration_secs",
    "error_count",
    "is_beta_feature",
)


def stage_accounts(raw: DataFrame) -> DataFrame:
    """Accounts with ``plan_tier`` and ``seats`` renamed to the initial tier and seats."""
    return raw.select(
        "account_id",
        "account_name",
        "industry",
        "country",
        "signup_date",
        "referral_source",
        F.col("plan_tier").alias("initial_plan_tier"),
        F.col("seats").alias("initial_seats"),
        "is_trial",
        "churn_flag",
    )


def is_active_flag() -> F.Column:
    """Open (no end date) and not a trial; a NULL trial flag or any end date gives false."""
    return F.coalesce(F.col("end_date").isNull() & (F.col("is_trial") == F.lit(False)), F.lit(False))


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    """Every raw subscription row, repeats included, plus the never-NULL ``is_active`` flag."""
    return raw.select(*columns_of("subscriptions"), is_active_flag().alias("is_active"))


def usage_winner_order() -> list:
    """Order in which the delivery of a ``usage_id`` that is kept sorts first.

    Latest ``usage_date`` first, with a NULL date ranked first; then the remaining columns
    ascending with NULLs last, so identical copies collapse and the choice does not
    depend on arrival order or partitioning.
    """
    return [F.col("usage_date").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in USAGE_TIE_ORDER]


def stage_feature_usage(raw: DataFrame) -> DataFrame:
    """One row per ``usage_id`` (all NULL ids form one group), keeping the winning delivery.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so a hot id (or the NULL id group) is cut to one row per input partition
    before any data moves.
    """
    cols = columns_of("feature_usage")
    ranked = raw.select(*cols).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("usage_id").orderBy(*usage_winner_order()))
    )
    return ranked.where(F.col("_rank") == 1).select(*cols)


def stage_support_tickets(raw: DataFrame) -> DataFrame:
    return raw.select(*columns_of("support_tickets"))


def stage_churn_events(raw: DataFrame) -> DataFrame:
    return raw.select(*columns_of("churn_events"))


def staging_sql(name: str, relation: str) -> str:
    """The staged form of a raw table as SQL over ``relation``, for views that other sessions read."""
    columns = {c: c for c in columns_of(name)}
    if name == "accounts":
        columns |= {"plan_tier": "plan_tier AS initial_plan_tier", "seats": "seats AS initial_seats"}
    if name == "subscriptions":
        columns["is_active"] = "coalesce(end_date IS NULL AND NOT is_trial, false) AS is_active"
    selected = ", ".join(columns.values())
    if name != "feature_usage":
        return f"SELECT {selected} FROM {relation}"
    ties = ", ".join(f"{c} ASC NULLS LAST" for c in USAGE_TIE_ORDER)
    rank = f"row_number() OVER (PARTITION BY usage_id ORDER BY usage_date DESC NULLS FIRST, {ties})"
    return f"SELECT {selected} FROM (SELECT *, {rank} AS delivery FROM {relation}) WHERE delivery = 1"
