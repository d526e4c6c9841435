"""Streaming usage: deduplication by usage id and monthly usage per account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revpulse.operators import health, staging
from revpulse.sources.schemas import FEATURE_USAGE
from revpulse.streaming.common import file_stream, keep_winners


def stream_usage_dedup(spark: SparkSession, usage: str, root: str) -> DataFrame:
    """One row per usage id, the winning delivery of all that have arrived at the path ``usage``.

    Which delivery wins does not depend on when it arrives.
    """
    return keep_winners(file_stream(spark, usage, FEATURE_USAGE), "usage_id", staging.stage_feature_usage, f"{root}/usage-dedup")


def stream_usage_monthly(spark: SparkSession, usage: str, subs: DataFrame, root: str) -> DataFrame:
    """Monthly usage per account of all deliveries so far, each event counted in its winner's month."""
    return health.monthly_usage_of_owners(stream_usage_dedup(spark, usage, root), subs)
