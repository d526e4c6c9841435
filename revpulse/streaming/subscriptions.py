"""Streaming subscription state from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.operators import changes as change_ops
from revpulse.sources.schemas import SUBSCRIPTION_UPDATES, SUBSCRIPTIONS
from revpulse.streaming.common import file_stream, keep_groups, stored_groups

VALUES = change_ops.VALUE_COLUMNS
_WINNER = "updated_at timestamp_ntz, deleted boolean, " + SUBSCRIPTIONS.split(", ", 1)[1]


def stream_subscription_state(spark: SparkSession, changes: str, base: DataFrame, root: str) -> DataFrame:
    """The subscriptions of ``base`` after all changes that have arrived at the path ``changes``.

    The winning change of an id (latest time, deletions first at ties) is a maximum, so the state
    store keeps one row per changed id whatever the order of arrival, and a late change never
    revives a deleted subscription.
    """
    checkpoint = f"{root}/subscription-state"
    feed = change_ops.valid_changes(file_stream(spark, changes, SUBSCRIPTION_UPDATES))
    keep_groups(feed.groupBy("subscription_id").agg(F.max(F.struct("updated_at", "_delete", *VALUES))), checkpoint)
    winner = f"winner: struct<{_WINNER}>"
    winners = stored_groups(spark, checkpoint, "subscription_id string", winner).select("subscription_id", "winner.*")
    kind = F.when(F.col("deleted"), "delete").otherwise("update").alias("change_type")
    return change_ops.merge_subscription_state(base, winners.select("subscription_id", *VALUES, "updated_at", kind))
