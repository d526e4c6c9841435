"""Streaming ticket intake per hour and priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.functions.text import normalized_label
from revpulse.sources.schemas import SUPPORT_TICKETS
from revpulse.streaming.common import file_stream, keep_groups, stored_groups


def hourly_intake(tickets: DataFrame) -> DataFrame:
    """Tickets and escalations per hour of submission and normalised priority."""
    at = F.col("submitted_at")
    # Built from its fields, so that no time zone's missing or repeated hour can shift it.
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    return tickets.groupBy(
        hour.alias("hour_start"),
        normalized_label("priority").alias("priority"),
    ).agg(F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("escalation_flag")).alias("escalated"))


def stream_ticket_hourly(spark: SparkSession, tickets: str, root: str) -> DataFrame:
    """The hourly intake of all tickets that have arrived at the path ``tickets``, however late.

    The state store keeps the running counts, so its size is bounded by hours times priorities.
    """
    checkpoint = f"{root}/ticket-hourly"
    keep_groups(hourly_intake(file_stream(spark, tickets, SUPPORT_TICKETS)), checkpoint)
    return stored_groups(spark, checkpoint, "hour_start timestamp_ntz, priority string", "tickets bigint, escalated bigint")
