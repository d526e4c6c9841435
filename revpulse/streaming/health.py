"""Streaming account health from the usage and ticket streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.operators import facts, health
from revpulse.sources.schemas import SUPPORT_TICKETS, columns_of
from revpulse.streaming.common import file_stream, keep_winners
from revpulse.streaming.usage import stream_usage_monthly


def _each_once(tickets: DataFrame) -> DataFrame:
    columns = columns_of("support_tickets")
    return tickets.groupBy("ticket_id").agg(F.max(F.struct(*columns[1:])).alias("ticket")).select("ticket_id", "ticket.*")


def stream_tickets(spark: SparkSession, tickets: str, root: str) -> DataFrame:
    """Every ticket that has arrived at the path ``tickets``, once."""
    return keep_winners(file_stream(spark, tickets, SUPPORT_TICKETS), "ticket_id", _each_once, f"{root}/tickets")


def stream_account_health(spark: SparkSession, usage: str, tickets: str, subs: DataFrame, root: str) -> DataFrame:
    """Account-month health scores of all usage and tickets so far.

    Both streams keep the rows that count, where late rows of any age and repeated deliveries take
    their places; the scores follow from them by the batch rules.
    """
    support = health.monthly_support(facts.ticket_facts(stream_tickets(spark, tickets, root)))
    return health.health_scorecard(stream_usage_monthly(spark, usage, subs, root), support).select(
        "account_id", "report_month", "feature_events", "support_tickets_count", "health_score", "health_tier"
    )
