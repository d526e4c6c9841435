"""Support service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.functions.numeric import half_up_ratio
from revpulse.functions.text import normalized_label


def ticket_resolution_by_priority(ticket_facts: DataFrame) -> DataFrame:
    """Per ticket month and normalised priority: volume, open tickets, median first
    response, mean resolution hours, escalations and very slow tickets.

    The exact median keeps a counter per distinct response time in each group, which
    is bounded by the range of minutes, not by the number of tickets.
    """
    hours = F.col("resolution_time_hours")
    grouped = ticket_facts.withColumn("priority", normalized_label("priority")).groupBy("ticket_month", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
        F.median("first_response_time_minutes").cast("double").alias("median_first_response_minutes"),
        F.sum(hours).alias("_hours"),
        F.count(hours).alias("_n"),
        F.count_if(F.col("escalation_flag")).alias("escalated_tickets"),
        F.count_if(F.col("resolution_speed_tier") == "very_slow").alias("very_slow_tickets"),
    )
    return grouped.select(
        "ticket_month",
        "priority",
        "tickets",
        "open_tickets",
        "median_first_response_minutes",
        half_up_ratio("_hours", "_n", 2).alias("avg_resolution_hours"),
        "escalated_tickets",
        "very_slow_tickets",
    )
