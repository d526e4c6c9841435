"""What follows an escalated ticket: a join of two streams within a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revpulse.sources.schemas import SUBSCRIPTION_UPDATES, SUPPORT_TICKETS
from revpulse.streaming.common import file_stream, run_until_caught_up

WITHIN = "INTERVAL 24 HOURS"
FOLLOW_UP = "ticket_id string, account_id string, submitted_at timestamp_ntz, follow_up struct<at: timestamp_ntz, rank: int, id: string>"


def _instant(column: str) -> Column:
    """A time without zone as an event time, the same in every session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)))


def follow_up_pairs(tickets: DataFrame, later_tickets: DataFrame, changes: DataFrame, max_lateness: dt.timedelta | None = None) -> DataFrame:
    """Escalated tickets with every ticket and subscription change of the account in the next 24 hours.

    The inputs may be tables or streams; ``later_tickets`` is a second read of ``tickets``. With
    ``max_lateness``, a stream forgets rows that lie further behind than that and can match no more.
    Rows meet by account and day, so that an account with very many tickets is spread over its days.
    """
    escalated = tickets.where("escalation_flag AND account_id IS NOT NULL").select(
        "ticket_id", "account_id", "submitted_at", _instant("submitted_at").alias("asked")
    )
    follow_ups = later_tickets.select(
        F.col("account_id").alias("owner"), F.col("submitted_at").alias("at"), F.lit(0).alias("rank"), F.col("ticket_id").alias("id")
    ).unionByName(changes.select(
        F.col("account_id").alias("owner"), F.col("updated_at").alias("at"), F.lit(1).alias("rank"), F.col("subscription_id").alias("id")
    )).where("owner IS NOT NULL").withColumn("came", _instant("at"))
    if max_lateness is not None:
        delay = f"{max_lateness // dt.timedelta(microseconds=1)} microseconds"
        escalated, follow_ups = escalated.withWatermark("asked", delay), follow_ups.withWatermark("came", delay)
    day = F.to_date("submitted_at")
    escalated = escalated.withColumn("day", F.explode(F.array(day, F.date_add(day, 1))))
    follow_ups = follow_ups.withColumn("on_day", F.to_date("at"))
    close = F.expr(f"account_id = owner AND day = on_day AND came > asked AND came <= asked + {WITHIN}")
    return escalated.join(follow_ups, close).select(
        "ticket_id", "account_id", "submitted_at", F.struct("at", "rank", "id").alias("follow_up")
    )


def earliest_follow_ups(pairs: DataFrame) -> DataFrame:
    """The first follow-up of each ticket; at equal times a ticket goes before a change, then the smaller id."""
    return pairs.groupBy("ticket_id", "account_id", "submitted_at").agg(F.min("follow_up").alias("follow_up"))


def stream_escalation_follow_ups(
    spark: SparkSession, tickets: str, changes: str, root: str, max_lateness: dt.timedelta | None = None
) -> DataFrame:
    """The first follow-up of every escalated ticket that has arrived, kept current from both paths.

    Spark checkpoints both streams and the rows that may still match below ``root``. Each micro-batch
    adds the earliest follow-ups it finds as a partition of its own, which a repeated batch replaces; the
    result takes the earliest over all batches, so a late arrival takes the place of a later follow-up.
    """
    found = f"{root}/follow-ups"
    spark.createDataFrame([], FOLLOW_UP + ", batch bigint").write.partitionBy("batch").mode("append").parquet(found)

    def add(pairs: DataFrame, batch: int) -> None:
        earliest_follow_ups(pairs).withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(found)

    first, second = (file_stream(spark, tickets, SUPPORT_TICKETS) for _ in range(2))
    pairs = follow_up_pairs(first, second, file_stream(spark, changes, SUBSCRIPTION_UPDATES), max_lateness)
    run_until_caught_up(pairs, add, f"{root}/follow-ups-stream", stateful=True)
    return earliest_follow_ups(spark.read.schema(FOLLOW_UP).parquet(found)).select(
        "ticket_id", "account_id", "submitted_at",
        F.when(F.col("follow_up.rank") == 0, "ticket").otherwise("subscription_change").alias("follow_up_type"),
        F.col("follow_up.id").alias("follow_up_id"), F.col("follow_up.at").alias("follow_up_at"),
    )
