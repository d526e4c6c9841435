"""Monthly revenue by industry, country and plan, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.operators.revenue import MONEY

DIMENSIONS = {"industry": "all_industries", "country": "all_countries", "plan_tier": "all_plans"}


def mrr_cube(spine: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, subscriptions and accounts of each month for every subset of the three dimensions.

    In a subtotal the columns left out are NULL and their flags ``all_...`` true; where the flag is
    false, NULL stands for missing values. ``spine`` holds one row per subscription and month.

    The spine shrinks to a row per account, plan and month first. An account has one industry and
    country, so rows of that grain count accounts within plans, and rows without the plan count them
    across plans. No subtotal needs a distinct count.
    """
    owners = accounts.where("account_id IS NOT NULL").select("account_id", "industry", "country")
    sums = [F.sum("subscriptions").alias("subscriptions"), F.sum("mrr").alias("mrr")]
    by_plan = (
        spine.groupBy("report_month", "account_id", "plan_tier")
        .agg(F.count("*").alias("subscriptions"), F.sum("mrr_amount").alias("mrr"))
        .join(owners, "account_id", "left")
    )
    by_account = by_plan.groupBy("report_month", "account_id", "industry", "country").agg(*sums)
    return _subtotals(by_plan, ["industry", "country"], ["plan_tier"], sums).unionByName(
        _subtotals(by_account, ["industry", "country"], [], sums)
    )


def _subtotals(rows: DataFrame, varied: list[str], fixed: list[str], sums: list) -> DataFrame:
    """Every subset of ``varied``, each together with the month and all of ``fixed``."""
    always = [F.col(c) for c in ("report_month", *fixed)]
    a, b = (F.col(c) for c in varied)
    sets = [[*always, a, b], [*always, a], [*always, b], always]
    grouped = rows.groupingSets(sets, *always, a, b).agg(
        *(F.grouping(c).cast("boolean").alias(DIMENSIONS[c]) for c in varied), F.count("account_id").alias("accounts"), *sums
    )
    missing = [c for c in DIMENSIONS if c not in varied + fixed]
    for column in missing:
        grouped = grouped.withColumn(column, F.lit(None).cast("string"))
    flags = [
        F.col(flag) if c in varied else F.lit(c in missing).alias(flag) for c, flag in DIMENSIONS.items()
    ]
    return grouped.select(
        "report_month", *flags, *DIMENSIONS, "subscriptions", "accounts", F.col("mrr").cast(MONEY).alias("mrr")
    )
