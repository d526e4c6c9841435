"""Large steps of the stored models run once, with the same results."""

from __future__ import annotations

import os
import re

from revpulse.operators import facts, health
from revpulse.plans import jobs, reports
from revpulse.plans.jobs import build_models
from revpulse.plans.models import ModelSet
from tests.compare import differences, spark_rows
from tests.conftest import table


def test_monthly_usage_of_facts_counts_an_event_once(spark):
    """S1 is delivered twice, S2 belongs to the same account, S3 to two accounts."""
    rest = ",,,,,,,,,,,,\n"
    subs = table(spark, "subscriptions", "".join(s + rest for s in ("S1,A", "S1,A", "S2,A", "S3,A", "S3,B")))
    usage = table(spark, "feature_usage", (
        "U1,S1,2024-01-05,f,3,90,1,true\nU2,S1,2024-01-06,f,,10,,\nU3,S1,2024-02-01,f,5,1,0,false\n"
        ",S2,2024-01-07,f,7,30,2,true\nU4,S3,2024-01-08,f,1,20,0,true\nU5,S9,2024-01-08,f,1,20,0,true\n"
    ))
    stored = facts.usage_facts(usage, subs)
    expected = health.monthly_usage(stored)
    found = health.monthly_usage_of_facts(stored, subs).select(expected.columns)
    assert found.dtypes == expected.dtypes
    assert not differences(spark_rows(found), spark_rows(expected))
    counts = {(r["account_id"], r["report_month"].month): r["feature_events"] for r in found.collect()}
    assert counts == {("A", 1): 3, ("A", 2): 1, ("B", 1): 1}


def test_usage_moves_to_its_subscriptions_with_each_key_once(spark, capsys):
    """A usage row without a subscription stays, and one with a repeated subscription is repeated."""
    subs = table(spark, "subscriptions", "".join(s + ",,,,,,,,,,,,\n" for s in ("S1,A", "S1,A", ",B")))
    usage = table(spark, "feature_usage", "U1,S1,2024-01-05,f,3,90,1,true\nU2,,2024-01-05,f,3,90,1,true\nU3,S9,2024-01-05,f,3,90,1,true\n")
    stored = facts.usage_facts(usage, subs.hint("merge"))
    stored.explain("formatted")
    moved = [int(columns) for columns in re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert sorted(moved) == [2, len(usage.columns)]
    assert sorted((r["usage_id"], r["account_id"]) for r in stored.select("usage_id", "account_id").fillna("").collect()) == [
        ("U1", "A"), ("U1", "A"), ("U2", ""), ("U3", ""),
    ]


def test_staged_usage_is_deduplicated_once(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    build_models(ModelSet.at(spark, small, "2024-12-31"), "once")
    staged = spark.table("once_staging.stg_feature_usage")
    assert not any("feature_usage.parquet" in file for file in staged.inputFiles())  # not the raw rows again
    expected = reports.run_stage_feature_usage(spark, small)
    assert not differences(spark_rows(staged.select(expected.columns)), spark_rows(expected))


def test_builds_around_a_merge_share_deduplicated_usage(spark, data_dir):
    jobs.run_track_quality_runs(spark, os.path.join(data_dir, "sf0.001"), "2024-12-31", "shared")
    before, after = (set(spark.table(f"{prefix}_staging.stg_feature_usage").inputFiles()) for prefix in ("shared", "shared_merged"))
    assert before == after
