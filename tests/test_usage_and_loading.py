"""Usage summed before the join, CSV headers, ticket hours, late changes and empty references."""

from __future__ import annotations

import datetime as dt

import pytest

from revpulse.operators import facts, health, quality
from revpulse.sources.readers import load_csv
from revpulse.sources.schemas import columns_of
from revpulse.streaming.tickets import hourly_intake
from tests.conftest import frame


def test_usage_summed_before_the_join_equals_usage_facts(spark):
    usage = frame(
        spark,
        "usage_id string, subscription_id string, usage_date date, feature_name string, usage_count int, "
        "usage_duration_secs int, error_count int, is_beta_feature boolean",
        [
            (f"u{k}", s, dt.date(2024, 1 + k % 2, 3), "f", k if k % 3 else None, 50 * k, None if k < 4 else 1, k % 2 == 0)
            for k, s in enumerate(["once", "twice", "shared", "orphan", None] * 3)
        ],
    )
    subs = frame(
        spark,
        "subscription_id string, account_id string",
        [("once", "a"), ("twice", "a"), ("twice", "a"), ("shared", "a"), ("shared", "b"), ("orphan", None), (None, "c")],
    )
    direct = health.monthly_usage_of_owners(usage, subs)
    stored = facts.usage_facts(usage, subs)
    assert stored.count() == 15 + 3 + 3  # repeated subscriptions repeat their events
    expected = health.monthly_usage(stored).select(direct.columns)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, expected.collect()))


def test_csv_with_other_columns_fails(spark, tmp_path):
    names = columns_of("churn_events")
    row = {n: "" for n in names} | {"churn_event_id": "c1", "account_id": "a1", "feedback_text": '"two\nlines, ""quoted"""'}
    for file, order in (("good", names), ("bad", [names[1], names[0], *names[2:]])):
        (tmp_path / f"{file}.csv").write_text(",".join(order) + "\n" + ",".join(row[n] for n in order) + "\n")
    loaded = load_csv(spark, "churn_events", str(tmp_path / "good.csv")).collect()
    assert [(r["churn_event_id"], r["feedback_text"]) for r in loaded] == [("c1", 'two\nlines, "quoted"')]
    with pytest.raises(Exception, match="(?i)header"):
        load_csv(spark, "churn_events", str(tmp_path / "bad.csv")).collect()


def test_ticket_hours_ignore_the_session_time_zone(spark):
    tickets = frame(
        spark, "submitted_at timestamp_ntz, priority string, escalation_flag boolean", [(dt.datetime(2024, 3, 10, 2, 30), "low", True)]
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where 02:30 did not exist that day
    try:
        assert hourly_intake(tickets).first()["hour_start"] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_references_of_empty_tables_count_zero(spark):
    empty = frame(spark, "subscription_id string, account_id string", [])
    found = quality.check_undeclared_parents(dict.fromkeys(("feature_usage", "subscriptions", "support_tickets", "accounts"), empty))
    assert {tuple(r)[1:] for r in found.collect()} == {(0, 0, 0, 0)}
