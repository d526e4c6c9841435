"""Jobs: schema enforcement, replaced tables, CSV loading, and streams that resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revpulse.operators import quality
from revpulse.plans import jobs
from revpulse.plans.models import ModelSet
from revpulse.sources.readers import SchemaMismatch, load_csv
from revpulse.sources.schemas import columns_of
from revpulse.sources.warehouse import append_rows, replace_parts, replace_table
from revpulse.streaming.tickets import stream_ticket_hourly
from revpulse.streaming.usage import stream_usage_dedup
from tests.compare import differences, spark_rows
from tests.conftest import frame


def test_load_rejects_a_mismatched_table(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    bad = tempfile.mkdtemp(prefix="revpulse-bad-")
    for name in jobs.RAW_TABLES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "churn_events":
            table = table.drop(["feedback_text"])
        pq.write_table(table, os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="churn_events"):
        jobs.run_load_raw_sources(spark, bad, "bad_load")
    assert not spark.catalog.databaseExists("bad_load_raw")


def test_rerun_replaces_tables(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        loaded = {r["table_name"]: r["row_count"] for r in jobs.run_load_raw_sources(spark, src, "rerun").collect()}
        assert loaded["accounts"] == spark.newSession().table("rerun_raw.accounts").count() == pq.read_table(f"{src}/accounts.parquet").num_rows


def test_tables_survive_a_failed_write(spark):
    good = spark.range(5).selectExpr("id", "id % 2 AS part")
    replace_table(good, "writes.whole")
    replace_parts(good, "writes.parts", "part")
    bad = good.selectExpr("id", "part + CAST(raise_error('stop') AS bigint) AS part")
    with pytest.raises(Exception, match="stop"):
        replace_table(bad, "writes.whole")
    with pytest.raises(Exception, match="stop"):
        replace_parts(bad, "writes.parts", "part", [0, 1])
    assert spark.table("writes.whole").count() == spark.table("writes.parts").count() == 5
    # Part 0 is computed from the table itself, part 1 loses its last row and disappears.
    replace_parts(spark.table("writes.parts").where("part = 0").selectExpr("id + 10 AS id", "part"), "writes.parts", "part", [0, 1])
    assert sorted(map(tuple, spark.table("writes.parts").collect())) == [(10, 0), (12, 0), (14, 0)]
    for _ in range(2):
        appended = append_rows(good, "writes.log")
    assert appended.count() == 10


CSV = {
    "accounts": 'account_id,account_name,industry,country,signup_date,referral_source,plan_tier,seats,is_trial,churn_flag\n'
    'A1,"Two\nlines, ""quoted""",,"",2024-01-31,"  spaced  ",Pro,5,true,\nA2,,"x",DE,,,,,,false\n',
}


def test_csv_keeps_empty_text_apart_from_missing(spark, tmp_path):
    """Made-up accounts with quotes, line breaks, outer spaces and both kinds of nothing."""
    (tmp_path / "accounts.csv").write_text(CSV["accounts"])
    rows = [tuple(r) for r in load_csv(spark, "accounts", str(tmp_path / "accounts.csv")).collect()]
    assert rows == [
        ("A1", 'Two\nlines, "quoted"', None, "", dt.date(2024, 1, 31), "  spaced  ", "Pro", 5, True, None),
        ("A2", None, "x", "DE", None, None, None, None, None, False),
    ]


def test_csv_load_fails_whole_and_names_the_file(spark, tmp_path, data_dir):
    for name in jobs.MODEL_SOURCES:
        header = ",".join(columns_of(name)) + "\n"
        (tmp_path / f"{name}.csv").write_text(CSV.get(name, header))
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.load_csv_sources(spark, str(tmp_path), "csv").collect()}
    assert found["accounts", "account_name"] == (2, 1, 19) and found["accounts", "country"] == (2, 0, 2)
    assert found["accounts", "seats"] == (2, 1, None) and found["churn_events", "feedback_text"] == (0, 0, None)
    for broken in (CSV["accounts"].replace("Pro,5", "Pro,five"), CSV["accounts"].replace("industry,country", "country,industry")):
        (tmp_path / "accounts.csv").write_text(broken)
        with pytest.raises(ValueError, match="accounts.csv"):
            jobs.load_csv_sources(spark, str(tmp_path), "csv")
        assert spark.table("csv_raw.accounts").count() == 2


def _land(folder: str, index: int, rows: list[dict], schema: pa.Schema) -> None:
    path = os.path.join(folder, f"batch-{index:04d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    stamp = dt.datetime(2030, 1, 1).timestamp() + index
    os.utime(path, (stamp, stamp))


USAGE_SCHEMA = pa.schema(
    [
        ("usage_id", pa.string()),
        ("subscription_id", pa.string()),
        ("usage_date", pa.date32()),
        ("feature_name", pa.string()),
        ("usage_count", pa.int32()),
        ("usage_duration_secs", pa.int32()),
        ("error_count", pa.int32()),
        ("is_beta_feature", pa.bool_()),
    ]
)


def _usage(uid, day, count):
    return {
        "usage_id": uid, "subscription_id": "s1", "usage_date": day, "feature_name": "f", "usage_count": count,
        "usage_duration_secs": 1, "error_count": 0, "is_beta_feature": False,
    }


def test_dedup_stream_resumes_and_lets_late_winners_replace(spark):
    landing = tempfile.mkdtemp(prefix="revpulse-landing-")
    root = tempfile.mkdtemp(prefix="revpulse-root-")
    d = dt.date
    _land(landing, 0, [_usage("u1", d(2024, 1, 5), 1), _usage("u2", d(2024, 1, 5), 1), _usage(None, d(2024, 1, 1), 1)], USAGE_SCHEMA)
    first = {r["usage_id"]: r["usage_date"] for r in stream_usage_dedup(spark, landing, root).collect()}
    assert first == {"u1": d(2024, 1, 5), "u2": d(2024, 1, 5), None: d(2024, 1, 1)}
    # A later file re-delivers u1 with a later date and u2 with an earlier one.
    _land(landing, 1, [_usage("u1", d(2024, 2, 1), 7), _usage("u2", d(2023, 12, 1), 9), _usage(None, d(2024, 3, 1), 1)], USAGE_SCHEMA)
    second = {r["usage_id"]: (r["usage_date"], r["usage_count"]) for r in stream_usage_dedup(spark, landing, root).collect()}
    assert second == {"u1": (d(2024, 2, 1), 7), "u2": (d(2024, 1, 5), 1), None: (d(2024, 3, 1), 1)}
    # Running again with nothing new changes nothing.
    third = {r["usage_id"]: (r["usage_date"], r["usage_count"]) for r in stream_usage_dedup(spark, landing, root).collect()}
    assert third == second


TICKET_SCHEMA = pa.schema(
    [
        ("ticket_id", pa.string()),
        ("account_id", pa.string()),
        ("submitted_at", pa.timestamp("us")),
        ("closed_at", pa.timestamp("us")),
        ("resolution_time_hours", pa.decimal128(10, 2)),
        ("priority", pa.string()),
        ("first_response_time_minutes", pa.int32()),
        ("satisfaction_score", pa.int32()),
        ("escalation_flag", pa.bool_()),
    ]
)


def _ticket(tid, at, priority, escalated):
    return {
        "ticket_id": tid, "account_id": "a", "submitted_at": at, "closed_at": None, "resolution_time_hours": None,
        "priority": priority, "first_response_time_minutes": 1, "satisfaction_score": None, "escalation_flag": escalated,
    }


def test_hourly_stream_counts_late_rows(spark):
    landing = tempfile.mkdtemp(prefix="revpulse-landing-")
    root = tempfile.mkdtemp(prefix="revpulse-root-")
    t = dt.datetime
    _land(landing, 0, [_ticket("t1", t(2024, 5, 1, 9, 5), "High", True), _ticket("t2", t(2024, 5, 1, 9, 50), " high", False)], TICKET_SCHEMA)
    stream_ticket_hourly(spark, landing, root)
    # Weeks later a ticket for the same hour arrives, plus one with no priority.
    _land(landing, 1, [_ticket("t3", t(2024, 5, 1, 9, 59), "HIGH", True), _ticket("t4", t(2024, 6, 1, 0, 0), None, False)], TICKET_SCHEMA)
    got = {(r["hour_start"], r["priority"]): (r["tickets"], r["escalated"]) for r in stream_ticket_hourly(spark, landing, root).collect()}
    assert got == {(t(2024, 5, 1, 9), "high"): (3, 2), (t(2024, 6, 1, 0), None): (1, 0)}


def test_quality_runs_and_named_layers(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    first = jobs.run_quality_report(spark, odd, "2024-12-31", "named").collect()
    tracked = jobs.run_track_quality_runs(spark, odd, "2024-12-31", "named")
    assert {tuple(r)[:4] for r in first} == {tuple(r)[:4] for r in tracked.drop("failures_after", "status").collect()}
    other = spark.newSession()
    history = other.table("named_quality.runs").where("as_of = DATE'2024-12-31'")
    assert len(first) == 49 and history.groupBy("run_id").count().where("count = 49").count() == 3
    # Stored views and tables have the rows and columns of the models, for sessions that didn't build them.
    models = ModelSet.at(spark, odd, "2024-12-31")
    for name in ("stg_accounts", "stg_subscriptions", "stg_feature_usage", "usage_facts", "subscription_spine"):
        assert not differences(spark_rows(other.table(jobs.relation("named", name))), spark_rows(getattr(models, name))), name


def test_report_comparison(spark):
    ddl = "model_name string, check_type string, column_name string, failures bigint, passed boolean"
    before, after = (frame(spark, ddl, [("m", "unique", str(i), n, n == 0) for i, n in enumerate(run)]) for run in ([0, 0, 2, 2], [0, 1, 0, 3]))
    assert [r["status"] for r in quality.compare_reports(before, after).orderBy("column_name").collect()] == ["passing", "broken", "fixed", "failing"]
