"""Bursts and follow-ups over made-up tickets that arrive late, in several runs of the same job."""

from __future__ import annotations

import datetime as dt

import pytest
from revpulse.streaming.follow_ups import stream_escalation_follow_ups
from tests.conftest import table

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 3, 30)


@pytest.fixture
def land(spark, tmp_path):
    """Adds one file of rows to a folder; the folder's path."""
    count = iter(range(100))

    def add(name, text):
        for file in _write(table(spark, name, text), tmp_path / f"written{next(count)}"):
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / f"{len(list((tmp_path / name).iterdir())):03}.parquet").write_bytes(file.read_bytes())
        return str(tmp_path / name)

    return add


def _write(df, path):
    df.coalesce(1).write.parquet(str(path))
    return path.glob("*.parquet")


def ticket(number, hours, account="A", escalated="false"):
    return f"T{number},{account},{(START + hours * HOUR).isoformat()},,,,,,{escalated}\n"


def change(number, hours, account="A"):
    return f"S{number},{account},,,,,,,,,,,,,{(START + hours * HOUR).isoformat()},update\n"


def bursts(df):
    return sorted(((r["burst_start"] - START) / HOUR, (r["burst_end"] - START) / HOUR, r["tickets"], r["escalated"]) for r in df.collect())


def follow_ups(df):
    return {r["ticket_id"]: (r["follow_up_type"], r["follow_up_id"], (r["follow_up_at"] - START) / HOUR) for r in df.collect()}


def test_earlier_follow_up_replaces_a_later_one(spark, land, tmp_path):
    tickets = land("support_tickets", ticket(1, 0, escalated="true") + ticket(2, 24) + ticket(3, 30, escalated="true") + ticket(4, 0, "", "true"))
    changes, root = land("subscription_updates", change(1, 0) + change(2, 54) + change(2, 54) + change(3, 54.5) + change(4, 1, "B")), str(tmp_path / "state")
    # A change at the ticket's own time is none that follows, one exactly a day later is.
    assert follow_ups(stream_escalation_follow_ups(spark, tickets, changes, root)) == {
        "T1": ("ticket", "T2", 24), "T3": ("subscription_change", "S2", 54),
    }
    land("support_tickets", ticket(5, 54))
    land("subscription_updates", change(9, 3))
    for _ in range(2):  # the second run finds nothing new
        assert follow_ups(stream_escalation_follow_ups(spark, tickets, changes, root)) == {
            "T1": ("subscription_change", "S9", 3), "T3": ("ticket", "T5", 54),
        }


def test_state_expires_only_with_a_limit(spark, land, tmp_path):
    tickets = land("support_tickets", ticket(1, 0, escalated="true"))
    changes = land("subscription_updates", change(1, 500, "B"))
    roots = {None: str(tmp_path / "all"), 24 * HOUR: str(tmp_path / "limited")}
    for lateness, root in roots.items():
        assert follow_ups(stream_escalation_follow_ups(spark, tickets, changes, root, lateness)) == {}
    land("support_tickets", ticket(2, 500, escalated="true"))
    for lateness, root in roots.items():  # both streams are now far past the first ticket's day
        stream_escalation_follow_ups(spark, tickets, changes, root, lateness)
    land("support_tickets", ticket(3, 600))
    land("subscription_updates", change(2, 1))
    found = [follow_ups(stream_escalation_follow_ups(spark, tickets, changes, root, lateness)) for lateness, root in roots.items()]
    assert found == [{"T1": ("subscription_change", "S2", 1)}, {}]
