"""As-of joins at ties and edges, and subtotals with missing values; all rows are made up."""

from __future__ import annotations

from decimal import Decimal as D

from revpulse.operators.asof import asof_join, ticket_plan_and_revenue
from revpulse.operators.revenue_cube import mrr_cube
from tests.conftest import frame, table

TICKETS = """
T0,A,2023-12-31T23:59:59,,,,,,
T1,A,2024-01-05T00:00:00,,,,,,
T2,A,2024-03-10T12:00:00,,,,,,
T3,A,2024-03-10T12:00:01,,,,,,
T4,A,2024-06-30T23:59:59,,,,,,
T5,A,2024-07-01T00:00:00,,,,,,
T6,,2024-03-10T12:00:00,,,,,,
T7,X,2024-03-10T12:00:00,,,,,,
"""
SUBSCRIPTIONS = """
S1,A,2024-01-01,2024-07-01,Basic,1,10.00,,false,,,,,
S1,A,2024-01-01,2024-07-01,Basic,1,10.00,,false,,,,,
S2,A,2024-01-01,,Pro,1,0.00,,false,,,,,
S3,A,2024-01-01,,Pro,1,99.00,,true,,,,,
"""
CHANGES = """
S4,A,2024-02-01,,Pro,1,20.00,,false,,,,,,2024-03-10T12:00:00,insert
S4,A,2024-02-01,,Pro,1,20.00,,false,,,,,,2024-03-10T12:00:01,DELETE
S4,A,2024-02-01,,Enterprise,1,70.00,,false,,,,,,2024-03-10T12:00:01,update
"""


def test_tickets_see_the_plan_in_force(spark):
    found = ticket_plan_and_revenue(
        table(spark, "support_tickets", TICKETS), table(spark, "subscriptions", SUBSCRIPTIONS), table(spark, "subscription_updates", CHANGES)
    )
    assert {r["ticket_id"]: tuple(r)[3:] for r in found.collect()} == {
        "T0": (None, 0, D("0.00")),  # before the first subscription
        "T1": ("Basic", 1, D("10.00")),
        "T2": ("Pro", 2, D("30.00")),  # a change at that very instant counts
        "T3": ("Basic", 1, D("10.00")),  # of tied changes the deletion wins
        "T4": ("Basic", 1, D("10.00")),
        "T5": (None, 0, D("0.00")),  # the end date itself is out
        "T6": (None, 0, D("0.00")),
        "T7": (None, 0, D("0.00")),
    }


def test_state_is_carried_over_months(spark):
    left = frame(spark, "k string, t timestamp_ntz, n int", [])
    rows = "('a','2020-01-01',1),('a','2024-05-05',2),('a','2019-12-31',3),(NULL,'2024-05-05',4),('a',NULL,5),('b','2024-05-05',6),('a','2024-05-05',2)"
    left = left.unionByName(spark.sql(f"SELECT k, CAST(t AS timestamp_ntz) t, n FROM VALUES {rows} AS v(k, t, n)"))
    known = "('a','2020-01-01','x',1),('a','2020-01-01','y',NULL),('a','2021-01-01',NULL,7),(NULL,'2020-01-01','z',1),('a',NULL,'z',1)"
    right = spark.sql(f"SELECT k, CAST(t AS timestamp_ntz) at, v, w FROM VALUES {known} AS v(k, t, v, w)")
    found = sorted((r["n"], r["v"], r["w"]) for r in asof_join(left, right, "k", "t", "at", ["v", "w"]).collect())
    assert found == [(1, "y", None), (2, None, 7), (2, None, 7), (3, None, None), (4, None, None), (5, None, None), (6, None, None)]
    assert asof_join(left.limit(0), right, "k", "t", "at", ["v"]).count() == 0


def test_missing_values_are_no_totals(spark):
    spine = frame(spark, "report_month string, account_id string, plan_tier string, mrr_amount decimal(18,2)", [
        ("m", "A", "Pro", D(1)), ("m", "A", "Basic", D(2)), ("m", "A", "Basic", D(4)), ("m", None, None, D(8)), ("m", "B", "Pro", D(16)),
    ])
    accounts = frame(spark, "account_id string, industry string, country string", [("A", None, "DE"), ("B", "Ed", "DE")])
    rows = {tuple(r)[1:7]: tuple(r)[7:] for r in mrr_cube(spine, accounts).collect()}
    assert rows[True, True, True, None, None, None] == (5, 2, D("31.00"))
    assert rows[False, True, True, None, None, None] == (4, 1, D("15.00"))  # both accounts' industries are missing
    assert rows[True, True, False, None, None, "Pro"] == (2, 2, D("17.00"))
    assert rows[True, False, True, None, "DE", None] == (4, 2, D("23.00"))
    assert rows[False, False, False, None, "DE", "Basic"] == (2, 1, D("6.00"))
    assert sum(all(k[:3]) for k in rows) == 1 and len(rows) == len({(k, v) for k, v in rows.items()})
