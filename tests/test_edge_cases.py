"""Edge cases of the revenue rules, each on its own data."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from revpulse.operators import quality, revenue, staging
from tests.conftest import table

D = dt.date


def _sub(i, acc, start, end, mrr, trial="false"):
    return f"s{i},{acc},{start},{end},Pro,1,{mrr},{mrr * 12},{trial},false,false,false,monthly,true"


def _movements(spark, subs_csv, churn_csv="", as_of="2024-06-15", max_months=None):
    subs = table(spark, "subscriptions", subs_csv)
    churn = table(spark, "churn_events", churn_csv)
    return {
        (r["report_month"], r["account_id"]): (r["movement_type"], r["mrr_change"])
        for r in revenue.mrr_movements(subs, churn, as_of, max_months).collect()
    }


def test_empty_month_is_not_reported(spark):
    subs = "\n".join([_sub(1, "a", "2024-01-01", "2024-02-01", 100), _sub(2, "a", "2024-03-01", "2024-04-01", 100)])
    moves = _movements(spark, subs)
    assert moves == {
        (D(2024, 1, 1), "a"): ("new", Decimal("100.00")),
        (D(2024, 3, 1), "a"): ("reactivation", Decimal("100.00")),
    }
    s = table(spark, "subscriptions", subs)
    summary = revenue.mrr_summary(revenue.mrr_waterfall(revenue.mrr_movements(s, table(spark, "churn_events", ""), "2024-06-15")),
                                  revenue.ending_mrr(s, "2024-06-15"))
    broken = quality.check_waterfall_balances(summary).collect()
    assert [(r["report_month"], r["discrepancy"]) for r in broken] == [(D(2024, 3, 1), Decimal("100.00"))]


def test_long_history_and_month_cap(spark):
    subs = table(spark, "subscriptions", _sub(1, "a", "2010-01-01", "", 50))
    assert revenue.subscription_spine(subs, "2024-06-15").count() == 174
    assert revenue.subscription_spine(subs, "2024-06-15", max_months=100).count() == 100
    assert revenue.month_calendar(subs, "2024-06-15", max_months=100).count() == 100
    assert revenue.account_monthly_mrr(subs, "2024-06-15", max_months=100).count() == 100


def test_future_end_extends_and_open_rows_fall(spark):
    subs = "\n".join([_sub(1, "a", "2024-01-01", "", 100), _sub(2, "b", "2024-01-01", "2024-09-10", 100)])
    moves = _movements(spark, subs)
    assert moves[(D(2024, 7, 1), "a")] == ("contraction", Decimal("-100.00"))
    assert (D(2024, 9, 1), "b") not in moves  # nobody pays in September


def test_bad_ranges_give_no_rows(spark):
    subs = table(
        spark,
        "subscriptions",
        "\n".join([_sub(1, "a", "2024-03-01", "2024-01-01", 100), _sub(2, "a", "", "2024-05-01", 100)]),
    )
    assert revenue.subscription_spine(subs, "2024-06-15").count() == 0
    assert revenue.mrr_movements(subs, table(spark, "churn_events", ""), "2024-06-15").count() == 0


def test_even_swap_is_no_movement(spark):
    subs = "\n".join([_sub(1, "a", "2024-01-01", "2024-03-01", 100), _sub(2, "a", "2024-03-01", "", 100)])
    # March swaps one subscription for another of equal MRR; July has no payer at all.
    assert set(_movements(spark, subs)) == {(D(2024, 1, 1), "a")}


def test_early_churn_event_is_contraction(spark):
    subs = "\n".join([_sub(1, "a", "2024-01-01", "2024-03-01", 100), _sub(2, "b", "2024-01-01", "", 50)])
    churn = "c1,a,2024-02-10,pricing,0,false,false,false,"
    assert _movements(spark, subs, churn)[(D(2024, 3, 1), "a")] == ("contraction", Decimal("-100.00"))


def test_tied_duplicates_pick_the_same_winner_under_any_partitioning(spark):
    usage = table(
        spark,
        "feature_usage",
        "\n".join(
            [
                "u1,s1,2024-01-05,f,10,5,0,false",
                "u1,s1,2024-01-05,f,3,5,0,false",
                "u1,s1,2024-01-05,f,3,5,0,false",
                ",s2,2024-01-01,f,1,1,0,false",
                ",s2,2024-01-09,f,2,1,0,false",
                "u2,s1,,f,1,1,0,false",
                "u2,s1,2024-02-01,f,1,1,0,false",
            ]
        ),
    )
    expected = sorted(map(tuple, staging.stage_feature_usage(usage).collect()), key=str)
    for n in (1, 3, 7):
        again = sorted(map(tuple, staging.stage_feature_usage(usage.repartition(n)).collect()), key=str)
        assert again == expected
    kept = {r[0]: r for r in expected}
    assert kept["u1"][4] == 3 and kept[None][2] == D(2024, 1, 9) and kept["u2"][2] is None


def test_empty_input_keeps_schema(spark):
    subs = table(spark, "subscriptions", "")
    churn = table(spark, "churn_events", "")
    moves = revenue.mrr_movements(subs, churn, "2024-06-15")
    assert moves.count() == 0
    assert moves.columns == [
        "report_month", "account_id", "current_mrr", "previous_mrr", "mrr_change", "has_churn_event",
        "first_active_month", "movement_type",
    ]
    assert revenue.ending_mrr(subs, "2024-06-15").count() == 0
