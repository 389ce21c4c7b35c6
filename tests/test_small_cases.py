"""Selections, rejects, checks and reports on a few rows each, all made up for the tests."""

import datetime as dt
from decimal import Decimal

from roundtrip.operators import flatten as fl
from roundtrip.operators import matching as mt
from roundtrip.operators import quality as qa
from roundtrip.operators import reports as rp
from roundtrip.schemas import ORDER_STREAM
from test_golden import at, order, row
from test_matching import FILL_SCHEMA, T, fill


def selected(spark, versions, from_date="2026-03-01"):
    """Candidates of (order, polled time) pairs."""
    stream = spark.createDataFrame([row(o, polled) for o, polled in versions], ORDER_STREAM)
    return fl.select_candidates(fl.flatten_orders(stream), from_date)


def test_earliest_qualifying_version_of_an_order_is_taken(spark):
    def fill_at(price, **other):
        return {**order("o", at(3, 2, 9), "X", "buy_to_open", 1, price), **other}

    versions = [(fill_at(9.0, status="partially_filled"), at(3, 2, 9)), (fill_at(2.0), at(3, 2, 11)), (fill_at(1.0), at(3, 2, 10)),
                (order("old", at(2, 28, 23, 59), "X", "buy_to_open", 1, 1.0), at(3, 2, 9)),
                (order("first", at(3, 1, 0), "X", "buy_to_open", 1, 1.0), at(3, 2, 9)),
                (order("s", at(3, 2, 9), "X", "sell_to_close", 1, status="new", otype="stop", stop=5.0), at(3, 3, 9)),
                (order("s", at(3, 2, 9), "X", "sell_to_close", 1, status="canceled", otype="stop", stop=6.0), at(3, 4, 9)),
                (order("l", at(3, 2, 9), "X", "sell_to_close", 1, status="new", otype="stop_limit", stop=5.0), at(3, 3, 9))]
    chosen = selected(spark, versions)
    assert {(r.execution_id, r.filled_avg_price) for r in fl.fills_of(chosen).collect()} == {("o", 1.0), ("first", 1.0)}
    assert [(r.id, r.stop_price, r.status) for r in fl.stops_of(chosen).collect()] == [("s", 5.0, "new")]
    # Selecting in parts and merging gives the same.
    parts = selected(spark, versions[:2]).unionByName(selected(spark, versions[2:]))
    assert sorted(map(str, fl.merge_candidates(parts).collect())) == sorted(map(str, chosen.collect()))


def test_rejects_have_a_reason(spark):
    rows = [fill("a", T(2, 9), "X", "buy_to_open", 1), fill("b", T(2, 9), "Y", "sell_to_close", 1), fill("c", T(2, 9), "X", "BUY_TO_OPEN", 1)]
    fills = spark.createDataFrame(rows, FILL_SCHEMA)
    assigned = mt.assign_trade_ids(fl.classify_intent(fills), checkpoint=False)
    assert {(r.execution_id, r.reason) for r in mt.unmatched_fills(fills, assigned).collect()} == {
        ("b", "close_without_open"), ("c", "unknown_intent")}
    stops = spark.createDataFrame([("A1", s, T(2, 9, i), Decimal(1), "X") for i, s in enumerate(("s1", "s2"))],
                                  "account_number string, id string, created_at timestamp, qty decimal(28,9), symbol string")
    left = mt.unmatched_stops(mt.allocated_stops(stops, mt.entry_capacity(assigned))).collect()
    assert [(r.id, r.reason) for r in left] == [("s2", "no_open_capacity")]


def test_quality_checks_name_the_fault(spark):
    stops = spark.createDataFrame(
        [("s", None, 1.0, "A1", 1), ("s", T(2, 9), None, "A2", 1), ("t", T(2, 9), None, "A2", None)],
        "id string, created_at timestamp, stop_price double, account_number string, trade_id long").selectExpr(
            "*", "1 qty", "'X' symbol", "'buy' side", "'stop' type")
    snapshots = spark.createDataFrame([("A1", dt.date(2026, 3, 2))] * 2 + [("A1", None)], "account_number string, date date")
    tables = {"stop_orders": stops, "account_snapshots": snapshots}
    assert {tuple(r) for r in qa.check_unique(tables).collect()} == {
        ("stop_orders", "s", 2), ("account_snapshots", "A1|2026-03-02", 2)}
    nulls = {r.column_name: r.null_count for r in qa.check_not_null(tables).collect()}
    assert {name: n for name, n in nulls.items() if n} == {"created_at": 1, "stop_price": 2, "trade_id": 1}
    assert {tuple(r) for r in qa.check_account_refs(tables, snapshots.select("account_number")).collect()} == {("stop_orders", "A2", 2)}


def test_trades_opened_at_one_instant_count_each_other(spark):
    """Two trades opened together count four; reports by week follow ISO years, those by month are sorted."""
    rows = [("A1", 1, T(2, 9), 2.0), ("A2", 1, T(2, 9), -1.0), ("A1", 2, T(2, 10), 3.0), ("A1", 3, None, 3.0),
            ("A1", 4, dt.datetime(2026, 12, 31), 1.0), ("A1", 5, dt.datetime(2027, 1, 3), 1.0), ("A1", 6, dt.datetime(2027, 1, 4), 1.0),
            ("A1", 7, dt.datetime(2026, 2, 2), 1.0)]
    view = spark.createDataFrame(rows, "account_number string, trade_id long, date_opened timestamp, risk_reward double").selectExpr(
        "*", "0.5D risk_per_trade", "risk_reward / 100 return_pct")
    counts = {r.date_opened: (r.winning_trades, r.nr_of_trades) for r in rp.trade_count(view).collect()}
    assert counts[T(2, 9)] == (1, 2) and counts[T(2, 10)] == (1, 1) and None not in counts
    counted = rp.trades_with_counts(view)
    day = {str(r.day): r for r in rp.daily_performance(counted).collect()}["2026-03-02"]
    assert (day.nr_of_trades, day.accuracy) == (5, 3 / 5)
    exact = {str(r.day): r for r in rp.daily_performance_exact(view).collect()}["2026-03-02"]
    assert (exact.nr_of_trades, exact.accuracy) == (3, 2 / 3)
    weekly = rp.weekly_performance(counted)
    assert {r.week: r.nr_of_trades for r in weekly.collect()} == {"202606": 1, "202610": 5, "202653": 2, "202701": 1}
    assert {r.year: r.avg_nr_of_trades for r in rp.avg_performance_week(weekly).collect()} == {"2026": 8 / 3, "2027": 1.0}
    assert [r.month for r in rp.monthly_performance(counted).collect()] == ["202602", "202603", "202612", "202701"]
    assert [(r.month, r.nr_of_trades) for r in rp.monthly_performance_exact(view).collect()] == [
        ("202602", 1), ("202603", 3), ("202612", 1), ("202701", 2)]
    by_account = {(r.account_number, r.month): r.nr_of_trades for r in rp.monthly_performance_by_account(view).collect()}
    assert by_account["A1", "202603"] == 2 and by_account["A2", "202603"] == 1
