"""Lots matched first in, first out, and what is derived from them. All fills are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roundtrip.operators import equity as eq
from roundtrip.operators.flatten import classify_intent
from roundtrip.operators.lots import matched_lots, open_risk, realised_lots
from roundtrip.operators.matching import positions
from test_matching import FILL_SCHEMA, T, fill


def lots_of(spark, rows, **settings):
    return matched_lots(classify_intent(spark.createDataFrame(rows, FILL_SCHEMA)), **settings)


def test_closes_take_the_earliest_open_quantity(spark):
    rows = [fill("o1", T(2, 10), "X", "buy_to_open", 10, 100.0), fill("o2", T(3, 10), "X", "buy_to_open", 5, 110.0),
            fill("c1", T(3, 23, 59), "X", "sell_to_close", 12, 120.0),
            fill("c2", T(5, 0), "X", "sell_to_close", 6, 90.0),  # 3 of them were never opened
            fill("o3", T(6, 10), "X", "buy_to_open", 7, None), fill("c3", T(6, 11), "X", "sell_to_close", 1, 9.0),
            # Shorts of the same symbol have lots of their own; so have options, in hundreds.
            fill("s1", T(2, 11), "X", "sell_to_open", 4, 50.0), fill("s2", None, "X", "buy_to_close", 1, 40.0),
            fill("s3", T(4, 11), "X", "buy_to_close", 4, 40.0),
            fill("p1", T(2, 9), "ABC260417C00050000", "buy_to_open", "0.5", 2.0),
            fill("p2", T(2, 9, 1), "ABC260417C00050000", "sell_to_close", "0.5", 3.0),
            fill("e", T(2, 9), "Y", "buy_to_open", None)]
    got = {(r.open_execution_id, r.close_execution_id): (r.qty, r.held_days, r.profit)
           for r in realised_lots(lots_of(spark, rows)).collect()}
    assert got == {
        ("o1", "c1"): (10, 1, 200.0), ("o2", "c1"): (2, 0, 20.0), ("o2", "c2"): (3, 2, -60.0), (None, "c2"): (3, None, None),
        ("o3", "c3"): (1, 0, None), (None, "s2"): (1, None, None), ("s1", "s3"): (4, 2, 40.0),
        ("p1", "p2"): (Decimal("0.5"), 0, 50.0)}


@pytest.mark.parametrize("stretch", [3, 100_000])
def test_lots_equal_a_queue(spark, stretch):
    """Also where a busy symbol is split into stretches, and one fill is far larger than the others."""
    draw = random.Random(stretch)
    rows, want, queues = [], {}, defaultdict(deque)
    for i in range(400):
        symbol = draw.choice("XXXY")
        qty = Decimal(draw.choice([1, 1, 3, 7, 5_000])) + Decimal(draw.randrange(1000)) / 10 ** 9
        is_open = draw.random() < 0.5
        rows.append(fill(f"f{i:03}", T(1 + i // 40, 10, i % 40), symbol, "buy_to_open" if is_open else "sell_to_close", qty))
        queue = queues[symbol]
        if is_open:
            queue.append([f"f{i:03}", qty])
            continue
        while qty and queue:
            used = min(qty, queue[0][1])
            want[queue[0][0], f"f{i:03}"] = used
            qty -= used
            queue[0][1] -= used
            if not queue[0][1]:
                queue.popleft()
        if qty:
            want[None, f"f{i:03}"] = qty
    want |= {(name, None): left for queue in queues.values() for name, left in queue}
    got = lots_of(spark, rows, stretch=stretch).collect()
    assert len(got) == len(want)
    assert {(r.open and r.open.id, r.close and r.close.id): r.qty for r in got} == want


def test_first_reached_stops_protect_first(spark):
    rows = [fill("a", T(2, 9), "X", "buy_to_open", 10, 10.0), fill("b", T(2, 10), "X", "buy_to_open", 10, 20.0),
            fill("c", T(2, 11), "X", "sell_to_close", 5, 20.0), fill("d", T(2, 9), "X", "sell_to_open", 3, 10.0),
            fill("e", T(2, 9), "Y", "buy_to_open", 1, None), fill("f", T(2, 9), "Z", "buy_to_open", 1, None),
            fill("g", T(2, 9), "V", "buy_to_open", 1, 1.0), fill("h", T(2, 10), "V", "sell_to_close", 1, 1.0)]
    stops = [("s1", "X", "sell", 9.0, 8, "new"), ("s2", "X", "sell", 12.0, 4, "accepted"), ("s3", "X", "sell", 8.0, 9, "new"),
             ("s4", "X", "sell", 99.0, 9, "canceled"), ("s5", "X", "buy", 12.0, 2, "new"), ("s6", "X", None, 12.0, 2, "new"),
             ("s7", "Y", "sell", 1.0, 2, "new"), ("s8", "X", "sell", None, 2, "new"), ("s9", "X", "sell", 50.0, None, "new")]
    stops = spark.createDataFrame([("A1", *s) for s in stops], "account_number string, id string, symbol string, side string, "
                                  "stop_price double, qty int, final_status string").selectExpr("*", "id order_id").withColumn(
                                      "qty", F.col("qty").cast("decimal(28,9)"))
    got = {(r.symbol, r.direction): tuple(r)[3:] for r in open_risk(lots_of(spark, rows), stops, stops).collect()}
    mean = (5 * 10 + 10 * 20) / 15
    loss = got["X", "long"][-1]
    assert abs(loss - ((mean - 12) * 4 + (mean - 9) * 8 + (mean - 8) * 3)) < 1e-9
    assert got == {("X", "long"): (15, mean, 15, 0, loss), ("X", "short"): (3, 10.0, 2, 1, 4.0),
                   ("Y", "long"): (1, None, 1, 0, None), ("Z", "long"): (1, None, 0, 1, 0.0)}


OBSERVED = "account_number string, equity double, observed_at timestamp, date date"


def observed(day, equity, hour=20, month=3, acct="A1"):
    return acct, equity, T(day, hour, month=month), dt.date(2026, month, day)


def test_exposure_carries_positions_and_prices_over_days_without_fills(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 10, 5.0), fill("b", T(4, 10), "X", "sell_to_close", 4, 6.0),
            fill("c", T(9, 10), "X", "sell_to_close", 6, 7.0), fill("d", None, "Z", "sell_to_open", 1, 5.0),
            fill("e", T(5, 9), "X", "buy_to_open", 1, 8.0, acct="A2"), fill("f", T(5, 9), "X", "buy_to_open", 1, 9.0, acct="A2")]
    fills = spark.createDataFrame(rows, FILL_SCHEMA)
    days = [(1, 100.0), (2, 100.0), (3, 0.0), (5, None), (6, 100.0), (9, 50.0)]
    snapshots = spark.createDataFrame([("A1", e, dt.date(2026, 3, d)) for d, e in days],
                                      "account_number string, equity double, date date")
    got = eq.daily_exposure(snapshots, positions(classify_intent(fills)), fills, dt.date(2026, 3, 2)).orderBy("date").collect()
    # The short Z has no time, so it is there from the start, and never has a price.
    assert [tuple(r)[1:] for r in got] == [
        (dt.date(2026, 3, 2), 2, 1, 50.0, 100.0, 0.5), (dt.date(2026, 3, 3), 2, 1, 50.0, 0.0, None),
        (dt.date(2026, 3, 5), 2, 1, 54.0, None, None), (dt.date(2026, 3, 6), 2, 1, 54.0, 100.0, 0.54),
        (dt.date(2026, 3, 9), 1, 1, 0.0, 50.0, 0.0)]


def test_equity_changes_add_up_over_months(spark):
    observations = spark.createDataFrame(
        [observed(1, 1.0, month=2), observed(3, 100.0), observed(5, 120.0), observed(5, 110.0), observed(4, None),
         observed(7, 150.0, month=5), observed(9, 140.0, month=5)], OBSERVED)
    lots = spark.createDataFrame(
        [("A1", T(3, 20), 1000.0), ("A1", T(3, 21), 4.0), ("A1", T(5, 20), 5.0), ("A1", T(5, 21), 7.0),
         ("A1", T(9, 20, month=5), None), ("A1", T(9, 21, month=5), 1000.0), ("A1", None, 1000.0), ("A2", T(5, 20), 9.0)],
        "account_number string, closed_at timestamp, profit double")
    got = eq.reconcile_equity(observations, lots, dt.date(2026, 3, 1)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("202603", T(3, 20), T(5, 20), 100.0, 110.0, 9.0, 0, 1.0),
        ("202605", T(5, 20), T(9, 20, month=5), 110.0, 140.0, 7.0, 1, 23.0)]
