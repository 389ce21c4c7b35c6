"""Wash sales, replayed stops and order history against plain searches. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from roundtrip.operators.flatten import classify_intent
from roundtrip.operators.history import order_states, state_periods
from roundtrip.operators.lots import matched_lots
from roundtrip.operators.replay import replay_stops
from roundtrip.operators.wash_sales import wash_sales
from roundtrip.plans.history import OrderHistory
from roundtrip.plans.ingest import Store
from roundtrip.session import fresh_dir
from test_matching import FILL_SCHEMA, T, fill


def washed(spark, rows):
    classified = classify_intent(spark.createDataFrame(rows, FILL_SCHEMA))
    got = wash_sales(classified, matched_lots(classified)).collect()
    assert len({tuple(r)[:4] for r in got}) == len(got)
    return {(r.open_execution_id, r.close_execution_id, r.replacement_execution_id): (r.replaced_qty, r.disallowed_loss)
            for r in got}


def test_losses_are_replaced_by_fills_within_thirty_days(spark):
    rows = [fill("old", T(1, 9), "X", "buy_to_open", 10, 10.0), fill("near", T(2, 9), "X", "buy_to_open", 4, 9.0),
            fill("c", T(1, 23, month=4), "X", "sell_to_close", 10, 5.0),
            fill("later", T(1, 0, month=5), "X", "buy_to_open", 5, 5.0),
            fill("late", T(2, 0, month=5), "X", "buy_to_open", 50, 5.0),
            # A gain, a fill without a time, another symbol and the other direction replace nothing.
            fill("g", T(1, 9), "Y", "buy_to_open", 1, 1.0), fill("h", T(2, 9), "Y", "sell_to_close", 1, 2.0),
            fill("i", T(3, 9), "Y", "buy_to_open", 1, 1.0), fill("n", None, "X", "buy_to_open", 0.5, 9.0),
            fill("s", T(1, 9, month=4), "X", "sell_to_open", 9, 1.0)]
    # The half without a time is sold first, so half of "old" is left, and too old to replace anything.
    assert washed(spark, rows) == {("n", "c", "near"): (Decimal("0.5"), 2.0), ("old", "c", "near"): (Decimal("3.5"), 17.5),
                                   ("old", "c", "later"): (5, 25.0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_wash_sales_equal_a_search_of_all_fills(spark, seed):
    draw = random.Random(seed)
    rows, opens, queue, losses = [], [], [], []
    for i in range(250):
        at = T(1, 9, i % 60) + dt.timedelta(days=i)
        qty, price = Decimal(draw.randint(1, 9)), float(draw.randint(5, 15))
        if draw.random() < 0.55:
            rows.append(fill(f"f{i:03}", at, "X", "buy_to_open", qty, price))
            opens.append([f"f{i:03}", at.date(), qty, price])
            queue.append([len(opens) - 1, qty])
            continue
        rows.append(fill(f"f{i:03}", at, "X", "sell_to_close", qty, price))
        sold = []
        while qty and queue:
            used = min(qty, queue[0][1])
            sold.append((queue[0][0], used))
            queue[0][1] -= used
            qty -= used
            queue = queue if queue[0][1] else queue[1:]
        still = {number: left for number, left in queue}
        losses += [(f"f{i:03}", at.date(), number, used, (opens[number][3] - price) * float(used), still, len(opens))
                   for number, used in sold if price < opens[number][3]]
    left, want = [o[2] for o in opens], {}
    for close, day, own, qty, loss, still, known in losses:
        wanted = qty
        for number, (name, opened, whole, _) in enumerate(opens):
            given = min(wanted, left[number], still.get(number, 0) if number < known else whole)
            if number != own and abs((opened - day).days) <= 30 and given > 0:
                want[opens[own][0], close, name] = given, loss * float(given) / float(qty)
                left[number] -= given
                wanted -= given
    got = washed(spark, rows)
    assert len(want) > 30 and {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_replayed_stops_equal_a_search_of_all_prices(spark):
    draw = random.Random(5)
    prices = [fill(f"f{i:03}", T(1, 0) + dt.timedelta(hours=draw.randrange(400)), draw.choice("XY"), "buy_to_open", 1,
                   draw.choice([None, 85.0, 90.0, 95.0, 99.0, 100.0, 101.0, 105.0, 110.0]), acct=draw.choice("AB"))
              for i in range(300)]
    view = []
    for i in range(90):
        opened = T(1, 0) + dt.timedelta(hours=draw.randrange(300))
        view.append((draw.choice("AB"), draw.choice(["X", "Y", "NOT A TICKER", None]), draw.choice(["bullish", "bearish"]), opened,
                     opened + dt.timedelta(hours=draw.choice([0, 1, 30, 90])), Decimal(2), 100.0,
                     draw.choice([103.0, 97.0, 97.0, None]), draw.choice([1000.0, 1000.0, 0.0, None])))
    view.append(view[0])  # equal trades count each
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for acct, symbol, side, opened, closed, qty, entry, exit_, equity in view:
        if exit_ is None or not equity:
            continue
        sign, mult = (1 if side == "bullish" else -1), (100 if len(symbol or "") > 8 else 1)
        for distance in (0.01, 0.1):
            hits = [(p.filled_at, sign * p.filled_avg_price) for p in prices
                    if p.symbol == symbol and p.filled_avg_price and opened < p.filled_at < closed
                    and sign * (p.filled_avg_price - entry) <= -distance * entry + 1e-7]
            price = sign * min(hits)[1] if hits else exit_
            for n, value in enumerate((1, bool(hits), sign * (price - entry) * 2 * mult / equity,
                                       sign * (exit_ - entry) * 2 * mult / equity)):
                want[acct, distance][n] += value
    frame = spark.createDataFrame(view, "account_number string, symbol string, side string, date_opened timestamp, "
                                  "date_closed timestamp, qty decimal(28,9), entry_price double, exit_price double, equity double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in replay_stops(frame, spark.createDataFrame(prices, FILL_SCHEMA), (0.01, 0.1)).collect()}
    assert got.keys() == want.keys() and sum(w[1] for w in want.values()) > 10
    for key, values in want.items():
        assert got[key] == pytest.approx(tuple(values))


SEEN = "account_number string, order_id string, polled_at timestamp, status string, filled_qty decimal(28,9)"


def test_late_rows_revise_stored_periods(spark):
    def seen(hour, status, qty, order="o", acct="A"):
        return acct, order, T(2, hour), status, None if qty is None else Decimal(qty)

    first = [seen(9, "new", 0), seen(10, "new", 0), seen(12, "new", 0), seen(12, "new", 0), seen(14, "filled", 5),
             seen(9, "new", None, "p"), seen(9, "new", 0, "q", "B")]
    late = [seen(11, "accepted", 0), seen(8, "new", 0), seen(14, "partially_filled", 9), seen(14, "filled", 6),
            seen(10, "new", None, "p"), seen(14, None, 1)]
    history = OrderHistory(spark, Store(fresh_dir(spark, "test-history")))
    history.add(spark.createDataFrame(first, SEEN), 1)
    assert periods(history.read())["A", "o"] == [(1, "new", 0, T(2, 9), T(2, 14)), (2, "filled", 5, T(2, 14), None)]
    for _ in range(2):  # a repeated load adds nothing
        history.add(spark.createDataFrame(late, SEEN), 2)
    got = periods(history.read())
    assert got == {
        ("A", "o"): [(1, "new", 0, T(2, 8), T(2, 11)), (2, "accepted", 0, T(2, 11), T(2, 12)),
                     (3, "new", 0, T(2, 12), T(2, 14)), (4, "filled", 6, T(2, 14), None)],
        ("A", "p"): [(1, "new", None, T(2, 9), None)], ("B", "q"): [(1, "new", 0, T(2, 9), None)]}
    assert got == periods(state_periods(order_states(spark.createDataFrame(late + first, SEEN))))


def periods(history):
    found = defaultdict(list)
    for row in history.orderBy("valid_from").collect():
        found[row.account_number, row.order_id].append(tuple(row)[2:])
    return found
