"""Trade matching and stop allocation: cases worked by hand, and properties of whole histories."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Row

from conftest import sf_dir
from roundtrip.functions.numbers import QTY_TYPE
from roundtrip.operators import matching as mt
from roundtrip.operators.flatten import classify_intent
from roundtrip.plans import TradeBook
from roundtrip.sources import load_table, order_stream

FILL_SCHEMA = ("account_number string, execution_id string, order_id string, "
               "parent_order_id string, top_order_id string, leg_pos int, "
               "created_at timestamp, filled_at timestamp, filled_avg_price double, "
               "filled_qty decimal(28,9), status string, symbol string, side string, "
               "position_intent string")


def T(day: int, hour: int, minute: int = 0, second: float = 0.0, month: int = 3) -> dt.datetime:
    whole = int(second)
    return dt.datetime(2026, month, day, hour, minute, whole, int(round((second - whole) * 1e6)))


def fill(xid, t, symbol, intent, qty, price=10.0, parent=None, leg=0, acct="A1"):
    return Row(account_number=acct, execution_id=xid, order_id="c" + xid,
               parent_order_id=parent, top_order_id=parent or xid, leg_pos=leg,
               created_at=t, filled_at=t, filled_avg_price=price,
               filled_qty=None if qty is None else Decimal(str(qty)), status="filled",
               symbol=symbol, side=intent.split("_")[0], position_intent=intent)


def run_matcher(spark, rows):
    df = spark.createDataFrame(rows, FILL_SCHEMA)
    out = mt.assign_trade_ids(classify_intent(df), checkpoint=False)
    return {r.execution_id: r for r in out.collect()}


def trades(got, ids) -> list:
    return [got[x].trade_id for x in ids]


def test_floor_and_reopen(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 10),
            fill("b", T(2, 11), "X", "sell_to_close", 15),
            fill("c", T(2, 12), "X", "buy_to_open", 5)]
    got = run_matcher(spark, rows)
    assert [got[x].position_after for x in "abc"] == [Decimal(10), Decimal(0), Decimal(5)]
    assert [got[x].trade_id for x in "abc"] == [1, 1, 2]


def test_matched_fills_hold_nothing_but_their_columns_and_the_trade(spark):
    fills = classify_intent(spark.createDataFrame([fill("a", T(2, 10), "X", "buy_to_open", 10)], FILL_SCHEMA))
    matched = mt.assign_trade_ids(fills, checkpoint=False)
    assert set(matched.columns) == {*fills.columns, "position_after", "trade_id"}


def test_over_close_stays_in_trade(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 10),
            fill("b", T(2, 11), "X", "sell_to_close", 10),
            fill("c", T(2, 12), "X", "sell_to_close", 3)]
    got = run_matcher(spark, rows)
    assert [got[x].trade_id for x in "abc"] == [1, 1, 1]


def test_legs_link_symbols(spark):
    # Open X alone; parent p opens Y, then X; close X alone.
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 1),
            fill("b", T(2, 11), "Y", "buy_to_open", 1, parent="p", leg=1),
            fill("c", T(2, 11), "X", "buy_to_open", 1, parent="p", leg=2),
            fill("d", T(2, 12), "X", "sell_to_close", 2)]
    got = run_matcher(spark, rows)
    assert [got[x].trade_id for x in "abcd"] == [1, 2, 2, 1]


def test_parent_opens_x_then_y(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 1),
            fill("b", T(2, 11), "X", "buy_to_open", 1, parent="p", leg=1),
            fill("c", T(2, 11), "Y", "buy_to_open", 1, parent="p", leg=2),
            fill("d", T(2, 12), "X", "sell_to_close", 2)]
    got = run_matcher(spark, rows)
    assert [got[x].trade_id for x in "abcd"] == [1, 1, 1, 1]


def test_close_leg_on_unseen_symbol(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", 1),
            fill("b", T(2, 11), "Y", "sell_to_close", 1, parent="p", leg=1),
            fill("c", T(2, 11), "X", "sell_to_close", 1, parent="p", leg=2)]
    got = run_matcher(spark, rows)
    assert got["b"].trade_id is None and got["c"].trade_id == 1


def test_close_inherits_opening_parent(spark):
    rows = [fill("e06", T(9, 15), "CCC260417C00050000", "buy_to_open", 2, parent="p1", leg=1),
            fill("e07", T(9, 15), "CCC260417C00055000", "sell_to_open", 2, parent="p1", leg=2),
            fill("e08", T(10, 15), "CCC260417C00050000", "sell_to_close", 2),
            fill("e09", T(10, 15, 1), "CCC260417C00055000", "buy_to_close", 2)]
    got = run_matcher(spark, rows)
    assert {got[x].trade_id for x in ("e06", "e07", "e08", "e09")} == {1}
    assert got["e08"].parent_order_id == "p1" and got["e09"].parent_order_id == "p1"


def test_fractions_and_null_quantities(spark):
    rows = [fill("a", T(2, 10), "X", "buy_to_open", "0.1"),
            fill("b", T(2, 10, 1), "X", "buy_to_open", "0.2"),
            fill("c", T(2, 10, 2), "X", "sell_to_close", "0.3"),
            fill("d", T(2, 10, 3), "X", "buy_to_open", None),
            fill("e", T(2, 10, 4), "X", "buy_to_open", "1")]
    got = run_matcher(spark, rows)
    assert got["c"].position_after == Decimal(0)
    # A null quantity opens a trade that stays flat, so the next open starts another.
    assert [got[x].trade_id for x in "abcde"] == [1, 1, 1, 2, 3]


def test_sub_second_order_and_accounts(spark):
    rows = [fill("a", T(2, 10, 0, 0.0), "X", "buy_to_open", 1),
            fill("b", T(2, 10, 0, 0.5), "X", "sell_to_close", 1),
            fill("c", T(2, 10), "X", "buy_to_open", 1, acct="A2"),
            fill("z", T(1, 10), "Z", "sell_to_close", 5)]
    got = run_matcher(spark, rows)
    assert got["a"].trade_id == 1 and got["c"].trade_id == 1 and got["z"].trade_id is None


def test_many_days_and_chains(spark):
    # Spreads that re-use legs over several days exercise the day chunks and
    # epoch pointer chains.
    rows = []
    for d in range(1, 8):
        rows += [fill(f"o{d}", T(d, 10), "L" + str(d), "buy_to_open", 1, parent=f"p{d}", leg=1),
                 fill(f"q{d}", T(d, 10), "L" + str(d + 1), "buy_to_open", 1, parent=f"p{d}", leg=2),
                 fill(f"x{d}", T(d, 12), "L" + str(d), "sell_to_close", 1)]
    rows += [fill("m1", T(1, 9), "M", "buy_to_open", 3), fill("m2", T(3, 9), "M", "sell_to_close", 1),
             fill("m3", T(5, 9), "M", "sell_to_close", 5), fill("m4", T(6, 9), "M", "buy_to_open", 2)]
    got = run_matcher(spark, rows)
    # M opens first; every spread shares a leg with the one before it; M opens anew on day 6.
    assert trades(got, ["m1", "m2", "m3", "m4"]) == [1, 1, 1, 3]
    assert {got[f"{x}{d}"].trade_id for x in "oqx" for d in range(1, 8)} == {2}
    assert [got[x].position_after for x in ("m1", "m2", "m3", "m4")] == [3, 2, 0, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_properties_of_whole_histories(spark, folder):
    """What must hold for any input (the odd tables carry fills without a fill
    time and order ids shared by accounts)."""
    d = sf_dir(folder)
    book = TradeBook(order_stream(load_table(spark, d, "order_feed"),
                                  load_table(spark, d, "order_messages")),
                     from_date="2025-01-01", checkpoint=True)
    by_account, by_parent = defaultdict(set), defaultdict(set)
    for r in book.assigned.collect():
        assert r.position_after is None or r.position_after >= 0
        if r.trade_id is not None:
            by_account[r.account_number].add(r.trade_id)
            if r.parent_order_id and r.intent_class == "open":
                by_parent[r.account_number, r.parent_order_id].add(r.trade_id)
    assert len(by_account) > 5
    assert all(ids == set(range(1, len(ids) + 1)) for ids in by_account.values())
    assert all(len(ids) == 1 for ids in by_parent.values())

    # A trade takes stops until they reach its capacity, and only then the next does.
    caps, stops = defaultdict(dict), defaultdict(list)
    for r in book.capacity.collect():
        caps[r.account_number, r.symbol][r.trade_id] = r.entry_qty
    for r in book.allocated.collect():
        stops[r.account_number, r.symbol].append(r)
    for key, group in stops.items():
        group.sort(key=lambda r: (r.created_at is not None, r.created_at or T(1, 1), r.id))
        taken = defaultdict(list)
        for r in group:
            taken[r.trade_id].append(r.qty or Decimal(0))
        used = [trade for trade in taken if trade is not None]
        assert used == sorted(caps[key])[:len(used)]
        for trade in used:
            assert sum(taken[trade][:-1]) < caps[key][trade] or len(taken[trade]) == 1
            if trade != used[-1] or None in taken:
                assert sum(taken[trade]) >= caps[key][trade]
        if None in taken:
            assert len(used) == len(caps[key])


def test_stop_overshoot_is_discarded(spark):
    caps = spark.createDataFrame(
        [("A", "X", 1, Decimal(10)), ("A", "X", 2, Decimal(10))],
        "account_number string, symbol string, trade_id long, entry_qty decimal(28,9)")
    stops = spark.createDataFrame(
        [("A", "s1", T(2, 10), Decimal(15), "X"), ("A", "s2", T(2, 11), Decimal(5), "X"),
         ("A", "s3", T(2, 12), Decimal(5), "X"), ("A", "s4", T(2, 13), None, "Y")],
        "account_number string, id string, created_at timestamp, qty decimal(28,9), symbol string")
    got = {r.id: r.trade_id for r in mt.allocate_stops(stops, caps).collect()}
    assert got == {"s1": 1, "s2": 2, "s3": 2, "s4": None}


def allocation(spark, capacities, quantities) -> list:
    """Trades of stops s0, s1 and so on of one symbol, in order of creation."""
    caps = spark.createDataFrame(
        [("A", "X", i, Decimal(c)) for i, c in enumerate(capacities, 1)],
        "account_number string, symbol string, trade_id long, entry_qty decimal(28,9)")
    stops = spark.createDataFrame(
        [("A", f"s{i}", T(2, 10, i), Decimal(q), "X") for i, q in enumerate(quantities)],
        "account_number string, id string, created_at timestamp, qty decimal(28,9), symbol string")
    got = {r.id: r.trade_id for r in mt.allocate_stops(stops, caps).collect()}
    return [got[f"s{i}"] for i in range(len(quantities))]


def test_stops_that_use_nothing_up(spark):
    # The empty trade takes one stop and leaves; a negative stop adds capacity.
    assert allocation(spark, ["0", "2.5", "4"], ["0", "-1", "3", "1"]) == [1, 2, 2, 2]


def test_stops_use_trades_up_in_turn(spark):
    assert allocation(spark, ["0", "2.5", "4"], ["2.5"] * 5) == [1, 2, 3, 3, None]


def test_stops_of_any_size(spark):
    # Crypto quantities: 20 billion units, and a billionth more.
    assert allocation(spark, ["20000000000.000000001", "1"],
                      ["20000000000", "0.000000001", "1", "1"]) == [1, 1, 2, None]
    assert QTY_TYPE.precision == 28
