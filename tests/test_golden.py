"""A small hand-worked book, end to end: trades, risk, returns and reports.

All orders, prices and equities below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roundtrip.operators import reports as rp
from roundtrip.plans import TradeBook
from roundtrip.schemas import ORDER_STREAM

UTC = dt.timezone.utc


def at(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, tzinfo=UTC)


def order(oid, t, symbol, intent, qty, price=None, status="filled", otype="market",
          stop=None, legs=None):
    fields = dict(id=oid, client_order_id="c-" + oid, created_at=t,
                  filled_at=t if status == "filled" else None, symbol=symbol,
                  side=intent.split("_")[0] if intent else None, position_intent=intent,
                  status=status, order_type=otype, type=otype,
                  qty=Decimal(qty) if qty is not None else None,
                  filled_qty=Decimal(qty) if status == "filled" else Decimal(0),
                  filled_avg_price=price, stop_price=stop)
    if legs is None:
        return fields
    return {**fields, "legs": legs}


def row(o, polled):
    return ("A1", None, o["id"], o["client_order_id"], o["created_at"], o["filled_at"],
            o["symbol"], o["side"], o["position_intent"], o["status"], o["order_type"],
            o["type"], o["qty"], o["filled_qty"], o["filled_avg_price"], o["stop_price"],
            [tuple(leg[k] for k in ("id", "client_order_id", "created_at", "filled_at",
                                    "symbol", "side", "position_intent", "status",
                                    "order_type", "type", "qty", "filled_qty",
                                    "filled_avg_price", "stop_price"))
             for leg in o.get("legs", [])] or None,
            polled)


@pytest.fixture(scope="module")
def book(spark):
    fills = [
        order("e00", at(3, 2, 14), "ZZZ", "sell_to_close", 5, 10.0),
        order("e01", at(3, 2, 14, 30), "AAA", "buy_to_open", 60, 100.0),
        order("e02", at(3, 2, 15), "AAA", "buy_to_open", 40, 105.0),
        order("e03", at(3, 2, 16), "BBB", "sell_to_open", 50, 40.0),
        order("e04", at(3, 2, 18), "BBB", "buy_to_close", 50, 42.0),
        order("e05", at(3, 4, 15), "AAA", "sell_to_close", 100, 110.0),
        order("p1", at(3, 9, 15), None, None, 2, None, legs=[
            order("e06", at(3, 9, 15), "CCC260417C00050000", "buy_to_open", 2, 5.0),
            order("e07", at(3, 9, 15), "CCC260417C00055000", "sell_to_open", 2, 3.0)]),
        order("e08", at(3, 10, 15), "CCC260417C00050000", "sell_to_close", 2, 8.0),
        order("e09", at(3, 10, 15, 1), "CCC260417C00055000", "buy_to_close", 2, 4.0),
        order("e10", at(4, 1, 14, 30), "AAA", "buy_to_open", 10, 120.0),
        order("e11", at(4, 1, 19), "AAA", "sell_to_close", 10, 123.0),
        order("e12", at(4, 2, 14, 30), "DDD", "buy_to_open", 10, 20.0),
    ]
    stops = [
        order("s1", at(3, 2, 14, 31), "AAA", "sell_to_close", 60, status="canceled", otype="stop", stop=98.0),
        order("s2", at(3, 2, 15, 1), "AAA", "sell_to_close", 50, status="new", otype="stop", stop=99.0),
        order("s3", at(3, 2, 16, 1), "BBB", "buy_to_close", 50, status="canceled", otype="stop", stop=42.0),
        order("s4", at(4, 1, 14, 31), "AAA", "sell_to_close", 10, status="canceled", otype="stop", stop=118.0),
        order("s5", at(4, 1, 16), "AAA", "sell_to_close", 10, status="new", otype="stop", stop=119.0),
    ]
    rows = [row(o, o["created_at"] + dt.timedelta(seconds=5)) for o in fills + stops]
    stream = spark.createDataFrame(rows, ORDER_STREAM)
    observations = spark.createDataFrame(
        [("A1", "USD", "paper", 100000.0, at(3, 2, 9), dt.date(2026, 3, 2)),
         ("A1", "USD", "paper", 50000.0, at(3, 9, 9), dt.date(2026, 3, 9))],
        "account_number string, currency string, type string, equity double, "
        "observed_at timestamp, date date")
    return TradeBook(stream, observations, None, from_date="2026-01-01")


def approx(x):
    return None if x is None else round(x, 9)


def test_trades_view(book):
    got = {r.trade_id: r for r in book.view.collect()}
    want = {
        1: ("AAA", "bullish", 100, 102, 98, 110, 10200, 2, 400, 2, 0.004, 0.008, 0.004),
        2: ("BBB", "bearish", 50, 40, 42, 42, 2000, 0, 100, -1, 0.001, -0.001, -0.001),
        3: ("CCC_SPREAD", "bearish", 2, 4, None, 6, 800, 1, None, -0.8, None, -0.008, -0.008),
        4: ("AAA", "bullish", 10, 120, 118, 123, 1200, 0, 20, 1.5, None, None, None),
    }
    assert set(got) == set(want)
    for tid, w in want.items():
        r = got[tid]
        have = (r.symbol, r.side, r.qty, r.entry_price, r.stop_price, r.exit_price,
                r.capital_required, r.duration_days, r.risk_size, r.risk_reward,
                r.risk_per_trade, r.return_pct, r.return_per_day_pct)
        assert tuple(approx(v) if isinstance(v, float) else v for v in have) == \
            tuple(approx(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool)
                  and i > 1 and i != 7 else v for i, v in enumerate(w)), tid


def test_rejects_and_open_trade(book):
    assert [r.execution_id for r in book.assigned.where(F.col("trade_id").isNull()).collect()] == ["e00"]
    alloc = {r.id: r.trade_id for r in book.allocated.collect()}
    assert alloc == {"s1": 1, "s2": 1, "s3": 2, "s4": 4, "s5": None}
    open_rows = book.ledger.where(F.col("exit_qty").isNull()).collect()
    assert [(r.trade_id, r.symbol) for r in open_rows] == [(5, "DDD")]


def test_period_reports(book):
    daily = {str(r.day): r for r in book.daily.collect()}
    d = daily["2026-03-02"]
    assert (d.nr_of_trades, d.accuracy, d.avg_win, d.avg_loss) == (2, 0.5, 2.0, -1.0)
    assert approx(d.avg_risk_per_trade) == 0.0025 and approx(d.total_return_pct) == 0.007
    weeks = {r.week: r.nr_of_trades for r in book.weekly.collect()}
    assert weeks == {"202610": 2, "202611": 1, "202614": 1}
    months = {r.month: r for r in book.monthly.collect()}
    m = months["202603"]
    assert (m.nr_of_trades, approx(m.accuracy), m.avg_win, approx(m.avg_loss)) == (3, approx(1 / 3), 2.0, -0.9)
    assert approx(m.total_return_pct) == -0.001
    yearly = {r.year: (approx(r.avg_total_return_pct), approx(r.avg_nr_of_trades))
              for r in rp.avg_performance_month(book.monthly).collect()}
    assert yearly == {"2603": (-0.001, 3.0), "2604": (None, 1.0)}
    calendar = {r.year: (approx(r.avg_total_return_pct), approx(r.avg_nr_of_trades))
                for r in rp.avg_performance_month(book.monthly, calendar_year=True).collect()}
    assert calendar == {"2026": (-0.001, 2.0)}
    by_day = {r.year: (approx(r.avg_total_return_pct), approx(r.avg_nr_of_trades))
              for r in rp.avg_performance_day(book.daily).collect()}
    assert by_day == {2026: (-0.0005, approx(4 / 3))}
