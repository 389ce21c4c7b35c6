"""Running analyses over closed trades against straightforward Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from conftest import sf_dir
from roundtrip.operators import analytics as an
from roundtrip.plans import TradeBook


@pytest.fixture(scope="module")
def view_rows(spark):
    book = TradeBook.shared(spark, sf_dir("sf0.01"))
    return book.view, [r.asDict() for r in book.view.collect()]


def _ordered(rows):
    def key(r):
        return (r["date_closed"] is not None, r["date_closed"] or dt.datetime.min,
                r["date_opened"] is not None, r["date_opened"] or dt.datetime.min,
                r["trade_id"], r["symbol"])
    by = defaultdict(list)
    for r in rows:
        by[r["account_number"]].append(r)
    return {a: sorted(v, key=key) for a, v in by.items()}


def test_drawdown(view_rows):
    view, rows = view_rows
    got = {r.account_number: r for r in an.account_drawdown(view).collect()}
    for acct, trades in _ordered(rows).items():
        cum, peak, worst = 0.0, 0.0, 0.0
        for t in trades:
            cum += t["return_pct"] or 0.0
            peak = max(peak, cum)
            worst = max(worst, peak - cum)
        g = got[acct]
        assert g.trades == len(trades)
        assert g.final_return == pytest.approx(cum, abs=1e-12)
        assert g.max_drawdown == pytest.approx(worst, abs=1e-12)


def test_streaks(view_rows):
    view, rows = view_rows
    got = {r.account_number: r for r in an.win_streaks(view).collect()}
    for acct, trades in _ordered(rows).items():
        best = {True: 0, False: 0}
        run, last = 0, None
        for t in trades:
            win = t["risk_reward"] is not None and t["risk_reward"] > 0
            run = run + 1 if win == last else 1
            last = win
            best[win] = max(best[win], run)
        assert (got[acct].longest_win_streak, got[acct].longest_loss_streak) == (best[True], best[False]), acct


def test_rolling_30_days(view_rows):
    view, rows = view_rows
    got = {(r.account_number, r.day): r for r in an.rolling_30d_return(view).collect()}
    closed = [r for r in rows if r["date_closed"] is not None]
    days = {(r["account_number"], r["date_closed"].date()) for r in closed}
    assert set(got) == days
    for acct, day in days:
        window = [r for r in closed if r["account_number"] == acct
                  and day - dt.timedelta(days=29) <= r["date_closed"].date() <= day]
        rets = [r["return_pct"] for r in window if r["return_pct"] is not None]
        assert got[(acct, day)].trades_30d == len(window)
        if rets:
            assert got[(acct, day)].return_30d == pytest.approx(sum(rets), abs=1e-12)
        else:
            assert got[(acct, day)].return_30d is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leg_components_match_union_find(spark, folder):
    from roundtrip.operators.components import leg_components
    book = TradeBook.shared(spark, sf_dir(folder))
    fills = [r.asDict() for r in book.fills.collect()]
    parent_of: dict = {}

    def find(x):
        while parent_of.setdefault(x, x) != x:
            parent_of[x] = parent_of[parent_of[x]]
            x = parent_of[x]
        return x

    for f in fills:
        node = ("s", f["account_number"], f["symbol"])
        find(node)
        if f["parent_order_id"] is not None:
            parent_of[find(node)] = find(("p", f["account_number"], f["parent_order_id"]))
    groups = defaultdict(list)
    for f in fills:
        groups[find(("s", f["account_number"], f["symbol"]))].append(f["symbol"])
    got = {(r.account_number, r.symbol): (r.component, r.component_symbols)
           for r in leg_components(book.fills).collect()}
    expected = {}
    for f in fills:
        root = find(("s", f["account_number"], f["symbol"]))
        uniq = sorted(set(groups[root]))
        expected[(f["account_number"], f["symbol"])] = (uniq[0], len(uniq))
    assert got == expected


def test_leg_components_long_chain(spark):
    from roundtrip.operators.components import leg_components
    # Made-up legs: parent k links symbols S(99-k) and S(98-k), so the chain's
    # smallest symbol sits at its far end.
    rows = []
    for k in range(40):
        rows += [("A", f"S{99 - k:03d}", f"p{k}"), ("A", f"S{98 - k:03d}", f"p{k}")]
    rows += [("A", "ZZ", None), ("B", "S099", None)]
    df = spark.createDataFrame(rows, "account_number string, symbol string, parent_order_id string")
    out = {(r.account_number, r.symbol): (r.component, r.component_symbols)
           for r in leg_components(df).collect()}
    assert {v for (a, s), v in out.items() if a == "A" and s != "ZZ"} == {("S059", 41)}
    assert out[("A", "ZZ")] == ("ZZ", 1) and out[("B", "S099")] == ("S099", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, folder):
    import math
    book = TradeBook.shared(spark, sf_dir(folder))
    fills = [r.asDict() for r in book.candidate_fills.collect()]
    exact = defaultdict(set)
    for f in fills:
        if f["filled_at"] is not None:
            exact[(f["account_number"], f["filled_at"].strftime("%Y%m"))].add(f["symbol"])
    est = {(r.account_number, r.month): r.distinct_symbols
           for r in an.approx_distinct_symbols(book.fills).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - len(v)) <= 0.05 * len(v)

    def within(values, got, q):
        values = sorted(values)
        n = len(values)
        target, slack = math.ceil(q * n), max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        return any(abs(r - target) <= slack for r in ranks)

    lat = defaultdict(list)
    for f in fills:
        if f["filled_at"] is not None:
            lat[f["order_type"]].append((f["filled_at"] - f["created_at"]).total_seconds())
    for r in an.approx_fill_latency(book.candidate_fills).collect():
        vals = lat[r.order_type]
        assert r.n == len(vals)
        assert within(vals, r.p50, 0.5) or any(abs(v - r.p50) < 1e-6 for v in vals)
        assert within([round(v, 6) for v in vals], round(r.p99, 6), 0.99)


def test_return_quantiles_within_rank_bound(view_rows):
    import math
    view, rows = view_rows
    by_month = defaultdict(list)
    for r in rows:
        if r["return_pct"] is not None:
            by_month[r["date_opened"].strftime("%Y%m")].append(r["return_pct"])
    got = {r.month: r for r in an.approx_return_quantiles(view).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values = sorted(values)
        n = len(values)
        assert got[month].n == n
        for q, v in ((0.1, got[month].p10), (0.5, got[month].p50), (0.9, got[month].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - math.ceil(q * n)) <= max(1, 0.01 * n) for r in ranks), (month, q)
