"""Summaries of orders, positions, trades and accounts, with values worked by hand.

All orders, prices and equities are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from roundtrip.operators import analytics as an
from roundtrip.operators import flatten as fl
from roundtrip.operators import matching as mt
from roundtrip.operators import quality as qa
from roundtrip.plans.ingest import Store
from roundtrip.plans.models import MODEL_ORDER, build_models
from roundtrip.schemas import EXECUTIONS, ORDER_STREAM
from test_golden import at, book, order, row


def rounded(frame, *columns):
    """Rows as tuples, doubles to 9 places."""
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.select(*columns or ["*"]).collect()}


def test_summaries_of_the_golden_book(book):
    assert rounded(an.account_summary(book.ledger, book.view, mt.unmatched_fills(book.fills, book.assigned))) == {
        ("A1", 5, 4, 2, -0.001, 1)}
    assert rounded(an.symbol_performance(book.view)) == {
        ("AAA", 2, 2, 1.75, 0.008), ("BBB", 1, 0, -1.0, -0.001), ("CCC_SPREAD", 1, 0, -0.8, -0.008)}
    assert rounded(an.stop_coverage(book.closed)) == {("202603", 3, 2, round(2 / 3, 9)), ("202604", 1, 1, 1.0)}
    assert rounded(qa.snapshot_gaps(book.closed, book.snapshots)) == {("A1", 4, dt.date(2026, 4, 1))}
    assert rounded(qa.open_trades(book.ledger)) == {("A1", 5, "DDD", Decimal(10), None, "open")}
    assert rounded(mt.open_positions(book.assigned), "symbol", "open_qty") == {("DDD", Decimal(10))}
    # A parent order and its two legs count as three.
    assert rounded(an.order_status_summary(fl.order_lifecycle(book.flat))) == {
        ("filled", 14, 1), ("canceled", 3, 1), ("new", 2, 1)}


@pytest.mark.parametrize("last, final", [
    (["canceled", "filled"], "filled"), (["new", "expired", "replaced"], "expired"), (["held", "calculated"], "calculated")])
def test_most_decisive_of_the_last_statuses_is_final(spark, last, final):
    first = row(order("o", at(3, 2, 9), "X", "buy_to_open", 1, status="accepted"), at(3, 2, 9))
    rows = [first, first] + [row(order("o", at(3, 2, 9), "X", "buy_to_open", 1, status=s), at(3, 2, 10)) for s in last]
    found = fl.order_lifecycle(fl.flatten_orders(spark.createDataFrame(rows, ORDER_STREAM))).first()
    assert (found.order_id, found.versions, found.final_status) == ("o", 2 + len(last), final)
    assert found.last_polled_at - found.first_polled_at == dt.timedelta(hours=1)


def test_models_report_a_trade_that_has_two_rows(spark, tmp_path):
    """A trade opened both alone and as part of a spread is paired with its exit twice."""
    def fill(name, intent, parent=None, trade=1):
        return (name, name, parent, at(3, 2, 9), at(3, 2, 9), 5.0, Decimal(1), "filled", "X", intent.split("_")[0], intent, "A1", trade)

    sound = [fill("a", "buy_to_open"), fill("b", "sell_to_close"), fill("c", "buy_to_open", trade=2)]
    for folder, fills, passed, trades in (("sound", sound, True, 1), ("mixed", sound + [fill("d", "buy_to_open", "p")], False, 2)):
        store = Store(str(tmp_path / folder))
        spark.createDataFrame(fills, EXECUTIONS).write.parquet(store.path("executions"))
        report = {r.model: r for r in build_models(spark, store).collect()}
        assert list(report) == MODEL_ORDER
        assert {r.tests_passed for r in report.values()} == {passed}
        assert report["trades_view"].rows == trades and report["monthly_performance"].rows == 1
        if not passed:
            assert rounded(qa.ledger_duplicates(spark.read.parquet(store.path("models/trade_executions")))) == {("A1", 1, 2)}
