"""Ready-to-run jobs, one per report or check, each ``(spark, data_dir)``.

``data_dir`` is a folder of landed tables (``order_feed``, ``order_messages``,
``account_feed``, ``accounts``, one ``<name>.parquet`` each). Every job reads
the whole tables and returns a lazy DataFrame; defaults follow
``TradeBook`` (orders created from 2026-02-26 on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundtrip.operators import accounts as acc
from roundtrip.operators import analytics as an
from roundtrip.operators import equity as eq
from roundtrip.operators import flatten as fl
from roundtrip.operators import ledger as lg
from roundtrip.operators import lots
from roundtrip.operators import matching as mt
from roundtrip.operators import quality as qa
from roundtrip.operators import reports as rp
from roundtrip.operators import replay
from roundtrip.operators.components import leg_components as _leg_components
from roundtrip.operators.simulation import simulate_drawdowns as _simulate
from roundtrip.operators.wash_sales import wash_sales as _wash_sales
from roundtrip.plans.book import TradeBook
from roundtrip.sources import (
    load_table, order_stream, quarantine_orders as _quarantine, read_account_feed as _read_af)


def _book(spark: SparkSession, data_dir: str) -> TradeBook:
    return TradeBook.shared(spark, data_dir)


# ------------------------------------------------------------------ sources

def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order-feed rows and order messages, with the reason."""
    return _quarantine(load_table(spark, data_dir, "order_feed"),
                       load_table(spark, data_dir, "order_messages"))


def read_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account observations with typed equity and UTC date."""
    return _read_af(load_table(spark, data_dir, "account_feed"))


def lookup_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry lookup for every account number seen in the account feed."""
    return acc.lookup_accounts(load_table(spark, data_dir, "accounts"),
                               load_table(spark, data_dir, "account_feed"))


# ------------------------------------------------------------------- orders

def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order and leg of both order sources as its own row."""
    return fl.flatten_orders(order_stream(load_table(spark, data_dir, "order_feed"),
                                          load_table(spark, data_dir, "order_messages")))


def select_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).fills


def select_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).stops


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).classified.select(
        "account_number", "execution_id", "intent_class")


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.order_lifecycle(_book(spark, data_dir).flat)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.order_status_summary(fl.order_lifecycle(_book(spark, data_dir).flat))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.late_arrivals(load_table(spark, data_dir, "order_feed"))


# ----------------------------------------------------------------- matching

def running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).assigned.select(
        "account_number", "execution_id", "symbol", "position_after")


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.open_positions(_book(spark, data_dir).assigned)


def assign_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).assigned.select(
        "account_number", "execution_id", "trade_id", "parent_order_id")


def unmatched_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return mt.unmatched_fills(book.fills, book.assigned)


def entry_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).capacity


def allocate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).allocated.select("account_number", "id", "trade_id")


def unmatched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.unmatched_stops(_book(spark, data_dir).allocated)


def leg_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _leg_components(_book(spark, data_dir).fills)


# ------------------------------------------------------------------- ledger

def entry_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).entries


def exit_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).exits


def trade_stop_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).stop_prices


def spread_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.spread_entries(_book(spark, data_dir).entries).select(
        "account_number", "trade_id", "symbol", "side", "filled_at",
        "filled_avg_price", "filled_qty")


def spread_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.spread_exits(_book(spark, data_dir).exits).select(
        "account_number", "trade_id", "filled_avg_price", "filled_qty", "filled_at")


def trade_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).ledger


def closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).closed


def trades_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).view


# ------------------------------------------------------------------ reports

def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).counts


def trades_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).counted


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).daily


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).weekly


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).monthly


def avg_performance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.avg_performance_day(_book(spark, data_dir).daily)


def avg_performance_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.avg_performance_week(_book(spark, data_dir).weekly)


def avg_performance_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.avg_performance_month(_book(spark, data_dir).monthly)


def avg_performance_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.avg_performance_month(_book(spark, data_dir).monthly, calendar_year=True)


def daily_performance_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_performance_exact(_book(spark, data_dir).view)


def monthly_performance_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_performance_exact(_book(spark, data_dir).view)


def monthly_performance_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_performance_by_account(_book(spark, data_dir).view)


# ----------------------------------------------------------------- analyses

def symbol_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.symbol_performance(_book(spark, data_dir).view)


def account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.account_drawdown(_book(spark, data_dir).view)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.win_streaks(_book(spark, data_dir).view)


def rolling_30d_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.rolling_30d_return(_book(spark, data_dir).view)


def daily_equity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_equity_change(_book(spark, data_dir).snapshots)


def stop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.stop_coverage(_book(spark, data_dir).closed)


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return an.account_summary(book.ledger, book.view,
                              mt.unmatched_fills(book.fills, book.assigned))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_symbols(_book(spark, data_dir).fills)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_return_quantiles(_book(spark, data_dir).view)


def approx_fill_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_fill_latency(_book(spark, data_dir).candidate_fills)


# ------------------------------------------------------------ profit, equity

def realised_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lots.realised_lots(_book(spark, data_dir).lots)


def open_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return lots.open_risk(book.lots, book.stops, fl.order_lifecycle(book.flat))


def wash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return _wash_sales(book.classified, book.lots)


def replay_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return replay.replay_stops(book.view, book.fills)


def daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return eq.daily_exposure(book.snapshots, book.assigned, book.fills, book.from_date)


def reconcile_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return eq.reconcile_equity(book.observations, lots.realised_lots(book.lots), book.from_date)


def simulate_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _simulate(_book(spark, data_dir).view)


# ------------------------------------------------------------------ quality

def _stored(book: TradeBook) -> dict[str, DataFrame]:
    return {"accounts": book.accounts, "account_snapshots": book.snapshots,
            "executions": book.executions, "stop_orders": book.stop_orders,
            "trades_view": book.view}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_unique(_stored(_book(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_not_null(_stored(_book(spark, data_dir)))


def check_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_account_type(_book(spark, data_dir).accounts)


def check_account_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return qa.check_account_refs({"executions": book.executions,
                                  "stop_orders": book.stop_orders,
                                  "account_snapshots": book.snapshots}, book.accounts)


def ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.ledger_duplicates(_book(spark, data_dir).ledger)


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    return qa.snapshot_gaps(book.closed, book.snapshots)


def open_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.open_trades(_book(spark, data_dir).ledger)


__all__ = [
    name for name, value in list(globals().items())
    if callable(value) and not name.startswith("_")
    and getattr(value, "__module__", None) == __name__
]
