"""Trade ledger: entries, exits, stops and closed trades.

All steps are grouped aggregates and equi-joins on (account, trade), which
Spark runs as partial + final aggregation and shuffle joins; nothing is
broadcast by force, so adaptive execution picks the join strategy from
runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.arith import safe_div
from roundtrip.functions.calendar import utc_date

ACCT = "account_number"
TRADE = [ACCT, "trade_id"]


def _vwap(price: Column, qty: Column) -> Column:
    """Quantity-weighted price: rows with a null price still count in the
    denominator; null when the quantity sum is 0 or null."""
    num = F.sum(F.when(price.isNotNull() & qty.isNotNull(), price * qty.cast("double")))
    return safe_div(num, F.sum(qty))


def _executions(assigned: DataFrame, suffix: str, first: bool) -> DataFrame:
    rows = assigned.where(F.col("trade_id").isNotNull()
                          & F.col("position_intent").like(f"_%{suffix}"))
    time = F.min("filled_at") if first else F.max("filled_at")
    return (rows.groupBy(ACCT, "trade_id", "parent_order_id", "symbol", "side")
            .agg(time.alias("filled_at"),
                 _vwap(F.col("filled_avg_price"), F.col("filled_qty")).alias("filled_avg_price"),
                 F.sum("filled_qty").alias("filled_qty")))


def entry_executions(assigned: DataFrame) -> DataFrame:
    """Opening fills per trade, parent, symbol and side: earliest time,
    VWAP and total quantity; ``buy`` is bullish, any other side bearish."""
    return _executions(assigned, "to_open", first=True).select(
        "trade_id", "parent_order_id", "filled_at", "filled_avg_price",
        "filled_qty", "symbol",
        F.when(F.col("side") == "buy", "bullish").otherwise("bearish").alias("side"),
        ACCT)


def exit_executions(assigned: DataFrame) -> DataFrame:
    """Closing fills per trade, parent, symbol and side (side not shown):
    latest time, VWAP and total quantity."""
    return _executions(assigned, "to_close", first=False).select(
        "trade_id", "parent_order_id", "filled_at", "filled_avg_price",
        "filled_qty", "symbol", ACCT)


def trade_stop_price(allocated: DataFrame) -> DataFrame:
    """Lowest stop price among the stops allocated to each trade."""
    return (allocated.where(F.col("trade_id").isNotNull())
            .groupBy(*TRADE).agg(F.min("stop_price").alias("stop_price"))
            .where(F.col("stop_price").isNotNull()))


def _spread_price(rows_price: Column, rows_qty: Column) -> Column:
    num = F.sum(F.when(rows_price.isNotNull(), rows_price * rows_qty.cast("double")))
    return safe_div(num, F.sum(rows_qty))


def spread_entries(entries: DataFrame) -> DataFrame:
    """One entry per trade from its parented rows, with a synthetic symbol.

    The symbol is the leading capitals of the smallest leg symbol plus
    ``_SPREAD``; the side is the smallest side, so one bearish leg makes the
    spread bearish; the price is an unsigned mean over legs, not a net
    premium; the quantity is the smallest leg quantity.
    """
    return (entries.where(F.col("parent_order_id").isNotNull())
            .groupBy(*TRADE)
            .agg(F.concat(F.regexp_extract(F.min("symbol"), r"^[A-Z]*", 0),
                          F.lit("_SPREAD")).alias("symbol"),
                 F.min("side").alias("side"),
                 F.min("filled_at").alias("filled_at"),
                 _spread_price(F.col("filled_avg_price"), F.col("filled_qty"))
                 .alias("filled_avg_price"),
                 F.min("filled_qty").alias("filled_qty")))


def spread_exits(exits: DataFrame) -> DataFrame:
    """One exit per trade from its parented closing rows."""
    return (exits.where(F.col("parent_order_id").isNotNull())
            .groupBy(*TRADE)
            .agg(_spread_price(F.col("filled_avg_price"), F.col("filled_qty"))
                 .alias("filled_avg_price"),
                 F.min("filled_qty").alias("filled_qty"),
                 F.max("filled_at").alias("filled_at")))


LEDGER_COLUMNS = ["trade_id", "symbol", "side", "date_opened", "entry_qty",
                  "entry_price", "stop_price", "exit_qty", "exit_price",
                  "date_closed", ACCT]


def trade_executions(entries: DataFrame, exits: DataFrame,
                     stop_prices: DataFrame) -> DataFrame:
    """Ledger: every entry beside every exit of its trade and the trade's
    lowest stop. Plain and spread rows are unioned first, so a trade that
    mixes them yields several ledger rows."""
    plain_in = entries.where(F.col("parent_order_id").isNull()).select(
        *TRADE, "symbol", "side", "filled_at", "filled_avg_price", "filled_qty")
    all_in = plain_in.unionByName(spread_entries(entries)).select(
        *TRADE, "symbol", "side", F.col("filled_at").alias("date_opened"),
        F.col("filled_qty").alias("entry_qty"),
        F.col("filled_avg_price").alias("entry_price"))
    plain_out = exits.where(F.col("parent_order_id").isNull()).select(
        *TRADE, "filled_avg_price", "filled_qty", "filled_at")
    all_out = plain_out.unionByName(spread_exits(exits)).select(
        *TRADE, F.col("filled_qty").alias("exit_qty"),
        F.col("filled_avg_price").alias("exit_price"),
        F.col("filled_at").alias("date_closed"))
    return (all_in.join(all_out, TRADE, "left")
            .join(stop_prices, TRADE, "left")
            .select(*LEDGER_COLUMNS))


CLOSED_COLUMNS = ["trade_id", "symbol", "side", "date_opened", "qty",
                  "entry_price", "stop_price", "exit_price", "date_closed",
                  ACCT, "equity"]


def closed_trades(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ledger rows closed exactly (exit quantity equals entry quantity) with
    the account equity of the UTC opening day (null without a snapshot)."""
    closed = (ledger.where(F.col("exit_qty") == F.col("entry_qty"))
              .withColumn("date", utc_date(F.col("date_opened"))))
    equity = snapshots.select(ACCT, "date", "equity")
    return (closed.join(equity, [ACCT, "date"], "left")
            .withColumn("qty", F.col("entry_qty").cast("double"))
            .select(*CLOSED_COLUMNS))
