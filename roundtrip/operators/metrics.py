"""Per-trade risk and return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.arith import round2, safe_div
from roundtrip.functions.calendar import utc_date

VIEW_COLUMNS = [
    "trade_id", "symbol", "side", "date_opened", "qty", "entry_price",
    "stop_price", "exit_price", "date_closed", "equity", "capital_required",
    "duration_days", "risk_size", "risk_reward", "risk_per_trade",
    "return_pct", "return_per_day_pct", "account_number",
]


def trades_view(closed: DataFrame) -> DataFrame:
    """Capital, duration, risk size, R multiple, risk and return per trade.

    * ``mult``: 100 for symbols longer than 8 characters (options), else 1.
    * ``move``: exit - entry for bullish trades, entry - exit for bearish.
    * ``risk_reward`` is R = move / stop distance (signed by direction),
      rounded to 2 places; without R it falls back to ``return_pct * 100``.
    * ``return_pct`` is risk_per_trade * R, else move * qty * mult / equity;
      it is a fraction, not a percentage.

    Divisions by zero or by null give null, so fallbacks apply and no
    infinities reach the reports.
    """
    bullish = F.col("side") == "bullish"
    bearish = F.col("side") == "bearish"
    entry, exit_, stop = F.col("entry_price"), F.col("exit_price"), F.col("stop_price")
    qty, equity = F.col("qty"), F.col("equity")
    mult = F.when(F.length("symbol") > 8, F.lit(100.0)).otherwise(F.lit(1.0))
    move = F.when(bullish, exit_ - entry).when(bearish, entry - exit_)
    dist = F.when(bullish, entry - stop).when(bearish, stop - entry)
    days = F.datediff(utc_date(F.col("date_closed")), utc_date(F.col("date_opened"))).cast("long")
    staged = (closed
              .withColumn("capital_required", qty * entry * mult)
              .withColumn("duration_days", days)
              .withColumn("risk_size", round2(F.abs(entry - stop) * qty * mult))
              .withColumn("_r", round2(safe_div(move, dist)))
              .withColumn("risk_per_trade", safe_div(F.col("risk_size"), equity))
              .withColumn("return_pct", F.coalesce(
                  F.col("risk_per_trade") * F.col("_r"),
                  safe_div(move * qty * mult, equity)))
              .withColumn("risk_reward", F.coalesce(F.col("_r"), F.col("return_pct") * 100))
              .withColumn("return_per_day_pct", safe_div(
                  F.col("return_pct"),
                  F.when(F.col("duration_days") == 0, F.lit(1)).otherwise(F.col("duration_days")))))
    return staged.select(*VIEW_COLUMNS)
