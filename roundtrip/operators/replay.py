"""What closed trades would have returned with their stop at other distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.calendar import utc_date
from roundtrip.operators.lots import contract_size

DISTANCES = (0.01, 0.02, 0.05, 0.1, 0.2)
TRADE = ["symbol", "short", "entry_price", "date_opened", "date_closed"]
# Prices this near to a stop, as a part of it, reach it.
NEAR = 1e-9


def _stop() -> Column:
    return F.col("entry_price") * F.when(F.col("short"), 1 + F.col("distance")).otherwise(1 - F.col("distance"))


def _reached() -> Column:
    """Whether prices from ``low`` to ``high`` reach the stop."""
    return F.when(F.col("short"), F.col("high") >= _stop() * (1 - NEAR)).otherwise(F.col("low") <= _stop() * (1 + NEAR))


def stopped_at(trades: DataFrame, fills: DataFrame) -> DataFrame:
    """``price`` at which each of ``trades`` (``TRADE`` and ``distance``, distinct) is stopped, if it is.

    Prices are those that any account's fills of the symbol paid meanwhile. The
    extremes of each day tell on which day a stop was reached first; only that
    day's prices, and those of the trade's first and last day, are looked at
    one by one.
    """
    instants = fills.where(F.col("filled_at").isNotNull() & F.col("filled_avg_price").isNotNull()).groupBy(
        "symbol", "filled_at").agg(F.min("filled_avg_price").alias("low"), F.max("filled_avg_price").alias("high")
                                   ).withColumn("day", utc_date(F.col("filled_at")))
    days = instants.groupBy("symbol", "day").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    first, last = utc_date(F.col("date_opened")), utc_date(F.col("date_closed"))
    held = trades.where(F.col("date_opened") < F.col("date_closed")).groupBy(*TRADE).agg(
        F.collect_set("distance").alias("distances")).withColumn("day", F.explode(F.sequence(first, last)))
    hits = held.join(days, ["symbol", "day"]).withColumn("distance", F.explode("distances")).where(_reached())
    between = (F.col("day") > first) & (F.col("day") < last)
    looked_at = hits.groupBy(*TRADE, "distance").agg(F.array_compact(F.array(
        F.min(F.when(F.col("day") == first, F.col("day"))), F.min(F.when(between, F.col("day"))),
        F.max(F.when(F.col("day") == last, F.col("day"))))).alias("days"))
    inside = (F.col("filled_at") > F.col("date_opened")) & (F.col("filled_at") < F.col("date_closed"))
    worst = F.when(F.col("short"), F.col("high")).otherwise(F.col("low"))
    return (looked_at.withColumn("day", F.explode(F.array_distinct("days"))).join(instants, ["symbol", "day"])
            .where(inside & _reached()).groupBy(*TRADE, "distance")
            .agg(F.min(F.struct("filled_at", worst.alias("price"))).alias("stop"))
            .select(*TRADE, "distance", "stop.price"))


def replay_stops(view: DataFrame, fills: DataFrame, distances: Sequence[float] = DISTANCES) -> DataFrame:
    """Per account and distance: trades, how many the stop ends early, and returns with it and without."""
    known = [F.col(c).isNotNull() for c in ("date_opened", "date_closed", "entry_price", "exit_price")]
    for condition in known:
        view = view.where(condition)
    trades = view.where(F.col("equity") != 0).withColumns({
        "short": F.coalesce(F.col("side") == "bearish", F.lit(False)),
        "distance": F.explode(F.array(*[F.lit(float(d)) for d in distances]))})
    replayed = trades.join(stopped_at(trades.select(*TRADE, "distance").distinct(), fills), [*TRADE, "distance"], "left")

    def returned(price: Column) -> Column:
        gain = price - F.col("entry_price")
        move = F.when(F.col("side") == "bullish", gain).when(F.col("side") == "bearish", -gain)
        return F.sum(move * F.col("qty").cast("double") * contract_size() / F.col("equity"))

    return replayed.groupBy("account_number", "distance").agg(
        F.count("*").alias("trades"), F.count("price").alias("stopped_trades"),
        returned(F.coalesce("price", "exit_price")).alias("replayed_return"),
        returned(F.col("exit_price")).alias("actual_return"))
