"""Account equity against what the fills explain: exposure by day, profit by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.functions.arith import safe_div
from roundtrip.functions.calendar import month_label, utc_date
from roundtrip.operators.lots import contract_size
from roundtrip.operators.matching import ACCT, matching_key


def _held_days(rows: DataFrame, keys: list[str], value: str, last_day: Column) -> DataFrame:
    """``value`` of ``keys`` on every ``date`` from its ``day`` until the next row's, or ``last_day``."""
    following = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    until = F.least(F.coalesce(F.date_sub(following, 1), last_day), last_day)
    return rows.withColumn("until", until).where(F.col("day") <= F.col("until")).select(
        *keys, value, F.explode(F.sequence("day", "until")).alias("date"))


def daily_exposure(snapshots: DataFrame, positions: DataFrame, fills: DataFrame, from_date: dt.date) -> DataFrame:
    """Value of the open positions on every day with a snapshot, and its part of equity.

    ``positions`` are fills with ``position_after``; the last one up to the end
    of a day holds. ``fills`` of any account give the prices: a symbol is worth
    what its latest fill up to that day paid. Both are carried from day to day
    first, so that days are joined by equality, and no account's days are
    compared with all of its fills.
    """
    snapshots = snapshots.where(F.col("date") >= F.lit(from_date))
    # Fills without a time come first, and days before the first snapshot don't matter.
    day = F.greatest(F.coalesce(utc_date(F.col("filled_at")), F.lit(from_date)), F.lit(from_date)).alias("day")
    ends = snapshots.groupBy(ACCT).agg(F.max("date").alias("last_day"))
    last = F.max(F.struct(matching_key(), "position_after")).alias("last")
    held = positions.groupBy(ACCT, "symbol", day).agg(last).select(
        ACCT, "symbol", "day", F.col("last.position_after").alias("position")).join(ends, ACCT)
    held = _held_days(held, [ACCT, "symbol"], "position", F.col("last_day")).where(F.col("position") > 0)
    priced = fills.where(F.col("filled_avg_price").isNotNull() & F.col("filled_at").isNotNull())
    prices = priced.groupBy("symbol", day).agg(F.max(F.struct("filled_at", "filled_avg_price")).alias("last")).select(
        "symbol", "day", F.col("last.filled_avg_price").alias("price"))
    last_day = F.lit(snapshots.agg(F.max("date")).first()[0]).cast("date")
    prices = _held_days(prices, ["symbol"], "price", last_day)
    value = F.col("position").cast("double") * F.col("price") * contract_size()
    exposure = held.join(prices, ["symbol", "date"], "left").groupBy(ACCT, "date").agg(
        F.count("*").alias("open_positions"), F.count_if(F.col("price").isNull()).alias("unpriced_positions"),
        F.sum(value).alias("gross_exposure"))
    known = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("open_positions", "unpriced_positions")}
    gross = F.coalesce("gross_exposure", F.lit(0.0))
    return snapshots.join(exposure, [ACCT, "date"], "left").select(
        ACCT, "date", *known.values(), gross.alias("gross_exposure"), "equity",
        safe_div(gross, F.col("equity")).alias("exposure_ratio"))


def reconcile_equity(observations: DataFrame, lots: DataFrame, from_date: dt.date) -> DataFrame:
    """Monthly change of equity against the profit of the lots closed meanwhile.

    A month's row covers the time since the account's previous row, so that
    changes add up over months without observations too. Each lot looks its row
    up among the account's month ends, of which there are few.
    """
    seen = observations.where(F.col("equity").isNotNull() & (F.col("date") >= F.lit(from_date)))
    moment = F.struct("observed_at", "equity")
    # Of observations at one instant the smallest equity counts.
    last = F.max(F.struct("observed_at", -F.col("equity")))
    months = seen.groupBy(ACCT, month_label(F.col("observed_at")).alias("month")).agg(
        F.min(moment).alias("first"), last.alias("last"))
    months = months.select(ACCT, "month", "first", F.struct(
        F.col("last.observed_at").alias("observed_at"), (-F.col("last.col2")).alias("equity")).alias("last"))
    rows = months.withColumn("start", F.coalesce(
        F.lag("last").over(Window.partitionBy(ACCT).orderBy("month")), F.col("first")))
    ends = rows.groupBy(ACCT).agg(F.sort_array(F.collect_list("last.observed_at")).alias("ends"),
                                  F.min("start.observed_at").alias("begin"))
    end_at = F.get(F.filter("ends", lambda end: end >= F.col("closed_at")), F.lit(0))
    profit = lots.join(ends, ACCT).where(F.col("closed_at") > F.col("begin")).withColumn("end_at", end_at).groupBy(
        ACCT, "end_at").agg(F.sum("profit").alias("profit"), F.count_if(F.col("profit").isNull()).alias("unpriced"))
    realised = F.coalesce("profit", F.lit(0.0))
    start, end = F.col("start.equity"), F.col("last.equity")
    return rows.withColumn("end_at", F.col("last.observed_at")).join(profit, [ACCT, "end_at"], "left").select(
        ACCT, "month", F.col("start.observed_at").alias("start_at"), "end_at", start.alias("start_equity"),
        end.alias("end_equity"), realised.alias("realised_profit"),
        F.coalesce("unpriced", F.lit(0)).alias("unpriced_lots"), (end - start - realised).alias("unexplained"))
