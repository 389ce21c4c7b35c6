"""Period performance reports.

Every report is a grouped aggregate (partial aggregation before the shuffle)
over closed trades. The pooled reports use the established weighting: the
trade count of a period sums, per trade, the number of trades opened at the
same instant, so n trades opened together count n * n. The ``*_exact``
variants count each trade once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundtrip.functions.calendar import iso_week_label, month_label, utc_date

ACCT = "account_number"
MEASURES = ["nr_of_trades", "accuracy", "avg_risk_per_trade", "avg_win",
            "avg_loss", "avg_return_pct", "total_return_pct"]


def trade_count(view: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trades and winning trades (R > 0) per exact opening timestamp."""
    keys = (by or []) + ["date_opened"]
    return (view.where(F.col("date_opened").isNotNull())
            .groupBy(*keys)
            .agg(F.count_if(F.col("risk_reward") > 0).alias("winning_trades"),
                 F.count(F.lit(1)).alias("nr_of_trades"))
            .select(*(by or []), "winning_trades", "nr_of_trades", "date_opened"))


def trades_with_counts(view: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each closed trade with the counts of its opening instant.

    The counts are an aggregate joined back on the timestamp (rather than a
    window over it), so a burst of trades at one instant is combined
    map-side instead of landing in one task.
    """
    keys = (by or []) + ["date_opened"]
    counts = trade_count(view, by)
    return (view.where(F.col("date_opened").isNotNull())
            .join(counts, keys)
            .select(ACCT, "trade_id", "date_opened", "nr_of_trades",
                    "winning_trades", "risk_per_trade", "risk_reward", "return_pct"))


def _measures(trades: Column, wins: Column) -> list[Column]:
    rr = F.col("risk_reward")
    return [
        F.sum(trades).cast("long").alias("nr_of_trades"),
        (F.sum(wins).cast("double") / F.sum(trades).cast("double")).alias("accuracy"),
        F.avg("risk_per_trade").alias("avg_risk_per_trade"),
        F.coalesce(F.avg(F.when(rr > 0, rr)), F.lit(0.0)).alias("avg_win"),
        F.coalesce(F.avg(F.when(rr < 0, rr)), F.lit(0.0)).alias("avg_loss"),
        F.avg("return_pct").alias("avg_return_pct"),
        F.sum("return_pct").alias("total_return_pct"),
    ]


def period_report(counted: DataFrame, period: Column, name: str,
                  by: list[str] | None = None) -> DataFrame:
    """The seven period measures over ``trades_with_counts`` rows."""
    keys = (by or []) + [name]
    return (counted.withColumn(name, period)
            .groupBy(*keys)
            .agg(*_measures(F.col("nr_of_trades"), F.col("winning_trades")))
            .select(*keys, *MEASURES))


def exact_period_report(view: DataFrame, period: Column, name: str) -> DataFrame:
    """Period measures counting every trade once."""
    win = (F.col("risk_reward") > 0).cast("long")
    return (view.where(F.col("date_opened").isNotNull())
            .withColumn(name, period)
            .groupBy(name)
            .agg(*_measures(F.lit(1), F.coalesce(win, F.lit(0))))
            .select(name, *MEASURES))


def day_of(c: str = "date_opened") -> Column:
    return utc_date(F.col(c))


def week_of(c: str = "date_opened") -> Column:
    return iso_week_label(F.col(c))


def month_of(c: str = "date_opened") -> Column:
    return month_label(F.col(c))


def daily_performance(counted: DataFrame) -> DataFrame:
    return period_report(counted, day_of(), "day")


def weekly_performance(counted: DataFrame) -> DataFrame:
    return period_report(counted, week_of(), "week")


def monthly_performance(counted: DataFrame) -> DataFrame:
    """Monthly report, sorted by month (the only ordered report)."""
    return period_report(counted, month_of(), "month").orderBy("month")


def monthly_performance_by_account(view: DataFrame) -> DataFrame:
    """Monthly report per account; instant counts are taken within the account."""
    counted = trades_with_counts(view, by=[ACCT])
    return period_report(counted, month_of(), "month", by=[ACCT])


def daily_performance_exact(view: DataFrame) -> DataFrame:
    return exact_period_report(view, day_of(), "day")


def monthly_performance_exact(view: DataFrame) -> DataFrame:
    return exact_period_report(view, month_of(), "month").orderBy("month")


def yearly_average(report: DataFrame, year: Column) -> DataFrame:
    """Mean total return and mean trade count per year over active periods."""
    return (report.withColumn("year", year).groupBy("year")
            .agg(F.avg("total_return_pct").alias("avg_total_return_pct"),
                 F.avg("nr_of_trades").alias("avg_nr_of_trades")))


def avg_performance_day(daily: DataFrame) -> DataFrame:
    return yearly_average(daily, F.year("day").cast("long"))


def avg_performance_week(weekly: DataFrame) -> DataFrame:
    """Per ISO week-based year: the first four characters of the week label."""
    return yearly_average(weekly, F.substring("week", 1, 4))


def avg_performance_month(monthly: DataFrame, calendar_year: bool = False) -> DataFrame:
    """Per last four characters of the month label, the established grouping
    (so every month is its own group); ``calendar_year=True`` groups by the
    first four characters, the calendar year."""
    year = F.substring("month", 1, 4) if calendar_year else F.substring("month", -4, 4)
    return yearly_average(monthly, year)
