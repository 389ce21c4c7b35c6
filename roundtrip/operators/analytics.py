"""Analyses over closed trades, stored equity and the raw feeds.

Running measures per account (drawdown, streaks) use two-level scans: the
ordered work happens inside (account, closing day) groups and only small
per-day summaries are combined across days, so a very active account never
has to be ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.functions.arith import safe_div
from roundtrip.functions.calendar import month_label, utc_date

ACCT = "account_number"
NULL_DAY = "0001-01-01"


def _closing_order(view: DataFrame) -> DataFrame:
    """Trades with a per-account ordering key and day chunk (closing order)."""
    return view.withColumns({
        "okey": F.struct(F.col("date_closed").isNotNull().alias("a"),
                         F.col("date_closed").alias("b"),
                         F.col("date_opened").isNotNull().alias("c"),
                         F.col("date_opened").alias("d"),
                         F.col("trade_id").alias("e"),
                         F.col("symbol").alias("f")),
        "chunk": F.coalesce(utc_date(F.col("date_closed")), F.lit(NULL_DAY).cast("date")),
        "ret": F.coalesce(F.col("return_pct"), F.lit(0.0)),
    })


def symbol_performance(view: DataFrame) -> DataFrame:
    """Closed trades, wins, mean R and summed return per symbol."""
    return (view.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count_if(F.col("risk_reward") > 0).alias("wins"),
                 F.avg("risk_reward").alias("avg_risk_reward"),
                 F.sum("return_pct").alias("total_return_pct")))


def account_drawdown(view: DataFrame) -> DataFrame:
    """Summed return per account and the largest fall of the running sum
    from its previous peak (the peak starts at 0)."""
    rows = _closing_order(view)
    w = Window.partitionBy(ACCT, "chunk").orderBy("okey")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("l_cum", F.sum("ret").over(upto)).withColumn(
        "l_peak", F.max("l_cum").over(upto))
    days = local.groupBy(ACCT, "chunk").agg(F.sum("ret").alias("c_sum"),
                                            F.max("l_cum").alias("c_max"))
    before = Window.partitionBy(ACCT).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (days.withColumn("offset", F.coalesce(F.sum("c_sum").over(before), F.lit(0.0)))
            .withColumn("prev_peak", F.max(F.col("offset") + F.col("c_max")).over(before))
            .select(ACCT, "chunk", "offset", "prev_peak"))
    scanned = local.join(days, [ACCT, "chunk"]).withColumns({
        "cum": F.col("offset") + F.col("l_cum"),
        "peak": F.greatest(F.lit(0.0), F.coalesce("prev_peak", F.lit(0.0)),
                           F.col("offset") + F.col("l_peak")),
    })
    return (scanned.groupBy(ACCT)
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.max_by("cum", "okey").alias("final_return"),
                 F.max(F.col("peak") - F.col("cum")).alias("max_drawdown")))


def win_streaks(view: DataFrame) -> DataFrame:
    """Longest runs of consecutive winning and non-winning trades per account.

    Runs are measured inside each closing day, summarised per day (leading
    run, trailing run, longest runs, whether the day is one run), and the
    day summaries are folded in order with a SQL ``aggregate``, so only one
    small row per account and day is ever gathered.
    """
    rows = _closing_order(view).withColumn(
        "win", F.coalesce(F.col("risk_reward") > 0, F.lit(False)))
    w = Window.partitionBy(ACCT, "chunk").orderBy("okey")
    runs = (rows.withColumn("rn", F.row_number().over(w))
            .withColumn("grp", F.col("rn") - F.row_number().over(
                Window.partitionBy(ACCT, "chunk", "win").orderBy("okey"))))
    run_len = (runs.groupBy(ACCT, "chunk", "win", "grp")
               .agg(F.count(F.lit(1)).alias("len"), F.min("rn").alias("first_rn"),
                    F.max("rn").alias("last_rn")))
    days = (run_len.groupBy(ACCT, "chunk")
            .agg(F.max("last_rn").alias("n"),
                 F.min_by(F.struct("win", "len"), "first_rn").alias("lead"),
                 F.max_by(F.struct("win", "len"), "last_rn").alias("trail"),
                 F.coalesce(F.max(F.when(F.col("win"), F.col("len"))), F.lit(0)).alias("best_w"),
                 F.coalesce(F.max(F.when(~F.col("win"), F.col("len"))), F.lit(0)).alias("best_l")))
    per_acct = days.groupBy(ACCT).agg(
        F.array_sort(F.collect_list(F.struct("chunk", "n", "lead", "trail", "best_w",
                                             "best_l"))).alias("days"))
    fold = F.expr("""
        aggregate(days,
          named_struct('bw', 0L, 'bl', 0L, 'win', false, 'len', 0L),
          (acc, d) -> named_struct(
            'bw', greatest(acc.bw, d.best_w,
                           if(acc.win and d.lead.win, acc.len + d.lead.len, 0L)),
            'bl', greatest(acc.bl, d.best_l,
                           if(not acc.win and not d.lead.win and acc.len > 0,
                              acc.len + d.lead.len, 0L)),
            'win', d.trail.win,
            'len', if(d.lead.len = d.n and acc.len > 0 and acc.win = d.lead.win,
                      acc.len + d.n, d.trail.len)))""")
    return per_acct.select(ACCT, fold.alias("s")).select(
        ACCT, F.col("s.bw").cast("long").alias("longest_win_streak"),
        F.col("s.bl").cast("long").alias("longest_loss_streak"))


def rolling_30d_return(view: DataFrame) -> DataFrame:
    """Per account and closing day: trades and summed return of the trailing
    30 calendar days (the day and the 29 before it)."""
    daily = (view.where(F.col("date_closed").isNotNull())
             .withColumn("day", utc_date(F.col("date_closed")))
             .groupBy(ACCT, "day")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("return_pct").alias("r")))
    w = (Window.partitionBy(ACCT).orderBy(F.unix_date("day"))
         .rangeBetween(-29, 0))
    return daily.select(ACCT, "day", F.sum("n").over(w).cast("long").alias("trades_30d"),
                        F.sum("r").over(w).alias("return_30d"))


def daily_equity_change(snapshots: DataFrame) -> DataFrame:
    """Change of stored equity from the account's previous snapshot."""
    w = Window.partitionBy(ACCT).orderBy("date")
    return (snapshots.select(ACCT, "date", "equity",
                             F.lag("date").over(w).alias("prev_date"),
                             F.lag("equity").over(w).alias("prev_equity"))
            .where(F.col("prev_date").isNotNull())
            .select(ACCT, "date", "prev_date", "equity", "prev_equity",
                    (safe_div(F.col("equity"), F.col("prev_equity")) - 1).alias("change_pct")))


def stop_coverage(closed: DataFrame) -> DataFrame:
    """Share of closed trades with a stop attached, per month of opening."""
    return (closed.withColumn("month", month_label(F.col("date_opened")))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.count("stop_price").alias("with_stop"))
            .withColumn("stop_share", F.col("with_stop") / F.col("trades")))


def account_summary(ledger: DataFrame, view: DataFrame, rejected: DataFrame) -> DataFrame:
    """One line per account with ledger rows: trades, closed trades, wins,
    summed return and rejected fills."""
    led = ledger.groupBy(ACCT).agg(F.count_distinct("trade_id").alias("ledger_trades"))
    closed = view.groupBy(ACCT).agg(
        F.count_distinct("trade_id").alias("closed_trades"),
        F.count_if(F.col("risk_reward") > 0).alias("wins"),
        F.sum("return_pct").alias("total_return_pct"))
    rej = rejected.groupBy(ACCT).agg(F.count(F.lit(1)).alias("rejected_fills"))
    return (led.join(closed, ACCT, "left").join(rej, ACCT, "left")
            .select(ACCT, "ledger_trades",
                    F.coalesce("closed_trades", F.lit(0)).cast("long").alias("closed_trades"),
                    F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                    "total_return_pct",
                    F.coalesce("rejected_fills", F.lit(0)).cast("long").alias("rejected_fills")))


def order_status_summary(lifecycle: DataFrame) -> DataFrame:
    """Orders and accounts per final status."""
    return (lifecycle.groupBy("final_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct(ACCT).alias("accounts")))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per UTC polling day: rows, rows polled more than a day after their
    event (fill, else creation) and the longest delay in whole seconds."""
    event = F.coalesce(F.col("filled_at"), F.col("created_at"))
    delay_us = F.unix_micros("polled_at") - F.unix_micros(event)
    return (feed.select(utc_date(F.col("polled_at")).alias("day"), delay_us.alias("d"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("d") > 86_400 * 1_000_000).alias("late_rows"),
                 F.floor(F.max("d") / 1_000_000).cast("long").alias("max_delay_seconds")))


def approx_distinct_symbols(fills: DataFrame) -> DataFrame:
    """Distinct symbols filled per account and month.

    Counted exactly in two stages: (account, month, symbol) triples are
    deduplicated map-side, then counted per group. The triples are far
    fewer than the fills, so this costs about what a sketch does, and it
    meets any error bound; a HyperLogLog++ sketch at 1% relative standard
    deviation can miss a 5% bound on small groups through register
    collisions, and one precise enough per group would weigh ~100 KB.
    """
    triples = (fills.where(F.col("filled_at").isNotNull())
               .select(ACCT, month_label(F.col("filled_at")).alias("month"), "symbol")
               .distinct())
    return (triples.groupBy(ACCT, "month")
            .agg(F.count("symbol").cast("double").alias("distinct_symbols")))


def _quantiles(value: Column, qs: list[float]) -> Column:
    return F.percentile_approx(value, qs, 10_000)


def approx_return_quantiles(view: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of return per opening month."""
    rows = view.where(F.col("return_pct").isNotNull()).withColumn(
        "month", month_label(F.col("date_opened")))
    return (rows.groupBy("month")
            .agg(F.count(F.lit(1)).alias("n"),
                 _quantiles(F.col("return_pct"), [0.1, 0.5, 0.9]).alias("q"))
            .select("month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_fill_latency(fills: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of creation-to-fill seconds per
    order type."""
    rows = fills.where(F.col("filled_at").isNotNull()).withColumn(
        "latency", (F.unix_micros("filled_at") - F.unix_micros("created_at")) / 1e6)
    return (rows.groupBy("order_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 _quantiles(F.col("latency"), [0.5, 0.99]).alias("q"))
            .select("order_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


# Reference SQL (DuckDB) for the feed-only analysis, used by the tests.
LATE_ROWS_PER_POLL_DAY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', polled_at) AS DATE) AS day,
         epoch_us(polled_at) - epoch_us(coalesce(filled_at, created_at)) AS us
  FROM order_feed)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE us > 86400000000) AS late_rows,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""

HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', polled_at)) AS window_start, status,
       count(*) AS rows
FROM order_feed GROUP BY ALL
"""
