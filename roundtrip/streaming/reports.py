"""Reports kept current while orders and observations stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from roundtrip.operators import ledger as lg
from roundtrip.operators import reports as rp
from roundtrip.operators.metrics import trades_view
from roundtrip.plans.book import DEFAULT_FROM_DATE
from roundtrip.plans.ingest import Store
from roundtrip.schemas import ORDER_FEED_RAW
from roundtrip.session import fresh_dir
from roundtrip.sources.tables import VersionedTable, table_exists
from roundtrip.streaming.ingest import LiveBook, start_ingestion
from roundtrip.streaming.sources import stream_table


def closed_trades_of(book: LiveBook, accounts: DataFrame) -> DataFrame:
    """Closed trades of ``accounts``, from their stored executions, stops and snapshots."""
    executions = book.executions.read(of=accounts)
    ledger = lg.trade_executions(lg.entry_executions(executions), lg.exit_executions(executions),
                                 lg.trade_stop_price(book.stop_orders.read(of=accounts)))
    return trades_view(lg.closed_trades(ledger, book.snapshots.read(of=accounts)))


class DailyReport:
    """The daily report over a live book; a batch revises only the days it changes."""

    def __init__(self, book: LiveBook):
        trades = closed_trades_of(book, book.executions.keys()).schema
        self.trades = book.table("trades_view", trades)
        self.days: VersionedTable = book.table("daily_performance", self._report(
            book.spark.createDataFrame([], trades)).schema, "day")

    @staticmethod
    def _report(trades: DataFrame) -> DataFrame:
        return rp.daily_performance(rp.trades_with_counts(trades))

    def revise(self, book: LiveBook, accounts: DataFrame, version: int) -> None:
        """Restate the trades of ``accounts``, and the days they opened on before or now."""
        self.trades.replace(closed_trades_of(book, accounts), accounts, version)
        changed = self.trades.read(of=accounts).unionByName(self.trades.read(of=accounts, before=version))
        days = changed.select(rp.day_of().alias("day")).distinct()
        there = self.trades.read().withColumn("day", rp.day_of()).join(days, "day", "left_semi")
        self.days.replace(self._report(there), days, version)


def stream_daily_performance(spark: SparkSession, data_dir: str, store: Store,
                             from_date=DEFAULT_FROM_DATE, max_files: int | None = None) -> DataFrame:
    """Stream all that has landed; returns the daily report, which is empty without trades."""
    report = DailyReport(LiveBook(spark, store, from_date))
    start_ingestion(spark, data_dir, store, from_date, max_files, then=report.revise).awaitTermination()
    return report.days.read()


def stream_daily_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_daily_performance(spark, data_dir, Store(fresh_dir(spark, "daily")))


BATCH_COUNTS = StructType([
    StructField("window_start", TimestampType()),
    StructField("status", StringType()),
    StructField("rows", LongType()),
    StructField("newest", TimestampType()),
    StructField("step", LongType()),
])


def stream_order_status_counts(spark: SparkSession, data_dir: str, store: Store,
                               max_files: int | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Hourly row counts per status of the order feed.

    Rows land in any order, so no watermark may drop late ones. Each batch
    stores its own counts under its number, which a replay overwrites, and
    publishes the totals of the windows that it changed or completed; a window
    is complete once a row polled at or after its end was read. When the input
    ends, the windows still open are published. The latest total per window
    and status holds.
    """
    counts_path, published_path = store.path("status_counts"), store.path("published_counts")

    def write(rows: DataFrame, path: str, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/step={step}")

    def publish(step: int, ended: bool) -> None:
        counts = spark.read.schema(BATCH_COUNTS).parquet(counts_path)
        # How far the feed was before this step, and is now.
        before, now = counts.agg(F.max(F.when(F.col("step") < step, F.col("newest"))), F.max("newest")).first()
        end = F.col("window_start") + F.expr("interval 1 hour")
        newly = end > F.lit(before) if before else F.lit(True)
        totals = counts.groupBy("window_start", "status").agg(
            F.sum("rows").alias("rows"), F.max("step").alias("changed"))
        chosen = end > F.lit(now) if ended else (end <= F.lit(now)) & (newly | (F.col("changed") == step))
        write(totals.where(chosen).select("window_start", "status", "rows"), published_path, step)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id  # the odd number after it is for the end of the input
        write(batch.groupBy(F.date_trunc("hour", "polled_at").alias("window_start"), "status")
              .agg(F.count(F.lit(1)).alias("rows"), F.max("polled_at").alias("newest")), counts_path, step)
        publish(step, ended=False)

    query = (stream_table(spark, data_dir, "order_feed", ORDER_FEED_RAW, max_files)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", store.path("_checkpoints/status_counts"))
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    if not table_exists(spark, counts_path):
        return spark.createDataFrame([], BATCH_COUNTS).select("window_start", "status", "rows")
    last = spark.read.schema(BATCH_COUNTS).parquet(counts_path).agg(F.max("step")).first()[0]
    if last is not None:
        publish(last + 1, ended=True)
    latest = F.max_by(F.col("rows"), F.col("step")).alias("rows")
    return (spark.read.schema(BATCH_COUNTS).parquet(published_path)
            .groupBy("window_start", "status").agg(latest))


def stream_order_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_order_status_counts(spark, data_dir, Store(fresh_dir(spark, "status")))
