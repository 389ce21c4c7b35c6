"""Build the report models from the stored tables, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.operators import ledger as lg
from roundtrip.operators import metrics as me
from roundtrip.operators import reports as rp
from roundtrip.plans.book import TradeBook
from roundtrip.plans.ingest import Feeds, Store, ingest_batch
from roundtrip.schemas import BUILD_REPORT
from roundtrip.session import fresh_dir

MODEL_ORDER = [
    "entry_executions", "exit_executions", "trade_executions", "closed_trades",
    "trades_view", "trade_count", "daily_performance", "weekly_performance",
    "monthly_performance", "avg_performance_day", "avg_performance_week",
    "avg_performance_month",
]


def build_models(spark: SparkSession, store: Store) -> DataFrame:
    """Build and store every model from the stored tables; report row counts
    and whether the trades view passes its trade-id tests (no null id, no
    account and id twice). Each model is read back from storage by the next,
    so every step starts from materialised input."""
    executions = store.read(spark, "executions")
    stops = store.read(spark, "stop_orders")
    snapshots = store.read(spark, "account_snapshots")

    def save(name: str, df: DataFrame) -> DataFrame:
        path = store.path(f"models/{name}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    built: dict[str, DataFrame] = {}
    built["entry_executions"] = save("entry_executions", lg.entry_executions(executions))
    built["exit_executions"] = save("exit_executions", lg.exit_executions(executions))
    built["trade_executions"] = save("trade_executions", lg.trade_executions(
        built["entry_executions"], built["exit_executions"], lg.trade_stop_price(stops)))
    built["closed_trades"] = save("closed_trades",
                                  lg.closed_trades(built["trade_executions"], snapshots))
    built["trades_view"] = save("trades_view", me.trades_view(built["closed_trades"]))
    built["trade_count"] = save("trade_count", rp.trade_count(built["trades_view"]))
    counted = rp.trades_with_counts(built["trades_view"])
    built["daily_performance"] = save("daily_performance", rp.daily_performance(counted))
    built["weekly_performance"] = save("weekly_performance", rp.weekly_performance(counted))
    built["monthly_performance"] = save("monthly_performance", rp.monthly_performance(counted))
    built["avg_performance_day"] = save("avg_performance_day",
                                        rp.avg_performance_day(built["daily_performance"]))
    built["avg_performance_week"] = save("avg_performance_week",
                                         rp.avg_performance_week(built["weekly_performance"]))
    built["avg_performance_month"] = save("avg_performance_month",
                                          rp.avg_performance_month(built["monthly_performance"]))

    view = built["trades_view"]
    tests = view.agg(
        F.count_if(F.col("trade_id").isNull()).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct("account_number", "trade_id")).alias("dups"),
    ).first()
    passed = tests["nulls"] == 0 and tests["dups"] == 0
    counts = [(name, built[name].count(), passed) for name in MODEL_ORDER]
    return spark.createDataFrame(counts, BUILD_REPORT)


def build_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(fresh_dir(spark, "models"))
    ingest_batch(spark, Feeds.from_folder(spark, data_dir), store,
                 book=TradeBook.shared(spark, data_dir))
    return build_models(spark, store)
