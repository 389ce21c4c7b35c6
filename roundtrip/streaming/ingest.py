"""Continuous ingestion that restates only the accounts a batch touches.

Order feed, order messages and account observations are read as one stream, so
a single query with one checkpoint writes all stored tables, whatever its
trigger. Because a late row can renumber the trades of its account, every
batch matches the accounts it touched again from their whole history, which is
kept with one row per order, and replaces their stored rows (see
``VersionedTable``). Everything a batch writes is stored under its number: a
batch that runs again after a crash overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roundtrip.operators import flatten as fl
from roundtrip.operators.accounts import daily_snapshots, new_accounts
from roundtrip.plans.book import DEFAULT_FROM_DATE, TradeBook
from roundtrip.plans.ingest import Store
from roundtrip.schemas import (
    ACCOUNT_FEED_RAW, ACCOUNT_SNAPSHOTS, ACCOUNTS, EXECUTIONS, ORDER_FEED_RAW, ORDER_MESSAGES_RAW,
    ORDER_STREAM, STOP_ORDERS)
from roundtrip.session import fresh_dir
from roundtrip.sources import load_table, order_stream, read_account_feed, rejected_orders
from roundtrip.sources.tables import VersionedTable
from roundtrip.streaming.sources import stream_table

ACCT = "account_number"
SOURCES = {"order_feed": ORDER_FEED_RAW, "order_messages": ORDER_MESSAGES_RAW, "account_feed": ACCOUNT_FEED_RAW}
# The registry as given comes before all batches.
REGISTRY_VERSION = -1


class LiveBook:
    """Stored tables kept current batch by batch, and the history behind them.

    ``version`` is the number of the batch. The methods that take rows return
    the accounts whose stored rows have to follow.
    """

    def __init__(self, spark: SparkSession, store: Store, from_date=DEFAULT_FROM_DATE):
        self.spark, self.store, self.from_date = spark, store, from_date
        candidates = self._candidates(spark.createDataFrame([], ORDER_STREAM)).schema
        observations = read_account_feed(spark.createDataFrame([], ACCOUNT_FEED_RAW)).schema
        self.candidates = self.table("history/orders", candidates)
        self.observations = self.table("history/observations", observations)
        self.accounts = self.table("accounts", ACCOUNTS)
        self.snapshots = self.table("account_snapshots", ACCOUNT_SNAPSHOTS)
        self.executions = self.table("executions", EXECUTIONS)
        self.stop_orders = self.table("stop_orders", STOP_ORDERS)

    def table(self, name: str, schema, key: str = ACCT) -> VersionedTable:
        return VersionedTable(self.spark, self.store.path(name), schema, key)

    def _candidates(self, orders: DataFrame) -> DataFrame:
        return fl.select_candidates(fl.flatten_orders(orders), self.from_date)

    def register(self, registry: DataFrame) -> None:
        """Start the accounts table with ``registry``, unless that was done before."""
        if self.accounts.keys(REGISTRY_VERSION).isEmpty():
            self.accounts.replace(registry, registry, REGISTRY_VERSION)

    def take_orders(self, orders: DataFrame, version: int) -> DataFrame:
        """Add typed order rows to the history of their accounts."""
        new = self._candidates(orders).persist()
        held = self.candidates.read(of=new, before=version)
        self.candidates.replace(fl.merge_candidates(held.unionByName(new)), new, version)
        new.unpersist()
        return self.candidates.keys(version)

    def take_observations(self, observations: DataFrame, version: int) -> DataFrame:
        """Add typed observations to the history of their accounts."""
        new = observations.distinct().persist()
        held = self.observations.read(of=new, before=version)
        self.observations.replace(held.unionByName(new).distinct(), new, version)
        new.unpersist()
        return self.observations.keys(version)

    def match(self, accounts: DataFrame, version: int) -> None:
        """Restate executions and stop orders from the history of ``accounts``."""
        book = TradeBook(None, from_date=self.from_date, candidates=self.candidates.read(of=accounts))
        self.executions.replace(book.executions, accounts, version)
        self.stop_orders.replace(book.stop_orders, accounts, version)

    def observe(self, accounts: DataFrame, version: int) -> None:
        """Restate snapshots, and the accounts that the registry lacks."""
        seen = self.observations.read(of=accounts)
        self.snapshots.replace(daily_snapshots(seen), accounts, version)
        new = new_accounts(self.accounts.read(before=REGISTRY_VERSION + 1), seen)
        self.accounts.replace(new, new, version)


Batch = dict[str, DataFrame]  # the rows of each source


def follow(spark: SparkSession, data_dir: str, sources: list[str], on_batch: Callable[[Batch, int], None],
           checkpoint: str, max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start one query over several landed tables; ``on_batch`` gets the rows of each.

    By default it stops once it has read what has landed; with a
    ``processingTime`` trigger it runs on until it is stopped.
    """
    parts = [stream_table(spark, data_dir, name, SOURCES[name], max_files).select(F.struct("*").alias(name))
             for name in sources]
    rows = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)

    def split(batch: DataFrame, version: int) -> None:
        on_batch({name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in sources}, version)

    return (rows.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_ingestion(spark: SparkSession, data_dir: str, store: Store, from_date=DEFAULT_FROM_DATE,
                    max_files: int | None = None, trigger: dict | None = None,
                    then: Callable[[LiveBook, DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start keeping the four stored tables in ``store`` current.

    Unreadable rows go to ``quarantine``, whole and with the reason. ``then``
    is called after each batch with the accounts that it restated.
    """
    book = LiveBook(spark, store, from_date)
    book.register(load_table(spark, data_dir, "accounts"))

    def on_batch(batch: Batch, version: int) -> None:
        feed, messages = batch["order_feed"], batch["order_messages"]
        rejected_orders(feed, messages).write.mode("overwrite").parquet(store.path(f"quarantine/version={version}"))
        traded = book.take_orders(order_stream(feed, messages), version)
        observed = book.take_observations(read_account_feed(batch["account_feed"]), version)
        if not traded.isEmpty():
            book.match(traded, version)
        if not observed.isEmpty():
            book.observe(observed, version)
        if then:
            then(book, traded.unionByName(observed).select(ACCT).distinct(), version)

    return follow(spark, data_dir, list(SOURCES), on_batch, store.path("_checkpoints/ingestion"), max_files, trigger)


def ingest_stream(spark: SparkSession, data_dir: str, store: Store, from_date=DEFAULT_FROM_DATE,
                  max_files: int | None = None) -> DataFrame:
    """Stream all that has landed into ``store``; returns the stored executions.

    Running it again with the same store goes on where it stopped.
    """
    start_ingestion(spark, data_dir, store, from_date, max_files).awaitTermination()
    return LiveBook(spark, store, from_date).executions.read()


def ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_stream(spark, data_dir, Store(fresh_dir(spark, "stream")))
