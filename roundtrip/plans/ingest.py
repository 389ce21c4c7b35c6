"""Batch loads into the four stored tables.

A load reads the landed feeds, quarantines unreadable rows, matches the whole
history of every account at once, checks keys and required columns, and
inserts only rows whose key is not stored yet, so replaying a load adds
nothing. Rejected fills and stops are stored with their reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.operators import matching as mt
from roundtrip.operators import quality as qa
from roundtrip.plans.book import DEFAULT_FROM_DATE, TradeBook
from roundtrip.schemas import (
    ACCOUNTS, ACCOUNT_SNAPSHOTS, EXECUTIONS, LOAD_REPORT, REJECTED_ORDERS, STOP_ORDERS)
from roundtrip.session import fresh_dir
from roundtrip.sources import load_table, order_stream, read_account_feed, rejected_orders
from roundtrip.operators.accounts import daily_snapshots, new_accounts
from roundtrip.sources.tables import count_rows, insert_if_absent, insert_surplus, read_table, table_exists

# Default load time splitting "earlier" from "late" order rows.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

TABLES = {
    "accounts": (ACCOUNTS, ["account_number"]),
    "account_snapshots": (ACCOUNT_SNAPSHOTS, ["account_number", "date"]),
    "executions": (EXECUTIONS, ["account_number", "execution_id"]),
    "stop_orders": (STOP_ORDERS, ["account_number", "id"]),
}


@dataclass
class Store:
    """Folder holding the stored tables, one parquet folder each."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        return read_table(spark, self.path(name), schema)


@dataclass
class Feeds:
    """Landed inputs of one load."""

    order_feed: DataFrame
    order_messages: DataFrame
    account_feed: DataFrame
    registry: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        return cls(*(load_table(spark, data_dir, n) for n in
                     ("order_feed", "order_messages", "account_feed", "accounts")))

    def polled_before(self, instant: dt.datetime) -> "Feeds":
        """Only the order rows a load at ``instant`` would have seen."""
        return Feeds(self.order_feed.where(F.col("polled_at") < F.lit(instant)),
                     self.order_messages.where(F.col("received_at") < F.lit(instant)),
                     self.account_feed, self.registry)

    def landed(self, since: dt.datetime | None, until: dt.datetime | None) -> "Feeds":
        """Rows polled, received or observed from ``since`` on and before ``until`` (null: no limit)."""
        def part(rows: DataFrame, time: str) -> DataFrame:
            rows = rows if since is None else rows.where(F.col(time) >= F.lit(since))
            return rows if until is None else rows.where(F.col(time) < F.lit(until))

        return Feeds(part(self.order_feed, "polled_at"), part(self.order_messages, "received_at"),
                     part(self.account_feed, "observed_at"), self.registry)

    def book(self, from_date=DEFAULT_FROM_DATE) -> TradeBook:
        return TradeBook(order_stream(self.order_feed, self.order_messages),
                         read_account_feed(self.account_feed), self.registry, from_date)


def _rejected_fills(book: TradeBook) -> DataFrame:
    return mt.unmatched_fills(book.fills, book.assigned)


def ingest_batch(spark: SparkSession, feeds: Feeds, store: Store,
                 from_date=DEFAULT_FROM_DATE, book: TradeBook | None = None) -> DataFrame:
    """One load of all sources into ``store``; returns new and total rows.

    The accounts table starts as the given registry; accounts seen in the
    feed and not registered are appended with their first observed currency
    and type. Snapshots keep the first observation of each account and day.
    Executions and stop orders are the matched fills and allocated stops.
    """
    book = book or feeds.book(from_date)

    # Quarantine and rejects are kept; a replay adds nothing to them.
    insert_surplus(spark, store.path("quarantine"),
                   rejected_orders(feeds.order_feed, feeds.order_messages), REJECTED_ORDERS)
    rejects = _rejected_fills(book)
    insert_if_absent(spark, store.path("rejected_fills"), rejects,
                     ["account_number", "execution_id"], rejects.schema)
    stop_rejects = mt.unmatched_stops(book.allocated)
    insert_if_absent(spark, store.path("rejected_stops"), stop_rejects,
                     ["account_number", "id"], stop_rejects.schema)

    # Key and required-column checks of the latest load.
    checks = qa.check_unique({"executions": book.executions, "stop_orders": book.stop_orders,
                              "account_snapshots": book.snapshots})
    checks.write.mode("overwrite").parquet(store.path("load_checks"))
    qa.check_not_null({"executions": book.executions, "stop_orders": book.stop_orders}) \
        .write.mode("overwrite").parquet(store.path("load_null_checks"))

    if not _exists(spark, store, "accounts"):
        feeds.registry.select(*ACCOUNTS.fieldNames()).write.mode("append").parquet(
            store.path("accounts"))
    registry = store.read(spark, "accounts")
    new = {
        "accounts": insert_if_absent(spark, store.path("accounts"),
                                     new_accounts(registry, book.observations),
                                     ["account_number"], ACCOUNTS),
        "account_snapshots": insert_if_absent(spark, store.path("account_snapshots"),
                                              book.snapshots, TABLES["account_snapshots"][1],
                                              ACCOUNT_SNAPSHOTS),
        "executions": insert_if_absent(spark, store.path("executions"), book.executions,
                                       TABLES["executions"][1], EXECUTIONS),
        "stop_orders": insert_if_absent(spark, store.path("stop_orders"), book.stop_orders,
                                        TABLES["stop_orders"][1], STOP_ORDERS),
    }
    report = [(name, new[name], count_rows(spark, store.path(name), TABLES[name][0]))
              for name in TABLES]
    return spark.createDataFrame(report, LOAD_REPORT)


def _exists(spark: SparkSession, store: Store, name: str) -> bool:
    return table_exists(spark, store.path(name))


def two_loads(spark: SparkSession, feeds: Feeds, store: Store, table: str,
              as_of: dt.datetime = DEFAULT_AS_OF, from_date=DEFAULT_FROM_DATE,
              books: tuple[TradeBook, TradeBook] | None = None) -> tuple[DataFrame, list[int]]:
    """Load ``table`` from rows polled before ``as_of``, then from all rows.

    The second load inserts only keys not stored by the first, so stored
    rows keep their first values. Returns the table and the inserted counts,
    which are also stored as ``load_report``, a row for each load.
    """
    schema, key = TABLES[table]
    counts = []
    books = books or (feeds.polled_before(as_of).book(from_date), feeds.book(from_date))
    for book in books:
        rows = book.executions if table == "executions" else book.stop_orders
        counts.append(insert_if_absent(spark, store.path(table), rows, key, schema))
        total = count_rows(spark, store.path(table), schema)
        spark.createDataFrame([(table, counts[-1], total)], LOAD_REPORT).write.mode("append").parquet(
            store.path("load_report"))
    return store.read(spark, table), counts


# ------------------------------------------------------------------ jobs

def ingest_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed tables of ``data_dir`` into a new store."""
    return ingest_batch(spark, Feeds.from_folder(spark, data_dir),
                        Store(fresh_dir(spark, "store")),
                        book=TradeBook.shared(spark, data_dir))


def append_accounts(spark: SparkSession, registry: DataFrame, observations: DataFrame,
                    store: Store) -> DataFrame:
    """Store accounts seen in ``observations`` that aren't registered yet.

    The stored registry starts as ``registry``; its rows are never changed.
    """
    if not _exists(spark, store, "accounts"):
        registry.select(*ACCOUNTS.fieldNames()).write.parquet(store.path("accounts"))
    insert_if_absent(spark, store.path("accounts"), new_accounts(store.read(spark, "accounts"), observations),
                     TABLES["accounts"][1], ACCOUNTS)
    return store.read(spark, "accounts")


def append_snapshots(spark: SparkSession, observations: DataFrame, store: Store) -> DataFrame:
    """Store the first equity of each account and day that has none yet."""
    insert_if_absent(spark, store.path("account_snapshots"), daily_snapshots(observations),
                     TABLES["account_snapshots"][1], ACCOUNT_SNAPSHOTS)
    return store.read(spark, "account_snapshots")


def append_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_accounts(spark, load_table(spark, data_dir, "accounts"),
                           read_account_feed(load_table(spark, data_dir, "account_feed")),
                           Store(fresh_dir(spark, "store")))


def append_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_snapshots(spark, read_account_feed(load_table(spark, data_dir, "account_feed")),
                            Store(fresh_dir(spark, "store")))


def shared_loads(spark: SparkSession, data_dir: str,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[TradeBook, TradeBook]:
    """Books of a load at ``as_of`` and of a load over all rows."""
    return (TradeBook.shared(spark, data_dir, polled_before=as_of),
            TradeBook.shared(spark, data_dir))


def append_executions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = two_loads(spark, Feeds.from_folder(spark, data_dir),
                         Store(fresh_dir(spark, "store")), "executions",
                         books=shared_loads(spark, data_dir))
    return table


def append_stop_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = two_loads(spark, Feeds.from_folder(spark, data_dir),
                         Store(fresh_dir(spark, "store")), "stop_orders",
                         books=shared_loads(spark, data_dir))
    return table
