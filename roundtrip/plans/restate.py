"""Restating accounts when order rows arrive late or are repaired.

Either can renumber the trades of an account and change stop capacity, so
matching is redone from the whole history, but only for the accounts of these
rows. Their stored executions are replaced by a new version; all others stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.plans.book import DEFAULT_FROM_DATE, TradeBook
from roundtrip.plans.ingest import DEFAULT_AS_OF, Feeds, Store, shared_loads, two_loads
from roundtrip.schemas import EXECUTIONS, REJECTED_ORDERS
from roundtrip.session import cut_lineage, fresh_dir
from roundtrip.sources import order_stream, rejected_orders, repair_orders
from roundtrip.sources.tables import VersionedTable

ACCT = "account_number"
# Versions of the stored tables: as loaded at first, and as restated.
LOADED, RESTATED = 0, 1


def late_accounts(feeds: Feeds, as_of: dt.datetime) -> DataFrame:
    """Accounts with at least one order row polled (received) at or after ``as_of``."""
    late = order_stream(feeds.order_feed.where(F.col("polled_at") >= F.lit(as_of)),
                        feeds.order_messages.where(F.col("received_at") >= F.lit(as_of)))
    return late.select(ACCT).distinct()


def _restated(spark: SparkSession, store: Store, loaded: TradeBook, orders: DataFrame,
              accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Executions of ``accounts`` before and after they are matched again from ``orders``.

    The store holds those of all accounts: as ``loaded``, then restated.
    """
    executions = VersionedTable(spark, store.path("executions"), EXECUTIONS)
    executions.replace(loaded.executions, loaded.executions, LOADED)
    accounts = cut_lineage(accounts)
    book = TradeBook(orders.join(accounts, ACCT, "left_semi"), from_date=loaded.from_date)
    executions.replace(book.executions, accounts, RESTATED)
    return executions.read(of=accounts, before=RESTATED), executions.read(of=accounts)


def restate_late_orders(spark: SparkSession, feeds: Feeds, store: Store, as_of: dt.datetime = DEFAULT_AS_OF,
                        from_date=DEFAULT_FROM_DATE, loaded: TradeBook | None = None) -> DataFrame:
    """Executions whose trade changes when late rows join the history.

    ``loaded`` is the book of the rows polled before ``as_of``.
    """
    before, after = _restated(spark, store, loaded or feeds.polled_before(as_of).book(from_date),
                              order_stream(feeds.order_feed, feeds.order_messages), late_accounts(feeds, as_of))
    a = before.select(ACCT, "execution_id", F.col("trade_id").alias("old_trade_id"))
    b = after.select(ACCT, "execution_id", F.col("trade_id").alias("new_trade_id"))
    return (a.join(b, [ACCT, "execution_id"], "full")
            .where(~F.col("old_trade_id").eqNullSafe(F.col("new_trade_id")))
            .select(ACCT, "execution_id", "old_trade_id", "new_trade_id"))


def recover_rejected_orders(spark: SparkSession, feeds: Feeds, store: Store, from_date=DEFAULT_FROM_DATE,
                            loaded: TradeBook | None = None) -> DataFrame:
    """Executions of the accounts whose rejected rows could be repaired, with their trades before and now.

    The store's ``quarantine`` holds all rejected rows at first, and then those
    that can't be repaired. ``loaded`` is the book without repaired rows.
    """
    quarantine = VersionedTable(spark, store.path("quarantine"), REJECTED_ORDERS, key="source")
    rejected = rejected_orders(feeds.order_feed, feeds.order_messages)
    quarantine.replace(rejected, rejected, LOADED)
    repaired, rest = repair_orders(quarantine.read(before=RESTATED))
    quarantine.replace(rest, quarantine.keys(LOADED), RESTATED)
    repaired = cut_lineage(repaired)
    orders = order_stream(feeds.order_feed, feeds.order_messages).unionByName(repaired)
    before, after = _restated(spark, store, loaded or feeds.book(from_date), orders, repaired.select(ACCT).distinct())
    old = before.select(ACCT, "execution_id", F.col("trade_id").alias("old_trade_id"))
    return after.join(old, [ACCT, "execution_id"], "left").select(
        ACCT, "execution_id", "symbol", "filled_at", "filled_qty", "filled_avg_price", "old_trade_id", "trade_id")


def page_drift(spark: SparkSession, feeds: Feeds, store: Store,
               as_of: dt.datetime = DEFAULT_AS_OF, from_date=DEFAULT_FROM_DATE,
               books: tuple[TradeBook, TradeBook] | None = None) -> DataFrame:
    """Stored executions whose frozen trade id differs from full-history matching.

    Stored rows come from two loads (before ``as_of``, then all rows, each
    inserting only unseen executions), as an insert-only poller writes them;
    the full-history ids come from matching all rows at once.
    """
    books = books or (feeds.polled_before(as_of).book(from_date), feeds.book(from_date))
    stored, _ = two_loads(spark, feeds, store, "executions", as_of, from_date, books)
    full = books[1].executions.select(
        ACCT, "execution_id", F.col("trade_id").alias("full_trade_id"))
    return (stored.select(ACCT, "execution_id", "symbol",
                          F.col("trade_id").alias("stored_trade_id"))
            .join(full, [ACCT, "execution_id"], "left")
            .where(~F.col("stored_trade_id").eqNullSafe(F.col("full_trade_id")))
            .withColumn("drift", F.col("full_trade_id") - F.col("stored_trade_id")))


# ------------------------------------------------------------------ jobs

def restate_late_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restate_late_orders(spark, Feeds.from_folder(spark, data_dir), Store(fresh_dir(spark, "restate")),
                               loaded=TradeBook.shared(spark, data_dir, polled_before=DEFAULT_AS_OF))


def recover_rejected_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_rejected_orders(spark, Feeds.from_folder(spark, data_dir), Store(fresh_dir(spark, "recover")),
                                   loaded=TradeBook.shared(spark, data_dir))


def broker_page_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_drift(spark, Feeds.from_folder(spark, data_dir),
                      Store(fresh_dir(spark, "drift")), books=shared_loads(spark, data_dir))

