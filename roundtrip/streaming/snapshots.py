"""Daily equity snapshots maintained from the account feed as a stream.

Every batch recomputes the first observation of each day for the accounts it
touched, so an earlier observation that arrives late still wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundtrip.operators.accounts import daily_snapshots
from roundtrip.plans.ingest import Store
from roundtrip.session import fresh_dir
from roundtrip.sources import read_account_feed
from roundtrip.streaming.ingest import Batch, LiveBook, follow


def stream_account_snapshots(spark: SparkSession, data_dir: str, store: Store,
                             max_files: int | None = None) -> DataFrame:
    """Stream all observations that have landed; returns the stored snapshots."""
    book = LiveBook(spark, store)

    def on_batch(batch: Batch, version: int) -> None:
        accounts = book.take_observations(read_account_feed(batch["account_feed"]), version)
        book.snapshots.replace(daily_snapshots(book.observations.read(of=accounts)), accounts, version)

    follow(spark, data_dir, ["account_feed"], on_batch, store.path("_checkpoints/observations"),
           max_files).awaitTermination()
    return book.snapshots.read()


def stream_account_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_account_snapshots(spark, data_dir, Store(fresh_dir(spark, "snapshots")))
