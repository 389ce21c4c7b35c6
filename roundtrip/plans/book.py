"""A lazily built chain of every derived table, from landed feeds to reports.

``TradeBook`` wires the operators together once so that each report, check
or load can ask for the stage it needs. Every attribute is a lazy DataFrame
built on first access; Spark reuses identical exchanges when a stage feeds
several branches of one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundtrip.operators import accounts as acc
from roundtrip.operators import flatten as fl
from roundtrip.operators import ledger as lg
from roundtrip.operators import matching as mt
from roundtrip.operators import metrics as me
from roundtrip.operators import reports as rp
from roundtrip.operators.lots import matched_lots
from roundtrip.schemas import EXECUTIONS, STOP_ORDERS
from roundtrip.session import cut_lineage
from roundtrip.sources import load_table, order_stream, read_account_feed
from roundtrip.sources.files import table_path

# Orders created before this UTC date are ignored unless a job says otherwise.
DEFAULT_FROM_DATE = dt.date(2026, 2, 26)


INPUTS = ("order_feed", "order_messages", "account_feed", "accounts")
_SHARED: dict[tuple, "TradeBook"] = {}


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number and size of all input files, in subfolders too, and a checksum of
    their names and times. Spark lists the files, as for any table it reads."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [table_path(data_dir, name) for name in INPUTS])
    return tuple(files.agg(F.count(F.lit(1)), F.sum("length"),
                           F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


class TradeBook:
    """Derived tables for one order stream and one account feed.

    ``orders`` is a typed order stream (see ``roundtrip.sources``);
    ``observations`` are typed account observations, ``registry`` the
    stored account registry. ``candidates`` may be given in place of orders,
    if versions were selected before.
    """

    def __init__(self, orders: DataFrame | None, observations: DataFrame | None = None,
                 registry: DataFrame | None = None,
                 from_date: str | dt.date = DEFAULT_FROM_DATE,
                 checkpoint: bool = True, candidates: DataFrame | None = None):
        if candidates is not None:
            self.candidates = candidates
        self.orders = orders
        self._observations = observations
        self._registry = registry
        self.from_date = fl.as_date(from_date)
        self.checkpoint = checkpoint

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str,
               from_date: str | dt.date = DEFAULT_FROM_DATE,
               polled_before: dt.datetime | None = None) -> "TradeBook":
        """The book over ``data_dir`` built once per session and input state.

        Its materialised stages (selected fills, positions, matched fills,
        allocated stops) are then shared by every job over the same inputs,
        as stored models are. The key includes the size and modification
        time of every input file, so changed inputs get a new book.
        """
        key = (id(spark), data_dir.rstrip("/"), fl.as_date(from_date), polled_before,
               _input_state(spark, data_dir))
        book = _SHARED.get(key)
        if book is None:
            book = cls.from_folder(spark, data_dir, from_date, polled_before)
            _SHARED[key] = book
        return book

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    from_date: str | dt.date = DEFAULT_FROM_DATE,
                    polled_before: dt.datetime | None = None) -> "TradeBook":
        """Book over the landed tables of ``data_dir``.

        ``polled_before`` keeps only order rows polled (messages: received)
        before that instant, i.e. what a load at that time would have seen.
        """
        feed = load_table(spark, data_dir, "order_feed")
        messages = load_table(spark, data_dir, "order_messages")
        if polled_before is not None:
            feed = feed.where(F.col("polled_at") < F.lit(polled_before))
            messages = messages.where(F.col("received_at") < F.lit(polled_before))
        return cls(order_stream(feed, messages),
                   read_account_feed(load_table(spark, data_dir, "account_feed")),
                   load_table(spark, data_dir, "accounts"), from_date)

    # ------------------------------------------------------------ accounts
    @property
    def observations(self) -> DataFrame:
        if self._observations is None:
            raise ValueError("this book has no account feed")
        return self._observations

    @property
    def registry(self) -> DataFrame:
        if self._registry is None:
            raise ValueError("this book has no account registry")
        return self._registry

    @cached_property
    def accounts(self) -> DataFrame:
        return acc.append_accounts(self.registry, self.observations)

    @cached_property
    def snapshots(self) -> DataFrame:
        return acc.daily_snapshots(self.observations)

    # -------------------------------------------------------------- orders
    @cached_property
    def flat(self) -> DataFrame:
        return fl.flatten_orders(self.orders)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Materialise a stage that feeds many branches.

        A reliable checkpoint (in ``spark.checkpoint.dir``) cuts the lineage
        back to the raw feeds, so later stages plan quickly and recover from
        lost executors without recomputing the feeds.
        """
        return cut_lineage(df, self.checkpoint)

    @cached_property
    def candidates(self) -> DataFrame:
        """Fill and stop versions chosen per order in one pass, materialised."""
        return self._cut(fl.select_candidates(self.flat, self.from_date))

    @cached_property
    def candidate_fills(self) -> DataFrame:
        """Selected fills with the chosen version's order type."""
        return fl.fills_of(self.candidates)

    @cached_property
    def fills(self) -> DataFrame:
        return self.candidate_fills.select(*fl.FILL_COLUMNS)

    @cached_property
    def stops(self) -> DataFrame:
        return fl.stops_of(self.candidates)

    @cached_property
    def classified(self) -> DataFrame:
        return fl.classify_intent(self.fills)

    @cached_property
    def assigned(self) -> DataFrame:
        return self._cut(mt.assign_trade_ids(self.classified, checkpoint=self.checkpoint))

    @cached_property
    def capacity(self) -> DataFrame:
        return mt.entry_capacity(self.assigned)

    @cached_property
    def allocated(self) -> DataFrame:
        return self._cut(mt.allocated_stops(self.stops, self.capacity))

    @cached_property
    def executions(self) -> DataFrame:
        """Rows of the stored executions table: matched fills only."""
        return (self.assigned.where(F.col("trade_id").isNotNull())
                .select(*[F.col(f.name).cast(f.dataType) for f in EXECUTIONS.fields]))

    @cached_property
    def stop_orders(self) -> DataFrame:
        """Rows of the stored stop_orders table: allocated stops only."""
        return (self.allocated.where(F.col("trade_id").isNotNull())
                .select(*[F.col(f.name).cast(f.dataType) for f in STOP_ORDERS.fields]))

    # -------------------------------------------------------------- ledger
    @cached_property
    def entries(self) -> DataFrame:
        return lg.entry_executions(self.assigned)

    @cached_property
    def exits(self) -> DataFrame:
        return lg.exit_executions(self.assigned)

    @cached_property
    def stop_prices(self) -> DataFrame:
        return lg.trade_stop_price(self.allocated)

    @cached_property
    def ledger(self) -> DataFrame:
        return lg.trade_executions(self.entries, self.exits, self.stop_prices)

    @cached_property
    def closed(self) -> DataFrame:
        return lg.closed_trades(self.ledger, self.snapshots)

    @cached_property
    def view(self) -> DataFrame:
        return me.trades_view(self.closed)

    # ---------------------------------------------------------------- lots
    @cached_property
    def lots(self) -> DataFrame:
        """Closes matched to the opens they used up, and opens left over, materialised."""
        return self._cut(matched_lots(self.classified))

    # ------------------------------------------------------------- reports
    @cached_property
    def counts(self) -> DataFrame:
        return rp.trade_count(self.view)

    @cached_property
    def counted(self) -> DataFrame:
        return rp.trades_with_counts(self.view)

    @cached_property
    def daily(self) -> DataFrame:
        return rp.daily_performance(self.counted)

    @cached_property
    def weekly(self) -> DataFrame:
        return rp.weekly_performance(self.counted)

    @cached_property
    def monthly(self) -> DataFrame:
        return rp.monthly_performance(self.counted)
