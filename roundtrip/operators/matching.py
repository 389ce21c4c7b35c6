"""Trade matching: positions, trade ids and stop allocation.

Fills of an account are visited in *matching order*: ``filled_at`` (nulls
first), then ``top_order_id``, then ``leg_pos`` (then ``execution_id``, which
makes the order total).

Positions
    Per account and symbol an open adds its quantity, a close subtracts it,
    and the position is floored at zero after each step. The floored running
    sum has a closed form (Lindley's recursion)::

        position_n = S_n - least(0, min_{k<=n} S_k)

    where ``S`` is the plain running sum of signed quantities. Both ``S`` and
    its running minimum are prefix scans that decompose over chunks, so they
    are computed as a *two-level scan*: a window per (account, symbol, day)
    and a small window over the per-day summaries. No single task ever has
    to hold the whole history of a busy symbol.

Trade ids
    An *epoch* of a symbol starts at every open on a flat (or never seen)
    symbol and lasts until the next such open; later closes belong to it even
    after the position reached zero. Each epoch gets one trade when it starts:
    a new trade, unless the starting fill's parent order is already bound to
    a trade, in which case it joins that trade. A parent is bound by its first
    fill that takes part in a trade (an open, or a close on a seen symbol),
    to that fill's epoch. Fills whose parent was bound earlier take the
    parent's trade; other fills take their epoch's trade; closes on a symbol
    never opened are rejected. Epochs that join an earlier trade point to an
    earlier epoch, so the pointers form a forest; its roots are the new
    trades, found by pointer jumping (joins), and numbered 1, 2, ... per
    account in the order they start. Everything is windows, aggregates and
    joins: no per-account Python loop.

Stop allocation
    Per account and symbol, trades queue by trade id with their opened
    quantity as capacity; stops, ordered by creation time, go whole to the
    head trade and use up its capacity; a trade leaves the queue once its
    capacity is used up, and any overshoot is discarded. The overshoot makes
    this a renewal process rather than a prefix sum, so it runs as one
    streaming pass over narrow rows sorted by (account, symbol): only the
    current symbol's trade queue is held in memory, never its stops. Where a
    trade is used up is searched in the stops' running sums.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roundtrip.functions.calendar import utc_date
from roundtrip.functions.numbers import QTY_TYPE, SUM_QTY_TYPE
from roundtrip.session import cut_lineage

ACCT = "account_number"
# Chunk of the two-level scans: the UTC day of the fill; fills without a
# time form the first chunk.
NULL_DAY = "0001-01-01"
# Stands for no trade while stops are allocated; trades count from 1.
NO_TRADE = 0


def matching_key() -> Column:
    """Struct that sorts fills in matching order (nulls first, total)."""
    return F.struct(
        F.col("filled_at").isNotNull().alias("has_time"),
        F.coalesce(F.col("filled_at"), F.timestamp_micros(F.lit(0))).alias("t"),
        F.col("top_order_id").alias("top"),
        F.col("leg_pos").alias("leg"),
        F.col("execution_id").alias("xid"))


def _day_chunk(ts: Column) -> Column:
    return F.coalesce(utc_date(ts), F.lit(NULL_DAY).cast("date"))


def _wide(c: Column) -> Column:
    return c.cast(SUM_QTY_TYPE)


def positions(classified: DataFrame, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Classified fills with ``pos_before``, ``position_after`` and epochs.

    Adds: ``mkey`` (matching order), ``qty0`` (null quantity as 0),
    ``pos_before``, ``position_after``, ``is_start`` (an open on a flat or
    unseen symbol), and ``epoch`` = struct(xid, parent): execution and parent
    order of the latest start at or before the fill in its account and symbol
    (null before the first open). ``by`` names the columns that keep positions
    of an account apart.
    """
    keys = [ACCT, *by]
    qty0 = F.coalesce(F.col("filled_qty"), F.lit(0).cast(QTY_TYPE))
    fills = classified.withColumns({
        "mkey": matching_key(),
        "qty0": qty0,
        "delta": F.when(F.col("intent_class") == "open", qty0).otherwise(-qty0)
        .cast(SUM_QTY_TYPE),
        "chunk": _day_chunk(F.col("filled_at")),
    })

    # Level 1: running sums inside each (account, symbol, day).
    w_chunk = Window.partitionBy(*keys, "chunk").orderBy("mkey")
    upto = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w_chunk.rowsBetween(Window.unboundedPreceding, -1)
    local = (fills.withColumn("l_sum", _wide(F.sum("delta").over(upto)))
             .withColumns({"l_min": F.min("l_sum").over(upto),
                           "l_min_prev": F.min("l_sum").over(before)}))

    # Level 2: carry totals and minima across the days of a symbol.
    days = (local.groupBy(*keys, "chunk")
            .agg(_wide(F.sum("delta")).alias("c_sum"), F.min("l_sum").alias("c_min")))
    w_days = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (days
            .withColumn("offset", F.coalesce(_wide(F.sum("c_sum").over(w_days)),
                                             F.lit(0).cast(SUM_QTY_TYPE)))
            .select(*keys, "chunk", "offset",
                    _wide(F.min(_wide(F.col("offset") + F.col("c_min"))).over(w_days))
                    .alias("prev_min")))

    zero = F.lit(0).cast(SUM_QTY_TYPE)
    s_after = (F.col("offset") + F.col("l_sum")).cast(SUM_QTY_TYPE)
    min_after = F.least(F.col("prev_min"), (F.col("offset") + F.col("l_min")).cast(SUM_QTY_TYPE))
    s_before = (s_after - F.col("delta")).cast(SUM_QTY_TYPE)
    min_before = F.least(F.col("prev_min"),
                         (F.col("offset") + F.col("l_min_prev")).cast(SUM_QTY_TYPE))
    pos_before = (s_before - F.least(zero, F.coalesce(min_before, zero))).cast(QTY_TYPE)
    pos = (local.join(days, [*keys, "chunk"])
           .withColumns({
               "position_after": (s_after - F.least(zero, min_after)).cast(QTY_TYPE),
               "pos_before": pos_before,
               "is_start": (F.col("intent_class") == "open") & (pos_before == 0)}))

    # Epoch of every fill: the latest start at or before it, again as a
    # two-level scan (running max inside the day, carried across days).
    start = F.when(F.col("is_start"), F.struct(
        F.col("mkey").alias("k"), F.col("parent_order_id").alias("parent")))
    pos = pos.withColumn("l_epoch", F.max(start).over(upto))
    day_epochs = (pos.groupBy(*keys, "chunk").agg(F.max(start).alias("c_epoch")))
    day_epochs = (day_epochs
                  .withColumn("prev_epoch", F.max("c_epoch").over(w_days))
                  .select(*keys, "chunk", "prev_epoch"))
    latest = F.coalesce("l_epoch", "prev_epoch")
    return (pos.join(day_epochs, [*keys, "chunk"])
            .withColumn("epoch", F.when(latest.isNotNull(), F.struct(
                latest["k"]["xid"].alias("xid"), latest["parent"].alias("parent"))))
            .drop("l_sum", "l_min", "l_min_prev", "offset", "prev_min",
                  "l_epoch", "prev_epoch", "delta"))


def open_positions(fills: DataFrame) -> DataFrame:
    """Symbols whose position after their last fill is still above zero.

    ``fills`` come from ``positions`` or ``assign_trade_ids``.
    """
    last = F.max(F.struct(matching_key(), "position_after", "filled_at")).alias("_last")
    return (fills.groupBy(ACCT, "symbol").agg(last)
            .where(F.col("_last.position_after") > 0)
            .select(ACCT, "symbol",
                    F.col("_last.position_after").alias("open_qty"),
                    F.col("_last.filled_at").alias("last_fill_at")))


# ------------------------------------------------------------------ trade ids

def _resolve_roots(pointers: DataFrame, checkpoint: bool) -> DataFrame:
    """Follow epoch pointers to their roots by pointer jumping.

    ``pointers`` has (account_number, xid, ptr) for epochs that join an
    earlier epoch's trade. Returns (account_number, xid, root). Each round
    halves every remaining chain; rounds stop when no pointer leads to
    another pointing epoch, which a single count detects.
    """
    current = pointers
    while True:
        hop = current.select(ACCT, F.col("xid").alias("ptr"), F.col("ptr").alias("next"))
        stepped = (current.join(hop, [ACCT, "ptr"], "left")
                   .select(ACCT, "xid", F.coalesce("next", "ptr").alias("ptr"),
                           F.col("next").isNotNull().alias("moved")))
        stepped = cut_lineage(stepped, checkpoint)
        if stepped.where("moved").limit(1).count() == 0:
            return stepped.select(ACCT, "xid", F.col("ptr").alias("root"))
        current = stepped.drop("moved")


def _number_trades(roots: DataFrame) -> DataFrame:
    """Number root epochs 1, 2, ... per account in start order.

    Two-level: a row number inside each (account, day) plus the count of
    earlier days' trades, so a busy account is never ranked in one task.
    """
    roots = roots.withColumn("chunk", _day_chunk(F.col("mkey.t")).alias("chunk"))
    roots = roots.withColumn(
        "chunk", F.when(F.col("mkey.has_time"), F.col("chunk"))
        .otherwise(F.lit(NULL_DAY).cast("date")))
    per_day = roots.groupBy(ACCT, "chunk").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.withColumn(
        "base", F.coalesce(F.sum("n").over(
            Window.partitionBy(ACCT).orderBy("chunk")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = roots.join(per_day.select(ACCT, "chunk", "base"), [ACCT, "chunk"])
    return ranked.select(
        ACCT, "xid",
        (F.col("base") + F.row_number().over(
            Window.partitionBy(ACCT, "chunk").orderBy("mkey"))).cast("long")
        .alias("trade_id"))


def assign_trade_ids(classified: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Classified fills with ``trade_id`` and inherited ``parent_order_id``.

    Returns every classified fill (rejected closes have a null trade_id) with
    its original columns, ``intent_class``, ``position_after``,
    ``trade_id`` and ``parent_order_id`` replaced by the inherited parent.
    """
    # Ids are most of what a fill weighs, so the matching order isn't stored beside them.
    pos = cut_lineage(positions(classified).drop("mkey", "qty0", "pos_before", "chunk"), checkpoint)
    pos = pos.withColumn("mkey", matching_key())
    matchable = (F.col("intent_class") == "open") | F.col("epoch").isNotNull()

    # A parent binds to the epoch of its first fill that takes a trade.
    bindings = (pos.where(F.col("parent_order_id").isNotNull() & matchable)
                .groupBy(ACCT, "parent_order_id")
                .agg(F.min(F.struct(F.col("mkey").alias("k"),
                                    F.col("epoch.xid").alias("xid"))).alias("bound")))

    # Epochs that start on a fill whose parent was bound earlier point to the
    # parent's epoch; all others start a new trade.
    starts = pos.where("is_start").select(ACCT, F.col("execution_id").alias("xid"),
                                          "mkey", "parent_order_id")
    parented_starts = (starts.where(F.col("parent_order_id").isNotNull())
                       .join(bindings, [ACCT, "parent_order_id"]))
    pointers = (parented_starts.where(F.col("bound.k") < F.col("mkey"))
                .select(ACCT, "xid", F.col("bound.xid").alias("ptr")))
    links = _resolve_roots(pointers, checkpoint)
    roots = starts.join(pointers.select(ACCT, "xid"), [ACCT, "xid"], "left_anti")
    numbered = _number_trades(roots)
    epoch_trade = numbered.unionByName(
        links.join(numbered.withColumnRenamed("xid", "root"), [ACCT, "root"])
        .select(ACCT, "xid", "trade_id"))

    # Fills whose parent was bound before them take the parent's epoch.
    with_parent = (pos.where(F.col("parent_order_id").isNotNull())
                   .join(bindings, [ACCT, "parent_order_id"], "left")
                   .withColumn("label", F.when(F.col("bound.k") < F.col("mkey"),
                                               F.col("bound.xid"))
                               .otherwise(F.col("epoch.xid")))
                   .drop("bound"))
    without_parent = pos.where(F.col("parent_order_id").isNull()).withColumn(
        "label", F.col("epoch.xid"))
    labelled = with_parent.unionByName(without_parent)
    inherited = F.when(F.col("parent_order_id").isNull()
                       & (F.col("intent_class") == "close")
                       & F.col("epoch").isNotNull(),
                       F.col("epoch.parent")).otherwise(F.col("parent_order_id"))
    return (labelled
            .withColumn("parent_order_id", inherited)
            .drop("mkey", "is_start", "epoch")
            .join(epoch_trade.withColumnRenamed("xid", "label"), [ACCT, "label"], "left")
            .drop("label"))


def unmatched_fills(fills: DataFrame, assigned: DataFrame) -> DataFrame:
    """Selected fills that take no part in a trade, with the reason."""
    cols = [ACCT, "execution_id", "symbol", "filled_at"]
    unknown = (fills.where(~F.coalesce(
        F.col("position_intent").isin("buy_to_open", "sell_to_open",
                                      "buy_to_close", "sell_to_close"), F.lit(False)))
        .select(*cols, F.lit("unknown_intent").alias("reason")))
    orphan = (assigned.where(F.col("trade_id").isNull())
              .select(*cols, F.lit("close_without_open").alias("reason")))
    return unknown.unionByName(orphan)


def entry_capacity(assigned: DataFrame) -> DataFrame:
    """Opened quantity per account, symbol and trade: what stops can use up."""
    return (assigned.where((F.col("intent_class") == "open") & F.col("trade_id").isNotNull())
            .groupBy(ACCT, "symbol", "trade_id")
            .agg(F.sum(F.coalesce(F.col("filled_qty"), F.lit(0).cast(QTY_TYPE)))
                 .cast(QTY_TYPE).alias("entry_qty")))


# ------------------------------------------------------------ stop allocation

_ALLOC_SCHEMA = StructType([
    StructField(ACCT, StringType()),
    StructField("id", StringType()),
    StructField("trade_id", LongType()),
])


def _allocate_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate stops over rows sorted by (account, symbol, kind, order).

    Per key the capacities (kind 0, by trade id) arrive before the stops
    (kind 1, by creation time then id). A single pass keeps only the current
    key's trade queue in memory, and looks up in the running sums of the stops
    where each trade is used up: the work in Python follows the trades.
    """
    queue = _TradeQueue()
    schema = to_arrow_schema(_ALLOC_SCHEMA)
    key = None
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        quantities, trade_ids = _units(batch["qty"]), batch["trade_id"].to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(np.concatenate([[True], _changes(batch[ACCT]) | _changes(batch["symbol"])
                                                 | (np.diff(kinds) != 0)])) if len(batch) else []
        trades = np.zeros(len(batch), np.int64)
        for start, end in zip(changes, [*changes[1:], len(batch)]):
            found = batch[ACCT][start].as_py(), batch["symbol"][start].as_py()
            if found != key:
                key, queue = found, _TradeQueue()
            if kinds[start] == 0:
                queue.add(trade_ids[start:end].astype(np.int64).tolist(), quantities[start:end].tolist())
            else:
                trades[start:end] = queue.allocate(quantities[start:end])
        stops = np.flatnonzero(kinds == 1)
        taken = trades[stops]
        yield pa.RecordBatch.from_arrays(
            [batch[ACCT].take(pa.array(stops)), batch["id"].take(pa.array(stops)),
             pa.array(taken, mask=taken == NO_TRADE)], schema=schema)


class _TradeQueue:
    """Trades of one account and symbol, used up by stops in turn."""

    def __init__(self):
        self._trades: list[int] = []
        self._left: list[int] = []
        self._head = 0

    def add(self, trades: list[int], capacities: list[int]) -> None:
        self._trades += trades
        self._left += capacities

    def allocate(self, stops: np.ndarray) -> np.ndarray:
        """The trade of each stop; the last of a trade's stops may exceed what is left of it."""
        trades = np.full(len(stops), NO_TRADE)
        sums = stops.cumsum()
        rising = bool((stops >= 0).all())
        start, used = 0, 0
        while start < len(stops) and self._head < len(self._trades):
            goal = used + self._left[self._head]
            if rising:
                last = max(start, int(np.searchsorted(sums, goal)))
            else:
                enough = sums[start:] >= goal
                last = start + int(enough.argmax()) if enough.any() else len(stops)
            trades[start:last + 1] = self._trades[self._head]
            if last >= len(stops):
                self._left[self._head] = goal - int(sums[-1])
                break
            self._head += 1
            start, used = last + 1, int(sums[last])
        return trades


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it."""
    codes = column.dictionary_encode().indices.fill_null(-1).to_numpy()
    return np.diff(codes) != 0


def _units(quantities: pa.Array) -> np.ndarray:
    """Exact quantities in billionths: 64-bit integers, or Python's where their sum may not fit."""
    low_high = np.frombuffer(quantities.buffers()[1], np.int64)[2 * quantities.offset:][:2 * len(quantities)]
    low, high = low_high[::2], low_high[1::2]
    if (high == low >> 63).all() and np.abs(low.astype(np.float64)).sum() < 2 ** 62:
        return low
    return high.astype(object) * 2 ** 64 + low.view(np.uint64).astype(object)


def _quantity(c: Column) -> Column:
    """Quantities reach Python as exact decimals, never null."""
    return F.coalesce(c, F.lit(0)).cast(QTY_TYPE)


def allocate_stops(stops: DataFrame, capacity: DataFrame) -> DataFrame:
    """Trade of each stop (null when no capacity is left), per account and id.

    Capacities and stops are unioned into one narrow frame, hash-partitioned
    by (account, symbol) and sorted within partitions, then allocated in one
    streaming pass per partition.
    """
    caps = capacity.select(
        ACCT, "symbol", F.lit(0).alias("kind"), F.lit(True).alias("has_time"),
        F.lit(0).cast("long").alias("t"), F.col("trade_id").cast("long").alias("trade_id"),
        _quantity(F.col("entry_qty")).alias("qty"), F.lit(None).cast("string").alias("id"))
    narrow = stops.select(
        ACCT, "symbol", F.lit(1).alias("kind"),
        F.col("created_at").isNotNull().alias("has_time"),
        F.coalesce(F.unix_micros("created_at"), F.lit(0)).alias("t"),
        F.lit(None).cast("long").alias("trade_id"),
        _quantity(F.col("qty")).alias("qty"), "id")
    rows = (caps.unionByName(narrow)
            .repartition(ACCT, "symbol")
            .sortWithinPartitions(ACCT, "symbol", "kind", "trade_id", "has_time", "t", "id"))
    return rows.mapInArrow(_allocate_sorted, schema=_ALLOC_SCHEMA)


def allocated_stops(stops: DataFrame, capacity: DataFrame) -> DataFrame:
    """Selected stops with their allocated ``trade_id`` (null when rejected)."""
    return stops.join(allocate_stops(stops, capacity), [ACCT, "id"], "left")


def unmatched_stops(allocated: DataFrame) -> DataFrame:
    """Stops that found no open capacity."""
    return (allocated.where(F.col("trade_id").isNull())
            .select(ACCT, "id", "symbol", "created_at",
                    F.lit("no_open_capacity").alias("reason")))
