"""Remove byte strings of a given length that occur more than once.

Sorting every suffix of a corpus would take many times its size. As in
induced sorting, only sampled suffixes are compared, and what they decide is
passed on to the suffixes that lead to them:

1. Every string of ``length`` bytes leads to the sample that its own bytes
   pick, the smallest hash of ``SAMPLE`` bytes inside it. All strings that
   lead to one place form a *run*.
2. Runs are grouped by their sample. Where the sample is unique, no string of
   the run repeats; where all runs with a sample are alike, all of them do.
3. Runs that share a sample but differ are cut into blocks, and blocks into
   single strings, and each level is decided in the same way.

Grouping and sorting are Spark's, spill to disk, and carry hashes, not texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import stored, text_check, texts

SAMPLE = 40
BLOCK = 16
# Odd, so that it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
# Bytes hashed at once; texts beyond it are read in overlapping stretches.
STRETCH = 1 << 22
POSITION = np.uint64((1 << 24) - 1)
# Rows read at once, and rows and bytes passed on at once.
IN_ROWS = 1_000
OUT_ROWS = 1 << 14
OUT_BYTES = 1 << 24


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``kept``, ``n_bytes``, ``n_removed``, ``n_spans``.

    ``kept`` is the UTF-8 text without every byte that lies in a string of
    ``length`` bytes which also starts elsewhere, in any document. Strings
    never span documents and are judged on the input. Cuts may split a
    character, so ``kept`` is binary. ``n_spans`` counts the removed stretches.

    Null texts are read as empty; texts shorter than ``length`` stay whole.
    Repeated rows repeat each other's strings and are emptied where they are
    long enough. Other columns are not carried along.
    """
    packed = _packed(texts(docs, id_col, text_col))
    runs = _runs(texts(docs, id_col, text_col), length)
    groups = stored(
        runs.groupBy("sample").agg(F.count("*").alias("n"), F.min("run").alias("a"), F.max("run").alias("b"))
        .where("n > 1").select("sample", (F.col("a") != F.col("b")).alias("mixed")), "samples")
    shared = stored(runs.join(groups, "sample").drop("sample"), "shared-runs")

    # Equal runs need one witness at the next level, however often they occur.
    kinds = stored(shared.where("mixed").groupBy("run").agg(
        F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"),
        F.min(F.struct("doc_id", "check", "start", "size", "lead")).alias("one")), "kinds")
    whole = shared.where("not mixed").select("doc_id", "check", "start", "size").unionByName(
        shared.where("mixed").join(kinds.where("copies > 1").select("run"), "run")
        .select("doc_id", "check", "start", "size"))

    witnesses = stored(_witnesses(packed, kinds.select("one.*", "copies"), length), "witnesses")
    found = _decide(witnesses, length)
    marks = whole.unionByName(found).groupBy("doc_id", "check").agg(
        F.collect_set(F.struct("start", "size")).alias("marks"))
    return _kept(_joined(packed, marks), length)


def _scan(frame: DataFrame, fields: list[T.StructField],
          rows_of: Callable[[dict], Iterator[tuple]]) -> DataFrame:
    """Map every row, a dict, to any number of tuples."""
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)
    return frame.mapInArrow(lambda batches: _mapped(batches, arrow, rows_of), schema)


def _mapped(batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows_of: Callable[[dict], Iterator[tuple]],
            most_bytes: int = OUT_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of the tuples, passed on once they have ``OUT_ROWS`` rows or ``most_bytes`` of texts."""
    texts_at = [i for i, field in enumerate(schema) if pa.types.is_binary(field.type)]
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, IN_ROWS):
            for row in batch.slice(at, IN_ROWS).to_pylist():
                for new in rows_of(row):
                    rows.append(new)
                    for i in texts_at:
                        size += len(new[i] or b"")
                    if size >= most_bytes or len(rows) >= OUT_ROWS:
                        yield _batch(rows, schema)
                        rows, size = [], 0
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _long(*names: str) -> list[T.StructField]:
    return [T.StructField(name, T.LongType()) for name in names]


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed, as they are moved twice."""
    fields = [docs.schema["doc_id"], *_long("check"), T.StructField("packed", T.BinaryType())]
    pack = zstandard.compress
    return _scan(docs.withColumn("check", text_check(F.col("text"))), fields,
                 lambda row: [(row["doc_id"], row["check"], pack(row["text"].encode()))])


def _joined(packed: DataFrame, marks: DataFrame) -> DataFrame:
    right = marks.withColumnsRenamed({"doc_id": "marked_id", "check": "marked_check"})
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("check") == F.col("marked_check"))
    return packed.join(right, same, "left").select("doc_id", "check", "packed", "marks")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _hash(data: bytes, seed: int = 0) -> int:
    return _signed(xxhash.xxh3_64_intdigest(data, seed))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs: ``sample`` and ``run`` are hashes of the sample and of all bytes
    under the run; ``size`` strings start at ``start``, ``lead`` bytes before
    the sample and fewer."""
    schema = T.StructType([*_long("sample", "run"), docs.schema["doc_id"], *_long("check", "start"),
                           T.StructField("size", T.IntegerType()), T.StructField("lead", T.IntegerType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, IN_ROWS) for batch in batches for at in range(0, batch.num_rows, IN_ROWS))
        for batch in parts:
            rows, columns = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for part in sampled_runs(text.encode(), length):
                    rows.append(np.full(len(part[0]), row))
                    columns.append(part)
            if rows:
                samples, runs, starts, sizes, leads = (np.concatenate(c) for c in zip(*columns))
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([
                    pa.array(samples.view(np.int64)), pa.array(runs.view(np.int64)),
                    batch["doc_id"].take(row), batch["check"].take(row), pa.array(starts),
                    pa.array(sizes.astype(np.int32)), pa.array(leads.astype(np.int32))], schema=arrow)

    return docs.withColumn("check", text_check(F.col("text"))).mapInArrow(scan, schema)


def sampled_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Sample hash, run hash, start, size and lead of every run in ``data``."""
    for at in range(0, len(data) - length + 1, STRETCH):
        part = data[at:at + STRETCH + length - 1]
        hashes = _rolling(part)
        # The smallest hash wins, the leftmost of equals.
        best = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width, window = 1, length - SAMPLE + 1
        while width < window:
            step = min(width, window - width)
            best = np.minimum(best[:len(best) - step], best[step:])
            width += step
        sample = (best & POSITION).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
        stops = np.append(starts[1:], len(sample))
        leads = sample[starts] - starts
        view = memoryview(part)
        runs = np.array([xxhash.xxh3_64_intdigest(view[a:b + length - 1], lead) for a, b, lead in zip(
            starts.tolist(), stops.tolist(), leads.tolist())], np.uint64)
        yield hashes[sample[starts]], runs, starts + at, stops - starts, leads


def _rolling(data: bytes, known: list = []) -> np.ndarray:
    """A hash of the ``SAMPLE`` bytes from each position on."""
    if not known or len(known[1]) <= len(data):
        powers = [np.full(2 * len(data) + 4_096, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
        for power in powers:
            power[0] = 1
        known[:] = [np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64),
                    *(power.cumprod() for power in powers)]
    values, powers, inverse = known
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[np.frombuffer(data, np.uint8)] * powers[:len(data)], out=sums[1:])
    hashes = (sums[SAMPLE:] - sums[:-SAMPLE]) * inverse[:len(data) - SAMPLE + 1]
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(BASE)


def _witnesses(packed: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The bytes under each kind of run, ``copies`` being 1 or, for more, 2."""
    marks = kinds.groupBy("doc_id", "check").agg(
        F.collect_list(F.struct("start", "size", "lead", "copies")).alias("marks"))
    fields = [packed.schema["doc_id"], *_long("check", "start"), T.StructField("lead", T.IntegerType()),
              T.StructField("copies", T.IntegerType()), T.StructField("bytes", T.BinaryType())]

    def cut(row: dict) -> Iterator[tuple]:
        data = zstandard.decompress(row["packed"])
        for run in row["marks"]:
            start = run["start"]
            yield (row["doc_id"], row["check"], start, run["lead"], run["copies"],
                   data[start:start + run["size"] + length - 1])

    return _scan(_joined(packed, marks).where("marks is not null"), fields, cut)


def _decide(witnesses: DataFrame, length: int) -> DataFrame:
    """Repeated strings among runs that occur once: ``start`` and ``size`` of stretches."""
    key = [witnesses.schema["doc_id"], *_long("check", "run")]
    copies = T.StructField("copies", T.IntegerType())
    blocks = _scan(witnesses, [*_long("core", "all"), *key, copies, *_long("first", "size")],
                   lambda row: _blocks(row, length))
    cores = stored(
        blocks.groupBy("core").agg(F.sum("copies").alias("n"), F.min("all").alias("a"), F.max("all").alias("b"))
        .where("n > 1").select("core", (F.col("a") != F.col("b")).alias("mixed")), "cores")
    shared = stored(blocks.join(cores, "core").drop("core", "all"), "blocks")

    open_blocks = shared.where("mixed").groupBy("doc_id", "check", "run").agg(
        F.collect_list(F.struct("first", "size")).alias("blocks"))
    right = open_blocks.withColumnsRenamed({"doc_id": "open_id", "check": "open_check"})
    same = (F.col("doc_id").eqNullSafe(F.col("open_id")) & (F.col("check") == F.col("open_check"))
            & (F.col("start") == F.col("run")))
    singles = _scan(witnesses.join(right, same).drop("open_id", "open_check"),
                    [*_long("core"), key[0], *_long("check", "start"), copies],
                    lambda row: _singles(row, length))
    repeated = stored(singles.groupBy("core").agg(F.sum("copies").alias("n")).where("n > 1")
                      .select("core"), "strings")
    return shared.where("not mixed and copies = 1").select(
        "doc_id", "check", (F.col("run") + F.col("first")).alias("start"),
        F.col("size").cast("int").alias("size")).unionByName(
        singles.where("copies = 1").join(repeated, "core")
        .select("doc_id", "check", "start", F.lit(1).alias("size")))


def _blocks(row: dict, length: int) -> Iterator[tuple]:
    """Cut a run where the distance to its sample is a multiple of ``BLOCK``.

    The core is what all strings of a full block share, whether or not the run
    has them all.
    """
    data, lead = row["bytes"], row["lead"]
    first, size = 0, len(data) - length + 1
    while first < size:
        number = (lead - first) // BLOCK
        stop = min(size, lead - number * BLOCK + 1)
        core = data[lead - number * BLOCK:lead - number * BLOCK - BLOCK + 1 + length]
        yield (_hash(core, number), _hash(data[first:stop + length - 1], lead - first),
               row["doc_id"], row["check"], row["start"], row["copies"], first, stop - first)
        first = stop


def _singles(row: dict, length: int) -> Iterator[tuple]:
    data = row["bytes"]
    for block in row["blocks"]:
        for at in range(block["first"], block["first"] + block["size"]):
            yield (_hash(data[at:at + length]), row["doc_id"], row["check"], row["start"] + at, row["copies"])


def _kept(joined: DataFrame, length: int) -> DataFrame:
    fields = [joined.schema["doc_id"], T.StructField("kept", T.BinaryType()),
              *_long("n_bytes", "n_removed", "n_spans")]

    def cut(row: dict) -> Iterator[tuple]:
        data = zstandard.decompress(row["packed"])
        kept, end, spans, removed = [], 0, 0, 0
        for start, size in sorted((mark["start"], mark["size"]) for mark in row["marks"] or ()):
            stop = start + size + length - 1
            if start > end or not spans:
                kept.append(data[end:start])
                spans += 1
            removed += max(0, stop - max(start, end))
            end = max(end, stop)
        kept.append(data[end:])
        yield row["doc_id"], b"".join(kept), len(data), removed, spans

    return _scan(joined, fields, cut)
