"""Group near copies of documents by SimHash fingerprints.

A document's fingerprint takes, bit by bit, the majority over the hashes of
its word shingles, so near copies differ in few bits. Candidates share some
exact bits; their distances are counted on bit planes, many at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.links import components
from roundtrip.llm.tables import stored, texts

BITS = 64
SEED = 42
# Bit planes compared between looks whether any pair is still close.
PLANES_A_LOOK = 8
SHINGLES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 16


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over such links, the
    document's own included. ``fingerprint`` is a long, to be read as 64 bits.

    A text of fewer words than a shingle is hashed whole. Texts without words,
    null ones included, have fingerprint 0 and link like any other. Repeated
    rows come back as often as they came in. Null ids are never a component's
    id unless all its ids are null.
    """
    prints = stored(fingerprints(texts(docs, id_col, text_col), shingle_words), "fingerprints")
    # Copies of one text share a fingerprint; from here on it counts once.
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    grouped = components(close_pairs(classes.select("fingerprint"), max_bits))
    members = (
        grouped.select("node", "root").union(grouped.select("root", "root").distinct())
        .join(classes, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_id"))
    members = stored(members, "members")
    roots = members.groupBy("root").agg(F.min("first_id").alias("least_id"))
    wider = members.join(stored(roots, "roots"), "root").select("fingerprint", "least_id")
    ids = classes.join(wider, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(stored(ids, "component-ids"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of ``docs`` (``doc_id``, ``text``)."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words)
                               for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], schema=arrow)

    return docs.mapInArrow(scan, schema)


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority of each bit over the text's shingle hashes."""
    words = text.encode().lower().split()  # both touch ASCII alone
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        votes += _bits(hashes).sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > count, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little")


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 bits for each value, lowest first."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def shared_bits(max_bits: int) -> list[int]:
    """Masks of which one at least hides every difference of ``max_bits`` bits.

    The bits are cut into one block more than may differ, so one block is
    equal; the others are cut anew, and one part of them is equal as well.
    """
    masks = []
    for block in np.array_split(np.arange(BITS), max_bits + 1):
        rest = np.setdiff1d(np.arange(BITS), block)
        masks += [sum(1 << int(bit) for bit in (*block, *part))
                  for part in np.array_split(rest, max_bits + 1)]
    return masks


def close_pairs(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` of each other.

    ``classes`` holds distinct fingerprints. Of each bucket of candidates only
    as many links are returned as keep its close members connected.
    """
    masks = F.array(*[F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in shared_bits(max_bits)])
    looks = classes.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("shared"), "fingerprint")
    schema = T.StructType([T.StructField(name, T.LongType()) for name in ("one", "other")])
    arrow = to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, prints in _whole_buckets(batches):
            one, other = close_in_buckets(keys, prints.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints[one]), pa.array(prints[other])], schema=arrow)

    return looks.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(
        compare, schema)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows, put together so that no bucket is cut; lone rows are left out."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.stack([batch[i].to_numpy().astype(np.int64) for i in range(3)]))
        if sum(part.shape[1] for part in held) < ROWS_AT_ONCE:
            continue
        rows = np.concatenate(held, axis=1)
        new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        cut = new[-1] + 1 if len(new) else 0
        held = [rows[:, cut:]]
        yield from _not_alone(rows[:, :cut])
    if held:
        yield from _not_alone(np.concatenate(held, axis=1))


def _not_alone(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not rows.shape[1]:
        return
    new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
    bucket = new.cumsum() - 1
    several = np.bincount(bucket)[bucket] > 1
    if several.any():
        yield bucket[several], rows[2, several]


def close_in_buckets(buckets: np.ndarray, prints: np.ndarray,
                     max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs that connect all close members of sorted buckets.

    Bit planes lie vertically: one long integer for each of the 64 bits, with
    a place for every fingerprint. Shifted by ``step`` and compared, they give
    the differences of all pairs ``step`` apart, and a carry-save counter adds
    them up for all pairs at once.
    """
    planes = [int.from_bytes(row.tobytes(), "little")
              for row in np.packbits(_bits(prints).T, axis=1, bitorder="little")]
    root = np.arange(len(prints))
    pairs = []
    widest = int(np.bincount(buckets).max(initial=0))
    for step in range(1, widest):
        together = _number(buckets[step:] == buckets[:-step])
        near = together & ~_farther(planes, step, together, max_bits)
        if near:
            low = _positions(near, len(prints))
            # Pairs that are connected already need no link of their own.
            low = low[root[low] != root[low + step]]
            for a, b in zip(low.tolist(), (low + step).tolist()):
                a, b = _root(root, a), _root(root, b)
                if a != b:
                    root[max(a, b)] = min(a, b)
                    pairs.append((a, b))
            while len(low) and (root != root[root]).any():
                root = root[root]
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _farther(planes: list[int], step: int, together: int, max_bits: int) -> int:
    """Places whose fingerprint and the one ``step`` on differ in more bits."""
    digits = max_bits.bit_length()
    # Counters start so that they overflow with the first bit too many.
    start = (1 << digits) - 1 - max_bits
    counters = [together if start >> digit & 1 else 0 for digit in range(digits)]
    over = 0
    for number, plane in enumerate(planes):
        carry = plane ^ (plane >> step)
        for digit in range(digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        over |= carry
        if number % PLANES_A_LOOK == PLANES_A_LOOK - 1 and not together & ~over:
            break  # all pairs are too far apart
    return over


def _number(places: np.ndarray) -> int:
    return int.from_bytes(np.packbits(places, bitorder="little").tobytes(), "little")


def _positions(number: int, count: int) -> np.ndarray:
    packed = np.frombuffer(number.to_bytes(-(-count // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _root(root: np.ndarray, at: int) -> int:
    while root[at] != at:
        root[at] = root[root[at]]
        at = int(root[at])
    return at
