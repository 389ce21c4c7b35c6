"""Find stretches of a text that repeat themselves, and collapse them.

A run is a stretch of words that repeats a shorter one at least twice, such as
a phrase that a generator got stuck on. Suffixes of the text are united in
classes by falling common prefix, as Kruskal unites trees. Where two places
become neighbours in a class and their distance is within the common prefix,
the words between them repeat there: they seed a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import texts

Run = tuple[int, int, int]  # start, length and period, in words
# Bytes of text in one output batch.
BATCH_BYTES = 8 << 20
MEMO_WORDS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def collapse_runs(docs: DataFrame, least_words: int = 12, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` and ``collapsed``.

    Words are what ASCII white space separates. ``runs`` lists, by start and
    then period, structs of ``start``, ``length`` and ``period``, counted in
    words: stretches of ``least_words`` words or more, and of two periods or
    more, that keep their smallest period and can't be extended. ``collapsed``
    joins by single spaces the words that no run holds after its first period.

    Null and empty texts have no runs and collapse to an empty text. Repeated
    rows each have a row. An empty table gives no rows. Other columns are not
    carried along. Memory grows with the longest text, not with the table.
    """
    source = texts(docs, id_col, text_col)
    run = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
    schema = T.StructType([source.schema["doc_id"], T.StructField("runs", T.ArrayType(run, False)),
                           T.StructField("collapsed", T.StringType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        for batch in batches:
            ids, column = batch["doc_id"], batch["text"].cast(pa.binary())
            runs, kept, first, held = [], [], 0, 0
            for row in range(len(batch)):
                words = column[row].as_py().split()
                found = find_runs(_numbered(words, numbers), least_words) if len(words) >= least_words else []
                runs.append([dict(zip(("start", "length", "period"), each)) for each in found])
                kept.append(b" ".join(_without(words, found)))
                held += len(kept[-1])
                if held > BATCH_BYTES or row + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays([
                        ids[first:row + 1], pa.array(runs, arrow.field("runs").type),
                        pa.array(kept, pa.binary()).cast(pa.string())], schema=arrow)
                    runs, kept, first, held = [], [], row + 1, 0

    return source.mapInArrow(scan, schema)


def _numbered(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """Equal numbers for equal words; ``known`` is filled as words turn up."""
    if len(known) > MEMO_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = len(known)
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def _without(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those after the first period of a run."""
    if not runs:
        return words
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period:start + length] = True
    return [words[i] for i in np.flatnonzero(~gone)]


def find_runs(words: np.ndarray, least_words: int) -> list[Run]:
    """All runs among ``words`` (numbers), by start and then period.

    The first two periods of a run of n words share a prefix of n - period
    words, which is n / 2 or more; so shorter common prefixes seed nothing.
    """
    shared = max(1, -(-least_words // 2))
    if not _repeats(words, shared):
        return []
    order, rank = _suffixes(words)
    prefixes = _common_prefixes(words.tolist(), order.tolist(), rank.tolist())
    return _seeded(order.tolist(), prefixes, shared, least_words)


def _repeats(words: np.ndarray, length: int) -> bool:
    """Whether ``length`` words in a row may occur twice; a hash decides."""
    count = len(words) - length + 1
    if count < 2:
        return False
    sums = np.zeros(count, np.uint64)
    for i in range(length):
        sums = (sums ^ words[i:i + count].view(np.uint64)) * MIX
        sums ^= sums >> np.uint64(29)
    sums.sort()
    return bool((sums[1:] == sums[:-1]).any())


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in order, and the rank of each start, by doubling."""
    count, step = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (count + 1)
        key[:count - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        fresh = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], fresh.cumsum()])
        if fresh.all():
            return order, rank
        step *= 2


def _common_prefixes(words: list[int], order: list[int], rank: list[int]) -> np.ndarray:
    """Words that each suffix shares with the one before it in ``order``."""
    shared = np.zeros(len(words), np.int64)
    words = [*words, -1]  # an end that equals no word
    length = 0
    for start, place in enumerate(rank):
        if not place:
            length = 0
            continue
        other = order[place - 1]
        while words[start + length] == words[other + length]:
            length += 1
        shared[place] = length
        length = max(0, length - 1)
    return shared


def _seeded(order: list[int], prefixes: np.ndarray, shared: int, least_words: int) -> list[Run]:
    """Runs from uniting neighbours in ``order`` by falling common prefix."""
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}  # of each class, in text order

    def root(member: int) -> int:
        top = member
        while (above := parent.get(top, top)) != top:
            top = above
        while member != top:
            parent[member], member = top, parent.get(member, member)
        return top

    seeds: dict[tuple[int, int], int] = {}  # first start by period and end
    joins = np.flatnonzero(prefixes >= shared)
    for at in joins[np.argsort(-prefixes[joins], kind="stable")].tolist():
        prefix = int(prefixes[at])
        large, small = root(at - 1), root(at)
        if len(places.get(large, ())) < len(places.get(small, ())):
            large, small = small, large
        held = places.setdefault(large, [order[large]])
        added = places.pop(small, None) or [order[small]]
        parent[small] = large
        for place in added:
            insort(held, place)
        own = set(added)
        for place in added:
            i = bisect_left(held, place)
            for one, two in ((i - 1, i), (i, i + 1)):
                if one < 0 or two == len(held) or (held[one] in own and held[two] in own):
                    continue  # neighbours before, by a longer prefix
                start, period = held[one], held[two] - held[one]
                if period <= prefix:
                    end = held[two] + prefix
                    seeds[period, end] = min(start, seeds.get((period, end), start))
    return sorted((start, end - start, period) for (period, end), start in seeds.items()
                  if end - start >= least_words)
