"""Rank documents for queries by the words they share, exactly.

Each block of documents has a signature: bit slices, each a row of one bit per
document, in which every term sets a few. A term's slices, laid over each
other, show the documents that may hold it: all that do, and a few more. The
weights of a query's terms, summed over these rows, bound every document's
score from above. Only documents whose bound reaches the best scores so far
are scored from their words.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import texts

# Letters and digits of ASCII, small, and all other characters make terms; the rest separates.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
SLICES = 4096  # a power of two
HASHES = 2
# Terms that occur 1, 2, 4, ... times or more have slices of their own, up to this many.
LEVELS = 8
# A block holds this many documents, or fewer long ones.
BLOCK_DOCUMENTS = 1024
BLOCK_WORDS = 1 << 20
# Part of the score that one term can reach, however often it occurs.
FULL = 10 ** 6


@dataclass
class Query:
    """What is searched for: each term with its weight."""

    item_id: object
    weights: dict[bytes, int]


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_items: int = 4096, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents of each item.

    Terms are runs of letters and digits, where case counts outside ASCII only.
    A term weighs more the fewer documents hold it; how often it occurs counts
    less and less, and less in long documents. Only scores above zero count;
    of equal scores the smaller id comes first, null before all.

    Null and empty texts have no terms: such items have no rows, and such
    documents count nowhere. Repeated rows of ``docs`` are ranked each. Items
    that share an id are searched as one, with the terms of all. Empty tables
    give no rows. The items are what every task looks for; they go out in
    blocks of ``block_items``, with two passes over the documents for each.
    """
    documents = texts(docs, id_col, text_col)
    wanted = texts(items, item_col, item_text_col).groupBy(F.col("doc_id").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    blocks = max(1, -(-wanted.count() // block_items))
    best = None
    for block in range(blocks):
        chosen = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _search_block(documents, wanted.schema["item_id"], chosen.collect(), k)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _search_block(documents: DataFrame, item_field: T.StructField, items: list, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every item in ``items``."""
    terms = {row.item_id: set(split_terms(row.text.encode())) for row in items}
    count, words, holders = _statistics(documents, set().union(*terms.values()))
    weight = {term: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for term, n in holders.items()}
    queries = [Query(item, {term: weight[term] for term in sorted(held) if weight.get(term)})
               for item, held in terms.items()]
    schema = T.StructType([T.StructField("item_id", item_field.dataType), documents.schema["doc_id"],
                           T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        for block in _blocks(batches, count, words):
            block.improve(queries, best, k)
        for start in range(0, len(queries), 100):
            rows = [(query.item_id, doc, -score) for query, ranked in
                    zip(queries[start:start + 100], best[start:start + 100]) for score, _, doc in ranked]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)

    return documents.mapInArrow(rank, schema)


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _statistics(documents: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all of them, and how many hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        documents = words = 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                found = split_terms(text.as_py())
                documents += bool(found)
                words += len(found)
                held.update(terms.intersection(found))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, b"", *held], pa.binary()),
            "n": pa.array([documents, words, *held.values()], pa.int64())})

    counts = documents.select("text").mapInArrow(count, "term binary, n long")
    sums = {None if row.term is None else bytes(row.term): row.n for row in
            counts.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    # Null stands for the documents, an empty term for their words.
    return sums.pop(None, 0), sums.pop(b"", 0), sums


def _blocks(batches: Iterable[pa.RecordBatch], count: int, words: int) -> Iterator[Block]:
    """The documents of ``batches`` in blocks, without those that have no term."""
    block = Block(count, words)
    for batch in batches:
        ids = batch["doc_id"]
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            found = split_terms(text.as_py())
            if found:
                block.add(ids[row].as_py(), found)
                if len(block.ids) == BLOCK_DOCUMENTS or block.size > BLOCK_WORDS:
                    yield block
                    block = Block(count, words)
    if block.ids:
        yield block


class Block:
    """Some documents, how often each holds its terms, and their signature."""

    def __init__(self, count: int, words: int):
        self._count, self._words = count, words
        self.ids: list = []
        self.size = 0
        self._terms: list[Counter[bytes]] = []
        self._lengths: list[int] = []

    def add(self, doc_id: object, found: list[bytes]) -> None:
        self.ids.append(doc_id)
        self.size += len(found)
        self._terms.append(Counter(found))
        # Long documents score less.
        self._lengths.append(50 + 50 * len(found) * self._count // self._words)

    def improve(self, queries: list[Query], best: list[list[tuple]], k: int) -> None:
        """Add to each query's ``best`` the documents that are among the first ``k``."""
        slices = self._slices()
        length = np.array(self._lengths, np.int64)
        # What a term can add to a score, by how often it occurs at most.
        reach = [1000_000_000 * most // (1000 * most + 20 * length)
                 for most in (2 ** (level + 1) - 1 for level in range(LEVELS - 1))]
        reach.append(np.full(len(length), FULL))
        steps = np.diff(np.stack(reach), axis=0, prepend=0)
        for query, ranked in zip(queries, best):
            if not query.weights:
                continue
            hashes = np.fromiter(map(hash, query.weights), np.int64, len(query.weights))
            weights = np.fromiter(query.weights.values(), np.float64, len(query.weights))
            bound = np.zeros(len(length))
            for level in range(LEVELS):
                rows = np.bitwise_and.reduce([slices[at] for at in _positions(hashes, level)])
                held = rows.any(axis=1)
                if not held.any():
                    break
                bound += weights[held] @ np.unpackbits(rows[held], axis=1, count=len(length)) * steps[level]
            enough = -ranked[-1][0] if len(ranked) == k else 1
            near = np.flatnonzero(bound >= enough)
            for at in near[np.argsort(-bound[near])].tolist():
                if len(ranked) == k and bound[at] < -ranked[-1][0]:
                    break
                score = self._score(at, query.weights)
                if score:
                    insort(ranked, (-score, self.ids[at] is not None, self.ids[at]))
                    del ranked[k:]

    def _slices(self) -> np.ndarray:
        """A row of bits for each slice, one bit per document."""
        plane = np.zeros((SLICES, len(self.ids)), bool)
        sizes = [len(terms) for terms in self._terms]
        doc = np.repeat(np.arange(len(sizes)), sizes)
        hashes = np.concatenate([np.fromiter(map(hash, terms), np.int64, len(terms)) for terms in self._terms])
        times = np.concatenate([np.fromiter(terms.values(), np.int64, len(terms)) for terms in self._terms])
        for level in range(LEVELS):
            often = times >= 2 ** level
            if not often.any():
                break
            for at in _positions(hashes[often], level):
                plane[at, doc[often]] = True
        return np.packbits(plane, axis=1)

    def _score(self, at: int, weights: dict[bytes, int]) -> int:
        terms, length = self._terms[at], 20 * self._lengths[at]
        return sum(weight * (1000_000_000 * terms[term] // (1000 * terms[term] + length))
                   for term, weight in weights.items() if term in terms)


def _positions(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    """The slices of terms, by their hashes and how often they occur."""
    mixed = (hashes.view(np.uint64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(20 * (i + 1))) % np.uint64(SLICES) for i in range(HASHES)]
