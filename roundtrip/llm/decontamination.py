"""Find documents that hold benchmark items, reworded in names and numbers too.

Texts become sequences of words with typed placeholders for numbers, units and
names. Windows of the benchmark's sequences are hash-joined with those of the
documents. A match counts if placeholders are filled consistently: wherever the
item repeats a value, the document repeats one too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import stored, text_check, texts

BASE = np.uint64(0x9E3779B97F4A7C15)
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
# Units of measure and money that follow a number.
UNITS = frozenset("""mm cm m km in inch inches foot feet yard yards mile miles mg g kg lb lbs ounce ounces ton tons
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month
months year years cent cents dollar dollars euro euros pound pounds percent degree degrees mph kmh""".split())
PLACEHOLDERS = ("<number>", "<unit>", "<name>")
# The filter that spares documents a join has this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 22
MEMO_WORDS = 1_000_000
# Words by which names of another length may shift parts of an item. Small shifts keep apart
# phrases that an item repeats with other values.
NEARBY = (4, 16)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``check``, ``item_id``, ``share``: items found in documents.

    ``share`` is the part of the item's windows of ``window`` words that the
    document has with consistent placeholders, ``min_share`` or more, in the
    whole document or around one place; so an item is found beside a variant of
    itself, which fills the placeholders differently. Windows
    with fewer than half their words outside placeholders say too little, so they
    are compared word for word, and so are items of fewer than ``window`` words,
    each as a whole.
    ``check`` tells apart documents with one id (see ``text_check``).

    Null texts are empty. Repeated rows are found once. Items that share an id
    count as one. Empty tables give no rows.
    """
    source = texts(benchmark, item_col, item_text_col)
    items = _windows(source, window, None)
    items = stored(items.select("hash", F.col("doc_id").alias("item_id"), F.col("place").alias("item_place"),
                                F.col("values").alias("item_values"), F.col("check").alias("item_check")).distinct(),
                   "benchmark-windows")
    length = F.size(F.split(F.trim("text"), r"(?U)\s+"))
    short = [row.n for row in source.select(length.alias("n")).where(F.col("n") < window).distinct().collect()]
    found = _windows(texts(docs, id_col, text_col), window, _filter(items), short)
    total = items.groupBy(F.col("item_id").alias("of")).agg(
        F.count_distinct("item_check", "item_place").alias("windows"))
    # Where the item would start, exactly or nearly; 0 words stand for the whole document.
    start = F.col("place") - F.col("item_place")
    around = [(0, F.lit(0)), (1, start)] + [
        (words, F.floor(start / words) - before) for words in NEARBY for before in (0, 1)]
    pairs = found.join(items, "hash").withColumn("around", F.explode(F.array(*[
        F.struct(F.lit(words).alias("words"), at.cast("long").alias("at")) for words, at in around]))).groupBy("doc_id", "check", "item_id", "around").agg(
        F.count_distinct("item_check", "item_place").alias("n"),
        F.flatten(F.collect_set(F.arrays_zip(F.col("item_values").alias("theirs"), F.col("values").alias("ours")))
                  ).alias("filled"))
    pairs_filled, values_filled = (F.size(F.array_distinct(column)) for column in (F.col("filled"), F.col("filled.theirs")))
    return (
        pairs.where(pairs_filled == values_filled)
        .join(total, F.col("item_id").eqNullSafe(F.col("of")))
        .groupBy("doc_id", "check", "item_id").agg(F.max(F.col("n") / F.col("windows")).alias("share"))
        .where(F.col("share") >= min_share))


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for every hash, some shared: what isn't set is in no item."""
    place = F.pmod("hash", F.lit(FILTER_BITS))
    words = items.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 32)))").alias("bits"))
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    for row in words.toLocalIterator():
        bits[row.word] = row.bits
    return bits.view(np.uint8)


def _windows(source: DataFrame, window: int, only: np.ndarray | None, short: list[int] = []) -> DataFrame:
    """Hashed windows of placeholders and words, and what fills the placeholders.

    ``short`` lists further lengths of which windows are taken word for word.
    """
    schema = T.StructType([
        T.StructField("hash", T.LongType()), source.schema["doc_id"], T.StructField("check", T.LongType()),
        T.StructField("place", T.LongType()), T.StructField("values", T.ArrayType(T.StringType()))])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TemplateReader(window)
        for batch in batches:
            ids, checks = batch["doc_id"].to_pylist(), batch["check"].to_pylist()
            rows = [(value, ids[i], checks[i], place, values)
                    for i, text in enumerate(batch["text"].to_pylist())
                    for value, place, values in reader.windows(text, only, short)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)], schema=arrow)

    return source.withColumn("check", text_check(F.col("text"))).mapInArrow(scan, schema)


class TemplateReader:
    """Reads texts as templates; each spelling is looked at once."""

    def __init__(self, window: int):
        self._window = window
        self._powers = np.full(window, BASE, np.uint64).cumprod()
        self._known: dict[str, int] = {}
        # By spelling: hash inside a sentence, at its start, and of the word itself; whether it ends one.
        self._hashes = np.zeros((3, 1 << 12), np.uint64)
        self._ends = np.zeros(1 << 12, bool)
        self._marks = np.array([xxhash.xxh64_intdigest(mark) for mark in PLACEHOLDERS], np.uint64)

    def windows(self, text: str, only: np.ndarray | None, short: list[int]) -> Iterator[tuple[int, int, list[str]]]:
        """Hash, first word and placeholder values of windows, or of those in ``only``."""
        words = text.split()
        if not words:
            return
        if len(self._known) > MEMO_WORDS:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._learn(word)
        index = np.array([self._known[word] for word in words])
        plain = self._hashes[2][index]
        if only is None and len(words) < self._window:
            yield int(self._sums(plain, len(words), True).view(np.int64)[0]), 0, []
            return
        for length in short:
            yield from self._literal(plain, length, only)
        if len(words) < self._window:
            return
        starts = np.concatenate([[True], self._ends[index[:-1]]])
        hashes = np.where(starts, self._hashes[1][index], self._hashes[0][index])
        # A unit is one only after a number.
        unit = hashes == self._marks[1]
        if unit.any():
            alone = unit & ~np.concatenate([[False], hashes[:-1] == self._marks[0]])
            for i in np.flatnonzero(alone):
                hashes[i] = xxhash.xxh64_intdigest(_bare(words[i]).lower())
        sums = self._sums(hashes, self._window, False)
        literal = np.concatenate([[0], (~np.isin(hashes, self._marks)).cumsum()])
        useful = (literal[self._window:] - literal[:-self._window]) * 2 >= self._window
        if only is None:
            exact = self._sums(plain, self._window, True).view(np.int64)
            yield from ((int(exact[at]), at, []) for at in np.flatnonzero(~useful).tolist())
        else:
            # An item's first word may be a name here and none there, so all windows are looked up.
            yield from self._literal(plain, self._window, only)
            useful &= _among(sums, only)
        for at in np.flatnonzero(useful).tolist():
            inside = hashes[at:at + self._window]
            yield (int(sums[at:at + 1].view(np.int64)[0]), at,
                   [_bare(words[at + i]).lower() for i in np.flatnonzero(np.isin(inside, self._marks))])

    def _literal(self, plain: np.ndarray, length: int, only: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """Windows of ``length`` words in ``only``, word for word."""
        if 0 < length <= len(plain):
            sums = self._sums(plain, length, True)
            for at in np.flatnonzero(_among(sums, only)).tolist():
                yield int(sums[at:at + 1].view(np.int64)[0]), at, []

    def _sums(self, hashes: np.ndarray, length: int, literal: bool) -> np.ndarray:
        """A hash for every ``length`` words in a row; literal ones differ from templates."""
        count = len(hashes) - length + 1
        sums = np.full(count, length if literal else 0, np.uint64)
        for i, power in enumerate(self._powers[:length]):
            sums += hashes[i:i + count] * power
        return sums ^ sums >> np.uint64(31)

    def _learn(self, word: str) -> None:
        bare = _bare(word)
        plain = xxhash.xxh64_intdigest(bare.lower())
        if NUMBER.fullmatch(bare):
            inside = start = int(self._marks[0])
        elif bare.lower() in UNITS:
            inside = start = int(self._marks[1])
        else:
            # Only inside a sentence does a capital tell a name.
            inside, start = int(self._marks[2]) if bare[:1].isupper() else plain, plain
        at = len(self._known)
        if at >= len(self._ends):
            self._hashes = np.concatenate([self._hashes, np.zeros_like(self._hashes)], axis=1)
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._known[word] = at
        self._hashes[:, at] = inside, start, plain
        self._ends[at] = word.rstrip("\"')]")[-1:] in (".", "!", "?", ":")


def _among(sums: np.ndarray, only: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in ``only``."""
    place = sums % np.uint64(FILTER_BITS)
    return (only[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bare(word: str) -> str:
    """``word`` without the punctuation around it."""
    return word.strip(".,;:!?\"'()[]{}") or word
