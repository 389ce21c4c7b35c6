"""Remove passages that an earlier document, or an earlier place, already has.

Passages are found by winnowing: the words from every place on are hashed, and of
neighbouring hashes the smallest is kept, so that a repeated passage keeps the same
ones wherever it stands. Each is compared with its first occurrence, and the match is
extended both ways to where the texts differ. Later repeats are cut out, in whole lines
where they hold any; lines end at sentence ends too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.tables import replaced, stored, text_check, texts, with_marks

# By byte: white space, what ends a line or sentence, and a random number.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
ENDS = np.isin(np.arange(256), list(b"\n.!?"))
NUMBERS = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 64, 256, np.uint64)
# Odd, so that it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
# Bytes of text that are hashed at once; a longer text is on its own.
CHUNK_BYTES = 1 << 18


def remove_repeated_lines(docs: DataFrame, passage_words: int = 20, window: int = 15,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``.

    A fingerprint covers ``passage_words`` words, and of every ``window``
    fingerprints in a row the smallest is kept. A run of ``passage_words + window``
    words that occurs again thus always holds a shared one; shorter runs may. The
    occurrence with the smallest id, then the earliest in its text, stays. Where a
    repeat begins or ends inside a line, that part of the line goes only if it has
    ``passage_words`` words, or if the repeat holds no whole line.

    All columns and rows stay, in whatever number; a text that only repeats
    others becomes empty. ``n_removed_lines`` is added (or replaced) and
    counts lines cut in whole or in part. Null texts are read as empty and come back empty.
    Texts of fewer than ``passage_words`` words are never cut. Of repeated rows
    with one id and text, none counts as earlier, and all keep their text. Rows
    without an id come first.
    """
    source = texts(docs, id_col, text_col)
    # A struct's least value has the smallest id; nulls order first.
    first = stored(
        fingerprints(source, passage_words, window, around=True)
        .groupBy("print").agg(F.count("*").alias("places"), F.min(
            F.struct("doc_id", "place", "around")).alias("first"))
        .where("places > 1").select("print", "first"), "first-lines")
    later = (
        fingerprints(source, passage_words, window).join(first, "print")
        .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                 & (F.col("place") == F.col("first.place"))))
        .select("doc_id", F.shiftrightunsigned("place", 32).alias("check"), F.struct(
            F.col("place").bitwiseAND(0xFFFFFFFF).alias("word"), "first.around").alias("mark")))
    marks = later.groupBy("doc_id", "check").agg(F.collect_list("mark").alias("marks"))

    @F.arrow_udf("text string, removed int")
    def cut(text: pa.Array, words: pa.Array, around: pa.Array) -> pa.Array:
        kept, removed = [], []
        for first, data, bounds in _chunks(text.cast(pa.binary())):
            rows = slice(first, first + len(bounds) - 1)
            lines = Lines(data, bounds, passage_words, window)
            for part, count in _cut(lines, data, bounds, words[rows], around[rows]):
                kept.append(part)
                removed.append(count)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    names = [name for name in docs.columns if name != "n_removed_lines"]
    marked = with_marks(docs, marks, id_col, text_col)
    # Only marked texts go through Python, and no text is shuffled beside its row.
    text = F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit(""))
    found = cut(F.when(F.col("marks").isNotNull(), text), F.col("marks.word"), F.col("marks.around"))
    return marked.select("row", found.alias("kept")).select(
        *replaced(marked, names, {text_col: F.coalesce(F.col("kept.text"), text)}),
        F.col("kept.removed").alias("n_removed_lines"))


def fingerprints(docs: DataFrame, passage_words: int, window: int, around: bool = False) -> DataFrame:
    """Fingerprints of ``docs`` (``doc_id``, ``text``).

    ``place`` holds the text's checksum in its upper half and the number of
    the first word in its lower. ``around``, if wanted, holds the hashes of all
    stretches by which a match may be extended, four bytes each.
    """
    schema = T.StructType([
        T.StructField("print", T.LongType()), docs.schema["doc_id"], T.StructField("place", T.LongType()),
        *([T.StructField("around", T.BinaryType())] if around else []),
    ])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checks = batch["check"].to_numpy().astype(np.uint32).view(np.int32).astype(np.int64) << 32
            for first, data, bounds in _chunks(batch["text"].cast(pa.binary())):
                lines = Lines(data, bounds, passage_words, window)
                starts, prints = lines.fingerprints()
                if not len(starts):
                    continue
                text = np.searchsorted(lines.texts, starts, "right") - 1
                columns = [
                    pa.array(prints.view(np.int64)),
                    batch["doc_id"].take(pa.array(first + text)),
                    pa.array(starts - lines.texts[text] + checks[first + text])]
                if around:
                    owners, _, hashes = lines.around(starts)
                    sizes = np.bincount(owners, minlength=len(starts)) * hashes.itemsize
                    offsets = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
                    columns.append(pa.Array.from_buffers(
                        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.withColumn("check", text_check(F.col("text"))).mapInArrow(scan, schema)


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the number of the first, their bytes, and where each begins."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[after]], offsets[first:after + 1].astype(np.int64) - offsets[first]
        first = after


class Lines:
    """The words of some texts in UTF-8, their lines, and hashes of passages.

    Words of all texts are numbered through; ``bounds`` holds the first byte of
    each text and the end of the last.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, passage_words: int, window: int):
        self._data, self.passage, self._window = data, passage_words, window
        self._solid = ~SPACE[data]
        opens = self._solid.copy()
        opens[1:] &= ~self._solid[:-1]
        texts = bounds[:-1][bounds[:-1] < len(data)]
        opens[texts] = self._solid[texts]
        #: first byte of each word
        self.words = np.flatnonzero(opens)
        #: first word of each text, and the end of the last
        self.texts = np.searchsorted(self.words, bounds)
        opens = np.zeros(len(self.words) + 1, bool)
        opens[np.searchsorted(self.words, np.flatnonzero(ENDS[data]), "right")] = True
        opens[self.texts] = True
        #: first word of each line, and the end of the last
        self.lines = np.flatnonzero(opens)

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        # Only words are hashed, so that white space between them may differ.
        at = np.append(self._solid.cumsum()[self.words] - 1, self._solid.sum())
        values = NUMBERS[self._data[self._solid]]
        values[at[:-1]] ^= np.uint64(BASE)
        powers, inverse = _powers(len(values) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), (values * powers[:-1]).cumsum()])
        return sums[at], inverse[at]

    def _hash(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the words from ``starts`` up to ``ends``."""
        sums, inverse = self._sums
        values = (sums[ends] - sums[starts]) * inverse[starts]
        values ^= values >> np.uint64(29)
        values *= np.uint64(BASE)
        return values ^ values >> np.uint64(32)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each passage that is the smallest of its neighbours."""
        if len(self.words) < self.passage:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        prints = self._hash(slice(0, len(self.words) - self.passage + 1), slice(self.passage, None))
        starts = winnow(prints, self.texts[:-1], self.texts[1:] - self.passage + 1, self._window)
        return starts, prints[starts]

    @cached_property
    def _edges(self) -> np.ndarray:
        """Words at which a repeat may begin or end: those of long lines, and the first of others."""
        sizes = np.diff(self.lines)
        edges = np.append(np.repeat(sizes > self.passage, sizes), True)
        edges[self.lines] = True
        return np.flatnonzero(edges)

    @cached_property
    def _line_of(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's line begins and ends."""
        sizes = np.append(np.diff(self.lines), 1)
        return np.repeat(self.lines, sizes), np.repeat(np.append(self.lines[1:], self.lines[-1]), sizes)

    def around(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the passages at ``starts`` may be extended to, within a window on either side.

        For each such edge: the number of its passage, the edge, and a hash of
        the words between the passage's start and the edge.
        """
        text = np.searchsorted(self.texts, starts, "right")
        ends = starts + self.passage
        low = np.searchsorted(self._edges, np.maximum(starts - self._window, self.texts[text - 1]))
        high = np.searchsorted(self._edges, np.minimum(ends + self._window, self.texts[text]), "right")
        # Edges inside the passage are left out.
        skipped = np.searchsorted(self._edges, starts)
        gap = np.searchsorted(self._edges, ends, "right") - skipped
        counts = high - low - gap
        owners = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(len(owners)) + np.repeat(low - counts.cumsum() + counts, counts)
        at += np.where(at >= skipped[owners], gap[owners], 0)
        edges, starts = self._edges[at], starts[owners]
        # Parts of a line that are too short to go alone need no edge.
        opens, closes = self._line_of
        useful = (opens[edges] == edges) | np.where(
            edges < starts, closes[edges] >= edges + self.passage,
            edges >= np.maximum(opens[edges], starts) + self.passage)
        owners, edges, starts = owners[useful], edges[useful], starts[useful]
        hashes = self._hash(np.minimum(edges, starts), np.maximum(edges, starts))
        # In a text that repeats itself, the words before a passage may equal those after its start.
        hashes[edges < starts] ^= np.uint64((1 << 64) - 1)
        return owners, edges, (hashes >> np.uint64(32)).astype(np.uint32)


def _powers(count: int, known: list = []) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    if not known or len(known[0]) < count:
        size = max(1 << 16, count + count // 4)
        known[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]).cumprod()
                    for b in (BASE, pow(BASE, -1, 1 << 64))]
    return known[0][:count], known[1][:count]


def winnow(prints: np.ndarray, begins: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest value in every ``window`` values in a row.

    Each text has the values from one of ``begins`` up to one of ``ends``; no
    window reaches into the next, and a text with fewer values is one window.
    """
    # The position in the lower half makes the first of equal values the smallest.
    values = np.append(prints & np.uint64(0xFFFFFFFF << 32) | np.arange(len(prints), dtype=np.uint64),
                       np.uint64((1 << 64) - 1))
    short = (ends > begins) & (ends - begins < window)
    picked = [np.minimum.reduceat(values, np.stack([begins[short], ends[short]], 1).ravel())[::2]] if short.any() else []
    long = ends - begins >= window
    if long.any():
        least, width = values, 1
        while width < window:
            step = min(width, window - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        counts = (ends - begins - window + 1)[long]
        inside = np.arange(counts.sum()) + np.repeat(begins[long] - counts.cumsum() + counts, counts)
        picked.append(least[inside])
    if not picked:
        return np.zeros(0, np.int64)
    return np.unique(np.concatenate(picked) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _cut(lines: Lines, data: np.ndarray, bounds: np.ndarray, words: pa.Array,
         around: pa.Array) -> Iterator[tuple[bytes | None, int]]:
    """Each text without its repeats, and how many lines went; null for texts without marks.

    ``words`` lists the first word of each repeated passage of a text, ``around``
    the hashes around its first occurrence.
    """
    marks = words.value_lengths().fill_null(0).to_numpy()
    starts = np.repeat(lines.texts[:-1], marks) + words.flatten().to_numpy()
    begins, ends = _extended(lines, starts, around.flatten())
    begins, ends = _runs(lines, begins, ends)
    gone = np.zeros(len(lines.words) + 1, np.int64)
    gone[begins] += 1
    np.subtract.at(gone, ends, 1)
    cut_lines = np.logical_or.reduceat(gone.cumsum() > 0, lines.lines[:-1]) if len(begins) else np.zeros(0, bool)
    counts = np.append(0, cut_lines.cumsum())

    text = np.searchsorted(lines.texts, begins, "right") - 1
    # White space before a text's first word goes with it.
    opens = np.where(begins == lines.texts[text], bounds[text], lines.words[begins])
    closes = np.minimum(np.append(lines.words, len(data))[ends], bounds[text + 1])
    runs = np.searchsorted(text, np.arange(len(marks) + 1))
    lines_before = np.searchsorted(lines.lines, lines.texts)
    for i in range(len(marks)):
        if not marks[i]:
            yield None, 0
            continue
        kept, done = [], bounds[i]
        for run in range(runs[i], runs[i + 1]):
            kept.append(data[done:opens[run]])
            done = closes[run]
        yield (b"".join([*kept, data[done:bounds[i + 1]]]),
               int(counts[lines_before[i + 1]] - counts[lines_before[i]]))


def _extended(lines: Lines, starts: np.ndarray, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the repeats that hold the passages at ``starts`` begin and end."""
    owners, edges, hashes = lines.around(starts)
    values = known.to_pylist()
    sizes = np.array([len(value) for value in values], np.int64) // hashes.itemsize
    there = np.frombuffer(b"".join(values), hashes.dtype)
    # All hashes of one passage differ, as they cover stretches of different length.
    same = np.isin((owners << 32) + hashes, (np.repeat(np.arange(len(sizes)), sizes) << 32) + there,
                   assume_unique=True)
    begins, ends = starts.copy(), starts + lines.passage
    np.minimum.at(begins, owners[same], edges[same])
    np.maximum.at(ends, owners[same], edges[same])
    return begins, ends


def _runs(lines: Lines, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats joined where they meet, and without short parts of lines at either end."""
    depth = np.zeros(len(lines.words) + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.subtract.at(depth, ends, 1)
    gone = depth.cumsum() > 0
    edge = np.zeros(len(gone), bool)
    edge[lines.texts] = True
    begins = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])))
    ends = np.flatnonzero(gone[:-1] & (edge[1:] | ~gone[1:])) + 1
    after = lines.lines[np.searchsorted(lines.lines, begins)]
    before = lines.lines[np.searchsorted(lines.lines, ends, "right") - 1]
    first = np.where(np.minimum(after, ends) - begins < lines.passage, after, begins)
    last = np.where(ends - np.maximum(before, begins) < lines.passage, before, ends)
    whole = first < last
    return np.where(whole, first, begins), np.where(whole, last, ends)
