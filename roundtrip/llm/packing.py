"""Pack documents into training sequences of a fixed capacity.

Documents become token ids, are laid out in windows of near-equal length by
Karmarkar-Karp multiway differencing, and come back as pieces: which stretch
of which document lies where in which sequence.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roundtrip.llm.tables import texts

ID_BYTES = 4
# Words kept with their ids per Python worker before the table starts anew.
MEMO_WORDS = 600_000
MEMO_LETTERS = 1_200_000
# Western letters, whose small forms are single letters, and closing marks.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Rows of one output batch.
BATCH_ROWS = 4_096


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   end_id: int = 2, group_windows: int = 32, cut_to_fit: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence it lies in.

    Columns: ``doc_id``, ``start`` and ``length`` (ids of the document before
    and in the piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (ids before the piece in its sequence).

    Every task packs the documents of its own partition, ``group_windows``
    sequences at a time, so nothing is shuffled and memory does not grow with
    the table. Stretches that fill a whole sequence are cut off first; the
    rest is differenced. With ``cut_to_fit`` what one window holds too much is
    cut off and moved to a window with room, and the last ids of a task fill
    sequences whose lengths are powers of two, which need no padding. Without
    it, rests stay in one piece and the number of windows rises until each
    fits.

    Null and empty texts are a document of ``end_id`` alone. Repeated rows are
    packed once per row. An empty table gives no rows. Other columns are not
    carried along.
    """
    source = texts(docs, id_col, text_col)
    schema = T.StructType([
        source.schema["doc_id"],
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_path)
        end = end_id.to_bytes(ID_BYTES, "little")
        documents = ((key, encoder.encode(text) + end) for batch in batches
                     for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for window in _windows(documents, capacity, group_windows, cut_to_fit):
            offset = 0
            for (key, ids), start, stop in window:
                rows.append((key, start, stop - start, ids[start * ID_BYTES:stop * ID_BYTES],
                             len(ids) // ID_BYTES, sequence, offset))
                offset += stop - start
            sequence += 1
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows, batch_type)
                rows = []
        if rows:
            yield _batch(rows, batch_type)

    from pyspark.sql.pandas.types import to_arrow_schema
    batch_type = to_arrow_schema(schema)
    return source.mapInArrow(pack, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


class WordEncoder:
    """Token ids of texts, as bytes, looked up word by word.

    The tokenizer drops white space and letter case and never joins what white
    space separates, so the ids of a text are those of its words in a row, and
    a word that occurs again costs one look-up.
    """

    _open: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._ends = {i for token, i in self._tokenizer.get_vocab().items()
                      if token.endswith("</w>")}
        self._words: dict[str, bytes] = {}  # as written
        self._letters: dict[str, bytes] = {}  # runs of small letters

    @classmethod
    def shared(cls, path: str) -> "WordEncoder":
        """The encoder of this Python process for ``path``."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._words
        if len(known) > MEMO_WORDS:
            known.clear()
        missing = [word for word in set(words) if word not in known]
        if missing:
            self._learn(missing)
        return b"".join([known[word] for word in words])

    def _learn(self, words: list[str]) -> None:
        """Add words; letters and what closes them are separate tokens."""
        if len(self._letters) > MEMO_LETTERS:
            self._letters.clear()
        known, letters = self._words, self._letters
        simple = []
        for word in words:
            if match := SIMPLE_WORD.fullmatch(word):
                run, close = match.groups()
                simple.append((word, run.lower(), close))
            else:
                known[word] = self._tokens(word)
        missing = list({run for _, run, _ in simple if run not in letters})
        for at in range(0, len(missing), 1_000):
            runs, start = missing[at:at + 1_000], 0
            ids = array("I", self._tokenizer.encode(" ".join(runs), add_special_tokens=False).ids)
            stops = [stop for stop, i in enumerate(ids, 1) if i in self._ends]
            for run, stop in zip(runs, stops, strict=True):
                letters[run] = ids[start:stop].tobytes()
                start = stop
        for word, run, close in simple:
            known[word] = letters[run] + self._close(close) if close else letters[run]

    def _tokens(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _close(self, marks: str) -> bytes:
        if marks not in self._words:
            self._words[marks] = self._tokens(marks)
        return self._words[marks]


Piece = tuple[tuple, int, int]  # a document (key, ids), and where the piece starts and stops


def _windows(documents: Iterable[tuple], capacity: int, group_windows: int,
             cut_to_fit: bool) -> Iterator[list[Piece]]:
    """Pieces of ``documents`` in windows of at most ``capacity`` ids."""
    group: list[Piece] = []
    room = group_windows * capacity
    for document in documents:
        total = len(document[1]) // ID_BYTES
        start = total - total % capacity
        for at in range(0, start, capacity):
            yield [(document, at, at + capacity)]
        if start == total:
            continue
        if total - start > room:
            if cut_to_fit and room:
                group.append((document, start, start + room))
                start += room
            yield from _level(group, capacity, cut_to_fit)
            group, room = [], group_windows * capacity
        group.append((document, start, total))
        room -= total - start
    if group and cut_to_fit:
        total = sum(stop - start for _, start, stop in group)
        yield from _powers_of_two(group, total % capacity)
    if group:
        yield from _level(group, capacity, cut_to_fit)


def _powers_of_two(group: list[Piece], total: int) -> Iterator[list[Piece]]:
    """Take ``total`` ids off the end of ``group`` in windows of 2^n ids."""
    for size in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        yield _take(group, size)


def _take(pieces: list[Piece], size: int) -> list[Piece]:
    """Remove the last ``size`` ids from ``pieces``, cutting one if need be."""
    taken = []
    while size:
        document, start, stop = pieces.pop()
        cut = max(start, stop - size)
        if cut > start:
            pieces.append((document, start, cut))
        taken.append((document, cut, stop))
        size -= stop - cut
    return taken


def _level(group: list[Piece], capacity: int, cut_to_fit: bool) -> list[list[Piece]]:
    """Near-equal windows of ``group``, none of them above ``capacity``."""
    if not group:
        return []
    sizes = [stop - start for _, start, stop in group]
    count = -(-sum(sizes) // capacity)
    while True:
        windows = [[group[i] for i in members] for members in differencing(sizes, count)]
        length = [sum(stop - start for _, start, stop in window) for window in windows]
        if cut_to_fit or max(length) <= capacity:
            break
        count += 1
    surplus = [piece for window, n in zip(windows, length) if n > capacity
               for piece in _take(window, n - capacity)]
    for window, n in zip(windows, length):
        left = sum(stop - start for _, start, stop in surplus)
        if n < capacity and left:
            window += _take(surplus, min(left, capacity - n))
    return [window for window in windows if window]


def differencing(sizes: list[int], count: int) -> list[list[int]]:
    """Split items into ``count`` sets of near-equal total size.

    Karmarkar-Karp: every item starts as a partial partition; the two with the
    largest imbalance are merged, the heavy sets of one with the light sets of
    the other, until a single partition is left. Returns item positions.
    """
    # A partition lists its filled sets, heaviest first; the rest are empty.
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - count)
        light_a, light_b = a[len(a) - shared:], b[len(b) - shared:]
        merged = a[:len(a) - shared] + b[:len(b) - shared] + [
            (x + y, (p, q)) for (x, p), (y, q) in zip(light_a, reversed(light_b))]
        merged.sort(key=lambda item: -item[0])
        lightest = merged[-1][0] if len(merged) == count else 0
        heapq.heappush(heap, (lightest - merged[0][0], order, merged))
    return [list(_members(tree)) for _, tree in heap[0][2]] if heap else []


def _members(tree) -> Iterator[int]:
    """The items of nested pairs."""
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            yield node
