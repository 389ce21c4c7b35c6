"""Repeated-string removal against a count of every string."""

import random
from collections import Counter

import pyarrow as pa

from roundtrip.llm import repeated_strings

LENGTH = 60


def brute_force(texts: list[bytes]) -> list[tuple[bytes, int]]:
    counts = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    result = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - LENGTH + 1):
            if counts[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(t, gone) if not g), spans))
    return result


def rows() -> list[tuple[int, str | None]]:
    """Invented texts: copies, edited copies, shared passages, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base = [text(80) for _ in range(6)]
    passage = text(25)
    made: list[str | None] = [None, "", "short", "a" * 400, "ab" * 150, base[0], base[0]]
    for b in base * 6:
        words = b.split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = word()
        made.append(" ".join(words))
        cut = rng.randrange(200)
        made.append(b[:cut] + passage + b[cut + rng.randrange(100):])
    made.append(text(3000) + passage)
    return list(enumerate(made))


def test_same_bytes_as_counting_every_string(spark, monkeypatch):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string").repartition(5)
    result = {r.doc_id: r for r in
              repeated_strings.remove_repeated_strings(docs, LENGTH).collect()}
    texts = [(t or "").encode() for _, t in data]
    assert len(result) == len(data)
    for i, (kept, spans) in enumerate(brute_force(texts)):
        got = result[i]
        assert (bytes(got.kept), got.n_spans) == (kept, spans), i
        assert (got.n_bytes, got.n_removed) == (len(texts[i]), len(texts[i]) - len(kept))


def test_repeated_rows_and_clashing_columns(spark):
    text = "".join(chr(97 + i % 23) + str(i) for i in range(60))
    docs = spark.createDataFrame([(1, text, 5), (1, text, 6), (1, "other", 7), (None, text, 8)],
                                 "doc_id long, text string, start int")
    got = repeated_strings.remove_repeated_strings(docs, LENGTH).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == [
        ("1", b""), ("1", b""), ("1", b"other"), ("None", b"")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.remove_repeated_strings(docs, LENGTH).collect() == []


def test_stretches_of_long_texts_join_up(monkeypatch):
    data = bytes(random.Random(2).choices(b"abcd ", k=5_000))
    whole = list(repeated_strings.sampled_runs(data, LENGTH))
    monkeypatch.setattr(repeated_strings, "STRETCH", 700)
    parts = list(repeated_strings.sampled_runs(data, LENGTH))
    starts = [(s + i, s + i + lead - i) for part in parts
              for s, n, lead in zip(*(c.tolist() for c in part[2:])) for i in range(n)]
    expected = [(s + i, s + i + lead - i) for part in whole
                for s, n, lead in zip(*(c.tolist() for c in part[2:])) for i in range(n)]
    assert starts == expected


def test_long_texts_are_passed_on_in_small_batches():
    schema = pa.schema([("id", pa.int64()), ("text", pa.binary())])
    sizes = [10, 900, 10, 10, 5_000, 0, 300] * 20
    given = pa.RecordBatch.from_pydict({"id": list(range(len(sizes))), "text": [b"x" * n for n in sizes]}, schema=schema)
    got = list(repeated_strings._mapped(iter([given, given]), schema, lambda row: [(row["id"], row["text"])], most_bytes=1_000))
    assert pa.Table.from_batches(got).equals(pa.Table.from_batches([given, given]))
    assert all(sum(map(len, batch["text"][:-1].to_pylist())) < 1_000 for batch in got)
