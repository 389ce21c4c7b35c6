"""Periodic runs against a search that tries every start and period."""

import random

import numpy as np
import pytest

from roundtrip.llm.periodic_runs import collapse_runs, find_runs
from roundtrip.llm.queries import run_summaries


def every_run(words, least):
    """Runs by trying all periods and starts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [1, 4, 12])
def test_finds_what_trying_all_finds(least):
    draw = random.Random(least)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 60))]
        for _ in range(draw.randrange(3)):  # repeat a stretch
            at, size = draw.randrange(len(words)), draw.randrange(1, 8)
            words[at:at] = words[at:at + size] * draw.randrange(5)
        assert find_runs(np.array(words), least) == every_run(words, least)


def test_long_repetition_is_one_run():
    assert find_runs(np.array([7, 8] * 40_000), 12) == [(0, 80_000, 2)]


def test_documents_of_all_kinds(spark):
    song = "la " * 11 + "la"
    long = " ".join(f"w{i}" for i in range(50_000))
    docs = spark.createDataFrame(
        [(1, f"so \t{song}\x0b da", 5), (2, None, 5), (3, "", 5), (4, "one two", 5), (4, "one two", 5),
         (None, song, 5), (5, long, 5), (6, "a\u00a0b", 5)], "doc_id long, text string, runs int")
    got = collapse_runs(docs).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, [(1, 12, 1)], "so la da"), (2, [], ""), (3, [], ""), (4, [], "one two"), (4, [], "one two"),
        (None, [(0, 12, 1)], "la"), (5, [], long), (6, [], "a\u00a0b")]
    assert collapse_runs(docs.limit(0)).count() == 0
    first, second = run_summaries(docs.where("doc_id <= 2")).collect()
    assert first[1:6] == (1, 1, 12, 1, 12_000) and second[1:6] == (0, None, None, None, None)
    # SHA-256 of "1,12,1\n" and of nothing.
    assert first.runs_sha256 == __import__("hashlib").sha256(b"1,12,1\n").hexdigest()
    assert second.runs_sha256 == second.collapsed_sha256 == __import__("hashlib").sha256(b"").hexdigest()
