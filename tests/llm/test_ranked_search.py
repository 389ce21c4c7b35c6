"""Ranked search against scoring every document for every item."""

import math
import random
import re

from roundtrip.llm import ranked_search
from roundtrip.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def score_all(docs, items, k):
    """(item, rank, document, score) by the definition."""
    terms = [(doc_id, [t.translate(SMALL) for t in TERM.findall(text or "")]) for doc_id, text in docs]
    terms = [(doc_id, held) for doc_id, held in terms if held]
    count, words = len(terms), sum(len(held) for _, held in terms)
    rows = []
    for item, text in items:
        wanted = {t.translate(SMALL) for t in TERM.findall(text or "")}
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in held for _, held in terms) + 1)))
                  for t in wanted}
        scores = []
        for doc_id, held in terms:
            m = 50 + 50 * len(held) * count // words
            score = sum(w * (10 ** 9 * held.count(t) // (1000 * held.count(t) + 20 * m)) for t, w in weight.items())
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)
    draw = random.Random(3)
    vocabulary = [f"t{i}" for i in range(300)] + ["Éa", "éa", "x1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(size):
        return "-".join(w.upper() if draw.random() < 0.2 else w for w in draw.choices(vocabulary, weights, k=size))

    docs = [(i, text(draw.choice([1, 5, 40, 40, 400]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), *[(303 + i, docs[0][1]) for i in range(5)]]
    items = [(i, text(12)) for i in range(12)] + [(12, None), (13, "nowhere"), (14, "t0 t0 T0")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "item_id")
    got = search(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=7,
                 block_items=6, text_col="item_id")
    assert sorted(map(tuple, got.collect())) == score_all(docs, items, 7)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c " * 100_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "item_id long, text string")
    got = search(docs, items).collect()
    assert [(r.rank, r.doc_id) for r in got if r.item_id == 1] == [(1, None), (2, 1), (3, 1)]
    assert [(r.rank, r.doc_id) for r in got if r.item_id is None] == [(1, 2)]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
