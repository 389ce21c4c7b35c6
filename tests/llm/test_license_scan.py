"""Licence labels against a plain search for the phrases. All texts are made up for the test."""

import random

from roundtrip.llm.license_scan import NAMES, NOTICES, RareWordIndex, scan_licenses, words_of


def phrase_places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


def test_labels_equal_a_search_for_every_phrase(spark):
    """Texts are pieces of the notices and single words of them, so that near misses abound."""
    draw = random.Random(8)
    templates = NAMES + NOTICES
    vocabulary = sorted({w.decode() for t in templates for w in t.required})
    texts = [None, "", "MIT License " * 30_000]
    for _ in range(300):
        pieces = []
        for _ in range(draw.randint(1, 6)):
            words = draw.choice(templates).text.split()
            start = draw.randrange(len(words))
            pieces += words[start:start + draw.randint(1, 40)] if draw.random() < 0.6 else draw.choices(vocabulary, k=4)
        texts.append(" ".join(pieces))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, labels string, score int")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        words = words_of(text or "")
        base = [at for t in NAMES for at in phrase_places(words, t.required)]
        labels = {t.label for t in templates if phrase_places(words, t.required)}
        seen |= labels
        got = rows[i]
        assert (got.n_words, got.n_names, got.first_word, got.last_word) == (
            len(words), len(base), min(base, default=None), max(base, default=None))
        assert got.labels == ",".join(sorted(labels)) and 0 <= got.score <= 1
    assert seen == {t.label for t in templates}


def test_all_indexed_words_must_agree_on_the_place():
    index = RareWordIndex([], NOTICES, {}, 10)
    notice = NOTICES[0]
    assert index.alignments([b"x", *notice.words]) == {0: {1}}
    for word in index.needed[0]:
        # Without one of the words, or with it elsewhere, the others don't count.
        rest = [w if w != word else b"x" for w in notice.words]
        assert 0 not in index.alignments(rest) and 0 not in index.alignments([*rest, b"x", word])
