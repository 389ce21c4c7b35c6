"""Held-out accuracy of the toxicity model on texts made up for the test."""

import random

from roundtrip.llm.toxicity import SubwordModel, score_texts, train


def rows(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["an", "re", "ti", "os", "le", "mu"]) for _ in range(rng.randint(1, 4)))
    made = []
    for i in range(count):
        words = [word() for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobblex", "grobblix", "zwackford"])
        made.append((i, " ".join(words), int(i % 3 == 0)))
    return made


def test_held_out_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, label int"
    known = spark.createDataFrame([*rows(1, 600), (-1, None, 1), (-2, "x", None)], schema)
    model = train(known.select("doc_id", "text"), known.select("doc_id", "label"))
    held_out = rows(2, 300) + [(1_000, None, 0), (1_001, "", 0), (1_002, "re " * 50_000, 0)]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(held_out, schema), model).collect()}
    assert len(scores) == len(held_out) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == bool(label) for i, _, label in held_out]
    assert sum(right) / len(right) > 0.95


def test_one_class_alone_gives_no_model():
    assert SubwordModel.fit(["a b"], []).pull.sum() == 0
