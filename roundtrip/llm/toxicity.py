"""Score texts for toxicity with a subword model trained in numpy.

A word's vector is the mean of vectors for its character n-grams, a passage's
that of its words, and a linear softmax on top tells the classes apart; all
are trained jointly. Misspelt words share n-grams with words seen in training.
A text is as toxic as its most toxic passage, so length doesn't dilute it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roundtrip.llm.license_scan import words_of
from roundtrip.llm.tables import texts

BUCKETS = 1 << 18
WIDTH = 8
GRAMS = (3, 4, 5)
PASSAGE = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
# Words kept with their score per Python worker before the table starts anew.
MEMO_WORDS = 1_500_000


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, label_col: str = "label",
          id_col: str = "doc_id", text_col: str = "text") -> "SubwordModel":
    """Fit a model on at most ``max_rows`` of ``docs`` that ``labels`` marks 0 or 1.

    Half the rows at most are taken from either class, by a hash of the id, so
    that every run trains on the same ones. Null labels and texts are left
    out. Without rows of both classes no text counts as toxic.
    """
    rows = []
    for label in (0, 1):
        marked = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("labelled_id"))
        chosen = marked.distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows // 2)
        # At most half of max_rows ids, so no text needs to be moved for the join.
        found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled_id")).where(
            F.col(text_col).isNotNull()).select(F.xxhash64("labelled_id").alias("order"), F.col(text_col).alias("text"))
        rows.append([row.text for row in found.orderBy("order", "text").limit(max_rows // 2).toLocalIterator()])
    return SubwordModel.fit(*rows)


def score_texts(docs: DataFrame, model: "SubwordModel", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row.

    Null texts and texts without words have the score of a passage about
    which nothing is known.
    """
    source = texts(docs, id_col, text_col)
    schema = T.StructType([source.schema["doc_id"], T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = [scorer.score(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], schema=arrow)

    return source.mapInArrow(scan, schema)


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of their character n-grams, ends marked, word by
    word, and where each word's buckets start."""
    letters = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    owner = (letters == ord("<")).cumsum() - 1
    buckets = [np.array([zlib.crc32(word) for word in words], np.uint64) % np.uint64(BUCKETS)]
    owners = [np.arange(len(words))]
    for n in GRAMS:
        hashes = np.zeros(max(0, len(letters) - n + 1), np.uint64)
        for i in range(n):
            hashes = (hashes + letters[i:len(hashes) + i]) * MIX
        whole = owner[:len(hashes)] == owner[n - 1:]
        buckets.append((hashes[whole] >> np.uint64(40)) % np.uint64(BUCKETS))
        owners.append(owner[:len(hashes)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(words) + 1))
    return np.concatenate(buckets)[order].astype(np.int64), starts


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each stretch of ``values`` between ``starts``."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), values.cumsum(axis=0, dtype=float)])
    size = np.maximum(1, np.diff(starts))
    return (sums[starts[1:]] - sums[starts[:-1]]) / size.reshape(-1, *[1] * (values.ndim - 1))


class SubwordModel:
    """What scoring needs: each bucket's pull towards the toxic class, and
    the line that turns a text's worst passage into log odds."""

    def __init__(self, pull: np.ndarray, slope: float, bias: float):
        self.pull = pull
        self.slope = slope
        self.bias = bias

    @classmethod
    def fit(cls, clean: list[str], toxic: list[str], epochs: int = 12, rate: float = 30.0,
            sample: int = 12_000, batch: int = 256, seed: int = 0) -> "SubwordModel":
        """Train on passages, ``sample`` of them an epoch.

        At first every passage of a toxic text counts as toxic; from the
        second epoch on only the one that the model finds worst. A fifth of
        the texts is kept back to turn scores into probabilities.
        """
        if not clean or not toxic:
            return cls(np.zeros(BUCKETS, np.float32), 1.0, -50.0)
        rng = np.random.default_rng(seed)
        index: dict[bytes, int] = {}
        passages, owners = [], []
        for number, text in enumerate([*clean, *toxic]):
            words = [index.setdefault(word, len(index)) for word in words_of(text)]
            for at in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2):
                if words:
                    part = words[at:at + PASSAGE]
                    passages.append((part * PASSAGE)[:PASSAGE])  # short texts repeat
                    owners.append(number)
        if not passages:
            return cls(np.zeros(BUCKETS, np.float32), 1.0, -50.0)
        passage, owner = np.array(passages), np.array(owners)
        buckets, starts = subwords(list(index))
        size = np.diff(starts)
        label = (owner >= len(clean)).astype(int)
        kept_back = owner % 5 == 0
        table = rng.normal(0, 0.01, (BUCKETS, WIDTH))
        layer, bias = rng.normal(0, 0.5, (WIDTH, 2)), np.zeros(2)

        def worst() -> tuple[np.ndarray, np.ndarray]:
            pull = table @ (layer[:, 1] - layer[:, 0])
            score = _means(pull[buckets], starts)[passage].mean(axis=1)
            order = np.lexsort((-score, owner))
            first = order[np.concatenate([[True], owner[order][1:] != owner[order][:-1]])]
            return first, score[first]

        for epoch in range(epochs):
            if epoch:
                top, _ = worst()
                top = top[~kept_back[top]]
            else:
                top = np.flatnonzero((label == 1) & ~kept_back)
            positive = rng.choice(top[label[top] == 1], sample // 3)
            hard = top[label[top] == 0]
            hard = rng.choice(hard, sample // 3) if len(hard) else hard
            easy = rng.choice(np.flatnonzero((label == 0) & ~kept_back), sample - len(positive) - len(hard))
            chosen = rng.permutation(np.concatenate([positive, hard, easy]))
            for at in range(0, len(chosen), batch):
                part = chosen[at:at + batch]
                words, place = np.unique(passage[part], return_inverse=True)
                place = place.reshape(len(part), PASSAGE)
                ends = size[words].cumsum()
                own = buckets[np.repeat(starts[words] - ends + size[words], size[words]) + np.arange(ends[-1])]
                vectors = _means(table[own], np.append(0, ends))
                mean = vectors[place].mean(axis=1)
                error = _softmax(mean @ layer + bias)
                error[np.arange(len(part)), label[part]] -= 1
                back = np.repeat(error @ layer.T / len(part), PASSAGE, axis=0)
                step = np.stack([np.bincount(place.ravel(), back[:, d], len(words)) for d in range(WIDTH)], axis=1)
                layer -= rate * 0.01 * mean.T @ error / len(part)
                bias -= rate * 0.01 * error.mean(axis=0)
                np.add.at(table, own, -rate * np.repeat(step / size[words][:, None], size[words], axis=0))
        first, score = worst()
        back = kept_back[first] if len(set(label[first][kept_back[first]])) == 2 else np.ones(len(first), bool)
        pull = (table @ (layer[:, 1] - layer[:, 0])).astype(np.float32)
        return cls(pull, *_log_odds(score[back], label[first][back]))


def _softmax(logit: np.ndarray) -> np.ndarray:
    odds = np.exp(logit - logit.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _log_odds(score: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one number, by Newton's method, slightly damped."""
    middle, scale = score.mean(), score.std() + 1e-9
    x = np.stack([(score - middle) / scale, np.ones(len(score))], axis=1)
    line = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (label - p) - 0.1 * line
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(line[0] / scale), float(line[1] - line[0] * middle / scale)


class Scorer:
    """Applies a model; words that occur again cost one look-up."""

    def __init__(self, model: SubwordModel):
        self._model = model
        self._words: dict[bytes, float] = {}

    def score(self, text: str) -> float:
        words = words_of(text)
        known = self._words
        if len(known) > MEMO_WORDS:
            known.clear()
        if new := list(set(words).difference(known)):
            buckets, starts = subwords(new)
            known.update(zip(new, _means(self._model.pull[buckets], starts).tolist()))
        sums = np.zeros(len(words) + 1)
        np.cumsum([known[word] for word in words], out=sums[1:])
        size = min(PASSAGE, len(words))
        worst = (sums[size:] - sums[:len(sums) - size]).max() / size if size else 0.0
        return float(1 / (1 + np.exp(-np.clip(worst * self._model.slope + self._model.bias, -50, 50))))
