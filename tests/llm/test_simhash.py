"""Near-copy groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from roundtrip.llm.links import components
from roundtrip.llm.simhash import close_in_buckets, close_pairs, fingerprint, near_copies


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], names: list[int], radius: int) -> list[int]:
    best = list(names)
    while True:
        new = [min(best[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= radius) for p in prints]
        if new == best:
            return best
        best = new


def test_fingerprint_takes_the_majority():
    for text in ("", "One", "one two", "a b c d e f g A B C", "é É ß x " * 50):
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            prints.add(p)
            for _ in range(rng.randint(1, 4)):  # a chain, each step near the radius
                p ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in components(close_pairs(frame, 3)).collect()}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    assert [roots.get(p, p) for p in signed] == smallest_reachable(prints, signed, 3)


def test_bit_planes_count_any_radius():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 1 << 10, 40, np.uint64)
    for radius in (0, 1, 2, 5):
        one, other = close_in_buckets(np.zeros(40, int), prints, radius)
        label = list(range(40))
        for a, b in zip(one.tolist(), other.tolist()):
            assert label[a] != label[b]
            label = [label[a] if x == label[b] else x for x in label]
        want = smallest_reachable(prints.tolist(), list(range(40)), radius)
        assert len(set(label)) == len(set(want))
        assert len(set(zip(label, want))) == len(set(want))


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (9, "a b c d"), (9, "a b c d"), (8, "A B C D"), (None, "a b c d")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = sorted((str(r.doc_id), r.component_id) for r in near_copies(docs).collect())
    assert got == [("3", 3), ("4", 3), ("5", 3), ("8", 8), ("9", 8), ("9", 8), ("None", 8)]
    assert near_copies(docs.limit(0)).count() == 0
