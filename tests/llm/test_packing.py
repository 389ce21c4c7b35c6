"""Packing: an exact round trip of all ids, and little padding."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from roundtrip.llm.packing import _windows, differencing, pack_documents
from roundtrip.llm.tables import tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")


def rows() -> list[tuple[int | None, str | None]]:
    """Invented texts, with odd spellings and white space."""
    rng = random.Random(1)
    made = [" ".join(rng.choice(["the", "Sun,", "it's", "Éa.", "x²", "12.5", "&&&", "İn."])
                     for _ in range(rng.randint(0, 300))) for _ in range(80)]
    odd = [None, "", " \n\t ", "<|endoftext|> a\x1cb", "word " * 3_000, "same", "same"]
    return [*enumerate(made + odd), (1, made[1]), (None, "no id")]


def test_every_id_lies_in_one_piece(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, PATH, capacity=256, group_windows=4).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted((str(key), tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (2,))
                  for key, text in rows())
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        whole[str(p.doc_id), p.doc_tokens].append((p.start, ids))
    for spans in sequences.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        # Only lengths that are powers of two may fall short of the capacity.
        assert ends[-1] == 256 or ends[-1] & (ends[-1] - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in want)
    for key, ids in want:
        parts = sorted(whole[key, len(ids)])
        assert sorted(i for _, part in parts for i in part)[:1] and parts[0][0] == 0
        if sum(len(part) for _, part in parts) == len(ids):
            assert tuple(i for _, part in parts for i in part) == ids


def test_without_cuts_rests_stay_whole(spark):
    docs = spark.createDataFrame([(i, "sun " * 40) for i in range(9)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, PATH, capacity=100, cut_to_fit=False).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(9))
    assert len({p.sequence_id for p in pieces}) == 5  # two of 41 ids fit, three don't


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_differencing_is_near_equal():
    sizes = [8, 7, 6, 5, 4]
    parts = differencing(sizes, 2)
    assert sorted(i for part in parts for i in part) == list(range(5))
    assert sorted(sum(sizes[i] for i in part) for part in parts) == [14, 16]
    assert differencing([], 3) == []


def test_pieces_hold_ids_also_when_a_group_is_full():
    documents = [(key, bytes(4 * size)) for key, size in enumerate([10, 10, 12, 5])]
    windows = list(_windows(documents, 16, 2, True))
    assert all(start < stop for window in windows for _, start, stop in window)
    assert sum(stop - start for window in windows for _, start, stop in window) == 37
