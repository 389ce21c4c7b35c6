"""Repeated passages are cut from later places, and nothing else is."""

import random

from roundtrip.llm.line_dedup import remove_repeated_lines


def sentences(name: str, count: int) -> str:
    return " ".join(f"{name}{i} one two three four five six." for i in range(count))


def test_later_passages_go(spark):
    shared = sentences("shared", 8)  # 56 words
    rows = [(2, "Own begin. " + shared + " Own end."), (1, shared), (3, sentences("clean", 9)),
            (4, "short line."), (5, "short line."), (6, None), (7, ""),
            (8, sentences("twice", 6) + "\n" + sentences("other", 4) + "\n" + sentences("twice", 6))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                 "doc_id long, text string, print string, marks int")
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in result.collect()}
    assert got[1] == (shared, 0)
    assert got[2] == ("Own begin. Own end.", 8)
    assert [got[i] for i in (3, 4, 5, 6, 7)] == [
        (sentences("clean", 9), 0), ("short line.", 0), ("short line.", 0), ("", 0), ("", 0)]
    assert got[8] == (sentences("twice", 6) + "\n" + sentences("other", 4) + "\n", 6)


def test_copies_leave_one_text(spark):
    text = sentences("copy", 30)
    docs = spark.createDataFrame([(i, text) for i in (4, 2, 9, 2)], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in remove_repeated_lines(docs).collect())
    assert got == [(2, text), (2, text), (4, ""), (9, "")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def words(name: str, count: int) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def test_passages_inside_long_lines_go(spark):
    # Made-up texts without any mark that ends a line or sentence.
    rows = [(100 * i + k, f"{words(f'own{i}x{k}x', 40 + k)} {words(f'shared{i}x', 50)} {words(f'end{i}x{k}x', 40)}")
            for i in range(40) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    for doc_id, text in rows:
        left = got[doc_id].split()
        gone = [word for word in text.split() if word not in set(left)]
        assert (len(gone) >= 20) == bool(doc_id % 100)
        assert all(word.startswith("shared") for word in gone)


def test_one_long_sentence_goes_whatever_stands_around_it(spark):
    rows = [(100 * i + k, f"{words(f'own{i}x{k}x', 25)}. {words(f'shared{i}x', 50)}. {words(f'end{i}x{k}x', 25)}.")
            for i in range(40) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert [i for i, text in got.items() if "shared" in text and i % 100] == []
    assert all(got[i] == text for i, text in rows if i % 100 == 0)


def test_repeats_are_cut_to_where_the_texts_differ(spark):
    # Made-up texts without any mark that ends a line or sentence.
    rows = [(100 * i + k, f"{words(f'own{i}x{k}x', 40 + k)} {words(f'shared{i}x', 50)} {words(f'end{i}x{k}x', 40)}")
            for i in range(40) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in remove_repeated_lines(docs).collect()}
    assert got == {i: [w for w in text.split() if i % 100 == 0 or "shared" not in w] for i, text in rows}


def passages(text: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}


def test_agrees_with_a_search_for_every_passage(spark):
    # Made-up words; each text copies runs of earlier ones, from and to any place.
    draw, texts = random.Random(5), []
    for i in range(120):
        line = draw.choice([4, 9, 25, 1000])
        text = [f"w{draw.randrange(10 ** 6)}" + "." * (draw.randrange(line) == 0) for _ in range(draw.randrange(300))]
        if i % 9 == 0:
            text = text[:25] * 4
        for _ in range(draw.randrange(4) if texts else 0):
            source, at = draw.choice(texts), draw.randrange(len(text) + 1)
            start = draw.randrange(len(source) + 1)
            text[at:at] = source[start:start + draw.randrange(10, 120)]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in remove_repeated_lines(docs).collect()}
    long, short, cut = set(), set(), 0
    for i, text in enumerate(texts):
        assert not passages(got[i], 35) & long
        long |= passages(text, 35)
        repeated = set()
        for at in range(len(text) - 19):
            passage = tuple(text[at:at + 20])
            if passage in short:
                repeated.update(range(at, at + 20))
            short.add(passage)
        # What is left holds all other words, in their order.
        left = iter(got[i])
        assert all(word in left for at, word in enumerate(text) if at not in repeated)
        cut += len(text) - len(got[i])
    assert cut > 3000
