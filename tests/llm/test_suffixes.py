"""Repeated stretches of text against a count of all windows."""

import random
from collections import Counter

import pytest

from headway.llm.suffixes import cut_repeats, suffix_array


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rows.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return rows


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_sorts_all_suffixes(letters):
    draw = random.Random(letters)
    for _ in range(500):
        text = [draw.randint(1, letters) for _ in range(draw.randint(0, 30))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def made_up_texts(seed):
    draw = random.Random(seed)

    def noise(n):
        return "".join(draw.choice("abcdeé \n") for _ in range(n))

    passage, long = noise(45), noise(900)
    texts = [None, "", "x", "a" * 130, "ab" * 60, noise(19), noise(2000), long, long, long[:400] + "#" + long[401:], long[7:300]]
    texts += [noise(draw.randint(0, 80)) + passage[:draw.randint(18, 45)] + noise(draw.randint(0, 80)) for _ in range(40)]
    return texts


@pytest.mark.parametrize("wide", [20_000, 3])
def test_every_byte_in_a_repeated_window_goes(spark, monkeypatch, wide):
    monkeypatch.setattr("headway.llm.suffixes.WIDE", wide)
    texts = made_up_texts(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeats(docs, 20).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, 20)


@pytest.mark.parametrize("seed", [22, 25, 28])
def test_pieces_of_edited_copies_of_a_frequent_passage_go(spark, monkeypatch, seed):
    monkeypatch.setattr("headway.llm.suffixes.WIDE", 8)
    draw = random.Random(seed)

    def noise(n):
        return "".join(draw.choice("abcde \n") for _ in range(n))

    passage = noise(60)
    texts = [noise(5) + passage + noise(5) for _ in range(12)]
    for _ in range(10):
        at = draw.randrange(60)
        edited = passage[:at] + "#" + passage[at + 1:]
        texts += [noise(5) + edited[draw.randint(0, 30):draw.randint(35, 60)] + noise(5) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeats(docs, 20).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, 20)


def test_empty_tables_and_missing_ids(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string"), 20).count() == 0
    text = "the same made-up sentence, given twice"
    rows = cut_repeats(spark.createDataFrame([(None, text, 1), (None, text, 2)], "doc_id long, text string, kept int"), 20).collect()
    assert [(r.doc_id, bytes(r.kept), r.n_spans) for r in rows] == [(None, b"", 1)] * 2


def test_copies_that_no_task_sees_twice_go(spark):
    # One text in each partition, so that every stretch to compare comes from another task.
    draw = random.Random(6)
    passage = "".join(draw.choice("abcde") for _ in range(60))
    texts = ["".join(draw.choice("abcde") for _ in range(30)) + passage[i:] for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(8, "doc_id")
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeats(docs, 20).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, 20)
