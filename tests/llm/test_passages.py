"""Repeated passages of words against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from headway.llm import passages
from headway.llm.passages import drop_repeats

WORD = re.compile(r"[^ \t\n\v\f\r]+")


def expected(texts, window):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    rows = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        rows.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return rows


def made_up_texts(seed):
    draw = random.Random(seed)

    def prose(n, words=400):
        return [f"w{draw.randrange(words)}é" for _ in range(n)]

    notice, long = prose(12), prose(300)
    texts = [None, "", " \n", "x", "x " * 60, "a b " * 30, " ".join(prose(8)), " ".join(prose(20_000, 10**6)),
             " ".join(long), "\t".join(long), " ".join(long[:150] + ["#"] + long[151:]), " ".join(long[3:100]), " ".join(prose(500, 2))]
    for _ in range(60):
        a, b = sorted(draw.sample(range(13), 2))
        texts.append(" ".join(prose(draw.randint(0, 15)) + notice[a:b] + prose(draw.randint(0, 15))))
    return texts + texts[-5:]


@pytest.mark.parametrize("seed,window,at_once", [(1, 7, 1 << 22), (2, 8, 50), (3, 2, 500), (4, 35, 1 << 22)])
def test_every_word_in_a_repeated_window_goes(spark, monkeypatch, seed, window, at_once):
    monkeypatch.setattr(passages, "BYTES_AT_ONCE", at_once)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in drop_repeats(docs, window).collect()}
    assert [rows[i] for i in range(len(texts))] == expected(texts, window)


def test_missing_ids_extra_columns_and_empty_tables(spark):
    text = "the same made-up sentence given twice"
    docs = spark.createDataFrame([(None, text, 1), (None, text, 2), (3, "the  same one", 3)], "doc_id long, text string, kept int")
    rows = [(r.doc_id, r.kept, r.n_removed) for r in drop_repeats(docs, 4).collect()]
    assert sorted(rows, key=str) == sorted([(None, "", 6), (None, "", 6), (3, "the same one", 0)], key=str)
    assert drop_repeats(docs.limit(0), 4).count() == 0
