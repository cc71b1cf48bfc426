"""Ranked search against scores that are worked out for every document and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from headway.llm import ranking
from headway.llm.ranking import ScoreLists, rank_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, queries, k):
    counts = {i: Counter(words_of(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    rows = []
    for query, text in queries:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words_of(text) if w in c)
            if score > 0:
                scores.append((-score, i))
        rows += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


@pytest.mark.parametrize("entries,words", [(2_000_000, 200_000), (300, 60)])
def test_every_query_finds_its_best_documents(spark, monkeypatch, entries, words):
    monkeypatch.setattr(ranking, "ENTRIES_AT_ONCE", entries)
    draw = random.Random(2)

    def prose(n):
        return " ".join(f"{draw.choice('aAéx')}{int(draw.paretovariate(0.7)) % 300}" for _ in range(n))

    docs = [(i, prose(draw.choice([1, 5, 30, 80]))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # ties
    docs += [(500, None), (501, ""), (502, "-- !"), (503, "a1," * 40_000), (504, docs[7][1].upper())]
    draw.shuffle(docs)
    queries = [(i, prose(draw.randint(1, 40))) for i in range(40)] + [(50, docs[7][1]), (51, "unheard-of"), (52, None), (53, "a1 A1 a1")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k=10, words_at_once=words)
    assert sorted(map(tuple, found.collect())) == expected(docs, queries, 10)


def test_reading_stops_before_the_ends_of_long_lists():
    # One document has the best entry of both lists, so the other entries needn't be read.
    n = 100_000
    gain = np.r_[1000, np.ones(n - 1, np.int64)]
    lists = ScoreLists(2, np.tile(np.arange(n), 2), np.repeat([0, 1], n), np.tile(gain, 2))
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            reads.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    lists.document = lists.document.view(Watched)
    best, scores = lists.best(np.array([0, 1]), np.array([1, 2]), 1)
    assert (best.tolist(), scores.tolist()) == ([0], [3000]) and sum(reads) < 100


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "sea"), (1, "sea"), (None, "sea"), (2, "hill")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "Sea"), (7, "Sea")], "item_id long, text string")
    rows = [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, queries).collect()]
    assert sorted(rows, key=str) == sorted([(7, 1, 1), (7, 2, 1), (7, 3, None)] * 2, key=str)
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
