"""Ranked lexical search: the best documents for each of many queries.

Each task keeps its documents as one list of scores for each word, greatest first, and reads the lists of
a query's words in step, never looking a document up (NRA, the "no random access" algorithm). What was
read of a document is the least it can score; the next entries of the lists that haven't named it yet
bound the most. Reading ends when the best documents, their order and their scores are certain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import store
from headway.llm.words import plain_words

#: A task searches its documents in blocks of about so many entries.
ENTRIES_AT_ONCE = 2_000_000


class ScoreLists:
    """What each word adds to the score of each document of a block, greatest first."""

    def __init__(self, n_words: int, document: np.ndarray, word: np.ndarray, gain: np.ndarray):
        order = np.lexsort((-gain, word))
        self.document, self.gain = document[order], gain[order]
        self.first = np.searchsorted(word[order], np.arange(n_words + 1))
        self.size = int(document.max(initial=-1)) + 1

    def best(self, words: np.ndarray, times: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the greatest scores, of at least ``least``, and the scores.

        ``words`` are distinct and count ``times``. Of equal scores the lesser document number comes first.
        """
        at, end = self.first[words], self.first[words + 1]
        low = np.zeros(self.size, np.int64)
        read, step = [], 8 * k
        while True:
            stop = np.minimum(at + step, end)
            n = stop - at
            owner = np.repeat(np.arange(len(words)), n)
            entry = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(low, self.document[entry], self.gain[entry] * times[owner])
            read.append((self.document[entry], owner))
            at, step = stop, 2 * step
            # The most that a list can still add to a document it hasn't named.
            heads = np.where(at < end, self.gain[np.minimum(at, len(self.gain) - 1)], 0) * times
            ahead = int(heads.sum())
            # A document must reach the k-th best of the least scores.
            bar = max(least, int(np.partition(low, -k)[-k]) if len(low) >= k else 0)
            if ahead and ahead >= bar:
                continue
            open_ = np.flatnonzero(low + ahead >= bar)
            if ahead:
                missing = np.full(self.size, ahead)
                for document, owner in read:
                    np.subtract.at(missing, document, heads[owner])
                open_ = open_[low[open_] + missing[open_] >= bar]
                if missing[open_].any():
                    continue
            ranked = open_[np.lexsort((open_, -low[open_]))][:k]
            return ranked, low[ranked]


def _count_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id, n, words, times``: the length of each document that has words, and those of them in ``vocabulary``."""
    out = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
                        T.StructField("words", T.ArrayType(T.IntegerType())), T.StructField("times", T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(1)):
                words = plain_words(text.as_py())
                if words:
                    numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                    known, times = np.unique(numbers[numbers >= 0], return_counts=True)
                    at.append(i)
                    rows.append((len(words), known, times))
            n, words, times = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(n, pa.int64()),
                 pa.array(words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))], names=out.names)

    return docs.select(id_col, text_col).mapInArrow(count, out)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("words").flatten())
        if size >= ENTRIES_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _rank(docs: DataFrame, queries: list[tuple[object, Counter]], k: int, id_col: str, text_col: str, out: T.StructType) -> DataFrame:
    """Rows of ``out`` for the queries (id, words), from one pass over the texts and one over their word counts."""
    vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in queries for w in words}))}
    counts = store(_count_words(docs, vocabulary, id_col, text_col))
    n_docs, n_words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for word, df in counts.select(F.explode("words").alias("word")).groupBy("word").count().toLocalIterator():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = [(np.array([vocabulary[w] for w in words], np.int64), np.array(list(words.values()), np.int64)) for _, words in queries]
    ids = pa.array([i for i, _ in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(asked), np.int64)
        for block in _blocks(batches):
            block = block.take(pc.sort_indices(block, [("id", "ascending")]))
            held = block.column("words").combine_chunks()
            word, times = held.flatten().to_numpy().astype(np.int64), block.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            if not len(word):
                continue
            document = np.repeat(np.arange(len(block)), pc.list_value_length(held).to_numpy())
            spread = 25 + 75 * block.column("n").to_numpy() * n_docs // n_words
            gain = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * spread[document]))
            lists = ScoreLists(len(weights), document, word, gain)
            query, found, scores = [], [], []
            for i, (words, often) in enumerate(asked):
                best, score = lists.best(words, often, k, least[i])
                if len(best) == k:  # later blocks needn't look for less
                    least[i] = max(least[i], score[-1])
                query += [i] * len(best)
                found.append(best)
                scores.append(score)
            query = pa.array(query, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [query, ids.take(query), block.column("id").combine_chunks().take(pa.array(np.concatenate(found))),
                 pa.array(np.concatenate(scores))], names=["query", *out.names[:1], "id", "score"])

    schema = T.StructType([T.StructField("query", T.IntegerType()), out[0], T.StructField("id", out[2].dataType), out[3]])
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return counts.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        out.names[0], "rank", F.col("id").alias(id_col), "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, words_at_once: int = 200_000, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that suit each query best: ``query_id_col, rank, id_col, score``.

    Words are runs of letters, digits and non-ASCII characters, without regard to A-Z case. A word counts more
    the fewer documents have it, the more often it stands in the document, and the shorter the document is; each
    of its places in the query counts. Scores are whole numbers and exact. Ranks start at 1; equal scores go by
    ascending id, missing ids last. Only scores above 0 are listed, so a query may have fewer rows or none.
    A null text has no words. Every row counts as a document or query of its own, also if rows repeat.

    Queries are taken in blocks of about ``words_at_once`` words, each with its own passes over the documents;
    only one block at a time is held by the machine that starts the job and sent to the tasks.
    """
    out = T.StructType([T.StructField(query_id_col, queries.schema[query_id_col].dataType), T.StructField("rank", T.IntegerType()),
                        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.LongType())])
    ranked, block, size = [], [], 0
    for query, text in queries.select(query_id_col, query_text_col).toLocalIterator():
        words = Counter(plain_words(text))
        if words:
            block.append((query, words))
            size += len(words)
        if size >= words_at_once:
            ranked.append(_rank(docs, block, k, id_col, text_col, out))
            block, size = [], 0
    if block:
        ranked.append(_rank(docs, block, k, id_col, text_col, out))
    return reduce(DataFrame.unionAll, ranked) if ranked else docs.sparkSession.createDataFrame([], out)
