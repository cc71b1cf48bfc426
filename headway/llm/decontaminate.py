"""Benchmark decontamination: find test items that occur in training documents.

Test items are indexed for BM25. Every passage of every document is a query, and a
block-max WAND search returns all items whose score reaches a share of the score that
the item's own text would get. The words of question and answer are then compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.common import store
from headway.llm.words import plain_words

BLOCK = 8
SHINGLE = 5
#: Half the width of the narrowest passages; items too long for them take passages four times as wide, and so on.
LEAST_WIDTH = 24


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of the question and of the answer: the last line, or the last sentence of a single line."""
    lines = text.strip().splitlines()
    if len(lines) > 1:
        question, answer = "\n".join(lines[:-1]), lines[-1]
    else:
        head, stop, answer = text.strip().rstrip(".!?").rpartition("? " if "? " in text else ". ")
        question, answer = head + stop, answer
    return plain_words(question), plain_words(answer)


def _shingles(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[i:] for i in range(n)]))


class ItemIndex:
    """Inverted BM25 index of test items, in blocks with the greatest share a word can add in each.

    Scores are divided by the score of the item's own text, so 1 means that all its words occur.
    Words of many items don't open an item to the search, as long as they can't reach ``least``
    without the item's other words.

    ``frequencies`` says how many of all ``n_items`` items have each word, also those outside this index, and
    ``mean_length`` is their mean number of words. ``passage`` is half the width of the passages that are searched.
    So an item is found alike whichever others are indexed with it.
    """

    def __init__(self, items: list[tuple[int, str]], least: float, passage: int, frequencies: dict[bytes, int], n_items: int,
                 mean_length: float, k1: float = 1.2, b: float = 0.75):
        self.least, self.passage = least, passage
        parts = [(i, *split_item(text)) for i, text in items]
        parts = [(i, q, a) for i, q, a in parts if q or a]
        self.ids = [i for i, _, _ in parts]
        self.answers = [Counter(a) for _, _, a in parts]
        self.sizes = [min(SHINGLE, len(q + a)) for _, q, a in parts]
        self.shingles = [_shingles(q + a, n) for (_, q, a), n in zip(parts, self.sizes)]
        counts = [Counter(q + a) for _, q, a in parts]
        lengths = np.array([c.total() for c in counts])
        # Words are numbered in their own order, so that an item's score is summed up alike in every index.
        present = sorted({w for c in counts for w in c})
        self.terms = {w: t for t, w in enumerate(present)}
        rows = [(self.terms[w], i, n) for i, c in enumerate(counts) for w, n in c.items()]
        term, item, n = np.array(sorted(rows), np.int64).T
        df = np.array([frequencies[w] for w in present])
        gain = np.log1p((n_items - df + 0.5) / (df + 0.5))[term] * n * (k1 + 1) / (
            n + k1 * (1 - b + b * lengths[item] / mean_length))
        gain /= np.bincount(item, gain)[item]
        # An item's words are passed over from the most frequent on, while they add up to less than the least score.
        opens = df[term] <= max(1, n_items // 20)
        order = np.lexsort((-df[term], item))
        opens[order] |= np.cumsum(gain[order]) - item[order] >= least - 1e-6
        passed = ~opens
        self.common = np.bincount(item[passed], gain[passed], minlength=len(parts))
        self.common_most = self.common.max()
        self.gains = dict(zip(zip(term[passed].tolist(), item[passed].tolist()), gain[passed].tolist()))
        self.adds = np.bincount(term[passed], minlength=len(df)) > 0
        term, item, gain = term[opens], item[opens], gain[opens]
        self.opens = np.bincount(term, minlength=len(df)) > 0
        self.item, self.gain = item, gain
        self.first = np.searchsorted(term, np.arange(len(df) + 1))
        # What each word that opens items can add in a block at most.
        at, owner = np.unique(term * (len(parts) // BLOCK + 1) + item // BLOCK, return_inverse=True)
        self.block_gain = np.zeros(len(at))
        np.maximum.at(self.block_gain, owner, self.gain)
        block_term, self.block = np.divmod(at, len(parts) // BLOCK + 1)
        self.block_first = np.searchsorted(block_term, np.arange(len(df) + 1))

    def search(self, words: list[bytes]) -> list[tuple[int, float, int]]:
        """Every item and passage with the least score or more: item, score and the passage's first word."""
        least = self.least
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        terms = terms[at]
        opens = self.opens[terms]
        if opens.sum() * self.block_gain.max(initial=0) + self.common_most < least:
            return []
        # Each word lies in two passages, which overlap by half. A word counts once in a passage.
        half, width = at[opens] // self.passage, len(self.opens)
        keys = np.unique(np.concatenate((half, half - 1)) * width + np.tile(terms[opens], 2))
        passage, term = np.divmod(keys, width)
        n = self.block_first[term + 1] - self.block_first[term]
        entry = np.repeat(self.block_first[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
        n_blocks = int(self.block.max(initial=0)) + 1
        spots, owner = np.unique(np.repeat(passage, n) * n_blocks + self.block[entry], return_inverse=True)
        bound = np.bincount(owner, self.block_gain[entry]) + self.common_most
        open_spots = spots[bound >= least]
        if not len(open_spots):
            return []
        # Only items of blocks that can reach the score are added up, first over the words that open them.
        n = self.first[term + 1] - self.first[term]
        entry = np.repeat(self.first[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage, item = np.repeat(passage, n), self.item[entry]
        spot = passage * n_blocks + item // BLOCK
        near = open_spots[np.minimum(np.searchsorted(open_spots, spot), len(open_spots) - 1)] == spot
        n_items = len(self.ids)
        pairs, owner = np.unique(passage[near] * n_items + item[near], return_inverse=True)
        scores = np.bincount(owner, self.gain[entry[near]])
        found = []
        adds = self.adds[terms]
        likely = scores + self.common[pairs % n_items] >= least
        for pair, score in zip(pairs[likely].tolist(), scores[likely].tolist()):
            p, i = divmod(pair, n_items)
            lo, hi = np.searchsorted(at, (p * self.passage, (p + 2) * self.passage))
            for t in np.unique(terms[lo:hi][adds[lo:hi]]).tolist():
                score += self.gains.get((t, i), 0.0)
            if score >= least:
                found.append((i, score, max(0, p * self.passage)))
        return found

    def matches(self, words: list[bytes], least_overlap: float) -> Iterator[tuple]:
        """(item id, first word of the passage, score, shingle overlap, answer overlap) of each item found.

        The score ignores the order of words, so each passage is compared; of those that hold the item, the best counts.
        """
        best: dict[int, tuple] = {}
        for i, score, start in self.search(words):
            passage = words[start:start + 2 * self.passage]
            overlap = len(self.shingles[i] & _shingles(passage, self.sizes[i])) / len(self.shingles[i])
            answer = (self.answers[i] & Counter(passage)).total() / max(1, self.answers[i].total())
            if overlap >= least_overlap and answer >= 0.5:
                best[i] = max(best.get(i, ()), (score, start, overlap, answer))
        for i, (score, start, overlap, answer) in best.items():
            yield self.ids[i], start, score, overlap, answer


@F.pandas_udf(T.StructType().add("width", "integer").add("length", "integer").add("words", T.ArrayType(T.BinaryType())))
def _item_words(texts: pd.Series) -> pd.DataFrame:
    """Half the width of the passages to search for an item, the number of its words, and each of them once."""
    rows = []
    for text in texts:
        question, answer = split_item(text)
        words, width = question + answer, LEAST_WIDTH
        while width < 1.25 * len(words) + SHINGLE:
            width *= 4
        rows.append((width, len(words), list(set(words))))
    return pd.DataFrame(rows, columns=["width", "length", "words"])


def find_benchmark_items(docs: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.8,
                         items_at_once: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it contains.

    Columns: ``id_col, item_id, first_word`` (of the passage), ``score`` (BM25 share, 0 to 1),
    ``overlap`` (share of the item's five-word shingles in the passage) and ``answer_overlap``.
    An item counts as contained at a score of ``least_score``, ``least_overlap`` of its shingles
    and half of its answer's words. Items without words and null texts match nothing; repeated
    documents are reported each time, repeated items under each id, and once if the id repeats too.

    Items are read in blocks of ``items_at_once``, each of which is searched in its own scan of the documents, whose
    tasks index the block, so no index outgrows a task. Word frequencies and lengths are those of all items, and an item's
    passages depend on its own length, so the blocks don't change what is found.
    """
    found = T.StructType([docs.schema[id_col], T.StructField("item_id", items.schema[item_id_col].dataType)]
                         + [T.StructField(n, t) for n, t in (
                             ("first_word", T.LongType()), ("score", T.DoubleType()), ("overlap", T.DoubleType()),
                             ("answer_overlap", T.DoubleType()))])
    listed = store(items.where(F.col(item_text_col).isNotNull()).select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
                   .distinct().select("item", "text", _item_words("text").alias("_")).select("item", "text", "_.*").where("length > 0"))
    n_items, mean_length = listed.agg(F.count(F.lit(1)), F.avg("length")).first()
    words = listed.select("item", "text", "width", F.explode("words").alias("word"))
    known = words.join(words.groupBy("word").count(), "word").groupBy("item", "text", "width").agg(
        F.collect_list("word").alias("words"), F.collect_list("count").alias("counts"))

    def scan(block: list[Row]) -> DataFrame:
        widths: dict[int, list[tuple]] = defaultdict(list)
        frequencies: dict[bytes, int] = {}
        for row in block:
            widths[row.width].append((row.item, row.text))
            frequencies.update(zip(map(bytes, row.words), row.counts))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = [ItemIndex(rows, least_score, width, frequencies, n_items, mean_length) for width, rows in widths.items()]
            for batch in batches:
                rows = []
                for at, text in enumerate(batch.column(1)):
                    plain = plain_words(text.as_py())
                    rows += [(at, *match) for index in indexes for match in index.matches(plain, least_overlap)]
                if rows:
                    at, *columns = zip(*rows)
                    ids = batch.column(0).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=found.fieldNames())

        return docs.select(id_col, text_col).mapInArrow(search, found)

    out, block = [], []
    for row in known.toLocalIterator():
        block.append(row)
        if len(block) == items_at_once:
            out.append(store(scan(block)))  # so that only one block is held at a time
            block = []
    if block:
        out.append(scan(block))
    return reduce(DataFrame.unionAll, out) if out else docs.sparkSession.createDataFrame([], found)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the documents that contain no test item; see :func:`find_benchmark_items`. Rows without an id stay."""
    found = find_benchmark_items(docs, items, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti")
