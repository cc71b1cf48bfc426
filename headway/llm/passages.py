"""Removal of repeated passages of words, found by doubling.

Repeats are looked for at half the length first, and only there at the full length. Every window holds
one chosen half-window, the one with the least hash, which equal windows choose alike; so it is enough to
count those. Windows whose half-window occurs once are done with. Successive windows with the same
half-window form a stretch. Stretches that occur twice are repeated as a whole; where different
stretches share a half-window, one of each is taken apart, and its windows are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import store

BYTES_AT_ONCE = 1 << 22
SPACE = re.compile(rb"[ \t-\r]")
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PLACE = np.uint64((1 << 32) - 1)


def _word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word; the text is split a few megabytes at a time."""
    parts, at = [], 0
    while at < len(text):
        end = SPACE.search(text, at + BYTES_AT_ONCE)
        stop = end.start() if end else len(text)
        words = text[at:stop].split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        at = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """Hashes of the words of some texts laid end to end; any stretch of words has a hash of its own."""

    def __init__(self, texts: list[np.ndarray]):
        self.size = np.array([len(t) for t in texts], np.int64)
        self.start = np.cumsum(self.size) - self.size
        words = np.concatenate(texts)
        self.totals = []
        for base in BASES:
            total = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(_mix(words + np.uint64(base)) * _powers(base, len(words) + 1)[:-1], out=total[1:])
            self.totals.append((total, _powers(pow(base, -1, 1 << 64), len(words) + 1)))

    def hash(self, first: np.ndarray, stop: np.ndarray, which: int = 0) -> np.ndarray:
        """Hashes of the words from ``first`` up to, not including, ``stop``."""
        total, down = self.totals[which]
        return _mix((total[stop] - total[first]) * down[first])

    def stretches(self, window: int, half: int) -> tuple[np.ndarray, ...]:
        """Runs of windows that choose the same half-window: text number, first and last start, place of the half-window."""
        count = len(self.totals[0][0]) - window
        if count < 1:
            return (np.zeros(0, np.int64),) * 4
        at = np.arange(count + window - half)
        ranked = (self.hash(at, at + half) & ~PLACE) | at.astype(np.uint64)
        width = window - half + 1
        rows = np.full(-(-len(at) // width) * width, np.uint64(2 ** 64 - 1))
        rows[:len(at)] = ranked
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & PLACE).astype(np.int64)
        owner = np.repeat(np.arange(len(self.size)), self.size)[:count]
        inside = np.flatnonzero((self.start + self.size)[owner] >= np.arange(count) + window)
        if not len(inside):
            return (np.zeros(0, np.int64),) * 4
        chosen, owner = chosen[inside], owner[inside]
        heads = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
        return owner[heads], inside[heads], inside[np.r_[heads[1:], len(inside)] - 1], chosen[heads]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Some megabytes of texts at a time, beside the rows that they come from."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for at, text in enumerate(batch.column("text")):
            data = text.as_py().encode()
            texts.append(_word_hashes(data))
            size += len(data)
            if size >= BYTES_AT_ONCE or at == batch.num_rows - 1:
                yield batch.slice(first, len(texts)), Words(texts)
                texts, size, first = [], 0, at + 1


def repeated_spans(texts: DataFrame, window: int = 35) -> DataFrame:
    """``a, b, spans``: where windows of words start that occur more than once, for texts ``a, b, text``.

    ``a, b`` (longs) name a text. ``spans`` lists the first start and the number of runs of repeated windows, in no
    order. Texts without repeated windows are left out.
    """
    half = window // 2 + 1

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _read(batches):
            owner, first, last, place = words.stretches(window, half)
            shape = (place - first) * (window + 1) + last - first
            owners = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [rows.column("a").take(owners), rows.column("b").take(owners), pa.array((first - words.start[owner])),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(words.hash(place, place + half).view(np.int64)),
                 pa.array(_mix(words.hash(first, last + window, 1) + shape.astype(np.uint64)).view(np.int64))],
                names=["a", "b", "first", "n", "half", "stretch"])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in _read(batches):
            asked = rows.column("spans")
            owner = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
            first, n = (asked.flatten().field(name).to_numpy() for name in ("first", "n"))
            run = np.repeat(np.arange(len(n)), n)
            start = np.arange(len(run)) - (np.cumsum(n) - n)[run] + first[run]
            owners, at = pa.array(owner[run]), start + words.start[owner[run]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("a").take(owners), rows.column("b").take(owners), pa.array(start),
                 *[pa.array(words.hash(at, at + window, which).view(np.int64)) for which in (0, 1)]],
                names=["a", "b", "first", "h", "i"])

    found = store(texts.select("a", "b", "text").mapInArrow(
        list_stretches, "a long, b long, first long, n int, half long, stretch long"))
    # Half-windows that occur once end here. Tables are written before joins that a frequent key could make uneven.
    kinds = found.groupBy("half", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min("a").alias("lead"))
    halves = kinds.groupBy("half").agg(F.count(F.lit(1)).alias("kinds"), F.max("times").alias("most")).where("kinds > 1 or most > 1")
    known = store(kinds.join(halves, "half").select("half", "stretch", "times", "lead", "kinds"))
    known = store(found.join(known, ["half", "stretch"]).select(
        "a", "b", "first", "n", (F.col("times") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (F.col("a") == F.col("lead"))).alias("compare")).where("repeated or compare"))
    asked = known.where("compare").groupBy("a", "b").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    windows = store(texts.join(asked, ["a", "b"]).select("a", "b", "text", "spans").mapInArrow(
        list_windows, "a long, b long, first long, h long, i long"))
    twice = store(windows.groupBy("h", "i").count().where("count > 1").select("h", "i"))
    single = windows.join(twice, ["h", "i"], "left_semi").select("a", "b", "first", F.lit(1).alias("n"))
    return (known.where("repeated").select("a", "b", "first", "n").unionAll(single)
            .groupBy("a", "b").agg(F.collect_list(F.struct("first", "n")).alias("spans")))


def drop_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in ``window`` successive words which also start anywhere else.

    Words are runs of characters other than ASCII white space. Returns ``id_col, kept`` (the remaining words, joined by
    single spaces), ``n_words`` and ``n_removed``. All windows are judged on the texts as given, so all copies go. A null
    text has no words. Rows that repeat with id and text remove each other's words, like any copies.
    """
    named = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "_id", F.xxhash64("_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "_id").alias("b"), "text")

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = text.encode().split()
            n = len(words)
            if found is not None and len(found):
                change = np.zeros(n + 1, np.int64)
                first, count = np.array([(s["first"], s["n"]) for s in found]).T
                np.add.at(change, first, 1)
                np.add.at(change, first + count + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            rows.append((b" ".join(words).decode(), n, n - len(words)))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    joined = named.join(repeated_spans(named, window), ["a", "b"], "left")
    return joined.select(F.col("_id").alias(id_col), cut("text", "spans").alias("_cut")).select(id_col, "_cut.*")
