"""SimHash near-duplicates: fingerprints of word shingles, linked by a hierarchical Hamming index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import components, store, whole_groups

FAN_OUT = 8
PAIRS_AT_ONCE = 2_000_000
LARGE_BUCKET = 200_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A-Z lower-cased; repeated shingles count each
    time, and a shorter text is one shingle. A text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter([digest(joined[a:b], 42) for a, b in spans], np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (a long holding the 64 bits) of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(id_col, simhash(text_col).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class HammingIndex:
    """Index of codes by the bits that groups of them share.

    Codes are sorted by bucket and Gray rank, so that neighbours agree in many bits. Each node
    covers up to FAN_OUT nodes of the level below and keeps the mask and the values of the
    bits that all its codes share. A search adds up the differences in shared bits on its way
    down and leaves a whole group as soon as they exceed the limit.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        """``buckets``: the bucket number, 0, 1, 2, …, of each code; searches stay within it."""
        self.order = np.lexsort((gray_rank(codes), buckets))
        self.codes, owner = codes[self.order], buckets[self.order]
        every, some = self.codes, self.codes
        self.levels = []  # from the leaves up: shared mask, shared values, first child, children
        first, count = np.arange(len(codes)), np.ones(len(codes), np.int64)
        while True:
            shared = ~(every ^ some)
            self.levels.append((shared, every & shared, first, count))
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            if len(starts) == len(owner):
                break
            within = np.arange(len(owner)) - np.repeat(starts, sizes)
            first = np.flatnonzero(within % FAN_OUT == 0)
            count = np.diff(np.r_[first, len(owner)])
            every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
            owner = owner[first]
        self.root = np.searchsorted(owner, buckets[self.order])

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, match) of places in the sorted codes, at most ``max_bits`` bits apart."""
        nodes, off = self.root[queries], np.zeros(len(queries), np.int64)
        above = np.zeros(len(queries), np.uint64)
        for level in range(len(self.levels) - 1, -1, -1):
            shared, values, first, count = self.levels[level]
            off = off + np.bitwise_count((self.codes[queries] ^ values[nodes]) & shared[nodes] & ~above)
            near = off <= max_bits
            queries, nodes, off = queries[near], nodes[near], off[near]
            if level:
                n = count[nodes]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                above, queries, off = np.repeat(shared[nodes], n), np.repeat(queries, n), np.repeat(off, n)
                nodes = np.repeat(first[nodes], n) + step
        return queries, nodes


def linked_groups(buckets: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code a representative of those it is linked with, directly or not, in its bucket."""
    index = HammingIndex(buckets, codes)
    label = np.arange(len(codes))
    sizes = np.bincount(buckets)
    step = max(1, PAIRS_AT_ONCE // int(sizes.max()))
    for at in range(0, len(codes), step):
        a, b = index.search(np.arange(at, min(at + step, len(codes))), max_bits)
        while (label[a] != label[b]).any():
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], least)
            np.minimum.at(label, label[b], least)
            while (label[label] != label).any():
                label = label[label]
    out = np.empty(len(codes), np.int64)
    out[index.order] = index.order[label]
    return out


def _links(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, "bucket"):
        keys = frame["bucket"].to_numpy()
        change = np.r_[True, keys[1:] != keys[:-1]]
        group = np.cumsum(change) - 1
        frame = frame[np.bincount(group)[group] > 1]
        if frame.empty:
            continue
        _, group = np.unique(frame["bucket"].to_numpy(), return_inverse=True)
        nodes = frame["node"].to_numpy()
        to = linked_groups(group, frame["fingerprint"].to_numpy().view(np.uint64), max_bits)
        linked = to != np.arange(len(to))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[to[linked]]})


def _buckets(masks: list[int], *within: Column) -> Column:
    """One bucket for every pair of ``masks``: codes that agree in the bits of both share it."""
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in pairs]
    return F.array(*[F.xxhash64(F.lit(i), *within, F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def deal_codes(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, node, bucket``: buckets in which all codes at most ``max_bits`` bits apart meet.

    Such codes agree in at least two of ``max_bits + 2`` blocks of bits, whichever way the bits are
    dealt over blocks. Blocks of neighbouring bits come first. The codes of a bucket with over
    LARGE_BUCKET of them are dealt again, by blocks of bits that lie apart. With 3 bits, codes
    that share both buckets differ in 25 places at most, so no bucket outgrows a task as the table grows.
    """
    n = max_bits + 2
    edges = np.linspace(0, 64, n + 1).astype(int).tolist()
    close = [(1 << hi) - (1 << lo) for lo, hi in zip(edges[:-1], edges[1:])]
    apart = [sum(1 << bit for bit in range(first, 64, n)) for first in range(n)]
    dealt = nodes.select("fingerprint", "node", F.explode(_buckets(close)).alias("bucket"))
    # Written, so that Spark knows the size of this mostly empty table when it plans the join.
    large = store(dealt.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select("bucket", F.lit(True).alias("large")))
    again = F.when(F.col("large"), _buckets(apart, F.col("bucket"))).otherwise(F.array("bucket"))
    return dealt.join(large, "bucket", "left").select("fingerprint", "node", F.explode(again).alias("bucket"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint, component_id`` of every document.

    Fingerprints at most ``max_bits`` bits apart are linked; the component is the least id that
    can be reached over links. Equal fingerprints are joined before the search. Each distinct
    fingerprint goes to the buckets that ``deal_codes`` finds, and each bucket is searched with a
    hierarchical index. A bucket returns one link for each member, never all pairs.

    Null texts count as empty, and all texts without words are linked. Repeated rows come back
    as often as they are given. Rows without an id don't take part as representatives: they get
    the component of their fingerprint, or null if only such rows have it.
    """
    marked = store(fingerprints(docs, shingle, id_col, text_col))
    nodes = store(marked.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("node")))
    links = (deal_codes(nodes, max_bits).repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(lambda frames: _links(frames, max_bits), "a long, b long"))
    joined = components(links).select("node", "component")
    classes = nodes.join(joined, "node", "left").select(
        F.col("fingerprint").alias("_fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return (marked.join(classes, F.col("fingerprint") == F.col("_fingerprint"), "left")
            .select(id_col, "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one document of each component: the one with the least id, with all its rows. Rows without an id stay."""
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(copies, id_col, "left_anti")
