"""Packing of tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import base64
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import number_rows, unused

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
#: White space before a word is split off only where two such characters meet.
SPLIT_RUNS = SPLIT[:-3] + r"\s+(?!\S)|\s+"
Pattern = tuple[tuple[int, int], ...]


class Encoder:
    """Byte-level BPE ids from a rank file; special tokens in a text are ordinary text."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.plain, self.runs = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                 for name, pattern in (("plain", SPLIT), ("runs", SPLIT_RUNS)))
        self.has_runs = re.compile(r"\s\s").search

    def __call__(self, text: str) -> list[int]:
        # A pattern without lookahead gives the same ids at twice the speed where no white space runs occur.
        return (self.runs if self.has_runs(text) else self.plain).encode_ordinary(text)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids`` for the token ids of every document, followed by ``end_id``.

    ``ids`` holds little-endian unsigned 32-bit ids. A document of more than ``capacity`` ids is
    cut into full pieces, of which the first may be shorter. A null text counts as empty: one
    piece with the end id. Repeated rows give repeated pieces.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = Encoder(ranks_file)
        return texts.map(lambda text: np.array([*encoder(text or ""), end_id], "<u4").tobytes(), na_action=None)

    total = (F.octet_length("_ids") / 4).cast("long")
    cut = (docs.select(id_col, encode(text_col).alias("_ids")).withColumn("_total", total)
           .withColumn("_first", F.pmod(F.col("_total") - 1, F.lit(capacity)) + 1)
           .withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("_total") - F.col("_first")) / capacity).cast("int")))))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(capacity))
    return (cut.withColumn("start", start.cast("long")).withColumn("length", length.cast("long"))
            .select(id_col, "piece", "start", "length",
                    F.expr("substring(_ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids")))


def fix_dominating(left: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Take out bins that some best packing has for certain; ``left`` keeps the other pieces.

    ``left`` counts the pieces of each length. A piece alone, where nothing fits beside it, and
    a piece with one partner that fills the bin, or with the largest that fits where no two do,
    dominate every other bin with that piece (Martello and Toth): whatever another bin holds
    beside it can take the partner's place elsewhere.
    """
    fixed: list[tuple[Pattern, int]] = []
    shrunk = True
    while shrunk:
        shrunk = False
        for size in sorted(left, reverse=True):
            while left.get(size):
                room = capacity - size
                fits = [s for s, n in left.items() if s <= room and n > (s == size)]
                partner = max(fits, default=0)
                if fits and partner < room and 2 * min(fits) <= room:
                    break
                pattern = ((size, 1), (partner, 1)) if fits else ((size, 1),)
                n = left[size] if not fits else left[size] // 2 if partner == size else min(left[size], left[partner])
                if partner == size:
                    pattern = ((size, 2),)
                for s, copies in pattern:
                    left[s] -= copies * n
                    if not left[s]:
                        del left[s]
                fixed.append((pattern, n))
                shrunk = True
    return fixed


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing over counts of lengths: equal bins are filled together."""
    open_bins: dict[int, list[tuple[Pattern, int]]] = {capacity: []}
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            room = min((r for r, bins in open_bins.items() if r >= size and bins), default=capacity)
            pattern, bins = open_bins[room].pop() if open_bins[room] else ((), n)
            copies = min(room // size, n)
            used = min(bins, n // copies)
            if bins > used and pattern:
                open_bins[room].append((pattern, bins - used))
            open_bins.setdefault(room - copies * size, []).append(((*pattern, (size, copies)), used))
            n -= copies * used
    return [entry for bins in open_bins.values() for entry in bins]


def pack(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The driver gets only the number of pieces of each length, at most ``capacity`` rows at any
    data size. From it bins are fixed by dominance, the rest is packed best fit, and each piece
    finds its place by its number among the pieces of its length. ``order`` names columns that
    tell pieces apart; ``pieces`` is read twice, so pass a stored table.
    """
    left = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 0 < size <= capacity for size in left):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places, numbered, sequence = [], dict.fromkeys(left, 0), 0
    for pattern, bins in fix_dominating(left, capacity) + best_fit(left, capacity):
        offset = 0
        for size, copies in pattern:
            for _ in range(copies):
                places.append((size, numbered[size], sequence, offset))
                numbered[size] += bins
                offset += size
        sequence += bins
    size, first, start, offset = np.array(sorted(places) or [(0, 0, 0, 0)], np.int64).T
    key = (size << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": start[at] + number.to_numpy() - first[at], "offset": offset[at]})

    rows = pieces.drop("sequence_id", "offset")
    number, found = unused(rows, "_number"), unused(rows, "_place")
    return (number_rows(rows, ["length"], order, number).withColumn(found, place("length", number))
            .select(*rows.columns, f"{found}.*"))


def sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every training sequence, from packed pieces that kept their ids: ``sequence_id, doc_ids, ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers, ``doc_ids`` the documents of its pieces in their order.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(id_col).alias("doc"), "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.transform("_parts", lambda part: part["doc"]).alias("doc_ids"),
        F.expr("aggregate(_parts, X'', (joined, part) -> joined || part.ids)").alias("ids"))
