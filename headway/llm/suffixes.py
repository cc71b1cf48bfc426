"""Removal of long repeated stretches of text, found with suffix arrays.

Two equal windows of bytes pick the same anchor in them, so only windows around anchors that
occur more than once are compared. Stretches that are equal as a whole are repeated; where
several stretches share an anchor, their suffixes are sorted, and windows that start equal
suffixes are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.anchors import Anchors
from headway.llm.common import store, whole_groups

WIDE = 20_000
SYMBOLS_AT_ONCE = 50_000
BYTES_AT_ONCE = 1 << 22


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in order; its last symbol must be its least and unique.

    Linear grouping construction (Baier). Suffixes are grouped by their first symbol. Groups are
    taken from the greatest down: each member finds the previous suffix of a smaller group, and
    suffixes found that way move up within their group, further if more members point at them.
    Groups then share their longest Lyndon prefix, and one pass from the least suffix puts every
    group's members in order by following the same pointers.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[start]]:
            start = at
        place[suffix], group[suffix] = at, start
        size[start] += 1
    previous = [-1] * n
    end = n
    while end > 1:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:end]) if end - start > 1 else (order[start],):
            p = suffix - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[suffix] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        end = start
        counts = set(pointed.values())
        for count in sorted(counts, reverse=True):
            moved = [p for p, k in pointed.items() if k == count] if len(counts) > 1 else pointed
            left = [group[p] for p in moved]
            for p, g in zip(moved, left):
                size[g] -= 1
                last, at = g + size[g], place[p]
                other = order[last]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
            for p, new in zip(moved, [g + size[g] for g in left]):
                group[p] = new
                size[new] += 1
    free, placed = list(range(n)), [False] * n
    out = [n - 1] * n
    placed[n - 1] = True
    for at in range(n):
        p = out[at] - 1
        while p >= 0 and not placed[p]:
            g = group[p]
            out[free[g]] = p
            free[g] += 1
            placed[p] = True
            p = previous[p]
    return out


def repeated_starts(stretches: list[tuple[int, bytes, bytes, int]], width: int) -> list[np.ndarray]:
    """For each stretch, a flag for each of its windows: does an equal one start elsewhere in the list?

    A stretch is (anchor number, bytes before the anchor, bytes after it, number of windows). The
    anchor stands as one symbol, so a window has ``width`` symbols.
    """
    text: list[int] = []
    starts = []
    for anchor, before, after, windows in stretches:
        starts.append(np.arange(len(text), len(text) + windows))
        text += [b + 2 for b in before]
        text.append(258 + anchor)
        text += [b + 2 for b in after]
        text.append(1)
    text.append(0)
    valid = np.zeros(len(text), bool)
    valid[np.concatenate(starts)] = True
    order = np.array(suffix_array(text))
    order = order[valid[order]]
    data = np.array(text, "<u4").tobytes()
    span = 4 * width
    windows = [data[at:at + span] for at in (4 * order).tolist()]
    same = np.fromiter((a == b for a, b in zip(windows, windows[1:])), bool, len(windows) - 1)
    repeated = np.zeros(len(text), bool)
    repeated[order] = np.r_[same, False] | np.r_[False, same]
    return [repeated[at] for at in starts]


class _Batch:
    """Texts laid end to end, with the runs of windows that share an anchor."""

    def __init__(self, texts: list[bytes], anchors: Anchors):
        self.text = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        self.starts = ends - [len(t) for t in texts]
        self.first, self.last, self.place, key = anchors.runs(np.frombuffer(self.text, np.uint8), ends)
        self.key = key.view(np.int64)
        self.owner = np.searchsorted(ends, self.first, "right")
        self.window = anchors.window

    def split(self, at: np.ndarray) -> None:
        """Start a new run at each of the window starts ``at`` that lies within one."""
        run = np.searchsorted(self.first, at, "right") - 1
        inside = (at > self.first[run]) & (at <= self.last[run])
        first, run = np.r_[self.first, at[inside]], np.r_[np.arange(len(self.first)), run[inside]]
        order = np.argsort(first, kind="stable")
        self.first, run = first[order], run[order]
        self.last = np.minimum(self.last[run], np.r_[self.first[1:] - 1, self.last[-1:]])
        self.owner, self.place, self.key = self.owner[run], self.place[run], self.key[run]

    def stretches(self, at: np.ndarray) -> np.ndarray:
        """For each of the runs ``at``, a hash of its bytes and of the anchor's place in them."""
        digest, text = xxhash.xxh3_64_intdigest, self.text
        spans = zip(*(x[at].tolist() for x in (self.first, self.last + self.window, self.place - self.first)))
        return np.fromiter((digest(text[a:b], p) for a, b, p in spans), np.uint64, len(at)).view(np.int64)


def _read(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[tuple[pa.RecordBatch, _Batch]]:
    """Some megabytes of texts at a time, beside the rows that they come from."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for at, text in enumerate(batch.column("text")):
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE or at == batch.num_rows - 1:
                yield batch.slice(first, len(texts)), _Batch(texts, anchors)
                texts, size, first = [], 0, at + 1


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Flags of the sorted runs that start a new span, as they don't continue the one before."""
    return np.r_[True, first[1:] > last[:-1] + 1][:len(first)]


FOUND = "a long, b long, bucket long, stretch long, first long, windows long, before binary, after binary"


def _to_compare(rows: pa.RecordBatch, coarse: _Batch, fine: Anchors) -> Iterator[pd.DataFrame]:
    """Rows of FOUND for texts with repeated anchors: settled spans (``before`` is null) and stretches to compare."""
    listed = [dict(zip(a.as_py() or (), k.as_py() or ())) for a, k in zip(rows.column("anchor"), rows.column("kind"))]
    kind = np.fromiter((listed[t].get(k, -1) for t, k in zip(coarse.owner.tolist(), coarse.key.tolist())), np.int64, len(coarse.key))
    a, b = (rows.column(c).to_numpy() for c in ("a", "b"))

    def settled(owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
        start = first - coarse.starts[owner]
        return pd.DataFrame({"a": a[owner], "b": b[owner], "bucket": a[owner], "stretch": 0, "first": start,
                             "windows": last - first + 1, "before": None, "after": None})

    same = np.flatnonzero(kind == 0)
    owner, first, last = coarse.owner[same], coarse.first[same], coarse.last[same]
    heads = np.flatnonzero(_spans(first, last) | np.r_[True, owner[1:] != owner[:-1]][:len(owner)])
    if len(heads):
        yield settled(owner[heads], first[heads], last[np.r_[heads[1:], len(first)] - 1])
    mixed = np.flatnonzero(kind > 0)
    if not len(mixed):
        return
    # Longer anchors split the windows in question into short stretches, most of which are equal or alone.
    # They also end where the shorter anchor changes: equal windows share both anchors, and so always take the same path.
    run = np.full(len(coarse.text), -1, np.int32)
    for r, x, y in zip(*(v.tolist() for v in (mixed, coarse.first[mixed], coarse.last[mixed] + 1))):
        run[x:y] = r
    texts = np.unique(coarse.owner[mixed])
    parts = [slice(x, y) for x, y in zip(coarse.starts[texts], np.r_[coarse.starts[1:], len(coarse.text)][texts])]
    close = _Batch([coarse.text[part] for part in parts], fine)
    run = np.concatenate([run[part] for part in parts])
    close.split(np.flatnonzero(np.diff(run)) + 1)
    asked = np.flatnonzero(run[close.first] >= 0)
    run, owner = run[close.first[asked]], close.owner[asked]
    stretch, first, last, place = close.stretches(asked), close.first[asked], close.last[asked], close.place[asked]
    often = kind[run] > 1
    text, gram, window = close.text, fine.gram, fine.window
    frame = pd.DataFrame({
        "a": a[texts[owner]], "b": b[texts[owner]], "bucket": close.key[asked] + 3 * coarse.key[run], "stretch": stretch,
        "first": first - close.starts[owner], "windows": last - first + 1,
        "before": [text[x:p] for x, p in zip(first.tolist(), place.tolist())],
        "after": [text[p + gram:y + window] for p, y in zip(place.tolist(), last.tolist())]})
    if often.any():  # around very frequent anchors each window is a stretch of its own, so no bucket grows with them
        single = [(i, x) for i in np.flatnonzero(often).tolist() for x in range(int(first[i]), int(last[i]) + 1)]
        which, at = np.array(single).T
        digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[x:x + window]) for x in at.tolist()), np.int64).reshape(-1, 2)
        alone = frame.iloc[which].reset_index(drop=True).assign(bucket=digests[:, 0], stretch=digests[:, 1], windows=1, before=b"", after=b"")
        frame = pd.concat([frame[~often], alone.assign(first=alone["first"] + at - first[which])], ignore_index=True)
    # Of equal stretches met here, all are repeated and one goes on to meet those of other tasks.
    twice = frame.duplicated(["bucket", "stretch"], keep=False)
    copies = frame[twice]
    yield copies.assign(bucket=copies["a"], before=None, after=None)
    yield frame.drop_duplicates(["bucket", "stretch"])


def _compare(frame: pd.DataFrame, width: int) -> pd.DataFrame:
    """Spans ``a, b, first, last`` of repeated windows among stretches that are sorted by bucket."""
    settled = frame["before"].isna()
    known = frame[settled]
    out = [pd.DataFrame({"a": known["a"], "b": known["b"], "first": known["first"], "last": known["first"] + known["windows"] - 1})]
    frame = frame[~settled]
    equal = frame.duplicated(["bucket", "stretch"], keep=False)
    copies = frame[equal]
    out.append(pd.DataFrame({"a": copies["a"], "b": copies["b"], "first": copies["first"], "last": copies["first"] + copies["windows"] - 1}))
    different = frame.drop_duplicates(["bucket", "stretch"])
    different = different[different.duplicated("bucket", keep=False)]
    if len(different):
        number = pd.factorize(different["bucket"])[0]
        symbols = (different["before"].str.len() + different["after"].str.len() + 2).cumsum()
        part = (symbols.groupby(number).transform("max") // SYMBOLS_AT_ONCE).to_numpy()
        rows = []
        for _, group in different.assign(number=number).groupby(part):
            flags = repeated_starts(list(zip(group["number"], group["before"], group["after"], group["windows"])), width)
            for a, b, first, flag in zip(group["a"], group["b"], group["first"], flags):
                edge = np.flatnonzero(np.diff(np.r_[0, flag.astype(np.int8), 0])) + first
                rows += [(a, b, x, y - 1) for x, y in zip(edge[::2].tolist(), edge[1::2].tolist())]
        out.append(pd.DataFrame(rows, columns=["a", "b", "first", "last"]))
    return pd.concat(out)


def repeated_spans(texts: DataFrame, window: int = 400) -> DataFrame:
    """``a, b, spans``: where windows start that occur more than once, for texts ``a, b, text``.

    ``a, b`` (longs) name a text; other columns are ignored. ``spans`` lists the first and last start of runs of repeated windows, in no
    order. Texts without repeated windows are left out.

    Anchors are counted where they are read. Of a very frequent stretch each task passes on one
    row, so no bucket holds all copies.
    """
    coarse, fine = max(1, window * 7 // 10), max(1, window * 24 // 25)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _read(batches, Anchors(window, coarse)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.key), pa.array(batch.stretches(np.arange(len(batch.key))))], names=["anchor", "stretch"])

    def list_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, batch in _read(batches, Anchors(window, coarse)):
            owner = pa.array(batch.owner)
            yield pa.RecordBatch.from_arrays([rows.column("a").take(owner), rows.column("b").take(owner), pa.array(batch.key)],
                                             names=["a", "b", "anchor"])

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                            for name, kind in (field.split() for field in FOUND.split(", "))])
        chosen = (batch.filter(batch.column("anchor").is_valid()) for batch in batches)
        for rows, batch in _read(chosen, Anchors(window, coarse)):
            for frame in _to_compare(rows, batch, Anchors(window, fine)):
                yield pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "bucket"):
            yield _compare(frame, window - fine + 1)

    # Kind 0: all stretches around the anchor are equal; 1: they differ; 2: they differ and are very many.
    # They are written, so that the join can split the rows of a very frequent anchor.
    kinds = store(texts.select("text").mapInArrow(list_anchors, "anchor long, stretch long").groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("lo"), F.max("stretch").alias("hi")).where("n > 1")
             .select("anchor", F.when(F.col("lo") == F.col("hi"), 0).when(F.col("n") <= WIDE, 1).otherwise(2).alias("kind")))
    owners = texts.select("a", "b", "text").mapInArrow(list_owners, "a long, b long, anchor long")
    known = (owners.join(kinds, "anchor").groupBy("a", "b").agg(F.collect_set(F.struct("anchor", "kind")).alias("known"))
             .select("a", "b", "known.anchor", "known.kind"))
    return (texts.join(known, ["a", "b"], "left").mapInArrow(list_stretches, FOUND)
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(compare, "a long, b long, first long, last long")
            .groupBy("a", "b").agg(F.collect_list(F.array("first", "last")).alias("spans")))


def cut_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts anywhere else.

    Returns ``id_col, kept`` (the remaining UTF-8 bytes, which may end within a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of removed stretches. All places are judged on the texts as given, so all copies go. A null text
    counts as empty. Rows that repeat with id and text remove each other's text, like any copies.
    """
    named = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "_id", F.xxhash64("_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "_id").alias("b"), "text")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data = text.encode()
            kept, at, n = [], 0, 0
            for first, last in sorted(map(tuple, found)) if found is not None else ():
                if first > at or not n:
                    kept.append(data[at:first])
                    n += 1
                at = max(at, last + window)
            kept = b"".join([*kept, data[at:]])
            rows.append((kept, len(data), len(data) - len(kept), n))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Both joins with the texts take the same columns, so that Spark shuffles the texts once.
    joined = named.join(repeated_spans(named, window), ["a", "b"], "left")
    return joined.select(F.col("_id").alias(id_col), cut("text", "spans").alias("_cut")).select(id_col, "_cut.*")
