"""Helpers shared by the operators: stored intermediate tables, numbering, components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import shared_dir
from headway.sources.sinks import remove_written

ROWS_A_PART = 1_000_000


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and return the written table."""
    return store_for_now(df)[0]


def store_for_now(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """The table as ``store`` writes it, and a function that removes it, for when nothing reads it any more."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: remove_written(spark, path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column, for a helper column beside a caller's own."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, groups: list[str], order: list[str], out: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, … in column ``out``.

    A group is dealt over parts by the hash of ``order``; each part numbers its own rows and
    starts where the parts before it end. There are more parts the more rows ``df`` has, so no
    task sorts a whole group. ``df`` is counted and then read twice. Rows equal in ``order`` are
    numbered arbitrarily.
    """
    splits = 64 + df.count() // ROWS_A_PART
    part, start = unused(df, "_part"), unused(df, "_start")
    parts = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(splits)).cast("int"))
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy(*groups, part).agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(start)))
    within = Window.partitionBy(*groups, part).orderBy(*order)
    return (parts.withColumn(out, F.row_number().over(within) - 1)
            .join(starts, [*groups, part])
            .withColumn(out, (F.col(out) + F.col(start)).cast("long"))
            .select(*[c for c in df.columns if c != out], out))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a partition sorted by ``key`` so that no key spans two of them."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut or (held and held[-1][key].iloc[-1] != keys[-1]):
            yield pd.concat([*held, frame[:cut]], ignore_index=True)
            held = []
        held.append(frame[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link the neighbours of each node to the least node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger else both.where("b < a")
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = seen.join(least, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``a, b`` (longs): ``node, component``, the least node reachable.

    Alternates star steps over growing and shrinking neighbours until every node points at
    its component's least node. Each round writes its links to the shared folder and removes those before. Nodes
    without a link to another node are not returned.
    """
    now, remove = store_for_now(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == digest or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        digest = state
        closer, remove_closer = store_for_now(_toward_minimum(_toward_minimum(now, larger=True), larger=False))
        remove()
        now, remove = closer, remove_closer


def text_or_empty(text: str = "text") -> Column:
    """The text column with nulls read as empty."""
    return F.coalesce(F.col(text), F.lit(""))
