"""Weighted rendezvous sharding: every record finds its shard from its key alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import number_rows


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins the draw for ``key``.

    Each shard draws ``-ln(u) / weight`` with ``u`` hashed from key and shard; the least
    draw wins, so a shard gets records in proportion to its weight. Another shard adds one
    draw and leaves the others as they are: records move only into it. Records without a
    key share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    key = F.col(key) if isinstance(key, str) else key

    def draw(s: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, s["shard"]), 11) + 0.5) / float(2 ** 53)
        return F.struct((-F.log(uniform) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, the place ``slot`` in it (0, 1, 2, …) and ``grown_shard``, the shard if one of weight 1 joins.

    Columns of these names in ``df`` are replaced. Repeated rows get slots of their own; an
    empty table stays empty. Slots are numbered without gathering a shard in one task.
    """
    placed = (df.drop("shard", "slot", "grown_shard")
              .withColumn("shard", rendezvous_shard(key, weights))
              .withColumn("grown_shard", rendezvous_shard(key, [*weights, 1.0])))
    return number_rows(placed, ["shard"], [key], "slot")


def write_shards(df: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records as one Parquet folder per shard under ``path``."""
    df.withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)
