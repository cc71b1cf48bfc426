"""Defaults shared by every job, and the session settings the jobs rely on.

Series keys, period, gap limit and time zone are parameters of the operators;
the values here are only their defaults.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Shuffles start with so many parts, which adaptive execution joins again up to the given size. A part's rows are sorted and
# grouped in one task's memory; they take many times their compressed size there. Up to 200 parts are written without sorting.
SHUFFLE_PARTS = 200
SHUFFLE_PART_SIZE = "8m"
# Local time zone of the network: dates, local hours and day types are read here.
TIME_ZONE = "America/New_York"
# Length of a wait-time period in seconds (one clock hour).
PERIOD_SECONDS = 3600
# Neighbor arrivals further away than this many seconds are not counted as waits.
MAX_GAP_SECONDS = 7200
# Quartiles reported by the distribution jobs.
QUARTILES = (0.25, 0.5, 0.75)
# Trimming bounds of the display distribution (strict on both sides).
TRIM_LOW, TRIM_HIGH = 0.05, 0.95
# Series key of the observed arrivals: direction is part of the platform id.
SERIES_KEYS = ("route_id", "stop_id")
# Grouping of the pooled wait distributions.
DISTRIBUTION_KEYS = ("route_id", "stop_id", "local_hour", "day_type")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on.

    Arithmetic is done on epoch seconds, but dates and hours read from instants
    follow the session zone, so the session runs in UTC and local values are
    derived with an explicit zone argument.  Adaptive execution coalesces the
    small post-shuffle partitions of the dimension-sized stages and splits skewed
    join partitions.  Larger tables get more partitions, not larger ones, so that
    tasks neither need more memory nor spill.  Tables are written compactly.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_PART_SIZE)
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and lineage cuts.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that is used
    when present.  Only a local session without one gets a fresh folder of its
    own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="headway-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job; Spark creates it with the first table."""
    return f"{shared_dir(spark)}/headway-runs/{name}-{uuid.uuid4().hex[:12]}"
