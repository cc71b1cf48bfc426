"""Load the static schedule as snapshots and rebuild the stop dimension from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import schedule
from headway.sources.feed_files import read_static_schedule
from headway.sources.sinks import replace_table


def load_static_schedule(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store each schedule table whole in place of its previous snapshot, then the stop dimension.

    ``sources`` maps table names (``gtfs_routes`` ... ``gtfs_stop_times``) to
    their rows.  Returns one row per stored table with its row count.
    """
    stored = {name: replace_table(df, f"{out_dir}/{name}") for name, df in sources.items()}
    dim = schedule.build_stops_cleaned(stored["gtfs_trips"], stored["gtfs_stop_times"], stored["gtfs_stops"],
                                       sort=True)
    replace_table(dim, f"{out_dir}/stops_cleaned")
    counts = None
    for name in sources:
        part = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def column_fill(df: DataFrame, name: str) -> DataFrame:
    """``table_name, column_name, rows, filled_values, distinct_values`` for every column of a table."""
    columns = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n{i}") for i, c in enumerate(columns)],
                    *[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(columns)])
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("filled_values"),
                 F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(columns)])))


def load_schedule_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the schedule's text files into stored tables with their stop dimension; return how filled each column is."""
    sources = read_static_schedule(spark, folder)
    load_static_schedule(spark, sources, out_dir)
    filled = [column_fill(spark.read.parquet(f"{out_dir}/{name}"), name) for name in sources]
    return reduce(DataFrame.unionByName, filled)
