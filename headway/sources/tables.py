"""Read the landed Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` (``<data_dir>/<name>.parquet``) with its explicit schema.

    The schema is applied by column name, so the Parquet reader prunes unused
    columns and receives pushed-down filters.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
