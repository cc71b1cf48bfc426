"""Writing tables: typed creation, appends by column name and replacement.

Tables are Parquet folders.  Parquet has no in-place merge, so new rows are written
whole beside a table before they take the place of its old ones.  A note beside the
table names them until they have; after a stop in between, the next job that opens the
table finishes the replacement (``finish_replacement``).  So a stop at any point leaves
the old table or the new one, and a job may replace a table that it reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return bool(fs.exists(where))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed Parquet table lives at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a short text in place of the file at ``path``."""
    fs, where = _at(spark, path)
    out = fs.create(where, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a short file; empty if there is none."""
    if not path_exists(spark, path):
        return ""
    return "".join(r[0] for r in spark.read.text(path, wholetext=True).collect())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    fs, where = _at(spark, source)
    if not fs.rename(where, _at(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put rows in place whose replacement at ``path`` was begun and not finished, if there are any."""
    text = read_text(spark, f"{path}.unfinished")
    if not text.endswith("\n"):  # nothing under way, or a stop before the old rows were touched
        return
    rows, partition_by, mode = json.loads(text)
    (spark.read.parquet(rows).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*partition_by).parquet(path))
    write_text(spark, f"{path}.unfinished", "")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` after any unfinished replacement, or None."""
    finish_replacement(spark, path)
    return spark.read.parquet(path) if table_exists(spark, path) else None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` selected by name and cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_table_if_missing(spark: SparkSession, path: str, schema: T.StructType,
                            partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with typed columns unless one exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def append_by_name(df: DataFrame, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a typed table, binding columns by name."""
    conform(df, schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def _put(spark: SparkSession, rows: str, path: str, partition_by: Sequence[str], mode: str) -> None:
    """Put the rows written at ``rows`` in place of the table at ``path``, or of the partitions they are in."""
    write_text(spark, f"{path}.unfinished", json.dumps([rows, list(partition_by), mode]) + "\n")
    finish_replacement(spark, path)


def _write_beside(df: DataFrame, path: str) -> str:
    rows = f"{path}.next-{uuid.uuid4().hex}"
    df.write.parquet(rows)
    return rows


def remove_written(spark: SparkSession, rows: str) -> None:
    """Remove a table that this run wrote and nothing reads any more."""
    fs, where = _at(spark, rows)
    fs.delete(where, True)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` in place of the table at ``path`` and return the stored table.

    Where there is none yet, the rows are written once; otherwise beside the old ones first.
    """
    spark = df.sparkSession
    finish_replacement(spark, path)
    if not table_exists(spark, path):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        rows = _write_beside(df, path)
        _put(spark, rows, path, partition_by, "static")
        remove_written(spark, rows)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, stored: DataFrame, path: str, column: str, touched: DataFrame) -> None:
    """Put ``df`` in place of the partitions that ``touched`` lists (replays are idempotent).

    ``stored`` is the table at ``path`` as it is now.  Spark overwrites only partitions that get
    rows, so the rare write that leaves a stored partition without rows replaces the whole table.
    """
    spark = df.sparkSession
    rows = _write_beside(df, path)
    new = spark.read.schema(df.schema).parquet(rows)
    emptied = (stored.select(column).distinct().join(touched, column, "left_semi")
               .join(new.select(column).distinct(), column, "left_anti"))
    if emptied.isEmpty():
        _put(spark, rows, path, [column], "dynamic")
    else:
        replace_table(stored.join(F.broadcast(touched), column, "left_anti").select(*df.columns).unionByName(new), path, [column])
    remove_written(spark, rows)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder.

    The checkpoint lives in the shared folder named by ``spark.checkpoint.dir``,
    so a lost executor does not force the whole lineage to be recomputed, and
    the result keeps its partitioning for the stages that follow.
    """
    from headway.config import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
