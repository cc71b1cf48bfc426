"""Share the hourly wait table as plain text files, one for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import prepare_session
from headway.sources.feed_files import list_files
from headway.sources.sinks import move_file

SHARED = ("route_id string, stop_id string, stop_name_full string, start_timestamp timestamp, num_arrivals bigint, "
          "avg_wait_seconds double")
#: Empty text is quoted and NULL is not; instants carry their offset from UTC.
CSV = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False,
       "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}
NAME = r"waits_(\d{4}-\d{2}-\d{2})\.csv"


def read_shared_waits(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all published files, with the date from their names."""
    # The reader puts nullValue where a field has neither text nor quotes; it stands for NULL and must not be empty.
    options = CSV | {"emptyValue": "", "nullValue": "\x00null", "multiLine": True, "enforceSchema": False}
    return spark.read.schema(SHARED).options(**options).csv(f"{folder}/waits_*.csv").withColumn(
        "arrival_date", F.to_date(F.regexp_extract(F.col("_metadata.file_name"), NAME, 1)))


def share_waits(hourly: DataFrame, folder: str) -> DataFrame:
    """Publish ``waits_<date>.csv`` for every date in ``folder``, in place of all that it held, and ``files.csv``, their list.

    The list is counted from the files as published and returned. A file holds a day of one network, written by one task.
    """
    spark = prepare_session(hourly.sparkSession)
    columns = [field.split()[0] for field in SHARED.split(", ")]
    days = hourly.select(*columns, F.col("arrival_date").cast("string").alias("_day"))
    days.repartition("_day").write.mode("overwrite").partitionBy("_day").options(**CSV).csv(folder)
    for path in list_files(spark, f"{folder}/_day=*"):
        move_file(spark, path, f"{folder}/waits_{path.rsplit('/', 2)[1].removeprefix('_day=')}.csv")
    listed = read_shared_waits(spark, folder).groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("hours"), F.count_distinct("route_id").alias("routes"), F.sum("num_arrivals").alias("arrivals"),
        F.sum(F.char_length("stop_name_full")).cast("bigint").alias("label_characters"),
        F.min("start_timestamp").alias("first_hour"), F.max("start_timestamp").alias("last_hour"))
    listed.coalesce(1).write.options(**CSV).csv(f"{folder}/_list")
    for path in list_files(spark, f"{folder}/_list"):
        move_file(spark, path, f"{folder}/files.csv")
    return spark.read.schema(listed.schema).options(**CSV).csv(f"{folder}/files.csv")
