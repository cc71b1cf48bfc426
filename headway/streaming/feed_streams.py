"""Structured Streaming ingestion of the daily feed files.

Daily files land in a folder per feed; a file stream per feed picks up new
files, and ``foreachBatch`` merges each micro-batch into the stored history.
Tables made from both histories are brought up to date once, after all files of
a run are merged; what they still lack is noted until then.  The stream's
checkpoint records which files were processed, so a stopped stream resumes
where it left off.  A micro-batch replayed after a failure is merged again
harmlessly: the merge is idempotent.

No watermark is set: a correction for a trip can arrive in any later file,
and the merge must still apply it.  The two feeds run as two streams whose
batch handlers take turns through a lock, because both rewrite shared tables.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming.readwriter import DataStreamReader

from headway.config import TIME_ZONE
from headway.operators.arrivals import enrich_arrivals
from headway.operators.episodes import platform_silences
from headway.plans.catch_up import FeedState, merge_raw
from headway.plans.refresh import merge_noted, read_hourly, refresh_noted
from headway.schemas import FEED_STOP_TIMES, FEED_TRIPS, HOURLY_TABLE
from headway.sources.feed_files import DATE_PATTERN, read_feed_csv
from headway.sources.sinks import create_table_if_missing, path_exists, read_if_present, read_text, replace_table, write_text

SCHEMAS = {"trip": FEED_TRIPS, "stop": FEED_STOP_TIMES}
WHOLE_FILES = "path string, modificationTime timestamp, length long, content binary"


def landed_rows(reader: DataFrameReader | DataStreamReader, which: str, landing: str, fmt: str = "parquet") -> DataFrame:
    """Raw rows of the files in ``landing``, as a stream or all at once.

    Spark's CSV stream binds columns by position, so for CSV files there are only
    their paths, and :func:`batch_rows` reads them by header name.
    Otherwise the file date comes from the file name when the rows do not carry ``feed_date``.
    """
    if fmt == "csv":  # contents that aren't selected aren't read
        return reader.format("binaryFile").schema(WHOLE_FILES).load(landing).select("path")
    rows = reader.schema(SCHEMAS[which]).format(fmt).load(landing)
    from_name = F.to_date(F.regexp_extract(F.col("_metadata.file_name"), DATE_PATTERN, 1))
    return rows.withColumn("feed_date", F.coalesce(F.col("feed_date"), from_name))


def batch_rows(which: str, batch: DataFrame, fmt: str) -> DataFrame:
    """The raw rows of a micro-batch of :func:`landed_rows`."""
    if fmt != "csv":
        return batch
    paths = [r.path for r in batch.distinct().collect()]
    in_file = T.StructType([f for f in SCHEMAS[which].fields if f.name != "feed_date"])
    return read_feed_csv(batch.sparkSession, paths, in_file, batch_col="feed_date")


def run_feed_streams(spark: SparkSession, landings: dict[str, str], folder: str, checkpoints: str,
                     dimension: DataFrame | None = None, hourly_path: str | None = None, fmt: str = "parquet",
                     files_per_trigger: int | None = None, tz: str = TIME_ZONE,
                     before_merge: Callable[[SparkSession], None] | None = None) -> FeedState:
    """Process every file now in the landing folders and stop (``availableNow``).

    ``landings`` maps ``"trip"`` and/or ``"stop"`` to a landing folder.
    ``files_per_trigger`` caps the files per micro-batch (one daily file per
    batch when set to 1); by default a run takes all files present.  With
    ``hourly_path`` and ``dimension``, the stored hourly table is then refreshed for
    all merged batches together.  Run it again later to pick up newer files.

    ``before_merge`` is called before every merge.

    A history that is gone although its stream has taken files before is loaded again from all
    landed files first; the stream wouldn't return to them.
    """
    state = FeedState(folder)
    lock = threading.Lock()

    def handler(which: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            with lock:
                session = batch.sparkSession
                rows = batch_rows(which, batch, fmt)
                if before_merge is not None:
                    before_merge(session)
                if hourly_path is not None:
                    merge_noted(session, state, which, rows, tz=tz)
                else:
                    merge_raw(session, state, which, rows, tz)
        return handle

    for which, landing in landings.items():
        history = state.trip_history if which == "trip" else state.stop_history
        if path_exists(spark, f"{checkpoints.rstrip('/')}/{which}/commits") and read_if_present(spark, history) is None:
            handler(which)(landed_rows(spark.read, which, landing, fmt), -1)
    running = []
    for which, landing in landings.items():
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else spark.readStream
        query = (landed_rows(reader, which, landing, fmt).writeStream
                 .foreachBatch(handler(which))
                 .option("checkpointLocation", f"{checkpoints.rstrip('/')}/{which}")
                 .trigger(availableNow=True)
                 .start())
        running.append(query)
    for query in running:
        query.awaitTermination()
    if hourly_path is not None:
        refresh_noted(spark, state, dimension, hourly_path, tz=tz)
        create_table_if_missing(spark, hourly_path, HOURLY_TABLE, ["arrival_date"])
    return state


def stream_hourly(spark: SparkSession, landings: dict[str, str], folder: str, checkpoints: str,
                  dimension: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Histories and the hourly table kept current from both feed streams; returns the table."""
    hourly_path = f"{folder.rstrip('/')}/hourly_avg_wait_time"
    run_feed_streams(spark, landings, folder, checkpoints, dimension, hourly_path, tz=tz)
    return read_hourly(spark, hourly_path)


def stream_silence_alerts(spark: SparkSession, landings: dict[str, str], folder: str, checkpoints: str, dimension: DataFrame,
                          fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for platforms where no train comes, kept current from both feed streams; returns the table.

    When all new files are merged, the alerts are worked out from the histories and replaced as a whole: silences that still
    last are open alerts, and those that a correction disproves vanish or change. A note beside the table says that it is out of
    date from before the first merge until then, so a restart after a stop makes up for it, and alerts are neither lost nor doubled.
    """
    path = f"{folder.rstrip('/')}/silence_alerts"
    state = run_feed_streams(spark, landings, folder, checkpoints, fmt=fmt, files_per_trigger=files_per_trigger,
                             before_merge=lambda session: write_text(session, f"{path}.outdated", "yes"))
    stops, trips = read_if_present(spark, state.stop_history), read_if_present(spark, state.trip_history)
    if stops is not None and trips is not None and read_text(spark, f"{path}.outdated"):
        try:
            replace_table(platform_silences(enrich_arrivals(stops, trips, dimension)), path)
        except Exception as error:
            raise RuntimeError(f"the files are merged, but their alerts are still missing: {error!r}") from error
        write_text(spark, f"{path}.outdated", "")
    return spark.read.parquet(path)
