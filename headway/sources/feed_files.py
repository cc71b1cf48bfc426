"""Landed feed files: daily CSVs, compressed daily archives and the static schedule.

Spark's CSV reader binds columns by position, even under an explicit schema,
and files of one feed do not always list their columns in the same order.  So
each file's header line is read first (one line per file, several files at
a time, through the cluster's file system), files are grouped by layout, every layout is read with
its own positional schema, and the groups are combined by column name.  A file
whose header lacks a required column is rejected.

Quoted fields may hold line breaks, so each file is read by one task; feeds come
as a file a day.

Daily archives are found with the ``binaryFile`` source; executors stream the
wanted CSV member through pandas in chunks, so nothing is unpacked to disk.
Archives on a mounted folder are opened in place and never held whole; those of
other file systems reach their task as one value each.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import tarfile
import zipfile
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
# Quotes inside fields are doubled. The null marker can't occur in a text, so that only an unquoted empty field is NULL.
CSV_FORMAT = {"header": True, "enforceSchema": True, "mode": "FAILFAST", "multiLine": True, "escape": '"',
              "nullValue": "\x00null"}
HEADERS_AT_ONCE = 16


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def file_versions(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of the files matching a path or glob; folders are expanded one level."""
    conf = spark._jsc.hadoopConfiguration()
    jpath = _jvm_path(spark, pattern)
    fs = jpath.getFileSystem(conf)
    statuses = fs.globStatus(jpath) or []
    files = []
    for st in statuses:
        if st.isDirectory():
            files.extend(c for c in fs.listStatus(st.getPath())
                         if c.isFile() and not c.getPath().getName().startswith(("_", ".")))
        else:
            files.append(st)
    return sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob; folders are expanded one level."""
    return [path for path, *_ in file_versions(spark, pattern)]


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first line of a (possibly compressed) CSV file."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    jpath = _jvm_path(spark, path)
    stream = jpath.getFileSystem(conf).open(jpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(jpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return next(csv.reader([line.lstrip("\ufeff")]), [])


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    def value(f: T.StructField) -> Column:
        return F.col(f.name) if f.dataType == T.StringType() else F.nullif(F.col(f.name), F.lit("")).cast(f.dataType)

    return df.select(*[value(f).alias(f.name) for f in schema.fields],
                     *[c for c in df.columns if c not in schema.fieldNames()])


def read_feed_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                  batch_col: str | None = "batch_date", date_pattern: str = DATE_PATTERN,
                  required: Sequence[str] | None = None) -> DataFrame:
    """Read CSV files with a header row, binding columns by header name.

    Text columns stay exactly as written (a track ``01`` stays ``01``); other
    columns are cast to the schema's types; an empty field is NULL, and a quoted
    empty text is empty.  With ``batch_col``, the date in each file's name becomes
    that column.  Columns outside ``required`` (by default all are in it) may be
    missing from a file and are NULL then.
    """
    required = schema.fieldNames() if required is None else required
    files = []
    for p in [paths] if isinstance(paths, str) else paths:
        files.extend(list_files(spark, p))
    if not files:
        raise FileNotFoundError(f"no files match {paths}")
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: tuple(header_of(spark, f)), files))
    for f, header in zip(files, headers):
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{f}: header lacks column(s) {missing}")
        layouts.setdefault(header, []).append(f)
    frames = []
    for header, group in layouts.items():
        positional = T.StructType([T.StructField(c if c in schema.fieldNames() else f"_extra{i}", T.StringType())
                                   for i, c in enumerate(header)])
        df = spark.read.schema(positional).options(**CSV_FORMAT).csv(group)
        cols = [F.col(c) if c in header else F.lit(None).cast("string").alias(c) for c in schema.fieldNames()]
        if batch_col:
            name = F.col("_metadata.file_name")
            cols.append(F.to_date(F.regexp_extract(name, date_pattern, 1)).alias(batch_col))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return _typed(out, schema)


def _member_frames(source: BinaryIO, archive_name: str, suffix: str, columns: list[str],
                   date_pattern: str, chunk_rows: int) -> Iterator[pd.DataFrame]:
    """CSV chunks of the archive members whose name ends with ``suffix``."""
    if zipfile.is_zipfile(source):
        archive = zipfile.ZipFile(source)
        members = ((m, lambda m=m: archive.open(m)) for m in archive.namelist() if m.endswith(suffix))
    else:
        source.seek(0)
        archive = tarfile.open(fileobj=source, mode="r:*")
        # Members are taken as they come, so the archive is decompressed once.
        members = ((m.name, lambda m=m: archive.extractfile(m)) for m in archive
                   if m.isfile() and m.name.endswith(suffix))
    for name, opener in members:
        found = re.search(date_pattern, name) or re.search(date_pattern, archive_name)
        batch = found.group(1) if found else None
        with opener() as handle:
            for chunk in pd.read_csv(handle, dtype=str, keep_default_na=False, na_values=[""],
                                     chunksize=chunk_rows):
                missing = [c for c in columns if c not in chunk.columns]
                if missing:
                    raise ValueError(f"{archive_name}:{name}: header lacks column(s) {missing}")
                out = chunk[columns].astype(object).where(chunk[columns].notna(), None)
                out["batch_date"] = batch
                out["archive"] = archive_name
                yield out


def read_feed_archives(spark: SparkSession, pattern: str, member_suffix: str, schema: T.StructType,
                       date_pattern: str = DATE_PATTERN, chunk_rows: int = 200_000) -> DataFrame:
    """Rows of one CSV member (by name suffix) of many ``.tar.xz``/``.tar.gz``/``.zip`` archives.

    Columns bind by header name; ``batch_date`` is the date in the member's or
    archive's name and ``archive`` the archive's file name.
    """
    columns = schema.fieldNames()
    strings = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                           + [T.StructField("batch_date", T.StringType()), T.StructField("archive", T.StringType())])

    mounted = _jvm_path(spark, pattern).getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"

    def explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, path in enumerate(batch["path"]):
                with open(path.removeprefix("file:"), "rb") if mounted else io.BytesIO(batch["content"].iloc[i]) as source:
                    yield from _member_frames(source, path.rsplit("/", 1)[-1], member_suffix, columns,
                                              date_pattern, chunk_rows)

    # Executors get this module's helpers with the function itself, so only the
    # driver needs the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    raw = spark.read.format("binaryFile").load(pattern).select("path", *([] if mounted else ["content"]))
    rows = raw.mapInPandas(explode_archives, strings)
    return _typed(rows.withColumn("batch_date", F.to_date("batch_date")), schema)


# Schedule tables and the columns that their files must have.
SCHEDULE_TABLES = {
    "routes": ["route_id"],
    "stops": ["stop_id", "stop_name"],
    "shapes": ["shape_id", "shape_pt_sequence"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence"],
}


def read_static_schedule(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables ``gtfs_<name>`` from ``<folder>/<name>.txt`` files, bound by header name."""
    from headway.schemas import TABLES

    return {f"gtfs_{name}": read_feed_csv(spark, f"{folder.rstrip('/')}/{name}.txt", TABLES[f"gtfs_{name}"],
                                          batch_col=None, required=required)
            for name, required in SCHEDULE_TABLES.items()}
