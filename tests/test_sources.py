"""Header-bound CSV reading and archive reading on small made-up files."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile
import tempfile
import zipfile

import pytest

from headway.schemas import FEED_STOP_TIMES
from headway.sources import feed_files

SCHEMA = FEED_STOP_TIMES.__class__([f for f in FEED_STOP_TIMES.fields if f.name != "feed_date"])
COLS = SCHEMA.fieldNames()
# Made-up sightings for the test.
ROWS = [["t1", "A01N", "01", "100", "130", "140", ""], ["t2", "B02S", "", "", "230", "240", "250"]]


def _csv(columns, rows) -> str:
    lines = [",".join(columns)] + [",".join(r[COLS.index(c)] for c in columns) for r in rows]
    return "\n".join(lines) + "\n"


def test_csv_binds_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "stop_times_2024-11-01.csv"), "w") as fh:
        fh.write(_csv(COLS, ROWS[:1]))
    with open(os.path.join(folder, "stop_times_2024-11-02.csv"), "w") as fh:
        reversed_cols = COLS[::-1]
        fh.write(",".join(reversed_cols + ["extra"]) + "\n")
        for r in ROWS[1:]:
            fh.write(",".join([r[COLS.index(c)] for c in reversed_cols] + ["x"]) + "\n")
    out = {r["trip_uid"]: r for r in feed_files.read_feed_csv(spark, f"{folder}/*.csv", SCHEMA).collect()}
    assert out["t1"]["track"] == "01" and out["t1"]["marked_past"] is None
    assert out["t1"]["batch_date"] == dt.date(2024, 11, 1)
    assert out["t2"]["stop_id"] == "B02S" and out["t2"]["arrival_time"] is None and out["t2"]["marked_past"] == 250
    assert out["t2"]["batch_date"] == dt.date(2024, 11, 2)


def test_csv_rejects_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "stop_times_2024-11-01.csv"), "w") as fh:
        fh.write(_csv([c for c in COLS if c != "track"], []))
    with pytest.raises(ValueError, match="track"):
        feed_files.read_feed_csv(spark, f"{folder}/*.csv", SCHEMA)


def test_archives_without_unpacking(spark):
    folder = tempfile.mkdtemp(prefix="arch-")
    data = _csv(COLS[::-1], ROWS).encode()
    with tarfile.open(os.path.join(folder, "feed_2024-11-01_csv.tar.xz"), "w:xz") as tar:
        for name, payload in (("feed_2024-11-01_stop_times.csv", data), ("feed_2024-11-01_trips.csv", b"a\n1\n")):
            info = tarfile.TarInfo(f"feed_2024-11-01_csv/{name}")
            info.size = len(payload)
            tar.addfile(info, io.BytesIO(payload))
    with zipfile.ZipFile(os.path.join(folder, "feed_2024-11-02_csv.zip"), "w") as zf:
        zf.writestr("feed_2024-11-02_stop_times.csv", _csv(COLS, ROWS[:1]))
    out = feed_files.read_feed_archives(spark, f"{folder}/*", "_stop_times.csv", SCHEMA).collect()
    got = sorted((r["trip_uid"], r["track"], r["arrival_time"], str(r["batch_date"])) for r in out)
    assert got == [("t1", "01", 100, "2024-11-01"), ("t1", "01", 100, "2024-11-02"), ("t2", None, None, "2024-11-01")]


def test_mounted_archives_are_not_held_whole(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    with zipfile.ZipFile(os.path.join(folder, "feed 2024-11-02_csv.zip"), "w") as zf:
        zf.writestr("feed_2024-11-02_stop_times.csv", _csv(COLS, ROWS[:1]))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 10)  # a longer file can't become one value
    try:
        assert feed_files.read_feed_archives(spark, f"{folder}/*", "_stop_times.csv", SCHEMA).count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_csv_text_comes_back_exactly(spark):
    # Made-up texts that CSV files tend to change.
    texts = ["", None, " a ", 'say "hi", twice', "two\nlines", "two\r\nlines", "\\", '\\"', "01", "é", "a\\,b", "#x"]
    schema = spark.createDataFrame([], "n bigint, track string, last bigint").schema
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, [None, 7] * 6)), schema)
    folder = tempfile.mkdtemp(prefix="csv-") + "/2024-11-01"
    rows.coalesce(1).write.csv(folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = sorted(tuple(r) for r in feed_files.read_feed_csv(spark, folder, schema, batch_col=None).collect())
    assert got == list(zip(range(len(texts)), texts, [None, 7] * 6))


def test_schedule_files_without_optional_columns(spark):
    from headway.plans.schedule_load import load_schedule_files

    folder = tempfile.mkdtemp(prefix="schedule-")
    files = {"routes": "route_short_name,route_id\n3,3\n", "shapes": "shape_id,shape_pt_sequence\n",
             "stops": "stop_id,stop_name\nA,\"Elm, \"\"St\"\"\"\nB,\n", "trips": "trip_id,route_id,service_id\n01,3,wk\n",
             "stop_times": "trip_id,stop_id,stop_sequence,arrival_time,departure_time\n01,A,1,08:00:00,08:00:00\n"}
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.txt"), "w") as fh:
            fh.write(text)
    for _ in range(2):  # loading again changes nothing
        got = {tuple(r)[:2]: tuple(r)[2:] for r in load_schedule_files(spark, folder, f"{folder}/tables").collect()}
        assert len(got) == 31
        assert got["gtfs_stops", "stop_name"] == (2, 1, 1) and got["gtfs_stops", "parent_station"] == (2, 0, 0)
        assert got["gtfs_shapes", "shape_id"] == (0, 0, 0) and got["gtfs_trips", "trip_id"] == (1, 1, 1)
        assert spark.read.parquet(f"{folder}/tables/stops_cleaned").first().stop_name_full == 'Elm, "St" [3]'


def test_csv_stream_binds_by_header_name_and_resumes(spark):
    from headway.streaming.feed_streams import run_feed_streams

    base = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{base}/landing")
    for day, (columns, row) in enumerate([(COLS, ROWS[0]), (COLS[::-1], ROWS[1])], 1):
        with open(f"{base}/landing/stop_times_2024-11-0{day}.csv", "w") as fh:
            fh.write(_csv(columns, [row]))
        state = run_feed_streams(spark, {"stop": f"{base}/landing"}, f"{base}/state", f"{base}/checkpoints", fmt="csv")
    got = {r.trip_uid: r for r in spark.read.parquet(state.stop_history).collect()}
    assert len(got) == 2 and got["t1"].track == "01" and got["t2"].stop_id == "B02S"
    assert got["t2"].departure_time.timestamp() - got["t1"].departure_time.timestamp() == 100
