"""History mark, pending days, increments and the catch-up laws."""

import datetime as dt
import os
import tempfile

import pytest

from tillroll import jobs
from tillroll.operators import ingest
from tillroll.schemas import RAW_SCHEMA
from tests.compare import spark_rows
from tests.conftest import data_folder

ROW = ("05-01-2023", "T6", "bread", "bakery", "north", "1", "2.00", "mary", "fox", "1003", "2", "1")


def test_mark_of_empty_history_is_null(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert ingest.history_mark(empty).first()["mark"] is None
    assert ingest.pending_days(empty, "2024-02-29").count() == 0


def test_pending_days_never_count_backwards(spark):
    hist = spark.createDataFrame([ROW], RAW_SCHEMA)
    assert ingest.pending_days(hist, "2023-01-05").count() == 0
    assert ingest.pending_days(hist, "2023-01-01").count() == 0
    days = [r[0] for r in ingest.pending_days(hist, "2023-01-08").collect()]
    assert sorted(days) == [dt.date(2023, 1, 6), dt.date(2023, 1, 7), dt.date(2023, 1, 8)]


def test_append_drops_incomplete_history_rows_only(spark):
    incomplete = ROW[:7] + (None,) + ROW[8:]
    hist = spark.createDataFrame([ROW, incomplete, ROW], RAW_SCHEMA)
    batch = spark.createDataFrame([incomplete, ROW], RAW_SCHEMA)
    got = spark_rows(ingest.append_increment(hist, batch))
    assert sorted(got, key=repr) == sorted([ROW, ROW, incomplete, ROW], key=repr)


def test_a_failed_read_leaves_the_stored_history(spark):
    folder = data_folder("sf0.001")
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    jobs.daily_catch_up(spark, folder, root=root)
    before = sorted(os.listdir(f"{root}/lines"))
    snapshots = f"{root}/snapshots/number=1"
    for name in os.listdir(snapshots):
        if name.endswith(".parquet"):
            with open(os.path.join(snapshots, name), "r+b") as file:
                file.write(b"damaged on purpose for this test")
    with pytest.raises(Exception):
        jobs.daily_catch_up(spark, folder, root=root)
    assert sorted(os.listdir(f"{root}/lines")) == before
