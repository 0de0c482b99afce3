"""Streaming jobs end with the batch results, also across a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import clean, ingest, star
from tillroll.plans import publish
from tillroll.streaming import feed_jobs, source
from tillroll.streaming.star_refresh import StreamedStar
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import TABLES, data_folder


def test_trip_count_stream_survives_a_restart(spark):
    folder = data_folder("sf0.001")
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    feed = spark.read.parquet(os.path.join(folder, "till_feed.parquet"))
    cut = feed.agg(F.percentile_approx("received_ts", 0.5)).first()[0]
    files = os.path.join(root, "feed")
    checkpoint, changes = os.path.join(root, "checkpoint"), os.path.join(root, "changes")
    # First run sees the first half of the arrivals, then stops.
    source.replay_in_arrival_order(feed.where(F.col("received_ts") <= cut), files, slices=2)
    stream = feed_jobs.trip_count_stream(source.feed_stream(spark, files))
    feed_jobs.run_updates(stream, checkpoint, changes)
    # The restarted query picks up the rest from its checkpoint.
    source.replay_in_arrival_order(feed.where(F.col("received_ts") > cut), files, slices=2)
    stream = feed_jobs.trip_count_stream(source.feed_stream(spark, files))
    feed_jobs.run_updates(stream, checkpoint, changes)
    expected = feed.where(F.col("member_id").isNotNull()).groupBy(
        "member_id", F.year(F.to_date("scan_ts")).alias("year")
    ).agg(F.countDistinct(F.to_date("scan_ts"), "basket_seq").alias("trip_count"))
    result = feed_jobs.latest_rows(spark, changes, ["member_id", "year"], stream.schema)
    assert_same_rows(spark_rows(result), spark_rows(expected), "restart")


@pytest.fixture(scope="module")
def many_files(spark):
    """The input tables, each written as eight files."""
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    for table in TABLES:
        rows = spark.read.parquet(os.path.join(data_folder("sf0.001"), f"{table}.parquet"))
        rows.repartition(8).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


def expected_store_sales(spark, folder):
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    prices = read("product_list").select(F.col("line_no").alias("product_id"), F.col("price").try_cast("decimal(18,4)").alias("p"))
    scans = read("till_feed").dropDuplicates(["scan_id"]).join(prices, "product_id", "left")
    return scans.groupBy("store_id", F.to_date("scan_ts").alias("sale_day")).agg(
        F.count("*").alias("scans"), F.countDistinct("basket_seq").alias("baskets"),
        F.coalesce(F.sum(F.bround(F.col("qty") * F.col("p"), 2)), F.lit(0)).alias("sales"),
    )


def test_store_sales_of_a_feed_in_many_files(spark, many_files):
    """No scan is lost, and a second run from the same folder adds none."""
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    expected = spark_rows(expected_store_sales(spark, many_files))
    for run in ("first", "again"):
        assert_same_rows(spark_rows(jobs.stream_daily_store_sales(spark, many_files, root=root)), expected, run)


def test_the_number_of_micro_batches_is_that_of_the_slices(spark, many_files, monkeypatch):
    """However many files a feed has, and however many a slice needs."""
    feed = spark.read.parquet(os.path.join(many_files, "till_feed.parquet"))
    for scans_per_file in (source.SCANS_PER_FILE, feed.count() // 12):
        monkeypatch.setattr(source, "SCANS_PER_FILE", scans_per_file)
        root, batches = tempfile.mkdtemp(prefix="tillroll-test-"), []
        files = source.replay_in_arrival_order(feed, f"{root}/feed", slices=4)
        query = source.feed_stream(spark, f"{root}/feed", files).writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{root}/checkpoint").foreachBatch(lambda scans, _: batches.append(scans.count())).start()
        query.awaitTermination()
        assert len(batches) == 4 and sum(batches) == feed.count()


def test_a_day_of_the_feed_is_kept_in_few_files(spark, many_files):
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    jobs.stream_clean_feed(spark, many_files, root=root)
    for day in os.scandir(os.path.join(root, "store", "clean")):
        if day.is_dir():
            assert sum(name.endswith(".parquet") for name in os.listdir(day)) == 1, day.name


def test_streams_of_an_empty_feed_are_empty(spark, many_files):
    root = tempfile.mkdtemp(prefix="tillroll-test-")
    for table in TABLES:
        rows = spark.read.parquet(os.path.join(many_files, f"{table}.parquet"))
        (rows.limit(0) if table == "till_feed" else rows).write.parquet(os.path.join(root, f"{table}.parquet"))
    for name in ("stream_trip_count", "stream_clean_feed"):
        result = getattr(jobs, name)(spark, root)
        assert result.count() == 0 and result.columns, name
    history = ingest.complete_rows(jobs.raw_history(spark, root))
    assert_same_rows(spark_rows(jobs.stream_catch_up(spark, root)), spark_rows(history), "empty feed")


def test_clean_feed_stream_equals_batch(spark):
    folder = data_folder("sf0.001")
    batch = clean.clean_lines(jobs.enrich_feed_lines(spark, folder))
    assert_same_rows(spark_rows(jobs.stream_clean_feed(spark, folder)), spark_rows(batch), "clean feed")


def expected_member_tiers(spark, folder):
    feed = spark.read.parquet(os.path.join(folder, "till_feed.parquet"))
    return feed_jobs.with_tiers(feed.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.countDistinct(F.to_date("scan_ts"), "basket_seq").alias("yearly_trip_count")))


def test_member_tiers_stream_equals_batch(spark):
    """The baskets are all the state that the stream keeps."""
    folder, root = data_folder("sf0.001"), tempfile.mkdtemp(prefix="tillroll-test-")
    assert_same_rows(spark_rows(jobs.stream_member_tiers(spark, folder, root=root)),
                     spark_rows(expected_member_tiers(spark, folder)), "tiers")
    assert os.listdir(os.path.join(root, "checkpoint", "state")) == ["0"]


@pytest.fixture
def growing_feed(spark):
    """The smallest tables with half of the feed's scans, taken at random, and
    a function that lets the others arrive."""
    root, source_folder = tempfile.mkdtemp(prefix="tillroll-test-"), data_folder("sf0.001")
    for table in TABLES:
        path = os.path.join(source_folder, f"{table}.parquet")
        if os.path.exists(path) and table != "till_feed":
            os.symlink(path, os.path.join(root, f"{table}.parquet"))
    feed = spark.read.parquet(os.path.join(source_folder, "till_feed.parquet"))
    early = F.crc32(F.col("scan_id").cast("string")) % 2 == 0
    target = os.path.join(root, "till_feed.parquet")
    feed.where(early).coalesce(1).write.parquet(target)
    return root, lambda: feed.where(~early).coalesce(1).write.mode("append").parquet(target)


def batch_history(spark, folder):
    return ingest.catch_up(jobs.raw_history(spark, folder), jobs.enrich_feed_lines(spark, folder), "2100-01-01")


EXPECTED = {
    "stream_member_tiers": expected_member_tiers,
    "stream_daily_store_sales": expected_store_sales,
    "stream_clean_feed": lambda spark, folder: clean.clean_lines(jobs.enrich_feed_lines(spark, folder)),
    "stream_catch_up": batch_history,
    "stream_star_refresh": lambda spark, folder: star.build_tran_dtl(clean.clean_lines(batch_history(spark, folder))),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_streams_take_in_scans_that_arrived_since(spark, growing_feed, name):
    folder, arrive = growing_feed
    root, job = tempfile.mkdtemp(prefix="tillroll-test-"), getattr(jobs, name)
    assert_same_rows(spark_rows(job(spark, folder, root=root)), spark_rows(EXPECTED[name](spark, folder)), "half")
    arrive()
    for run in ("grown", "again"):
        assert_same_rows(spark_rows(job(spark, folder, root=root)), spark_rows(EXPECTED[name](spark, folder)), run)


def test_a_star_stream_stopped_by_an_error_goes_on(spark, growing_feed, monkeypatch):
    """All four tables end as those of the whole history, and an empty feed
    leaves the history's."""
    folder, arrive = growing_feed
    arrive()
    root, replace, calls = tempfile.mkdtemp(prefix="tillroll-test-"), StreamedStar.replace_days, []

    def fail_once(self, lines, batch):
        calls.append(batch)
        if len(calls) == 3:
            raise OSError("made up for the test")
        replace(self, lines, batch)

    monkeypatch.setattr(StreamedStar, "replace_days", fail_once)
    with pytest.raises(Exception, match="made up for the test"):
        jobs.stream_star_refresh(spark, folder, root=root)
    jobs.stream_star_refresh(spark, folder, root=root)
    assert calls[3] == calls[2]
    expected = publish.star_tables(clean.clean_lines(batch_history(spark, folder)))
    for name, rows in expected.items():
        assert_same_rows(spark_rows(StreamedStar(spark, f"{root}/star").table(name)), spark_rows(rows), name)
