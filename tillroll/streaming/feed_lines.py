"""Streaming catch-up of the sale-line history from the till feed.

A basket's id depends on its earliest scan, which may arrive last, so a line
written early can need a new id later.  The stream therefore keeps two
tables under its work folder:

* ``scans``: every distinct scan, partitioned by sale day and micro-batch
  (a replayed batch overwrites its own partitions);
* ``lines``: the raw sale lines of the feed, partitioned by sale day.  Each
  micro-batch rebuilds the days it touched from all stored scans of those
  days and overwrites just those partitions (dynamic partition overwrite).
  The cleaned lines are then made from the stored ones.

Both writes are idempotent, so a restart from the checkpoint ends with the
same tables.  The feed lines dated after the base history's mark become a
part of the stored history; ``clean`` is the same lines cleaned.
"""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.functions.dates import parse_day_first
from tillroll.operators.clean import clean_lines
from tillroll.operators.ingest import complete_rows, enrich_feed_lines
from tillroll.schemas import CLEAN_SCHEMA, RAW_SCHEMA
from tillroll.sources.paths import path_exists


def by_day(rows, day):
    """``rows`` dealt out by the column ``day``, so that a table partitioned by it
    gets a few files a day, not one from every task.  Spark splits large days."""
    return rows.hint("rebalance", day)


class FeedLineStore:
    def __init__(self, spark, root, member_list, product_list, store_list):
        self.spark = spark
        self.root = root
        self.member_list = member_list
        self.product_list = product_list
        self.store_list = store_list

    def path(self, name):
        return os.path.join(self.root, name)

    def _stored_scans(self, days):
        """Stored scans of the given sale days (partition pruning), or None
        before the first batch."""
        if not path_exists(self.spark, self.path("scans")):
            return None
        return self.spark.read.parquet(self.path("scans")).where(F.col("sale_day").isin(days))

    def process_batch(self, batch, batch_id):
        """``foreachBatch`` handler: store the batch's new scans and rebuild
        the lines of the sale days they touch.  Only those days' partitions
        are read or written, so a batch costs what its days hold, not the
        whole history.  Returns the days."""
        scans = batch.dropDuplicates(["scan_id"]).withColumn("sale_day", F.to_date("scan_ts"))
        # The days one batch touches are few (bounded by the calendar).
        days = [r[0] for r in scans.select("sale_day").distinct().collect()]
        if not days:
            return days
        stored = self._stored_scans(days)
        if stored is not None:
            earlier = stored.where(F.col("batch_id") != batch_id).select("scan_id")
            scans = scans.join(earlier, "scan_id", "left_anti")
        (
            by_day(scans.withColumn("batch_id", F.lit(batch_id)), "sale_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_day", "batch_id")
            .parquet(self.path("scans"))
        )
        day_scans = self._stored_scans(days).drop("batch_id", "sale_day")
        lines = enrich_feed_lines(day_scans, self.member_list, self.product_list, self.store_list)
        self._replace_days("lines", lines.withColumn("sale_day", parse_day_first("start")))
        cleaned = clean_lines(self._table("lines", RAW_SCHEMA, days))
        self._replace_days("clean", cleaned.withColumn("sale_day", F.col("tran_dt")))
        return days

    def _replace_days(self, name, table):
        (
            by_day(table, "sale_day").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_day")
            .parquet(self.path(name))
        )

    def _table(self, name, schema, days=None):
        """A stored table, or only some sale days of it; empty while no scan
        has arrived."""
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields, StructField("sale_day", DateType())])).parquet(self.path(name))
        return (rows if days is None else rows.where(F.col("sale_day").isin(days))).select(schema.names)

    def lines(self):
        return self._table("lines", RAW_SCHEMA)

    def clean(self, days=None):
        return self._table("clean", CLEAN_SCHEMA, days)


def lines_after(feed_lines, mark):
    """Complete feed lines dated after ``mark`` (all of them when it is None)."""
    fresh = complete_rows(feed_lines)
    return fresh if mark is None else fresh.where(parse_day_first("start") > F.lit(mark))
