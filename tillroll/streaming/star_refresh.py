"""The star schema kept current while till scans stream in.

A basket's id holds its earliest scan time, so a scan that arrives late
change the id of rows stored before.  The facts are therefore partitioned by
sale day, and each micro-batch replaces the days it touched: no row under an
earlier id remains, and other days aren't read.

Dimensions keep the smallest line per key.  A line's new id is always smaller
than its earlier one, so the smallest row of each batch is added to a log, and
the smallest in the log is right whatever was stored before.
"""

import os

from pyspark.sql import functions as F

from tillroll.operators.star import build_tran_dtl, build_tran_hdr
from tillroll.plans.star_store import TABLE_RULES, smallest_rows
from tillroll.sources.paths import path_exists
from tillroll.streaming.feed_lines import by_day

FACTS = {"tran_hdr": build_tran_hdr, "tran_dtl": build_tran_dtl}
DIMENSIONS = ("member", "product")
START = -1  # the batch number of the history


class StreamedStar:
    """Star tables under the folder ``root``."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def path(self, name):
        return os.path.join(self.root, name)

    def _write(self, rows, name, part, mode):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(part).parquet(self.path(name))

    def _replace(self, lines, batch, mode):
        # The history never changes, so its days stay together.
        day = F.lit(None).cast("date") if batch == START else F.col("tran_dt")
        for name, build in FACTS.items():
            self._write(by_day(build(lines).withColumn("feed_day", day), "feed_day"), name, "feed_day", mode)
        for name in DIMENSIONS:
            self._write(smallest_rows(lines, name).withColumn("batch", F.lit(batch)), name, "batch", mode)

    def start(self, lines):
        """Store the star of the history's cleaned ``lines``, unless it is."""
        if not path_exists(self.spark, self.path("started")):
            self._replace(lines, START, "static")
            self.spark.range(1).write.mode("overwrite").parquet(self.path("started"))

    def replace_days(self, lines, batch):
        """Make ``lines`` all there is of their sale days.  The same batch can
        be given again."""
        self._replace(lines, batch, "dynamic")

    def table(self, name):
        """A star table as it is now."""
        keys, _, published = TABLE_RULES[name]
        rows = self.spark.read.parquet(self.path(name))
        return (smallest_rows(rows, name) if name in DIMENSIONS else rows).select(*published)
