"""The till feed as a stream.

In production the feed arrives as files (or a message queue) that a file
stream source picks up in arrival order.  ``replay_in_arrival_order`` lays an
existing feed table out that way, one file group per slice of
``received_ts``, written one after another so the source sees them in
order; it serves backfills and replays of the feed.  The number of slices, not
the size of the feed or the number of its files, says how many micro-batches a
replay takes: each costs a fixed amount of planning, state commits and files.
"""

from pyspark.sql import functions as F

from tillroll.schemas import TILL_FEED_SCHEMA

SCANS_PER_FILE = 500_000


def feed_stream(spark, path, max_files_per_trigger=1):
    """Read the feed files under ``path`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(TILL_FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def replay_in_arrival_order(feed, path, slices=8):
    """Write ``feed`` under ``path`` as ``slices`` successive file groups
    ordered by ``received_ts``.  Cut points come from one approximate
    quantile aggregate; every row lands in exactly one slice.  Returns the
    number of files of a slice, for ``max_files_per_trigger``."""
    files = max(1, -(-feed.count() // (slices * SCANS_PER_FILE)))
    probs = [i / slices for i in range(1, slices)]
    cuts = feed.agg(F.percentile_approx("received_ts", probs, 10000)).first()[0] or []
    bounds = [None] + sorted(set(cuts)) + [None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = feed
        if lo is not None:
            part = part.where(F.col("received_ts") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_ts") <= F.lit(hi))
        part.repartition(files).write.mode("append").parquet(path)
    return files
