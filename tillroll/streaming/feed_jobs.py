"""Streaming reports over till scans.

Redelivered scans and late scans are handled by Spark's state store: baskets
are deduplicated by key with ``dropDuplicates`` and counted by a streaming
aggregation, so late scans count however late they arrive and a restart from
the checkpoint neither loses nor double counts.

Results are kept as a change log: in update output mode each micro-batch
emits only the keys it changed, and ``foreachBatch`` writes them to the
log's partition for that batch (overwriting it when a batch is replayed, so
writes are idempotent).  A key's current row is its row from the latest
batch, so a micro-batch costs what it changed, not the size of the result.

State grows with the number of distinct baskets; at scale, run the session
with the RocksDB state store provider so state lives on local disk and in
the checkpoint rather than in executor memory.
"""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.functions.numbers import decimal_number
from tillroll.operators.members import DEFAULT_TIER, DEFAULT_TIERS, tier_columns
from tillroll.schemas import SUM_TYPE
from tillroll.sources.paths import path_exists

LOG_FILES = 8  # files that a micro-batch's counts are written to


def member_baskets(feed):
    """Distinct (member, sale day, basket) keys of scans with a member."""
    keyed = feed.where(F.col("member_id").isNotNull()).select(
        "member_id", F.to_date("scan_ts").alias("sale_day"), "basket_seq"
    )
    return keyed.dropDuplicates(["member_id", "sale_day", "basket_seq"])


def trip_count_stream(feed):
    """Streaming trips per member and year (``member_id, year, trip_count``)."""
    return member_baskets(feed).groupBy("member_id", F.year("sale_day").alias("year")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def basket_counts(baskets):
    """Baskets of each member (``member_id, yearly_trip_count``), in few files
    however many partitions the stream's state has."""
    counts = baskets.groupBy("member_id").agg(F.count(F.lit(1)).alias("yearly_trip_count"))
    return counts.coalesce(LOG_FILES)


def added_counts(spark, log_path):
    """Each member's baskets over all micro-batches of a log of
    :func:`basket_counts`.  Empty while no batch has brought a basket."""
    schema = "member_id bigint, yearly_trip_count bigint"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(log_path)
    return log.groupBy("member_id").agg(F.sum("yearly_trip_count").alias("yearly_trip_count"))


def with_tiers(counts, tiers=DEFAULT_TIERS, default=DEFAULT_TIER):
    return counts.select(
        "member_id", "yearly_trip_count", *tier_columns("yearly_trip_count", tiers, default)
    )


def basket_sales_stream(feed, product_list):
    """Streaming per-basket scan counts and sales: ``store_id, sale_day,
    basket_seq, scans, sales``.

    Redelivered copies (same ``scan_id``) are dropped without a watermark: one
    would also drop scans that arrive in another order than their arrival
    times, as they do where a feed is written as several files.  A scan's amount is ``qty * price`` rounded half to
    even to cents, with the product list's price text as a decimal; scans
    without a price or quantity count but add nothing."""
    prices = product_list.select(
        F.col("line_no").alias("product_id"),
        decimal_number("price").alias("_price"),
    )
    priced = feed.dropDuplicates(["scan_id"]).join(prices, "product_id", "left")
    amount = F.bround(F.col("qty") * F.col("_price"), 2)
    return priced.groupBy("store_id", F.to_date("scan_ts").alias("sale_day"), "basket_seq").agg(
        F.count(F.lit(1)).alias("scans"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE).alias("sales"),
    )


def daily_store_sales(basket_sales):
    """Per store and day from per-basket rows: ``store_id, sale_day, scans,
    baskets, sales``."""
    return basket_sales.groupBy("store_id", "sale_day").agg(
        F.sum("scans").cast("bigint").alias("scans"),
        F.count(F.lit(1)).alias("baskets"),
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
    )


def run_updates(stream, checkpoint, log_path, summary=lambda rows: rows):
    """Run a stream over everything available in update output mode, appending
    the ``summary`` of each micro-batch's changed rows to the change log
    at ``log_path``, and wait for it to finish.  Progress and state live
    under ``checkpoint``."""
    def write(df, batch_id):
        (
            summary(df).withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_rows(spark, log_path, keys, schema):
    """The current result of a change log of rows of ``schema``: each key's row
    from its latest micro-batch.  Empty while no batch has changed a key."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(log_path)
    values = [c for c in schema.names if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
