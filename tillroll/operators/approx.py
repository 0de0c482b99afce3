"""Approximate reports for very large histories.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches,
``hll_sketch_agg``): exact in their small-count modes and about 0.8%
relative standard error at ``lg_k = 14`` beyond, in a few kilobytes per
group.  Quantiles use Spark's ``percentile_approx``.
"""

from pyspark.sql import functions as F

from tillroll.operators.members import basket_values


def _estimate(col, lg_k):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_trip_count(hdr, lg_k=14):
    """Estimated baskets per member and calendar year: ``member_id, year,
    trips_estimate``."""
    return hdr.groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        _estimate("tranId", lg_k).alias("trips_estimate")
    )


def approx_member_reach(hdr, lg_k=14):
    """Estimated distinct members per store and calendar month: ``store_id,
    year, month, members_estimate``."""
    return hdr.groupBy(
        "store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")
    ).agg(_estimate("member_id", lg_k).alias("members_estimate"))


def approx_basket_value_quantiles(hdr, dtl, accuracy=10000):
    """Estimated median, 90th and 99th percentile basket value per store:
    ``store_id, p50, p90, p99``.  Rank error is about ``1 / accuracy``."""
    values = hdr.select("tranId", "store_id").join(basket_values(dtl), "tranId", "left").select(
        "store_id", F.coalesce(F.col("basket_amt"), F.lit(0)).cast("double").alias("_v")
    )
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("store_id").agg(q.alias("_q")).select(
        "store_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
