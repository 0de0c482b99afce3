"""Baskets far outside their store's usual range."""

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.schemas import SUM_TYPE

EXACT = "decimal(30,4)"
GROUP = ["store_id", "measure"]


def medians(rows, value):
    """The exact median of column ``value`` per store and measure, the mean of
    the two middle values where their number is even: ``store_id, measure,
    median``.  Equal values are counted first, so a store with most of the
    baskets has a row per value only."""
    counts = rows.groupBy(*GROUP, F.col(value).alias("value")).agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(*GROUP).orderBy("value"))
    counts = counts.withColumns({"upto": upto, "total": F.sum("rows").over(Window.partitionBy(*GROUP))})
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("rows") < place)
    low, high = (F.floor((F.col("total") + extra) / 2) for extra in (1, 2))
    middle = counts.groupBy(*GROUP).agg(*(F.max(F.when(holds(p), F.col("value"))).alias(n) for n, p in (("low", low), ("high", high))))
    return middle.select(*GROUP, ((F.col("low") + F.col("high")) / 2).cast(EXACT).alias("median"))


def basket_anomalies(hdr, dtl, multiple=5):
    """Baskets whose value or size is more than ``multiple`` deviations from
    their store's median: ``tranId, store_id, tran_dt, value, size,
    value_score, size_score``.

    The deviation is the median distance from the median, which the outliers
    themselves can't stretch.  A score is negative below the median, and null
    where more than half of the baskets are alike."""
    baskets = hdr.join(dtl.groupBy("tranId").agg(F.sum("amt").cast(SUM_TYPE).alias("value"), F.count("*").alias("size")), "tranId")
    both = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast(EXACT).alias("amount")) for m in ("value", "size"))))
    measured = baskets.select("store_id", both)
    centre = medians(measured, "amount")
    away = measured.join(centre, GROUP).withColumn("distance", F.abs(F.col("amount") - F.col("median")).cast(EXACT))
    usual = centre.join(medians(away, "distance").withColumnRenamed("median", "deviation"), GROUP)
    limits = usual.groupBy("store_id").agg(*(  # a row per store
        F.max(F.when(F.col("measure") == m, F.col(c))).alias(f"{m}_{c}") for m in ("value", "size") for c in ("median", "deviation")
    ))
    scored, outside = baskets.join(limits, "store_id"), F.lit(False)
    for m in ("value", "size"):
        distance, deviation = F.col(m) - F.col(f"{m}_median"), F.col(f"{m}_deviation")
        outside = outside | (deviation > 0) & (F.abs(distance) > deviation * F.lit(Decimal(str(multiple))))
        score = F.when(deviation > 0, distance.cast("double") / deviation.cast("double"))
        scored = scored.withColumn(f"{m}_score", score)
    return scored.where(outside).select("tranId", "store_id", "tran_dt", "value", "size", "value_score", "size_score")
