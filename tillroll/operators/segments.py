"""Segments of members with similar recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Window
from pyspark.sql import functions as F

VALUES = ["recency_days", "frequency", "monetary"]
STARTS = 8


def member_segments(rfm, k=5, starts=STARTS):
    """``member_id``, the three values, and ``segment``, from 1 by falling mean
    spend.

    Values are compared on a logarithmic scale and weigh alike.  k-means finds
    a local best only, so it runs from several starts and the closest grouping
    counts.  It sees each distinct point once, weighted by its members: many
    members have equal values, and they share a segment.  With fewer than
    ``k`` distinct points each is a segment."""
    scaled = {f"{c}_log": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in VALUES}
    points = rfm.groupBy(*VALUES).agg(F.count("*").cast("double").alias("members")).withColumns(scaled)
    weighted = lambda value: F.sum(value * F.col("members")) / F.sum("members")
    means = points.agg(*(weighted(F.col(c)).alias(c) for c in scaled)).first().asDict()
    if None in means.values():
        return rfm.select("member_id", *VALUES, F.lit(None).cast("int").alias("segment"))
    spreads = points.agg(*(F.sqrt(weighted((F.col(c) - means[c]) ** 2)).alias(c) for c in scaled)).first()
    points = points.select(*VALUES, "members", *(((F.col(c) - means[c]) / (spreads[c] or 1.0)).alias(c) for c in scaled))
    points = VectorAssembler(inputCols=list(scaled), outputCol="point").transform(points).select(*VALUES, "members", "point").cache()
    distinct = points.select("point").distinct().limit(k + 1).count()
    if distinct <= k:
        grouped = points.withColumn("group", F.dense_rank().over(Window.orderBy("recency_days", "frequency", "monetary")))
    else:
        means_ = KMeans(k=k, featuresCol="point", weightCol="members", predictionCol="group", tol=1e-6, maxIter=100)
        fits = [means_.setSeed(seed).fit(points) for seed in range(starts)]
        grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    spend = grouped.groupBy("group").agg(weighted(F.col("monetary").cast("double")).alias("spend"))
    order = spend.select("group", F.row_number().over(Window.orderBy(F.desc("spend"), "group")).alias("segment"))  # k rows
    segments = grouped.join(F.broadcast(order), "group").select(*VALUES, "segment")
    return rfm.join(segments, VALUES).select("member_id", *VALUES, "segment")
