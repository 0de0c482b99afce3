"""Numbering the items of each length, so that a plan made for counts of
lengths says where every single item goes."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def numbered(items, name):
    """``items`` stored under ``name``, with ``item_row``, unlike any other
    row's."""
    return stored(items.withColumn("item_row", F.monotonically_increasing_id()), name)


def ranked_by_length(rows):
    """:func:`numbered` rows with ``item_rank``, from 0 among the items of
    their ``length``, and the number of items of each length.

    Items of one length can be most of the table, so each part of it that one
    task wrote is ranked for itself, and starts after the parts before it."""
    part = F.shiftright("item_row", 33)
    parts = rows.groupBy("length", part.alias("item_part")).count()
    earlier = Window.partitionBy("length").orderBy("item_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "item_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("item_before"))
    within = Window.partitionBy("length", "item_part").orderBy("item_row")
    ranked = rows.withColumn("item_part", part).withColumn("item_place", F.row_number().over(within) - 1)
    ranked = ranked.join(before, ["length", "item_part"]).withColumn("item_rank", F.col("item_before") + F.col("item_place"))
    counts = parts.groupBy("length").agg(F.sum("count").alias("items")).collect()
    return ranked.drop("item_part", "item_before", "item_place"), {r["length"]: r["items"] for r in counts}
