"""Connected components of a graph of links."""

from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def components(links):
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of ``links`` (columns ``a`` and ``b``).

    Each round joins every node to its neighbour with the smallest hash and
    replaces nodes by what they were joined to.  Hashes are drawn anew in each
    round, so chains shrink by a constant share; rounds grow with the
    logarithm of the longest chain."""
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    places = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")), "places")
    round_ = 0
    while not links.isEmpty():
        round_ += 1
        weight = lambda node: F.struct(F.xxhash64(node, F.lit(round_)).alias("weight"), F.col(node).alias("node"))
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        best = ends.groupBy("a").agg(F.min(weight("b")).alias("next"))
        # A node with the smallest hash around it stays; the others move there.
        moves = best.select(F.col("a").alias("old"), F.least(weight("a"), F.col("next"))["node"].alias("new"))
        moves = stored(moves.where("old <> new"), "moves")
        moved = lambda rows, column: rows.join(
            moves.select(F.col("old").alias(column), F.col("new").alias("moved")), column, "left"
        ).withColumn(column, F.coalesce("moved", column)).drop("moved")
        places = stored(moved(places, "at").select("node", "at"), "places")
        links = stored(moved(moved(links, "a"), "b").where("a <> b").select("a", "b").distinct(), "links")
    smallest = places.groupBy("at").agg(F.min("node").alias("component"))
    return places.join(smallest, "at").select("node", "component")
