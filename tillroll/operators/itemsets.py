"""Frequent product sets and association rules with Spark ML's FPGrowth.

FPGrowth (parallel FP-growth) mines all item sets above a support threshold
without generating candidates level by level.  It copies a part of each basket
for every frequent product in it, so large baskets of products that are seldom
bought together cost most and give nothing.

Products and pairs are therefore counted first.  A product in a frequent set of
three or more has at least two others of the basket that it is frequent with.
FPGrowth gets only such products, and finds all larger sets in them.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from tillroll.operators.affinity import basket_item_sets, basket_pairs, item_counts


def _not_stored(rows, name):
    return rows


def _larger_sets(sets, pairs, least, stored):
    """Sets of three or more products in at least ``least`` baskets: ``items``,
    ``baskets``; None where there can't be any."""
    together = basket_pairs(sets).join(pairs, ["a", "b"], "left_semi")
    partners = together.select("tranId", F.explode(F.array("a", "b")).alias("item")).groupBy("tranId", "item").count()
    baskets = stored(basket_item_sets(partners.where("count >= 2"), item="item"), "baskets_to_mine")
    count = baskets.count()
    if count < least:
        return None
    # Half a basket less, so that no rounding of the share asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / count).fit(baskets)
    return model.freqItemsets.where(F.size("items") > 2).select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def _all_sets(dtl, min_support, stored):
    """Number of baskets, and all frequent sets: ``items`` (ascending ids) and
    ``baskets``."""
    sets = stored(basket_item_sets(dtl), "baskets")
    count = sets.count()
    least = max(1, math.ceil(min_support * count))
    items = stored(item_counts(sets).where(F.col("baskets") >= least), "frequent_products")
    pairs = basket_pairs(sets)
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("item").alias(side)), side, "left_semi")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    pairs = stored(pairs, "frequent_pairs")
    found = items.select(F.array("item").alias("items"), "baskets").union(pairs.select(F.array("a", "b"), "baskets"))
    larger = _larger_sets(sets, pairs, least, stored)
    return count, found if larger is None else found.union(larger)


def frequent_itemsets(dtl, min_support=0.002, stored=_not_stored):
    """Product sets contained in at least ``min_support * N`` baskets:
    ``items`` (ascending ids), ``set_size``, ``baskets``.

    ``stored(rows, name)`` may keep a table that is read several times, and
    returns it as read back."""
    _, sets = _all_sets(dtl, min_support, stored)
    return sets.select("items", F.size("items").alias("set_size"), "baskets")


def association_rules(dtl, min_support=0.002, min_confidence=0.1, stored=_not_stored):
    """Rules ``antecedent -> consequent`` from the frequent sets, one product
    as consequent, with confidence of at least ``min_confidence``:
    ``antecedent`` (ascending ids), ``consequent``, ``support``,
    ``confidence``, ``lift``.  Support is that of the whole set.  ``stored`` is
    as for :func:`frequent_itemsets`."""
    count, sets = _all_sets(dtl, min_support, stored)
    sets = stored(sets, "frequent_sets")
    whole = sets.where(F.size("items") > 1).select("items", F.col("baskets").alias("whole"), F.explode("items").alias("consequent"))
    whole = whole.select("whole", "consequent", F.array_remove("items", F.col("consequent")).alias("antecedent"))
    before = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("before"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    rules = whole.join(before, "antecedent").join(alone, "consequent").withColumn("confidence", F.col("whole") / F.col("before"))
    return rules.where(F.col("confidence") >= min_confidence).select(
        "antecedent",
        "consequent",
        (F.col("whole") / count).alias("support"),
        "confidence",
        (F.col("confidence") / (F.col("alone") / count)).alias("lift"),
    )
