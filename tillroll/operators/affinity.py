"""Basket affinity: how often products (or categories) are bought together.

A naive version self-joins the detail table on the basket id, which examines
n^2 or n^3 row combinations per basket and then counts each combination
several times.  Here every basket is collected once into a sorted array of
its distinct items (bounded by the basket's size), and only the sorted
combinations ``a < b`` and ``a < b < c`` are generated, one item at a time, so
that no row ever holds more than a basket's items.  Counting runs on those with partial
aggregation before the shuffle.  The directed orderings that reports show,
(A, B) and (B, A) or all six orders of a triple, are produced only after
counting, by expanding each counted row.

Nothing is capped: no minimum support and no basket-size limit unless a
caller asks for one (``triple_affinity_min_count``).
"""

from pyspark.sql import Window, functions as F

from tillroll.functions.numbers import count_ratio_half_up
from tillroll.functions.text import pair_label

CLOSEST_PARTNERS = 50  # partners of a product that give a first bound for offers


def basket_item_sets(df, item="product_id", group_cols=()):
    """One row per basket: ``*group_cols, tranId, items`` with the basket's
    distinct non-null items sorted ascending."""
    return df.groupBy(*group_cols, "tranId").agg(F.array_sort(F.collect_set(item)).alias("items"))


def _with_next(rows, items, name, keep):
    """``keep``, each element of the sorted array ``items`` as ``name``, and the
    elements after it as ``later``."""
    at = rows.select(*keep, F.col(items).alias("_items"), F.posexplode(items).alias("_at", name))
    return at.select(*keep, name, F.slice("_items", F.col("_at") + 2, F.size("_items")).alias("later"))


def basket_pairs(sets, group_cols=()):
    """Every sorted pair (a < b) of every basket: ``*group_cols, tranId, a, b``."""
    keep = [*group_cols, "tranId"]
    return _with_next(sets, "items", "a", keep).select(*keep, "a", F.explode("later").alias("b"))


def basket_triples(sets, group_cols=()):
    """Every sorted triple (a < b < c) of every basket: ``*group_cols, tranId,
    a, b, c``."""
    keep = [*group_cols, "tranId"]
    pairs = _with_next(_with_next(sets, "items", "a", keep), "later", "b", [*keep, "a"])
    return pairs.select(*keep, "a", "b", F.explode("later").alias("c"))


def item_counts(sets, group_cols=()):
    """Baskets holding each item: ``*group_cols, item, baskets``."""
    return sets.select(*group_cols, F.explode("items").alias("item")).groupBy(
        *group_cols, "item"
    ).agg(F.count(F.lit(1)).alias("baskets"))


def pair_counts(sets, group_cols=()):
    """Baskets holding each sorted pair: ``*group_cols, a, b, both``."""
    return basket_pairs(sets, group_cols).groupBy(*group_cols, "a", "b").agg(
        F.count(F.lit(1)).alias("both")
    )


def _counted_pairs(sets, group_cols=()):
    """Sorted pairs with their count and both items' basket counts."""
    g = list(group_cols)
    items = item_counts(sets, g)
    count_a = items.select(*g, F.col("item").alias("a"), F.col("baskets").alias("count_a"))
    count_b = items.select(*g, F.col("item").alias("b"), F.col("baskets").alias("count_b"))
    return pair_counts(sets, g).join(count_a, g + ["a"]).join(count_b, g + ["b"])


def _directed(pairs, group_cols, first, second, count_name, extra=()):
    """Expand sorted pairs into both directions with the first item's count."""
    both_ways = F.array(
        F.struct(F.col("a").alias("p1"), F.col("b").alias("p2"), F.col("count_a").alias("c1"),
                 *[F.col(f"{e}_a").alias("e1") for e in extra], *[F.col(f"{e}_b").alias("e2") for e in extra]),
        F.struct(F.col("b").alias("p1"), F.col("a").alias("p2"), F.col("count_b").alias("c1"),
                 *[F.col(f"{e}_b").alias("e1") for e in extra], *[F.col(f"{e}_a").alias("e2") for e in extra]),
    )
    rows = pairs.select(*group_cols, "both", F.explode(both_ways).alias("_d"))
    return rows.select(
        *group_cols,
        F.col("_d.p1").alias(first),
        F.col("_d.p2").alias(second),
        *([F.col("_d.e1").alias(f"{extra[0]}1"), F.col("_d.e2").alias(f"{extra[0]}2")] if extra else []),
        F.col("both").alias("combo_count"),
        F.col("_d.c1").alias(count_name),
        count_ratio_half_up("both", "_d.c1", 3).alias("affinity_score"),
    )


def pair_affinity(dtl):
    """For every ordered pair of different products sharing a basket, the
    share of baskets with the first that also hold the second:
    ``product1, product2, combination_pair, combo_count, product1_count,
    affinity_score`` (score rounded half up to 3 places)."""
    rows = _directed(_counted_pairs(basket_item_sets(dtl)), [], "product1", "product2", "product1_count")
    return rows.select(
        "product1", "product2", pair_label("product1", "product2").alias("combination_pair"),
        "combo_count", "product1_count", "affinity_score",
    )


def _with_names(df, product, cols):
    """Attach the description of each id column ``c`` as ``name_c``; rows with
    an id missing from ``product`` are dropped."""
    for c in cols:
        names = product.select(F.col("product_id").alias(c), F.col("description").alias(f"name_{c}"))
        df = df.join(names, c)
    return df


def pair_affinity_named(dtl, product):
    """``pair_affinity`` with product descriptions in place of ids:
    ``product1_description, product2_description, combination_pair,
    combo_count, product1_count, affinity_score``.  The grain stays the id
    pair, so products sharing a description are never merged."""
    pairs = _with_names(_counted_pairs(basket_item_sets(dtl)), product, ["a", "b"])
    pairs = pairs.withColumnRenamed("name_a", "desc_a").withColumnRenamed("name_b", "desc_b")
    rows = _directed(pairs, [], "_p1", "_p2", "product1_count", extra=("desc",))
    return rows.select(
        F.col("desc1").alias("product1_description"),
        F.col("desc2").alias("product2_description"),
        pair_label("desc1", "desc2").alias("combination_pair"),
        "combo_count", "product1_count", "affinity_score",
    )


def _triple_roles(sets, min_count=1):
    """Every product pair ``x < y`` of a basket with every third product ``z`` of
    it, and in how many baskets the pair (``both``) and all three (``all3``, at
    least ``min_count``) are.

    The baskets are dealt out by each of their products ``x``.  Pairs and triples
    are then made and counted where the baskets are, so no counted row is ever
    shuffled.  There are far more of them than of baskets, so Spark must not
    merge the partitions that the baskets' size would suggest."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned = sets.where(F.size("items") > 1).select("items", F.explode("items").alias("x")).repartition(parts, "x")
    pairs = owned.select("x", "items", F.explode("items").alias("y")).where("y > x")
    # The pair itself is counted as the row with z = y.  No triple of the pair is
    # in more baskets, so the largest count is the pair's, and needs no join.
    thirds = pairs.select("x", "y", F.explode("items").alias("z")).where("z <> x")
    counted = thirds.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("all3")).where(F.col("all3") >= min_count)
    return counted.withColumn("both", F.max("all3").over(Window.partitionBy("x", "y"))).where("z <> y")


def _directed_triples(roles, x="x", y="y", z="z"):
    """Both orders of the first two products, shown by the columns ``x``,
    ``y`` and ``z`` as ``p1``, ``p2`` and ``p3``."""
    order = lambda p1, p2: F.struct(F.col(p1).alias("p1"), F.col(p2).alias("p2"), F.col(z).alias("p3"))
    return roles.select("both", "all3", F.inline(F.array(order(x, y), order(y, x)))).select(
        "p1", "p2", "p3", pair_label("p1", "p2", "p3").alias("combination_pair_3"),
        F.col("both").alias("combo_count"),
        F.col("all3").alias("triple_combo_count"),
        count_ratio_half_up("all3", "both", 3).alias("Affinity_score"),
    )


def _triple_affinity_rows(sets, min_count=1):
    return _directed_triples(_triple_roles(sets, min_count))


def triple_affinity(dtl):
    """For every ordered triple of different products sharing a basket, the
    share of baskets with the first two that also hold the third:
    ``p1, p2, p3, combination_pair_3, combo_count, triple_combo_count,
    Affinity_score``.  ``combo_count`` counts baskets with p1 and p2."""
    return _triple_affinity_rows(basket_item_sets(dtl))


def triple_affinity_named(dtl, product):
    """``triple_affinity`` with descriptions in place of ids: ``p1_desc,
    p2_desc, p3_desc, combination_pair_3, combo_count, triple_combo_count,
    Affinity_score``.  Triples with a product missing from ``product`` are
    dropped; products sharing a description are never merged."""
    sets = basket_item_sets(dtl)
    roles = _with_names(_triple_roles(sets), product, ["x", "y", "z"])
    rows = _directed_triples(roles, "name_x", "name_y", "name_z")
    return rows.withColumnsRenamed({"p1": "p1_desc", "p2": "p2_desc", "p3": "p3_desc"})


def triple_affinity_min_count(dtl, min_count=3, max_basket_size=20):
    """``triple_affinity`` over baskets of at most ``max_basket_size`` products
    (None: no limit), keeping triples seen in at least ``min_count`` baskets.

    Exact pruning keeps the cost bounded: an item in fewer than ``min_count``
    eligible baskets cannot be in a kept triple, so such items are removed
    from the baskets before triples are generated.  Pair counts of the kept
    triples are unaffected, because pruning removes only other items."""
    sets = basket_item_sets(dtl)
    if max_basket_size is not None:
        sets = sets.where(F.size("items") <= max_basket_size)
    if min_count > 1:
        frequent = item_counts(sets).where(F.col("baskets") >= min_count).select(
            F.col("item").alias("_item")
        )
        kept = sets.select("tranId", F.explode("items").alias("_item")).join(
            frequent, "_item", "left_semi"
        )
        sets = basket_item_sets(kept, item="_item")
    return _triple_affinity_rows(sets, min_count)


def basket_distinct_pairs(dtl):
    """Every ordered pair of different products within each basket:
    ``tranId, product1, product2``; n products give n*(n-1) rows."""
    pairs = basket_pairs(basket_item_sets(dtl))
    both = F.array(F.struct(F.col("a").alias("product1"), F.col("b").alias("product2")),
                   F.struct(F.col("b").alias("product1"), F.col("a").alias("product2")))
    return pairs.select("tranId", F.inline(both))


def basket_distinct_triples(dtl):
    """Every ordered triple of different products within each basket:
    ``tranId, p1, p2, p3``; n products give n*(n-1)*(n-2) rows."""
    triples = basket_triples(basket_item_sets(dtl))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    orders = [(a, b, c), (a, c, b), (b, a, c), (b, c, a), (c, a, b), (c, b, a)]
    six = F.array(*[F.struct(x.alias("p1"), y.alias("p2"), z.alias("p3")) for x, y, z in orders])
    return triples.select("tranId", F.inline(six))


def pair_support_lift(dtl):
    """For each unordered pair sharing a basket: ``product_a, product_b, both,
    count_a, count_b, support, confidence_ab, confidence_ba, lift``, with N the
    number of baskets.  Ratios are not rounded."""
    sets = basket_item_sets(dtl)
    # Counting the (never null) item arrays keeps this aggregate's input the
    # same as the pair counts', so Spark reuses that shuffle.
    n = sets.agg(F.count("items")).scalar()
    pairs = _counted_pairs(sets)
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "both",
        "count_a",
        "count_b",
        (F.col("both") / n).alias("support"),
        (F.col("both") / F.col("count_a")).alias("confidence_ab"),
        (F.col("both") / F.col("count_b")).alias("confidence_ba"),
        ((F.col("both") * n) / (F.col("count_a") * F.col("count_b"))).alias("lift"),
    )


def top_pairs_per_product(pair_rows, k=5):
    """For each product1 its ``k`` best partners from ``pair_affinity`` rows
    (higher score, then more baskets, then smaller id): ``product1,
    pair_rank, product2, combo_count, affinity_score``.  Spark applies the
    rank limit per partition before the shuffle."""
    order = Window.partitionBy("product1").orderBy(
        F.col("affinity_score").desc(), F.col("combo_count").desc(), F.col("product2").asc()
    )
    ranked = pair_rows.withColumn("pair_rank", F.row_number().over(order))
    return ranked.where(F.col("pair_rank") <= k).select(
        "product1", "pair_rank", "product2", "combo_count", "affinity_score"
    )


def category_pair_affinity(dtl, product):
    """Pair affinity between categories: ``category1, category2, combo_count,
    category1_count, affinity_score``.  A basket's categories are the
    distinct categories of its products found in ``product``."""
    categorized = dtl.select("tranId", "product_id").join(
        product.select("product_id", "category"), "product_id"
    )
    sets = basket_item_sets(categorized, item="category")
    return _directed(_counted_pairs(sets), [], "category1", "category2", "category1_count")


def store_pair_affinity(hdr, dtl):
    """Pair affinity within each store's baskets: ``store_id, product1,
    product2, combo_count, product1_count, affinity_score``."""
    stored = dtl.select("tranId", "product_id").join(hdr.select("tranId", "store_id"), "tranId")
    sets = basket_item_sets(stored, group_cols=["store_id"])
    return _directed(_counted_pairs(sets, ["store_id"]), ["store_id"], "product1", "product2", "product1_count")


def approx_top_pairs(dtl, k=100, max_items_tracked=10000):
    """Estimated most frequent product pairs, for data too large to count
    every pair: a mergeable frequent-items sketch (``approx_top_k``) over the
    stream of sorted basket pairs.  Returns ``pair_rank, product_a, product_b,
    estimated_baskets``.

    An estimate is off by at most some 3.5 times the number of basket pairs over
    ``max_items_tracked``; raise that with the number of baskets."""
    pairs = basket_pairs(basket_item_sets(dtl))
    key = F.concat_ws("_", F.col("a").cast("string"), F.col("b").cast("string"))
    sketch = F.expr(f"approx_top_k(_key, {int(k)}, {int(max_items_tracked)})")
    top = pairs.select(key.alias("_key")).agg(sketch.alias("_top"))
    ranked = top.select(F.posexplode("_top").alias("_pos", "_it"))
    parts = F.split(F.col("_it.item"), "_")
    return ranked.select(
        (F.col("_pos") + 1).alias("pair_rank"),
        parts.getItem(0).cast("bigint").alias("product_a"),
        parts.getItem(1).cast("bigint").alias("product_b"),
        F.col("_it.count").alias("estimated_baskets"),
    )


def _best_partners(scores, keep):
    """The ``keep`` rows of each ``set_id`` with the highest ``score``; ties go to
    the smaller ``product2``.  The position is ``offer_rank``."""
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("score"), "product2"))
    return scores.withColumn("offer_rank", rank).where(F.col("offer_rank") <= keep)


def next_visit_offers(hdr, dtl, product, pairs, offers=5):
    """For each member the products bought most often with what they bought on
    their last day: ``member_id, offer_rank, product_id, description, score``.

    A product's score adds up its affinity to each of the last products
    (``pairs``, from :func:`pair_affinity`); ties go to the smaller id, and
    last products aren't offered again.  Members who last bought the same
    products get the same offers, which are worked out once.

    Few partners of the last products are added up.  The closest ones of each
    give a score that the best offers reach at least.  A product that reaches it
    over ``n`` last products has an ``n``-th part of it with one of them, so all
    others are left out before any row is shuffled.  ``pairs`` is read three
    times and should be a stored table."""
    last_day = hdr.groupBy("member_id").agg(F.max("tran_dt").alias("tran_dt"))
    last = hdr.join(last_day, ["member_id", "tran_dt"]).join(dtl.select("tranId", "product_id"), "tranId")
    last = last.groupBy("member_id").agg(F.array_sort(F.collect_set("product_id")).alias("bought"))
    sets = last.groupBy("bought").agg(F.min("member_id").alias("set_id"))
    owned = sets.select("set_id", F.size("bought").alias("n"), F.explode("bought").alias("product1"))
    pairs = pairs.select("product1", "product2", F.col("affinity_score").cast("decimal(18,3)").alias("affinity"))
    own = owned.select("set_id", F.col("product1").alias("product2"))
    total = F.sum("affinity").cast("decimal(28,3)").alias("score")

    closest = F.row_number().over(Window.partitionBy("product1").orderBy(F.desc("affinity"), "product2"))
    near = pairs.withColumn("_place", closest).where(F.col("_place") <= CLOSEST_PARTNERS).drop("_place")
    reached = owned.join(near, "product1").join(own, ["set_id", "product2"], "left_anti")
    reached = _best_partners(reached.groupBy("set_id", "product2").agg(total), offers)
    least = reached.where(F.col("offer_rank") == offers).select("set_id", F.col("score").alias("least"))

    # Without so many partners among the closest ones, every partner counts.
    bounded = owned.join(least, "set_id", "left").withColumn("least", F.coalesce("least", F.lit(0)))
    able = bounded.join(pairs, "product1").where(F.col("affinity") * F.col("n") >= F.col("least"))
    able = able.select("set_id", "product2").distinct().join(own, ["set_id", "product2"], "left_anti")
    scores = able.join(owned, "set_id").join(pairs, ["product1", "product2"]).groupBy("set_id", "product2").agg(total)

    best = _best_partners(scores, offers).withColumnRenamed("product2", "product_id")
    named = best.join(product.select("product_id", "description"), "product_id")
    members = last.join(sets, "bought").select("member_id", "set_id")
    return members.join(named, "set_id").select("member_id", "offer_rank", "product_id", "description", "score")
