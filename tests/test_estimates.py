"""Frequent item sets against brute force, and the error bounds of the
approximate reports."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import affinity, itemsets, members
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def star01(spark):
    return jobs.history_star(spark, data_folder("sf0.01"))


def brute_force_itemsets(baskets, min_count):
    found, size = {}, 1
    while True:
        counts = Counter()
        for items in baskets:
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
        level = {k: v for k, v in counts.items() if v >= min_count}
        if not level:
            return found
        found.update(level)
        size += 1


def test_frequent_itemsets_match_brute_force(spark, star01):
    min_support = 0.002
    baskets = [tuple(sorted(r[0])) for r in
               star01.tran_dtl.groupBy("tranId").agg(F.collect_set("product_id")).select(F.col(
                   "collect_set(product_id)")).collect()]
    import math
    expected = brute_force_itemsets(baskets, math.ceil(min_support * len(baskets)))
    got = {tuple(r["items"]): r["baskets"] for r in jobs.frequent_itemsets(spark, data_folder("sf0.01")).collect()}
    assert got == expected


def test_association_rules_follow_from_itemsets(spark):
    folder = data_folder("sf0.01")
    sets = {tuple(r["items"]): r["baskets"] for r in jobs.frequent_itemsets(spark, folder).collect()}
    n = jobs.history_star(spark, folder).tran_hdr.count()
    rules = jobs.association_rules(spark, folder).collect()
    assert rules
    for r in rules:
        whole = tuple(sorted(list(r["antecedent"]) + [r["consequent"]]))
        conf = sets[whole] / sets[tuple(r["antecedent"])]
        assert abs(r["confidence"] - conf) < 1e-12 and conf >= 0.1
        assert abs(r["support"] - sets[whole] / n) < 1e-12
        assert abs(r["lift"] - conf / (sets[(r["consequent"],)] / n)) < 1e-9


def test_only_products_that_can_be_in_larger_sets_are_mined(spark, monkeypatch):
    """Of 40 made-up baskets, 10 hold three products that go together."""
    mined = []

    class Recorded(itemsets.FPGrowth):
        def fit(self, baskets):
            mined.extend(sorted(row["items"]) for row in baskets.collect())
            return super().fit(baskets)

    monkeypatch.setattr(itemsets, "FPGrowth", Recorded)
    baskets = [(1, 2, 3, 100 + i) for i in range(10)] + [(4, 5, 200 + i) for i in range(20)] + [(6,)] * 10
    dtl = spark.createDataFrame([(f"t{i}", p) for i, b in enumerate(baskets) for p in b], "tranId string, product_id long")
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["lift"] for r in itemsets.association_rules(dtl, 0.25, 0.1).collect()}
    assert len(rules) == 11 and rules[(1, 2), 3] == 4 and rules[(4,), 5] == 2
    assert mined == [[1, 2, 3]] * 10
    mined.clear()
    found = {tuple(r["items"]): r["baskets"] for r in itemsets.frequent_itemsets(dtl, 0.25).collect()}
    assert found == brute_force_itemsets(baskets, 10)
    assert mined == [[1, 2, 3]] * 10


def test_without_larger_sets_products_and_pairs_are_found(spark):
    dtl = spark.createDataFrame([("t1", 1), ("t1", 2), ("t2", 1), ("t3", 3)], "tranId string, product_id long")
    found = {tuple(r["items"]): r["baskets"] for r in itemsets.frequent_itemsets(dtl, 0.3).collect()}
    assert found == {(1,): 2, (2,): 1, (3,): 1, (1, 2): 1}
    assert itemsets.frequent_itemsets(dtl.limit(0), 0.3).count() == 0


def test_approx_trip_count_error(spark, star01):
    exact = members.trip_count(star01.tran_hdr)
    est = jobs.approx_trip_count(spark, data_folder("sf0.01"))
    rows = exact.join(est, ["member_id", "year"], "full").collect()
    errors = [abs(r["trips_estimate"] - r["trip_count"]) / r["trip_count"] for r in rows]
    assert all(e <= 0.05 for e in errors)
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_approx_member_reach_error(spark, star01):
    hdr = star01.tran_hdr
    exact = hdr.groupBy("store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")).agg(
        F.countDistinct("member_id").alias("n"))
    rows = exact.join(jobs.approx_member_reach(spark, data_folder("sf0.01")), ["store_id", "year", "month"],
                      "full").collect()
    assert all(abs(r["members_estimate"] - r["n"]) <= 0.05 * r["n"] for r in rows)


def test_basket_value_quantiles_rank_error(spark, star01):
    values = star01.tran_hdr.join(members.basket_values(star01.tran_dtl), "tranId", "left").select(
        "store_id", F.coalesce("basket_amt", F.lit(0)).cast("double").alias("v")).collect()
    by_store = {}
    for r in values:
        by_store.setdefault(r["store_id"], []).append(r["v"])
    for r in jobs.approx_basket_value_quantiles(spark, data_folder("sf0.01")).collect():
        vs = by_store[r["store_id"]]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            share = sum(v <= r[col] for v in vs) / len(vs)
            assert q - 0.01 - 1.0 / len(vs) <= share <= q + 0.01 + 1.0 / len(vs)


def test_top_pairs_are_within_the_sketch_error(spark, star01):
    tracked = 20_000
    exact = {(r["a"], r["b"]): r["both"] for r in affinity.pair_counts(affinity.basket_item_sets(star01.tran_dtl)).collect()}
    error = 3.5 * sum(exact.values()) / tracked
    found = affinity.approx_top_pairs(star01.tran_dtl, k=10, max_items_tracked=tracked).collect()
    least = sorted(exact.values())[-10]
    assert [r["pair_rank"] for r in found] == list(range(1, 11))
    for r in found:
        both = exact[r["product_a"], r["product_b"]]
        assert abs(r["estimated_baskets"] - both) <= error and both >= least - 2 * error
