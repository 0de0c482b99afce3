"""Laws the reports obey on the sf0.01 tables, and plan shapes that matter at
scale."""

import datetime
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll import jobs, steps
from tillroll.operators import affinity, clean, members, sales, star
from tillroll.plans import sinks
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_folder

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def built(spark):
    lines = jobs.clean_history(spark, data_folder(FOLDER)).cache()
    return star.build_star(lines)


def test_trips_sum_to_baskets(built):
    total = members.trip_count(built.tran_hdr).agg(F.sum("trip_count")).first()[0]
    assert total == built.tran_hdr.count()


def test_interval_rows_are_baskets_less_one_per_member(built):
    hdr = built.tran_hdr
    rows = members.interpurchase_intervals(hdr).count()
    assert rows == hdr.count() - hdr.select("member_id").distinct().count()


def test_pair_counts_are_symmetric_and_scores_bounded(built):
    pairs = affinity.pair_affinity(built.tran_dtl)
    flipped = pairs.select(F.col("product2").alias("product1"), F.col("product1").alias("product2"),
                           F.col("combo_count").alias("flipped"))
    assert pairs.join(flipped, ["product1", "product2"]).where("combo_count != flipped").count() == 0
    assert pairs.where("affinity_score > 1").count() == 0


def test_triples_never_exceed_their_pairs(built):
    triples = affinity.triple_affinity(built.tran_dtl)
    assert triples.where("triple_combo_count > combo_count").count() == 0


def test_pareto_ends_at_the_grand_total(built):
    rows = sales.pareto(built.tran_dtl, built.product)
    smallest = rows.orderBy("total_sale").first()
    grand = rows.agg(F.sum("total_sale")).first()[0]
    assert smallest["cumulative_total"] == grand
    assert smallest["cumulative_percentage"] == 100.0


def test_repartitioned_input_gives_the_same_star(spark):
    raw = jobs.raw_history(spark, data_folder(FOLDER))
    a = star.build_tran_dtl(clean.clean_lines(raw))
    b = star.build_tran_dtl(clean.clean_lines(raw.repartition(13, "member_id")))
    assert_same_rows(spark_rows(a), spark_rows(b), "repartitioned")


def test_rejects_and_clean_lines_partition_the_history(spark):
    raw = jobs.raw_history(spark, data_folder(FOLDER))
    assert clean.clean_lines(raw).count() + clean.clean_rejects(raw).count() == raw.count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_lines", "trip_count", "interpurchase_intervals", "seasonality",
                                  "pair_affinity", "triple_affinity", "pareto"])
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name).rows(spark, data_folder(FOLDER)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_triples_are_never_broadcast(spark):
    df = jobs.triple_affinity.rows(spark, data_folder(FOLDER))
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    # A hash table of all pairs could not spill, and a merge join would shuffle
    # every counted triple.
    assert "Window" in plan and "Join" not in plan and "Broadcast" not in plan


def test_counted_triples_are_not_shuffled(spark):
    plan = _plan(jobs.triple_affinity.rows(spark, data_folder(FOLDER)))
    assert re.search(r"hashpartitioning\(x#", plan) and not re.search(r"hashpartitioning\(x#\d+L, y#", plan)


def test_triples_seen_often_keep_the_counts_of_their_pairs(spark):
    baskets = {"a": [1, 2, 3], "b": [1, 2, 3], "c": [1, 2], "d": [1, 2, 4], "e": [5, 6, 7]}
    dtl = spark.createDataFrame([(t, p) for t, items in baskets.items() for p in items], "tranId string, product_id long")
    got = affinity.triple_affinity_min_count(dtl, min_count=2).select("p1", "p2", "p3", "combo_count", "triple_combo_count")
    pairs = {(1, 2): 4, (1, 3): 2, (2, 3): 2}
    expected = [(*p, ({1, 2, 3} - set(p)).pop(), n, 2) for pair, n in pairs.items() for p in (pair, pair[::-1])]
    assert_same_rows(spark_rows(got), expected, "triples")


def test_triples_are_counted_before_any_shuffle(spark):
    plan = _plan(jobs.triple_affinity.rows(spark, data_folder(FOLDER)))
    key = r"\w+#\d+L?, "
    assert not re.search(rf"hashpartitioning\({key}{key}\w+#", plan)


def test_segments_read_member_values_worked_out_once(spark):
    plan = _plan(jobs.member_segments(spark, data_folder(FOLDER)))
    assert "recency_days" in plan and "tran_dt" not in plan


def test_large_baskets_give_all_their_triples(spark):
    n = 200
    dtl = spark.range(n).select(F.lit("T").alias("tranId"), F.col("id").alias("product_id"))
    assert affinity.basket_distinct_pairs(dtl).count() == n * (n - 1)
    assert affinity.basket_distinct_triples(dtl).count() == n * (n - 1) * (n - 2)


@pytest.mark.parametrize("name", ["seasonality", "pair_affinity_named", "triple_affinity_named"])
def test_reports_of_several_star_tables_read_lines_cleaned_once(spark, name):
    plan = _plan(getattr(jobs, name).rows(spark, data_folder(FOLDER)))
    assert "pos_history" not in plan and "start:string" not in plan and "tran_dt:date" in plan


def test_reports_can_read_a_stored_star(spark):
    root = f"{tempfile.mkdtemp(prefix='tillroll-test-')}/star"
    jobs.publish_star(spark, data_folder(FOLDER), sinks.FolderSink(root))
    for name in ("trip_count", "seasonality"):
        report = getattr(jobs, name)
        stored = report.rows(spark, "no such folder", stored_star=root)
        assert_same_rows(spark_rows(stored), spark_rows(report(spark, data_folder(FOLDER))), name)


def test_sorted_steps_are_sorted(spark):
    trips = [(r["member_id"], r["year"]) for r in steps.sort_ascending(spark, data_folder(FOLDER)).collect()]
    sold = [(-r["total_sale"], r["product_id"], r["year"]) for r in steps.sort_descending(spark, data_folder(FOLDER)).collect()]
    assert trips == sorted(trips) and sold == sorted(sold)


def test_top_partners_are_limited_before_the_shuffle(spark):
    plan = _plan(jobs.top_pairs_per_product(spark, data_folder(FOLDER)))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("closest", [3, 50])
def test_offers_match_all_scores(spark, tmp_path, monkeypatch, closest):
    monkeypatch.setattr(affinity, "CLOSEST_PARTNERS", closest)
    built, sink = jobs.history_star(spark, data_folder(FOLDER)), sinks.FolderSink(str(tmp_path))
    sink.write(affinity.pair_affinity(built.tran_dtl), "pairs")
    pairs = sink.read(spark, "pairs")
    partners, baskets, visits = {}, {}, {}
    for r in pairs.collect():
        partners.setdefault(r["product1"], []).append((r["product2"], round(1000 * r["affinity_score"])))
    for r in built.tran_dtl.collect():
        baskets.setdefault(r["tranId"], set()).add(r["product_id"])
    for r in built.tran_hdr.collect():
        visits.setdefault(r["member_id"], []).append((r["tran_dt"], r["tranId"]))
    expected = []
    for member, trips in visits.items():
        bought, scores = set().union(*(baskets[t] for day, t in trips if day == max(trips)[0])), {}
        for partner, score in (p for b in bought for p in partners.get(b, []) if p[0] not in bought):
            scores[partner] = scores.get(partner, 0) + score
        best = sorted(scores, key=lambda p: (-scores[p], p))[:5]
        expected += [(member, i + 1, p, scores[p] / 1000) for i, p in enumerate(best)]
    got = affinity.next_visit_offers(built.tran_hdr, built.tran_dtl, built.product, pairs)
    assert_same_rows(spark_rows(got.select("member_id", "offer_rank", "product_id", "score")), expected, "offers")


def test_offers_shuffle_no_sets_of_products_with_each_partner(spark):
    plan = _plan(jobs.next_visit_offers(spark, data_folder(FOLDER)))
    assert not re.search(r"hashpartitioning\(bought#\d+, product", plan)


def test_summed_detail_is_shuffled_before_it_is_added_up(spark):
    """So no task holds the lines of a whole file split, and Spark doesn't merge
    the partitions that hold them."""
    day = datetime.date(2024, 1, 2)
    lines = spark.createDataFrame(
        [("t1", 7, 2, day), ("t1", 7, 3, day), ("t1", 8, 1, day), ("t2", 7, 4, day)],
        "tranId string, product_id bigint, qty int, tran_dt date",
    ).withColumn("amt", F.col("qty").cast("decimal(18,2)"))
    summed = star.build_tran_dtl_summed(lines)
    plan = summed._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]
    assert "REPARTITION_BY_NUM" in plan
    rows = {(r["tranId"], r["product_id"]): (r["qty"], r["amt"]) for r in summed.collect()}
    assert rows == {("t1", 7): (5, 5), ("t1", 8): (1, 1), ("t2", 7): (4, 4)}
