"""Mended baskets, anonymous members, and product versions."""

import datetime
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_folder
from tillroll import jobs
from tillroll.operators import clean, privacy, sales, star
from tillroll.plans.publish import REPORT_TABLES, STAR_TABLES, star_tables
from tillroll.plans.sinks import FolderSink
from tillroll.schemas import RAW_FIELDS, RAW_SCHEMA


def raw_lines(spark, changes):
    """Complete made-up lines that differ in the given fields."""
    line = dict(zip(RAW_FIELDS, ["05-01-2023", "b", "tea", "drinks", "north", "1", "2.5", "ann", "lee", "1001", "1", "1"]))
    return spark.createDataFrame([tuple({**line, **c}.values()) for c in changes], RAW_SCHEMA)


@pytest.fixture(scope="module")
def anonymous(spark):
    folder, sink = data_folder("odd"), FolderSink(tempfile.mkdtemp(prefix="tillroll-test-"))
    return folder, sink, jobs.anonymise_lapsed_members(spark, folder, "2023-01-01", sink)


def test_anonymous_history_keeps_its_sales(spark, anonymous):
    folder, _, history = anonymous
    monthly = lambda raw: [r[:5] for r in spark_rows(_monthly(raw))]
    before = monthly(jobs.raw_history(spark, folder))
    assert before
    assert_same_rows(monthly(history), before, "monthly sales")


def _monthly(raw):
    lines = clean.clean_lines(raw)
    return sales.store_monthly_sales(star.build_tran_hdr(lines), star.build_tran_dtl(lines))


def test_anonymising_again_changes_nothing(spark, anonymous):
    _, sink, history = anonymous
    active = privacy.active_members(clean.clean_lines(history), "2023-01-01")
    assert_same_rows(spark_rows(privacy.anonymise_lines(history, active)), spark_rows(history), "history")
    names = sink.read(spark, "shopper_names")
    assert_same_rows(spark_rows(privacy.anonymise_list(names, history, active)), spark_rows(names), "member list")


def test_member_list_loses_the_names_of_lapsed_members_only(spark, anonymous):
    folder, sink, history = anonymous
    names = jobs.read_table(spark, folder, "shopper_names")
    ids = lambda rows: {int(float(r[0])) for r in rows.select("member_id").where(r"member_id rlike '^[0-9]+([.]0+)?$'").distinct().collect()}
    lapsed = ids(jobs.raw_history(spark, folder)) - ids(history)
    assert lapsed
    hide = lambda value, name: None if value is None else name
    expected = [(n, hide(f, "anonymous"), hide(l, "member")) if n is not None and n + 1000 in lapsed else (n, f, l)
                for n, f, l in names.select("line_no", "fs_name", "ls_name").collect()]
    found = sink.read(spark, "shopper_names").select("line_no", "fs_name", "ls_name")
    assert_same_rows(spark_rows(found), expected, "member list")
    assert sink.read(spark, "member").where(F.col("member_id").isin(sorted(lapsed - {0}))).count() == 0


def test_lines_without_an_id_follow_their_basket(spark):
    rows = [{"tranId": "a"}, {"tranId": "a", "member_id": "x"}, {"tranId": "b", "member_id": None}, {"tranId": None, "member_id": "?"},
            {"tranId": "c", "member_id": "1002.0", "fs_name": None}]
    raw = raw_lines(spark, [{**r, "qty": str(n)} for n, r in enumerate(rows)])
    found = privacy.anonymise_lines(raw, spark.createDataFrame([(1001,)], "member long")).collect()
    found = [tuple(r[c] for c in ("fs_name", "ls_name", "member_id")) for r in sorted(found, key=lambda r: r["qty"])]
    assert found == [("ann", "lee", "1001"), ("ann", "lee", "x"), ("anonymous", "member", None), ("anonymous", "member", "?"), (None, "member", "0")]


def brute_versions(lines):
    days = defaultdict(dict)
    for r in lines:
        value = (r["tranId"], r["description"], r["category"], r["price"])
        own = days[r["product_id"]]
        own[r["tran_dt"]] = min(own.get(r["tran_dt"], value), value)
    for product, own in days.items():
        runs = []
        for day in sorted(own):
            if not runs or runs[-1][0] != own[day][1:]:
                runs.append((own[day][1:], day))
        ends = [day - datetime.timedelta(days=1) for _, day in runs[1:]] + [None]
        yield from ((product, n, *run[0], run[1], end) for n, (run, end) in enumerate(zip(runs, ends), 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_versions_match_a_walk_over_the_days(spark, folder):
    found = spark_rows(jobs.product_versions(spark, data_folder(folder)))
    lines = clean.clean_lines(jobs.archive_and_history(spark, data_folder(folder)))
    assert_same_rows(found, list(brute_versions(lines.collect())), "versions")
    first = [(r[0], *r[2:5]) for r in found if r[1] == 1]
    assert_same_rows(first, spark_rows(star.build_product_dim(lines)), "first versions")
    assert any(r[1] > 1 for r in found)


def test_a_returning_version_gets_a_new_row(spark):
    prices = ["2.5", "2.50", "3", "2.5"]
    raw = raw_lines(spark, [{"start": f"0{day}-01-2023", "tranId": str(day), "price": p} for day, p in enumerate(prices, 1)])
    found = star.product_versions(clean.clean_lines(raw)).orderBy("version").collect()
    assert [(r["version"], float(r["price"]), r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found] == [
        (1, 2.5, 1, 2), (2, 3, 3, 3), (3, 2.5, 4, None)]
