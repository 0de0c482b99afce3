"""A twelve-line history with hand-computed answers for cleaning, the star
schema and the nine reports.  It holds a product repeated in a basket, a
sub-cent price, an ISO date and a missing first name (all made up for the
test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import affinity, clean, ingest, members, sales, star
from tillroll.schemas import RAW_SCHEMA

LINES = [
    ("01-01-2022", "T1", "milk", "dairy", "north", "2", "2.50", "ann", "lee", "1001", "1", "1"),
    ("01-01-2022", "T1", "bread", "bakery", "north", "1", "2.00", "ann", "lee", "1001", "2", "1"),
    ("01-01-2022", "T1", "eggs", "dairy", "north", "1", "5.00", "ann", "lee", "1001", "3", "1"),
    ("01-01-2022", "T2", "milk", "dairy", "south", "1", "2.50", "ann", "lee", "1001", "1", "2"),
    ("01-01-2022", "T2", "milk", "dairy", "south", "3", "2.50", "ann", "lee", "1001", "1", "2"),
    ("01-01-2022", "T2", "bread", "bakery", "south", "4", "2.00", "ann", "lee", "1001", "2", "2"),
    ("11-02-2022", "T3", "milk", "dairy", "north", "1", "2.50", "ann", "lee", "1001", "1", "1"),
    ("31-12-2022", "T4", "tea", "drinks", "south", "1", "0.125", "BO", "o'neil", "1002", "4", "2"),
    ("02-01-2023", "T5", "eggs", "dairy", "south", "3", "5.00", "BO", "o'neil", "1002", "3", "2"),
    ("05-01-2023", "T6", "bread", "bakery", "north", "1", "2.00", "mary-jo", "fox", "1003", "2", "1"),
    ("06-01-2023", "T7", "milk", "dairy", "north", "1", "2.50", None, "fox", "1003", "1", "1"),
    ("2023-01-07", "T8", "milk", "dairy", "north", "1", "2.50", "mary-jo", "fox", "1003", "1", "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, RAW_SCHEMA)


@pytest.fixture(scope="module")
def lines(raw):
    return clean.clean_lines(raw).cache()


@pytest.fixture(scope="module")
def built(lines):
    return star.build_star(lines)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_clean_lines(lines):
    assert lines.count() == 10
    assert lines.agg(F.sum("amt")).first()[0] == Decimal("49.62")
    assert rows(lines.where("tranId = 'T4'"), "amt") == [(Decimal("0.12"),)]
    names = {r[0] for r in lines.select("member_name").distinct().collect()}
    assert names == {"Ann Lee", "Bo O'neil", "Mary-jo Fox"}


def test_clean_rejects_complete_the_lines(raw, lines):
    rejects = clean.clean_rejects(raw)
    assert rows(rejects, "tranId", "reason") == [("T7", "null_field"), ("T8", "bad_date")]
    assert rejects.count() + lines.count() == raw.count()


def test_star(built, lines):
    assert built.tran_hdr.count() == 6
    assert built.tran_dtl.count() == 9
    assert built.member.count() == 3
    assert built.product.count() == 4
    assert built.tran_dtl.agg(F.sum("amt")).first()[0] == Decimal("42.12")
    assert rows(built.tran_dtl.where("tranId = 'T2' AND product_id = 1"), "qty") == [(1,)]
    summed = star.build_tran_dtl_summed(lines)
    assert summed.agg(F.sum("amt")).first()[0] == Decimal("49.62")
    assert rows(built.member.where("member_id = 1001"), "store_name") == [("North",)]


def test_history_mark(raw):
    assert ingest.history_mark(raw).first()["mark"] == dt.date(2023, 1, 5)


def test_trip_count(built):
    assert rows(members.trip_count(built.tran_hdr), "member_id", "year", "trip_count") == [
        (1001, 2022, 3), (1002, 2022, 1), (1002, 2023, 1), (1003, 2023, 1)]


def test_member_tiers(built):
    got = rows(members.member_tiers(built.tran_hdr), "member_id", "yearly_trip_count", "membership",
               "member_discount")
    assert got == [(1001, 3, "Bronze", "No_discount"), (1002, 2, "Bronze", "No_discount"),
                   (1003, 1, "Bronze", "No_discount")]


def test_interpurchase_intervals(built):
    got = rows(members.interpurchase_intervals(built.tran_hdr), "member_id", "interpurchase_interval",
               "average_interpurchase_interval")
    assert got == [(1001, 0, 20.5), (1001, 41, 20.5), (1002, 2, 2.0)]


def test_seasonality(built):
    got = rows(sales.seasonality(built.tran_dtl, built.product), "product_id", "year", "month",
               "monthly_sale", "avg_monthly_Sale", "seasonality_index")
    d = Decimal
    assert got == [
        (1, 2022, 1, d("7.50"), 5.0, 1.5), (1, 2022, 2, d("2.50"), 5.0, 0.5),
        (2, 2022, 1, d("10.00"), 10.0, 1.0), (2, 2023, 1, d("2.00"), 2.0, 1.0),
        (3, 2022, 1, d("5.00"), 5.0, 1.0), (3, 2023, 1, d("15.00"), 15.0, 1.0),
        (4, 2022, 12, d("0.12"), 0.12, 1.0),
    ]


def test_pair_affinity(built):
    got = rows(affinity.pair_affinity(built.tran_dtl), "combination_pair", "combo_count",
               "product1_count", "affinity_score")
    assert got == [("1_2", 2, 3, 0.667), ("1_3", 1, 3, 0.333), ("2_1", 2, 3, 0.667),
                   ("2_3", 1, 3, 0.333), ("3_1", 1, 2, 0.5), ("3_2", 1, 2, 0.5)]
    named = rows(affinity.pair_affinity_named(built.tran_dtl, built.product), "combination_pair",
                 "affinity_score")
    assert named[0] == ("bread_eggs", 0.333)
    assert len(named) == 6


def test_triple_affinity(built):
    got = rows(affinity.triple_affinity(built.tran_dtl), "combination_pair_3", "combo_count",
               "triple_combo_count", "Affinity_score")
    assert got == [("1_2_3", 2, 1, 0.5), ("1_3_2", 1, 1, 1.0), ("2_1_3", 2, 1, 0.5),
                   ("2_3_1", 1, 1, 1.0), ("3_1_2", 1, 1, 1.0), ("3_2_1", 1, 1, 1.0)]
    assert affinity.triple_affinity_named(built.tran_dtl, built.product).count() == 6


def test_pareto_shares_totals_between_ties(built):
    got = rows(sales.pareto(built.tran_dtl, built.product), "product_id", "year", "total_sale",
               "cumulative_total", "cumulative_percentage")
    d = Decimal
    assert got == [
        (1, 2022, d("10.00"), d("35.00"), 83.1), (2, 2022, d("10.00"), d("35.00"), 83.1),
        (2, 2023, d("2.00"), d("42.00"), 99.72), (3, 2022, d("5.00"), d("40.00"), 94.97),
        (3, 2023, d("15.00"), d("15.00"), 35.61), (4, 2022, d("0.12"), d("42.12"), 100.0),
    ]
