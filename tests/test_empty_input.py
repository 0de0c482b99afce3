"""An empty history gives empty reports with their usual columns."""

import pytest

from tillroll.operators import affinity, clean, members, sales, star
from tillroll.plans.publish import report_tables
from tillroll.schemas import RAW_SCHEMA


@pytest.fixture(scope="module")
def empty_star(spark):
    return star.build_star(clean.clean_lines(spark.createDataFrame([], RAW_SCHEMA)))


def test_nine_reports_are_empty(empty_star):
    s = empty_star
    for name, df in report_tables(s.tran_hdr, s.tran_dtl, s.product).items():
        assert df.count() == 0, name
        assert df.columns, name


def test_other_reports_are_empty(empty_star):
    s = empty_star
    for df in [
        sales.pareto_head_80(s.tran_dtl, s.product),
        sales.pareto_by_year(s.tran_dtl, s.product),
        sales.basket_size_histogram(s.tran_dtl),
        members.cohort_retention(s.tran_hdr),
        affinity.pair_support_lift(s.tran_dtl),
        affinity.triple_affinity_min_count(s.tran_dtl),
    ]:
        assert df.count() == 0
