"""Repeated raw lines, and the distinct ones, from lines made up for the test."""

from collections import Counter

import pytest

from tillroll import jobs, steps
from tillroll.schemas import RAW_FIELDS, RAW_SCHEMA

REST = ["x"] * (len(RAW_FIELDS) - 2)
# Nulls don't count in a hash, so the two lines with one null share theirs.
LINES = [("a", "b", *REST)] * 3 + [("A", "b", *REST), ("c", None, *REST), (None, "c", *REST)] + [(None,) * len(RAW_FIELDS)] * 2


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(LINES, RAW_SCHEMA).write.parquet(f"{tmp_path}/pos_history.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("most", [0, jobs.MOST_HASHES])
def test_distinct_lines(spark, folder, monkeypatch, most):
    monkeypatch.setattr(jobs, "MOST_HASHES", most)
    assert Counter(map(tuple, steps.distinct_rows(spark, folder).collect())) == Counter(set(LINES))


@pytest.mark.parametrize("most", [0, jobs.MOST_HASHES])
def test_repeated_lines(spark, folder, monkeypatch, most):
    monkeypatch.setattr(jobs, "MOST_HASHES", most)
    found = {tuple(r)[:-1]: r["copies"] for r in jobs.duplicate_raw_lines(spark, folder).collect()}
    assert found == {LINES[0]: 3, LINES[-1]: 2}
