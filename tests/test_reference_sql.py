"""Every job that has a DuckDB reference statement returns the same rows as
that statement, on the sf0.01 tables and on the small table set with nulls,
repeated rows and repeated keys."""

import tempfile

import pytest

from tillroll import jobs, steps
from tillroll.operators import reference_sql
from tests.compare import assert_same_in_duckdb
from tests.conftest import data_folder, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-ref-")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, scratch, name, folder):
    path = data_folder(folder)
    job = getattr(jobs, name, None) or getattr(steps, name)
    assert_same_in_duckdb(duck(path), job(spark, path), reference_sql.statement(name), scratch,
                          f"{name}@{folder}")
