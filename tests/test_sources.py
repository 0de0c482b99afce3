"""Round trips through the padded export, raw-line CSV, cleaned CSV and JDBC."""

import csv
import io
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import clean
from tillroll.schemas import RAW_SCHEMA
from tillroll.sources import  raw_csv
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_folder

# Made-up raw lines with commas, quotes, leading spaces, accents and nulls.
ODD_LINES = [
    ("01-01-2022", "T1", 'tomato, "heritage" 1kg', "veg", " elmford", "2", "2.50", "ann", "o'neil", "1001.0", "7", "1"),
    ("1-2-2023", "T2", "crème fraîche", None, "ELMFORD", "-1", "1.130", "", "lee", "x", "8", "2"),
    (None, None, None, None, None, None, None, None, None, None, None, None),
    ("2023-01-07", "T3", "a,b,c", "x,y", "north quay ", "10", "3", "MARY-JO", "fox", "1002", "4041", "7"),
]


def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_agrees_with_python_csv(spark, folder):
    path = data_folder(folder)
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{path}/padded_rows.parquet'").fetchall()]
    expected = []
    for line in lines:
        if line.endswith("\r"):
            line = line[:-1]
        parsed = list(csv.reader(io.StringIO(line))) if line else []
        if len(parsed) != 1:
            continue
        fields = parsed[0]
        if len(fields) == 23 and all(fields[i] == "," for i in range(1, 23, 2)):
            expected.append(tuple(None if fields[i] == "" else fields[i] for i in range(0, 23, 2)))
    assert_same_rows(spark_rows(jobs.repaired_padded_rows(spark, path)), expected, folder)


def test_raw_csv_round_trip_keeps_text(spark):
    raw = spark.createDataFrame(ODD_LINES, RAW_SCHEMA)
    out = os.path.join(scratch(), "raw")
    raw_csv.write_csv(raw, out)
    back = raw_csv.read_raw_lines(spark, out)
    expected = [tuple(None if v == "" else v for v in row) for row in ODD_LINES]
    got = [tuple(None if v == "" else v for v in row) for row in spark_rows(back)]
    assert_same_rows(got, expected, "raw csv")


def test_clean_csv_round_trip_keeps_types(spark):
    lines = clean.clean_lines(spark.read.parquet(os.path.join(data_folder("odd"), "pos_history.parquet")))
    out = os.path.join(scratch(), "clean")
    raw_csv.write_csv(lines, out)
    back = raw_csv.read_clean_lines(spark, out)
    assert back.schema == lines.schema
    assert_same_rows(spark_rows(back), spark_rows(lines), "clean csv")


def test_numbers_with_a_line_break_are_no_numbers(spark):
    row = list(ODD_LINES[0])
    row[5] = "2\n"
    assert clean.clean_lines(spark.createDataFrame([tuple(row)], RAW_SCHEMA)).count() == 0


def test_single_file_output(spark):
    out = os.path.join(scratch(), "one")
    raw_csv.write_csv(spark.createDataFrame(ODD_LINES, RAW_SCHEMA), out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1


def test_lists_are_numbered_by_line(spark):
    names = spark.createDataFrame([(1, "ann", "lee"), (2, None, "fox"), (3, "ann", "lee")],
                                  "line_no bigint, fs_name string, ls_name string")
    from tillroll.sources.lists import load_member_list, load_product_list
    assert spark_rows(load_member_list(names)) == [(1001, "ann", "lee"), (1002, None, "fox"), (1003, "ann", "lee")]
    products = spark.createDataFrame([(1, "milk", "3", "dairy"), (2, "tea", "1.130", None), (3, "x", "n/a", "y")],
                                     "line_no bigint, description string, price string, category string")
    got = [(r[0], None if r[2] is None else str(r[2])) for r in load_product_list(products).collect()]
    assert got == [(1, "3.0000"), (2, "1.1300"), (3, None)]
