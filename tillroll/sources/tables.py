"""Loading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Parquet keeps types, so no inference is involved, and Spark prunes columns
and pushes filters into the scan.
"""

import os


def table_path(folder, name):
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark, folder, name):
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
