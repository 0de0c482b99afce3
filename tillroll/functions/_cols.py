from pyspark.sql import Column, functions as F


def as_col(c):
    """Accept a column name or a Column."""
    return c if isinstance(c, Column) else F.col(c)
