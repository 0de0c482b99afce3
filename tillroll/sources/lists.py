"""The member name list and the product list.

Both files are keyless; a member's id is 1000 plus its 1-based line number
and a product's id is its line number.  ``number_records`` gives a file's records
these numbers; tables that carry the line number as ``line_no`` are loaded by it.
Numbering never depends on names or on how Spark splits a file.
"""

from pyspark.sql import Window, functions as F

from tillroll.functions.numbers import decimal_number
from tillroll.sources.raw_csv import CSV_OPTIONS

MEMBER_ID_OFFSET = 1000


def number_records(spark, path, offset=0):
    """The records of a CSV file with a header, numbered by their position in
    the file: ``id`` (from ``offset`` + 1) and ``fields``, their texts in file
    order, with null for an empty field.  Several files count in the order of
    their names."""
    records = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    texts = F.array(*(F.when(records[c] != "", records[c]) for c in records.columns))
    rows = records.select(
        texts.alias("fields"), F.monotonically_increasing_id().alias("at"),
        "_metadata.file_path", "_metadata.file_block_start",
    )
    # One row for each split that a task read: where it begins, in the task's
    # count and in the file's.
    split = ["file_path", "file_block_start"]
    earlier = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy(*split).agg(F.min("at").alias("first"), F.count("*").alias("records"))
    splits = splits.withColumn("before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    place = F.col("at") - F.col("first") + F.col("before") + 1 + offset
    return rows.join(splits, split).select(place.alias("id"), "fields")


def load_member_list(names):
    """``member_id, fs_name, ls_name`` with ``member_id = 1000 + line_no``;
    names are copied unchanged."""
    return names.select(
        (F.col("line_no") + MEMBER_ID_OFFSET).cast("bigint").alias("member_id"),
        "fs_name",
        "ls_name",
    )


def load_product_list(products):
    """``product_id, description, price, category`` with
    ``product_id = line_no`` and the price text as DECIMAL(18,4) (null when it
    is not a plain decimal number).  No row is dropped."""
    return products.select(
        F.col("line_no").cast("bigint").alias("product_id"),
        "description",
        decimal_number("price").alias("price"),
        "category",
    )
