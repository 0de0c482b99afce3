"""Removing the names and ids of members who no longer shop.

Sales stay as they are: a value that is missing or can't be read is left so,
since filling it in would turn a line that cleaning rejects into a sale.
"""

from pyspark.sql import functions as F

from tillroll.functions.numbers import whole_number
from tillroll.schemas import RAW_FIELDS
from tillroll.sources.lists import MEMBER_ID_OFFSET

ANONYMOUS = {"fs_name": "anonymous", "ls_name": "member"}


def active_members(lines, cutoff):
    """``member`` for each member with a cleaned line on or after ``cutoff``."""
    recent = lines.where(F.col("tran_dt") >= F.lit(cutoff).cast("date"))
    return recent.select(F.col("member_id").alias("member")).distinct()


def without_names(rows, unless):
    """``rows`` with other names, where there are any, unless column ``unless``
    is set."""
    hidden = {c: F.when(F.col(unless).isNotNull() | F.col(c).isNull(), F.col(c)).otherwise(name) for c, name in ANONYMOUS.items()}
    return rows.withColumns(hidden)


def anonymise_lines(raw, active):
    """``raw`` without the names and ids of members who aren't ``active``.

    A line whose member id can't be read is made anonymous as well, unless its
    basket has a line of an active member."""
    rows = raw.select(*RAW_FIELDS, whole_number("member_id").alias("member"))
    known, unknown = rows.where("member IS NOT NULL"), rows.where("member IS NULL").drop("member")
    known = known.join(active.withColumn("active", F.lit(True)), "member", "left")
    known = without_names(known, "active").withColumn("member_id", F.when(F.col("active"), F.col("member_id")).otherwise("0"))
    # Few lines lack an id, so few baskets are looked up.
    baskets = rows.join(unknown.select("tranId").distinct(), "tranId", "left_semi").join(active, "member", "left_semi")
    unknown = unknown.join(baskets.select("tranId").distinct().withColumn("active", F.lit(True)), "tranId", "left")
    return known.select(*RAW_FIELDS).union(without_names(unknown, "active").select(*RAW_FIELDS))


def anonymise_list(names, raw, active):
    """The member list ``names`` (``line_no, fs_name, ls_name``) without the
    names of members who have lines in ``raw`` but aren't ``active``.  Every
    record keeps its number, and members without lines their names."""
    seen = raw.select(whole_number("member_id").alias("member")).where("member IS NOT NULL").distinct()
    lapsed = seen.join(active, "member", "left_anti").select((F.col("member") - MEMBER_ID_OFFSET).alias("line_no"), F.lit(True).alias("lapsed"))
    rows = names.join(lapsed, "line_no", "left").withColumn("kept", F.when(F.col("lapsed").isNull(), True))
    return without_names(rows, "kept").select(*names.columns)
