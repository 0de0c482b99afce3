"""Repairing raw sale lines that cleaning rejects.

A line lacks little, as a rule: its basket's other lines know the day, the
member and the store, and the lists know names and prices.  Only what is
missing is filled in; a value that can be read never changes.
"""

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first, parse_iso
from tillroll.functions.numbers import decimal_number, whole_number
from tillroll.schemas import RAW_FIELDS
from tillroll.sources.lists import MEMBER_ID_OFFSET

BASKET_FIELDS = ["tran_dt", "member_id", "store_id"]


def agreed_values(lines, baskets):
    """For each of ``baskets`` (``tranId``), the day, member and store that all
    its cleaned lines have in common; null where they differ."""
    own = lines.join(baskets.select("tranId").distinct(), "tranId", "left_semi").groupBy("tranId")
    return own.agg(*(F.when(F.min(c) == F.max(c), F.min(c)).alias(f"basket_{c}") for c in BASKET_FIELDS))


def fill_gaps(rejects, lines, member_list, product_list, store_list):
    """``rejects`` in the twelve raw fields, with missing values filled in.

    A value is missing if it is null or can't be read.  Days written as
    ``yyyy-MM-dd`` are read.  A missing day, member or store is taken from the
    basket, if its cleaned ``lines`` agree; product details, store name and
    member names then come from the lists.  Lines of unknown baskets or
    products keep their gaps."""
    day = F.coalesce(parse_day_first("start"), parse_iso("start"), F.col("basket_tran_dt"))
    # Ids stay as text where they can be read; lists are looked up by number.
    filled = rejects.select(*RAW_FIELDS).join(agreed_values(lines, rejects), "tranId", "left").withColumns({
        "start": F.date_format(day, "dd-MM-yyyy"),
        "member_id": F.coalesce(whole_number("member_id"), "basket_member_id"),
        "store_id": F.coalesce(whole_number("store_id"), "basket_store_id"),
        "product_key": whole_number("product_id"),
        "price": F.when(decimal_number("price").isNotNull(), F.col("price")),
    })
    products = product_list.select(
        F.col("line_no").alias("product_key"), *(F.col(c).alias(f"list_{c}") for c in ("description", "category", "price"))
    )
    stores = store_list.select("store_id", F.col("store_name").alias("list_store_name"))
    members = member_list.select(
        (F.col("line_no") + MEMBER_ID_OFFSET).alias("member_id"), *(F.col(c).alias(f"list_{c}") for c in ("fs_name", "ls_name"))
    )
    known = filled.join(products, "product_key", "left").join(stores, "store_id", "left").join(members, "member_id", "left")
    listed = ("description", "category", "price", "store_name", "fs_name", "ls_name")
    known = known.withColumns({c: F.coalesce(c, f"list_{c}") for c in listed})
    return known.select(*(F.col(c).cast("string").alias(c) for c in RAW_FIELDS))
