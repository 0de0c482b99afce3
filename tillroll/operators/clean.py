"""Cleaning raw sale lines.

Raw lines are twelve text columns.  Cleaning parses the day strictly as
``dd-MM-yyyy``, types ids and quantities, computes the line amount, title-cases
names, and drops every row that still has a null.  It never trims, deduplicates
or range-checks: repeated lines stay repeated, and returns (negative
quantities) are kept.  All of it runs in the scan's stage: one typed row per
line, then a null filter, with no shuffle.
"""

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.functions.numbers import decimal_number, whole_number
from tillroll.functions.text import title_case
from tillroll.schemas import AMOUNT_TYPE, CLEAN_FIELDS, RAW_FIELDS

NUMBER_FIELDS = ["qty", "price", "member_id", "product_id", "store_id"]


def _typed_columns():
    qty = whole_number("qty", "int")
    price = decimal_number("price")
    amt = F.bround(qty * price, 2).try_cast(AMOUNT_TYPE)
    return {
        "tran_dt": parse_day_first("start"),
        "tranId": F.col("tranId"),
        "description": F.col("description"),
        "category": F.col("category"),
        "store_name": title_case("store_name"),
        "qty": qty,
        "price": price,
        "fs_name": title_case("fs_name"),
        "ls_name": title_case("ls_name"),
        "member_id": whole_number("member_id"),
        "product_id": whole_number("product_id"),
        "store_id": whole_number("store_id"),
        "member_name": title_case(F.concat(F.col("fs_name"), F.lit(" "), F.col("ls_name"))),
        "amt": amt,
    }


def clean_lines(raw):
    """Cleaned sale lines: ``tran_dt, tranId, description, category,
    store_name, qty, price, fs_name, ls_name, member_id, product_id,
    store_id, member_name, amt``.

    ``amt`` is ``qty * price`` rounded half to even to two places.  Empty
    strings are values, not nulls."""
    typed = _typed_columns()
    row = F.struct(*[typed[name].alias(name) for name in CLEAN_FIELDS])
    # Catalyst pushes a null filter below a projection by inlining the
    # projected expressions, which would parse every field twice.  Producing
    # the typed row through a generator keeps the filter above it, so each
    # field is parsed once.
    return raw.select(F.inline(F.array(row))).dropna(how="any")


def clean_rejects(raw):
    """The raw lines that ``clean_lines`` drops, unchanged, with the first
    reason: ``null_field``, ``bad_date`` or ``bad_number``."""
    typed = _typed_columns()
    any_null = F.lit(False)
    for name in RAW_FIELDS:
        any_null = any_null | F.col(name).isNull()
    bad_number = F.lit(False)
    for name in NUMBER_FIELDS + ["amt"]:
        bad_number = bad_number | typed[name].isNull()
    reason = (
        F.when(any_null, F.lit("null_field"))
        .when(typed["tran_dt"].isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    return raw.select(*RAW_FIELDS, reason.alias("reason")).where(F.col("reason").isNotNull())
