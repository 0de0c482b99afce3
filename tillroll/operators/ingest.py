"""Keeping the sale-line history up to date from the till feed.

The history is a table of raw (text) sale lines.  Its high-water mark is the
latest sale day among its complete rows.  A catch-up adds the feed's lines
for the days after the mark, up to ``as_of``, so a rerun adds nothing twice.
All steps are lazy DataFrame plans; the mark is a one-row aggregate used as
a scalar subquery.
"""

from pyspark.sql import Window, functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.schemas import RAW_FIELDS
from tillroll.sources.lists import MEMBER_ID_OFFSET


def complete_rows(raw):
    """Rows with no null in any of the twelve raw columns."""
    return raw.dropna(how="any", subset=RAW_FIELDS)


def history_mark(history):
    """One row, ``mark``: the latest ``dd-MM-yyyy`` day among complete rows;
    null for an empty history or when no day parses."""
    return complete_rows(history).agg(F.max(parse_day_first("start")).alias("mark"))


def pending_days(history, as_of):
    """One row per day ``d`` with mark < d <= as_of (``day``); empty when the
    mark is null or not before ``as_of``."""
    end = F.lit(as_of).cast("date")
    mark = history_mark(history)
    return mark.where(F.col("mark") < end).select(
        F.explode(F.sequence(F.date_add("mark", 1), end)).alias("day")
    )


def append_increment(history, batch):
    """History rows without nulls plus every batch row unchanged (nulls
    included), matched by column name.  Nothing is deduplicated."""
    return complete_rows(history).select(*RAW_FIELDS).unionByName(batch.select(*RAW_FIELDS))


def unique_scans(feed):
    """The till feed with redelivered copies (same ``scan_id``) once."""
    return feed.dropDuplicates(["scan_id"])


def basket_id(day, first_scan_ts, basket_seq):
    """``yyyy-MM-ddTHH-mm-ss-ffffff_<965*seq>_<seq>`` from the sale day, the
    basket's earliest scan time and its number within the day."""
    seq = basket_seq.cast("bigint")
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        F.date_format(first_scan_ts, "HH-mm-ss-SSSSSS"),
        F.lit("_"),
        (seq * 965).cast("string"),
        F.lit("_"),
        seq.cast("string"),
    )


def enrich_feed_lines(feed, member_list, product_list, store_list):
    """Widen id-only till scans into raw sale lines (twelve text columns).

    One row per distinct ``scan_id``.  A basket is one ``basket_seq`` on one
    scan date; its id uses the basket's earliest scan time.  Names, store
    name and product details are looked up; a missing match leaves nulls and
    the row is kept.  ``member_list`` has ``line_no, fs_name, ls_name`` (member
    id = 1000 + line_no), ``product_list`` has ``line_no, description, price,
    category`` (price as text), ``store_list`` has ``store_id, store_name``.
    """
    scans = feed.withColumn("_day", F.to_date("scan_ts"))
    basket = Window.partitionBy("_day", "basket_seq")
    scans = scans.withColumn("_first_ts", F.min("scan_ts").over(basket))
    # Redelivered copies are exact copies, so they sit in the same basket:
    # dropping them by (basket, scan_id) reuses the window's partitioning
    # instead of shuffling the feed a second time by scan_id.
    scans = scans.dropDuplicates(["_day", "basket_seq", "scan_id"])
    names = member_list.select(
        (F.col("line_no") + MEMBER_ID_OFFSET).alias("member_id"), "fs_name", "ls_name"
    )
    products = product_list.select(
        F.col("line_no").alias("product_id"), "description", "category", "price"
    )
    stores = store_list.select("store_id", "store_name")
    wide = scans.join(names, "member_id", "left").join(products, "product_id", "left").join(
        stores, "store_id", "left"
    )
    return wide.select(
        F.date_format("_day", "dd-MM-yyyy").alias("start"),
        basket_id(F.col("_day"), F.col("_first_ts"), F.col("basket_seq")).alias("tranId"),
        "description",
        "category",
        "store_name",
        F.col("qty").cast("string").alias("qty"),
        "price",
        "fs_name",
        "ls_name",
        F.col("member_id").cast("string").alias("member_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("store_id").cast("string").alias("store_id"),
    )


def new_feed_lines(enriched, mark, as_of):
    """Complete enriched lines whose day is after ``mark`` (a date column or
    scalar; null means no mark) and on or before ``as_of``."""
    day = parse_day_first("start")
    end = F.lit(as_of).cast("date")
    after_mark = F.coalesce(day > F.lit(mark), F.lit(True)) if mark is not None else F.lit(True)
    return complete_rows(enriched).where(after_mark & (day <= end))


def catch_up(history, enriched, as_of):
    """The new history: complete history rows plus the complete feed lines for
    the days in (mark, as_of].  Feed lines dated on or before the mark are
    never added; with no mark everything up to ``as_of`` is added; with a mark
    at or after ``as_of`` nothing is."""
    mark = history_mark(history).scalar()
    fresh = new_feed_lines(enriched, mark, as_of)
    return append_increment(history, fresh)
