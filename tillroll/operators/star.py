"""The star schema: two facts and two dimensions built from cleaned lines.

Each table keeps one row per key.  When lines of a key disagree, the row
whose tuple of ordering columns is smallest wins, so the result never depends
on partitioning or file order.  ``min(struct(...))`` is a decomposable
aggregate: Spark computes it partially before the shuffle, so a hot key (a
shared house card) never gathers its raw lines in one task.
"""

from collections import namedtuple

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.schemas import SUM_TYPE

Star = namedtuple("Star", ["tran_hdr", "tran_dtl", "member", "product"])


def _smallest(df, keys, order, outputs):
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in outputs])


def build_tran_hdr(lines):
    """One row per basket (``tranId``): ``tranId, store_id, member_id, tran_dt``
    from the basket's line with the smallest ``(tran_dt, store_id, member_id)``."""
    order = ["tran_dt", "store_id", "member_id"]
    return _smallest(lines, ["tranId"], order, ["store_id", "member_id", "tran_dt"])


def build_tran_dtl(lines):
    """One row per basket and product: ``tranId, product_id, qty, amt,
    tran_dt`` from the pair's line with the smallest ``(qty, amt, tran_dt)``.
    A product repeated in a basket keeps one line; the others are dropped."""
    order = ["qty", "amt", "tran_dt"]
    return _smallest(lines, ["tranId", "product_id"], order, order)


def build_tran_dtl_summed(lines):
    """Basket detail that adds up repeated products instead of dropping them:
    ``qty`` and ``amt`` are sums over all of the pair's lines, ``tran_dt`` the
    earliest day.  Total ``amt`` equals the total over the lines.

    Few lines share basket and product, so adding them up before the shuffle
    would hold all lines of a file split in memory and save next to nothing: the
    lines are dealt out by basket first.  Spark must not merge these partitions,
    as a task holds all rows of its own."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.select("tranId", "product_id", "qty", "amt", "tran_dt").repartition(parts, "tranId")
    return dealt.groupBy("tranId", "product_id").agg(
        F.sum("qty").cast("bigint").alias("qty"),
        F.sum("amt").cast(SUM_TYPE).alias("amt"),
        F.min("tran_dt").alias("tran_dt"),
    )


def build_member_dim(lines):
    """One row per member seen in the lines: ``member_id, fs_name, ls_name,
    store_name`` from the member's line with the smallest
    ``(tran_dt, tranId, fs_name, ls_name, store_name)``."""
    order = ["tran_dt", "tranId", "fs_name", "ls_name", "store_name"]
    return _smallest(lines, ["member_id"], order, ["fs_name", "ls_name", "store_name"])


def build_product_dim(lines):
    """One row per product seen in the lines, including products missing from
    the product list: ``product_id, description, category, price`` from the
    product's line with the smallest ``(tran_dt, tranId, description, category,
    price)``.  Products sharing a description stay separate rows."""
    order = ["tran_dt", "tranId", "description", "category", "price"]
    return _smallest(lines, ["product_id"], order, ["description", "category", "price"])


def product_versions(lines):
    """Every version of a product with the days it held: ``product_id,
    version, description, category, price, valid_from, valid_to``.

    A day's version is that of its line with the smallest ``(tranId,
    description, category, price)``; days without a line continue the one
    before.  ``version`` counts from 1, a version that returns gets a new row,
    and the last row's ``valid_to`` is null."""
    fields = ["description", "category", "price"]
    # A row per product and day, so that a product's window is bounded by the calendar.
    daily = _smallest(lines, ["product_id", "tran_dt"], ["tranId", *fields], fields)
    by_day = Window.partitionBy("product_id").orderBy("tran_dt")
    now, before = F.struct(*fields), F.lag(F.struct(*fields)).over(by_day)
    changes = daily.withColumn("changed", before.isNull() | (now != before)).where("changed")
    return changes.select(
        "product_id", F.row_number().over(by_day).alias("version"), *fields, F.col("tran_dt").alias("valid_from"),
        F.date_sub(F.lead("tran_dt").over(by_day), 1).alias("valid_to"),
    )


def basket_partitioned(lines):
    """Cleaned lines hash-partitioned by basket id.  Every star table and
    every join between the facts is keyed by ``tranId`` or can aggregate
    partially from these partitions, so one shuffle of the lines serves all
    of them.  A basket holds few lines, so no partition is hot."""
    return lines.repartition("tranId")


def build_star(lines, co_partition=False):
    """All four star tables from cleaned lines.

    With ``co_partition`` the lines are first shuffled once by ``tranId``:
    ``tran_hdr`` and ``tran_dtl`` then need no further shuffle and joins
    between them on ``tranId`` are shuffle-free.  Use it when ``lines`` is a
    stored or persisted table; over a lazily cleaned source each table would
    still prune and shuffle the lines on its own."""
    if co_partition:
        lines = basket_partitioned(lines)
    return Star(
        tran_hdr=build_tran_hdr(lines),
        tran_dtl=build_tran_dtl(lines),
        member=build_member_dim(lines),
        product=build_product_dim(lines),
    )
