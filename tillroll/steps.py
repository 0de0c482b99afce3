"""Single relational steps of the pipeline, each as a job over a data folder.

Each job applies one of Spark's built-in steps (projection, renaming, null
filters, joins, aggregates, sorts, string and date functions) to the whole
history, the star tables or the lists, the way the pipeline uses it.  They
are small, runnable examples of the building blocks the reports are made of.
"""

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.dates import parse_day_first
from tillroll.operators import audits, ingest
from tillroll.operators.members import DEFAULT_TIER, DEFAULT_TIERS
from tillroll.schemas import SUM_TYPE
from tillroll.sources.tables import read_table


def project(spark, folder):
    """Detail columns picked from the cleaned lines."""
    return jobs.clean_history(spark, folder).select("tranId", "product_id", "qty", "amt")


def rename(spark, folder):
    """The raw day column renamed to say that it still is text."""
    return jobs.raw_history(spark, folder).withColumnRenamed("start", "tran_text")


def drop_incomplete(spark, folder):
    """Raw lines without a null in any column."""
    return jobs.raw_history(spark, folder).dropna(how="any")


def filter_not_null(spark, folder):
    """Raw lines that carry a member id."""
    return jobs.raw_history(spark, folder).where(F.col("member_id").isNotNull())


def join_fact_dim(spark, folder):
    """Detail rows with their product's description and category (inner
    equi-join on ``product_id``)."""
    s = jobs.history_star(spark, folder)
    return s.tran_dtl.join(s.product.select("product_id", "description", "category"), "product_id")


def agg_grand_total(spark, folder):
    """Total sales of the detail fact: one row."""
    return jobs.history_dtl(spark, folder).agg(F.sum("amt").cast(SUM_TYPE).alias("total_sale"))


def agg_avg(spark, folder):
    """Each member's mean days between baskets: ``member_id, mean_interval``."""
    gaps = jobs.interpurchase_intervals.rows(spark, folder)
    return gaps.groupBy("member_id").agg(F.avg("interpurchase_interval").alias("mean_interval"))


def union_all(spark, folder):
    """All raw lines of the history and of the repaired export, with repeats
    and with incomplete rows."""
    return jobs.raw_history(spark, folder).unionByName(jobs.repaired_padded_rows(spark, folder))


def case_lookup(spark, folder):
    """Each member's discount, looked up from the name of the loyalty tier:
    ``member_id, membership, member_discount``."""
    tiers = jobs.member_tiers.rows(spark, folder).select("member_id", "membership")
    names = {label: discount for _, label, discount in DEFAULT_TIERS} | dict([DEFAULT_TIER])
    discount = None
    for label, value in names.items():
        known = F.col("membership") == label
        discount = F.when(known, value) if discount is None else discount.when(known, value)
    return tiers.withColumn("member_discount", discount)


def distinct_rows(spark, folder):
    """The distinct raw lines."""
    return audits.distinct_raw_lines(jobs.raw_history(spark, folder), jobs.repeated_line_hashes(spark, folder))


def sort_ascending(spark, folder):
    """Trip counts ordered by member and year (a distributed range sort)."""
    return jobs.trip_count.rows(spark, folder).orderBy("member_id", "year")


def sort_descending(spark, folder):
    """Product-years ordered by falling sales."""
    return jobs.pareto.rows(spark, folder).orderBy(F.col("total_sale").desc(), "product_id", "year")


def str_concat_ws(spark, folder):
    """Member display names from the member list; null parts are skipped."""
    names = read_table(spark, folder, "shopper_names")
    return names.select("line_no", F.concat_ws(" ", "fs_name", "ls_name").alias("display_name"))


def str_initcap(spark, folder):
    """Member list names in title case."""
    names = read_table(spark, folder, "shopper_names")
    return names.select("line_no", F.initcap("fs_name").alias("fs_name"), F.initcap("ls_name").alias("ls_name"))


def date_parse(spark, folder):
    """Each distinct raw day text with its strict day-first date (null when
    it is not one)."""
    raw = jobs.raw_history(spark, folder)
    return raw.select("start").distinct().select("start", parse_day_first("start").alias("tran_dt"))


def date_parts(spark, folder):
    """Baskets per calendar year and month."""
    hdr = jobs.history_hdr(spark, folder)
    return hdr.groupBy(F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("baskets")
    )


def assign_basket_ids(spark, folder):
    """One row per till-feed basket (sale day, basket number) with its basket
    id built from the day and the basket's earliest scan time."""
    feed = ingest.unique_scans(read_table(spark, folder, "till_feed"))
    baskets = feed.groupBy(F.to_date("scan_ts").alias("sale_day"), "basket_seq").agg(
        F.min("scan_ts").alias("first_scan")
    )
    return baskets.select(
        "sale_day", "basket_seq",
        ingest.basket_id(F.col("sale_day"), F.col("first_scan"), F.col("basket_seq")).alias("tranId"),
    )
