"""Loading sale lines of days that the history has closed already.

The catch-up only adds days after the history's mark, so a scan that arrives
later than that is skipped.  Late lines are added as a union of multisets: each
distinct line ends up as often as in whichever side holds it more often.  So a
line that the history has already isn't added again, and a second run adds
nothing.
"""

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.operators.clean import clean_lines
from tillroll.operators.ingest import complete_rows
from tillroll.operators.sales import daily_store_baskets
from tillroll.operators.star import build_tran_dtl, build_tran_hdr
from tillroll.schemas import RAW_FIELDS, SUM_TYPE


def late_lines(enriched, mark):
    """Complete feed lines dated on or before ``mark``; none without a mark."""
    return complete_rows(enriched).where(parse_day_first("start") <= F.lit(mark).cast("date"))


def missing_lines(history, lines):
    """The copies of ``lines`` that ``history`` lacks."""
    wanted = lines.groupBy(*RAW_FIELDS).agg(F.count("*").alias("wanted"))
    # Only the baskets of these lines are read from the history.
    near = complete_rows(history).join(wanted.select("tranId").distinct(), "tranId", "left_semi")
    held = near.groupBy(*RAW_FIELDS).agg(F.count("*").alias("held"))
    missing = F.col("wanted") - F.coalesce("held", F.lit(0))
    lacking = wanted.join(held, RAW_FIELDS, "left").withColumn("missing", missing).where("missing > 0")
    return lacking.select(*RAW_FIELDS, F.explode(F.sequence(F.lit(1), "missing"))).select(*RAW_FIELDS)


def _store_days(lines, added, suffix):
    """Baskets and sales of the store days that the baskets of ``added`` lines
    can change."""
    changed = lines.join(added.select("tranId").distinct(), "tranId", "left_semi")
    days = changed.select("tran_dt").union(added.select("tran_dt")).distinct()
    # Whole baskets, as a basket's day is that of its first line.
    baskets = lines.join(days, "tran_dt", "left_semi").select("tranId").distinct()
    own = lines.join(baskets, "tranId", "left_semi")
    daily = daily_store_baskets(build_tran_hdr(own), build_tran_dtl(own)).join(days, "tran_dt", "left_semi")
    return daily.select("store_id", "tran_dt", *(F.col(c).alias(f"{c}_{suffix}") for c in ("baskets", "sales")))


def changed_store_days(before, after, added):
    """Store days whose baskets or sales differ between two histories, of which
    ``after`` has the lines ``added`` as well: ``store_id, tran_dt,
    baskets_before, baskets_after, sales_before, sales_after``."""
    after, added = clean_lines(after), clean_lines(added)
    old, new = _store_days(clean_lines(before), added, "before"), _store_days(after, added, "after")
    both = old.join(new, ["store_id", "tran_dt"], "full")
    zero = {"baskets": F.lit(0).cast("bigint"), "sales": F.lit(0).cast(SUM_TYPE)}
    values = [F.coalesce(f"{c}_{when}", zero[c]).alias(f"{c}_{when}") for c in zero for when in ("before", "after")]
    return both.select("store_id", "tran_dt", *values).where("baskets_before <> baskets_after or sales_before <> sales_after")
