"""Member reports over the basket header ``tran_hdr``.

Hot members matter here: one shared house card holds about a tenth of all
baskets.  Every report first aggregates to a grain that bounds a member's
rows (per day, per month, per store) before any per-member window, so no
task ever holds a member's raw baskets.
"""

from decimal import Decimal

from pyspark.sql import Window, functions as F

from tillroll.functions.numbers import count_ratio_half_up
from tillroll.functions.text import title_case
from tillroll.schemas import SUM_TYPE

# Loyalty bands: (lowest basket count, membership label, discount label),
# highest band first; counts below the last band get the default labels.
DEFAULT_TIERS = (
    (270, "Platinum", "15%"),
    (250, "Gold", "10%"),
    (230, "silver", "5%"),
)
DEFAULT_TIER = ("Bronze", "No_discount")


def tier_columns(count_col, tiers=DEFAULT_TIERS, default=DEFAULT_TIER):
    """``membership`` and ``member_discount`` columns for a basket count."""
    c = F.col(count_col)
    membership = discount = None
    for floor, label, off in sorted(tiers, key=lambda t: -t[0]):
        if membership is None:
            membership, discount = F.when(c >= floor, label), F.when(c >= floor, off)
        else:
            membership, discount = membership.when(c >= floor, label), discount.when(c >= floor, off)
    if membership is None:
        return F.lit(default[0]).alias("membership"), F.lit(default[1]).alias("member_discount")
    return (
        membership.otherwise(default[0]).alias("membership"),
        discount.otherwise(default[1]).alias("member_discount"),
    )


def trip_count(hdr):
    """Baskets per member and calendar year: ``member_id, year, trip_count``.
    Two baskets on one day are two trips; years without trips have no row."""
    return hdr.groupBy("member_id", F.year("tran_dt").alias("year")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def member_tiers(hdr, tiers=DEFAULT_TIERS, default=DEFAULT_TIER):
    """Loyalty tier from a member's all-time basket count:
    ``member_id, yearly_trip_count, membership, member_discount``."""
    counts = hdr.groupBy("member_id").agg(F.count(F.lit(1)).alias("yearly_trip_count"))
    return counts.select("member_id", "yearly_trip_count", *tier_columns("yearly_trip_count", tiers, default))


def member_year_tiers(hdr, tiers=DEFAULT_TIERS, default=DEFAULT_TIER):
    """Loyalty tier per member and calendar year from that year's baskets:
    ``member_id, year, trips, membership, member_discount``."""
    counts = trip_count(hdr).withColumnRenamed("trip_count", "trips")
    return counts.select("member_id", "year", "trips", *tier_columns("trips", tiers, default))


def member_tier_changes(year_tiers):
    """Member-years whose tier differs from the member's previous active year:
    ``member_id, year, previous_year, previous_membership, membership``."""
    w = Window.partitionBy("member_id").orderBy("year")
    with_prev = year_tiers.select(
        "member_id",
        "year",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("membership").over(w).alias("previous_membership"),
        "membership",
    )
    return with_prev.where(
        F.col("previous_year").isNotNull() & (F.col("previous_membership") != F.col("membership"))
    )


def loyalty_discount_cost(hdr, dtl, tiers=DEFAULT_TIERS, default=DEFAULT_TIER):
    """What the discounts cost per store, month and tier: ``store_id, year,
    month, membership, baskets, sales, discount``.

    A basket gets the discount of the tier that its member's baskets of earlier
    days give, in any store.  ``discount`` is exact."""
    values = dtl.groupBy("tranId").agg(F.sum("amt").alias("amt"))
    daily = hdr.join(values, "tranId").groupBy("member_id", "store_id", "tran_dt").agg(
        F.count("*").alias("baskets"), F.sum("amt").cast(SUM_TYPE).alias("sales")
    )
    earlier = Window.partitionBy("member_id").orderBy(F.unix_date("tran_dt").cast("bigint")).rangeBetween(Window.unboundedPreceding, -1)
    reached = daily.withColumn("reached", F.coalesce(F.sum("baskets").over(earlier), F.lit(0)))
    monthly = reached.select("*", *tier_columns("reached", tiers, default)).groupBy(
        "store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month"), "membership", "member_discount"
    ).agg(F.sum("baskets").alias("baskets"), F.sum("sales").cast(SUM_TYPE).alias("sales"))
    percent = F.coalesce(F.regexp_extract("member_discount", r"\A([0-9]+)%\z", 1).try_cast("int"), F.lit(0))
    discount = F.col("sales") * (percent.cast("decimal(3,0)") * F.lit(Decimal("0.01")))
    return monthly.select(
        "store_id", "year", "month", "membership", "baskets", "sales", discount.cast("decimal(30,4)").alias("discount")
    )


def member_churn_risk(hdr, as_of, multiple=2):
    """Members whose days since their last basket exceed ``multiple`` of their
    own mean interval between baskets, as of ``as_of``: ``member_id,
    last_visit, days_since_last, average_interpurchase_interval``.

    Later baskets don't count, and members with one basket have no interval."""
    day = F.lit(as_of).cast("date")
    visits = hdr.where(F.col("tran_dt") <= day).groupBy("member_id").agg(
        F.min("tran_dt").alias("_first"), F.max("tran_dt").alias("last_visit"), (F.count("*") - 1).alias("_gaps")
    )
    # The gaps add up to the days from the first to the last visit.
    total, since = F.datediff("last_visit", "_first"), F.datediff(day, "last_visit")
    return visits.where((F.col("_gaps") > 0) & (since * F.col("_gaps") > F.lit(multiple) * total)).select(
        "member_id", "last_visit", since.alias("days_since_last"),
        count_ratio_half_up(total, "_gaps", 2).alias("average_interpurchase_interval"),
    )


def interpurchase_intervals(hdr):
    """Days between each member's consecutive baskets:
    ``member_id, previous_transaction, tran_dt, interpurchase_interval,
    average_interpurchase_interval``.

    A member's first basket has no row.  Same-day baskets give gaps of 0.
    The mean gap is rounded half up to two places.  The work runs at
    (member, day) grain: the first basket of a day follows the previous active
    day, the other baskets of that day follow the same day."""
    per_day = hdr.groupBy("member_id", "tran_dt").agg(F.count(F.lit(1)).alias("_n"))
    member = Window.partitionBy("member_id")
    by_day = member.orderBy("tran_dt")
    stats = per_day.select(
        "member_id",
        "tran_dt",
        "_n",
        F.lag("tran_dt").over(by_day).alias("_prev"),
        F.min("tran_dt").over(member).alias("_first"),
        F.max("tran_dt").over(member).alias("_last"),
        F.sum("_n").over(member).alias("_baskets"),
    )
    gap_row = F.struct(
        F.col("_prev").alias("previous_transaction"),
        F.datediff("tran_dt", "_prev").alias("interpurchase_interval"),
    )
    same_day = F.struct(
        F.col("tran_dt").alias("previous_transaction"),
        F.lit(0).alias("interpurchase_interval"),
    )
    rows = F.concat(
        F.filter(F.array(gap_row), lambda r: r["previous_transaction"].isNotNull()),
        F.array_repeat(same_day, (F.col("_n") - 1).cast("int")),
    )
    # The gaps telescope: their sum is last day minus first day.
    mean_gap = count_ratio_half_up(F.datediff("_last", "_first"), F.col("_baskets") - 1, 2)
    return stats.select(
        "member_id", "tran_dt", mean_gap.alias("average_interpurchase_interval"),
        F.explode(rows).alias("_r"),
    ).select(
        "member_id",
        F.col("_r.previous_transaction").alias("previous_transaction"),
        "tran_dt",
        F.col("_r.interpurchase_interval").alias("interpurchase_interval"),
        "average_interpurchase_interval",
    )


def basket_values(dtl):
    """Sum of detail amounts per basket: ``tranId, basket_amt``."""
    return dtl.groupBy("tranId").agg(F.sum("amt").cast(SUM_TYPE).alias("basket_amt"))


def member_rfm(hdr, dtl, as_of):
    """Recency, frequency and spend per member as of ``as_of`` (a date or
    ``yyyy-MM-dd`` text): ``member_id, last_visit, recency_days, frequency,
    monetary``.  Only baskets on or before ``as_of`` count."""
    day = F.lit(as_of).cast("date")
    baskets = hdr.where(F.col("tran_dt") <= day).join(basket_values(dtl), "tranId", "left")
    per_member = baskets.groupBy("member_id").agg(
        F.max("tran_dt").alias("last_visit"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("basket_amt"), F.lit(0)).cast(SUM_TYPE).alias("monetary"),
    )
    return per_member.select(
        "member_id", "last_visit", F.datediff(day, "last_visit").alias("recency_days"),
        "frequency", "monetary",
    )


def first_visits(hdr):
    """Each member's first basket day: ``member_id, first_day``."""
    return hdr.groupBy("member_id").agg(F.min("tran_dt").alias("first_day"))


def monthly_new_members(hdr):
    """Members whose first basket falls in each month: ``year, month,
    new_members``."""
    return first_visits(hdr).groupBy(
        F.year("first_day").alias("year"), F.month("first_day").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_members"))


def cohort_retention(hdr):
    """Members of each first-purchase month active in each later month:
    ``cohort_year, cohort_month, months_since, cohort_size, active_members``."""
    firsts = first_visits(hdr).select(
        "member_id", F.trunc("first_day", "month").alias("cohort")
    )
    # One row per member and active month before joining, so a hot member
    # brings at most one row per month to the join.
    active = hdr.select("member_id", F.trunc("tran_dt", "month").alias("month")).distinct()
    since = F.months_between("month", "cohort").cast("int")
    counts = active.join(firsts, "member_id").groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_members")
    )
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        F.year("cohort").alias("cohort_year"),
        F.month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_members",
    )


def member_store_spread(hdr):
    """Stores used per member, the home store (most baskets, smaller id on a
    tie) and the share of baskets bought there: ``member_id, stores,
    home_store_id, baskets, home_share``."""
    per_store = hdr.groupBy("member_id", "store_id").agg(F.count(F.lit(1)).alias("_n"))
    home = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("store_id").alias("sid")))
    per_member = per_store.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("stores"),
        home.alias("_home"),
        F.sum("_n").alias("baskets"),
    )
    return per_member.select(
        "member_id",
        "stores",
        F.col("_home.sid").alias("home_store_id"),
        "baskets",
        count_ratio_half_up(-F.col("_home.neg"), F.col("baskets"), 3).alias("home_share"),
    )


def member_list_mismatch(member_dim, member_list):
    """Members whose names in the sale lines differ from the member list (after
    title case), or who are missing from it: ``member_id, dim_fs_name,
    dim_ls_name, list_fs_name, list_ls_name``."""
    listed = member_list.select(
        "member_id",
        title_case("fs_name").alias("list_fs_name"),
        title_case("ls_name").alias("list_ls_name"),
        F.lit(True).alias("_listed"),
    )
    joined = member_dim.select(
        "member_id", F.col("fs_name").alias("dim_fs_name"), F.col("ls_name").alias("dim_ls_name")
    ).join(listed, "member_id", "left")
    same = F.coalesce(F.col("dim_fs_name") == F.col("list_fs_name"), F.lit(False)) & F.coalesce(
        F.col("dim_ls_name") == F.col("list_ls_name"), F.lit(False)
    )
    return joined.where(F.col("_listed").isNull() | ~same).select(
        "member_id", "dim_fs_name", "dim_ls_name", "list_fs_name", "list_ls_name"
    )
