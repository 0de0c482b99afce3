"""Sales reports over the star: seasonality, Pareto curves, store and basket
summaries, and revenue checks.

Amounts are exact decimals.  Ratios are rounded half up on the exact value
via whole cents (see ``tillroll.functions.numbers``).  Reports aggregate the
detail fact first and join the (small) product dimension afterwards.
"""

from pyspark.sql import Window, functions as F

from tillroll.functions.numbers import count_ratio_half_up, div_half_up, ratio_half_up, to_cents
from tillroll.functions.windows import running_totals_desc
from tillroll.schemas import SUM_TYPE

CUMULATIVE_TYPE = "decimal(38,2)"


def _known_products(dtl, product):
    """Detail rows whose product is in the product dimension.  ``product``
    None keeps every row: when the detail and the dimension are built from
    the same lines, every detail product is in the dimension and the join
    would only cost a second pass over the lines."""
    if product is None:
        return dtl
    return dtl.join(product.select("product_id"), "product_id", "left_semi")


def _monthly(dtl, keys):
    return dtl.groupBy(
        *keys, F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")
    ).agg(F.sum("amt").cast(SUM_TYPE).alias("monthly_sale"))


def _index_columns(monthly, keys, avg_name, divisor=None):
    """Mean month of the key-year (months with sales, or ``divisor`` months)
    rounded half up to cents, and the index rounded half up to 2 places."""
    year = Window.partitionBy(*keys, "year")
    total = F.sum(to_cents("monthly_sale")).over(year)
    months = F.lit(divisor) if divisor else F.count(F.lit(1)).over(year)
    avg_cents = div_half_up(total, months)
    with_avg = monthly.withColumn("_avg_cents", avg_cents)
    return with_avg.select(
        *keys,
        "year",
        "month",
        "monthly_sale",
        (F.col("_avg_cents").cast("double") / 100.0).alias(avg_name),
        ratio_half_up(to_cents("monthly_sale"), "_avg_cents", 2).alias("seasonality_index"),
    )


def seasonality(dtl, product):
    """A product's monthly sales against its mean month of that year:
    ``product_id, description, category, year, month, monthly_sale,
    avg_monthly_Sale, seasonality_index``.  The mean covers only months with
    sales; the index is null when the mean is 0."""
    monthly = _monthly(dtl, ["product_id"])
    indexed = _index_columns(monthly, ["product_id"], "avg_monthly_Sale")
    return indexed.join(product.select("product_id", "description", "category"), "product_id").select(
        "product_id", "description", "category", "year", "month", "monthly_sale",
        "avg_monthly_Sale", "seasonality_index",
    )


def calendar_seasonality(dtl, product):
    """Seasonality whose yearly mean covers all twelve months (months without
    sales count as 0): ``product_id, year, month, monthly_sale,
    avg_monthly_sale, seasonality_index``."""
    monthly = _monthly(_known_products(dtl, product), ["product_id"])
    return _index_columns(monthly, ["product_id"], "avg_monthly_sale", divisor=12)


def category_seasonality(dtl, product):
    """Seasonality at category level: ``category, year, month, monthly_sale,
    avg_monthly_sale, seasonality_index``."""
    per_product = _monthly(dtl, ["product_id"])
    monthly = per_product.join(product.select("product_id", "category"), "product_id").groupBy(
        "category", "year", "month"
    ).agg(F.sum("monthly_sale").cast(SUM_TYPE).alias("monthly_sale"))
    return _index_columns(monthly, ["category"], "avg_monthly_sale")


def _pareto_rows(totals, partition_by=()):
    part = list(partition_by)
    running = running_totals_desc(totals, "total_sale", part)
    if part:
        grand = totals.groupBy(*part).agg(F.sum("total_sale").alias("_grand"))
        with_grand = totals.join(running, part + ["total_sale"]).join(grand, part)
    else:
        with_grand = totals.join(running, ["total_sale"]).withColumn(
            "_grand", totals.agg(F.sum("total_sale")).scalar()
        )
    return with_grand.select(
        "product_id",
        "year",
        "total_sale",
        F.col("ge_sum").cast(CUMULATIVE_TYPE).alias("cumulative_total"),
        ratio_half_up(to_cents("ge_sum") * 100, to_cents("_grand"), 2).alias("cumulative_percentage"),
    )


def product_year_sales(dtl, product):
    """Sales per known product and calendar year: ``product_id, year,
    total_sale``."""
    return _known_products(dtl, product).groupBy(
        "product_id", F.year("tran_dt").alias("year")
    ).agg(F.sum("amt").cast(SUM_TYPE).alias("total_sale"))


def pareto(dtl, product):
    """Product-years by falling sales with the running total over all
    product-years (ties share one total) and its share of all sales:
    ``product_id, year, total_sale, cumulative_total, cumulative_percentage``."""
    return _pareto_rows(product_year_sales(dtl, product))


def pareto_by_year(dtl, product):
    """The Pareto curve computed separately within each calendar year."""
    return _pareto_rows(product_year_sales(dtl, product), ["year"])


def pareto_head_80(dtl, product):
    """The best-selling products that make up the first 80% of all sales, the
    product that crosses 80% included: ``product_id, sales_rank, total_sale,
    cumulative_percentage``.  Ties in sales are ordered by product id."""
    totals = _known_products(dtl, product).groupBy("product_id").agg(
        F.sum("amt").cast(SUM_TYPE).alias("total_sale")
    )
    running = running_totals_desc(totals, "total_sale")
    tie_rank = F.row_number().over(Window.partitionBy("total_sale").orderBy("product_id"))
    ranked = totals.join(running, ["total_sale"]).withColumn("_tie_rank", tie_rank)
    ahead = F.col("ge_sum") - F.col("tie_sum") + F.col("total_sale") * (F.col("_tie_rank") - 1)
    grand = totals.agg(F.sum("total_sale")).scalar()
    rows = ranked.select(
        "product_id",
        (F.col("ge_count") - F.col("tie_count") + F.col("_tie_rank")).cast("bigint").alias("sales_rank"),
        "total_sale",
        ahead.alias("_ahead"),
        grand.alias("_grand"),
    )
    return rows.where(
        (F.col("_grand") > 0) & (F.col("_ahead") * 10 < F.col("_grand") * 8)
    ).select(
        "product_id",
        "sales_rank",
        "total_sale",
        ratio_half_up(to_cents(F.col("_ahead") + F.col("total_sale")) * 100, to_cents("_grand"), 2)
        .alias("cumulative_percentage"),
    )


def preview_top_rows(pareto_rows, n=5):
    """The ``n`` best-selling product-years of a Pareto curve (larger sales
    first, then smaller product id and year).  Spark runs this as a
    distributed top-k, never a full sort."""
    return pareto_rows.orderBy(F.col("total_sale").desc(), "product_id", "year").limit(n)


def _basket_totals(dtl):
    return dtl.groupBy("tranId").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amt").alias("_amt")
    )


def daily_store_baskets(hdr, dtl):
    """Baskets, detail lines and sales per store and day: ``store_id, tran_dt,
    baskets, detail_lines, sales``."""
    joined = hdr.join(_basket_totals(dtl), "tranId", "left")
    return joined.groupBy("store_id", "tran_dt").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("detail_lines"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(SUM_TYPE).alias("sales"),
    )


def store_monthly_sales(hdr, dtl):
    """Sales, baskets, distinct members and average basket value per store and
    calendar month: ``store_id, year, month, sales, baskets, members,
    avg_basket_value``."""
    joined = hdr.join(_basket_totals(dtl), "tranId", "left")
    monthly = joined.groupBy(
        "store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")
    ).agg(
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(SUM_TYPE).alias("sales"),
        F.count(F.lit(1)).alias("baskets"),
        F.countDistinct("member_id").alias("members"),
    )
    return monthly.withColumn(
        "avg_basket_value", ratio_half_up(to_cents("sales"), F.col("baskets") * 100, 2)
    )


def store_product_mix(hdr, dtl, product):
    """Share of each category in each store's monthly sales: ``store_id, year,
    month, category, sales, share`` (rounded half up to 4 places, null where
    the store sold nothing that month)."""
    month = ["store_id", "year", "month"]
    baskets = hdr.select("tranId", "store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month"))
    sold = dtl.join(product.select("product_id", "category"), "product_id").join(baskets, "tranId")
    mix = sold.groupBy(*month, "category").agg(F.sum("amt").cast(SUM_TYPE).alias("sales"))
    total = F.sum(to_cents("sales")).over(Window.partitionBy(*month))
    return mix.withColumn("share", ratio_half_up(to_cents("sales"), total, 4))


def basket_value_bands(hdr, dtl, band_width=25):
    """Baskets per store and month in bands of value: ``store_id, year, month,
    band_from, baskets, sales``.  A band holds values from ``band_from`` up to,
    not including, ``band_from + band_width``."""
    values = hdr.join(_basket_totals(dtl), "tranId").withColumn("_cents", to_cents("_amt").cast("bigint"))
    below = F.col("_cents") - F.pmod("_cents", F.lit(100 * band_width).cast("bigint"))
    return values.groupBy(
        "store_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month"),
        F.call_function("div", below, F.lit(100)).alias("band_from"),
    ).agg(F.count("*").alias("baskets"), F.sum("_amt").cast(SUM_TYPE).alias("sales"))


def basket_size_histogram(dtl):
    """Baskets by number of distinct products: ``products_in_basket, baskets,
    share`` (share rounded half up to 4 places)."""
    sizes = dtl.groupBy("tranId").agg(F.count(F.lit(1)).alias("products_in_basket"))
    hist = sizes.groupBy("products_in_basket").agg(F.count(F.lit(1)).alias("baskets"))
    total = hist.agg(F.sum("baskets")).scalar()
    return hist.withColumn("share", count_ratio_half_up("baskets", total, 4))


def product_repeat_rate(hdr, dtl):
    """Per product: members who buy it, members who buy it in two or more
    baskets, and that share: ``product_id, buyers, repeat_buyers,
    repeat_rate``."""
    bought = dtl.select("tranId", "product_id").join(hdr.select("tranId", "member_id"), "tranId")
    per_member = bought.groupBy("product_id", "member_id").agg(F.count(F.lit(1)).alias("_baskets"))
    per_product = per_member.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_baskets") >= 2, 1)).alias("repeat_buyers"),
    )
    return per_product.withColumn("repeat_rate", count_ratio_half_up("repeat_buyers", "buyers", 3))


def dedup_revenue_gap(lines, dtl):
    """Revenue per year in the cleaned lines against revenue kept by the
    one-line-per-product detail: ``year, line_amt, detail_amt, gap``."""
    by_year = lambda df, name: df.groupBy(F.year("tran_dt").alias("year")).agg(
        F.sum("amt").cast(SUM_TYPE).alias(name)
    )
    joined = by_year(lines, "line_amt").join(by_year(dtl, "detail_amt"), "year", "left")
    detail = F.coalesce(F.col("detail_amt"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)
    return joined.select(
        "year", "line_amt", detail.alias("detail_amt"),
        (F.col("line_amt") - detail).cast("decimal(29,2)").alias("gap"),
    )


def orphan_product_lines(lines, product_list):
    """Sales of product ids missing from the product list: ``product_id,
    lines, baskets, amt, first_day, last_day``."""
    listed = product_list.select(F.col("product_id"))
    orphans = lines.join(listed, "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("tranId").alias("baskets"),
        F.sum("amt").cast(SUM_TYPE).alias("amt"),
        F.min("tran_dt").alias("first_day"),
        F.max("tran_dt").alias("last_day"),
    )


def missing_store_days(hdr):
    """Days between a store's first and last trading day on which it had no
    basket: ``store_id, day``."""
    spans = hdr.groupBy("store_id").agg(F.min("tran_dt").alias("_first"), F.max("tran_dt").alias("_last"))
    days = spans.select("store_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    traded = hdr.select("store_id", F.col("tran_dt").alias("day")).distinct()
    return days.join(traded, ["store_id", "day"], "left_anti")
