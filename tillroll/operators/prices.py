"""What moves sales: prices or volumes."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.schemas import SUM_TYPE


def category_price_drift(dtl, product):
    """Monthly sales of each category, split into price and volume:
    ``category, year, month, units, sales, mean_price, price_index,
    sales_change, price_change, volume_change``.

    The mean price also moves when cheaper products sell better.  The index
    doesn't: it compares sales with those at every product's usual price, its
    mean over all months.  Changes are ratios to the category's month before
    (null in its first), and sales change by price times volume.  Returns and
    free items don't count."""
    own = ["product_id", F.year("tran_dt").alias("year"), F.month("tran_dt").alias("month")]
    sold = dtl.where("qty > 0 and amt > 0").groupBy(*own).agg(F.sum("qty").alias("units"), F.sum("amt").alias("sales"))
    usual = sold.groupBy("product_id").agg((F.sum("sales").cast("double") / F.sum("units")).alias("usual_price"))
    priced = sold.join(usual, "product_id").join(product.select("product_id", "category"), "product_id")
    monthly = priced.groupBy("category", "year", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("sales").cast(SUM_TYPE).alias("sales"),
        F.sum(F.col("units") * F.col("usual_price")).alias("volume"),
    )
    amount = F.col("sales").cast("double")
    monthly = monthly.withColumns({"mean_price": amount / F.col("units"), "price_index": amount / F.col("volume")})
    before = Window.partitionBy("category").orderBy("year", "month")
    change = lambda value: value / F.lag(value).over(before)
    return monthly.select(
        "category", "year", "month", "units", "sales", "mean_price", "price_index", change(amount).alias("sales_change"),
        change(F.col("price_index")).alias("price_change"), change(F.col("volume")).alias("volume_change"),
    )
