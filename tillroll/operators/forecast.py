"""Forecasting daily sales per store."""

from pyspark.sql import functions as F

from tillroll.schemas import SUM_TYPE

LEVEL_DAYS = 56  # the store's level is its mean day of the last eight weeks
WEEKDAY_DAYS = 364  # how sales spread over the week, of the last year


def store_sales_forecast(daily, cutoff, days=28):
    """Expected and actual sales of each store on each of the ``days`` after
    ``cutoff``: ``store_id, day, forecast, actual``.

    ``daily`` has ``store_id, tran_dt, sales``; days without a row had no
    sales.  A forecast is the store's recent level times the weekday's weight
    over the last year.  Single weeks are too noisy to repeat, and weekdays
    keep their weights far longer than a store keeps its level.  Only days up
    to ``cutoff`` are used; stores that open later have no rows."""
    end = F.lit(cutoff).cast("date")
    age = F.datediff(end, "tran_dt")
    # Rows per store and weekday, whatever the number of days.
    past = daily.where(F.col("tran_dt") <= end).groupBy("store_id", F.dayofweek("tran_dt").alias("weekday")).agg(
        F.max(age).alias("oldest"),
        F.sum(F.when(age < LEVEL_DAYS, F.col("sales")).otherwise(0)).cast("double").alias("recent"),
        F.sum(F.when(age < WEEKDAY_DAYS, F.col("sales")).otherwise(0)).cast("double").alias("year"),
    )
    stores = past.groupBy("store_id").agg(
        (F.sum("recent") / F.least(F.max("oldest") + 1, F.lit(LEVEL_DAYS))).alias("level"), F.sum("year").alias("all_year")
    )
    calendar = stores.withColumn("day", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days))))
    weights = past.select("store_id", "weekday", "year")
    calendar = calendar.withColumn("weekday", F.dayofweek("day")).join(weights, ["store_id", "weekday"], "left")
    weight = F.when(F.col("all_year") > 0, 7 * F.coalesce("year", F.lit(0.0)) / F.col("all_year")).otherwise(1.0)
    sold = daily.select("store_id", F.col("tran_dt").alias("day"), "sales")
    return calendar.join(sold, ["store_id", "day"], "left").select(
        "store_id", "day", (F.col("level") * weight).alias("forecast"),
        F.coalesce("sales", F.lit(0)).cast(SUM_TYPE).alias("actual"),
    )
