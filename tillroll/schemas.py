"""Declared table layouts.  Nothing is ever read with schema inference:
inference turns basket ids into timestamps and names such as 000042 into
numbers."""

from pyspark.sql import types as T

# The twelve fields of a raw sale line, in file order.
RAW_FIELDS = [
    "start", "tranId", "description", "category", "store_name", "qty",
    "price", "fs_name", "ls_name", "member_id", "product_id", "store_id",
]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

PRICE_TYPE = T.DecimalType(18, 4)
AMOUNT_TYPE = T.DecimalType(18, 2)
SUM_TYPE = T.DecimalType(28, 2)

CLEAN_SCHEMA = T.StructType([
    T.StructField("tran_dt", T.DateType(), True),
    T.StructField("tranId", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("store_name", T.StringType(), True),
    T.StructField("qty", T.IntegerType(), True),
    T.StructField("price", PRICE_TYPE, True),
    T.StructField("fs_name", T.StringType(), True),
    T.StructField("ls_name", T.StringType(), True),
    T.StructField("member_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("store_id", T.LongType(), True),
    T.StructField("member_name", T.StringType(), True),
    T.StructField("amt", AMOUNT_TYPE, True),
])

CLEAN_FIELDS = [f.name for f in CLEAN_SCHEMA.fields]

TILL_FEED_SCHEMA = T.StructType([
    T.StructField("scan_id", T.LongType(), True),
    T.StructField("scan_ts", T.TimestampNTZType(), True),
    T.StructField("received_ts", T.TimestampNTZType(), True),
    T.StructField("basket_seq", T.LongType(), True),
    T.StructField("store_id", T.LongType(), True),
    T.StructField("member_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("qty", T.IntegerType(), True),
])

# Output layouts of the star tables.
TRAN_HDR_FIELDS = ["tranId", "store_id", "member_id", "tran_dt"]
TRAN_DTL_FIELDS = ["tranId", "product_id", "qty", "amt", "tran_dt"]
MEMBER_FIELDS = ["member_id", "fs_name", "ls_name", "store_name"]
PRODUCT_FIELDS = ["product_id", "description", "category", "price"]
