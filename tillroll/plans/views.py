"""Caller-written SQL over the star tables."""


def star_sql(spark, tables, statements):
    """Register each ``name -> DataFrame`` of ``tables`` as a temporary view,
    run ``statements`` (one SQL string or a list, e.g. CREATE TEMP VIEW
    statements followed by a query) and return the last statement's result."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if isinstance(statements, str):
        statements = [statements]
    result = None
    for sql in statements:
        result = spark.sql(sql)
    return result
