"""Strict date parsing.  Day-first text must be exactly two-digit day,
two-digit month and four-digit year and name a real calendar day; anything
else is null rather than an error or a guess."""

from pyspark.sql import functions as F

from tillroll.functions._cols import as_col

DAY_FIRST_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
ISO_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day_first(c):
    """``dd-MM-yyyy`` text to a date; null when the text is not a real day."""
    c = as_col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd-MM-yyyy"))


def parse_iso(c):
    """``yyyy-MM-dd`` text to a date; null when the text is not a real day."""
    c = as_col(c)
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_layout(c):
    """Classify date text as day_first, iso, missing or other."""
    c = as_col(c)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(parse_day_first(c).isNotNull(), F.lit("day_first"))
        .when(parse_iso(c).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
