"""Text helpers."""

from pyspark.sql import functions as F

from tillroll.functions._cols import as_col


def title_case(c):
    """Upper-case the first character of every space-separated word and
    lower-case the rest, without trimming (``O'NEIL`` -> ``O'neil``,
    ``mary-jo`` -> ``Mary-jo``).  This is exactly Spark's ``initcap``."""
    return F.initcap(as_col(c))


def pair_label(*cols):
    """Join ids or names with ``_`` into a label such as ``12_40``; null if
    any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(as_col(c).cast("string"))
    return F.concat(*parts)
