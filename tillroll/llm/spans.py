"""Spans found in texts: their Arrow form, and text forms for comparing runs."""

import pyarrow as pa
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def span_array(rows):
    """Arrow array of lists of ``(kind, start, end)``."""
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in rows], SPAN_TYPE)


def span_text(spans):
    """``kind:start:end`` of each span, joined by commas, in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(spans, *kinds):
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans, kind):
    return F.size(spans_of(spans, kind)).cast("long")
