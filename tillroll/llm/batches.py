"""Running a Python function over a text column in Arrow batches.

Spark bounds the bytes of each batch it sends; the batches are cut further
here, so a worker holds the intermediate results of a few megabytes of text
at a time whatever the lengths of the documents.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4_000_000


def text_slices(batch, column, limit=SLICE_BYTES):
    """Slices of ``batch`` whose ``column`` holds about ``limit`` bytes at
    most; a longer single text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(docs, key, text, compute, fields, many=False, beside=(), slice_bytes=SLICE_BYTES):
    """``key`` and the columns ``fields`` (DDL) that ``compute`` makes of the
    texts.

    ``compute`` takes a list of texts (null counts as the empty text) and
    returns one Arrow array per field, in order.  With ``many``, a text can
    have any number of rows, and the number of each row's text comes first.
    Only ``key`` and ``text`` are read, so other columns of ``docs`` can have
    any name."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"), *beside)
    schema = StructType([StructField(key, docs.schema[key].dataType), *StructType.fromDDL(fields)])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text", slice_bytes):
                texts = [t or "" for t in part.column("text").to_pylist()]
                arrays = compute(texts, *(part.column(c) for c in beside))
                keys = part.column("key").take(pa.array(arrays.pop(0))) if many else part.column("key")
                yield pa.RecordBatch.from_arrays([keys, *arrays], names=schema.names)

    return source.mapInArrow(run, schema)
