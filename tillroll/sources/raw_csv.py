"""Raw sale lines and cleaned lines as CSV.

Both directions use RFC 4180 quoting (a quote inside a quoted field is
doubled) and never trim spaces, so values such as `` elmford`` survive a
round trip.  Reads always declare the layout: raw lines are twelve text
columns, cleaned lines use the cleaned types.
"""

from tillroll.schemas import CLEAN_SCHEMA, RAW_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quoted values may hold line breaks.
    "multiLine": "true",
}
# A file with line breaks in its values is read by one task, so files are kept
# small enough to read many at once.
MAX_LINES_PER_FILE = 1_000_000


def write_csv(df, path, single_file=False, date_format="yyyy-MM-dd"):
    """Write ``df`` as a CSV folder with a header line, replacing earlier
    output.  Nulls become empty fields.  ``single_file`` shuffles everything
    into one task and should only be used for small outputs.  Errors raise."""
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("dateFormat", date_format)
        .option("maxRecordsPerFile", 0 if single_file else MAX_LINES_PER_FILE)
        .csv(path)
    )


def read_raw_lines(spark, path):
    """Read raw sale lines (CSV with a header) as twelve text columns.
    Values come back exactly as written: ``1001.0`` and ``000042`` stay text."""
    return spark.read.options(**CSV_OPTIONS).schema(RAW_SCHEMA).csv(path)


def read_clean_lines(spark, path):
    """Read cleaned sale lines written by ``write_csv`` with their types."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .schema(CLEAN_SCHEMA)
        .csv(path)
    )
