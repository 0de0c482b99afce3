"""Where published tables go: a folder of Parquet or CSV datasets, or a
database over JDBC.  Every write replaces the table's earlier contents."""

import os

from tillroll.sources.jdbc import count_rows, read_jdbc_table, replace_table
from tillroll.sources.raw_csv import write_csv


class FolderSink:
    """Tables as datasets ``<root>/<name>`` in ``fmt`` (parquet or csv)."""

    def __init__(self, root, fmt="parquet"):
        self.root = root
        self.fmt = fmt

    def path(self, name):
        return os.path.join(self.root, name)

    def write(self, df, name):
        if self.fmt == "csv":
            write_csv(df, self.path(name))
        else:
            # The affinity reports have far more rows than the history; zstd keeps
            # their labels, which repeat the ids or names, small on disk.  Its higher
            # levels take little time beside that of making the rows.
            compression = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}
            df.write.mode("overwrite").format(self.fmt).options(**compression).save(self.path(name))

    def read(self, spark, name, schema=None):
        reader = spark.read.format(self.fmt)
        if self.fmt == "csv":
            reader = reader.option("header", "true").option("escape", '"')
            if schema is not None:
                reader = reader.schema(schema)
        return reader.load(self.path(name))

    def count(self, spark, name, schema=None):
        return self.read(spark, name, schema).count()


class JdbcSink:
    """Tables in a database reached over JDBC."""

    def __init__(self, url, properties=None):
        self.url = url
        self.properties = dict(properties or {})

    def write(self, df, name):
        replace_table(df, self.url, name, self.properties)

    def read(self, spark, name, schema=None):
        return read_jdbc_table(spark, self.url, name, self.properties)

    def count(self, spark, name, schema=None):
        return count_rows(spark, self.url, name, self.properties)


class PublishError(RuntimeError):
    """Raised after all writes were attempted, naming every failed table."""

    def __init__(self, failures):
        self.failures = dict(failures)
        names = ", ".join(sorted(self.failures))
        super().__init__(f"failed to write: {names}")


def publish_tables(spark, tables, sink):
    """Write every ``name -> DataFrame`` of ``tables`` to ``sink``; every write
    is attempted even when an earlier one fails, then ``PublishError`` names
    the failures.  Returns ``[(name, rows written)]``, each count read back
    from the sink."""
    written, failures = [], {}
    for name, df in tables.items():
        try:
            sink.write(df, name)
            written.append((name, sink.count(spark, name, df.schema)))
        except Exception as exc:
            failures[name] = exc
    if failures:
        raise PublishError(failures)
    return written


def summary_frame(spark, written):
    """``table_name, row_count`` rows for a list of written tables."""
    return spark.createDataFrame(written, "table_name string, row_count bigint")
