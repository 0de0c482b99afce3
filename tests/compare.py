"""Comparing result sets as multisets of rows."""

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label=""):
    a, e = normalized(actual), normalized(expected)
    if a != e:
        sa, se = set(a), set(e)
        extra = [r for r in a if r not in se][:5]
        missing = [r for r in e if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; extra {extra}; missing {missing}"
        )


def assert_same_in_duckdb(con, df, expected_sql, scratch, label=""):
    """Compare a Spark result with a DuckDB statement as multisets of rows,
    inside DuckDB: the Spark rows are written to Parquet under ``scratch``
    and both sides are subtracted from each other with EXCEPT ALL.  Doubles
    are compared to 9 decimal places."""
    import os
    import uuid

    path = os.path.join(scratch, f"actual-{uuid.uuid4().hex}")
    df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW actual AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW expected AS {expected_sql}")
    actual_types = con.execute("DESCRIBE actual").fetchall()
    expected_types = con.execute("DESCRIBE expected").fetchall()
    assert len(actual_types) == len(expected_types), f"{label}: column counts differ"

    def select(view, types):
        cols = []
        for i, (name, typ, *_) in enumerate(types):
            ref = f'"{name}"'
            if typ in ("DOUBLE", "FLOAT"):
                cols.append(f"round({ref}, 9) AS c{i}")
            elif typ.startswith("DECIMAL"):
                cols.append(f"CAST({ref} AS DECIMAL(38,4)) AS c{i}")
            else:
                cols.append(f"{ref} AS c{i}")
        return f"SELECT {', '.join(cols)} FROM {view}"

    a, e = select("actual", actual_types), select("expected", expected_types)
    counts = con.execute("SELECT (SELECT count(*) FROM actual), (SELECT count(*) FROM expected)").fetchone()
    extra = con.execute(f"{a} EXCEPT ALL {e} LIMIT 5").fetchall()
    missing = con.execute(f"{e} EXCEPT ALL {a} LIMIT 5").fetchall()
    if extra or missing or counts[0] != counts[1]:
        raise AssertionError(
            f"{label}: {counts[0]} rows vs {counts[1]} expected; extra {extra}; missing {missing}"
        )
