"""DuckDB statements that state what some jobs return, used to test the Spark
jobs against an independent formulation (plain self-joins and windows).

Each statement reads views named after the input tables (``pos_history``,
``till_feed``, ...).  A statement file is one of:

* a query over the cleaned lines and star tables (``lines``, ``hdr``,
  ``dtl``, ``member``, ``product``, ``params``) defined in
  ``sql/star_tables.sql``, which is prefixed as a WITH clause; a file that
  starts with a comma first adds CTEs of its own;
* a query that starts with ``-- standalone`` and reads the input tables only;
* a single line ``-- same as NAME``, for jobs with another job's result.
"""

import os

_FOLDER = os.path.join(os.path.dirname(__file__), "sql")
_PREFIX = "star_tables"


def _read(name):
    with open(os.path.join(_FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names():
    """Names of the jobs that have a reference statement."""
    return sorted(
        f[:-4] for f in os.listdir(_FOLDER) if f.endswith(".sql") and f[:-4] != _PREFIX
    )


def statement(name):
    """The complete DuckDB statement for job ``name``."""
    body = _read(name)
    if body.startswith("-- same as "):
        return statement(body.split()[3])
    if body.startswith("-- standalone"):
        return body
    prefix = _read(_PREFIX)
    joiner = "" if body.lstrip().startswith(",") else "\n"
    return f"WITH {prefix}{joiner}{body}"
