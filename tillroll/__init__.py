"""tillroll: point-of-sale analytics on Apache Spark.

The package turns raw till sale lines into a cleaned star schema and a set of
business reports (trips, loyalty tiers, purchase intervals, seasonality,
basket affinity, Pareto curves and more).  Every operator is a function from
DataFrames to a DataFrame, built only from Spark's own relational operators,
so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions`` - column expressions: strict parsing, title case, exact rounding,
  running totals.
* ``sources``   - readers and writers: raw-line CSV, the padded export, the
  member and product lists, JDBC tables.
* ``operators`` - cleaning, the star schema and the reports.
* ``plans``     - multi-step jobs: catch-up of the history, publishing, the
  nightly refresh, star upserts, SQL over the star.
* ``streaming`` - Structured Streaming jobs over the till feed.
"""

__version__ = "0.1.0"
