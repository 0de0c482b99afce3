"""Publishing, star upserts, the nightly refresh and SQL over the star."""

import os
import tempfile

import pytest

from tillroll import jobs
from tillroll.operators import clean, members, star
from tillroll.plans import sinks, views
from tillroll.plans.publish import REPORT_TABLES
from tests.compare import spark_rows
from tests.conftest import data_folder


def scratch():
    return tempfile.mkdtemp(prefix="tillroll-test-")


class FailingSink(sinks.FolderSink):
    """Fails every write to the named tables."""

    def __init__(self, root, failing):
        super().__init__(root)
        self.failing = set(failing)

    def write(self, df, name):
        if name in self.failing:
            raise IOError(f"cannot write {name}")
        super().write(df, name)


def test_publish_attempts_every_table_then_names_failures(spark):
    lines = jobs.clean_history(spark, data_folder("sf0.001"))
    root = scratch()
    sink = FailingSink(root, ["tran_dtl", "member"])
    from tillroll.plans.publish import publish_star
    with pytest.raises(sinks.PublishError) as err:
        publish_star(spark, lines, sink)
    assert set(err.value.failures) == {"tran_dtl", "member"}
    assert os.path.exists(os.path.join(root, "tran_hdr")) and os.path.exists(os.path.join(root, "product"))


def test_jobs_write_their_result_as_a_table(spark):
    folder = data_folder("sf0.001")
    sink = sinks.FolderSink(scratch())
    written = {
        "clean_lines": "clean_lines", "clean_rejects": "clean_rejects", "build_tran_hdr": "tran_hdr",
        "build_tran_dtl": "tran_dtl", "build_member_dim": "member", "build_product_dim": "product",
    } | REPORT_TABLES
    for name, table in written.items():
        job = getattr(jobs, name)
        job(spark, folder, sink=sink)
        assert sink.read(spark, table).count() == job.rows(spark, folder).count() > 0
    with pytest.raises(IOError):
        jobs.trip_count(spark, folder, sink=FailingSink(scratch(), ["trip_count"]))


def test_publish_counts_match_tables(spark):
    summary = {r[0]: r[1] for r in jobs.publish_star(spark, data_folder("sf0.001")).collect()}
    s = jobs.history_star(spark, data_folder("sf0.001"))
    assert summary == {"tran_hdr": s.tran_hdr.count(), "tran_dtl": s.tran_dtl.count(),
                       "member": s.member.count(), "product": s.product.count()}


def test_nightly_refresh_rerun_writes_the_same_tables(spark):
    folder = data_folder("sf0.001")
    root = os.path.join(scratch(), "nightly")
    first = sorted(spark_rows(jobs.nightly_refresh(spark, folder, root=root)))
    second = sorted(spark_rows(jobs.nightly_refresh(spark, folder, root=root)))
    assert first == second
    assert len(first) == 13


def test_reports_refreshed_from_the_stored_star(spark):
    folder = data_folder("sf0.001")
    root = scratch()
    first = dict(spark_rows(jobs.refresh_reports_from_star(spark, folder, root=root)))
    assert dict(spark_rows(jobs.refresh_reports_from_star(spark, folder, root=root))) == first
    lines = jobs.clean_history(spark, folder).unionByName(clean.clean_lines(jobs.repaired_padded_rows(spark, folder)))
    built = star.build_star(lines)
    assert first["tran_dtl"] == built.tran_dtl.count()
    assert first["trip_count"] == members.trip_count(built.tran_hdr).count()
    assert len(first) == 13


def test_sql_over_star_views(spark):
    s = jobs.history_star(spark, data_folder("sf0.001"))
    tables = {"tran_hdr": s.tran_hdr, "tran_dtl": s.tran_dtl, "member": s.member, "product": s.product}
    got = views.star_sql(spark, tables, [
        "CREATE OR REPLACE TEMP VIEW trips AS SELECT member_id, count(*) AS n FROM tran_hdr GROUP BY member_id",
        "WITH t AS (SELECT sum(n) AS total FROM trips) SELECT total FROM t",
    ]).first()[0]
    assert got == s.tran_hdr.count()
