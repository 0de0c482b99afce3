"""Publishing the star schema and the nine business reports."""

from tillroll.operators import affinity, members, sales, star
from tillroll.plans.sinks import publish_tables

STAR_TABLES = ["tran_hdr", "tran_dtl", "member", "product"]

# The nine reports and the table each is published as.
REPORT_TABLES = {
    "trip_count": "trip_count",
    "member_tiers": "member_matrix",
    "interpurchase_intervals": "ipi",
    "seasonality": "seasonality",
    "pair_affinity": "Affinity_size_2_by_pid",
    "pair_affinity_named": "Affinity_size_2_by_desc",
    "triple_affinity": "Affinity_size_3_by_pid",
    "triple_affinity_named": "Affinity_size_3_by_desc",
    "pareto": "pareto",
}


def star_tables(lines):
    """The four star tables of cleaned ``lines`` by table name."""
    s = star.build_star(lines)
    return {"tran_hdr": s.tran_hdr, "tran_dtl": s.tran_dtl, "member": s.member, "product": s.product}


def report_tables(tran_hdr, tran_dtl, product):
    """The nine reports by published table name."""
    reports = {
        "trip_count": members.trip_count(tran_hdr),
        "member_tiers": members.member_tiers(tran_hdr),
        "interpurchase_intervals": members.interpurchase_intervals(tran_hdr),
        "seasonality": sales.seasonality(tran_dtl, product),
        "pair_affinity": affinity.pair_affinity(tran_dtl),
        "pair_affinity_named": affinity.pair_affinity_named(tran_dtl, product),
        "triple_affinity": affinity.triple_affinity(tran_dtl),
        "triple_affinity_named": affinity.triple_affinity_named(tran_dtl, product),
        "pareto": sales.pareto(tran_dtl, product),
    }
    return {REPORT_TABLES[k]: v for k, v in reports.items()}


def publish_star(spark, lines, sink):
    """Build and write the four star tables from cleaned ``lines``.  All
    writes are attempted; failures raise together afterwards.  Returns
    ``[(table_name, row_count)]``.  ``lines`` should be a stored table (or
    checkpointed), since all four tables read it."""
    return publish_tables(spark, star_tables(lines), sink)


def publish_reports(spark, tran_hdr, tran_dtl, product, sink):
    """Compute and write the nine reports from the star tables.  All writes
    are attempted; failures raise together afterwards."""
    return publish_tables(spark, report_tables(tran_hdr, tran_dtl, product), sink)
