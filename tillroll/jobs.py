"""Ready-to-run jobs: each takes a Spark session and a data folder holding the
input tables (``pos_history``, ``till_feed``, ``padded_rows``,
``shopper_names``, ``product_list``, ``store_list`` as Parquet) and returns
the job's result as a DataFrame.

Jobs that publish or store tables write them under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back.
"""

import datetime as _dt
from functools import wraps

from pyspark.sql import functions as F

from tillroll.operators import (
    affinity, approx, audits, clean, forecast, ingest, itemsets, members, outliers, prices, privacy, recovery, sales, segments,
    split_baskets, star,
)
from tillroll.plans import history, late_scans, publish, sinks, star_store, views
from tillroll.session import work_folder
from tillroll.sources import jdbc, padded, raw_csv
from tillroll.sources.paths import path_exists
from tillroll.schemas import RAW_SCHEMA, TILL_FEED_SCHEMA
from tillroll.streaming import feed_jobs, feed_lines, star_refresh
from tillroll.streaming import source as stream_source
from tillroll.sources import lists
from tillroll.sources.tables import read_table


# ---------------------------------------------------------------- inputs

def written(table):
    """For jobs whose result is kept: it is written as ``table``, replacing
    earlier rows, and returned as read back.  ``sink`` says where to; by
    default a new work folder.  The job's ``rows`` gives the result without
    writing it."""
    def decorate(job):
        @wraps(job)
        def run(spark, folder, *args, sink=None, **options):
            target = sink or sinks.FolderSink(work_folder(spark, job.__name__))
            rows = job(spark, folder, *args, **options)
            target.write(rows, table)
            return target.read(spark, table, rows.schema)

        run.rows = job
        return run

    return decorate


def raw_history(spark, folder):
    """The stored history of raw sale lines."""
    return read_table(spark, folder, "pos_history")


def clean_history(spark, folder):
    return clean.clean_lines(raw_history(spark, folder))


def archive_and_history(spark, folder):
    """Raw sale lines of earlier years and of the history."""
    return read_table(spark, folder, "pos_archive").unionByName(raw_history(spark, folder))


def history_star(spark, folder, stored_star=None):
    """All four star tables: those stored under the folder ``stored_star``, or
    else built from the history, which is cleaned once and stored for them."""
    if stored_star:
        tables = sinks.FolderSink(stored_star)
        return star.Star(*(tables.read(spark, name) for name in publish.STAR_TABLES))
    return star.build_star(_stored_clean_lines(spark, clean_history(spark, folder), work_folder(spark, "star")))


def history_hdr(spark, folder, stored_star=None):
    """The basket header alone."""
    if stored_star:
        return history_star(spark, folder, stored_star).tran_hdr
    return star.build_tran_hdr(clean_history(spark, folder))


def history_dtl(spark, folder, stored_star=None):
    """The basket detail alone."""
    if stored_star:
        return history_star(spark, folder, stored_star).tran_dtl
    return star.build_tran_dtl(clean_history(spark, folder))


# ---------------------------------------------------------------- cleaning and star

@written("clean_lines")
def clean_lines(spark, folder):
    return clean_history(spark, folder)


@written("clean_rejects")
def clean_rejects(spark, folder):
    return clean.clean_rejects(raw_history(spark, folder))


@written("tran_hdr")
def build_tran_hdr(spark, folder):
    return star.build_tran_hdr(clean_history(spark, folder))


@written("tran_dtl")
def build_tran_dtl(spark, folder):
    return star.build_tran_dtl(clean_history(spark, folder))


def build_tran_dtl_summed(spark, folder):
    return star.build_tran_dtl_summed(clean_history(spark, folder))


@written("member")
def build_member_dim(spark, folder):
    return star.build_member_dim(clean_history(spark, folder))


@written("product")
def build_product_dim(spark, folder):
    return star.build_product_dim(clean_history(spark, folder))


@written("product_version")
def product_versions(spark, folder):
    """Every version of each product over the archive and the history."""
    return star.product_versions(clean.clean_lines(archive_and_history(spark, folder)))


def load_member_list(spark, folder):
    return lists.load_member_list(read_table(spark, folder, "shopper_names"))


def number_list_files(spark, members_path, products_path, sink=None):
    """Number the records of a member and a product list file, write both
    numbered lists, and return them as ``list, id, fields``."""
    sink = sink or sinks.FolderSink(work_folder(spark, "numbered_lists"))
    lists_ = {"member": (members_path, lists.MEMBER_ID_OFFSET), "product": (products_path, 0)}
    for name, (path, offset) in lists_.items():
        sink.write(lists.number_records(spark, path, offset), f"{name}_list")
    member, product = (sink.read(spark, f"{name}_list").select(F.lit(name).alias("list"), "*") for name in lists_)
    return member.unionByName(product)


def load_product_list(spark, folder):
    return lists.load_product_list(read_table(spark, folder, "product_list"))


# ---------------------------------------------------------------- member reports

@written("trip_count")
def trip_count(spark, folder, stored_star=None):
    return members.trip_count(history_hdr(spark, folder, stored_star))


@written(publish.REPORT_TABLES["member_tiers"])
def member_tiers(spark, folder, stored_star=None):
    return members.member_tiers(history_hdr(spark, folder, stored_star))


def member_year_tiers(spark, folder, stored_star=None):
    return members.member_year_tiers(history_hdr(spark, folder, stored_star))


def member_tier_changes(spark, folder, stored_star=None):
    return members.member_tier_changes(members.member_year_tiers(history_hdr(spark, folder, stored_star)))


@written(publish.REPORT_TABLES["interpurchase_intervals"])
def interpurchase_intervals(spark, folder, stored_star=None):
    return members.interpurchase_intervals(history_hdr(spark, folder, stored_star))


def _day_after_history(spark, folder):
    """The day after the last day in the history's complete rows."""
    mark = ingest.history_mark(raw_history(spark, folder)).first()["mark"]
    return (mark or _dt.date.today()) + _dt.timedelta(days=1)


def member_rfm(spark, folder, as_of=None, stored_star=None):
    """RFM as of ``as_of``; by default the day after the history's last day."""
    s = history_star(spark, folder, stored_star)
    day = as_of or _day_after_history(spark, folder)
    return members.member_rfm(s.tran_hdr, s.tran_dtl, day)


def loyalty_discount_cost(spark, folder, stored_star=None):
    """What each store's loyalty discounts cost per month and tier."""
    s = history_star(spark, folder, stored_star)
    return members.loyalty_discount_cost(s.tran_hdr, s.tran_dtl)


def member_churn_risk(spark, folder, as_of=None, multiple=2, stored_star=None):
    """Members overdue by ``multiple`` of their own mean interval as of
    ``as_of``, by default the day after the history's last day."""
    day = as_of or _day_after_history(spark, folder)
    return members.member_churn_risk(history_hdr(spark, folder, stored_star), day, multiple)


def member_segments(spark, folder, k=5, as_of=None, stored_star=None):
    """Members in ``k`` segments of similar recency, frequency and spend.  Their
    values are stored, as the grouping reads them several times."""
    sink = sinks.FolderSink(work_folder(spark, "member_segments"))
    sink.write(member_rfm(spark, folder, as_of, stored_star), "member_rfm")
    return segments.member_segments(sink.read(spark, "member_rfm"), k)


def monthly_new_members(spark, folder, stored_star=None):
    return members.monthly_new_members(history_hdr(spark, folder, stored_star))


def cohort_retention(spark, folder, stored_star=None):
    return members.cohort_retention(history_hdr(spark, folder, stored_star))


def member_store_spread(spark, folder, stored_star=None):
    return members.member_store_spread(history_hdr(spark, folder, stored_star))


def member_list_mismatch(spark, folder):
    dim = star.build_member_dim(clean_history(spark, folder))
    return members.member_list_mismatch(dim, load_member_list(spark, folder))


# ---------------------------------------------------------------- sales reports

@written(publish.REPORT_TABLES["seasonality"])
def seasonality(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.seasonality(s.tran_dtl, s.product)


def calendar_seasonality(spark, folder, stored_star=None):
    # The product dimension of the same lines holds every detail product.
    return sales.calendar_seasonality(history_dtl(spark, folder, stored_star), None)


def category_seasonality(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.category_seasonality(s.tran_dtl, s.product)


@written(publish.REPORT_TABLES["pareto"])
def pareto(spark, folder, stored_star=None):
    # The product dimension of the same lines holds every detail product.
    return sales.pareto(history_dtl(spark, folder, stored_star), None)


def pareto_by_year(spark, folder, stored_star=None):
    # The product dimension of the same lines holds every detail product.
    return sales.pareto_by_year(history_dtl(spark, folder, stored_star), None)


def pareto_head_80(spark, folder, stored_star=None):
    # The product dimension of the same lines holds every detail product.
    return sales.pareto_head_80(history_dtl(spark, folder, stored_star), None)


def preview_top_rows(spark, folder, stored_star=None):
    return sales.preview_top_rows(pareto.rows(spark, folder, stored_star))


def daily_store_baskets(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.daily_store_baskets(s.tran_hdr, s.tran_dtl)


def store_sales_forecast(spark, folder, cutoff=None, stored_star=None):
    """Each store's expected and actual sales in the four weeks after
    ``cutoff``, by default four weeks before the history's last day."""
    day = cutoff or _day_after_history(spark, folder) - _dt.timedelta(days=29)
    return forecast.store_sales_forecast(daily_store_baskets(spark, folder, stored_star), day)


def basket_anomalies(spark, folder, multiple=5, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return outliers.basket_anomalies(s.tran_hdr, s.tran_dtl, multiple)


def category_price_drift(spark, folder):
    """Price and volume of every category over the archive and the history."""
    raw = archive_and_history(spark, folder)
    s = star.build_star(_stored_clean_lines(spark, clean.clean_lines(raw), work_folder(spark, "star")))
    return prices.category_price_drift(s.tran_dtl, s.product)


def store_monthly_sales(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.store_monthly_sales(s.tran_hdr, s.tran_dtl)


def store_product_mix(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.store_product_mix(s.tran_hdr, s.tran_dtl, s.product)


def basket_value_bands(spark, folder, band_width=25, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.basket_value_bands(s.tran_hdr, s.tran_dtl, band_width)


def basket_size_histogram(spark, folder, stored_star=None):
    return sales.basket_size_histogram(history_dtl(spark, folder, stored_star))


def product_repeat_rate(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return sales.product_repeat_rate(s.tran_hdr, s.tran_dtl)


def dedup_revenue_gap(spark, folder):
    lines = clean_history(spark, folder)
    return sales.dedup_revenue_gap(lines, star.build_tran_dtl(lines))


def orphan_product_lines(spark, folder):
    return sales.orphan_product_lines(clean_history(spark, folder), load_product_list(spark, folder))


def missing_store_days(spark, folder, stored_star=None):
    return sales.missing_store_days(history_hdr(spark, folder, stored_star))


# ---------------------------------------------------------------- affinity

@written(publish.REPORT_TABLES["pair_affinity"])
def pair_affinity(spark, folder, stored_star=None):
    return affinity.pair_affinity(history_dtl(spark, folder, stored_star))


@written(publish.REPORT_TABLES["pair_affinity_named"])
def pair_affinity_named(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return affinity.pair_affinity_named(s.tran_dtl, s.product)


@written(publish.REPORT_TABLES["triple_affinity"])
def triple_affinity(spark, folder, stored_star=None):
    return affinity.triple_affinity(history_dtl(spark, folder, stored_star))


@written(publish.REPORT_TABLES["triple_affinity_named"])
def triple_affinity_named(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return affinity.triple_affinity_named(s.tran_dtl, s.product)


def triple_affinity_min_count(spark, folder, stored_star=None):
    return affinity.triple_affinity_min_count(history_dtl(spark, folder, stored_star))


def basket_distinct_pairs(spark, folder, stored_star=None):
    return affinity.basket_distinct_pairs(history_dtl(spark, folder, stored_star))


def basket_distinct_triples(spark, folder, stored_star=None):
    return affinity.basket_distinct_triples(history_dtl(spark, folder, stored_star))


def pair_support_lift(spark, folder, stored_star=None):
    return affinity.pair_support_lift(history_dtl(spark, folder, stored_star))


def top_pairs_per_product(spark, folder, stored_star=None):
    return affinity.top_pairs_per_product(pair_affinity.rows(spark, folder, stored_star))


def next_visit_offers(spark, folder, stored_star=None):
    """Five products for each member's next visit.  The pair affinities are
    stored, as the offers read them several times."""
    s = history_star(spark, folder, stored_star)
    sink = sinks.FolderSink(work_folder(spark, "next_visit_offers"))
    sink.write(affinity.pair_affinity(s.tran_dtl), "pair_affinity")
    return affinity.next_visit_offers(s.tran_hdr, s.tran_dtl, s.product, sink.read(spark, "pair_affinity"))


def category_pair_affinity(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return affinity.category_pair_affinity(s.tran_dtl, s.product)


def store_pair_affinity(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return affinity.store_pair_affinity(s.tran_hdr, s.tran_dtl)


def approx_top_pairs(spark, folder, k=100, max_items_tracked=10000, stored_star=None):
    return affinity.approx_top_pairs(history_dtl(spark, folder, stored_star), k, max_items_tracked)


# ---------------------------------------------------------------- audits

def _stored_in(spark, root):
    """A function that keeps a table under ``root`` and returns it read back."""
    sink = sinks.FolderSink(root)

    def stored(rows, name):
        sink.write(rows, name)
        return sink.read(spark, name)

    return stored


MOST_HASHES = 10_000_000  # 80 MB, which every executor gets


def repeated_line_hashes(spark, folder):
    """The hashes of the history's repeated lines, for every executor.  None
    where there are too many: most lines would then be compared anyway."""
    hashes = _stored_in(spark, work_folder(spark, "repeated_hashes"))(audits.repeated_hashes(raw_history(spark, folder)), "hashes")
    return F.broadcast(hashes) if hashes.count() <= MOST_HASHES else None


def duplicate_raw_lines(spark, folder):
    return audits.duplicate_raw_lines(raw_history(spark, folder), repeated_line_hashes(spark, folder))


def date_format_audit(spark, folder):
    return audits.date_format_audit(raw_history(spark, folder))


def repeated_products_in_basket(spark, folder):
    return audits.repeated_products_in_basket(clean_history(spark, folder))


def split_basket_ids(spark, folder):
    return audits.split_basket_ids(clean_history(spark, folder))


def late_feed_scans(spark, folder):
    return audits.late_feed_scans(raw_history(spark, folder), read_table(spark, folder, "till_feed"))


# ---------------------------------------------------------------- history and feed

def last_feed_day(spark, folder):
    """The latest scan day in the till feed: the default ``as_of`` of the
    catch-up jobs, so they load everything the feed holds."""
    return read_table(spark, folder, "till_feed").agg(F.max(F.to_date("scan_ts"))).first()[0]


def history_mark(spark, folder):
    return ingest.history_mark(raw_history(spark, folder))


def pending_days(spark, folder, as_of=None):
    return ingest.pending_days(raw_history(spark, folder), as_of or last_feed_day(spark, folder))


def enrich_feed_lines(spark, folder):
    return ingest.enrich_feed_lines(
        read_table(spark, folder, "till_feed"),
        read_table(spark, folder, "shopper_names"),
        read_table(spark, folder, "product_list"),
        read_table(spark, folder, "store_list"),
    )


def repaired_padded_rows(spark, folder):
    return padded.repair_padded_lines(read_table(spark, folder, "padded_rows"))


def repair_padded_file(spark, folder):
    """Repair the padded export, write it as a raw-lines CSV file with a
    header, and return the file read back.  The numbers of well-formed and
    malformed lines are written beside it, as table ``line_report``."""
    root = work_folder(spark, "repaired_lines")
    out = f"{root}/lines"
    sinks.FolderSink(root).write(padded_line_report(spark, folder), "line_report")
    raw_csv.write_csv(repaired_padded_rows(spark, folder), out)
    return raw_csv.read_raw_lines(spark, out)


def padded_line_report(spark, folder):
    return padded.padded_line_report(read_table(spark, folder, "padded_rows"))


def read_raw_lines(spark, folder):
    """Write the history as a raw-lines CSV file and read it back under the
    declared all-text layout."""
    out = work_folder(spark, "raw_lines")
    raw_csv.write_csv(raw_history(spark, folder), out)
    return raw_csv.read_raw_lines(spark, out)


def append_increment(spark, folder):
    """Append the repaired padded export to the history and store the result."""
    out = work_folder(spark, "history")
    combined = ingest.append_increment(raw_history(spark, folder), repaired_padded_rows(spark, folder))
    history.store_history(spark, combined, out)
    return history.read_history(spark, out)


def _history_in(spark, folder, path):
    """The stored history at ``path``; the first run stores ``folder``'s."""
    if history.snapshot(spark, path) is None:
        history.store_history(spark, raw_history(spark, folder), path)
    return path


def daily_catch_up(spark, folder, as_of=None, root=None):
    """Catch the stored history up from the till feed to ``as_of`` (by default
    the feed's last day), and return its complete rows.  The history is kept
    under ``root``, by default a new folder."""
    day = as_of or last_feed_day(spark, folder)
    path = _history_in(spark, folder, root or work_folder(spark, "history"))
    history.catch_up_stored(spark, path, enrich_feed_lines(spark, folder), day)
    return ingest.complete_rows(history.read_history(spark, path))


def load_late_scans(spark, folder, root=None):
    """Add till scans of days that the history has closed already, and return
    the store days whose figures they change.  The history is kept under
    ``root``, by default a new folder; a second run changes nothing."""
    path = _history_in(spark, folder, root or work_folder(spark, "history"))
    before = history.read_history(spark, path)
    late = late_scans.late_lines(enrich_feed_lines(spark, folder), history.snapshot(spark, path)["mark"])
    added = history.add_lines(spark, path, late_scans.missing_lines(before, late))
    return late_scans.changed_store_days(before, history.read_history(spark, path), added)


def recover_rejected_lines(spark, folder, sink=None):
    """Repair the lines that cleaning rejects from their basket and the lists.
    Returns the cleaned lines recovered; those that stay rejected are written
    beside them, as table ``quarantine``."""
    root = work_folder(spark, "recovered_lines")
    filled = recovery.fill_gaps(
        clean.clean_rejects(raw_history(spark, folder)), clean_history(spark, folder),
        read_table(spark, folder, "shopper_names"), read_table(spark, folder, "product_list"),
        read_table(spark, folder, "store_list"),
    )
    filled.write.parquet(f"{root}/filled")
    filled, sink = spark.read.schema(RAW_SCHEMA).parquet(f"{root}/filled"), sink or sinks.FolderSink(root)
    sink.write(clean.clean_rejects(filled), "quarantine")
    recovered = clean.clean_lines(filled)
    sink.write(recovered, "recovered_lines")
    return sink.read(spark, "recovered_lines", recovered.schema)


def _republish(spark, raw, root):
    """Clean ``raw`` (stored), write the star tables under ``root`` and the nine
    reports beside them.  Returns ``[(table_name, row_count)]``."""
    lines = _stored_clean_lines(spark, clean.clean_lines(raw), root)
    star_sink = sinks.FolderSink(f"{root}/star")
    written = publish.publish_star(spark, lines, star_sink)
    hdr, dtl, product = (star_sink.read(spark, t) for t in ("tran_hdr", "tran_dtl", "product"))
    return written + publish.publish_reports(spark, hdr, dtl, product, sinks.FolderSink(f"{root}/reports"))


def mend_split_baskets(spark, folder, root=None):
    """Give the lines of each basket one id, and rebuild the star tables and
    the nine reports from them.  The mended history is written under ``root``
    (by default a new folder), as are folders ``star`` and ``reports``; returns
    the history."""
    root = root or work_folder(spark, "mended_baskets")
    sink = sinks.FolderSink(root)
    sink.write(split_baskets.mend_split_baskets(raw_history(spark, folder)), "pos_history")
    mended = sink.read(spark, "pos_history")
    _republish(spark, mended, root)
    return mended


def anonymise_lapsed_members(spark, folder, cutoff=None, sink=None):
    """Remove names and ids of members without a purchase since ``cutoff``, by
    default the first day of the history's last year.  Writes the history, the
    member list (``shopper_names``) and the member dimension (``member``);
    returns the history."""
    day = cutoff or (_day_after_history(spark, folder) - _dt.timedelta(days=1)).replace(month=1, day=1)
    root = work_folder(spark, "anonymous_members")
    sink, raw = sink or sinks.FolderSink(root), raw_history(spark, folder)
    privacy.active_members(clean.clean_lines(raw), day).write.parquet(f"{root}/active")
    active = spark.read.parquet(f"{root}/active")
    sink.write(privacy.anonymise_list(read_table(spark, folder, "shopper_names"), raw, active), "shopper_names")
    sink.write(privacy.anonymise_lines(raw, active), "pos_history")
    anonymous = sink.read(spark, "pos_history", RAW_SCHEMA)
    sink.write(star.build_member_dim(clean.clean_lines(anonymous)), "member")
    return anonymous


def export_csv(spark, folder):
    """Write the cleaned lines as a CSV folder and return them read back with
    their types."""
    out = work_folder(spark, "clean_lines_csv")
    raw_csv.write_csv(clean_history(spark, folder), out)
    return raw_csv.read_clean_lines(spark, out)


# An in-process embedded database: no server, visible only to this process.
EMBEDDED_DB_URL = "jdbc:derby:memory:tillroll;create=true"
EMBEDDED_DB_PROPERTIES = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def replace_db_table(spark, folder, url=EMBEDDED_DB_URL, properties=None):
    """Publish the trip counts as database table ``trip_count`` (replacing
    it) and return the table read back."""
    props = properties or EMBEDDED_DB_PROPERTIES
    jdbc.replace_table(trip_count.rows(spark, folder), url, "trip_count", props)
    return jdbc.read_jdbc_table(spark, url, "trip_count", props)


def _stored_clean_lines(spark, lines, root):
    path = f"{root}/clean_lines"
    lines.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_star(spark, folder, sink=None):
    """Build and write the four star tables; returns ``table_name, row_count``."""
    root = work_folder(spark, "publish_star")
    sink = sink or sinks.FolderSink(f"{root}/star")
    lines = _stored_clean_lines(spark, clean_history(spark, folder), root)
    return sinks.summary_frame(spark, publish.publish_star(spark, lines, sink))


def publish_reports(spark, folder, sink=None):
    """Compute and write the nine reports; returns ``table_name, row_count``."""
    root = work_folder(spark, "publish_reports")
    star_sink = sinks.FolderSink(f"{root}/star")
    lines = _stored_clean_lines(spark, clean_history(spark, folder), root)
    publish.publish_star(spark, lines, star_sink)
    hdr, dtl, product = (star_sink.read(spark, t) for t in ("tran_hdr", "tran_dtl", "product"))
    sink = sink or sinks.FolderSink(f"{root}/reports")
    return sinks.summary_frame(spark, publish.publish_reports(spark, hdr, dtl, product, sink))


def nightly_refresh(spark, folder, as_of=None, root=None):
    """The nightly run: catch up the stored history from the till feed, clean
    it (stored), rebuild and write the star, and republish the nine reports.
    Every step replaces its output or appends only new days, so a rerun or a
    restart after a stop ends with the same tables.  Returns one
    ``table_name, row_count`` row per written table."""
    day = as_of or last_feed_day(spark, folder)
    root = root or work_folder(spark, "nightly")
    history_path = _history_in(spark, folder, f"{root}/history")
    history.catch_up_stored(spark, history_path, enrich_feed_lines(spark, folder), day)
    return sinks.summary_frame(spark, _republish(spark, history.read_history(spark, history_path), root))


def merge_star_increment(spark, folder):
    """Store the star of the history, upsert the repaired padded export into
    it, and return the merged ``tran_dtl``."""
    store = star_store.StarStore(spark, work_folder(spark, "star_store"))
    store.merge(clean_history(spark, folder))
    store.merge(clean.clean_lines(repaired_padded_rows(spark, folder)))
    return store.table("tran_dtl")


def refresh_reports_from_star(spark, folder, root=None):
    """Merge the repaired padded export into the star stored under ``root`` and
    republish the nine reports from the stored tables alone.  The first run
    stores the history's star.  Merging an export again changes nothing, so a
    stopped run is simply run again.  Returns ``table_name, row_count``."""
    root = root or work_folder(spark, "star_refresh")
    store = star_store.StarStore(spark, f"{root}/star")
    if store.version() < 0:
        store.merge(clean_history(spark, folder))
    store.merge(clean.clean_lines(repaired_padded_rows(spark, folder)))
    tables = {name: store.table(name) for name in publish.STAR_TABLES}
    written = [(name, rows.count()) for name, rows in tables.items()]
    hdr, dtl, _, product = tables.values()
    written += publish.publish_reports(spark, hdr, dtl, product, sinks.FolderSink(f"{root}/reports"))
    return sinks.summary_frame(spark, written)


# SQL over the star: monthly sales per store and category, with a view
# definition and a common table expression.
STAR_SQL_EXAMPLE = [
    """CREATE OR REPLACE TEMP VIEW detail_lines AS
       SELECT d.tranId, d.product_id, d.amt, p.category
       FROM tran_dtl d JOIN product p ON p.product_id = d.product_id""",
    """WITH monthly AS (
         SELECT h.store_id, year(h.tran_dt) AS year, month(h.tran_dt) AS month,
                l.category, sum(l.amt) AS sales, count(DISTINCT h.tranId) AS baskets
         FROM tran_hdr h JOIN detail_lines l ON l.tranId = h.tranId
         GROUP BY h.store_id, year(h.tran_dt), month(h.tran_dt), l.category)
       SELECT store_id, year, month, category, sales, baskets FROM monthly""",
]


def star_sql_views(spark, folder, statements=None, stored_star=None):
    s = history_star(spark, folder, stored_star)
    tables = {"tran_hdr": s.tran_hdr, "tran_dtl": s.tran_dtl, "member": s.member, "product": s.product}
    return views.star_sql(spark, tables, statements or STAR_SQL_EXAMPLE)


# ---------------------------------------------------------------- item sets and estimates

def frequent_itemsets(spark, folder, min_support=0.002, stored_star=None):
    stored = _stored_in(spark, work_folder(spark, "frequent_itemsets"))
    return itemsets.frequent_itemsets(history_dtl(spark, folder, stored_star), min_support, stored)


def association_rules(spark, folder, min_support=0.002, min_confidence=0.1, stored_star=None):
    stored = _stored_in(spark, work_folder(spark, "association_rules"))
    return itemsets.association_rules(history_dtl(spark, folder, stored_star), min_support, min_confidence, stored)


def approx_trip_count(spark, folder, stored_star=None):
    return approx.approx_trip_count(history_hdr(spark, folder, stored_star))


def approx_member_reach(spark, folder, stored_star=None):
    return approx.approx_member_reach(history_hdr(spark, folder, stored_star))


def approx_basket_value_quantiles(spark, folder, stored_star=None):
    s = history_star(spark, folder, stored_star)
    return approx.approx_basket_value_quantiles(s.tran_hdr, s.tran_dtl)


# ---------------------------------------------------------------- streaming

def _replayed_feed(spark, folder, root):
    """The till feed of ``folder`` replayed as files in arrival order.  A job
    that is called again goes on with the files of its earlier runs and those
    of scans that it has not seen."""
    path, feed = f"{root}/feed", read_table(spark, folder, "till_feed")
    if path_exists(spark, path):
        seen = spark.read.schema(TILL_FEED_SCHEMA).parquet(path).select("scan_id")
        feed = feed.join(seen, "scan_id", "left_anti")
        if feed.isEmpty():
            return stream_source.feed_stream(spark, path)
        files = stream_source.replay_in_arrival_order(feed, path, slices=2)
    else:
        files = stream_source.replay_in_arrival_order(feed, path)
    return stream_source.feed_stream(spark, path, files)


def _stream_result(spark, stream, root, keys):
    """Run a streaming aggregation from where it stopped; its current rows."""
    feed_jobs.run_updates(stream, f"{root}/checkpoint", f"{root}/changes")
    return feed_jobs.latest_rows(spark, f"{root}/changes", keys, stream.schema)


def stream_trip_count(spark, folder, root=None):
    """Stream the till feed into per-member yearly trip counts and return the
    final result.  Progress is kept under ``root`` (by default a new folder),
    from which a stopped run goes on; so it is for the other streams."""
    root = root or work_folder(spark, "stream_trip_count")
    stream = feed_jobs.trip_count_stream(_replayed_feed(spark, folder, root))
    return _stream_result(spark, stream, root, ["member_id", "year"])


def stream_member_tiers(spark, folder, root=None):
    """Stream the till feed into current loyalty tiers per member.  The stream's
    state holds the baskets alone; each micro-batch logs how many new ones the
    members have, and these numbers are added up."""
    root = root or work_folder(spark, "stream_member_tiers")
    stream = feed_jobs.member_baskets(_replayed_feed(spark, folder, root))
    feed_jobs.run_updates(stream, f"{root}/checkpoint", f"{root}/new_baskets", feed_jobs.basket_counts)
    return feed_jobs.with_tiers(feed_jobs.added_counts(spark, f"{root}/new_baskets"))


def stream_daily_store_sales(spark, folder, root=None):
    """Stream the till feed into sales per store and sale day."""
    root = root or work_folder(spark, "stream_daily_store_sales")
    products = read_table(spark, folder, "product_list")
    stream = feed_jobs.basket_sales_stream(_replayed_feed(spark, folder, root), products)
    return feed_jobs.daily_store_sales(_stream_result(spark, stream, root, ["store_id", "sale_day", "basket_seq"]))


def _feed_line_store(spark, folder, root, after_batch=lambda store, days, batch: None):
    """The feed's lines, stored as far as scans have arrived.  ``after_batch``
    is called with the store, the days that a batch touched, and its number."""
    store = feed_lines.FeedLineStore(
        spark, f"{root}/store",
        read_table(spark, folder, "shopper_names"),
        read_table(spark, folder, "product_list"),
        read_table(spark, folder, "store_list"),
    )
    query = (
        _replayed_feed(spark, folder, root).writeStream
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda scans, batch: after_batch(store, store.process_batch(scans, batch), batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def stream_catch_up(spark, folder, root=None):
    """Stream the till feed into the stored sale-line history: lines dated
    after the mark that the history had before the stream are added.  Returns
    the history's complete rows."""
    root = root or work_folder(spark, "stream_catch_up")
    path = _history_in(spark, folder, f"{root}/history")
    mark = history.first_mark(spark, path)
    lines = _feed_line_store(spark, folder, root).lines()
    history.replace_feed_lines(spark, path, feed_lines.lines_after(lines, mark))
    return ingest.complete_rows(history.read_history(spark, path))


def stream_clean_feed(spark, folder, root=None):
    """Stream the till feed into cleaned sale lines; returns the final table."""
    return _feed_line_store(spark, folder, root or work_folder(spark, "stream_clean_feed")).clean()


def stream_star_refresh(spark, folder, root=None):
    """Stream the till feed into the star of the history: scans dated after the
    history's mark count, however late they arrive.  The four tables are kept
    under ``root`` (:class:`tillroll.streaming.star_refresh.StreamedStar`);
    returns ``tran_dtl``.  Called again, the job goes on where it stopped."""
    root = root or work_folder(spark, "stream_star_refresh")
    path = _history_in(spark, folder, f"{root}/history")
    mark = history.first_mark(spark, path)
    star_tables = star_refresh.StreamedStar(spark, f"{root}/star")
    star_tables.start(clean.clean_lines(history.read_history(spark, path)))

    def refresh(store, days, batch):
        new = [day for day in days if mark is None or day > mark]
        if new:
            star_tables.replace_days(store.clean(new), batch)

    _feed_line_store(spark, folder, root, refresh)
    return star_tables.table("tran_dtl")
