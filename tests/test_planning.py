"""Forecasts, segments, price and volume, and late scans."""

import datetime
import math
import os
import tempfile
from decimal import Decimal

import numpy as np
from tests.conftest import data_folder
from tillroll import jobs
from tillroll.operators import clean, forecast, prices, segments


def errors(daily, cutoff):
    """Squared errors of the forecast and of repeating the last week."""
    sold = {(r["store_id"], r["tran_dt"]): float(r["sales"]) for r in daily.collect()}
    own = repeated = 0
    for r in forecast.store_sales_forecast(daily, cutoff).collect():
        ago = (r["day"] - cutoff).days + 6
        last = sold.get((r["store_id"], r["day"] - datetime.timedelta(days=7 * (ago // 7))), 0)
        actual = sold.get((r["store_id"], r["day"]), 0)
        assert float(r["actual"]) == actual
        own, repeated = own + (r["forecast"] - actual) ** 2, repeated + (last - actual) ** 2
    return own, repeated


def test_forecast_beats_repeating_the_last_week(spark):
    daily = jobs.daily_store_baskets(spark, data_folder("sf0.01")).cache()
    for cutoff in (datetime.date(2023, 12, 3), datetime.date(2023, 5, 14), datetime.date(2022, 8, 20)):
        own, repeated = errors(daily, cutoff)
        assert own < 0.8 * repeated


def test_forecast_uses_no_later_day(spark):
    day = lambda n: datetime.date(2023, 1, 1) + datetime.timedelta(days=n)
    rows = [(store, day(n), Decimal(100 + 50 * (n % 7 == store))) for store in (1, 2) for n in range(60)]
    table = lambda rows: spark.createDataFrame(rows + [(3, day(50), Decimal(5))], "store_id long, tran_dt date, sales decimal(28,2)")
    cutoff = day(41)
    found = {(r[0], r[1]): r[2:] for r in forecast.store_sales_forecast(table(rows), cutoff).collect()}
    assert sorted(found) == [(store, day(n)) for store in (1, 2) for n in range(42, 70)]
    assert all(math.isclose(found[1, day(n)][0], 150 if n % 7 == 1 else 100) for n in range(42, 70))
    assert found[1, day(65)][1] == 0
    earlier = forecast.store_sales_forecast(table([r for r in rows if r[1] <= cutoff]), cutoff).collect()
    assert {(r[0], r[1]): r[2] for r in earlier} == {key: value[0] for key, value in found.items()}


def test_segments_are_close_to_the_best(spark):
    rfm = jobs.member_rfm(spark, data_folder("sf0.01"), as_of="2024-01-01")
    rows = segments.member_segments(rfm).collect()
    assert len(rows) == rfm.count()
    points = np.log1p(np.maximum([[float(v) for v in r[1:4]] for r in rows], 0))
    points = (points - points.mean(0)) / points.std(0)
    own = np.array([r["segment"] for r in rows])
    cost = lambda groups: sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups.tolist()))
    draw, best = np.random.default_rng(1), math.inf
    for _ in range(100):
        centres = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(50):
            groups = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[groups == g].mean(0) if (groups == g).any() else centres[g] for g in range(5)])
        best = min(best, cost(groups))
    assert cost(own) <= 1.1 * best
    spend = [np.mean([float(r["monetary"]) for r in rows if r["segment"] == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_segments_of_few_different_members(spark):
    table = lambda rows: spark.createDataFrame(rows, "member_id long, recency_days int, frequency long, monetary decimal(28,2)")
    rows = [(i, 5, 2, Decimal(10 * (i % 3))) for i in range(9)]
    assert {r[0]: r["segment"] for r in segments.member_segments(table(rows)).collect()} == {i: 3 - i % 3 for i in range(9)}
    assert segments.member_segments(table([])).collect() == []


def test_price_drift_tells_price_from_volume(spark):
    """One product's price doubles; another only sells more."""
    day = lambda month: datetime.date(2023, month, 5)
    dtl = [("a", 1, 10, Decimal(20), day(1)), ("b", 1, 10, Decimal(40), day(2)), ("c", 2, 1, Decimal(3), day(1)),
           ("d", 2, 4, Decimal(12), day(2)), ("e", 2, -1, Decimal(-3), day(2))]
    details = spark.createDataFrame(dtl, "tranId string, product_id long, qty int, amt decimal(18,2), tran_dt date")
    products = spark.createDataFrame([(1, "tea"), (2, "milk")], "product_id long, category string")
    found = {(r["category"], r["month"]): r for r in prices.category_price_drift(details, products).collect()}
    assert found["tea", 1]["sales_change"] is None
    rounded = lambda r: [round(r[c], 6) for c in ("sales_change", "price_change", "volume_change")]
    assert rounded(found["tea", 2]) == [2, 2, 1] and rounded(found["milk", 2]) == [4, 1, 4]
    assert found["milk", 2]["units"] == 4 and found["milk", 1]["price_index"] == 1


def _daily(raw):
    from tillroll.operators import sales, star

    lines = clean.clean_lines(raw)
    return sales.daily_store_baskets(star.build_tran_hdr(lines), star.build_tran_dtl(lines))


def test_recovered_and_quarantined_lines_are_all_rejects(spark):
    from tillroll.plans.sinks import FolderSink

    folder, sink = data_folder("odd"), FolderSink(tempfile.mkdtemp(prefix="tillroll-test-"))
    recovered = jobs.recover_rejected_lines(spark, folder, sink=sink).count()
    left = sink.read(spark, "quarantine").count()
    assert recovered > 0 and left > 0 and recovered + left == jobs.clean_rejects.rows(spark, folder).count()
