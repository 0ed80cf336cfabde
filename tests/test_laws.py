"""Laws the jobs' results obey, including the approximate ones, checked by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from cabworks.plans import cleaning, flows, reporting
from cabworks.plans.context import Deployment


@pytest.fixture(scope="module")
def silver(spark, sf_mid):
    return Deployment(spark, sf_mid).silver().cache()


def test_period_scans_cover_every_raw_row(spark, sf_small):
    d = Deployment(spark, sf_small)
    scans = None
    for p in d.landed_periods:
        part = cleaning.period_scan(spark, sf_small, p)
        scans = part if scans is None else scans.unionByName(part)
    assert scans.exceptAll(d.tables.trip_records).count() == 0
    assert d.tables.trip_records.exceptAll(scans).count() == 0


def test_rollup_and_weekend_split_add_up(spark, sf_mid, silver):
    valid = silver.where("is_valid_trip").count()
    rollup = reporting.indicator_rollup(spark, sf_mid)
    assert rollup.where("level = 'all'").first().total_trips == valid
    for level in ("vendor_month", "vendor", "month"):
        assert rollup.where(F.col("level") == level).agg(F.sum("total_trips")).first()[0] == valid
    split = {}
    for r in reporting.weekend_indicators(spark, sf_mid).collect():
        split[(r.vendor_id, r.year_month)] = split.get((r.vendor_id, r.year_month), 0) + r.total_trips
    monthly = {(r.vendor_id, r.year_month): r.total_trips
               for r in reporting.monthly_indicators(spark, sf_mid).collect()}
    assert split == monthly


def test_vendor_shares_sum_to_one(spark, sf_mid):
    shares = reporting.vendor_share_by_period(spark, sf_mid).groupBy("year_month").agg(
        F.sum("trip_share").alias("t"), F.sum("revenue_share").alias("r")).collect()
    assert all(math.isclose(r.t, 1.0) and math.isclose(r.r, 1.0) for r in shares)


def test_layers_reconcile(spark, sf_small):
    rows = flows.layer_reconciliation(spark, sf_small).collect()
    by = {(r.layer, r.period): r.row_count for r in rows}
    for (layer, period), n in by.items():
        if layer == "silver":
            assert by[("fact", period)] == n
            assert by[("bronze", period)] >= n
    assert len(rows) == len(by)


def test_routes_within_five_percent(spark, sf_mid, silver):
    exact = {r.pickup_year_month: r.n for r in silver.where("is_valid_trip")
             .groupBy("pickup_year_month")
             .agg(F.countDistinct("pu_location_id", "do_location_id").alias("n")).collect()}
    approx = {r.pickup_year_month: r.routes for r in reporting.approx_distinct_routes(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_group_values_near_their_rank(spark, sf_mid, silver):
    got = {(r.vendor_id, r.year_month): r for r in reporting.ticket_duration_quantiles(spark, sf_mid).collect()}
    valid = silver.where("is_valid_trip").withColumn(
        "ym", F.replace("pickup_year_month", F.lit("-"), F.lit("")).cast("int"))
    values = {}
    for r in valid.select("vendor_id", "ym", "total_amount", "trip_duration_minutes").collect():
        values.setdefault((r.vendor_id, r.ym), []).append(r)
    assert set(got) == set(values)
    for key, rows in values.items():
        for col, fields in (("total_amount", ("ticket_p50", "ticket_p90")),
                            ("trip_duration_minutes", ("duration_p50", "duration_p90"))):
            xs = sorted(getattr(r, col) for r in rows
                        if getattr(r, col) is not None and not math.isnan(getattr(r, col)))
            for q, field in zip((0.5, 0.9), fields):
                v = getattr(got[key], field)
                if not xs:
                    assert v is None
                    continue
                n = len(xs)
                lo = sum(1 for x in xs if x < v) + 1
                hi = sum(1 for x in xs if x <= v)
                target = q * n
                assert v in xs
                assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
