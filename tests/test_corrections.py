"""Indicators from signed changes, corrected trip pairs, code versions and monthly summaries."""

import datetime as dt
import itertools
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabworks.operators import corrections, history, pairing, summaries
from cabworks.operators.reports import monthly_indicators, valid_trips
from cabworks.plans import loading
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.schema import TRIP_COLUMNS, TRIP_FIELDS, struct
from cabworks.sources.landing import Landing
from tests.compare import assert_same_rows

TRIP_SCHEMA = struct([("source_file", T.StringType()), *TRIP_FIELDS])
NOON = dt.datetime(2025, 1, 5, 12)


def trip(file="a", at=NOON, zone=1, **fields):
    values = {name: None for name in TRIP_COLUMNS} | {"tpep_pickup_datetime": at, "pu_location_id": zone} | fields
    return (file, *[values[name] for name in TRIP_COLUMNS])


# ---------------------------------------------------------------- signed changes

def test_sums_taken_out_again_leave_no_trace(spark):
    schema = "vendor_id int, pickup_year_month string, valid_revenue double, total_amount double, trip_distance double"
    kept = [(1, "2025-01", 0.1, 0.1, 0.3), (1, "2025-01", 0.2, 0.2, None), (None, "2025-01", 1e9 + 0.01, None, -0.0)]
    gone = [(1, "2025-01", math.nan, 1e300, math.inf), (1, "2025-01", 1e13, -1e300, -math.inf), (1, "2025-01", 0.7, 0.7, 1e-9)]
    sums = lambda rows, weight: corrections.exact_sums(spark.createDataFrame(rows, schema), loading.SUM_KEYS, F.lit(weight))
    after = corrections.add_sums(sums(kept + gone, 1), sums(gone, -1), by=loading.SUM_KEYS)
    expected = sums(kept, 1)
    assert_same_rows(after.select(expected.columns).collect(), expected.collect())
    found = {r.vendor_id: r for r in corrections.indicators_of(after).collect()}
    assert tuple(found[1])[2:] == (2, 0.3, pytest.approx(0.15), 0.3)
    assert tuple(found[None])[2:] == (1, 1e9 + 0.01, None, 0.0)
    spoilt = corrections.indicators_of(sums(gone[:1], 1)).first()
    assert math.isnan(spoilt.total_valid_revenue) and spoilt.avg_ticket == spoilt.avg_distance == math.inf


def _delivered(deployment, names):
    return Deployment(deployment.spark, deployment.folder, Landing(
        rows=deployment.landing.rows, listing=deployment.landing.listing.where(F.col("file_name").isin(names))))


def _published(spark, folder):
    lake, d = Lake(spark, tempfile.mkdtemp(prefix="run-")), Deployment(spark, folder)
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loading.clean_bronze_periods(lake, d, loading.bronze_periods(lake.bronze.read()))
    loading.publish_sums(lake)
    return lake, d


def test_any_order_of_deliveries_gives_the_full_recomputation(spark, sf_small, monkeypatch):
    lake, d = _published(spark, sf_small)
    untouched = lake.indicator_sums.read().where("pickup_year_month = '2024-07'").collect()
    with monkeypatch.context() as patched:
        # Stopped after the sums are stored: the repeated run must not apply the change again.
        patched.setattr(loading, "write_silver", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            loading.correct_indicators(lake, d, ["trips_2024-11.parquet"])
    for names in (["trips_2024-11.parquet", "trips_2024-08.parquet"], ["trips_2025-04.parquet"], ["trips_2024-12.parquet"]):
        report = loading.correct_indicators(lake, d, names)
    assert_same_rows(lake.indicators.read().collect(), monthly_indicators(lake.silver.read()).collect())
    assert lake.indicator_sums.read().where("pickup_year_month = '2024-07'").collect() == untouched
    assert report.where("trips_added > 0").select("year_month").distinct().collect() == [(202412,)]
    assert report.where("trips_before + trips_added - trips_removed != total_trips").count() == 0
    again = loading.correct_indicators(lake, d, ["trips_2024-08.parquet"])
    assert again.where("trips_added + trips_removed > 0").count() == 0


def test_deliveries_are_compared_without_sorting_their_trips(spark, sf_small, monkeypatch):
    (lake, d), compared, plain = _published(spark, sf_small), [], corrections.surplus
    monkeypatch.setattr(corrections, "surplus", lambda *a, **k: (compared.append(plain(*a, **k)), compared[-1])[1])
    loading.correct_indicators(lake, d, ["trips_2024-08.parquet"])
    plan = compared[0]._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


# ---------------------------------------------------------------- corrected trips

def _differing(a, b):
    same = lambda x, y: x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
    return [c for c, x, y in zip(TRIP_COLUMNS, a[1:], b[1:]) if not same(x, y)]


def test_pairs_equal_the_best_assignment(spark):
    pick = random.Random(6)
    row = lambda: trip(pick.choice("ab"), NOON + dt.timedelta(seconds=pick.randrange(3)), pick.choice([1, 2]),
                       **{c: pick.choice([None, 1.0, math.nan, -0.0]) for c in ("fare_amount", "total_amount", "tip_amount")})
    old, new = [row() for _ in range(40)], [row() for _ in range(45)]
    frame = lambda rows: spark.createDataFrame(rows, TRIP_SCHEMA)
    found = pairing.corrected_pairs(frame(old), frame(new), TRIP_COLUMNS).collect()
    place = lambda r: (r[0], r[1 + TRIP_COLUMNS.index("tpep_pickup_datetime")], r[1 + TRIP_COLUMNS.index("pu_location_id")])
    expected = {}
    for block in {place(r) for r in old} & {place(r) for r in new}:
        removed, added = [r for r in old if place(r) == block], [r for r in new if place(r) == block]
        for r in list(removed):
            if equal := [a for a in added if not _differing(r, a)]:
                removed.remove(r)
                added.remove(equal[0])
        few, many = sorted([removed, added], key=len)
        if few:
            expected[block] = (len(few), min(sum(len(_differing(a, b)) for a, b in zip(few, chosen))
                                             for chosen in itertools.permutations(many, len(few))))
    totals = {}
    for r in found:
        n, cost = totals.get(tuple(r)[:3], (0, 0))
        totals[tuple(r)[:3]] = n + 1, cost + len(r.changed_columns)
        assert r.changed_columns
    assert totals == expected and len(expected) > 5


@pytest.mark.parametrize("n_old, n_new", [(23, 23), (23, 31), (31, 23), (2, 50), (50, 7)])
def test_large_blocks_are_cut_without_losing_pairs(spark, n_old, n_new):
    old = [trip(fare_amount=float(i)) for i in range(n_old)]
    new = [trip(fare_amount=float(i), total_amount=1000.0 + i) for i in range(n_new)]
    frame = lambda rows: spark.createDataFrame(rows, TRIP_SCHEMA)
    found = pairing.corrected_pairs(frame(old), frame(new), TRIP_COLUMNS, part_rows=5).collect()
    assert len(found) == min(n_old, n_new) == len({r.total_after for r in found})


def test_equal_files_have_no_pairs(spark):
    rows = spark.createDataFrame([trip(fare_amount=math.nan), trip(), trip(), trip(at=None)], TRIP_SCHEMA)
    other = spark.createDataFrame([trip(), trip(), trip(at=None, tip_amount=1.0), trip(fare_amount=math.nan)], TRIP_SCHEMA)
    assert pairing.corrected_pairs(rows, other, TRIP_COLUMNS).count() == 0


# ---------------------------------------------------------------- code versions

def test_each_trip_takes_the_version_in_force(spark):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    codes = spark.createDataFrame([(1, "card", True), (2, "cash", True)], "payment_type int, payment_description string, is_valid_payment boolean")
    # The second and third change fall into the hour that New York's clocks repeat: 01:50, then 01:10.
    changes = [(1, "card ", False, utc(2024, 7, 1, 4)), (1, "a", True, utc(2024, 11, 3, 5, 50)), (1, "b", False, utc(2024, 11, 3, 6, 10)),
               (7, "app", True, utc(2024, 8, 1, 4)), (7, "app", True, utc(2024, 8, 1, 4)), (2, "coins", True, utc(2030, 1, 1))]
    changes = spark.createDataFrame(changes, "payment_type int, payment_description string, is_valid_payment boolean, changed_at timestamp")
    versions = history.add_versions(history.first_versions(codes), changes)
    assert versions.count() == 7 == history.add_versions(versions, changes).count()
    at = lambda *t: dt.datetime(*t)
    trips = [(1, at(2024, 6, 30, 23, 59, 59), 1.0), (1, at(2024, 7, 1), 2.0), (1, at(2024, 11, 3, 1, 9), 4.0), (1, at(2024, 11, 3, 1, 10), 8.0),
             (1, at(2024, 11, 3, 1, 55), 16.0), (7, at(2024, 7, 31), 32.0), (7, at(2024, 8, 1), 64.0), (None, at(2024, 8, 1), 128.0),
             (2, at(2024, 8, 1), None)]
    trips = spark.createDataFrame(trips, "payment_type bigint, tpep_pickup_datetime timestamp_ntz, total_amount double")
    rows = history.revenue_by_version(trips, versions).collect()
    found = {(r.payment_type, r.payment_description): (r.trips, r.revenue) for r in rows}
    assert found == {(1, "card"): (1, 1.0), (1, "card "): (2, 0.0), (1, "a"): (0, None), (1, "b"): (2, 0.0), (7, None): (1, 0.0),
                     (7, "app"): (1, 64.0), (None, None): (1, 0.0), (2, "cash"): (1, None), (2, "coins"): (0, None)}
    assert len(rows) == len(found)


# ---------------------------------------------------------------- summaries

def test_spans_come_from_summaries_alone(spark, sf_mid):
    lake, d = Lake(spark, tempfile.mkdtemp(prefix="run-")), Deployment(spark, sf_mid)
    silver = valid_trips(d.silver()).select("pickup_year_month", "pu_location_id", "do_location_id", "fare_amount", "is_valid_trip").cache()
    loading.summarise_months(lake, silver.where("pickup_year_month != '2024-09' OR pu_location_id = 132"))
    loading.summarise_months(lake, silver, ["2024-09"])
    spans = loading.month_spans(lake)
    assert not any("silver" in f or "trip_records" in f for f in spans.inputFiles())
    rows = silver.collect()
    months = sorted({r.pickup_year_month for r in rows})
    found = {(r.first_month, r.last_month): r for r in spans.collect()}
    assert sorted(found) == [(a, b) for a in months for b in months if a <= b]
    for (a, b), r in found.items():
        inside = [x for x in rows if a <= x.pickup_year_month <= b]
        fares = sorted(x.fare_amount for x in inside if x.fare_amount is not None and not math.isnan(x.fare_amount))
        assert r.trips == len(inside)
        assert r.routes == pytest.approx(len({(x.pu_location_id, x.do_location_id) for x in inside}), rel=0.05)
        for value, rank in ((r.fare_p50, 0.5), (r.fare_p90, 0.9)):
            low, high = fares.index(value), len(fares) - fares[::-1].index(value)
            assert low - 0.01 * len(fares) <= rank * len(fares) <= high + 0.01 * len(fares)


def test_months_without_fares_have_no_quantiles(spark):
    trips = spark.createDataFrame([("2025-01", 1, 2, None, True), ("2025-01", 2, 1, math.nan, True), ("2025-02", 1, 2, 5.0, True)],
                                  "pickup_year_month string, pu_location_id int, do_location_id int, fare_amount double, is_valid_trip boolean")
    found = summaries.span_figures(summaries.month_summaries(trips), ["2025-01", "2025-02"]).collect()
    assert sorted((r.first_month, r.last_month, r.trips, r.routes, r.fare_p50) for r in found if r.first_month == r.last_month or r.fare_p90) == [
        ("2025-01", "2025-01", 2, 2, None), ("2025-01", "2025-02", 3, 2, 5.0), ("2025-02", "2025-02", 1, 1, 5.0)]
