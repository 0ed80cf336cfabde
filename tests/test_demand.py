"""Trips under way, fare outliers and forecasts on small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabworks.operators import demand
from tests.rows import trip
from tests.test_keys import silver_like


def at(day, hour, minute=0, second=0, micro=0, month=2):
    return dt.datetime(2025, month, day, hour, minute, second, micro)


def ride(start, end, **values):
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end, **values)


def test_trips_count_in_every_hour_they_touch(spark):
    rows = [ride(at(1, 23, 50), at(2, 0, 10)), ride(at(1, 23, 55), at(2, 0, 0)),
            ride(at(2, 0, 10), at(2, 0, 20)), ride(at(2, 0, 30), at(2, 0, 30))]
    found = {r.hour_start: (r.peak_trips, r.trip_minutes)
             for r in demand.concurrent_trips(silver_like(spark, rows)).collect()}
    assert found == {at(1, 23): (2, 15.0), at(2, 0): (1, 20.0)}


def test_parts_of_a_second_count(spark):
    rows = [ride(at(1, 8, 0, 0, 250_000), at(1, 8, 0, 0, 750_000))]
    assert demand.concurrent_trips(silver_like(spark, rows)).first().trip_minutes == pytest.approx(0.5 / 60)


def test_a_fare_of_exactly_the_factor_is_no_outlier(spark):
    fares = [10.0, 10.0, 10.0, 30.0, 30.01, 30.01]
    rows = [trip(fare_amount=f) for f in fares[:-1]] + [trip(fare_amount=99.0, pu_location_id=1)]
    found = demand.route_fare_outliers(silver_like(spark, rows)).collect()
    assert [(r.fare_amount, r.typical_fare, r.route_trips) for r in found] == [(30.01, 10.0, 5)]
    even = demand.route_fare_outliers(silver_like(spark, [trip(fare_amount=f) for f in fares]), factor=1.5)
    assert [(r.fare_amount, r.typical_fare) for r in even.collect()] == [(30.01, 20.0)] * 2


def test_forecast_ignores_the_month_it_predicts(spark):
    before = [ride(at(d, 9, m), at(d, 9, m + 5), pu_location_id=7) for d in range(1, 29) for m in range(3)]
    month = [ride(at(3, 9, 0, month=3), at(3, 9, 5, month=3), pu_location_id=7)]
    more = month + [ride(at(4, h, 0, month=3), at(4, h, 5, month=3), pu_location_id=z) for h in range(9) for z in (7, 8)]
    few, many = ({(r.pu_location_id, r.hour_start): r for r in demand.zone_forecast(silver_like(spark, before + m)).collect()}
                 for m in (month, more))
    assert len(few) == 31 * 24 and few.keys() == many.keys()
    assert all(few[k].predicted_trips == many[k].predicted_trips for k in few)
    assert few[7, at(3, 9, month=3)].actual_trips == 1
    assert few[7, at(3, 9, month=3)].repeated_trips == 3
    assert few[7, at(3, 9, month=3)].predicted_trips == pytest.approx((4 * 3 + 3 / 24) / 5)


def test_forecast_without_earlier_months_is_empty(spark):
    rows = silver_like(spark, [trip()])
    assert demand.zone_forecast(rows).count() == 0
    assert demand.zone_forecast(rows.where(F.lit(False))).count() == 0


def test_forecast_beats_a_plain_repeat(spark, sf_mid):
    from cabworks.plans.modelling import silver_trips
    errors = demand.forecast_errors(demand.zone_forecast(silver_trips(spark, sf_mid))).first()
    assert errors.forecast_error < errors.repeat_error
