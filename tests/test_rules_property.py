"""Labels of random trips equal a plain-Python statement of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabworks.operators import clean
from cabworks.operators.rules import ANOMALY_LABELS, VALIDITY_LABELS
from tests.rows import trip, trips_df

BASE = dt.datetime(2025, 3, 9, 0, 0)
numbers = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 100.0, 100.01, 5.0]),
                    st.floats(min_value=-500, max_value=500, allow_nan=False))
trips = st.fixed_dictionaries({
    "pickup_min": st.one_of(st.none(), st.integers(0, 24 * 60)),
    "dropoff_sec": st.one_of(st.none(), st.sampled_from([-60, 0, 21600, 21601]),
                             st.integers(-3600, 30000)),
    "trip_distance": numbers,
    "total_amount": numbers,
    "fare_amount": numbers,
    "passenger_count": st.one_of(st.none(), st.integers(0, 4)),
    "rate_code_id": st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 5, 6, 7, 99, 0])),
})


def expected(t):
    """The rules as plain Python.

    A comparison with a NULL operand never fires; NaN orders above every
    number (so it is never below zero and always above a bound).
    """
    pick, drop = t["pickup"], t["dropoff"]
    dist, total, fare = t["trip_distance"], t["total_amount"], t["fare_amount"]

    def lt(a, b):
        return a is not None and not math.isnan(a) and a < b

    def gt(a, b):
        return a is not None and (math.isnan(a) or a > b)

    invalid = []
    if pick is None or drop is None:
        invalid.append(VALIDITY_LABELS[0])
    elif drop < pick:
        invalid.append(VALIDITY_LABELS[1])
    if lt(dist, 0):
        invalid.append(VALIDITY_LABELS[2])
    if lt(total, 0):
        invalid.append(VALIDITY_LABELS[3])
    if t["rate_code_id"] is not None and t["rate_code_id"] not in (1, 2, 3, 4, 5, 6):
        invalid.append(VALIDITY_LABELS[4])
    anomaly = []
    if pick is not None and drop is not None and (drop - pick).total_seconds() / 60 > 360:
        anomaly.append(ANOMALY_LABELS[0])
    if gt(dist, 100):
        anomaly.append(ANOMALY_LABELS[1])
    if t["passenger_count"] == 0:
        anomaly.append(ANOMALY_LABELS[2])
    if dist == 0 and gt(fare, 0):
        anomaly.append(ANOMALY_LABELS[3])
    return ", ".join(invalid) or None, ", ".join(anomaly) or None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(trips, min_size=40, max_size=80))
def test_labels_match_plain_rules(spark, cases):
    rows = []
    for i, c in enumerate(cases):
        pick = None if c["pickup_min"] is None else BASE + dt.timedelta(minutes=c["pickup_min"])
        drop = None
        if c["dropoff_sec"] is not None:
            drop = (pick or BASE) + dt.timedelta(seconds=c["dropoff_sec"])
        rows.append(trip(tpep_pickup_datetime=pick, tpep_dropoff_datetime=drop, vendor_id=i,
                         trip_distance=c["trip_distance"], total_amount=c["total_amount"],
                         fare_amount=c["fare_amount"], passenger_count=c["passenger_count"],
                         rate_code_id=c["rate_code_id"]))
    df = trips_df(spark, rows).withColumn("is_valid_payment", F.lit(True))
    got = {r.vendor_id: r for r in clean.label_trips(clean.time_columns(df)).collect()}
    for i, row in enumerate(rows):
        want_invalid, want_anomaly = expected({
            "pickup": row["tpep_pickup_datetime"], "dropoff": row["tpep_dropoff_datetime"],
            **{k: row[k] for k in ("trip_distance", "total_amount", "fare_amount",
                                   "passenger_count", "rate_code_id")}})
        r = got[i]
        assert (r.invalid_reason, r.anomaly_reason) == (want_invalid, want_anomaly), repr(sorted(row.items()))
        assert r.is_valid_trip is (want_invalid is None)
        assert r.is_anomaly is (want_anomaly is not None)
