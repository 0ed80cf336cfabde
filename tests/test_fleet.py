"""Waiting cabs, long-run shares and changes of level, against plain statements of each."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from cabworks.operators.fleet import best_runs, cab_balance, cab_drift, demand_breaks

SCHEMA = ("pu_location_id int, do_location_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_duration_minutes double, is_valid_trip boolean, pickup_date date")
START = dt.datetime(2025, 3, 8, 21)


def trips_of(spark, trips):
    """Valid trips given as (from, to, pickup, drop-off)."""
    return spark.createDataFrame([(a, b, t, u, (u - t).total_seconds() / 60, True, t.date()) for a, b, t, u in trips], SCHEMA)


def plain_balance(trips, wait=dt.timedelta(minutes=30)):
    """A queue of waiting cabs for each zone, served pickup by pickup."""
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    out = {}
    count = lambda zone, t, i: out.setdefault((zone, hour(t)), [0, 0, 0, 0]).__setitem__(i, out[zone, hour(t)][i] + 1)
    for zone in {t[0] for t in trips} | {t[1] for t in trips}:
        queue = sorted(u for _, b, _, u in trips if b == zone)
        for u in queue:
            count(zone, u, 2)
        for t in sorted(t for a, _, t, _ in trips if a == zone):
            count(zone, t, 0)
            waiting = [u for u in queue if u < t and t - u <= wait]
            if waiting:
                queue.remove(waiting[0])
            else:
                count(zone, t, 1)
        for u in queue:
            count(zone, u, 3)
    return sorted((zone, hour, *figures) for (zone, hour), figures in out.items())


@pytest.mark.parametrize("seed, zones, step", [(1, 2, 60), (2, 1, 600), (3, 4, 1)])
def test_cab_balance_equals_a_simulated_queue(spark, seed, zones, step):
    pick = random.Random(seed)
    trips = []
    for _ in range(400):
        # Coarse times give many equal instants and waits of exactly half an hour, over three days.
        t = START + dt.timedelta(seconds=pick.randrange(0, 30 * 3600, step))
        trips.append((pick.randint(1, zones), pick.randint(1, zones), t, t + dt.timedelta(seconds=pick.randrange(0, 7200, step))))
    found = cab_balance(trips_of(spark, trips).repartition(7)).collect()
    assert sorted(map(tuple, found)) == plain_balance(trips)


def test_batches_cut_a_zone_anywhere(spark):
    trips = [(1, 1, START + dt.timedelta(minutes=7 * i), START + dt.timedelta(minutes=7 * i + i % 50)) for i in range(300)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        assert sorted(map(tuple, cab_balance(trips_of(spark, trips)).collect())) == plain_balance(trips)
    finally:
        spark.conf.set(setting, before)


def test_cab_drift_equals_the_dense_solution(spark):
    pick = random.Random(4)
    trips = [(pick.choice([1, 1, 2, 3]), pick.choice([1, 2, 3, 3, 9]), START, START) for _ in range(60)]
    found = {r.location_id: r for r in cab_drift(trips_of(spark, trips * 2)).collect()}
    zones = [1, 2, 3, 9]
    step = np.full((4, 4), 1 / 4)
    for i, zone in enumerate(zones[:3]):
        to = [b for a, b, _, _ in trips if a == zone]
        step[i] = 0.15 / 4 + 0.85 * np.array([to.count(z) for z in zones]) / len(to)
    shares = np.linalg.solve(np.vstack([(step.T - np.eye(4))[:3], np.ones(4)]), [0, 0, 0, 1])
    assert np.allclose([found[z].cab_share for z in zones], shares, rtol=1e-9)
    assert [found[z].pickups for z in zones] == [2 * sum(a == z for a, *_ in trips) for z in zones]
    assert cab_drift(trips_of(spark, trips).limit(0)).count() == 0


def plain_runs(values, shortest, weight):
    """The cheapest cutting by trying all of them."""
    n = len(values)
    penalty = weight * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for cuts in range(n // shortest):
        for inner in itertools.combinations(range(shortest, n - shortest + 1), cuts):
            edges = [0, *inner, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((cost + penalty * cuts, edges[:-1]))
    least = min(cost for cost, _ in found)
    return min((len(e), e) for cost, e in found if cost <= least * (1 + 1e-9) + 1e-9)[1]


def test_runs_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for i in range(300):
        levels = rng.integers(0, 12, 4)
        values = np.repeat(levels, rng.integers(1, 6, 4)).astype(float) + rng.integers(0, 3, 1 + i % 3).max() * (rng.random() < .5)
        values += rng.integers(0, 2, len(values)) * (i % 4 > 0)
        if len(values) > 1:
            assert best_runs(values, 3, 3.0) == (plain_runs(values, 3, 3.0) if len(values) >= 6 else [0]), values


def test_demand_breaks_finds_a_planted_change(spark):
    day = lambda i: START + dt.timedelta(days=i)
    trips = [(1, 1, day(i), day(i)) for i in range(60) for _ in range(3 + i % 2 + 9 * (i >= 25))] + [(2, 1, day(30), day(30))]
    found = sorted(map(tuple, demand_breaks(trips_of(spark, trips)).collect()))
    date = lambda i: day(i).date()
    assert found == [(1, date(0), date(24), pytest.approx(3.48)), (1, date(25), date(59), pytest.approx(12 + 18 / 35)),
                     (2, date(0), date(59), pytest.approx(1 / 60))]
    assert demand_breaks(trips_of(spark, trips).limit(0)).count() == 0
