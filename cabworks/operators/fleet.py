"""Where cabs are: waiting and missing ones, where they gather, and when demand changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabworks.operators.demand import HOUR_MICROS, hour_start, wall_micros
from cabworks.operators.reports import valid_trips
from cabworks.session import checkpoint_root

DAY_MICROS = 24 * HOUR_MICROS


# ---------------------------------------------------------------- waiting cabs

def compose_limits(group: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the limits that all rows of its group so far impose together.

    A row keeps a number from falling below ``low`` and then from rising above ``high``.
    Doing so for several rows in turn is again such a pair of limits, so they combine by
    doubling steps instead of one by one.
    """
    low, high = np.minimum(low, high), high.copy()
    step = 1
    while step < len(group):
        same = np.flatnonzero(group[step:] == group[:-step]) + step
        if not len(same):
            break
        below, above = (np.clip(x[same - step], low[same], high[same]) for x in (low, high))
        low[same], high[same] = below, above
        step *= 2
    return low, high


def _limits_so_far(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces ``low`` and ``high`` by the limits of all rows of the same keys up to each row.

    Rows must be sorted by the keys within their partition.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, carried = None, (0, 0)
        for frame in frames:
            if not len(frame):
                continue
            named = frame[keys].to_numpy()
            group = np.concatenate([[0], np.cumsum((named[1:] != named[:-1]).any(axis=1))])
            low, high = compose_limits(group, frame["low"].to_numpy(), frame["high"].to_numpy())
            if last is not None and (named[0] == last).all():
                # The group goes on from the batch before.
                first = group == 0
                low[first], high[first] = (np.clip(x, low[first], high[first]) for x in carried)
            last, carried = named[-1], (low[-1], high[-1])
            yield frame.assign(low=low, high=high)

    return rows.mapInPandas(scan, rows.schema)


def cab_balance(silver: DataFrame, wait_minutes: int = 30, longest_minutes: int = 360) -> DataFrame:
    """Pickups without a waiting cab, and drop-offs whose cab nobody took, per zone and hour.

    Each drop-off leaves a cab in its zone for one pickup after it, at most
    ``wait_minutes`` later. Pickups are served in time order and take the cab that has
    waited longest. Valid trips of at most ``longest_minutes`` count.

    A zone's cabs are taken in the order they arrive. So all there is to know before a
    pickup is how many cabs are gone: taken, or given up since they waited too long. The
    n-th pickup raises that number by one, within limits given by the drop-offs so far. Such
    limits combine in any grouping: each zone and day is worked on by itself, then a zone's
    few days are put in order. No pair of trips is formed, and a busy zone is spread over
    its days.
    """
    trips = valid_trips(silver).where(F.col("trip_duration_minutes") <= longest_minutes)
    event = lambda zone, at, kind: F.struct(F.col(zone).alias("zone"), at.alias("at"), F.lit(kind).alias("kind"))
    left = wall_micros("tpep_dropoff_datetime")
    # At one instant a pickup comes first: it can't take a cab that arrives then, but still one that is due to leave.
    events = (trips.select(F.explode(F.array(
        event("pu_location_id", wall_micros("tpep_pickup_datetime"), 0), event("do_location_id", left, 1),
        event("do_location_id", left + wait_minutes * 60_000_000, 2))).alias("e")).select("e.*")
        .where("zone IS NOT NULL").withColumn("day", F.floor(F.col("at") / DAY_MICROS)))
    ahead = Window.partitionBy("zone", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = {"pickups": 0, "arrived": 1, "expired": 2}
    number = lambda kind: F.count_if(F.col("kind") == kind)
    days = events.groupBy("zone", "day").agg(*[number(k).alias(f"all_{c}") for c, k in kinds.items()])
    earlier = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("zone", "day", *[F.coalesce(F.sum(f"all_{c}").over(earlier), F.lit(0)).alias(f"old_{c}") for c in kinds])
    counted = (events.select("*", *[number(k).over(ahead).alias(c) for c, k in kinds.items()])
               .where("kind < 2").join(days, ["zone", "day"])
               .select("zone", "day", "at", "kind", *[(F.col(c) + F.col(f"old_{c}")).alias(c) for c in kinds]))

    # Cabs gone after the n-th pickup, minus n, stay within these limits.
    pickups = (counted.where("kind = 0").select(
        "zone", "day", "at", "pickups", "arrived", "expired",
        (F.col("expired") + 1 - F.col("pickups")).alias("low"), (F.col("arrived") - F.col("pickups")).alias("high"))
        .repartition("zone", "day").sortWithinPartitions("zone", "day", "pickups"))
    within = _limits_so_far(pickups, ["zone", "day"])
    ends = within.groupBy("zone", "day").agg(F.max_by(F.struct("low", "high"), "pickups").alias("e")).select("zone", "day", "e.*")
    by_zone = _limits_so_far(ends.repartition("zone").sortWithinPartitions("zone", "day"), ["zone"])
    clip = lambda value, low, high: F.least(F.greatest(value, low), high)
    started = by_zone.select("zone", "day", F.lag(clip(F.lit(0), F.col("low"), F.col("high")), 1, 0).over(
        Window.partitionBy("zone").orderBy("day")).alias("start"))
    of_day = Window.partitionBy("zone", "day").orderBy("pickups")
    after = clip(F.col("start"), F.col("low"), F.col("high"))
    served = (within.join(started, ["zone", "day"]).withColumn("after", after + F.col("pickups"))
              .withColumn("before", F.lag("after").over(of_day))
              .withColumn("before", F.coalesce("before", F.col("start") + F.col("pickups") - 1))
              .withColumn("found", F.greatest("before", "expired") < F.col("arrived")))

    taken = served.where("found").select("zone", F.col("after").alias("arrived"), F.lit(True).alias("taken"))
    hour = F.floor(F.col("at") / HOUR_MICROS).alias("hour")
    none = F.lit(0)
    wanted = served.select("zone", hour, F.lit(1).alias("pickups"), F.when(F.col("found"), 0).otherwise(1).alias("short_pickups"),
                           none.alias("dropoffs"), none.alias("idle_dropoffs"))
    offered = (counted.where("kind = 1").join(taken, ["zone", "arrived"], "left")
               .select("zone", hour, none.alias("pickups"), none.alias("short_pickups"), F.lit(1).alias("dropoffs"),
                       F.when(F.col("taken"), 0).otherwise(1).alias("idle_dropoffs")))
    figures = ["pickups", "short_pickups", "dropoffs", "idle_dropoffs"]
    return (wanted.unionByName(offered).groupBy("zone", "hour").agg(*[F.sum(c).cast("bigint").alias(c) for c in figures])
            .select(F.col("zone").alias("location_id"), hour_start(F.col("hour")).alias("hour_start"), *figures))


# ---------------------------------------------------------------- long run

#: Most zones that the long-run shares are worked out for.
MOST_ZONES = 3000


def long_run_shares(origin: np.ndarray, target: np.ndarray, trips: np.ndarray, zones: int, follow: float,
                    tolerance: float = 1e-12) -> np.ndarray:
    """Shares that a step leaves unchanged; steps are taken until they change no share by more than ``tolerance`` of it."""
    leaving = np.bincount(origin, trips, zones)
    chance = follow * trips / leaving[origin]
    stays = np.where(leaving > 0, 1 - follow, 1.0)
    shares = np.full(zones, 1 / zones)
    while True:
        moved = np.bincount(target, shares[origin] * chance, zones) + (shares @ stays) / zones
        moved /= moved.sum()
        if (np.abs(moved - shares) <= tolerance * moved).all():
            return moved
        shares = moved


def cab_drift(silver: DataFrame, follow: float = 0.85) -> DataFrame:
    """Pickups, drop-offs and the long-run share of cabs of every zone.

    With probability ``follow`` a cab goes where trips from its zone go, in proportion to
    their number; otherwise, and from a zone without pickups, it goes to any zone. Trips are
    added up per pair of zones first, so one task works on at most the square of the number
    of zones, however many trips there are; over ``MOST_ZONES`` zones the job fails.
    """
    flows = (valid_trips(silver).groupBy(F.col("pu_location_id").alias("origin"), F.col("do_location_id").alias("target"))
             .agg(F.count(F.lit(1)).alias("trips")))

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        zones, places = np.unique(frame[["origin", "target"]].to_numpy(), return_inverse=True)
        if len(zones) > MOST_ZONES:
            raise ValueError(f"{len(zones)} zones; shares are worked out for {MOST_ZONES} at most")
        origin, target = places.reshape(-1, 2).T
        trips = frame["trips"].to_numpy(float)
        return pd.DataFrame({"location_id": zones, "pickups": np.bincount(origin, trips, len(zones)).astype(np.int64),
                             "dropoffs": np.bincount(target, trips, len(zones)).astype(np.int64),
                             "cab_share": long_run_shares(origin, target, trips, len(zones), follow)})

    return flows.groupBy().applyInPandas(settle, "location_id int, pickups bigint, dropoffs bigint, cab_share double")


# ---------------------------------------------------------------- changes of level

def best_runs(values: np.ndarray, shortest: int, weight: float) -> list[int]:
    """First places of the runs that cut a series at the least cost.

    A cutting costs the squared distances from each run's mean, and for each cut ``weight``
    times the noise between neighbours times the logarithm of the length. Of equal costs
    (up to a relative 1e-9), fewer runs win, then earlier cuts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = weight * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    # Best cost of the days from each place on, with the number of runs and where the next one begins.
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.concatenate([np.arange(start + shortest, n - shortest + 1), [n]])
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0.0) + cost[ends] + np.where(ends < n, penalty, 0.0)
        least = total.min()
        equal = np.flatnonzero(total <= least * (1 + 1e-9) + 1e-13 * squares[n])
        chosen = equal[np.lexsort((ends[equal], runs[ends[equal]]))[0]]
        cost[start], runs[start], following[start] = total[chosen], runs[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_breaks(silver: DataFrame, shortest: int = 14, weight: float = 3.0) -> DataFrame:
    """Runs of at least ``shortest`` days on which a zone's daily pickups kept one level.

    Every zone with a pickup has a series from the first to the last pickup day of all
    zones, with 0 on days without pickups. Trips are added up per zone and day first; a task
    holds a zone's days. ``weight`` says how clearly a new level must stand out.
    """
    checkpoint_root(silver.sparkSession)
    daily = valid_trips(silver).groupBy("pu_location_id", "pickup_date").agg(F.count(F.lit(1)).alias("pickups")).checkpoint()
    first, last = daily.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    length = (last - first).days + 1 if first else 0

    @F.pandas_udf("array<struct<start: int, stop: int, mean: double>>")
    def cut(days: pd.Series, pickups: pd.Series) -> pd.Series:
        out = []
        for at, n in zip(days, pickups):
            values = np.zeros(length)
            values[np.asarray(at, int)] = n
            starts = best_runs(values, shortest, weight)
            out.append([{"start": a, "stop": b - 1, "mean": values[a:b].mean()} for a, b in zip(starts, [*starts[1:], length])])
        return pd.Series(out)

    day = F.lit(first).cast("date")
    series = daily.groupBy("pu_location_id").agg(F.collect_list(F.struct(
        F.date_diff("pickup_date", day).alias("day"), "pickups")).alias("days"))
    return (series.select("pu_location_id", F.explode(cut(F.col("days.day"), F.col("days.pickups"))).alias("run"))
            .select("pu_location_id", F.date_add(day, F.col("run.start")).alias("first_day"),
                    F.date_add(day, F.col("run.stop")).alias("last_day"), F.col("run.mean").alias("mean_pickups")))
