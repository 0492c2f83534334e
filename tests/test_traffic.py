"""Live traffic speeds against a direct search over all ended trips."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tripcast.operators.traffic import live_speeds

START = datetime(2016, 3, 1, 8)
SCHEMA = ("id string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, avg_speed_h double, "
          "pickup_cluster int, dropoff_cluster int")


def expected(row, ended):
    found = [e for e in ended if row[1] is not None and e[2] is not None and row[1] - timedelta(hours=1) < e[2] <= row[1]
             and e[3] is not None and abs(e[3]) < float("inf") and e[0] != row[0]]
    groups = [found, [e for e in found if e[4] is not None and e[4] == row[4]], [e for e in found if e[5] is not None and e[5] == row[5]]]
    return [len(found), *(sum(e[3] for e in g) / len(g) if g else None for g in groups)]


def check(spark, trips, ended):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (trips, ended)]
    names = ["n_finished", "speed_finished", "pickup_cluster_speed", "dropoff_cluster_speed"]
    found = live_speeds(*frames).select("id", "pickup_datetime", "pickup_cluster", "dropoff_cluster", *names).collect()
    assert len(found) == len(trips)
    wanted = {(r[0], r[1], r[4], r[5]): expected(r, ended) for r in trips}
    for row in found:
        assert list(row[4:]) == pytest.approx(wanted[tuple(row[:4])], abs=1e-9)


def test_window_ends(spark):
    """A dropoff at the pickup counts, one exactly an hour before does not."""
    ended = [(name, START, START + timedelta(minutes=m), speed, 1, 2) for name, m, speed in [("a", 60, 4.0), ("b", 90, 6.0), ("c", 120, 7.0)]]
    trip = ("x", START + timedelta(hours=2), None, None, 1, 3)
    row = live_speeds(spark.createDataFrame([trip], SCHEMA), spark.createDataFrame(ended, SCHEMA)).first()
    assert (row["n_finished"], row["speed_finished"], row["pickup_cluster_speed"], row["dropoff_cluster_speed"]) == (2, 6.5, 6.5, None)


def test_speeds_equal_a_direct_search(spark):
    """Repeated rows and ids, ties, dropoffs before the pickup, odd speeds, and no time or zone."""
    rng = random.Random(3)
    trips = []
    for i in range(400):
        at = START + timedelta(minutes=rng.randrange(300))
        speed = rng.choice([None, float("nan"), float("inf"), *(rng.uniform(0, 20) for _ in range(20))])
        end = rng.choice([None, *(at + timedelta(minutes=rng.randrange(-20, 90)) for _ in range(20))])
        trips.append((f"t{i % 330}", at, end, speed, rng.choice([None, 0, 1, 2]), rng.choice([None, 0, 1, 2])))
    trips += [trips[5], trips[5], ("none", None, None, None, 1, 1)]
    check(spark, trips, trips[:300])
    check(spark, trips[:3], [])


def test_trips_leave_the_first_join_without_the_other_places(spark):
    """Speeds of all places asked for at a time would make every trip as wide as the city has zones."""
    trips = spark.createDataFrame([("x", START, START + timedelta(hours=1), 5.0, 1, 3)], SCHEMA)
    plan = live_speeds(trips, trips)._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("Join LeftOuter")[0]
    assert "_known0#" in above and "_known#" not in above
