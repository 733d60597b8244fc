"""Shared rides against a plain walk over each route's trips."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tripfare.operators.shared_rides import shared_ride_potential
from tripfare.plans import jobs

SCHEMA = "trip_id long, PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, passenger_count int"


def walk(rows, wait_minutes=5, seats=4):
    routes = defaultdict(list)
    for trip_id, start, end, pickup, passengers in set(map(tuple, rows)):
        routes[start, end].append((pickup, trip_id, passengers or 1))
    found = set()
    for route, trips in routes.items():
        rides = []  # first pickup, passengers, trips
        for pickup, _, passengers in sorted(trips):
            if rides and pickup <= rides[-1][0] + timedelta(minutes=wait_minutes) and rides[-1][1] + passengers <= seats:
                rides[-1][1] += passengers
                rides[-1][2] += 1
            else:
                rides.append([pickup, passengers, 1])
        found.add((*route, len(trips), len(rides), sum(n for _, _, n in rides if n > 1)))
    return found


@pytest.mark.parametrize("wait_minutes, seats", [(5, 4), (0, 4), (90, 6), (5, 1)])
def test_busy_and_quiet_routes_equal_the_walk(spark, wait_minutes, seats):
    rng = random.Random(3)
    start = datetime(2022, 3, 1, 22)
    rows = []
    for i in range(3000):
        route = rng.choice([(1, 1), (1, 1), (1, 2), (rng.randrange(30), 3)])
        pickup = start + timedelta(seconds=rng.randrange(0, 5 * 3600, 20), microseconds=rng.choice([0, 500_000]))
        rows.append((i, *route, pickup, rng.choice([None, 0, 1, 1, 1, 2, 3, 7])))
    rows += rows[:50]
    trips = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = shared_ride_potential(trips, wait_minutes, seats).collect()
    assert {tuple(r) for r in found} == walk(rows, wait_minutes, seats)
    assert shared_ride_potential(trips.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_trips_equal_the_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    found = jobs.shared_ride_potential(spark, data_dir).collect()
    assert {tuple(r) for r in found} == walk(jobs.clean_trips(spark, data_dir).select(*columns).collect())
