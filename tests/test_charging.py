"""Charging sites against plain distance computations."""

import math

import pytest
from pyspark.sql import functions as F

from regstar.operators import charging
from regstar.plans import jobs


def km(a, b):
    """Great-circle distance of two (latitude, longitude) pairs by the haversine formula."""
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def stage(spark, rows):
    return spark.createDataFrame(rows, "is_wa_record boolean, vehicle_latitude double, vehicle_longitude double")


def test_few_positions_get_a_site_each(spark):
    nan = float("nan")
    rows = [(True, 47.0, -122.0)] * 3 + [(True, 46.0, 180.0), (False, 1.0, 1.0), (None, 1.0, 1.0), (True, None, 1.0),
                                         (True, 91.0, 1.0), (True, nan, 1.0), (True, 1.0, -181.0)]
    positions = charging.vehicle_positions(stage(spark, rows))
    got = charging.charging_sites(positions, 5).orderBy("latitude").collect()
    assert [(r["latitude"], r["longitude"], r["vehicles"]) for r in got] == [(46.0, 180.0, 1), (47.0, -122.0, 3)]
    assert all(r["mean_distance_km"] == pytest.approx(0, abs=1e-6) for r in got)
    assert sorted(r["site_id"] for r in got) == [1, 2]
    assert charging.charging_sites(positions.limit(0), 5).count() == 0


def test_sites_are_near_the_registered_vehicles(spark, data_dir):
    sites = jobs.charging_sites(spark, f"{data_dir}/sf0.01").collect()
    cars = (jobs.bronze_to_stage(spark, f"{data_dir}/sf0.01")
                .where("is_wa_record and vehicle_latitude between -90 and 90 and vehicle_longitude between -180 and 180"))
    zips = (cars.where("zip_code is not null").groupBy("zip_code")
                .agg(F.count("*").alias("n"), F.avg("vehicle_latitude"), F.avg("vehicle_longitude"))
                .orderBy(F.desc("n"), "zip_code").limit(20).collect())
    at = [tuple(r) for r in cars.select("vehicle_latitude", "vehicle_longitude").collect()]
    places = [(r["latitude"], r["longitude"]) for r in sites]
    ways = {p: min(km(p, s) for s in places) for p in set(at)}
    mean = sum(ways[p] for p in at) / len(at)
    plain = {p: min(km(p, (r[2], r[3])) for r in zips) for p in set(at)}
    print("mean km", mean, "at the largest ZIP codes", sum(plain[p] for p in at) / len(at))
    assert len(sites) == 20 and sum(r["vehicles"] for r in sites) == len(at)
    assert sum(r["vehicles"] * (r["mean_distance_km"] or 0) for r in sites) / len(at) == pytest.approx(mean, rel=1e-6)
    assert mean <= 0.6 * sum(plain[p] for p in at) / len(at)
