"""Charging sites placed so that registered vehicles have a short way to the nearest one.

This is the weighted k-median problem on a sphere. Vehicles are first counted per position,
and all later steps read those counts. Candidate sites are drawn in a few passes, each
favouring positions with many vehicles far from the candidates so far; the best k of them
are then moved to the medians of the vehicles nearest to them. Only sites and candidates,
whose number follows from k, ever reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

EARTH_RADIUS_KM = 6371.0
#: Passes that draw candidates, and how many each draws per site wanted.
PASSES, DRAWN_PER_SITE = 5, 2
Point = tuple[float, float, float]


def vehicle_positions(stage: DataFrame) -> DataFrame:
    """(latitude, longitude, x, y, z, vehicles): in-state vehicles with a valid position, by position."""
    lat, lon = F.col("vehicle_latitude"), F.col("vehicle_longitude")
    counted = (stage.where(F.col("is_wa_record") & lat.between(-90, 90) & lon.between(-180, 180))
                    .groupBy(lat.cast("double").alias("latitude"), lon.cast("double").alias("longitude"))
                    .agg(F.count("*").alias("vehicles")))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return counted.select("latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("x"),
                          (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"), "vehicles")


def _kilometres(chord: Column) -> Column:
    """Great-circle distance from the straight distance of two points on the unit sphere."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), chord / 2))


def _nearest(positions: DataFrame, sites: list[Point]) -> DataFrame:
    """Add ``site`` (from 0; the lowest of equally near ones) and ``km`` to it."""
    def add_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, z = (batch.column(c).to_numpy() for c in "xyz")
            chord, site = np.full(len(x), np.inf), np.zeros(len(x), "int32")
            for i, (sx, sy, sz) in enumerate(sites):
                dx, dy, dz = x - sx, y - sy, z - sz
                way = np.sqrt(dx * dx + dy * dy + dz * dz)
                site[way < chord] = i
                np.minimum(chord, way, out=chord)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(site), pa.array(chord)],
                                             names=[*batch.schema.names, "site", "chord"])

    schema = StructType([*positions.schema.fields, StructField("site", IntegerType()), StructField("chord", DoubleType())])
    return positions.mapInArrow(add_nearest, schema).withColumn("km", _kilometres(F.col("chord"))).drop("chord")


def _candidates(positions: DataFrame, k: int, seed: int) -> list[Point]:
    """Distinct positions drawn with chances in proportion to vehicles times distance to those drawn before."""
    found: list[Point] = []
    for number in range(PASSES + 1):
        pull = F.col("vehicles").cast("double")
        rows = positions
        if found:
            rows = _nearest(positions, found).where("km > 0")
            pull = pull * F.col("km")
        drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + number), "latitude", "longitude"), 11) + 1) / float(2 ** 53)
        rows = rows.orderBy(-F.log(drawn) / pull, "latitude", "longitude").limit(DRAWN_PER_SITE * k if found else k)
        found += [tuple(r) for r in rows.select("x", "y", "z").collect()]
    return found


def _best_candidates(candidates: list[Point], weights: list[int], k: int) -> list[Point]:
    """k candidates, each the one that shortens the ways of all candidates' vehicles most."""
    away = [[math.dist(a, b) for b in candidates] for a in candidates]
    nearest, chosen = [2.0] * len(candidates), []
    for _ in range(min(k, len(candidates))):
        left = [i for i in range(len(candidates)) if i not in chosen]
        best = min(left, key=lambda i: sum(w * min(d, n) for w, d, n in zip(weights, away[i], nearest)))
        chosen.append(best)
        nearest = [min(d, n) for d, n in zip(away[best], nearest)]
    return [candidates[i] for i in chosen]


def _moved(positions: DataFrame, sites: list[Point]) -> tuple[list[Point], float]:
    """Each site one step nearer to the median of its vehicles, and the total way to the old sites."""
    pull = F.col("vehicles") / F.greatest("km", F.lit(0.001))
    sums = _nearest(positions, sites).groupBy("site").agg(
        *[F.sum(pull * F.col(c)).alias(c) for c in "xyz"], F.sum(F.col("vehicles") * F.col("km")).alias("way")).collect()
    moved = list(sites)
    for r in sums:
        length = math.hypot(r["x"], r["y"], r["z"])
        if length > 0:
            moved[r["site"]] = (r["x"] / length, r["y"] / length, r["z"] / length)
    return moved, math.fsum(r["way"] for r in sums)


def charging_sites(positions: DataFrame, k: int = 20, steps: int = 15, seed: int = 3) -> DataFrame:
    """(site_id, latitude, longitude, vehicles, mean_distance_km): k sites, or one per position if there are fewer.

    ``positions`` comes from ``vehicle_positions`` and is read some twenty times, so store
    it first. Every vehicle counts at its nearest site. A site that no vehicle is nearest
    to has 0 vehicles and no mean distance.
    """
    spark = positions.sparkSession
    few = positions.select("x", "y", "z", "latitude", "longitude").limit(k + 1).collect()
    if len(few) <= k:
        sites = [(r["x"], r["y"], r["z"]) for r in few]
        places = [(r["latitude"], r["longitude"]) for r in few]
    else:
        candidates = _candidates(positions, k, seed)
        held = {r["site"]: r["n"] for r in _nearest(positions, candidates).groupBy("site")
                                                                         .agg(F.sum("vehicles").alias("n")).collect()}
        now = _best_candidates(candidates, [held.get(i, 0) for i in range(len(candidates))], k)
        sites, shortest = now, math.inf
        for _ in range(steps):
            moved, way = _moved(positions, now)
            if way < shortest:
                sites, gained, shortest = now, shortest - way, way
                if gained < 0.001 * way:
                    break
            now = moved
        places = [(math.degrees(math.asin(max(-1.0, min(1.0, z)))), math.degrees(math.atan2(y, x))) for x, y, z in sites]
    placed = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "site int, latitude double, longitude double")
    if not sites:
        used = positions.selectExpr("0 as site", "vehicles", "0D as km")
    else:
        used = _nearest(positions, sites)
    used = used.groupBy("site").agg(F.sum("vehicles").alias("vehicles"),
                                    (F.sum(F.col("vehicles") * F.col("km")) / F.sum("vehicles")).alias("mean_distance_km"))
    return placed.join(used, "site", "left").select(
        (F.col("site") + 1).cast("long").alias("site_id"), "latitude", "longitude",
        F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"), "mean_distance_km")
