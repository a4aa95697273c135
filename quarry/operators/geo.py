"""Joins of places on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def neighbours(places: DataFrame, key: str, latitude: str, longitude: str, radius_km: float) -> DataFrame:
    """Pairs (``key``, ``neighbour``) of different places at most ``radius_km`` apart, in both directions.

    ``places`` has one row per ``key``, with coordinates in degrees.  Distances
    are great-circle distances.  Each place is a point on the unit sphere in
    space, where the straight line through the globe grows with the distance over
    ground.  Space is cut into cubes as wide as the longest line that counts, so
    neighbours lie in the same cube or one beside it.  The join compares only
    those, and neither the poles nor the 180th meridian are special.
    """
    longest = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    width = longest * 1.000001 + 1e-9
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.select(F.col(key), lat.alias("lat"), lon.alias("lon"), *[v.alias(a) for a, v in axes.items()])
    cube = {a: F.floor(F.col(a) / width) for a in axes}
    here = points.select(key, "lat", "lon", *[c.alias(f"c{a}") for a, c in cube.items()])
    there = points.select(F.col(key).alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                          *[c.alias(f"c{a}") for a, c in cube.items()])
    for a in axes:
        there = there.withColumn(f"c{a}", F.explode(F.array(*[F.col(f"c{a}") + step for step in (-1, 0, 1)])))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + (
        F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return here.join(there, [f"c{a}" for a in axes]).filter(
        (F.col(key) != F.col("neighbour")) & (distance <= radius_km)).select(key, "neighbour")
