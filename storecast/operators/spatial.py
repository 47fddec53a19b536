"""Exact nearest-neighbour search between two sets of places on the sphere.

Places become points in a cube, which is cut into cells, each cell into
4 x 4 x 4 smaller ones, and so on.  A query starts with the largest cells and
goes down: of the cells that hold places it keeps those that can hold its
nearest one.  A cell drops out when its closest corner or side is farther away
than a known place of another cell.  Only in the few smallest cells left are
places compared one by one, so a query far from all places, or in a dense
city, meets few of them too.  No candidate list is capped.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.geo import EARTH_RADIUS_KM

# Cell edges in earth radii, from a quarter of the globe to about 100 m.
CELL_SIZES = [4.0 ** -level for level in range(9)]
AXES = ("x", "y", "z")
CELL = ["cx", "cy", "cz"]

# Squared distance (in earth radii) that rounding may add or take: about 20 cm.
ROUNDING = 1e-15


def _with_point(df: DataFrame, lat: str, lon: str, prefix: str = "") -> DataFrame:
    """Add the place's point in the cube from 0 to 2."""
    la, lo = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    point = (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))
    return df.withColumns({prefix + axis: c + 1 for axis, c in zip(AXES, point)})


def _cell_of(size: float) -> list[Column]:
    return [F.floor(F.col(f"w_{axis}") / size).alias(c) for axis, c in zip(AXES, CELL)]


def _sum_of_squares(parts: list[Column]) -> Column:
    return reduce(Column.__add__, [p * p for p in parts])


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    p1, p2 = F.radians(F.col(lat1).cast("double")), F.radians(F.col(lat2).cast("double"))
    dl = F.radians(F.col(lon2).cast("double")) - F.radians(F.col(lon1).cast("double"))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))))


def pairs_to_compare(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct place of ``queries`` with the ``places`` that may be its nearest.

    Both hold distinct places, as ``lat, lon`` and ``w_lat, w_lon``; so do the pairs.
    """
    targets = _with_point(places, "w_lat", "w_lon", "w_")
    largest = F.array(*[F.struct(*[F.lit(n).cast("long").alias(c) for n, c in zip(cell, CELL)])
                        for cell in itertools.product(range(3), repeat=3)])
    found = _with_point(queries, "lat", "lon").select("*", F.inline(largest))
    for level, size in enumerate(CELL_SIZES):
        cells = targets.groupBy(*_cell_of(size)).agg(F.min(F.struct("w_x", "w_y", "w_z")).alias("known"))
        if level:  # the cells inside those found before
            inside = [F.floor(F.col(c) / 4).alias(f"in_{c}") for c in CELL]
            found = found.withColumnsRenamed({c: f"in_{c}" for c in CELL})
            found = found.join(cells.select("*", *inside), [f"in_{c}" for c in CELL]).drop(*[f"in_{c}" for c in CELL])
        else:
            found = found.join(cells, CELL)
        gap = _sum_of_squares([F.greatest(F.col(c) * size - F.col(a), F.col(a) - (F.col(c) + 1) * size, F.lit(0.0))
                               for a, c in zip(AXES, CELL)])
        reach = _sum_of_squares([F.col(a) - F.col(f"known.w_{a}") for a in AXES])
        found = (found.withColumn("reach", F.min(reach).over(Window.partitionBy("lat", "lon")))
                 .where(gap <= F.col("reach") + ROUNDING).drop("reach", "known"))
    return found.join(targets.select("w_lat", "w_lon", *_cell_of(CELL_SIZES[-1])), CELL).select(
        "lat", "lon", "w_lat", "w_lon")


def nearest_places(queries: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct ``(lat, lon)`` of ``queries``, the nearest ``(lat, lon)`` of ``places``.

    Returns ``lat, lon, w_lat, w_lon, distance_km`` (haversine on a sphere of
    radius :data:`EARTH_RADIUS_KM`); ties go to the smallest ``w_lat``, then
    ``w_lon``.  Places without coordinates are left out.  No rows when
    ``places`` is empty.
    """
    # The places are read once, not once for each cell size.
    targets = places.select(F.col("lat").alias("w_lat"), F.col("lon").alias("w_lon")).distinct().checkpoint()
    pairs = pairs_to_compare(queries.select("lat", "lon").distinct(), targets)
    best = F.min(F.struct(_distance_km("lat", "lon", "w_lat", "w_lon").alias("distance_km"), "w_lat", "w_lon"))
    return pairs.groupBy("lat", "lon").agg(best.alias("b")).select(
        "lat", "lon", "b.w_lat", "b.w_lon", "b.distance_km")
