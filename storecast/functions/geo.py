"""Great-circle distance on a spherical earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
