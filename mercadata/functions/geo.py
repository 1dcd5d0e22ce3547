"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points in degrees; NULL when any input is NULL."""
    p1, p2 = F.radians(F.col(lat1) if isinstance(lat1, str) else lat1), F.radians(F.col(lat2) if isinstance(lat2, str) else lat2)
    l1, l2 = F.radians(F.col(lon1) if isinstance(lon1, str) else lon1), F.radians(F.col(lon2) if isinstance(lon2, str) else lon2)
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
