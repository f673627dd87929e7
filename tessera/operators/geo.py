"""Geographic filters on latitude/longitude columns, as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def in_box(lat: Column, lon: Column, top_left: tuple[float, float], bottom_right: tuple[float, float]) -> Column:
    """Inside the rectangle, bounds included; ``top_left`` and ``bottom_right`` are (lat, lon)."""
    (top, left), (bottom, right) = top_left, bottom_right
    return lat.between(bottom, top) & lon.between(left, right)


def in_polygon(lat: Column, lon: Column, vertices: Sequence[tuple[float, float]]) -> Column:
    """Even-odd rule in the (lon, lat) plane, after a bounding-box prefilter.

    Each edge that a ray from the point towards +lon crosses flips the parity; the
    crossing tests are plain arithmetic, so the whole test is one generated expression.
    """
    lats = [v[0] for v in vertices]
    lons = [v[1] for v in vertices]
    box = lat.between(min(lats), max(lats)) & lon.between(min(lons), max(lons))
    crossings = []
    n = len(vertices)
    for i in range(n):
        (yi, xi), (yj, xj) = vertices[i], vertices[(i + 1) % n]
        if yi == yj:
            continue
        straddles = (F.lit(yi) > lat) != (F.lit(yj) > lat)
        x_at = F.lit(xi) + (lat - F.lit(yi)) * F.lit((xj - xi) / (yj - yi))
        crossings.append(F.when(straddles & (lon < x_at), F.lit(1)).otherwise(F.lit(0)))
    parity = crossings[0]
    for c in crossings[1:]:
        parity = parity + c
    return F.coalesce(box & (parity % 2 == 1), F.lit(False))


def haversine_km(lat: Column, lon: Column, centre: tuple[float, float], radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance from ``centre`` (lat, lon) on a sphere."""
    lat0, lon0 = map(math.radians, centre)
    phi = F.radians(lat)
    dphi = phi - F.lit(lat0)
    dlmb = F.radians(lon) - F.lit(lon0)
    a = F.pow(F.sin(dphi / 2), 2) + F.lit(math.cos(lat0)) * F.cos(phi) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def within_distance(lat: Column, lon: Column, centre: tuple[float, float], km: float) -> Column:
    """Within ``km`` of ``centre``, with a latitude/longitude box prefilter that Parquet
    statistics can use before the exact great-circle test."""
    dlat = math.degrees(km / EARTH_RADIUS_KM)
    cond = lat.between(centre[0] - dlat, centre[0] + dlat)
    if abs(centre[0]) + dlat < 89.0:
        dlon = dlat / math.cos(math.radians(abs(centre[0]) + dlat))
        if dlon < 180:
            lo, hi = centre[1] - dlon, centre[1] + dlon
            if lo >= -180 and hi <= 180:
                cond = cond & lon.between(lo, hi)
    return F.coalesce(cond & (haversine_km(lat, lon, centre) <= km), F.lit(False))
