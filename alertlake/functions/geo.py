"""Geodesy and grid expressions on flat longitude/latitude columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), km.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def in_rectangle(lon: Column, lat: Column, left, right, bottom, top) -> Column:
    """Edges included.  Bounds may be literals or columns."""
    return lon.between(left, right) & lat.between(bottom, top)


def valid_point(lon: Column, lat: Column) -> Column:
    """Both present and within [-180, 180] x [-90, 90]; never null."""
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def grid_cell(value: Column, cell_deg: float) -> Column:
    """floor(value / cell_deg) as BIGINT, in double precision."""
    return F.floor(value / F.lit(float(cell_deg))).cast("bigint")


def z_order(lon: Column, lat: Column, bits: int = 24) -> Column:
    """The place of a point on a curve that fills the world square by square, so that points
    that follow one another lie in a compact area: the bits of both coordinates in turn."""
    def spread(share: Column) -> Column:
        value = F.least(F.floor(share * float(1 << bits)).cast("bigint"), F.lit((1 << bits) - 1))
        for shift in (16, 8, 4, 2, 1):
            # Groups of ``shift`` bits stay, with gaps as wide between them.
            kept = sum(((1 << shift) - 1) << at for at in range(0, 2 * bits, 2 * shift))
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(kept))
        return value

    return F.shiftleft(spread((lon + 180) / 360), 1).bitwiseOR(spread((lat + 90) / 180))


def radius_box(lon0: float, lat0: float, radius_km: float,
               earth_km: float = EARTH_RADIUS_KM) -> tuple[float, float, float, float]:
    """A lon/lat rectangle that contains every point within ``radius_km``.

    Used as a pre-filter that Parquet can push down before the exact distance
    test.  Near the poles the longitude range widens to the whole circle.
    """
    dlat = math.degrees(radius_km / earth_km) * 1.01 + 1e-9
    south, north = max(-90.0, lat0 - dlat), min(90.0, lat0 + dlat)
    max_abs_lat = max(abs(south), abs(north))
    if max_abs_lat >= 89.999:
        return -180.0, 180.0, south, north
    dlon = dlat / math.cos(math.radians(max_abs_lat))
    if dlon >= 180.0:
        return -180.0, 180.0, south, north
    return lon0 - dlon, lon0 + dlon, south, north


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(distance_km: float, earth_km: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere of a great-circle distance."""
    return 2.0 * math.sin(min(math.pi, distance_km / earth_km) / 2.0)
