"""Great-circle distance on a sphere of radius 6,371,000 m."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_a(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) over degree inputs."""
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    return F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)


# Rounding may take ``a`` past 1 for opposite points of the globe, which are half a turn apart.


def distance_m_from_a(a: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))


def distance_km_from_a(a: Column) -> Column:
    return F.lit(2 * EARTH_RADIUS_M / 1000.0) * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return distance_m_from_a(haversine_a(lat1, lon1, lat2, lon2))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    return distance_km_from_a(haversine_a(lat1, lon1, lat2, lon2))


def latitude_band_degrees(radius_m: float) -> float:
    """Largest latitude difference two points within radius_m can have.

    Because a >= sin²(Δφ/2), a distance d implies |Δφ| <= d / R, so a latitude
    band of this width never rejects a true match.  A tiny margin covers
    floating-point error in the trigonometry.
    """
    return math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-6) + 1e-9


def latitude_cell(lat: Column, cell_degrees: float) -> Column:
    return F.floor(lat / F.lit(cell_degrees)).cast("long")


def longitude_band_degrees(radius_m: float, max_abs_lat: float) -> float | None:
    """Largest longitude difference of two points within radius_m, both at |lat| <= max_abs_lat.

    From a >= cos φ1 · cos φ2 · sin²(Δλ/2) >= cos² φmax · sin²(Δλ/2).  None
    when the bound is useless (near the poles): then only latitude blocks.
    """
    c = math.cos(math.radians(min(max_abs_lat + latitude_band_degrees(radius_m), 90.0)))
    ratio = math.sin(radius_m / (2 * EARTH_RADIUS_M)) / c if c > 0 else float("inf")
    if ratio >= 0.5:
        return None
    return math.degrees(2 * math.asin(ratio)) * (1 + 1e-6) + 1e-9


def grid_cells(lat: Column, lon: Column, lat_deg: float, lon_deg: float | None) -> Column:
    """The (lat, lon) cell of a point as a struct; lon is 0 when not blocking by longitude."""
    lon_cell = F.floor(lon / F.lit(lon_deg)).cast("long") if lon_deg else F.lit(0).cast("long")
    return F.struct(latitude_cell(lat, lat_deg).alias("la"), lon_cell.alias("lo"))


def neighbour_cells(lat: Column, lon: Column, lat_deg: float, lon_deg: float | None) -> Column:
    """The point's cell and its neighbours (3 x 3, or 3 when not blocking by longitude), as an array."""
    la = latitude_cell(lat, lat_deg)
    lo = F.floor(lon / F.lit(lon_deg)).cast("long") if lon_deg else None
    cells = []
    for i in (-1, 0, 1):
        for j in ((-1, 0, 1) if lo is not None else (0,)):
            cells.append(F.struct((la + i).alias("la"), ((lo + j) if lo is not None else F.lit(0).cast("long")).alias("lo")))
    return F.array(*cells)


def max_abs_latitude(df, lat_col: str) -> float:
    """Largest |latitude| of a dimension (one small aggregate), for longitude blocking."""
    v = df.agg(F.max(F.abs(F.col(lat_col)))).first()[0]
    return 90.0 if v is None else float(v)
