"""Map projections as Column expressions: Web Mercator and Lambert-93.

Lambert-93 (EPSG:2154) is the Lambert conformal conic projection on the GRS80
ellipsoid with standard parallels 44 N and 49 N, origin 3 E 46.5 N, false
easting 700 000 m and false northing 6 600 000 m. WGS84 and RGF93 are treated
as the same datum. The projection constants below are derived from that
definition (Snyder, Map Projections: A Working Manual, 1987, eq. 15-1 to 15-10).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Web Mercator radius (EPSG:3857), metres.
MERCATOR_RADIUS = 6378137.0

# GRS80 ellipsoid and the Lambert-93 definition.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
L93_PHI1, L93_PHI2 = 44.0, 49.0
L93_LON0, L93_LAT0 = 3.0, 46.5
L93_E0, L93_N0 = 700000.0, 6600000.0


def _derive_lambert():
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(f * (2.0 - f))

    def m(phi):
        return math.cos(phi) / math.sqrt(1.0 - (e * math.sin(phi)) ** 2)

    def iso_lat(phi):
        s = math.sin(phi)
        return math.atanh(s) - e * math.atanh(e * s)

    p1, p2, p0 = (math.radians(v) for v in (L93_PHI1, L93_PHI2, L93_LAT0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (iso_lat(p2) - iso_lat(p1))
    c = GRS80_A * m(p1) / n * math.exp(n * iso_lat(p1))
    ys = L93_N0 + c * math.exp(-n * iso_lat(p0))
    return e, n, c, ys


L93_E, L93_N, L93_C, L93_YS = _derive_lambert()


def lonlat_to_lambert93(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Degrees (WGS84) to Lambert-93 easting and northing in metres."""
    phi = F.radians(lat)
    sin_phi = F.sin(phi)
    iso = F.atanh(sin_phi) - F.lit(L93_E) * F.atanh(F.lit(L93_E) * sin_phi)
    r = F.lit(L93_C) * F.exp(F.lit(-L93_N) * iso)
    theta = F.lit(L93_N) * (F.radians(lon) - F.lit(math.radians(L93_LON0)))
    return F.lit(L93_E0) + r * F.sin(theta), F.lit(L93_YS) - r * F.cos(theta)


def mercator_to_lonlat(mx: Column, my: Column) -> tuple[Column, Column]:
    """Web Mercator metres to degrees."""
    lon = F.degrees(mx / F.lit(MERCATOR_RADIUS))
    lat = F.degrees(F.atan(F.sinh(my / F.lit(MERCATOR_RADIUS))))
    return lon, lat


def mercator_to_lambert93(mx: Column, my: Column) -> tuple[Column, Column]:
    """Web Mercator metres to Lambert-93 metres."""
    lon, lat = mercator_to_lonlat(mx, my)
    return lonlat_to_lambert93(lon, lat)


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Degrees to Web Mercator metres."""
    mx = F.lit(MERCATOR_RADIUS) * F.radians(lon)
    my = F.lit(MERCATOR_RADIUS) * F.asinh(F.tan(F.radians(lat)))
    return mx, my


def tile_to_mercator(z: Column, tile_x: Column, tile_y: Column, px: Column, py: Column,
                     extent: Column) -> tuple[Column, Column]:
    """Tile-local integer coordinates to Web Mercator metres.

    ``s = 2 pi R / 2^z``; ``X = -pi R + s (tile_x + px / E)``;
    ``Y = pi R - s (tile_y + py / E)``. ``y`` grows southwards.
    """
    half = math.pi * MERCATOR_RADIUS
    size = F.lit(2.0 * half) / F.pow(F.lit(2.0), z.cast("double"))
    mx = F.lit(-half) + size * (tile_x.cast("double") + px / extent.cast("double"))
    my = F.lit(half) - size * (tile_y.cast("double") + py / extent.cast("double"))
    return mx, my


def to_centimetres(metres: Column) -> Column:
    """Metres to whole centimetres, halves rounded up."""
    return F.floor(metres * F.lit(100.0) + F.lit(0.5)).cast("bigint")
