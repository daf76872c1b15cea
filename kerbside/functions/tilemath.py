"""Web map tile maths (XYZ scheme, y grows southwards) as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square Web Mercator world.
MAX_MERCATOR_LAT = 85.05112878


def frac_tile_x(lon: Column, z: Column) -> Column:
    """Fractional tile column: ``2^z (lon + 180) / 360``."""
    return F.pow(F.lit(2.0), z.cast("double")) * (lon.cast("double") + F.lit(180.0)) / F.lit(360.0)


def frac_tile_y(lat: Column, z: Column, clamp: bool = True) -> Column:
    """Fractional tile row: ``2^z (1 - asinh(tan(lat)) / pi) / 2``."""
    lat = lat.cast("double")
    if clamp:
        lat = F.least(F.greatest(lat, F.lit(-MAX_MERCATOR_LAT)), F.lit(MAX_MERCATOR_LAT))
    return (F.pow(F.lit(2.0), z.cast("double"))
            * (F.lit(1.0) - F.asinh(F.tan(F.radians(lat))) / F.lit(math.pi)) / F.lit(2.0))


def _clamp_index(v: Column, z: Column) -> Column:
    top = F.pow(F.lit(2.0), z.cast("double")).cast("bigint") - F.lit(1)
    return F.least(F.greatest(v.cast("bigint"), F.lit(0).cast("bigint")), top)


def tile_index(frac: Column, z: Column, rounding: str = "floor", clamp: bool = True) -> Column:
    """Tile index from a fractional position.

    ``floor`` gives the tile that holds the point. ``nearest`` rounds half away
    from zero, as the original loader did.
    """
    if rounding == "floor":
        v = F.floor(frac)
    elif rounding == "nearest":
        v = F.round(frac, 0)
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    v = v.cast("bigint")
    return _clamp_index(v, z) if clamp else v


def lon_to_tile_x(lon: Column, z: Column, rounding: str = "floor") -> Column:
    return tile_index(frac_tile_x(lon, z), z, rounding)


def lat_to_tile_y(lat: Column, z: Column, rounding: str = "floor") -> Column:
    return tile_index(frac_tile_y(lat, z), z, rounding)


def tile_key(z: Column, x: Column, y: Column) -> Column:
    """Storage key of a tile: ``z/x/y/z_x_y.mvt``."""
    return F.format_string("%d/%d/%d/%d_%d_%d.mvt", z, x, y, z, x, y)


def interleave_bits(x: Column, y: Column, bits: int = 31) -> Column:
    """Morton (Z-order) key: bits of ``x`` at even positions, of ``y`` at odd ones."""
    key = F.lit(0).cast("bigint")
    for b in range(bits):
        key = key.bitwiseOR(F.shiftleft(F.shiftright(x, b).bitwiseAND(F.lit(1)), 2 * b))
        key = key.bitwiseOR(F.shiftleft(F.shiftright(y, b).bitwiseAND(F.lit(1)), 2 * b + 1))
    return key
