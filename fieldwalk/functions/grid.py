"""A global latitude/longitude grid used to turn spatial joins into equi-joins.

Level ``k`` cuts the globe into square cells of ``360 / 2**k`` degrees.
Longitude cells wrap at 180°, latitude cells run from the south pole.  A
point maps to one cell; a spherical cap (all points within r metres of a
centre) maps to the array of cells that may hold such points, widening with
latitude and covering every longitude near a pole.  Joining points to caps
on the cell key and then applying the exact distance test gives the same
pairs as a nested-loop join, without comparing everything with everything.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldwalk.functions.geo import EARTH_RADIUS_M, is_missing

# Relative slack added to cover radii, so rounding never drops a cell.
COVER_SLACK = 1e-9


def cell_size_deg(level: int) -> float:
    return 360.0 / (1 << level)


def level_radius_m(level: int, radius_m: float = EARTH_RADIUS_M) -> float:
    """A cap of this radius spans about three cells of the level."""
    return math.radians(cell_size_deg(level)) * radius_m


def level_for_radius(metres: float, radius_m: float = EARTH_RADIUS_M, finest: int = 24) -> int:
    """The finest level whose cells are at least as wide as ``metres``."""
    level = finest
    while level > 1 and level_radius_m(level, radius_m) < metres:
        level -= 1
    return level


def cell_lat(lat, level: int) -> Column:
    lat = F.col(lat) if isinstance(lat, str) else lat
    size = cell_size_deg(level)
    return F.when(is_missing(lat), F.lit(None).cast("long")).otherwise(
        F.floor((lat + F.lit(90.0)) / F.lit(size)).cast("long"))


def cell_lon(lon, level: int) -> Column:
    lon = F.col(lon) if isinstance(lon, str) else lon
    size = cell_size_deg(level)
    return F.when(is_missing(lon), F.lit(None).cast("long")).otherwise(
        F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(size)).cast("long"), F.lit(1 << level)))


def cell_key(lat, lon, level: int) -> Column:
    """One long per cell, so a join needs a single key column."""
    return cell_lat(lat, level) * F.lit(1 << level) + cell_lon(lon, level)


def hilbert_numbers(x: np.ndarray, y: np.ndarray, level: int) -> np.ndarray:
    """Places of cells along the Hilbert curve through a square of ``2**level`` cells a side."""
    x, y, place = x.astype(np.int64), y.astype(np.int64), np.zeros(len(x), np.int64)
    for bit in range(level - 1, -1, -1):
        right, up = (x >> bit) & 1, (y >> bit) & 1
        place = (place << 2) | ((3 * right) ^ up)
        turned, size = up == 0, 1 << bit
        x, y = x & (size - 1), y & (size - 1)
        mirrored = turned & (right == 1)
        x, y = np.where(mirrored, size - 1 - x, x), np.where(mirrored, size - 1 - y, y)
        x, y = np.where(turned, y, x), np.where(turned, x, y)
    return place


def curve_place(lat, lon, level: int = 26) -> Column:
    """Place of a point on a curve without jumps: a run of neighbours on it lies together on the ground."""
    @F.pandas_udf("bigint")
    def number(row: pd.Series, column: pd.Series) -> pd.Series:
        return pd.Series(hilbert_numbers(column.to_numpy(), row.to_numpy(), level))

    return number(cell_lat(lat, level), cell_lon(lon, level))


def cap_cells(lat, lon, radius_m, level: int, earth_radius_m: float = EARTH_RADIUS_M) -> Column:
    """Array of cell keys of ``level`` covering all points within ``radius_m``.

    ``radius_m`` may be a column or a number.  The longitude half-width of a
    cap of angular radius d at latitude p is asin(sin d / cos p); when the cap
    reaches a pole, or d is a quarter circle or more, every longitude is taken.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    r = radius_m if isinstance(radius_m, Column) else F.lit(float(radius_m))
    size = cell_size_deg(level)
    n_lon = 1 << level
    n_lat_max = (1 << (level - 1))
    delta = r * F.lit(1.0 + COVER_SLACK) / F.lit(earth_radius_m) + F.lit(1e-12)
    delta_deg = F.degrees(delta)
    lat_lo = lat - delta_deg
    lat_hi = lat + delta_deg
    polar = (lat_lo <= F.lit(-90.0)) | (lat_hi >= F.lit(90.0)) | (delta >= F.lit(math.pi / 2))
    ratio = F.sin(delta) / F.cos(F.radians(lat))
    half_lon = F.when(polar | (ratio >= F.lit(1.0)), F.lit(360.0)).otherwise(
        F.degrees(F.asin(ratio)) * F.lit(1.0 + COVER_SLACK) + F.lit(1e-12))
    lat_c0 = F.greatest(F.floor((lat_lo + F.lit(90.0)) / F.lit(size)), F.lit(0)).cast("long")
    lat_c1 = F.least(F.floor((lat_hi + F.lit(90.0)) / F.lit(size)), F.lit(n_lat_max)).cast("long")
    lon_c0 = F.floor((lon - half_lon + F.lit(180.0)) / F.lit(size)).cast("long")
    lon_c1 = F.floor((lon + half_lon + F.lit(180.0)) / F.lit(size)).cast("long")
    all_lon = (half_lon >= F.lit(180.0)) | (lon_c1 - lon_c0 + 1 >= F.lit(n_lon))
    lon_from = F.when(all_lon, F.lit(0).cast("long")).otherwise(lon_c0)
    lon_to = F.when(all_lon, F.lit(n_lon - 1).cast("long")).otherwise(lon_c1)
    lat_cells = F.sequence(lat_c0, lat_c1)
    lon_cells = F.transform(F.sequence(lon_from, lon_to), lambda c: F.pmod(c, F.lit(n_lon)))
    keys = F.flatten(F.transform(
        lat_cells, lambda a: F.transform(lon_cells, lambda b: a * F.lit(n_lon) + b)))
    missing = is_missing(lat) | is_missing(lon) | r.isNull()
    return F.when(missing, F.lit(None)).otherwise(F.array_distinct(keys))
