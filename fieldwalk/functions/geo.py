"""Column expressions for distances, walking times and visit scores.

All of them are built from Spark's own math functions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by every distance in the planner.
EARTH_RADIUS_M = 6371000.0
# Walking speed: 5 km/h expressed in metres per minute.
WALK_METRES_PER_MINUTE = 5000 / 60
# Added to the walking minutes before dividing a fee by them.
SCORE_EPSILON = 1e-6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle metres between two points given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` is clamped to [0, 1]
    so rounding near antipodes cannot produce NaN; NULL or NaN input gives
    NULL.  Degrees are converted to radians before they are subtracted.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    half_dlat = F.sin((p2 - p1) / 2)
    half_dlon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    a = half_dlat * half_dlat + F.cos(p1) * F.cos(p2) * (half_dlon * half_dlon)
    clamped = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    c = F.lit(2.0) * F.atan2(F.sqrt(clamped), F.sqrt(F.lit(1.0) - clamped))
    missing = is_missing(lat1) | is_missing(lon1) | is_missing(lat2) | is_missing(lon2)
    return F.when(missing, F.lit(None).cast("double")).otherwise(F.lit(radius_m) * c)


def walk_minutes(metres, metres_per_minute: float = WALK_METRES_PER_MINUTE) -> Column:
    """Minutes needed to walk ``metres``."""
    return _col(metres) / F.lit(metres_per_minute)


def speed_to_metres_per_minute(speed_kmh: float) -> float:
    return speed_kmh * 1000 / 60


def visit_score(fee, out_minutes, epsilon: float = SCORE_EPSILON) -> Column:
    """Fee per minute of outbound walking; service and return time are left out."""
    return _col(fee) / (_col(out_minutes) + F.lit(epsilon))


def in_box(lat, lon, lat_min, lat_max, lon_min, lon_max) -> Column:
    """Point-in-box test with all four edges inclusive.

    A missing or NaN coordinate or bound, or an inverted box, contains
    nothing (Spark orders NaN above every number, so NaN is excluded first).
    """
    lat, lon, lat_min, lat_max, lon_min, lon_max = (
        _col(c) for c in (lat, lon, lat_min, lat_max, lon_min, lon_max))
    usable = ~(is_missing(lat) | is_missing(lon) | is_missing(lat_min) | is_missing(lat_max)
               | is_missing(lon_min) | is_missing(lon_max))
    return F.coalesce(
        usable & (lat >= lat_min) & (lat <= lat_max) & (lon >= lon_min) & (lon <= lon_max),
        F.lit(False))


def reach_radius_m(budget_minutes: float, service_minutes: float,
                   metres_per_minute: float = WALK_METRES_PER_MINUTE) -> float:
    """Farthest a stop can lie from the start and still be served and left.

    Out and back are the same leg, so ``2·d/v + service <= budget``.
    """
    return max(budget_minutes - service_minutes, 0.0) / 2 * metres_per_minute


def metres_to_degrees(metres: float, radius_m: float = EARTH_RADIUS_M) -> float:
    return math.degrees(metres / radius_m)
