"""New zone boxes that hold about the same number of rows each.

All rows start in one box.  Each pass cuts every box that still stands for several zones in two, across its wider
side and in proportion to the zones on either side, so n zones take about log2(n) passes.  A pass is two grouped
aggregates; only a few numbers per box reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.sources.tables import ZONES

AXES = ("lat", "lon")
#: Ranks of the sketched cuts are off by one row in so many at most.
SKETCH_ACCURACY = 10_000
#: A cut across the wider side may miss its share by this part of one zone before the other side is tried.
TOLERANCE = 0.02


@dataclass
class Part:
    """A box that will be cut into ``zones`` zones, the first of them with number ``first``."""

    first: int
    zones: int
    bounds: dict[str, tuple[float, float]]

    def cut(self, axis: str, at: float) -> tuple[Part, Part]:
        low, high = self.bounds[axis]
        below = self.zones // 2
        return (Part(self.first, below, self.bounds | {axis: (low, at)}),
                Part(self.first + below, self.zones - below, self.bounds | {axis: (at, high)}))


def _wider_first(row) -> list[str]:
    """The axes by the standard deviation of the rows in metres, larger first."""
    if row is None:
        return list(AXES)
    shrink = math.cos(math.radians(min(90.0, abs(row["lat_mean"]))))
    return sorted(AXES, key=lambda a: -row[f"{a}_spread"] * (shrink if a == "lon" else 1.0))


def _best_cut(part: Part, shape, counts) -> tuple[str, float]:
    """Axis and place of the cut.  Rows on a cut belong to the lower side, whose zones have the lower numbers."""
    axes = _wider_first(shape)
    if counts is None:  # fewer rows than zones: an empty box is halved
        return axes[0], sum(part.bounds[axes[0]]) / 2
    wanted = counts["rows"] * (part.zones // 2) / part.zones
    choices = []
    for turn, axis in enumerate(axes):
        at, before = counts[f"{axis}_at"], counts[f"{axis}_before"]
        places = [(counts[f"{axis}_upto"], at)]
        if before is not None:  # rows equal to the cut may also go to the upper side
            places.append((counts[f"{axis}_below"], before))
        missed, place = min((abs(n - wanted), p) for n, p in places)
        allowed = max(0.5, TOLERANCE * counts["rows"] / part.zones)
        choices.append((missed if missed > allowed else 0.0, turn, axis, place))
    return min(choices)[2:]


def located(points: DataFrame, lat: str = "lat_x", lon: str = "lon_x") -> DataFrame:
    """The rows that have two finite coordinates."""
    lat_ok, lon_ok = (~is_missing(c) & (F.abs(c) != float("inf")) for c in (lat, lon))
    return points.where(lat_ok & lon_ok)


def balanced_boxes(points: DataFrame, n: int, lat: str = "lat_x", lon: str = "lon_x") -> DataFrame:
    """``n`` boxes in the form of a zone table that share the rows of ``points`` evenly.

    ``points`` is read twice a pass, so pass a stored table.
    Rows without two finite coordinates are ignored, repeated rows count each time.  Boxes overlap in edges at
    most and cover all rows; a row on a common edge belongs to the lower priority, as in zoning.  Rows at one
    position can't be parted, so many of them make a zone larger.  Without rows there are no boxes.
    """
    spark = points.sparkSession
    if n < 1:
        raise ValueError("at least one zone is needed")
    rows = located(points, lat, lon).select(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    whole = rows.agg(*[f(a).alias(f"{a}_{f.__name__}") for a in AXES for f in (F.min, F.max)]).first()
    if whole["lat_min"] is None:
        return spark.createDataFrame([], ZONES)
    parts = [Part(1, n, {a: (whole[f"{a}_min"], whole[f"{a}_max"]) for a in AXES})]
    rows = rows.withColumn("part", F.lit(1))
    while any(p.zones > 1 for p in parts):
        open_parts = [p for p in parts if p.zones > 1]
        # The parts of one pass differ by one zone at most, so there are few different shares.
        shares = sorted({p.zones // 2 / p.zones for p in open_parts})
        inside = rows.join(F.broadcast(spark.createDataFrame([(p.first,) for p in open_parts], "part int")), "part")
        shapes = {r["part"]: r for r in inside.groupBy("part").agg(
            F.avg("lat").alias("lat_mean"),
            *[F.stddev_pop(a).alias(f"{a}_spread") for a in AXES],
            *[F.percentile_approx(a, shares, SKETCH_ACCURACY).alias(f"{a}_cuts") for a in AXES]).collect()}
        tried = [(p.first, *[shapes[p.first][f"{a}_cuts"][shares.index(p.zones // 2 / p.zones)] for a in AXES])
                 for p in open_parts if p.first in shapes]
        tried_cuts = F.broadcast(spark.createDataFrame(tried, "part int, lat_at double, lon_at double"))
        counts = {r["part"]: r for r in rows.join(tried_cuts, "part").groupBy("part", "lat_at", "lon_at").agg(
            F.count("*").alias("rows"),
            *[F.count_if(F.col(a) <= F.col(f"{a}_at")).alias(f"{a}_upto") for a in AXES],
            *[F.count_if(F.col(a) < F.col(f"{a}_at")).alias(f"{a}_below") for a in AXES],
            *[F.max(F.when(F.col(a) < F.col(f"{a}_at"), F.col(a))).alias(f"{a}_before") for a in AXES]).collect()}
        cuts, parts_now = [], []
        for part in parts:
            if part.zones == 1:
                parts_now.append(part)
                continue
            axis, at = _best_cut(part, shapes.get(part.first), counts.get(part.first))
            below, above = part.cut(axis, at)
            parts_now += [below, above]
            cuts.append((part.first, axis, at, above.first))
        parts = parts_now
        # One row per box that was cut, fewer than there are zones.
        made = F.broadcast(spark.createDataFrame(cuts, "part int, axis string, at double, above int"))
        place = F.when(F.col("axis") == "lat", F.col("lat")).otherwise(F.col("lon"))
        rows = rows.join(made, "part", "left").select(
            "lat", "lon", F.when(place > F.col("at"), F.col("above")).otherwise(F.col("part")).alias("part"))
    return spark.createDataFrame([(p.first, f"Zone {p.first}", *p.bounds["lat"], *p.bounds["lon"]) for p in parts], ZONES)
