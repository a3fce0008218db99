import math
import random

import pytest
from pyspark.sql import functions as F

from fieldwalk.functions.geo import haversine_m
from fieldwalk.operators import zoning
from fieldwalk.operators.balanced_zones import balanced_boxes, located
from fieldwalk.plans import zoning_jobs
from fieldwalk.sources import tables

POINTS = "lat_x double, lon_x double"


def _counts(points, boxes):
    return {r[0]: r[1] for r in zoning.assign_zone(points, boxes).groupBy("jurisdiction").count().collect()}


@pytest.mark.parametrize("rows, n", [(1000, 7), (20, 20), (3, 8), (1, 1)])
def test_rows_are_shared_evenly(spark, rows, n):
    rng = random.Random(rows)
    points = spark.createDataFrame([(rng.gauss(41, 1), rng.gauss(12, 2)) for _ in range(rows)], POINTS)
    boxes = balanced_boxes(points, n)
    got = _counts(points, boxes)
    assert boxes.count() == n and sum(got.values()) == rows and zoning.UNKNOWN not in got
    assert all(abs(got.get(b.jurisdiction, 0) - rows / n) <= max(1, 0.1 * rows / n) for b in boxes.collect())


def test_ties_on_one_axis_are_cut_across_the_other(spark):
    # Made up: two meridians far apart, so no cut between them gives thirds.
    points = spark.createDataFrame([(40 + i / 1000, 10.0 + 5 * (i % 2)) for i in range(600)], POINTS)
    assert sorted(_counts(points, balanced_boxes(points, 3)).values()) == pytest.approx([200] * 3, abs=4)


def test_odd_positions(spark):
    # Made up: one position holds nearly all rows; missing and infinite coordinates count for nothing.
    odd = [(None, 1.0), (1.0, float("nan")), (float("inf"), 1.0)]
    points = spark.createDataFrame([(45.0, 9.0)] * 50 + [(45.1, 9.1)] + odd, POINTS)
    got = _counts(located(points), balanced_boxes(points, 4))
    assert zoning.UNKNOWN not in got and sum(got.values()) == 51
    assert balanced_boxes(spark.createDataFrame(odd, POINTS), 4).count() == 0


def _mean_distance(zoned):
    middle = zoned.groupBy("zone").agg(F.avg("lat_x").alias("lat"), F.avg("lon_x").alias("lon"))
    return zoned.join(middle, "zone").agg(F.avg(haversine_m("lat_x", "lon_x", "lat", "lon"))).first()[0]


def test_drawn_zones_are_even_compact_and_reusable(spark, medium):
    drawn = zoning_jobs.draw_balanced_zones(spark, medium).orderBy("priority").collect()
    labels = tables.zones(spark, medium).select("jurisdiction").distinct().count()
    assert [r.priority for r in drawn] == list(range(1, labels + 1)) and len({r.jurisdiction for r in drawn}) == labels
    kept = zoning.exclude_known(tables.prospects(spark, medium), tables.account_history(spark, medium))
    kept = kept.select("lat_x", "lon_x").dropna().cache()
    rows = kept.count()
    assert sum(r.prospects for r in drawn) == rows
    assert all(math.isclose(r.prospects, rows / labels, rel_tol=0.1) for r in drawn)
    boxes = spark.createDataFrame([tuple(r)[:6] for r in drawn], tables.ZONES)
    assert _counts(kept, boxes) == {r.jurisdiction: r.prospects for r in drawn}
    cuts = kept.approxQuantile("lon_x", [i / labels for i in range(1, labels)], 0.0)
    strips = kept.withColumn("zone", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("lon_x"))))
    zones = zoning.assign_zone(kept, boxes, out_col="zone")
    assert _mean_distance(zones) <= 0.85 * _mean_distance(strips)
