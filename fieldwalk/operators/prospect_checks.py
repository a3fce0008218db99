"""Checks of delivered prospect records that would affect zoning or routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing


def prospect_problems(prospects: DataFrame) -> DataFrame:
    """One row per distinct (id, updated_at) and problem; problem rows are reported, not removed.

    Copies share (id, updated_at), so they are reduced to one row with a
    delivery count first.  Whether a version is superseded comes from a
    per-id maximum joined back, not from a window over all versions of an id.
    """
    versions = prospects.groupBy("id", "updated_at").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.first("lat_x").alias("lat_x"), F.first("lon_x").alias("lon_x"),
        F.first("fee_value").alias("fee_value"))
    newest = prospects.groupBy("id").agg(F.max("updated_at").alias("__newest"))
    rows = versions.join(newest, "id")
    lat, lon, fee = F.col("lat_x"), F.col("lon_x"), F.col("fee_value")
    has_pos = ~is_missing("lat_x") & ~is_missing("lon_x")
    problems = F.array(
        F.when(~has_pos, F.lit("missing_position")),
        F.when(has_pos & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)), F.lit("out_of_range")),
        F.when(has_pos & (lat == 0) & (lon == 0), F.lit("zero_position")),
        F.when(is_missing("fee_value"), F.lit("missing_fee")),
        F.when(~is_missing("fee_value") & (fee < 0), F.lit("negative_fee")),
        F.when(F.col("__copies") > 1, F.lit("repeated_row")),
        F.when(F.col("__newest") > F.col("updated_at"), F.lit("superseded")),
    )
    return (rows.select("id", "updated_at", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))
