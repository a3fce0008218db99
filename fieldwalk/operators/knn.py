"""Exact k-nearest-neighbour imputation of a numeric column, within a category.

Donors lie in one page tree per category (``page_tree``), so a row searches as far as it must to find k
of them: a few streets in a dense district, a whole region for a rare category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.operators.nearest import k_nearest
from fieldwalk.operators.page_tree import build_tree, search


def knn_impute(rows: DataFrame, value: str = "floor_area", group: str = "category", k: int = 5,
               lat: str = "lat_x", lon: str = "lon_x", key: str = "id") -> DataFrame:
    """key, ``<value>_filled`` and ``neighbours`` for every row of ``rows`` (one row per key).

    A missing value becomes the mean of the k nearest rows of the same group, null being a group too; with
    fewer donors than k it is the mean of all, and without any, or without a position, it stays null.
    """
    placed = rows.where(~is_missing(lat) & ~is_missing(lon)).select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"), F.col(key).alias("id"),
        F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(value).cast("double").alias("value"))
    # More than k donors at one position are never needed.
    here = Window.partitionBy("grp", "lat", "lon").orderBy("id")
    donors = (placed.where(~is_missing("value")).withColumn("turn", F.row_number().over(here))
              .where(F.col("turn") <= k).drop("turn"))
    asked = placed.where(is_missing("value")).select(
        F.col("id").alias("q"), F.lit(0.0).alias("q_limit"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"), "grp")
    found = (search(build_tree(donors), asked, *k_nearest(k)).groupBy(F.col("q").alias(key))
             .agg(F.avg("value").alias("mean"), F.count("*").cast("int").alias("neighbours")))
    own = F.when(~is_missing(value), F.col(value).cast("double"))
    return rows.select(key, own.alias("own")).join(found, key, "left").select(
        key, F.coalesce("own", "mean").alias(f"{value}_filled"), F.coalesce("neighbours", F.lit(0)).alias("neighbours"))
