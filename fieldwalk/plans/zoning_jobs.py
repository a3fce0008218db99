"""Zoning jobs over a folder of planning tables.

Each job takes the session and the folder holding ``prospects``,
``account_history``, ``zones`` and ``start_points`` as Parquet, and returns
a DataFrame; jobs that store data also take the output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.functions import grid
from fieldwalk.functions.geo import is_missing
from fieldwalk.operators import zoning
from fieldwalk.operators.balanced_zones import balanced_boxes, located
from fieldwalk.operators.zone_checks import zone_problems
from fieldwalk.session import cut_lineage, work_path
from fieldwalk.sources import tables
from fieldwalk.sources.csv_files import write_single_csv
from fieldwalk.sources.start_files import read_zone_file
from fieldwalk.sources.zoned_store import read_zoned, write_zoned


def exclude_known_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prospect rows whose id is not an existing account, unchanged otherwise."""
    return zoning.exclude_known(tables.prospects(spark, base_dir),
                                tables.account_history(spark, base_dir))


def assign_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered prospect row with the zone its position falls in."""
    points = tables.prospects(spark, base_dir).select("id", "updated_at", "lat_x", "lon_x")
    return zoning.assign_zone(points, tables.zones(spark, base_dir))


def zoned_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept prospect rows with their zone, without storing them."""
    return zoning.zone_rows(tables.prospects(spark, base_dir),
                            tables.account_history(spark, base_dir),
                            tables.zones(spark, base_dir))


def zone_prospects(spark: SparkSession, base_dir: str, output_path: str | None = None,
                   history: DataFrame | None = None) -> DataFrame:
    """Exclude known accounts, zone every kept row and store them by zone.

    The dataset is written once, partitioned by ``jurisdiction`` with
    ``Unknown`` as a partition of its own, replacing whatever the folder held.
    ``history`` may come from workbooks (``sources.workbooks``); by default the
    ``account_history`` table is used.  Returns the stored rows as read back.
    """
    output_path = output_path or work_path(spark, "zoned")
    history = history if history is not None else tables.account_history(spark, base_dir)
    zoned = zoning.zone_rows(tables.prospects(spark, base_dir), history, tables.zones(spark, base_dir))
    write_zoned(zoned, output_path)
    return read_zoned(spark, output_path)


def zone_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct ids per zone label, with ``Unknown`` and empty labels."""
    return zoning.label_counts(zoned_prospects(spark, base_dir), tables.zones(spark, base_dir))


def zone_fee_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and fees of every zone, to see which deserve routes first."""
    return zoning.fee_summary(zoned_prospects(spark, base_dir), tables.zones(spark, base_dir))


def known_client_share_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone, the delivered rows that belong to existing accounts."""
    rows = tables.prospects(spark, base_dir)
    ids = zoning.known_ids(tables.account_history(spark, base_dir)).withColumn("__known", F.lit(1))
    flagged = rows.select("id", "lat_x", "lon_x").join(ids, "id", "left")
    zoned = zoning.assign_zone(flagged, tables.zones(spark, base_dir))
    return (zoned.groupBy("jurisdiction")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("__known").alias("known_rows"))
            .select("jurisdiction", "rows", "known_rows",
                    (F.col("known_rows") / F.col("rows")).alias("known_share")))


def multi_zone_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rows inside two or more boxes, one row per containing box."""
    zoned = zoned_prospects(spark, base_dir).select("id", "updated_at", "lat_x", "lon_x")
    return zoning.containing_boxes(zoned, tables.zones(spark, base_dir))


def zone_preview(spark: SparkSession, base_dir: str, label: str | None = None,
                 n: int = 10) -> DataFrame:
    """The first ``n`` rows of one zone by (id, updated_at, received_at).

    The default zone is that of the box with priority 1.  A top-k: Spark keeps
    ``n`` rows per task instead of sorting the zone.
    """
    zones = tables.zones(spark, base_dir)
    zoned = zoned_prospects(spark, base_dir)
    if label is None:
        first = zones.orderBy("priority").limit(1).select(F.col("jurisdiction").cast("string").alias("__z"))
        chosen = zoned.join(F.broadcast(first), zoned["jurisdiction"] == first["__z"]).drop("__z")
    else:
        chosen = zoned.where(F.col("jurisdiction") == F.lit(label))
    return chosen.orderBy("id", "updated_at", "received_at").limit(n)


def zone_extract(spark: SparkSession, base_dir: str, labels: Sequence[str] | None = None,
                 zoned_path: str | None = None) -> DataFrame:
    """Rows of the chosen zones read back from the stored dataset.

    Only the chosen partitions are read.  Without a stored dataset one is
    written first; without labels the zone of priority 1 and ``Unknown`` are
    taken.
    """
    if zoned_path is None:
        zoned_path = work_path(spark, "zoned")
        zone_prospects(spark, base_dir, zoned_path)
    if labels is None:
        first = (tables.zones(spark, base_dir).orderBy("priority").limit(1)
                 .select(F.col("jurisdiction").cast("string")).first())
        labels = ([first[0]] if first else []) + [zoning.UNKNOWN]
    return read_zoned(spark, zoned_path).where(F.col("jurisdiction").isin(list(labels)))


def unmatched_history_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """History ids that match no prospect, with the number of history rows each."""
    history = tables.account_history(spark, base_dir).where(F.col("id").isNotNull())
    prospect_ids = tables.prospects(spark, base_dir).select("id").distinct()
    return (history.groupBy("id").agg(F.count(F.lit(1)).alias("history_rows"))
            .join(prospect_ids, "id", "left_anti"))


def validate_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zone box with a problem, one row per problem."""
    return zone_problems(tables.zones(spark, base_dir))


def approx_zone_fee_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and median of the fee per zone from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per zone and merges partial
    summaries, so a hot zone costs no more memory than a small one; with the
    default accuracy the rank error is below 1/10,000 of the zone's rows.
    """
    fees = zoned_prospects(spark, base_dir).where(
        F.col("fee_value").isNotNull() & ~F.isnan("fee_value"))
    q = F.percentile_approx("fee_value", [0.25, 0.5, 0.75], accuracy)
    return (fees.groupBy("jurisdiction")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("jurisdiction", "n", F.col("__q")[0].alias("fee_q25"),
                    F.col("__q")[1].alias("fee_q50"), F.col("__q")[2].alias("fee_q75")))


def approx_distinct_prospects_per_zone(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of the distinct ids per zone (HyperLogLog++, relative error ``rsd``)."""
    return (zoned_prospects(spark, base_dir).groupBy("jurisdiction")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("id", rsd).alias("approx_distinct_ids")))


# Default grid level of the density report: cells of 360/2**14 degrees, about 2.4 km.
DENSITY_LEVEL = 14


def prospect_density_cells(spark: SparkSession, base_dir: str, level: int = DENSITY_LEVEL) -> DataFrame:
    """Kept rows, distinct ids and fee total per grid cell and zone, for cells holding any row.

    Cells are those of the global grid (``functions.grid``) at ``level``;
    ``lat_south`` and ``lon_west`` give the cell's corner.  Rows without a
    position have no cell and are left out.  A plain group-by: partial
    counts are combined before the shuffle, so a dense cell costs one small
    row per task.
    """
    zoned = zoned_prospects(spark, base_dir).where(~is_missing("lat_x") & ~is_missing("lon_x"))
    size = grid.cell_size_deg(level)
    fee = F.when(~is_missing("fee_value"), F.col("fee_value"))
    cells = zoned.select("id", "jurisdiction", fee.alias("fee"),
                         grid.cell_lat("lat_x", level).alias("cell_lat"),
                         grid.cell_lon("lon_x", level).alias("cell_lon"))
    return (cells.groupBy("cell_lat", "cell_lon", "jurisdiction")
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("id").alias("distinct_ids"),
                 F.sum("fee").alias("fee_total"))
            .select(F.lit(level).alias("level"), "cell_lat", "cell_lon",
                    (F.col("cell_lat") * F.lit(size) - F.lit(90.0)).alias("lat_south"),
                    (F.col("cell_lon") * F.lit(size) - F.lit(180.0)).alias("lon_west"),
                    "jurisdiction", "row_count", "distinct_ids", "fee_total"))


def draw_balanced_zones(spark: SparkSession, base_dir: str, n: int | None = None, file: str | None = None) -> DataFrame:
    """Draw ``n`` new zones of equal work, by default as many as there are zone labels now.

    The boxes are written to ``file`` as a zone file in order of priority.  Returns them as read back, with the
    kept prospect rows that zoning by this file gives to each.
    """
    file = file or f"{work_path(spark, 'balanced-zones')}/zones.csv"
    if n is None:
        n = tables.zones(spark, base_dir).agg(F.countDistinct("jurisdiction")).first()[0]
    kept = zoning.exclude_known(tables.prospects(spark, base_dir), tables.account_history(spark, base_dir))
    points = cut_lineage(located(kept).select("lat_x", "lon_x"))
    write_single_csv(balanced_boxes(points, max(1, n)).withColumn("__turn", F.col("priority")), file, ["__turn"])
    drawn = read_zone_file(spark, file)
    counts = zoning.assign_zone(points, drawn).groupBy("jurisdiction").agg(F.count("*").alias("prospects"))
    return (drawn.join(counts, "jurisdiction", "left")
            .select("priority", "jurisdiction", "lat_min", "lat_max", "lon_min", "lon_max",
                    F.coalesce("prospects", F.lit(0)).alias("prospects")))
