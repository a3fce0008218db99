"""Exclusion of known accounts and assignment of rows to rectangular zones.

Zones are boxes with a priority; a point belongs to the box with the lowest
priority that contains it, edges included, or to ``Unknown``.  Instead of a
CASE chain with one branch per box or a nested-loop range join, the boxes
are laid over a grid (``fieldwalk.functions.grid``): every cell carries the
priority-sorted list of boxes touching it, points find their cell with an
equi-join, and only those few boxes are tested.  One row comes out per row
in, whatever the duplicates, and the box table may grow to millions of
boxes without changing the plan shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwalk.functions import grid
from fieldwalk.functions.geo import in_box, is_missing

UNKNOWN = "Unknown"
# Grid cells of the box table beyond which it is not broadcast.
BROADCAST_CELL_LIMIT = 200_000
# Cells aimed at per box table: enough that most cells hold one box.
TARGET_CELLS = 20_000
# Levels tried for the box grid, coarse to fine.
ZONE_LEVELS = tuple(range(1, 21))

_BOX_FIELDS = ["priority", "jurisdiction", "lat_min", "lat_max", "lon_min", "lon_max"]


# --- known accounts -------------------------------------------------------

def known_ids(history: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct non-null ids of the account history (NULL ids exclude nothing)."""
    return history.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()


def exclude_known(rows: DataFrame, history: DataFrame, id_col: str = "id") -> DataFrame:
    """Drop rows whose id equals a non-null history id; all else stays as delivered.

    A left anti join on the distinct ids.  Adaptive execution turns it into a
    broadcast join when the id list proves small at run time and splits a hot
    id across tasks when it does not.
    """
    ids = known_ids(history, id_col).withColumnRenamed("id", "__known_id")
    return rows.join(ids, rows[id_col] == ids["__known_id"], "left_anti")


# --- box grid -------------------------------------------------------------

def valid_boxes(zones: DataFrame) -> DataFrame:
    """Boxes that can contain points: all bounds present, minimum not above maximum."""
    ok = ~(is_missing("lat_min") | is_missing("lat_max") | is_missing("lon_min") | is_missing("lon_max"))
    return zones.select(
        F.col("priority").cast("int").alias("priority"),
        F.col("jurisdiction").cast("string").alias("jurisdiction"),
        *[F.col(c).cast("double").alias(c) for c in ("lat_min", "lat_max", "lon_min", "lon_max")],
    ).where(ok & (F.col("lat_min") <= F.col("lat_max")) & (F.col("lon_min") <= F.col("lon_max")))


def _box_cells(boxes: DataFrame, level: int) -> Column:
    """Cell keys a box touches at ``level`` (boxes do not wrap at 180°)."""
    n = 1 << level
    lat0, lat1 = grid.cell_lat("lat_min", level), grid.cell_lat("lat_max", level)
    lon0 = F.floor((F.col("lon_min") + 180.0) / grid.cell_size_deg(level)).cast("long")
    lon1 = F.floor((F.col("lon_max") + 180.0) / grid.cell_size_deg(level)).cast("long")
    lons = F.transform(F.sequence(lon0, lon1), lambda c: F.pmod(c, F.lit(n)))
    return F.array_distinct(F.flatten(F.transform(
        F.sequence(lat0, lat1), lambda a: F.transform(lons, lambda b: a * F.lit(n) + b))))


def choose_level(boxes: DataFrame, target_cells: int = TARGET_CELLS) -> tuple[int, int]:
    """Finest grid level whose cell table stays near ``target_cells``.

    The target grows to four cells per box for large box tables.  One
    aggregate over the boxes returns the box count and the cell count of every
    candidate level; only those numbers reach the driver.  Returns (level, cells).
    """
    sums = []
    for level in ZONE_LEVELS:
        size = grid.cell_size_deg(level)
        n_lat = F.floor((F.col("lat_max") + 90.0) / size) - F.floor((F.col("lat_min") + 90.0) / size) + 1
        n_lon = F.least(
            F.floor((F.col("lon_max") + 180.0) / size) - F.floor((F.col("lon_min") + 180.0) / size) + 1,
            F.lit(1 << level))
        sums.append(F.sum(n_lat * n_lon).alias(f"l{level}"))
    row = boxes.agg(F.count(F.lit(1)).alias("boxes"), *sums).first()
    limit = max(target_cells, 4 * int(row["boxes"]))
    best_level, best_cells = ZONE_LEVELS[0], int(row[f"l{ZONE_LEVELS[0]}"] or 0)
    for level in ZONE_LEVELS:
        cells = int(row[f"l{level}"] or 0)
        if cells <= limit:
            best_level, best_cells = level, cells
    return best_level, best_cells


class BoxGrid:
    """The box table laid over the grid, ready to be joined to points."""

    def __init__(self, zones: DataFrame, max_cells: int = BROADCAST_CELL_LIMIT):
        boxes = valid_boxes(zones)
        self.level, self.cells = choose_level(boxes)
        self.broadcastable = self.cells <= max_cells
        self.table = (
            boxes.select(F.explode(_box_cells(boxes, self.level)).alias("__cell"),
                         F.struct(*_BOX_FIELDS).alias("box"))
            .groupBy("__cell")
            .agg(F.array_sort(F.collect_list("box")).alias("__boxes")))

    def attach(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        """Add ``__boxes``: the boxes of the point's cell containing it, by priority."""
        keyed = points.withColumn("__cell", grid.cell_key(lat, lon, self.level))
        table = F.broadcast(self.table) if self.broadcastable else self.table
        joined = keyed.join(table, "__cell", "left").drop("__cell")
        hits = F.filter(F.col("__boxes"),
                        lambda b: in_box(F.col(lat), F.col(lon), b["lat_min"], b["lat_max"],
                                         b["lon_min"], b["lon_max"]))
        return joined.withColumn("__boxes", hits)


def assign_zone(points: DataFrame, zones: DataFrame, lat: str = "lat_x", lon: str = "lon_x",
                out_col: str = "jurisdiction", box_grid: BoxGrid | None = None) -> DataFrame:
    """Label every row with the lowest-priority box containing it, else ``Unknown``.

    Missing coordinates, or an empty zone table, give ``Unknown``.  Labels are
    copied as text.
    """
    box_grid = box_grid or BoxGrid(zones)
    attached = box_grid.attach(points, lat, lon)
    label = F.coalesce(F.get(F.col("__boxes"), 0)["jurisdiction"], F.lit(UNKNOWN))
    return attached.withColumn(out_col, label).drop("__boxes")


def containing_boxes(points: DataFrame, zones: DataFrame, lat: str = "lat_x", lon: str = "lon_x",
                     box_grid: BoxGrid | None = None) -> DataFrame:
    """One row per (point, containing box) for points inside two or more boxes.

    Adds ``priority``, ``jurisdiction``, ``box_count`` and ``chosen`` (the box
    that wins the point).
    """
    box_grid = box_grid or BoxGrid(zones)
    attached = box_grid.attach(points, lat, lon).withColumn(
        "box_count", F.coalesce(F.size("__boxes"), F.lit(0)))
    multi = attached.where(F.col("box_count") >= 2)
    return (multi.select("*", F.posexplode("__boxes").alias("__pos", "__box"))
            .select(*[c for c in points.columns],
                    F.col("__box.priority").alias("priority"),
                    F.col("__box.jurisdiction").alias("jurisdiction"),
                    F.col("box_count").cast("int").alias("box_count"),
                    (F.col("__pos") == 0).alias("chosen")))


def zone_rows(prospects: DataFrame, history: DataFrame, zones: DataFrame) -> DataFrame:
    """Kept prospect rows with their zone: exclusion first, then assignment."""
    return assign_zone(exclude_known(prospects, history), zones)


def zone_labels(zones: DataFrame) -> DataFrame:
    """Every label of the zone table plus ``Unknown``, once each."""
    return (zones.select(F.col("jurisdiction").cast("string").alias("jurisdiction"))
            .union(zones.sparkSession.range(1).select(F.lit(UNKNOWN).alias("jurisdiction")))
            .distinct())


def fee_summary(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows, rows with a fee, and total, mean and exact median fee per label; empty labels included.

    Medians are found in two steps, so no zone is sorted in one task: rows are counted per whole euro,
    then only the fees of the one or two euros that hold the middle ranks are put in order.
    """
    fee = F.when(~is_missing("fee_value"), F.col("fee_value"))
    totals = zoned.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("prospects"), F.count(fee).alias("with_fee"),
        F.sum(fee).alias("total_fee"), F.avg(fee).alias("mean_fee"))
    values = (zoned.where(~is_missing("fee_value")).groupBy("jurisdiction", "fee_value")
              .agg(F.count(F.lit(1)).alias("times")).withColumn("euros", F.floor("fee_value")))
    zone = Window.partitionBy("jurisdiction")
    middle = (values.groupBy("jurisdiction", "euros").agg(F.sum("times").alias("n"))
              .select("jurisdiction", "euros", F.sum("n").over(zone).alias("rows"),
                      (F.sum("n").over(zone.orderBy("euros")) - F.col("n")).alias("before"), "n")
              .withColumn("low", F.floor((F.col("rows") + 1) / 2)).withColumn("high", F.floor(F.col("rows") / 2) + 1)
              .where((F.col("before") < F.col("high")) & (F.col("before") + F.col("n") >= F.col("low"))))
    in_order = Window.partitionBy("jurisdiction", "euros").orderBy("fee_value")
    upto = F.col("before") + F.sum("times").over(in_order)
    ranked = values.join(middle, ["jurisdiction", "euros"]).withColumn("upto", upto)

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("upto") >= F.col(rank)) & (F.col("upto") - F.col("times") < F.col(rank)),
                            F.col("fee_value")))
    medians = ranked.groupBy("jurisdiction").agg(((at("low") + at("high")) / 2).alias("median_fee"))
    return (zone_labels(zones).join(totals, "jurisdiction", "left").join(medians, "jurisdiction", "left")
            .select("jurisdiction", F.coalesce("prospects", F.lit(0)).cast("long").alias("prospects"),
                    F.coalesce("with_fee", F.lit(0)).cast("long").alias("with_fee"),
                    F.coalesce("total_fee", F.lit(0.0)).alias("total_fee"), "mean_fee", "median_fee"))


def label_counts(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows and distinct ids per label, zeros for labels holding nothing."""
    counts = zoned.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("distinct_ids"))
    return (zone_labels(zones).join(counts, "jurisdiction", "left")
            .select("jurisdiction",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids")))
