"""Route-planning jobs over a folder of planning tables.

``plan_routes`` is the planner; the other jobs are its inputs made visible
(nearest zones, reachable pairs, first stops, skipped starts) and reports
over its output (totals, legs, coverage, shared stops, budget comparison).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.operators import route_reports, routing, zoning
from fieldwalk.operators.routing import RouteParams
from fieldwalk.plans.zoning_jobs import zoned_prospects
from fieldwalk.session import cut_lineage, spread, work_path
from fieldwalk.sources import tables
from fieldwalk.sources.parquet_scan import scan_zoned_folder
from fieldwalk.sources.route_files import read_route_stops, write_route_file, write_route_stops
from fieldwalk.sources.start_files import read_start_files


def _plan(spark: SparkSession, base_dir: str, params: RouteParams = RouteParams()) -> routing.RoutePlan:
    return routing.plan(tables.start_points(spark, base_dir), zoned_prospects(spark, base_dir), params)


def nearest_zone_for_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest kept prospect of every start, whose zone becomes the start's zone."""
    zoned = zoned_prospects(spark, base_dir)
    return routing.start_zones(tables.start_points(spark, base_dir), zoned).select(
        "start_no", "poi_id", "poi_lat", "poi_lon", "jurisdiction", "distance_m")


def start_box_vs_nearest_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts whose own box differs from the zone of their nearest prospect."""
    starts = tables.start_points(spark, base_dir)
    boxed = zoning.assign_zone(starts.select("start_no", "lat", "lon"), tables.zones(spark, base_dir),
                               lat="lat", lon="lon", out_col="box_zone")
    near = nearest_zone_for_starts(spark, base_dir)
    return (boxed.join(near, "start_no")
            .where(F.col("box_zone") != F.col("jurisdiction"))
            .select("start_no", "box_zone", F.col("jurisdiction").alias("nearest_zone"), "distance_m"))


def _routable(spark: SparkSession, base_dir: str, params: RouteParams) -> tuple[DataFrame, DataFrame]:
    """The starts that may be routed, with their zone, and the zoned prospects."""
    zoned = cut_lineage(spread(zoned_prospects(spark, base_dir).select("id", "lat_x", "lon_x", "fee_value", "jurisdiction")))
    starts = tables.start_points(spark, base_dir)
    near = routing.start_zones(starts, zoned)
    status = routing.start_status(starts, near, routing.zone_sizes(zoned), params)
    return cut_lineage(status.where(F.col("gate") == "ok").select("start_no", "lat", "lon", "jurisdiction")), zoned


def reachable_prospects(spark: SparkSession, base_dir: str,
                        params: RouteParams = RouteParams()) -> DataFrame:
    """Every routable start paired with each prospect a one-stop round trip can serve."""
    routable, zoned = _routable(spark, base_dir, params)
    return routing.reachable_pairs(routable, zoned, params, routable.count() <= routing.BROADCAST_STARTS)


def best_first_stop(spark: SparkSession, base_dir: str, params: RouteParams = RouteParams()) -> DataFrame:
    """The first stop of every routable start, as the planner picks it.

    Searched like the routes, so the pairs of ``reachable_prospects`` are never built.
    """
    return routing.best_first_stops(*_routable(spark, base_dir, params), params)


def _write_plan(spark: SparkSession, starts: DataFrame, zoned: DataFrame, output_path: str | None,
                params: RouteParams) -> DataFrame:
    output_path = output_path or work_path(spark, "routes")
    write_route_stops(routing.plan(starts, zoned, params).kept, output_path)
    return read_route_stops(spark, output_path)


def plan_routes(spark: SparkSession, base_dir: str, output_path: str | None = None,
                params: RouteParams = RouteParams(), starts: DataFrame | None = None,
                zoned: DataFrame | None = None) -> DataFrame:
    """Plan a greedy round trip per start and write the stops as CSV.

    ``starts`` defaults to the ``start_points`` table (or pass the numbered
    rows of ``sources.start_files``); ``zoned`` to the zoned rows, or pass a
    dataset read with ``sources.parquet_scan``.  The CSV folder is replaced,
    so a rerun after a failure writes every route exactly once.  Returns the
    stops as read back from the files.
    """
    starts = starts if starts is not None else tables.start_points(spark, base_dir)
    zoned = zoned if zoned is not None else zoned_prospects(spark, base_dir)
    return _write_plan(spark, starts, zoned, output_path, params)


def plan_routes_from_files(spark: SparkSession, zoned_path: str, start_path: str, output_path: str | None = None,
                           report_path: str | None = None, params: RouteParams = RouteParams()) -> DataFrame:
    """Plan routes from the dataset that ``zone_prospects`` stored and from start CSV files.

    Starts are numbered by their position in the files.  Parquet files that cannot be read are
    left out and listed, with the reason, in a CSV folder at ``report_path``.
    """
    scan = scan_zoned_folder(spark, zoned_path)
    scan.skipped.write.mode("overwrite").option("header", True).csv(report_path or work_path(spark, "skipped-files"))
    return _write_plan(spark, read_start_files(spark, start_path), scan.rows, output_path, params)


def route_stops_csv(spark: SparkSession, base_dir: str, file: str | None = None) -> DataFrame:
    """The stops of all routes as one CSV file for the field team; returns them as read back from it."""
    file = file or f"{work_path(spark, 'route-file')}/stops.csv"
    write_route_file(_plan(spark, base_dir).kept, file)
    return read_route_stops(spark, file)


#: Candidate starts lie in the middle of cells of a fiftieth of a degree.
CELLS_PER_DEGREE = 50


def propose_new_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extra start per zone whose walk would collect the most fee from prospects no planned route visits.

    Every cell that holds such a prospect is a candidate, so their number follows the area served and
    not the number of prospects; all walks are planned in one search.
    """
    zoned = cut_lineage(zoned_prospects(spark, base_dir))
    planned = routing.plan(tables.start_points(spark, base_dir), zoned)
    visited = route_reports.visits(planned.stops).select(F.col("poi_id").alias("id")).distinct()
    free = cut_lineage(zoned.join(visited, "id", "left_anti"))
    row, column = (F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("lat_x", "lon_x"))
    cells = (free.where(~is_missing("lat_x") & ~is_missing("lon_x"))
             .select(row.alias("row"), column.alias("column")).distinct())
    # Cells from -180 to 180 degrees on both axes, numbered from 0.
    half, width = 180 * CELLS_PER_DEGREE, 360 * CELLS_PER_DEGREE + 1
    candidates = cut_lineage(cells.select(((F.col("row") + half) * width + F.col("column") + half).alias("start_no"),
                                          ((F.col("row") + 0.5) / CELLS_PER_DEGREE).alias("lat"),
                                          ((F.col("column") + 0.5) / CELLS_PER_DEGREE).alias("lon")))
    walks = route_reports.route_summary(routing.plan(candidates, free).stops)
    best = F.struct((-F.round(F.col("total_fee") * 100)).alias("cents"), "total_minutes", "lat", "lon", "stops", "total_fee")
    return (walks.join(candidates, "start_no").groupBy(F.col("jurisdiction_id").alias("jurisdiction"))
            .agg(F.min(best).alias("best"))
            .select("jurisdiction", "best.lat", "best.lon", "best.stops", "best.total_minutes", "best.total_fee"))


def routes_by_plan_day(spark: SparkSession, base_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """The routes of each field day, all days by default, planned in one run.

    Starts do not affect each other, so a day's routes are the same whichever other days are planned.
    """
    starts = tables.start_points(spark, base_dir)
    if days is not None:
        starts = starts.where(F.col("plan_day").isin([F.lit(day).cast("date") for day in days]))
    routes = plan_routes(spark, base_dir, starts=starts)
    day_of = starts.select(F.col("start_no").alias("__no"), "plan_day")
    return (routes.join(day_of, route_reports.route_start_no() == F.col("__no"))
            .select("plan_day", *routes.columns))


def route_stops(spark: SparkSession, base_dir: str, params: RouteParams = RouteParams()) -> DataFrame:
    """The planned stops without writing them."""
    return _plan(spark, base_dir, params).stops


def route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes and fee of every planned route, return leg included."""
    return route_reports.route_summary(route_stops(spark, base_dir))


def route_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leg of every planned route with running totals."""
    return route_reports.route_legs(route_stops(spark, base_dir))


def shared_route_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prospects that two or more routes visit."""
    return route_reports.shared_stops(route_stops(spark, base_dir))


def route_coverage_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: prospects, assigned starts, routes, visits and planned fee."""
    zoned = zoned_prospects(spark, base_dir)
    plan = routing.plan(tables.start_points(spark, base_dir), zoned)
    return route_reports.coverage_by_zone(tables.zones(spark, base_dir), zoned, plan.zones_of_starts,
                                          plan.stops)


def unrouted_value_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: kept rows the planned routes visit, those they leave, and the fee left unvisited.

    Shows where another start would pay off: zones with many rows and a
    large unrouted fee are served by too few starts.
    """
    zoned = cut_lineage(zoned_prospects(spark, base_dir))
    plan = routing.plan(tables.start_points(spark, base_dir), zoned)
    return route_reports.unrouted_by_zone(tables.zones(spark, base_dir), zoned, plan.stops)


def skipped_starts(spark: SparkSession, base_dir: str, params: RouteParams = RouteParams()) -> DataFrame:
    """Starts without a kept route and why."""
    plan = _plan(spark, base_dir, params)
    outcome = plan.grown.select("start_no", "stops", "fee", "total_minutes")
    joined = plan.status.join(outcome, "start_no", "left")
    reason = (F.when(F.col("gate") != "ok", F.col("gate"))
              .when(F.coalesce(F.col("stops"), F.lit(0)) == 0, F.lit("no_stop"))
              .when((F.col("fee") <= F.lit(params.floor))
                    | (F.col("total_minutes") > F.lit(params.budget_minutes)), F.lit("rejected")))
    early = F.col("gate").isin("no_position", "no_zone")
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("start_no",
                    F.when(early, F.lit(None)).otherwise(F.col("jurisdiction")).cast("string").alias("jurisdiction"),
                    F.when(early, F.lit(None)).otherwise(F.coalesce("zone_rows", F.lit(0)))
                    .cast("long").alias("zone_rows"),
                    "reason"))


def route_budget_sweep(spark: SparkSession, base_dir: str,
                       budgets: Sequence[float] = (60, 120, 180)) -> DataFrame:
    """Route totals per start under several time budgets.

    Zones are found once, and the routes of all budgets are searched together.
    """
    starts, zoned = tables.start_points(spark, base_dir), zoned_prospects(spark, base_dir)
    frames = []
    for budget, plan in zip(sorted(budgets), routing.plans(starts, zoned, sorted(budgets))):
        summary = route_reports.route_summary(plan.stops, plan.params)
        frames.append(summary.select(F.lit(int(budget)).alias("budget_minutes"), "start_no", "route_id",
                                     "jurisdiction_id", "stops", "total_minutes",
                                     F.col("total_fee")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
