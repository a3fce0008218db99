"""Greedy, time-limited walking round trips, planned for all starts at once.

Every start takes the zone of its nearest prospect.  From there the route goes on, stop by stop, to
the prospect with the highest fee per minute of walking that still leaves time for the way back.  The
result is greedy, not optimal; two starts may visit the same prospect because starts are planned
independently.

Prospects are searched through a page tree (``page_tree``) that knows the highest fee of every page.
A start opens the pages whose best possible score could beat the stops it has seen, plans its whole
route with what it knows, and asks for the pages that could change any step, until none could.  So a
start reads a few hundred prospects however dense its district is, and pairs of starts and prospects
are never stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fieldwalk.functions import grid
from fieldwalk.functions.geo import (EARTH_RADIUS_M, SCORE_EPSILON, haversine_m, is_missing, reach_radius_m,
                                     speed_to_metres_per_minute, visit_score, walk_minutes)
from fieldwalk.operators.nearest import nearest
from fieldwalk.operators.page_tree import (ROW, ChooseAll, PageTree, Useful, build_tree, first_of_each, in_parts, metres,
                                           search)
from fieldwalk.session import cut_lineage, spread

STOP_TYPE = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
])

# Routable starts up to which the start side (up to about a hundred cells
# per start) is broadcast to the tasks holding the prospects; beyond it both
# sides are shuffled on the join key.
BROADCAST_STARTS = 50_000
# Halvings of the reach that give the cells of reachable pairs: small cells
# follow the circle of a start closely, so few pairs out of reach are measured.
CELL_HALVINGS = 2
# Pages that one step of a route asks for at once, those with the best possible score first.
PAGES_PER_STEP = 4
# Rounds after which a route still open asks for twice as many in each further one.
EAGER_AFTER = 4

ROUTE_COLUMNS = ["route_id", "jurisdiction_id", "stop_order", "poi_id", "lat", "lon",
                 "estimated_fee_value"]


@dataclass(frozen=True)
class RouteParams:
    """Planner settings; the defaults are those of the original field plans."""

    budget_minutes: float = 180.0
    service_minutes: float = 5.0
    speed_kmh: float = 5.0
    max_stops: int = 8
    min_zone_size: int = 8
    # Score floor: a stop must score above it, a route's fee must exceed it.
    floor: float = -1.0

    @property
    def metres_per_minute(self) -> float:
        return speed_to_metres_per_minute(self.speed_kmh)

    @property
    def reach_m(self) -> float:
        return reach_radius_m(self.budget_minutes, self.service_minutes, self.metres_per_minute)

    def with_budget(self, minutes: float) -> "RouteParams":
        return replace(self, budget_minutes=float(minutes))


# --- zones of the starts ------------------------------------------------------

def start_zones(starts: DataFrame, zoned: DataFrame) -> DataFrame:
    """Nearest kept prospect of every start with a position, over all zones.

    Columns: start_no, poi_id, poi_lat, poi_lon, jurisdiction, distance_m.
    """
    cands = zoned.select(F.col("id").alias("poi_id"), F.col("lat_x").alias("poi_lat"),
                         F.col("lon_x").alias("poi_lon"), "jurisdiction")
    return nearest(starts.select("start_no", "lat", "lon"), cands, key="start_no", lat="lat", lon="lon",
                   cand_id="poi_id", cand_lat="poi_lat", cand_lon="poi_lon", payload="jurisdiction")


def zone_sizes(zoned: DataFrame) -> DataFrame:
    """Rows per zone, every row counted (repeats and rows without fee or position)."""
    return zoned.groupBy("jurisdiction").agg(F.count(F.lit(1)).alias("zone_rows"))


def start_status(starts: DataFrame, zones_of_starts: DataFrame, sizes: DataFrame,
                 params: RouteParams) -> DataFrame:
    """Every start with its zone, the zone's size and whether it may be routed.

    ``gate`` is ``no_position``, ``no_zone``, ``small_zone`` or ``ok``.
    """
    joined = (starts.select("start_no", "lat", "lon")
              .join(zones_of_starts.select("start_no", "jurisdiction"), "start_no", "left")
              .join(sizes, "jurisdiction", "left"))
    gate = (F.when(is_missing("lat") | is_missing("lon"), F.lit("no_position"))
            .when(F.col("jurisdiction").isNull(), F.lit("no_zone"))
            .when(F.coalesce(F.col("zone_rows"), F.lit(0)) < F.lit(params.min_zone_size), F.lit("small_zone"))
            .otherwise(F.lit("ok")))
    return joined.withColumn("gate", gate)


# --- candidate pairs ----------------------------------------------------------

def stop_candidates(zoned: DataFrame) -> DataFrame:
    """Zone rows that can be visited: both coordinates and a real fee."""
    return zoned.where(~is_missing("lat_x") & ~is_missing("lon_x") & ~is_missing("fee_value")).select(
        F.col("id").alias("poi_id"), "lat_x", "lon_x", "fee_value", "jurisdiction")


def reachable_pairs(routable: DataFrame, zoned: DataFrame, params: RouteParams,
                    broadcast_starts: bool = False) -> DataFrame:
    """Each routable start with every stop of its zone a one-stop round trip can serve.

    ``routable`` has start_no, lat, lon, jurisdiction.  A stop farther than
    the reach radius can never be served later either (the walk from the
    start through other stops is no shorter), so these pairs are all the
    planner ever needs.  Joined on (zone, grid cell); the start side is the
    cells around each start and, when ``broadcast_starts``, is sent to every
    task so the prospects are paired where they are read, in parallel.
    """
    v = params.metres_per_minute
    radius = params.reach_m
    level = grid.level_for_radius(radius) + CELL_HALVINGS
    circles = _with_angles(routable.where(~is_missing("lat") & ~is_missing("lon")), "lat", "lon", "s").select(
        "start_no", "jurisdiction", *_angles("s"), F.explode(grid.cap_cells("lat", "lon", radius, level)).alias("__cell"))
    if broadcast_starts:
        circles = F.broadcast(circles)
    cands = _with_angles(stop_candidates(zoned), "lat_x", "lon_x", "p").withColumn("__cell", grid.cell_key("lat_x", "lon_x", level))
    # The straight line through the globe rejects most pairs out of reach without trigonometry.
    line = sum((F.col(f"s_{c}") - F.col(f"p_{c}")) * (F.col(f"s_{c}") - F.col(f"p_{c}")) for c in "xyz")
    limit = 4 * math.sin(min(radius / EARTH_RADIUS_M, math.pi) / 2) ** 2
    near = cands.join(circles, ["jurisdiction", "__cell"]).where(line <= F.lit(limit * (1 + 1e-9) + 1e-18))
    # ``haversine_m`` in steps, so that Spark works out each sine once.  The way back differs only in the sign
    # of terms that are squared, so it is as long to the last digit.
    halves = near.withColumns({"__up": F.sin((F.col("p_lat") - F.col("s_lat")) / 2),
                               "__across": F.sin((F.col("p_lon") - F.col("s_lon")) / 2)})
    share = F.col("__up") * F.col("__up") + F.col("s_cos") * F.col("p_cos") * (F.col("__across") * F.col("__across"))
    part = halves.withColumn("__a", F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))
    angle = F.lit(2.0) * F.atan2(F.sqrt("__a"), F.sqrt(F.lit(1.0) - F.col("__a")))
    out = F.col("out_minutes")
    return (part.withColumn("distance_m", F.lit(EARTH_RADIUS_M) * angle)
            .withColumn("out_minutes", walk_minutes("distance_m", v))
            .where(out + F.lit(params.service_minutes) + out <= F.lit(params.budget_minutes))
            .select("start_no", "poi_id", "lat_x", "lon_x", "fee_value", "distance_m", "out_minutes",
                    out.alias("return_minutes"), visit_score("fee_value", "out_minutes").alias("score")))


def _angles(side: str) -> list[str]:
    return [f"{side}_{c}" for c in ("lat", "lon", "cos", "x", "y", "z")]


def _with_angles(rows: DataFrame, lat: str, lon: str, side: str) -> DataFrame:
    """Add what a distance needs of each end: radians, cosine of the latitude and the place on a unit globe."""
    p, q = F.radians(lat), F.radians(lon)
    return rows.withColumns(dict(zip(_angles(side), (p, q, F.cos(p), F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)))))


# --- the walk -----------------------------------------------------------------

def _walk_tree(zoned: DataFrame, params: RouteParams) -> PageTree:
    """The stops of all zones; of those at one position only the best ``max_stops`` can be visited."""
    stops = stop_candidates(zoned).groupBy("jurisdiction", "poi_id", "lat_x", "lon_x").agg(
        F.max("fee_value").alias("fee_value"))
    here = Window.partitionBy("jurisdiction", "lat_x", "lon_x").orderBy(F.desc("fee_value"), "poi_id")
    best = stops.withColumn("turn", F.row_number().over(here)).where(F.col("turn") <= params.max_stops)
    return build_tree(best.select(F.col("jurisdiction").alias("grp"), F.col("poi_id").alias("id"),
                                  F.col("lat_x").alias("lat"), F.col("lon_x").alias("lon"),
                                  F.col("fee_value").alias("value")))


def _in_reach(params: RouteParams) -> Useful:
    """Entries that a walk to them and straight back has time for; no longer way round can serve others."""
    def useful(query: dict, e: dict, starts: np.ndarray) -> np.ndarray:
        back = np.maximum(metres(e["lat"], e["lon"], query["q_lat"], query["q_lon"]) - e["radius"], 0)
        return 2 * back / params.metres_per_minute + params.service_minutes <= query["q_limit"] + 1e-6

    return useful


def _on_globe(lat, lon) -> np.ndarray:
    """Places as x, y and z in metres from the middle of the globe."""
    p, q = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_M * np.array([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)])


def _greedy_walk(params: RouteParams) -> ChooseAll:
    """The greedy route over the opened entries, and the pages that might improve one of its steps.

    ``q_limit`` is the time budget.  Where pages are wanted the route goes on with the best stop known,
    so that one round asks for what later steps will need as well.  The routes of all queries take each
    step together; without ``of`` all entries belong to a single query.
    """
    v, service, floor = params.metres_per_minute, params.service_minutes, params.floor

    def choose(query: dict, e: dict, of: np.ndarray | None = None,
               turn: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if of is None:
            of, turn = np.zeros(len(e["id"]), int), query.get("turn", turn)
            query = {c: np.full(len(of), value) for c, value in query.items()}
        pages = PAGES_PER_STEP << min(max(turn - EAGER_AFTER, 0), 20)
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        of = np.repeat(np.arange(len(starts)), np.diff([*starts, len(of)]))
        limit, lat, lon = (query[c][starts] for c in ("q_limit", "q_lat", "q_lon"))
        elapsed, here, places = np.zeros(len(starts)), _on_globe(lat, lon), _on_globe(e["lat"], e["lon"])
        is_stop, radius = e["level"] == ROW, e["radius"]
        back = np.maximum(metres(e["lat"], e["lon"], query["q_lat"], query["q_lon"]) - radius, 0) / v
        in_reach = 2 * back + service <= query["q_limit"] + 1e-6
        gain = np.where(is_stop, e["value"], np.maximum(e["value"], 0))
        most, slack, spare = np.maximum(gain, 0), (radius + 1e-6) / v, query["q_limit"] + 1e-6 - service - back
        walking, route, wanted = np.ones(len(starts), bool), [], []

        def judge(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Of some entries: the minutes to them, whether there is time for them, and their score."""
            q, stop = of[some], is_stop[some]
            out = np.maximum(metres(lat[q], lon[q], e["lat"][some], e["lon"][some]) - radius[some], 0) / v
            # Rounding must not close a page that holds the best stop.
            in_time = elapsed[q] + out + service + back[some] <= limit[q] + np.where(stop, 0, 1e-6)
            return out, in_time, gain[some] / (np.where(stop, out, out * (1 - 1e-9)) + SCORE_EPSILON)

        def best_able(some: np.ndarray, able: np.ndarray, score: np.ndarray) -> np.ndarray:
            best = np.full(len(starts), floor)
            np.maximum.at(best, of[some[able]], score[able])
            return best

        for _ in range(params.max_stops):
            # No way is shorter than the straight line, so most entries are ruled out without trigonometry.
            line = np.sqrt(sum((own - at[of]) ** 2 for own, at in zip(places, here)))
            least = np.maximum(line * ((1 - 1e-9) / v) - slack, 0)
            hope = np.where(least <= (spare - elapsed[of]) + 1e-9, most / (least * (1 - 1e-9) + SCORE_EPSILON), -np.inf)
            of_stops = np.where(is_stop, hope, -np.inf)
            some = np.flatnonzero((of_stops == np.maximum.reduceat(of_stops, starts)[of]) & (of_stops > -np.inf))
            _, in_time, score = judge(some)
            sure = np.where(walking, best_able(some, in_time & (score > floor), score), np.inf)
            some = np.flatnonzero(hope >= sure[of])
            out, in_time, score = judge(some)
            able = is_stop[some] & in_time & (score > floor)
            best = best_able(some, able, score)[of[some]]
            better = np.flatnonzero(~is_stop[some] & in_time & (score >= best))
            better = some[better[np.lexsort((-score[better], of[some[better]]))]]
            wanted.append(first_of_each(better, of, pages))
            ties = np.flatnonzero(able & (score == best))
            at = some[ties]
            ties = ties[np.lexsort((e["lon"][at], e["lat"][at], e["id"][at], of[at]))]
            ties = ties[np.diff(of[some[ties]], prepend=-1) > 0]
            at = some[ties]
            if not len(at):
                break
            route.append(at)
            q = of[at]
            walking = np.bincount(q, minlength=len(starts)) > 0
            elapsed[q] += out[ties] + service
            lat[q], lon[q], here[:, q] = e["lat"][at], e["lon"][at], places[:, at]
            visited = np.zeros(len(starts), "i8")
            visited[q] = e["id"][at]
            same = is_stop & walking[of] & (e["id"] == visited[of])
            gain[same] = most[same] = -np.inf
        none = [np.empty(0, int)]
        return np.concatenate(none + route), np.unique(np.concatenate(none + wanted)), np.flatnonzero(in_reach)

    return choose


def grow_routes(routable: DataFrame, tree: PageTree, params: RouteParams,
                budgets: Sequence[float]) -> DataFrame:
    """One row per routable start and budget, with its path and totals."""
    asked = routable.withColumn("budget_minutes", F.explode(F.array(*[F.lit(float(b)) for b in budgets])))
    stops = search(tree, asked.select(
        F.col("start_no").alias("q"), F.col("budget_minutes").alias("q_limit"), F.col("lat").alias("q_lat"),
        F.col("lon").alias("q_lon"), F.col("jurisdiction").alias("grp")),
        in_parts(_greedy_walk(params)), _in_reach(params))
    stop = F.struct("place", F.col("id").alias("poi_id"), "lat", "lon", F.col("value").alias("fee"))
    paths = stops.groupBy(F.col("q").alias("start_no"), F.col("q_limit").alias("budget_minutes")).agg(
        F.transform(F.array_sort(F.collect_list(stop)), lambda s: F.struct(
            s["poi_id"].alias("poi_id"), s["lat"].alias("lat"), s["lon"].alias("lon"), s["fee"].alias("fee")))
        .alias("path"))
    v = params.metres_per_minute
    walk = F.aggregate("path", F.struct(F.lit(0.0).alias("minutes"), F.col("lat").alias("lat"), F.col("lon").alias("lon")),
                       lambda so_far, s: F.struct(
                           (so_far["minutes"] + (walk_minutes(haversine_m(so_far["lat"], so_far["lon"], s["lat"], s["lon"]), v)
                                                 + F.lit(params.service_minutes))).alias("minutes"),
                           s["lat"].alias("lat"), s["lon"].alias("lon")))
    back = walk_minutes(haversine_m(F.col("walk.lat"), F.col("walk.lon"), "lat", "lon"), v)
    return (asked.join(paths, ["start_no", "budget_minutes"], "left")
            .withColumn("path", F.coalesce("path", F.array().cast(T.ArrayType(STOP_TYPE))))
            .withColumn("walk", walk)
            .select("start_no", "budget_minutes", "jurisdiction", F.col("lat").alias("start_lat"),
                    F.col("lon").alias("start_lon"), "path", F.size("path").alias("stops"),
                    F.aggregate("path", F.lit(0.0), lambda total, s: total + s["fee"]).alias("fee"),
                    F.when(F.size("path") > 0, F.col("walk.minutes") + back).alias("total_minutes")))


def best_first_stops(routable: DataFrame, zoned: DataFrame, params: RouteParams) -> DataFrame:
    """The first stop of every start, as its route begins: highest score above the floor; ties by id, lat, lon."""
    one = replace(params, max_stops=1)
    first = grow_routes(routable, _walk_tree(zoned, one), one, [params.budget_minutes]).where(F.col("stops") == 1)
    stop, v = F.col("path")[0], params.metres_per_minute
    there = first.select("start_no", "start_lat", "start_lon", stop["poi_id"].alias("poi_id"), stop["lat"].alias("lat_x"),
                         stop["lon"].alias("lon_x"), stop["fee"].alias("fee_value"))
    return (there.withColumn("distance_m", haversine_m("start_lat", "start_lon", "lat_x", "lon_x"))
            .withColumn("out_minutes", walk_minutes(F.col("distance_m"), v))
            .withColumn("return_minutes", walk_minutes(haversine_m("lat_x", "lon_x", "start_lat", "start_lon"), v))
            .withColumn("score", visit_score("fee_value", "out_minutes")).drop("start_lat", "start_lon"))


def kept_routes(grown: DataFrame, params: RouteParams) -> DataFrame:
    """Routes with a stop and a fee above the floor; the search keeps to the budget."""
    return grown.where((F.col("stops") >= 1) & (F.col("fee") > F.lit(params.floor)))


def route_stop_rows(kept: DataFrame) -> DataFrame:
    """Start, stops and start again, numbered from 1, in the seven output columns."""
    home = F.struct(F.lit(0).cast("long").alias("poi_id"), F.col("start_lat").alias("lat"),
                    F.col("start_lon").alias("lon"), F.lit(0.0).alias("fee"))
    framed = kept.select("start_no", "jurisdiction",
                         F.posexplode(F.concat(F.array(home), "path", F.array(home))).alias("pos", "s"))
    return framed.select(
        F.concat(F.lit("R_"), F.col("jurisdiction"), F.lit("_"), F.col("start_no").cast("string")).alias("route_id"),
        F.col("jurisdiction").alias("jurisdiction_id"),
        (F.col("pos") + 1).cast("int").alias("stop_order"),
        F.col("s.poi_id").alias("poi_id"), F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"),
        F.col("s.fee").alias("estimated_fee_value"))


# --- the whole plan -----------------------------------------------------------

@dataclass
class RoutePlan:
    """Everything one planning run derives, so reports can share it."""

    params: RouteParams
    status: DataFrame      # every start with zone, zone size and gate
    zones_of_starts: DataFrame
    grown: DataFrame       # one row per routable start
    kept: DataFrame        # routes that pass the final checks

    @property
    def stops(self) -> DataFrame:
        return route_stop_rows(self.kept)


def plans(starts: DataFrame, zoned: DataFrame, budgets: Sequence[float],
          params: RouteParams = RouteParams()) -> list[RoutePlan]:
    """The routes of all starts under each time budget, searched together."""
    zoned = cut_lineage(spread(zoned.select("id", "lat_x", "lon_x", "fee_value", "jurisdiction")))
    zones_of_starts = start_zones(starts, zoned)
    status = cut_lineage(start_status(starts, zones_of_starts, zone_sizes(zoned), params))
    routable = status.where(F.col("gate") == "ok").select("start_no", "lat", "lon", "jurisdiction")
    grown = cut_lineage(grow_routes(routable, _walk_tree(zoned, params), params, budgets))
    out = []
    for budget in budgets:
        routes = grown.where(F.col("budget_minutes") == float(budget))
        out.append(RoutePlan(params.with_budget(budget), status, zones_of_starts, routes, kept_routes(routes, params)))
    return out


def plan(starts: DataFrame, zoned: DataFrame, params: RouteParams = RouteParams()) -> RoutePlan:
    """Plan the routes of all starts over the zoned prospect rows."""
    return plans(starts, zoned, [params.budget_minutes], params)[0]
