import math
import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwalk.functions.geo import haversine_m
from fieldwalk.operators import page_tree, routing
from fieldwalk.operators.nearest import k_nearest, nearest
from fieldwalk.operators.page_tree import metres
from fieldwalk.operators.routing import RouteParams
from fieldwalk.plans import routing_jobs, routing_sql
from fieldwalk.session import checkpoint_dir
from helpers import assert_matches_sql

ZONED = "id long, lat_x double, lon_x double, fee_value double, jurisdiction string"
STARTS = "start_no long, lat double, lon double"
PAD = [(100 + i, 0.0, 1.0, 1.0) for i in range(8)]  # unreachable, only to pass the size gate


def _plan(spark, pois, starts=((1, 0.0, 0.0),), params=RouteParams(), pad=True):
    rows = [(i, lat, lon, fee, "Z") for i, lat, lon, fee in list(pois) + (PAD if pad else [])]
    zoned = spark.createDataFrame(rows, ZONED)
    return routing.plan(spark.createDataFrame(list(starts), STARTS), zoned, params)


def test_small_zone_gets_no_route_and_nearest_zone_decides(spark):
    # Nearest prospect lies in a zone of 7 rows; a larger zone farther away is not tried.
    near = [(i, 0.0, 0.0001 * i, 5.0, "SMALL") for i in range(1, 8)]
    far = [(100 + i, 0.0, 0.01 + 0.0001 * i, 5.0, "BIG") for i in range(20)]
    zoned = spark.createDataFrame(near + far, ZONED)
    plan = routing.plan(spark.createDataFrame([(1, 0.0, 0.0)], STARTS), zoned)
    assert plan.kept.count() == 0
    assert plan.status.first().gate == "small_zone"


def test_route_numbers_keep_gaps_of_skipped_starts(spark):
    pois = [(1, 0.0, 0.001, 10.0)]
    starts = [(1, 0.0, 0.0), (2, None, 0.0), (3, 0.0, 0.0005)]
    ids = sorted(r.route_id for r in _plan(spark, pois, starts).stops.select("route_id").distinct().collect())
    assert ids == ["R_Z_1", "R_Z_3"]


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0, 111194.9266), (0.0, 179.5, 0.0, -179.5, 111194.9266),
            (0.0, 0.0, 0.0, 180.0, 20015086.7960),
            (41.81682205200195, 12.47068405151367, 41.88885116577148, 12.52690505981445, 9264.5208)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    for r in df.select(haversine_m("a", "b", "c", "d").alias("m"), "want").collect():
        assert r.m == pytest.approx(r.want, abs=1e-3)
    nulls = spark.createDataFrame([(None, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_m("a", "b", "c", "d")).first()[0] is None


def _brute_nearest(queries, cands):
    out = {}
    for key, lat, lon in queries:
        best = None
        for cid, clat, clon in cands:
            p1, p2 = math.radians(lat), math.radians(clat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
                math.sin((math.radians(clon) - math.radians(lon)) / 2) ** 2
            a = min(max(a, 0.0), 1.0)
            d = 6371000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
            cand = (d, cid, clat, clon)
            best = cand if best is None or cand < best else best
        out[key] = best
    return out


def test_nearest_search_equals_brute_force_everywhere(spark):
    rnd = random.Random(3)
    cands = [(i, rnd.uniform(40, 46), rnd.uniform(7, 17)) for i in range(400)]
    cands += [(1000 + i, 41.84 + rnd.uniform(-0.01, 0.01), 12.49 + rnd.uniform(-0.01, 0.01)) for i in range(300)]
    cands += [(5000, 89.9, 10.0), (5001, -10.0, 179.99), (5002, 41.84, 12.49)]  # pole, date line, a copy
    queries = [(i, rnd.uniform(-80, 85), rnd.uniform(-180, 180)) for i in range(60)]
    queries += [(100, 41.84, 12.49), (101, -10.0, -179.99), (102, 89.95, -170.0)]
    got = nearest(spark.createDataFrame(queries, "k long, lat double, lon double"),
                  spark.createDataFrame(cands, "cid long, clat double, clon double"),
                  key="k", lat="lat", lon="lon", cand_id="cid", cand_lat="clat", cand_lon="clon")
    want = _brute_nearest(queries, cands)
    rows = {r.k: r for r in got.collect()}
    assert set(rows) == set(want)
    for k, (d, cid, _, _) in want.items():
        assert rows[k].cid == cid, k
        assert rows[k].distance_m == pytest.approx(d, rel=1e-9)


@pytest.mark.parametrize("name,sql", [
    ("nearest_zone_for_starts", routing_sql.NEAREST_ZONE_FOR_STARTS_SQL),
    ("reachable_prospects", routing_sql.REACHABLE_PROSPECTS_SQL),
    ("best_first_stop", routing_sql.BEST_FIRST_STOP_SQL),
    ("route_stops", routing_sql.PLAN_ROUTES_SQL),
    ("route_summary", routing_sql.ROUTE_SUMMARY_SQL),
    ("route_legs", routing_sql.ROUTE_LEGS_SQL),
    ("skipped_starts", routing_sql.SKIPPED_STARTS_SQL),
    ("shared_route_stops", routing_sql.SHARED_ROUTE_STOPS_SQL),
    ("route_coverage_by_zone", routing_sql.ROUTE_COVERAGE_BY_ZONE_SQL),
    ("unrouted_value_by_zone", routing_sql.UNROUTED_VALUE_BY_ZONE_SQL),
])
def test_routing_jobs_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(routing_jobs, name)(spark, odd), odd, sql)


def test_shorter_budget_matches_sql(spark, small):
    params = RouteParams(budget_minutes=60.0)
    assert_matches_sql(routing_jobs.route_stops(spark, small, params), small,
                       routing_sql.planned_routes_sql(60.0))


def test_written_routes_round_trip(spark, small, tmp_path):
    written = routing_jobs.plan_routes(spark, small, str(tmp_path / "routes"))
    assert_matches_sql(written, small, routing_sql.PLAN_ROUTES_SQL)


def _greedy(start, pois, budget=180.0, places=False):
    """The greedy walk by comparing every prospect at every step."""
    def minutes(a, b):
        return float(metres(a[0], a[1], b[0], b[1])) / (5000 / 60)

    at, elapsed, visited, route = start, 0.0, [], []
    for _ in range(8):
        able = []
        for i, lat, lon, fee in pois:
            out = minutes(at, (lat, lon))
            if i not in visited and elapsed + out + 5 + minutes((lat, lon), start) <= budget:
                able.append((-fee / (out + 1e-6), i, lat, lon, out))
        if not able or min(able)[0] >= 1:
            break
        _, i, *at, out = min(able)
        visited.append(i)
        route.append((i, *at))
        elapsed += out + 5
    return route if places else visited


def test_dense_districts_and_shared_positions(spark, monkeypatch):
    """Many small pages: far high fees, a crowd around the start, and a third of all rows at one position."""
    monkeypatch.setattr(page_tree, "PAGE_BITS", 2)
    monkeypatch.setattr(page_tree, "FAN_BITS", 2)
    rnd = random.Random(8)
    pois = [(i, rnd.gauss(0, 0.01), rnd.gauss(0, 0.01), rnd.choice([0.0, -0.5, 5.0, rnd.lognormvariate(3, 2)]))
            for i in range(600)]
    pois += [(1000 + i, 0.003, 0.004, float(i % 50)) for i in range(300)] + [(5, 0.001, 0.0, 70.0), (2000, 0.06, 0.0, 90_000.0)]
    starts = [(1, 0.0, 0.0), (2, 0.003, 0.004), (3, 0.02, -0.03), (4, 0.055, 0.01)]
    stops = _plan(spark, pois, starts, pad=False).stops.orderBy("route_id", "stop_order").collect()
    for no, lat, lon in starts:
        got = [r.poi_id for r in stops if r.route_id == f"R_Z_{no}"][1:-1]
        assert got == _greedy((lat, lon), pois)


def test_a_start_reads_few_of_many_prospects():
    """Ten times the prospects around a start leave the number it must look at nearly the same."""
    def seen(n):
        rng = np.random.default_rng(1)
        lat, lon, fee = rng.normal(0, 0.02, n), rng.normal(0, 0.02, n), rng.lognormal(3, 1, n)
        order = np.lexsort((lon, np.floor(lat * 40 * math.sqrt(n / 1000)))).reshape(-1, 50)
        pages = [(lat[p].mean(), lon[p].mean(), metres(lat[p].mean(), lon[p].mean(), lat[p], lon[p]).max(), fee[p].max())
                 for p in order]
        walk, opened = routing._greedy_walk(RouteParams()), []
        while True:
            rows = [(0, -i - 1, *page) for i, page in enumerate(pages) if i not in opened]
            rows += [(page_tree.ROW, j, lat[j], lon[j], 0.0, fee[j]) for i in opened for j in order[i]]
            entries = dict(zip(("level", "id", "lat", "lon", "radius", "value"), map(np.array, zip(*rows))))
            _, wanted, _ = walk({"q_lat": 0.0, "q_lon": 0.0, "q_limit": 180.0}, entries)
            if not len(wanted):
                return 50 * len(opened)
            opened += [-int(entries["id"][w]) - 1 for w in wanted]

    assert seen(50_000) < 3 * seen(5_000) and seen(50_000) < 10_000


def test_routes_by_plan_day_match_sql(spark, small):
    assert_matches_sql(routing_jobs.routes_by_plan_day(spark, small), small, routing_sql.ROUTES_BY_PLAN_DAY_SQL)


def test_a_search_packs_its_pages_and_keeps_only_answers(spark):
    """One row per page, small batches give the same rows, and queries still open are not left behind."""
    rng = np.random.default_rng(3)
    lat, lon = rng.normal(0, 0.1, (2, 3000))
    rows = spark.createDataFrame([("", i, float(a), float(b), 0.0) for i, (a, b) in enumerate(zip(lat, lon))],
                                 "grp string, id bigint, lat double, lon double, value double")
    asked = spark.createDataFrame([(i, 0.0, float(lat[i]) + 0.01, float(lon[i]), "") for i in range(60)],
                                  "q bigint, q_limit double, q_lat double, q_lon double, grp string")
    folder = urlparse(checkpoint_dir(spark)).path
    open_before = set(Path(folder).glob("*/settled=false"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        tree = page_tree.build_tree(rows)
        assert tree.pages.count() < 120
        found = page_tree.search(tree, asked, *k_nearest(5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i in range(60):
        away = metres(lat[i] + 0.01, lon[i], lat, lon)
        assert [r.id for r in sorted(found, key=lambda r: r.place) if r.q == i] == np.argsort(away)[:5].tolist()
    assert set(Path(folder).glob("*/settled=false")) == open_before


def test_open_routes_ask_for_few_pages_first_and_more_later():
    """What a route keeps between rounds follows from the pages that it opens, so it starts with few."""
    n = 500
    entries = {"level": np.zeros(n, int), "id": np.arange(n), "lat": np.linspace(0.001, 0.01, n), "lon": np.zeros(n),
               "radius": np.full(n, 50.0), "value": np.full(n, 9.0)}
    walk, query = routing._greedy_walk(RouteParams()), {"q_lat": 0.0, "q_lon": 0.0, "q_limit": 180.0}
    assert len(walk({**query, "turn": 1}, entries)[1]) <= 4 < len(walk({**query, "turn": 8}, entries)[1])


def test_routes_that_step_together_are_those_planned_alone(monkeypatch):
    """Starts with many, few or no stops in time, equal scores, repeated ids and unopened pages between them."""
    rng = np.random.default_rng(5)
    monkeypatch.setattr(page_tree, "ENTRIES_AT_ONCE", 300)
    walk = routing._greedy_walk(RouteParams())
    sizes = rng.integers(1, 200, 40)
    n, of = sizes.sum(), np.repeat(np.arange(40), sizes)
    level = rng.choice([page_tree.ROW, page_tree.ROW, 0], n)
    entries = {"level": level, "id": rng.integers(0, 150, n), "lat": rng.normal(0, 0.02, n).round(3),
               "lon": rng.normal(0, 0.02, n).round(3), "radius": np.where(level == 0, 90.0, 0.0),
               "value": rng.choice([-5.0, -0.5, 0.0, 10.0, 400.0], n)}
    query = {"q_lat": rng.normal(0, 0.01, 40), "q_lon": np.zeros(40), "q_limit": rng.choice([6.0, 40.0, 180.0], 40)}
    together = page_tree.in_parts(walk)({c: v[of] for c, v in query.items()}, entries, of, 2)
    for i in range(40):
        own = np.flatnonzero(of == i)
        alone = walk({**{c: v[i] for c, v in query.items()}, "turn": 2}, {c: v[own] for c, v in entries.items()})
        for part, all_parts in zip(alone, together):
            assert own[part].tolist() == all_parts[of[all_parts] == i].tolist()
    stops = [(int(entries["id"][j]), float(entries["lat"][j]), float(entries["lon"][j]), float(entries["value"][j]))
             for j in np.flatnonzero((of == 7) & (level == page_tree.ROW))]
    only = {c: v[(of == 7) & (level == page_tree.ROW)] for c, v in entries.items()}
    route, _, _ = walk({"q_lat": 0.0, "q_lon": 0.0, "q_limit": 180.0}, only)
    assert only["id"][route].tolist() == _greedy((0.0, 0.0), stops)


def test_first_stops_do_not_need_all_pairs(spark, small, monkeypatch):
    monkeypatch.setattr(routing, "reachable_pairs", None)
    assert_matches_sql(routing_jobs.best_first_stop(spark, small), small, routing_sql.BEST_FIRST_STOP_SQL)


def test_a_tree_places_each_row_once(spark, monkeypatch):
    """Sorting by range reads its input twice, which must not repeat the work behind the rows."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(number):
        seen.add(1)
        return number

    rows = spark.range(500).select(F.lit("").alias("grp"), counted("id").alias("id"), (F.col("id") / 100).alias("lat"),
                                   F.lit(0.5).alias("lon"), F.lit(1.0).alias("value"))
    assert page_tree.build_tree(rows).top >= 0
    assert seen.value == 500


def test_pages_above_the_rows_are_kept_apart(spark):
    """The first rounds of a search read these few pages instead of the whole tree."""
    rows = spark.range(9000).select(F.lit("").alias("grp"), "id", (F.col("id") / 1000).alias("lat"), F.lit(0.5).alias("lon"),
                                    F.lit(1.0).alias("value"))
    tree = page_tree.build_tree(rows)
    above = tree.pages.where(F.shiftright("page", 56) > 0)
    assert tree.top > 0 and 0 < tree.upper.count() < tree.pages.count() / 20
    assert sorted(map(tuple, tree.upper.collect())) == sorted(map(tuple, above.collect()))


def test_reachable_pairs_are_measured_once_and_exactly(spark):
    params = RouteParams(budget_minutes=25.0)
    rng = random.Random(3)
    starts = [(i, 41.9 + rng.uniform(-.01, .01), 12.5 + rng.uniform(-.01, .01), "Z") for i in range(5)]
    # The last row lies in reach of nothing, the one before it at a start.
    places = [(41.9 + rng.uniform(-.03, .03), 12.5 + rng.uniform(-.03, .03)) for _ in range(300)] + [starts[0][1:3], (0.0, 0.0)]
    zoned = spark.createDataFrame([(i, lat, lon, 10.0, "Z") for i, (lat, lon) in enumerate(places)], ZONED)
    routable = spark.createDataFrame(starts, f"{STARTS}, jurisdiction string")
    pairs = routing.reachable_pairs(routable, zoned, params)
    minutes = haversine_m("lat", "lon", "lat_x", "lon_x") / params.metres_per_minute
    expected = (routable.drop("jurisdiction").crossJoin(zoned).withColumn("out", minutes)
                .where(F.col("out") * 2 + params.service_minutes <= params.budget_minutes)
                .select("start_no", "id", "out", "out").collect())
    assert 0 < len(expected) < 5 * len(places)
    assert sorted(expected) == sorted(pairs.select("start_no", "poi_id", "out_minutes", "return_minutes").collect())
    # The choice of pairs needs the way out and back; the columns measure the distance once more, not twice.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("ATAN2") <= 3
