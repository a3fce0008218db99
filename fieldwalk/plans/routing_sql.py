"""DuckDB statements stating what the routing jobs return, by brute force.

Every start is paired with every candidate; the greedy walk is a recursive
query that adds one stop per step.  Fine for checking small tables.
"""

from fieldwalk.plans.zoning_sql import ZONED_ROWS_CTES


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle metres, R = 6,371,000, with ``a`` clamped to [0, 1]."""
    a = (f"(sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
         f" + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * (sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2)))")
    c = f"least(greatest({a}, 0.0), 1.0)"
    missing = " OR ".join(f"{x} IS NULL" for x in (lat1, lon1, lat2, lon2))
    return f"(CASE WHEN {missing} THEN NULL ELSE 6371000.0 * (2.0 * atan2(sqrt({c}), sqrt(1.0 - {c}))) END)"


WALK = "(5000.0 / 60.0)"

NEAREST_CTES = f"""{ZONED_ROWS_CTES},
cands AS (SELECT id, lat_x, lon_x, jurisdiction FROM zoned_rows
          WHERE lat_x IS NOT NULL AND lon_x IS NOT NULL AND NOT isnan(lat_x) AND NOT isnan(lon_x)),
placed AS (SELECT * FROM start_points
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
nearest AS (
  SELECT s.start_no, c.id AS poi_id, c.lat_x AS poi_lat, c.lon_x AS poi_lon, c.jurisdiction,
         {haversine_sql('s.lat', 's.lon', 'c.lat_x', 'c.lon_x')} AS distance_m
  FROM placed s, cands c
  QUALIFY row_number() OVER (PARTITION BY s.start_no
                             ORDER BY distance_m, c.id, c.lat_x, c.lon_x) = 1),
sizes AS (SELECT jurisdiction, count(*) AS zone_rows FROM zoned_rows GROUP BY jurisdiction),
routable AS (
  SELECT s.start_no, s.lat, s.lon, n.jurisdiction FROM placed s
  JOIN nearest n USING (start_no) JOIN sizes z ON z.jurisdiction = n.jurisdiction
  WHERE z.zone_rows >= 8),
pairs AS (
  SELECT r.start_no, z.id AS poi_id, z.lat_x, z.lon_x, z.fee_value,
         {haversine_sql('r.lat', 'r.lon', 'z.lat_x', 'z.lon_x')} AS distance_m,
         {haversine_sql('r.lat', 'r.lon', 'z.lat_x', 'z.lon_x')} / {WALK} AS out_minutes,
         {haversine_sql('z.lat_x', 'z.lon_x', 'r.lat', 'r.lon')} / {WALK} AS return_minutes
  FROM routable r JOIN zoned_rows z ON z.jurisdiction = r.jurisdiction
  WHERE z.lat_x IS NOT NULL AND z.lon_x IS NOT NULL AND NOT isnan(z.lat_x) AND NOT isnan(z.lon_x)
    AND z.fee_value IS NOT NULL AND NOT isnan(z.fee_value))"""

NEAREST_ZONE_FOR_STARTS_SQL = f"{NEAREST_CTES} SELECT * FROM nearest"

START_BOX_VS_NEAREST_ZONE_SQL = f"""{NEAREST_CTES},
boxed AS (
  SELECT s.start_no, coalesce((SELECT b.jurisdiction FROM usable_boxes b
                               WHERE s.lat BETWEEN b.lat_min AND b.lat_max AND s.lon BETWEEN b.lon_min AND b.lon_max
                               ORDER BY b.priority LIMIT 1), 'Unknown') AS box_zone
  FROM start_points s)
SELECT n.start_no, b.box_zone, n.jurisdiction AS nearest_zone, n.distance_m
FROM nearest n JOIN boxed b USING (start_no) WHERE b.box_zone <> n.jurisdiction"""

REACHABLE_PROSPECTS_SQL = f"""{NEAREST_CTES}
SELECT start_no, poi_id, lat_x, lon_x, fee_value, distance_m, out_minutes, return_minutes,
       fee_value / (out_minutes + 1e-6) AS score
FROM pairs WHERE out_minutes + 5.0 + return_minutes <= 180.0"""

BEST_FIRST_STOP_SQL = f"""{NEAREST_CTES}
SELECT start_no, poi_id, lat_x, lon_x, fee_value, distance_m, out_minutes, return_minutes,
       fee_value / (out_minutes + 1e-6) AS score
FROM pairs WHERE out_minutes + 5.0 + return_minutes <= 180.0 AND fee_value / (out_minutes + 1e-6) > -1
QUALIFY row_number() OVER (PARTITION BY start_no ORDER BY score DESC, poi_id, lat_x, lon_x) = 1"""


def route_ctes(budget: float = 180.0, service: float = 5.0, max_stops: int = 8) -> str:
    """The greedy walk, one recursive step per stop: CTEs up to ``kept`` and ``framed``."""
    out = f"({haversine_sql('w.cur_lat', 'w.cur_lon', 'p.lat_x', 'p.lon_x')} / {WALK})"
    recursive = NEAREST_CTES.replace("WITH ", "WITH RECURSIVE ", 1)
    return f"""{recursive},
walk AS (
  SELECT r.start_no, 0 AS step, r.lat AS cur_lat, r.lon AS cur_lon, 0.0::DOUBLE AS elapsed, 0.0::DOUBLE AS fee,
         []::BIGINT[] AS visited,
         []::STRUCT(poi_id BIGINT, lat DOUBLE, lon DOUBLE, fee DOUBLE)[] AS path
  FROM routable r
  UNION ALL
  SELECT start_no, step, cur_lat, cur_lon, elapsed, fee, visited, path FROM (
    SELECT w.start_no, w.step + 1 AS step, p.lat_x AS cur_lat, p.lon_x AS cur_lon,
           w.elapsed + ({out} + {service}) AS elapsed, w.fee + p.fee_value AS fee,
           list_append(w.visited, p.poi_id) AS visited,
           list_append(w.path, struct_pack(poi_id := p.poi_id, lat := p.lat_x, lon := p.lon_x,
                                           fee := p.fee_value)) AS path,
           p.fee_value / ({out} + 1e-6) AS score, p.poi_id, p.lat_x, p.lon_x
    FROM walk w JOIN pairs p ON p.start_no = w.start_no
    WHERE w.step < {max_stops} AND NOT list_contains(w.visited, p.poi_id)
      AND ((w.elapsed + {out}) + {service}) + p.return_minutes <= {budget}
      AND p.fee_value / ({out} + 1e-6) > -1
    QUALIFY row_number() OVER (PARTITION BY w.start_no ORDER BY score DESC, p.poi_id, p.lat_x, p.lon_x) = 1)
),
final AS (
  SELECT w.*, r.lat AS start_lat, r.lon AS start_lon, r.jurisdiction,
         w.elapsed + {haversine_sql('w.cur_lat', 'w.cur_lon', 'r.lat', 'r.lon')} / {WALK} AS total_minutes
  FROM walk w JOIN routable r USING (start_no)
  WHERE w.step >= 1
  QUALIFY row_number() OVER (PARTITION BY w.start_no ORDER BY w.step DESC) = 1),
kept AS (SELECT * FROM final WHERE fee > -1 AND total_minutes <= {budget}),
framed AS (
  SELECT start_no, jurisdiction,
         list_concat([struct_pack(poi_id := 0::BIGINT, lat := start_lat, lon := start_lon, fee := 0.0::DOUBLE)],
                     path,
                     [struct_pack(poi_id := 0::BIGINT, lat := start_lat, lon := start_lon, fee := 0.0::DOUBLE)])
           AS stops
  FROM kept),
route_rows AS (
  SELECT 'R_' || jurisdiction || '_' || CAST(start_no AS VARCHAR) AS route_id, jurisdiction AS jurisdiction_id,
         CAST(i AS INTEGER) AS stop_order, stops[i].poi_id AS poi_id, stops[i].lat AS lat, stops[i].lon AS lon,
         stops[i].fee AS estimated_fee_value
  FROM framed, range(1, len(stops) + 1) t(i))"""


def planned_routes_sql(budget: float = 180.0) -> str:
    return f"{route_ctes(budget)} SELECT * FROM route_rows"


PLAN_ROUTES_SQL = planned_routes_sql()


def route_totals_sql(budget: float = 180.0) -> str:
    """Stops, minutes (return leg included) and fee per planned route."""
    leg = haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")
    return f"""{route_ctes(budget)},
legs AS (SELECT *, {leg} / {WALK} AS leg FROM route_rows
         WINDOW w AS (PARTITION BY route_id ORDER BY stop_order))
SELECT route_id, jurisdiction_id, CAST(regexp_extract(route_id, '_([0-9]+)$', 1) AS BIGINT) AS start_no,
       CAST(count(*) - 2 AS INTEGER) AS stops, sum(leg) + (count(*) - 2) * 5.0 AS total_minutes,
       sum(estimated_fee_value) AS total_fee
FROM legs GROUP BY route_id, jurisdiction_id"""


ROUTE_SUMMARY_SQL = route_totals_sql()

ROUTE_BUDGET_SWEEP_SQL = " UNION ALL ".join(
    f"SELECT {b} AS budget_minutes, start_no, route_id, jurisdiction_id, stops, total_minutes, total_fee "
    f"FROM ({route_totals_sql(float(b))}) s{b}" for b in (60, 120, 180))

ROUTE_LEGS_SQL = f"""{route_ctes()},
legs AS (
  SELECT route_id, stop_order, poi_id,
         {haversine_sql("lag(lat) OVER w", "lag(lon) OVER w", "lat", "lon")} AS leg_m,
         CASE WHEN stop_order = max(stop_order) OVER (PARTITION BY route_id) THEN 0.0::DOUBLE ELSE 5.0::DOUBLE END
           AS service_minutes,
         sum(estimated_fee_value) OVER (w ROWS UNBOUNDED PRECEDING) AS fee_so_far,
         row_number() OVER w AS rk
  FROM route_rows WINDOW w AS (PARTITION BY route_id ORDER BY stop_order)),
timed AS (
  SELECT *, leg_m / {WALK} AS leg_minutes FROM legs),
running AS (
  SELECT *, sum(leg_minutes + service_minutes) OVER (PARTITION BY route_id ORDER BY stop_order
                                                    ROWS UNBOUNDED PRECEDING) AS elapsed_minutes
  FROM timed)
SELECT route_id, stop_order, poi_id, leg_m, leg_minutes, service_minutes, elapsed_minutes, fee_so_far
FROM running WHERE rk > 1"""

VISITS = """
visits AS (
  SELECT * FROM (SELECT *, min(stop_order) OVER (PARTITION BY route_id) AS f,
                           max(stop_order) OVER (PARTITION BY route_id) AS l FROM route_rows)
  WHERE stop_order > f AND stop_order < l)"""

SHARED_ROUTE_STOPS_SQL = f"""{route_ctes()}, {VISITS}
SELECT poi_id, CAST(count(DISTINCT route_id) AS INTEGER) AS route_count,
       list_sort(list_distinct(list(route_id))) AS routes, max(estimated_fee_value) AS fee
FROM visits GROUP BY poi_id HAVING count(DISTINCT route_id) >= 2"""

ROUTE_COVERAGE_BY_ZONE_SQL = f"""{route_ctes()}, {VISITS},
labels AS (SELECT DISTINCT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones UNION SELECT 'Unknown'),
assigned AS (SELECT jurisdiction, count(*) AS n FROM nearest GROUP BY jurisdiction),
routes AS (SELECT jurisdiction_id AS jurisdiction, count(DISTINCT route_id) AS n FROM route_rows GROUP BY 1),
v AS (SELECT jurisdiction_id AS jurisdiction, count(*) AS visits, count(DISTINCT poi_id) AS distinct_pois,
             sum(estimated_fee_value) AS planned_fee FROM visits GROUP BY 1)
SELECT l.jurisdiction, CAST(coalesce(z.zone_rows, 0) AS BIGINT) AS zone_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS starts_assigned, CAST(coalesce(r.n, 0) AS BIGINT) AS routes,
       CAST(coalesce(v.visits, 0) AS BIGINT) AS visits, CAST(coalesce(v.distinct_pois, 0) AS BIGINT) AS distinct_pois,
       coalesce(v.planned_fee, 0.0) AS planned_fee
FROM labels l LEFT JOIN sizes z USING (jurisdiction) LEFT JOIN assigned a USING (jurisdiction)
     LEFT JOIN routes r USING (jurisdiction) LEFT JOIN v USING (jurisdiction)"""

UNROUTED_VALUE_BY_ZONE_SQL = f"""{route_ctes()}, {VISITS},
labels AS (SELECT DISTINCT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones UNION SELECT 'Unknown'),
routed AS (SELECT DISTINCT jurisdiction_id AS jurisdiction, poi_id AS id FROM visits),
flagged AS (SELECT z.jurisdiction, z.fee_value, r.id IS NOT NULL AS routed
            FROM zoned_rows z LEFT JOIN routed r ON r.jurisdiction = z.jurisdiction AND r.id = z.id),
per_zone AS (SELECT jurisdiction, count(*) AS zone_rows, count(*) FILTER (WHERE routed) AS routed_rows,
                    sum(CASE WHEN NOT routed AND NOT isnan(fee_value) THEN fee_value END) AS unrouted_fee
             FROM flagged GROUP BY jurisdiction)
SELECT l.jurisdiction, CAST(coalesce(p.zone_rows, 0) AS BIGINT) AS zone_rows,
       CAST(coalesce(p.routed_rows, 0) AS BIGINT) AS routed_rows,
       CAST(coalesce(p.zone_rows, 0) - coalesce(p.routed_rows, 0) AS BIGINT) AS unrouted_rows,
       coalesce(p.unrouted_fee, 0.0) AS unrouted_fee,
       CASE WHEN coalesce(p.zone_rows, 0) > 0 THEN p.routed_rows / p.zone_rows END AS routed_share
FROM labels l LEFT JOIN per_zone p USING (jurisdiction)"""

SKIPPED_STARTS_SQL = f"""{route_ctes()}
SELECT s.start_no,
       CASE WHEN s.lat IS NULL OR s.lon IS NULL OR isnan(s.lat) OR isnan(s.lon) OR n.start_no IS NULL THEN NULL
            ELSE n.jurisdiction END AS jurisdiction,
       CASE WHEN s.lat IS NULL OR s.lon IS NULL OR isnan(s.lat) OR isnan(s.lon) OR n.start_no IS NULL THEN NULL
            ELSE CAST(coalesce(z.zone_rows, 0) AS BIGINT) END AS zone_rows,
       CASE WHEN s.lat IS NULL OR s.lon IS NULL OR isnan(s.lat) OR isnan(s.lon) THEN 'no_position'
            WHEN n.start_no IS NULL THEN 'no_zone'
            WHEN coalesce(z.zone_rows, 0) < 8 THEN 'small_zone'
            WHEN f.start_no IS NULL THEN 'no_stop'
            ELSE 'rejected' END AS reason
FROM start_points s LEFT JOIN nearest n USING (start_no) LEFT JOIN sizes z ON z.jurisdiction = n.jurisdiction
     LEFT JOIN final f ON f.start_no = s.start_no
WHERE s.start_no NOT IN (SELECT start_no FROM kept)"""

ROUTES_BY_PLAN_DAY_SQL = f"""
SELECT s.plan_day, r.* FROM ({PLAN_ROUTES_SQL}) r
JOIN start_points s ON s.start_no = CAST(regexp_extract(r.route_id, '_([0-9]+)$', 1) AS BIGINT)
"""
