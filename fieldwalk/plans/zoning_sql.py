"""DuckDB statements stating what the zoning jobs return, over views of the same tables.

They are written the plain way - correlated subqueries and windows over
whole tables - so they serve as an independent statement of the rules.
"""

# Boxes that can contain points: all bounds present and not inverted.
USABLE_BOXES = """
usable_boxes AS (
  SELECT * FROM zones
  WHERE lat_min IS NOT NULL AND lat_max IS NOT NULL AND lon_min IS NOT NULL AND lon_max IS NOT NULL
    AND NOT isnan(lat_min) AND NOT isnan(lat_max) AND NOT isnan(lon_min) AND NOT isnan(lon_max)
    AND lat_min <= lat_max AND lon_min <= lon_max
)"""

# Prospect rows whose id is no non-null history id.
KEPT_ROWS = """
kept_rows AS (
  SELECT p.* FROM prospects p
  WHERE NOT EXISTS (SELECT 1 FROM account_history h WHERE h.id = p.id)
)"""


def _zone_of(alias: str, lat: str = "lat_x", lon: str = "lon_x") -> str:
    return f"""coalesce((SELECT b.jurisdiction FROM usable_boxes b
              WHERE {alias}.{lat} BETWEEN b.lat_min AND b.lat_max
                AND {alias}.{lon} BETWEEN b.lon_min AND b.lon_max
              ORDER BY b.priority LIMIT 1), 'Unknown')"""


ZONED_ROWS = f"""
zoned_rows AS (
  SELECT k.*, {_zone_of('k')} AS jurisdiction FROM kept_rows k
)"""

ZONED_ROWS_CTES = f"WITH {USABLE_BOXES}, {KEPT_ROWS}, {ZONED_ROWS}"

EXCLUDE_KNOWN_CLIENTS_SQL = f"WITH {KEPT_ROWS} SELECT * FROM kept_rows"

ASSIGN_ZONE_SQL = f"""
WITH {USABLE_BOXES}
SELECT p.id, p.updated_at, p.lat_x, p.lon_x, {_zone_of('p')} AS jurisdiction
FROM prospects p"""

ZONE_PROSPECTS_SQL = f"{ZONED_ROWS_CTES} SELECT * FROM zoned_rows"

ZONE_LABEL_COUNTS_SQL = f"""
{ZONED_ROWS_CTES},
labels AS (SELECT DISTINCT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones
           UNION SELECT 'Unknown')
SELECT l.jurisdiction, CAST(count(z.id) AS BIGINT) AS row_count,
       CAST(count(DISTINCT z.id) AS BIGINT) AS distinct_ids
FROM labels l LEFT JOIN zoned_rows z ON z.jurisdiction = l.jurisdiction
GROUP BY l.jurisdiction"""

ZONE_FEE_SUMMARY_SQL = f"""
{ZONED_ROWS_CTES},
labels AS (SELECT DISTINCT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones
           UNION SELECT 'Unknown'),
fees AS (SELECT jurisdiction, id, CASE WHEN NOT isnan(fee_value) THEN fee_value END AS fee FROM zoned_rows)
SELECT l.jurisdiction, count(f.id) AS prospects, count(f.fee) AS with_fee,
       coalesce(sum(f.fee), 0) AS total_fee, avg(f.fee) AS mean_fee, median(f.fee) AS median_fee
FROM labels l LEFT JOIN fees f ON f.jurisdiction = l.jurisdiction
GROUP BY l.jurisdiction"""

KNOWN_CLIENT_SHARE_BY_ZONE_SQL = f"""
WITH {USABLE_BOXES},
known AS (SELECT DISTINCT id FROM account_history WHERE id IS NOT NULL),
labelled AS (
  SELECT p.id, {_zone_of('p')} AS jurisdiction,
         CASE WHEN p.id IN (SELECT id FROM known) THEN 1 ELSE 0 END AS is_known
  FROM prospects p)
SELECT jurisdiction, CAST(count(*) AS BIGINT) AS rows, CAST(sum(is_known) AS BIGINT) AS known_rows,
       sum(is_known) / count(*) AS known_share
FROM labelled GROUP BY jurisdiction"""

MULTI_ZONE_PROSPECTS_SQL = f"""
{ZONED_ROWS_CTES},
hits AS (
  SELECT z.id, z.updated_at, z.lat_x, z.lon_x, b.priority, b.jurisdiction,
         count(*) OVER w AS box_count, row_number() OVER (w ORDER BY b.priority) = 1 AS chosen
  FROM (SELECT *, row_number() OVER () AS rid FROM zoned_rows
        WHERE lat_x IS NOT NULL AND lon_x IS NOT NULL) z
  JOIN usable_boxes b ON z.lat_x BETWEEN b.lat_min AND b.lat_max AND z.lon_x BETWEEN b.lon_min AND b.lon_max
  WINDOW w AS (PARTITION BY z.rid))
SELECT id, updated_at, lat_x, lon_x, priority, jurisdiction, CAST(box_count AS INTEGER) AS box_count, chosen
FROM hits WHERE box_count >= 2"""

UNMATCHED_HISTORY_IDS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS history_rows FROM account_history
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM prospects)
GROUP BY id"""

ZONE_PREVIEW_SQL = f"""
{ZONED_ROWS_CTES},
first_zone AS (SELECT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones ORDER BY priority LIMIT 1)
SELECT * FROM zoned_rows WHERE jurisdiction = (SELECT jurisdiction FROM first_zone)
ORDER BY id, updated_at, received_at LIMIT 10"""

ZONE_EXTRACT_SQL = f"""
{ZONED_ROWS_CTES},
first_zone AS (SELECT CAST(jurisdiction AS VARCHAR) AS jurisdiction FROM zones ORDER BY priority LIMIT 1)
SELECT * FROM zoned_rows
WHERE jurisdiction = (SELECT jurisdiction FROM first_zone) OR jurisdiction = 'Unknown'"""

ZONE_FEE_QUARTILES_SQL = f"""
{ZONED_ROWS_CTES}
SELECT jurisdiction, CAST(count(*) AS BIGINT) AS n,
       quantile_disc(fee_value, 0.25) AS fee_q25, quantile_disc(fee_value, 0.5) AS fee_q50,
       quantile_disc(fee_value, 0.75) AS fee_q75
FROM zoned_rows WHERE fee_value IS NOT NULL AND NOT isnan(fee_value)
GROUP BY jurisdiction"""

ZONE_DISTINCT_IDS_SQL = f"""
{ZONED_ROWS_CTES}
SELECT jurisdiction, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT id) AS BIGINT) AS approx_distinct_ids
FROM zoned_rows GROUP BY jurisdiction"""

ZONE_BOX_PROBLEMS_SQL = """
WITH b AS (SELECT priority, CAST(jurisdiction AS VARCHAR) AS jurisdiction, lat_min, lat_max, lon_min, lon_max,
                  count(*) OVER (PARTITION BY jurisdiction) AS label_boxes FROM zones),
checks AS (
  SELECT priority, jurisdiction, 'missing_bound' AS problem,
         lat_min IS NULL OR lat_max IS NULL OR lon_min IS NULL OR lon_max IS NULL
         OR isnan(lat_min) OR isnan(lat_max) OR isnan(lon_min) OR isnan(lon_max) AS hit FROM b
  UNION ALL
  SELECT priority, jurisdiction, 'inverted',
         coalesce(NOT isnan(lat_min) AND NOT isnan(lat_max) AND lat_min > lat_max, false)
         OR coalesce(NOT isnan(lon_min) AND NOT isnan(lon_max) AND lon_min > lon_max, false) FROM b
  UNION ALL
  SELECT priority, jurisdiction, 'out_of_range',
         coalesce(NOT isnan(lat_min) AND (lat_min < -90 OR lat_min > 90), false)
         OR coalesce(NOT isnan(lat_max) AND (lat_max < -90 OR lat_max > 90), false)
         OR coalesce(NOT isnan(lon_min) AND (lon_min < -180 OR lon_min > 180), false)
         OR coalesce(NOT isnan(lon_max) AND (lon_max < -180 OR lon_max > 180), false) FROM b
  UNION ALL
  SELECT priority, jurisdiction, 'shared_label', label_boxes > 1 FROM b)
SELECT priority, jurisdiction, problem FROM checks WHERE hit"""

LATEST_KEPT_ROWS_SQL = f"""
{ZONED_ROWS_CTES}
SELECT * FROM zoned_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"""

ZONE_DAY_COUNTS_SQL = f"""
{ZONED_ROWS_CTES}
SELECT jurisdiction, CAST(timezone('UTC', updated_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS row_count,
       sum(CASE WHEN NOT isnan(fee_value) THEN fee_value END) AS fee_total
FROM zoned_rows GROUP BY 1, 2"""


def density_cells_sql(level: int = 14) -> str:
    """Kept rows, distinct ids and fee total per grid cell and zone at ``level``."""
    size = 360.0 / (1 << level)
    n = 1 << level
    return f"""
{ZONED_ROWS_CTES},
placed AS (
  SELECT id, jurisdiction, CASE WHEN NOT isnan(fee_value) THEN fee_value END AS fee,
         CAST(floor((lat_x + 90.0) / {size!r}) AS BIGINT) AS cell_lat,
         CAST(((floor((lon_x + 180.0) / {size!r}) % {n}) + {n}) % {n} AS BIGINT) AS cell_lon
  FROM zoned_rows
  WHERE lat_x IS NOT NULL AND lon_x IS NOT NULL AND NOT isnan(lat_x) AND NOT isnan(lon_x))
SELECT {level} AS level, cell_lat, cell_lon, cell_lat * {size!r} - 90.0 AS lat_south,
       cell_lon * {size!r} - 180.0 AS lon_west, jurisdiction,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       sum(fee) AS fee_total
FROM placed GROUP BY cell_lat, cell_lon, jurisdiction"""


PROSPECT_DENSITY_CELLS_SQL = density_cells_sql()

DELIVERY_CHANGES_SQL = f"""
WITH {USABLE_BOXES}, {KEPT_ROWS},
newest AS (
  SELECT k.*, {_zone_of('k')} AS zone FROM kept_rows k
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
earlier AS (
  SELECT k.*, {_zone_of('k')} AS zone FROM kept_rows k WHERE received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT n.id, CASE WHEN e.id IS NULL THEN 'added' WHEN e.zone <> n.zone THEN 'moved' ELSE 'repriced' END AS change,
       e.zone AS old_jurisdiction, n.zone AS new_jurisdiction, e.fee_value AS old_fee, n.fee_value AS new_fee
FROM newest n LEFT JOIN earlier e ON e.id = n.id
WHERE e.id IS NULL OR e.zone <> n.zone OR e.fee_value IS DISTINCT FROM n.fee_value
"""
