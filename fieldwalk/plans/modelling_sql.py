"""DuckDB statements stating what the preparation and metric jobs return.

Ranks within a class are plain windows here; the Spark jobs compute the same
ranks without sending a whole class to one task.
"""

LATEST = """
latest AS (
  SELECT * FROM prospects
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

SPLIT = f"""{LATEST},
split AS (
  SELECT id, signed,
         CASE WHEN ('0x' || substr(md5(CAST(id AS VARCHAR) || ':42'), 1, 8))::UBIGINT % 1000 < 200
              THEN 'test' ELSE 'train' END AS split
  FROM latest WHERE signed IS NOT NULL
),
split_rows AS (SELECT s.split, l.* FROM split s JOIN latest l USING (id)),
train AS (SELECT * FROM split_rows WHERE split = 'train')"""

LATEST_VERSIONS_SQL = f"WITH {LATEST} SELECT * FROM latest"

SPLIT_SQL = f"WITH {SPLIT} SELECT id, signed, split FROM split"

STRATIFIED_SPLIT_SQL = f"""
WITH {LATEST},
ranked AS (
  SELECT id, signed,
         row_number() OVER (PARTITION BY signed ORDER BY md5(CAST(id AS VARCHAR) || ':42'), id) AS rk,
         count(*) OVER (PARTITION BY signed) AS n
  FROM latest WHERE signed IS NOT NULL)
SELECT id, signed, CASE WHEN rk <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM ranked"""

COMPLETE_ROWS_SQL = f"""
WITH {LATEST}
SELECT * FROM latest
WHERE category IS NOT NULL AND segment IS NOT NULL AND employees IS NOT NULL AND floor_area IS NOT NULL
  AND fee_value IS NOT NULL AND NOT isnan(fee_value) AND lat_x IS NOT NULL AND lon_x IS NOT NULL
  AND signed IS NOT NULL"""

PROSPECT_PROBLEMS_SQL = """
WITH v AS (SELECT id, updated_at, count(*) AS copies, any_value(lat_x) AS lat_x, any_value(lon_x) AS lon_x,
                  any_value(fee_value) AS fee_value FROM prospects GROUP BY id, updated_at),
n AS (SELECT id, max(updated_at) AS newest FROM prospects GROUP BY id),
r AS (SELECT v.*, n.newest,
             lat_x IS NOT NULL AND lon_x IS NOT NULL AND NOT isnan(lat_x) AND NOT isnan(lon_x) AS has_pos,
             fee_value IS NOT NULL AND NOT isnan(fee_value) AS has_fee
      FROM v JOIN n USING (id))
SELECT id, updated_at, 'missing_position' AS problem FROM r WHERE NOT has_pos
UNION ALL SELECT id, updated_at, 'out_of_range' FROM r
  WHERE has_pos AND (lat_x < -90 OR lat_x > 90 OR lon_x < -180 OR lon_x > 180)
UNION ALL SELECT id, updated_at, 'zero_position' FROM r WHERE has_pos AND lat_x = 0 AND lon_x = 0
UNION ALL SELECT id, updated_at, 'missing_fee' FROM r WHERE NOT has_fee
UNION ALL SELECT id, updated_at, 'negative_fee' FROM r WHERE has_fee AND fee_value < 0
UNION ALL SELECT id, updated_at, 'repeated_row' FROM r WHERE copies > 1
UNION ALL SELECT id, updated_at, 'superseded' FROM r WHERE newest > updated_at"""

CATEGORY_INDEX_SQL = f"""
WITH {SPLIT},
vocab AS (SELECT category AS value, row_number() OVER (ORDER BY category) - 1 AS idx
          FROM (SELECT DISTINCT category FROM train WHERE category IS NOT NULL))
SELECT r.id, r.split, r.category,
       CAST(CASE WHEN r.category IS NULL THEN NULL
                 ELSE coalesce(v.idx, (SELECT count(*) FROM vocab)) END AS INTEGER) AS category_index
FROM split_rows r LEFT JOIN vocab v ON v.value = r.category"""


def _scaled(kind: str) -> str:
    cols = ("employees", "floor_area", "fee_value")
    stats, outs = [], []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        ok = f"{c} IS NOT NULL AND NOT isnan({x})"
        if kind == "std":
            stats += [f"avg(CASE WHEN {ok} THEN {x} END) AS mean_{c}",
                      f"stddev_pop(CASE WHEN {ok} THEN {x} END) AS sd_{c}"]
            outs.append(f"CASE WHEN NOT coalesce({ok}, false) THEN NULL WHEN sd_{c} = 0 THEN 0.0 "
                        f"ELSE ({x} - mean_{c}) / sd_{c} END AS {c}_std")
        else:
            stats += [f"min(CASE WHEN {ok} THEN {x} END) AS lo_{c}",
                      f"max(CASE WHEN {ok} THEN {x} END) AS hi_{c}"]
            outs.append(f"CASE WHEN NOT coalesce({ok}, false) THEN NULL WHEN hi_{c} = lo_{c} THEN 0.5 "
                        f"ELSE ({x} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}_mm")
    return (f"WITH {SPLIT}, stats AS (SELECT {', '.join(stats)} FROM train) "
            f"SELECT id, split, {', '.join(outs)} FROM split_rows, stats")


STANDARD_SCALED_SQL = _scaled("std")
MINMAX_SCALED_SQL = _scaled("mm")

FEE_WITHIN_FENCES_SQL = f"""
WITH {SPLIT},
q AS (SELECT quantile_cont(fee_value, 0.25) AS q1, quantile_cont(fee_value, 0.75) AS q3
      FROM train WHERE fee_value IS NOT NULL AND NOT isnan(fee_value)),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT id, split, fee_value, lower_fence, upper_fence FROM split_rows, f
WHERE fee_value IS NULL OR isnan(fee_value) OR (fee_value >= lower_fence AND fee_value <= upper_fence)"""

UNDERSAMPLED_SQL = f"""
WITH {SPLIT},
m AS (SELECT min(n) AS m FROM (SELECT count(*) AS n FROM train GROUP BY signed)),
ranked AS (SELECT id, signed,
                  row_number() OVER (PARTITION BY signed ORDER BY md5(CAST(id AS VARCHAR) || ':42'), id) AS rk
           FROM train)
SELECT id, signed FROM ranked WHERE rk <= (SELECT m FROM m)"""

OVERSAMPLED_SQL = f"""
WITH {SPLIT},
sizes AS (SELECT signed, count(*) AS n FROM train GROUP BY signed),
big AS (SELECT max(n) AS big FROM sizes),
ranked AS (SELECT t.id, t.signed, s.n,
                  row_number() OVER (PARTITION BY t.signed ORDER BY md5(CAST(t.id AS VARCHAR) || ':42'), t.id) AS rk
           FROM train t JOIN sizes s USING (signed)),
copies AS (SELECT id, signed, (big // n) + CASE WHEN rk <= big % n THEN 1 ELSE 0 END AS c FROM ranked, big)
SELECT id, CAST(unnest(range(1, c + 1)) AS INTEGER) AS copy_no, signed FROM copies"""

FEE_RULE_REPORT_SQL = f"""
WITH {SPLIT},
s AS (SELECT signed AS label,
             CASE WHEN fee_value IS NOT NULL AND NOT isnan(fee_value) AND fee_value >= 1000 THEN 1 ELSE 0 END
               AS prediction
      FROM split_rows WHERE split = 'test'),
acc AS (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM s),
c AS (SELECT k.label,
             (SELECT count(*) FROM s WHERE s.label = k.label) AS support,
             (SELECT count(*) FROM s WHERE s.prediction = k.label) AS predicted,
             (SELECT count(*) FROM s WHERE s.label = k.label AND s.prediction = k.label) AS tp
      FROM (VALUES (0), (1)) k(label)),
m AS (SELECT *, CASE WHEN predicted = 0 THEN NULL ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN NULL ELSE tp / support END AS recall FROM c)
SELECT CAST(label AS INTEGER) AS label, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
       CAST(tp AS BIGINT) AS tp, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy
FROM m, acc"""

FLOOR_AREA_RULE_ERRORS_SQL = f"""
WITH {SPLIT},
s AS (SELECT ln(fee_value) AS target, ln(6.0 * floor_area + 200.0) AS prediction FROM split_rows
      WHERE split = 'test' AND fee_value IS NOT NULL AND NOT isnan(fee_value) AND fee_value > 0
        AND floor_area IS NOT NULL),
mean AS (SELECT avg(target) AS m FROM s)
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg((prediction - target) * (prediction - target)) AS mse,
       avg(abs(prediction - target)) AS mae,
       1.0 - sum((prediction - target) * (prediction - target)) / sum((target - m) * (target - m)) AS r2
FROM s, mean"""

FEE_ROC_SQL = f"""
WITH {SPLIT},
s AS (SELECT signed AS label, fee_value AS score FROM split_rows
      WHERE split = 'test' AND fee_value IS NOT NULL AND NOT isnan(fee_value)),
tot AS (SELECT sum(label) AS p, count(*) - sum(label) AS n FROM s),
pts AS (SELECT score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM s GROUP BY score),
cum AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp,
               sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM pts),
area AS (SELECT CASE WHEN p = 0 OR n = 0 THEN NULL
                     ELSE sum(neg / n * ((cp - pos) + cp) / (2.0 * p)) END AS auc FROM cum, tot GROUP BY p, n)
SELECT CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN p = 0 THEN NULL ELSE cp / p END AS tpr,
       CASE WHEN n = 0 THEN NULL ELSE cn / n END AS fpr, auc
FROM cum, tot, area
UNION ALL SELECT NULL, 0.0, 0.0, auc FROM area"""
