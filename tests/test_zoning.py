import pytest
from pyspark.sql import functions as F

from fieldwalk.operators import zoning
from fieldwalk.plans import zoning_jobs, zoning_sql
from fieldwalk.sources.tables import ZONES
from helpers import assert_matches_sql, duck, normalise

# The six boxes of a small city: J1 and J2 overlap, J6 is a strip in the north.
CITY_BOXES = [
    (1, "J1", 41.79, 41.88, 12.39, 12.47),
    (2, "J2", 41.79, 41.88, 12.46, 12.54),
    (3, "J3", 41.79, 41.88, 12.54, 12.61),
    (4, "J4", 41.88, 41.96, 12.39, 12.50),
    (5, "J5", 41.88, 41.96, 12.50, 12.61),
    (6, "J6", 41.96, 41.98, 12.45, 12.53),
]


def _zones(spark, rows=CITY_BOXES):
    return spark.createDataFrame(rows, ZONES)


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, lat_x double, lon_x double")


def test_exclusion_ignores_null_history_ids(spark):
    rows = _points(spark, [(1, 0.0, 0.0), (2, 0.0, 0.0), (None, 0.0, 0.0)])
    history = spark.createDataFrame([(1,), (None,)], "id long")
    kept = zoning.exclude_known(rows, history).select("id").collect()
    # A NULL prospect id equals no history id, so it stays.
    assert sorted(r.id for r in kept if r.id is not None) == [2]
    assert any(r.id is None for r in kept)


def test_empty_history_excludes_nothing(spark):
    rows = _points(spark, [(1, 0.0, 0.0), (2, 0.0, 0.0), (2, 0.0, 0.0)])
    history = spark.createDataFrame([], "id long")
    assert zoning.exclude_known(rows, history).count() == 3


def test_first_box_wins_and_edges_count(spark):
    pts = _points(spark, [(1, 41.85, 12.465), (2, 41.88, 12.40), (3, 41.85, 12.54),
                          (4, 42.0, 12.5), (5, None, 12.5), (6, float("nan"), 12.5)])
    got = {r.id: r.jurisdiction for r in zoning.assign_zone(pts, _zones(spark)).collect()}
    assert got == {1: "J1", 2: "J1", 3: "J2", 4: "Unknown", 5: "Unknown", 6: "Unknown"}


def test_one_row_out_per_row_in_with_duplicates(spark):
    pts = _points(spark, [(1, 41.85, 12.465)] * 3 + [(1, 41.85, 12.465)])
    assert zoning.assign_zone(pts, _zones(spark)).count() == 4


def test_no_zones_and_numeric_looking_labels(spark):
    pts = _points(spark, [(1, 41.85, 12.465)])
    empty = spark.createDataFrame([], ZONES)
    assert zoning.assign_zone(pts, empty).first().jurisdiction == "Unknown"
    labelled = _zones(spark, [(1, "01", 41.0, 42.0, 12.0, 13.0)])
    assert zoning.assign_zone(pts, labelled).first().jurisdiction == "01"


def test_bad_boxes_contain_nothing(spark):
    boxes = [(1, "INV", 42.0, 41.0, 12.0, 13.0), (2, "NAN", 41.0, 42.0, 12.0, float("nan")),
             (3, "NUL", 41.0, 42.0, None, 13.0), (4, "OK", 41.0, 42.0, 12.0, 13.0)]
    pts = _points(spark, [(1, 41.5, 12.5)])
    assert zoning.assign_zone(pts, _zones(spark, boxes)).first().jurisdiction == "OK"


def test_grid_assignment_equals_brute_force(spark):
    import random
    rnd = random.Random(7)
    boxes = []
    for p in range(1, 41):
        lat, lon = rnd.uniform(-60, 60), rnd.uniform(-170, 170)
        boxes.append((p, f"Z{p % 13}", lat, lat + rnd.uniform(0, 8), lon, lon + rnd.uniform(0, 8)))
    pts = [(i, rnd.uniform(-62, 70), rnd.uniform(-175, 179)) for i in range(3000)]
    pts += [(10_000 + p, b[3], b[5]) for p, b in enumerate(boxes)]  # corners on the edges
    got = {r.id: r.jurisdiction for r in zoning.assign_zone(_points(spark, pts), _zones(spark, boxes)).collect()}
    for pid, lat, lon in pts:
        hits = [b for b in boxes if b[2] <= lat <= b[3] and b[4] <= lon <= b[5]]
        want = min(hits)[1] if hits else "Unknown"
        assert got[pid] == want, pid


@pytest.mark.parametrize("name,sql", [
    ("exclude_known_clients", zoning_sql.EXCLUDE_KNOWN_CLIENTS_SQL),
    ("assign_zone", zoning_sql.ASSIGN_ZONE_SQL),
    ("zone_label_counts", zoning_sql.ZONE_LABEL_COUNTS_SQL),
    ("zone_fee_summary", zoning_sql.ZONE_FEE_SUMMARY_SQL),
    ("known_client_share_by_zone", zoning_sql.KNOWN_CLIENT_SHARE_BY_ZONE_SQL),
    ("multi_zone_prospects", zoning_sql.MULTI_ZONE_PROSPECTS_SQL),
    ("unmatched_history_ids", zoning_sql.UNMATCHED_HISTORY_IDS_SQL),
    ("zone_preview", zoning_sql.ZONE_PREVIEW_SQL),
    ("prospect_density_cells", zoning_sql.PROSPECT_DENSITY_CELLS_SQL),
])
def test_zoning_jobs_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(zoning_jobs, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("level", [1, 9, 20])
def test_density_cells_at_other_levels(spark, small, level):
    cells = zoning_jobs.prospect_density_cells(spark, small, level)
    assert_matches_sql(cells, small, zoning_sql.density_cells_sql(level))
    placed = zoning_jobs.zoned_prospects(spark, small).where("lat_x IS NOT NULL AND NOT isnan(lat_x) "
                                                             "AND lon_x IS NOT NULL AND NOT isnan(lon_x)")
    assert cells.agg(F.sum("row_count")).first()[0] == placed.count()


def test_zone_extract_reads_only_chosen_partitions(spark, small, tmp_path):
    out = str(tmp_path / "zoned")
    zoning_jobs.zone_prospects(spark, small, out)
    extract = zoning_jobs.zone_extract(spark, small, ["Unknown"], out)
    plan = extract._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Unknown" in plan
    _, rows = duck(small, zoning_sql.ZONE_PROSPECTS_SQL)
    want = [r for r in rows if r[-1] == "Unknown"]
    assert normalise(tuple(r) for r in extract.collect()) == normalise(want)
    assert zoning_jobs.zone_extract(spark, small, ["unknown"], out).count() == 0


def test_approximate_zone_statistics_within_bounds(spark, small):
    exact = {r[0]: r for r in duck(small, zoning_sql.ZONE_DISTINCT_IDS_SQL)[1]}
    for r in zoning_jobs.approx_distinct_prospects_per_zone(spark, small).collect():
        assert r.row_count == exact[r.jurisdiction][1]
        assert abs(r.approx_distinct_ids - exact[r.jurisdiction][2]) <= 0.05 * exact[r.jurisdiction][2]
    fees = duck(small, zoning_sql.ZONE_PROSPECTS_SQL)[1]
    by_zone = {}
    for row in fees:
        fee = row[8]
        if fee is not None and fee == fee:
            by_zone.setdefault(row[-1], []).append(fee)
    for r in zoning_jobs.approx_zone_fee_quantiles(spark, small).collect():
        values = sorted(by_zone[r.jurisdiction])
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.fee_q25), (0.5, r.fee_q50), (0.75, r.fee_q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


def test_known_share_adds_up_to_label_counts(spark, small):
    share = {r.jurisdiction: r for r in zoning_jobs.known_client_share_by_zone(spark, small).collect()}
    counts = {r.jurisdiction: r.row_count for r in zoning_jobs.zone_label_counts(spark, small).collect()}
    for label, r in share.items():
        assert r.rows - r.known_rows == counts.get(label, 0)
