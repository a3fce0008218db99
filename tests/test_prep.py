import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwalk.functions.quantiles import exact_quantile, kth_smallest
from fieldwalk.functions import quantiles
from fieldwalk.operators import knn, prep
from fieldwalk.operators.selection import first_k_flag
from fieldwalk.plans import modelling_jobs, modelling_sql
from helpers import assert_matches_sql, duck


@pytest.mark.parametrize("name,sql", [
    ("latest_prospect_versions", modelling_sql.LATEST_VERSIONS_SQL),
    ("split_prospects", modelling_sql.SPLIT_SQL),
    ("split_prospects_stratified", modelling_sql.STRATIFIED_SPLIT_SQL),
    ("drop_incomplete_prospects", modelling_sql.COMPLETE_ROWS_SQL),
    ("validate_prospects", modelling_sql.PROSPECT_PROBLEMS_SQL),
    ("encode_category_index", modelling_sql.CATEGORY_INDEX_SQL),
    ("standard_scale_features", modelling_sql.STANDARD_SCALED_SQL),
    ("minmax_scale_features", modelling_sql.MINMAX_SCALED_SQL),
    ("drop_fee_outliers", modelling_sql.FEE_WITHIN_FENCES_SQL),
    ("undersample_signed", modelling_sql.UNDERSAMPLED_SQL),
    ("oversample_signed", modelling_sql.OVERSAMPLED_SQL),
    ("classification_report", modelling_sql.FEE_RULE_REPORT_SQL),
    ("regression_metrics", modelling_sql.FLOOR_AREA_RULE_ERRORS_SQL),
    ("roc_curve_signed", modelling_sql.FEE_ROC_SQL),
])
def test_preparation_jobs_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(modelling_jobs, name)(spark, odd), odd, sql)


def test_exact_quantiles_equal_numpy(spark, monkeypatch):
    rnd = np.random.default_rng(5)
    values = np.concatenate([rnd.normal(size=3000), np.full(500, 2.5), rnd.integers(0, 5, 700).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 50)  # force the bracket search
    for p in (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0):
        assert exact_quantile(df, "v", p) == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)
    ordered = np.sort(values)
    for k in (0, 17, 2999, 3500, len(values) - 1):
        assert kth_smallest(df, "v", k) == ordered[k]


def test_first_k_per_group_equals_sorting(spark, monkeypatch):
    rows = [(g, f"{random.Random(i).getrandbits(64):016x}", i) for i, g in
            enumerate([0] * 900 + [1] * 150 + [2] * 3)]
    df = spark.createDataFrame(rows, "g int, h string, id long")
    ks = spark.createDataFrame([(0, 400), (1, 150), (2, 1)], "g int, k long")
    got = {r.id for r in first_k_flag(df, "g", "h", ["id"], ks, "keep", prefix_digits=1).where("keep").collect()}
    want = set()
    for g, k in ((0, 400), (1, 150), (2, 1)):
        want |= {i for _, _, i in sorted((h, i, i) for gg, h, i in rows if gg == g)[:k]}
    assert got == want


def test_oversample_and_undersample_laws(spark, medium):
    over = modelling_jobs.oversample_signed(spark, medium)
    sizes = {r.signed: r.n for r in over.groupBy("signed").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(set(sizes.values())) == 1
    under = modelling_jobs.undersample_signed(spark, medium)
    sizes = {r.signed: r.n for r in under.groupBy("signed").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(set(sizes.values())) == 1
    balanced = modelling_jobs.balance_training_set(spark, medium)
    sizes = {r.signed: r.n for r in balanced.groupBy("signed").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(set(sizes.values())) == 1


def test_impute_fills_with_train_statistics(spark, small):
    rows = modelling_jobs.split_rows(spark, small)
    train = rows.where("split = 'train'").toPandas()
    out = modelling_jobs.impute_prospects(spark, small).toPandas().set_index("id")
    med = float(np.nanmedian(train["floor_area"].astype(float)))
    filled = rows.where(F.col("floor_area").isNull()).select("id").toPandas()["id"]
    for i in filled:
        assert out.loc[i, "floor_area"] == pytest.approx(med)
    assert out["category"].isna().sum() == 0 and out["employees"].isna().sum() == 0
    mode = train["segment"].dropna().value_counts()
    top = sorted(v for v, c in mode.items() if c == mode.max())[0]
    seg_missing = rows.where(F.col("segment").isNull()).select("id").toPandas()["id"]
    assert all(out.loc[i, "segment"] == top for i in seg_missing)


def test_encodings_follow_the_train_vocabulary(spark, small):
    idx = modelling_jobs.encode_category_index(spark, small).toPandas().set_index("id")
    hot = modelling_jobs.one_hot_category(spark, small).toPandas().set_index("id")
    bits = modelling_jobs.binary_encode_category(spark, small).toPandas().set_index("id")
    k = len(hot["category_onehot"].iloc[0])
    width = max(1, k.bit_length())
    for i in idx.index:
        ci = idx.loc[i, "category_index"]
        onehot = list(hot.loc[i, "category_onehot"])
        code = bits.loc[i, "category_code"]
        if ci is None or (isinstance(ci, float) and math.isnan(ci)) or ci == k:
            assert sum(onehot) == 0 and code == 0
        else:
            assert onehot[int(ci)] == 1 and sum(onehot) == 1 and code == int(ci) + 1
        assert list(bits.loc[i, "category_bits"]) == [int(b) for b in format(int(code), f"0{width}b")]


def test_knn_imputation_equals_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        cat = rnd.choice(["cafe", "bakery", None, "rare"])
        if cat == "rare" and i > 30:
            cat = "cafe"
        area = None if rnd.random() < 0.3 else rnd.uniform(20, 300)
        lat = None if rnd.random() < 0.05 else 41.8 + rnd.uniform(-0.05, 0.05)
        rows.append((i, cat, area, lat, 12.5 + rnd.uniform(-0.05, 0.05)))
    df = spark.createDataFrame(rows, "id long, category string, floor_area double, lat_x double, lon_x double")
    got = {r.id: r for r in knn.knn_impute(df, k=5).collect()}

    def dist(a, b):
        p1, p2 = math.radians(a[3]), math.radians(b[3])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
            math.sin((math.radians(b[4]) - math.radians(a[4])) / 2) ** 2
        h = min(max(h, 0.0), 1.0)
        return 6371000.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    for r in rows:
        g = got[r[0]]
        if r[2] is not None:
            assert g.floor_area_filled == r[2] and g.neighbours == 0
            continue
        if r[3] is None:
            assert g.floor_area_filled is None and g.neighbours == 0
            continue
        donors = sorted((dist(r, d), d[0], d[2]) for d in rows
                        if d[0] != r[0] and d[1] == r[1] and d[2] is not None and d[3] is not None)[:5]
        assert g.neighbours == len(donors)
        if donors:
            assert g.floor_area_filled == pytest.approx(sum(x[2] for x in donors) / len(donors))


def test_profile_counts_match_sql(spark, small):
    prof = {r.column_name: r for r in modelling_jobs.profile_prospects(spark, small).collect()}
    _, rows = duck(small, "SELECT count(*), count(*) - count(fee_value), count(DISTINCT category), "
                          "min(name), max(name), sum(CASE WHEN isnan(fee_value) THEN 1 ELSE 0 END) FROM prospects")
    n, fee_nulls, cats, name_min, name_max, fee_nan = rows[0]
    assert prof["id"].row_count == n and prof["fee_value"].null_count == fee_nulls
    assert prof["category"].distinct_count == cats
    assert prof["name"].min_text == name_min and prof["name"].max_text == name_max
    assert prof["fee_value"].nan_count == fee_nan and prof["fee_value"].data_type == "double"
    assert prof["updated_at"].data_type == "timestamp" and prof["updated_at"].min_num > 1.7e9


def test_prepared_features_are_fitted_on_train_only(spark, small):
    table, names = modelling_jobs.prepared(spark, small)
    rows = table.collect()
    assert all(len(r.features) == len(names) for r in rows)
    train = np.array([r.features[:3] for r in rows if r.split == "train"])
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    assert names[:3] == ["employees", "floor_area", "fee_value"]
    assert any(n.startswith("category=") for n in names) and any(n.startswith("segment=") for n in names)


def test_profile_counts_distinct_values_column_by_column(spark, small):
    """Counted together, every row would be copied once per column."""
    profile = modelling_jobs.profile_prospects(spark, small)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_balancing_oversamples_once(spark, small, monkeypatch):
    """The quartiles take many passes; none of them repeats the oversampling."""
    plans, fences = [], prep.iqr_fences
    monkeypatch.setattr(prep, "iqr_fences", lambda values, *rest: plans.append(
        values._jdf.queryExecution().optimizedPlan().toString()) or fences(values, *rest))
    assert not modelling_jobs.balance_training_set(spark, small).isEmpty()
    assert "Join" not in plans[0]
