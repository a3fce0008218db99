import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fieldwalk.operators import metrics, models
from fieldwalk.plans import modelling_jobs


@pytest.fixture(scope="module")
def features(spark, medium):
    table, names = modelling_jobs.prepared(spark, medium)
    return table, names


@pytest.mark.parametrize("kind", ["logistic", "tree", "forest", "boosted", "svm"])
def test_classifier_beats_constant_guess(spark, features, kind):
    table, _ = features
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    scored = models.classify(train, test, kind).join(test.select("id", "signed"), "id")
    assert scored.count() == test.count()
    auc = metrics.auc(scored, "signed", "score")
    majority = max(test.where("signed = 1").count(), test.where("signed = 0").count()) / test.count()
    acc = scored.agg(F.avg((F.col("prediction") == F.col("signed")).cast("double"))).first()[0]
    assert auc >= 0.70 and acc >= majority - 0.01


def test_test_rows_do_not_change_each_other(spark, features):
    table, _ = features
    train, test = table.where("split = 'train'"), table.where("split = 'test'")
    full = {r.id: r.score for r in models.classify(train, test, "tree").collect()}
    part = {r.id: r.score for r in models.classify(train, test.limit(50), "tree").collect()}
    assert all(full[i] == s for i, s in part.items())


@pytest.mark.parametrize("job", [modelling_jobs.regress_fee_linear, modelling_jobs.regress_fee_tree,
                                 modelling_jobs.regress_fee_forest, modelling_jobs.regress_fee_boosted])
def test_fee_models_explain_part_of_the_fee(spark, medium, job):
    assert metrics.regression_metrics(job(spark, medium)).first().r2 >= 0.10


def test_cross_validation_scores_every_fold(spark, medium):
    scores = modelling_jobs.cross_validate_regressor(spark, medium).collect()
    held_out = [r for r in scores if r.fold in range(5) and r.part.startswith("val")]
    assert len(held_out) == 5 and all(r.r2 >= 0.05 for r in held_out)


def test_stored_model_scores_like_the_prepared_table(spark, medium, tmp_path):
    """The saved preparation gives the features of the prepared table, and scores depend on nothing else."""
    path = str(tmp_path / "model")
    modelling_jobs.train_signing_model(spark, medium, path)
    scores = modelling_jobs.score_unasked_prospects(spark, medium, path).cache()
    rows = modelling_jobs.latest(spark, medium).join(scores, "id")
    assert scores.where("role = 'new'").count() > 100 and scores.where("score is null or score < 0 or score > 1").isEmpty()
    assert rows.where("(role = 'new') != (signed is null)").isEmpty()
    test = rows.where("role = 'test'")
    assert metrics.auc(test.select("signed", "score"), "signed", "score") >= 0.70
    model = PipelineModel.load(path)
    table, _ = modelling_jobs.prepared(spark, medium)
    both = model.transform(modelling_jobs.latest(spark, medium)).select("id", vector_to_array("fv").alias("stored")).join(table, "id")
    assert both.count() == table.count()
    assert both.where(F.exists(F.zip_with("stored", "features", lambda a, b: F.abs(a - b) > 1e-9), lambda x: x)).isEmpty()


def test_cross_validated_classifier_generalises(features, spark, medium, monkeypatch):
    monkeypatch.setattr(modelling_jobs, "prepared", lambda *_: features)
    scores = modelling_jobs.cross_validate_classifier(spark, medium).collect()
    train = features[0].where("split = 'train'").withColumn("fold", models.fold_of())
    majority = {r.fold: max(r.share, 1 - r.share) for r in train.groupBy("fold").agg(F.avg("signed").alias("share")).collect()}
    held_out = [r for r in scores if r.part == "validation"]
    assert len(held_out) == 5 and all(r.accuracy >= majority[r.fold] - 0.01 for r in held_out)
    f1 = {part: sum(r.f1 or 0 for r in scores if r.part == part) / 5 for part in ("train", "validation")}
    assert abs(f1["train"] - f1["validation"]) <= 0.1


def test_tuned_classifier_and_comparison_meet_their_bars(features, spark, medium, monkeypatch):
    monkeypatch.setattr(modelling_jobs, "prepared", lambda *_: features)
    grid = modelling_jobs.tune_classifier_grid(spark, medium).collect()
    assert len(grid) == 12 and sorted(r.rank for r in grid) == list(range(1, 13))
    assert min(grid, key=lambda r: r.rank).mean_auc >= 0.70 and grid[0].best_test_auc >= 0.68
    compared = modelling_jobs.compare_models(spark, medium).collect()
    assert {r.model for r in compared} == set(models.CLASSIFIERS) and all(r.auc >= 0.70 for r in compared)


def test_settings_that_are_one_model_are_fitted_once(features, monkeypatch):
    """Without a penalty the mixing makes no difference: two fits per fold for three settings, and the best one again."""
    fits, build = [], models.classifier
    monkeypatch.setattr(models, "classifier", lambda kind, **params: fits.append(params) or build(kind, **params))
    train, test = (features[0].where(F.col("split") == part) for part in ("train", "test"))
    grid = models.tune_logistic_grid(train, test, (0.0,), (0.0, 0.5), k=2)
    assert len(fits) == 3 and grid[0]["mean_auc"] == grid[1]["mean_auc"] and [r["rank"] for r in grid] == [1, 2]


def test_vectors_kept_for_many_models_are_sparse_and_equal(features):
    rows = features[0].limit(50)
    with models.kept_vectors(rows) as kept:
        got = {r.id: r.fv for r in kept.collect()}
    want = {r.id: r.features for r in rows.collect()}
    assert all(v.toArray().tolist() == want[i] and len(v.indices) < len(want[i]) / 2 for i, v in got.items())


def test_compared_models_score_each_test_row_once(features, monkeypatch):
    """The measures read stored scores instead of running the model again in every pass."""
    plans, area = [], metrics.auc
    monkeypatch.setattr(models, "CLASSIFIERS", ("tree",))
    monkeypatch.setattr(metrics, "auc", lambda scored, *names: plans.append(
        scored._jdf.queryExecution().optimizedPlan().toString()) or area(scored, *names))
    train, test = (features[0].where(F.col("split") == part) for part in ("train", "test"))
    assert models.compare_classifiers(train, test)[0]["auc"] >= 0.6
    assert "UDF" not in plans[0] and "LogicalRDD" in plans[0]


def test_tuned_forest_beats_the_training_mean(features, spark, medium, monkeypatch):
    monkeypatch.setattr(modelling_jobs, "prepared", lambda *_: features)
    fees = modelling_jobs._fee_table(spark, medium)
    monkeypatch.setattr(modelling_jobs, "_fee_table", lambda *_: fees)
    tuned = modelling_jobs.tune_regressor_random(spark, medium).collect()
    assert len({(r.max_depth, r.min_rows_per_leaf) for r in tuned}) == 8
    assert [r["rank"] for r in sorted(tuned, key=lambda r: r.mean_rmse)] == list(range(1, 9))
    train = fees.where("split = 'train'").withColumn("fold", models.fold_of()).select("fold", "target").toPandas()
    constant = [((rows - train.target[train.fold != fold].mean()) ** 2).mean() ** 0.5
                for fold, rows in train.groupby("fold").target]
    assert min(r.mean_rmse for r in tuned) < sum(constant) / len(constant)


def test_each_fold_is_fitted_once(features, monkeypatch):
    fits, build = [], models.classifier
    monkeypatch.setattr(models, "classifier", lambda kind, **params: fits.append(kind) or build(kind, **params))
    train = features[0].where("split = 'train'")
    scores = models.cross_validate_classifier(train, k=3, kind="tree")
    assert len(fits) == 3 and [(r["fold"], r["part"]) for r in scores] == [
        (fold, part) for fold in range(3) for part in ("train", "validation")]
    assert all(sum(r["rows"] for r in scores if r["fold"] == fold) == train.count() for fold in range(3))


def test_feature_importances_sum_to_one(spark, small):
    imp = modelling_jobs.feature_importance(spark, small).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6
    assert all(r.importance >= 0 for r in imp)
    assert [r.rank for r in sorted(imp, key=lambda r: r.rank)] == list(range(1, len(imp) + 1))


def test_roc_binned_is_close_to_exact(spark, medium):
    exact = modelling_jobs.roc_curve_signed(spark, medium).first().auc
    binned = modelling_jobs.roc_binned_signed(spark, medium)
    assert binned.count() <= 1002
    assert abs(binned.first().auc - exact) <= 0.005


def test_area_under_roc_counts_ties_half(spark):
    data = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "signed int, score double")
    assert metrics.auc(data, "signed", "score") == pytest.approx(0.875)
    assert models.area_under_roc(data) == pytest.approx(0.875)
