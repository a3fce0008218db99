"""Spark MLlib models over the prepared feature table.

Models are fitted on training rows only and applied row by row, so removing
or changing one test row never changes another row's output.  Folds come
from an md5 hash of the id, which makes cross-validation independent of
partitioning.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import classification as C
from pyspark.ml import regression as R
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.functions.hashing import md5_prefix_int
from fieldwalk.operators import metrics
from fieldwalk.session import cut_lineage

CLASSIFIERS = ("logistic", "tree", "forest", "boosted", "svm")
REGRESSORS = ("linear", "tree", "forest", "boosted")
SEED = 42
#: Models of a validation or tuning job that are fitted at the same time.
FITS_AT_ONCE = 4

T = TypeVar("T")


def with_vector(df: DataFrame, features: str = "features", out: str = "fv") -> DataFrame:
    """``df`` with its features as a vector, unless it has one already."""
    return df if out in df.columns else df.withColumn(out, array_to_vector(F.col(features)))


@contextmanager
def kept_vectors(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` with the vector in place of the features, kept by the executors while many models read them.

    Most features are indicators that are 0, so the vectors are sparse and take a fraction of the room.
    """
    if rows.isEmpty():
        yield rows
        return
    sparse = VectorAssembler(inputCols=["__all"], outputCol="fv")
    kept = sparse.transform(with_vector(rows, out="__all")).drop("features", "__all").persist()
    try:
        yield kept
    finally:
        kept.unpersist()


def classifier(kind: str, **params):
    """An MLlib classifier of ``kind`` with this package's defaults, overridden by ``params``."""
    common = dict(featuresCol="fv", labelCol="label")
    defaults = {
        "logistic": (C.LogisticRegression, dict(maxIter=100)),
        "tree": (C.DecisionTreeClassifier, dict(maxDepth=6, seed=SEED)),
        "forest": (C.RandomForestClassifier, dict(numTrees=50, maxDepth=8, seed=SEED)),
        "boosted": (C.GBTClassifier, dict(maxIter=40, maxDepth=4, seed=SEED)),
        "svm": (C.LinearSVC, dict(maxIter=100, regParam=0.01)),
    }
    if kind not in defaults:
        raise ValueError(f"unknown classifier {kind!r}")
    cls, args = defaults[kind]
    return cls(**{**common, **args, **params})


def regressor(kind: str, **params):
    """An MLlib regressor of ``kind`` with this package's defaults, overridden by ``params``."""
    common = dict(featuresCol="fv", labelCol="target")
    defaults = {
        "linear": (R.LinearRegression, dict(maxIter=100)),
        "tree": (R.DecisionTreeRegressor, dict(maxDepth=6, seed=SEED)),
        "forest": (R.RandomForestRegressor, dict(numTrees=50, maxDepth=8, seed=SEED)),
        "boosted": (R.GBTRegressor, dict(maxIter=40, maxDepth=4, seed=SEED)),
    }
    if kind not in defaults:
        raise ValueError(f"unknown regressor {kind!r}")
    cls, args = defaults[kind]
    return cls(**{**common, **args, **params})


def classify(train: DataFrame, test: DataFrame, kind: str, keep: Sequence[str] = ("id",), **params) -> DataFrame:
    """The ``keep`` columns, prediction (0/1) and score for every test row.

    score is the probability of class 1, or the signed margin for the
    support-vector machine.
    """
    tr = with_vector(train.withColumn("label", F.col("signed").cast("double")))
    model = classifier(kind, **params).fit(tr)
    out = model.transform(with_vector(test))
    if kind == "svm":
        score = vector_to_array("rawPrediction")[1]
    else:
        score = vector_to_array("probability")[1]
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"), score.alias("score"))


def regress(train: DataFrame, test: DataFrame, kind: str, keep: Sequence[str] = ("id", "target"), **params) -> DataFrame:
    """The ``keep`` columns and the prediction for every test row."""
    model = regressor(kind, **params).fit(with_vector(train))
    return model.transform(with_vector(test)).select(*keep, "prediction")


def feature_importances(train: DataFrame, names: Sequence[str], trees: int = 50) -> list[tuple[str, float]]:
    """(feature, mean impurity decrease share) from a random forest of signing."""
    tr = with_vector(train.withColumn("label", F.col("signed").cast("double")))
    model = C.RandomForestClassifier(numTrees=trees, maxDepth=8, seed=SEED, featuresCol="fv",
                                     labelCol="label").fit(tr)
    imp = model.featureImportances.toArray()
    return [(names[i], float(imp[i]) if i < len(imp) else 0.0) for i in range(len(names))]


def area_under_roc(scored: DataFrame, label: str = "signed", score: str = "score") -> float | None:
    """Exact area under the ROC curve in one MLlib job (equal scores form one step)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw"))
    counts = data.agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["n"] or counts["p"] in (0, counts["n"]):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                         metricName="areaUnderROC", numBins=0).evaluate(data)


def compare_classifiers(train: DataFrame, test: DataFrame) -> list[dict]:
    """Area under the ROC curve and scores of class 1 on the test rows, for every kind of classifier."""
    def scores(kind: str) -> dict:
        # Each test row is scored once, however often the measures read it.
        scored = cut_lineage(classify(data, test, kind, ("signed",)))
        return {"kind": kind, "auc": metrics.auc(scored, "signed", "score"),
                **metrics.binary_scores(scored, "signed", "prediction")}

    with kept_vectors(train) as data:
        return _at_once(train.sparkSession, scores, [(kind,) for kind in CLASSIFIERS])


def fold_of(id_col: str = "id", k: int = 5, seed: int = SEED):
    return F.pmod(md5_prefix_int(F.col(id_col), seed), F.lit(k)).cast("int")


def _at_once(spark: SparkSession, task: Callable[..., T], arguments: Iterable[tuple]) -> list[T]:
    """Results of ``task`` for all arguments, in order; a few run together, as one small fit leaves cores idle."""
    run = inheritable_thread_target(spark)(task)
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.starmap(run, arguments)


def _parts(scored: DataFrame, fold: int) -> list[tuple[str, DataFrame]]:
    return [("train", scored.where(F.col("fold") != fold)), ("validation", scored.where(F.col("fold") == fold))]


def cross_validate_classifier(train: DataFrame, k: int = 5, kind: str = "logistic", **params) -> list[dict]:
    """accuracy and f1 of class 1 on the training and validation part of every fold; one fit per fold."""
    data = train.withColumn("fold", fold_of(k=k))

    def scores(fold: int) -> list[dict]:
        scored = classify(data.where(F.col("fold") != fold), data, kind, ("signed", "fold"), **params)
        out = []
        for part, rows in _parts(scored, fold):
            s = metrics.binary_scores(rows, "signed", "prediction")
            out.append({"fold": fold, "part": part, "rows": rows.count(), "accuracy": s["accuracy"], "f1": s["f1"]})
        return out

    return list(chain.from_iterable(_at_once(train.sparkSession, scores, [(fold,) for fold in range(k)])))


def cross_validate_regressor(train: DataFrame, k: int = 5, kind: str = "linear", **params) -> list[dict]:
    """mse, mae and r2 on the training and validation part of every fold; one fit per fold."""
    data = train.withColumn("fold", fold_of(k=k))

    def errors(fold: int) -> list[dict]:
        scored = regress(data.where(F.col("fold") != fold), data, kind, ("target", "fold"), **params)
        return [{"fold": fold, "part": part, **metrics.regression_metrics(rows).first().asDict()}
                for part, rows in _parts(scored, fold)]

    return list(chain.from_iterable(_at_once(train.sparkSession, errors, [(fold,) for fold in range(k)])))


def _fold_means(data: DataFrame, k: int, settings: Sequence[tuple], value: Callable[..., float | None]) -> list[float | None]:
    """For each setting, the mean over the folds of ``value(fit rows, validation rows, *setting)``."""
    def one(setting: tuple, fold: int) -> float | None:
        return value(data.where(F.col("fold") != fold), data.where(F.col("fold") == fold), *setting)

    values = _at_once(data.sparkSession, one, [(setting, fold) for setting in settings for fold in range(k)])
    known = [[v for v in values[i:i + k] if v is not None] for i in range(0, len(values), k)]
    return [sum(v) / len(v) if v else None for v in known]


def tune_logistic_grid(train: DataFrame, test: DataFrame, reg_params: Sequence[float] = (0.0, 0.01, 0.1, 1.0),
                       elastic_nets: Sequence[float] = (0.0, 0.5, 1.0), k: int = 5) -> list[dict]:
    """Mean validation AUC of every grid setting, rank, and the test AUC of the best one refitted."""
    def auc(fit_rows: DataFrame, val_rows: DataFrame, reg: float, elastic_net: float) -> float | None:
        return area_under_roc(classify(fit_rows, val_rows, "logistic", ("signed",), regParam=reg,
                                       elasticNetParam=elastic_net))

    settings = [(float(reg), float(en)) for reg in reg_params for en in elastic_nets]
    # Without a penalty there is nothing to mix, so these settings are one model.
    models = list(dict.fromkeys((reg, en if reg else 0.0) for reg, en in settings))
    with kept_vectors(train.withColumn("fold", fold_of(k=k))) as data:
        means = dict(zip(models, _fold_means(data, k, models, auc)))
    rows = [{"reg_param": reg, "elastic_net": en, "mean_auc": means[reg, en if reg else 0.0]} for reg, en in settings]
    ordered = sorted(rows, key=lambda r: (-(r["mean_auc"] if r["mean_auc"] is not None else float("-inf")),
                                          r["reg_param"], r["elastic_net"]))
    for i, r in enumerate(ordered, start=1):
        r["rank"] = i
    best = ordered[0]
    scored = classify(train, test, "logistic", ("signed",), regParam=best["reg_param"], elasticNetParam=best["elastic_net"])
    best_auc = metrics.auc(scored, "signed", "score")
    for r in rows:
        r["best_test_auc"] = best_auc
    return rows


def tune_forest_random(train: DataFrame, depths: Sequence[int] = (3, 5, 7, 9),
                       leaves: Sequence[int] = (1, 5, 20, 50), draws: int = 8, seed: int = SEED,
                       k: int = 5) -> list[dict]:
    """Mean validation RMSE of randomly drawn forest settings (without repeats), ranked."""
    grid = [(d, m) for d in depths for m in leaves]
    chosen = random.Random(seed).sample(grid, min(draws, len(grid)))

    def rmse(fit_rows: DataFrame, val_rows: DataFrame, depth: int, leaf: int) -> float | None:
        scored = regress(fit_rows, val_rows, "forest", maxDepth=depth, minInstancesPerNode=leaf)
        return scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))).first()[0]

    with kept_vectors(train.withColumn("fold", fold_of(k=k))) as data:
        means = _fold_means(data, k, chosen, rmse)
    rows = [{"max_depth": depth, "min_rows_per_leaf": leaf, "mean_rmse": mean} for (depth, leaf), mean in zip(chosen, means)]
    ordered = sorted(rows, key=lambda r: (r["mean_rmse"] if r["mean_rmse"] is not None else float("inf"),
                                          r["max_depth"], r["min_rows_per_leaf"]))
    for i, r in enumerate(ordered, start=1):
        r["rank"] = i
    return rows
