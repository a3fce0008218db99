"""Preparation, modelling and metric jobs over the prospect table.

The chain is: latest version per id, a reproducible split of the labelled
ids, statistics learned from the training ids, the model-ready feature
table, and MLlib models of signing and of the log fee.  Every job takes the
session and the folder of tables.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.operators import knn, metrics, models, prep, zoning
from fieldwalk.operators.signing_model import fit_signing_model, signing_score
from fieldwalk.session import cut_lineage, work_path
from fieldwalk.sources import tables

SEED = 42
TEST_SIZE = 0.2
FEE_POSITION = 2  # place of fee_value among the prepared features


# --- shared inputs ---------------------------------------------------------------

def latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.latest_versions(tables.prospects(spark, base_dir))


def split(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.hash_split(prep.labelled(latest(spark, base_dir)), TEST_SIZE, SEED)


def split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest versions with their split, staged once for the passes that follow."""
    return cut_lineage(split(spark, base_dir))


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def prepared(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    rows = split_rows(spark, base_dir)
    table, names = prep.prepare_features(rows, _train(rows))
    return cut_lineage(table), names


# --- versions, splits and quality ------------------------------------------------

def latest_prospect_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every prospect id."""
    return latest(spark, base_dir)


def split_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled ids split into train and test by a hash of the id."""
    return split(spark, base_dir).select("id", "signed", "split")


def split_prospects_stratified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled ids split with exactly the same test share in each class."""
    return prep.stratified_split(prep.labelled(latest(spark, base_dir)), TEST_SIZE, SEED)


def drop_incomplete_prospects(spark: SparkSession, base_dir: str,
                              columns=("category", "segment", "employees", "floor_area", "fee_value",
                                       "lat_x", "lon_x", "signed")) -> DataFrame:
    """Latest versions with a value in every modelling column (and a real fee)."""
    rows = latest(spark, base_dir)
    keep = F.lit(True)
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    if "fee_value" in columns:
        keep = keep & ~F.isnan("fee_value")
    return rows.where(keep)


def profile_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types, missing values, distinct counts and ranges of every prospect column."""
    return prep.profile(tables.prospects(spark, base_dir))


# --- imputation, encoding, scaling -----------------------------------------------

def impute_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing features filled with train medians and most frequent values."""
    rows = split_rows(spark, base_dir)
    out = prep.impute(rows, _train(rows))
    return out.select("id", "split", "employees", "floor_area", "fee_value", "category", "segment", "filled")


def impute_floor_area_knn(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Missing floor areas filled with the mean of the k nearest prospects of the same category."""
    needed = tables.prospects(spark, base_dir).select("id", "updated_at", "category", "lat_x", "lon_x", "floor_area")
    return knn.knn_impute(cut_lineage(prep.latest_versions(needed)), "floor_area", "category", k)


def encode_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return prep.encode_index(rows, _train(rows)).select("id", "split", "category", "category_index")


def one_hot_category(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return prep.one_hot(rows, _train(rows)).select("id", "split", "category", "category_onehot")


def binary_encode_category(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return prep.binary_encode(rows, _train(rows)).select("id", "split", "category", "category_code",
                                                         "category_bits")


def standard_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return prep.standard_scale(rows, _train(rows)).select("id", "split", "employees_std", "floor_area_std",
                                                          "fee_value_std")


def minmax_scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = split_rows(spark, base_dir)
    return prep.minmax_scale(rows, _train(rows)).select("id", "split", "employees_mm", "floor_area_mm",
                                                        "fee_value_mm")


def prepare_prospect_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model-ready table: id, split, signed and the feature array."""
    return prepared(spark, base_dir)[0]


# --- balancing and outliers --------------------------------------------------------

def oversample_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    train = split_prospects(spark, base_dir).where(F.col("split") == "train")
    return prep.oversample(train, SEED).select("id", "copy_no", "signed")


def undersample_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    train = split_prospects(spark, base_dir).where(F.col("split") == "train")
    return prep.undersample(train, SEED).select("id", "signed")


def drop_fee_outliers(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    rows = split_rows(spark, base_dir)
    lower, upper = prep.iqr_fences(_train(rows), "fee_value", k)
    return prep.within_fences(rows, "fee_value", lower, upper).select(
        "id", "split", "fee_value", "lower_fence", "upper_fence")


def balance_training_set(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    """Oversample, drop fee outliers with fences of the oversampled rows, then undersample."""
    train = _train(split_rows(spark, base_dir)).select("id", "signed", "fee_value")
    grown = cut_lineage(prep.oversample(train, SEED))  # read by every pass of the quartiles
    lower, upper = prep.iqr_fences(grown, "fee_value", k)
    kept = prep.within_fences(grown, "fee_value", lower, upper)
    balanced = prep.undersample(kept, SEED, hash_parts=("id", "copy_no"), tiebreak=("id", "copy_no"))
    return balanced.select("id", "copy_no", "signed", "fee_value")


# --- models ------------------------------------------------------------------------

def _features_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    table, _ = prepared(spark, base_dir)
    return table.where(F.col("split") == "train"), table.where(F.col("split") == "test")


def classify_signed(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    train, test = _features_split(spark, base_dir)
    return models.classify(train, test, kind)


def classify_signed_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_signed(spark, base_dir, "logistic")


def classify_signed_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_signed(spark, base_dir, "tree")


def classify_signed_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_signed(spark, base_dir, "forest")


def classify_signed_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_signed(spark, base_dir, "boosted")


def classify_signed_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_signed(spark, base_dir, "svm")


def _fee_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows with a positive latest fee, features without the fee, target ln(fee)."""
    table, _ = prepared(spark, base_dir)
    fees = latest(spark, base_dir).select("id", F.col("fee_value").alias("__fee"))
    drop_fee = F.concat(F.slice("features", 1, FEE_POSITION),
                        F.slice("features", F.lit(FEE_POSITION + 2), F.size("features")))
    return cut_lineage(table.join(fees, "id").where(~is_missing("__fee") & (F.col("__fee") > 0))
                       .select("id", "split", drop_fee.alias("features"), F.log(F.col("__fee")).alias("target")))


def regress_fee(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    rows = _fee_table(spark, base_dir)
    return models.regress(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), kind)


def regress_fee_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return regress_fee(spark, base_dir, "linear")


def regress_fee_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return regress_fee(spark, base_dir, "tree")


def regress_fee_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return regress_fee(spark, base_dir, "forest")


def regress_fee_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return regress_fee(spark, base_dir, "boosted")


def train_signing_model(spark: SparkSession, base_dir: str, model_path: str) -> None:
    """Learn a model of signing from the training ids and store it with its preparation."""
    fit_signing_model(_train(split_rows(spark, base_dir))).save(model_path)


def score_unasked_prospects(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability of signing of every prospect never asked, with its zone, and of the test ids for comparison.

    Scores with the model stored at ``model_path``; without one a model is trained and stored first.
    """
    if model_path is None:
        model_path = work_path(spark, "signing-model")
        train_signing_model(spark, base_dir, model_path)
    test = split(spark, base_dir).where(F.col("split") == "test").drop("split").withColumn("role", F.lit("test"))
    unasked = zoning.exclude_known(latest(spark, base_dir).where(F.col("signed").isNull()),
                                   tables.account_history(spark, base_dir)).withColumn("role", F.lit("new"))
    zoned = zoning.assign_zone(test.unionByName(unasked), tables.zones(spark, base_dir))
    return signing_score(PipelineModel.load(model_path), zoned).select("id", "role", "jurisdiction", "score")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five classifiers on one split: test auc, accuracy, precision, recall, f1 and rank."""
    train, test = _features_split(spark, base_dir)
    rows = [(s["kind"], s["auc"], s["accuracy"], s["precision"], s["recall"], s["f1"])
            for s in models.compare_classifiers(train, test)]
    ordered = sorted(rows, key=lambda r: (-(r[1] if r[1] is not None else float("-inf")), r[0]))
    ranked = [r + (i,) for i, r in enumerate(ordered, start=1)]
    return spark.createDataFrame(ranked, "model string, auc double, accuracy double, precision double, "
                                         "recall double, f1 double, rank int")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by the impurity decrease a random forest of signing credits them with."""
    table, names = prepared(spark, base_dir)
    imps = models.feature_importances(table.where(F.col("split") == "train"), names)
    ordered = sorted(imps, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i) for i, (n, v) in enumerate(ordered, start=1)],
                                 "feature string, importance double, rank int")


def cross_validate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _ = _features_split(spark, base_dir)
    rows = models.cross_validate_classifier(train)
    return spark.createDataFrame([(r["fold"], r["part"], r["rows"], r["accuracy"], r["f1"]) for r in rows],
                                 "fold int, part string, rows bigint, accuracy double, f1 double")


def cross_validate_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _fee_table(spark, base_dir)
    out = models.cross_validate_regressor(rows.where(F.col("split") == "train"))
    return spark.createDataFrame([(r["fold"], r["part"], r["rows"], r["mse"], r["mae"], r["r2"]) for r in out],
                                 "fold int, part string, rows bigint, mse double, mae double, r2 double")


def tune_classifier_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _features_split(spark, base_dir)
    rows = models.tune_logistic_grid(train, test)
    return spark.createDataFrame(
        [(r["reg_param"], r["elastic_net"], r["mean_auc"], r["rank"], r["best_test_auc"]) for r in rows],
        "reg_param double, elastic_net double, mean_auc double, rank int, best_test_auc double")


def tune_regressor_random(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _fee_table(spark, base_dir)
    out = models.tune_forest_random(rows.where(F.col("split") == "train"))
    return spark.createDataFrame([(r["max_depth"], r["min_rows_per_leaf"], r["mean_rmse"], r["rank"]) for r in out],
                                 "max_depth int, min_rows_per_leaf int, mean_rmse double, rank int")


# --- metrics of stand-in predictions ---------------------------------------------

def _test_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(spark, base_dir).where(F.col("split") == "test")


def classification_report(spark: SparkSession, base_dir: str, fee_threshold: float = 1000.0) -> DataFrame:
    """Confusion counts and per-class scores of the rule 'fee at least the threshold means signed'."""
    rows = _test_rows(spark, base_dir)
    pred = F.when(~is_missing("fee_value") & (F.col("fee_value") >= fee_threshold), 1).otherwise(0)
    return metrics.classification_report(rows.withColumn("prediction", pred), "signed", "prediction")


def roc_curve_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC curve and area of the fee as a score for signing."""
    rows = _test_rows(spark, base_dir)
    return metrics.roc_curve(rows, "signed", "fee_value")


def roc_binned_signed(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of the fee over at most 1,001 thresholds, for very large scored sets."""
    rows = _test_rows(spark, base_dir)
    return metrics.roc_binned(rows, "signed", "fee_value")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors and R² of the rule ln(6 × floor area + 200) as a prediction of ln(fee)."""
    rows = _test_rows(spark, base_dir).where(~is_missing("fee_value") & (F.col("fee_value") > 0)
                                             & F.col("floor_area").isNotNull())
    scored = rows.select(F.log("fee_value").alias("target"),
                         F.log(F.lit(6.0) * F.col("floor_area") + F.lit(200.0)).alias("prediction"))
    return metrics.regression_metrics(scored)


def validate_prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered prospect version with a problem for zoning or routing, one row per problem."""
    from fieldwalk.operators.prospect_checks import prospect_problems
    return prospect_problems(tables.prospects(spark, base_dir))
