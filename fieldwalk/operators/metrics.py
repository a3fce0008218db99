"""Model metrics as aggregates: confusion counts, ROC curves and regression errors.

The exact ROC curve needs, for every distinct score, the number of rows
scoring at least that much: a running sum over the scores in descending
order.  It is computed without a global window: the distinct scores are
range-partitioned, every partition reports its totals (one row per
partition), and each row adds the totals of the partitions before its own
to a running sum inside its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.session import cut_lineage


def _ratio(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """label, support, predicted, tp, precision, recall, f1, accuracy for classes 0 and 1."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(label) == F.col(prediction), 1).otherwise(0)).alias("hits"),
        *[F.sum(F.when(F.col(label) == c, 1).otherwise(0)).alias(f"support{c}") for c in (0, 1)],
        *[F.sum(F.when(F.col(prediction) == c, 1).otherwise(0)).alias(f"predicted{c}") for c in (0, 1)],
        *[F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), 1).otherwise(0)).alias(f"tp{c}")
          for c in (0, 1)])
    rows = []
    for c in (0, 1):
        sup = F.coalesce(F.col(f"support{c}"), F.lit(0)).cast("long")
        pred = F.coalesce(F.col(f"predicted{c}"), F.lit(0)).cast("long")
        tp = F.coalesce(F.col(f"tp{c}"), F.lit(0)).cast("long")
        precision = _ratio(tp.cast("double"), pred)
        recall = _ratio(tp.cast("double"), sup)
        f1 = F.when(precision.isNull() | recall.isNull() | (precision + recall == 0), F.lit(None).cast("double")) \
            .otherwise(2 * precision * recall / (precision + recall))
        rows.append(F.struct(F.lit(c).alias("label"), sup.alias("support"), pred.alias("predicted"),
                             tp.alias("tp"), precision.alias("precision"), recall.alias("recall"),
                             f1.alias("f1"),
                             _ratio(F.coalesce(F.col("hits"), F.lit(0)).cast("double"), F.col("n")).alias("accuracy")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def binary_scores(scored: DataFrame, label: str, prediction: str) -> dict:
    """accuracy and precision, recall and f1 of class 1, as numbers."""
    r = {row["label"]: row for row in classification_report(scored, label, prediction).collect()}
    one = r.get(1)
    return {"accuracy": one["accuracy"] if one else None,
            "precision": one["precision"] if one else None,
            "recall": one["recall"] if one else None,
            "f1": one["f1"] if one else None}


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    clean = scored.where(~is_missing(score) & F.col(label).isNotNull())
    return clean.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))


def running_totals_desc(counts: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows with ``key`` at least this row's, distributed."""
    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(counts.repartitionByRange(n, F.col(key).desc()).withColumn("__pid", F.spark_partition_id()))
    totals = ordered.groupBy("__pid").agg(*[F.sum(c).alias(f"__tot_{c}") for c in cols])
    prior = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__tot_{c}").over(prior), F.lit(0)).alias(f"__off_{c}")
                                       for c in cols])
    within = Window.partitionBy("__pid").orderBy(F.col(key).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = ordered.join(F.broadcast(offsets), "__pid")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"__off_{c}") + F.sum(c).over(within))
    return out.drop("__pid", *[f"__off_{c}" for c in cols])


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """threshold, tpr, fpr, auc: one row per distinct score plus a NULL-threshold origin.

    tpr and fpr are the shares of positives and negatives scoring at least the
    threshold; auc (trapezoids, ties as one step) repeats on every row and is
    NULL when a class is empty.
    """
    counts = _score_counts(scored, label, score)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_all, n_all = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_totals_desc(counts, "threshold", ["pos", "neg"])
    tpr = _ratio(F.col("cum_pos").cast("double"), F.lit(p_all))
    fpr = _ratio(F.col("cum_neg").cast("double"), F.lit(n_all))
    points = cut_lineage(cum.select("threshold", "pos", "neg", "cum_pos", "cum_neg",
                                    tpr.alias("tpr"), fpr.alias("fpr")))
    if p_all and n_all:
        area = points.agg(F.sum(F.col("neg") / F.lit(n_all)
                                * ((F.col("cum_pos") - F.col("pos")) + F.col("cum_pos")) / F.lit(2.0 * p_all))).first()[0]
    else:
        area = None
    origin = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    curve = points.select("threshold", "tpr", "fpr").unionByName(origin)
    return curve.withColumn("auc", F.lit(area).cast("double"))


def roc_binned(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000,
               accuracy: int = 10_000) -> DataFrame:
    """An ROC curve over at most ``bins + 1`` thresholds taken from score quantiles.

    Counts per threshold are exact (every row is placed in the bucket of the
    largest threshold not above its score); only the choice of thresholds is
    approximate, so the area is a slight underestimate of the exact one.
    """
    from pyspark.ml.feature import Bucketizer
    clean = scored.where(~is_missing(score) & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("__s"), F.col(label).alias("__y"))
    probs = [i / bins for i in range(bins + 1)]
    qs = clean.agg(F.percentile_approx("__s", probs, accuracy)).first()[0] or []
    thresholds = sorted(set(float(q) for q in qs))
    if not thresholds:
        return scored.sparkSession.createDataFrame([], "threshold double, tpr double, fpr double, auc double")
    splits = [float("-inf")] + thresholds + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="__s", outputCol="__b").transform(clean)
    per = bucketed.groupBy("__b").agg(F.sum(F.when(F.col("__y") == 1, 1).otherwise(0)).alias("pos"),
                                      F.sum(F.when(F.col("__y") == 1, 0).otherwise(1)).alias("neg"))
    rows = {int(r["__b"]): (int(r["pos"]), int(r["neg"])) for r in per.collect()}
    p_all = sum(v[0] for v in rows.values())
    n_all = sum(v[1] for v in rows.values())
    points = []
    cum_p = cum_n = 0
    for i in range(len(thresholds), 0, -1):
        pos, neg = rows.get(i, (0, 0))
        cum_p += pos
        cum_n += neg
        points.append((thresholds[i - 1], cum_p / p_all if p_all else None, cum_n / n_all if n_all else None))
    area = None
    if p_all and n_all:
        curve = sorted([(0.0, 0.0)] + [(f, t) for _, t, f in points] + [(1.0, 1.0)])
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
    data = [(t, tp, fp, area) for t, tp, fp in points] + [(None, 0.0, 0.0, area)]
    return scored.sparkSession.createDataFrame(data, "threshold double, tpr double, fpr double, auc double")


def auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact area under the ROC curve, ties counted half."""
    return roc_curve(scored, label, score).select("auc").first()[0]


def regression_metrics(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """rows, mse, mae and r2 = 1 − SSE / SST, NULL when there are no rows."""
    mean = scored.agg(F.avg(target)).first()[0]
    err = F.col(prediction) - F.col(target)
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.sum(err * err).alias("__sse"),
                     F.sum((F.col(target) - F.lit(mean)) * (F.col(target) - F.lit(mean))).alias("__sst"))
    return agg.select(F.col("rows").cast("long"), "mse", "mae",
                      F.when(F.col("__sst").isNull() | (F.col("__sst") == 0), F.lit(None).cast("double"))
                      .otherwise(F.lit(1.0) - F.col("__sse") / F.col("__sst")).alias("r2"))
