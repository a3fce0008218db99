"""A model of signing that is stored together with its preparation and applied later.

The statistics that fill, scale and encode a prospect are learned from the training rows and written into
one SQL step; that step, the assembled vector and the classifier are stages of one MLlib pipeline.  A run
that only loads and applies it needs neither the training rows nor their statistics.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing
from fieldwalk.operators import models, prep


def _text(value: str | None) -> str:
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _feature_terms(train: DataFrame) -> list[str]:
    """The features of ``prep.prepare_features`` as SQL terms over a prospect's columns."""
    medians = {c: prep.train_median(train, c) for c in prep.NUMERIC_FEATURES}
    filled = {c: F.when(is_missing(F.col(c).cast("double")), F.lit(m)).otherwise(F.col(c).cast("double"))
              for c, m in medians.items()}
    stats = train.agg(*[F.avg(v).alias(f"mean_{c}") for c, v in filled.items()],
                      *[F.stddev_pop(v).alias(f"sd_{c}") for c, v in filled.items()]).first()
    terms = []
    for c, median in medians.items():
        mean, sd = stats[f"mean_{c}"], stats[f"sd_{c}"]
        terms.append("0D" if median is None or not sd else
                     f"(coalesce(nanvl(double({c}), NULL), {median!r}D) - {mean!r}D) / {sd!r}D")
    for c in prep.CATEGORICAL_FEATURES:
        values = prep.vocabulary(train, c, keep_null=True).orderBy("index").collect()
        terms += [f"if({c} <=> {_text(v['value'])}, 1D, 0D)" for v in values]
    return terms


def fit_signing_model(train: DataFrame, kind: str = "logistic", **params) -> PipelineModel:
    """Preparation and classifier learned from labelled prospects, as one pipeline that can be saved."""
    terms = _feature_terms(train)
    names = [f"feature_{i}" for i in range(len(terms))]
    columns = ", ".join(f"{term} AS {name}" for term, name in zip(terms, names))
    preparation = PipelineModel([SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
                                 VectorAssembler(inputCols=names, outputCol="fv")])
    labelled = preparation.transform(train.withColumn("label", F.col("signed").cast("double")))
    return PipelineModel([*preparation.stages, models.classifier(kind, **params).fit(labelled)])


def signing_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the estimated probability of signing."""
    return (model.transform(rows).withColumn("score", vector_to_array("probability")[1])
            .select(*rows.columns, "score"))
