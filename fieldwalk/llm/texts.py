"""Shared pieces of the text operators: word rules, folds, bounded label samples, staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.session import work_path

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``; null ids fall in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))


def words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, as UTF-8 (bytes methods touch ASCII only)."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def label_sample(labels: DataFrame, label: str, training: Column, bound: int) -> DataFrame:
    """About ``bound`` labelled training ids at most, as (doc_id, label).

    Rows are taken by a hash of their id, so the sample is the same on every run and
    needs no sort.  Rows without an id or a 0/1 label are left out, repeats count once.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & training)
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    rows = usable.count()
    if rows <= bound:
        return usable
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return usable.where(share < bound / rows)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the table read back.

    Cuts the lineage: a lost executor makes later stages reread the files, not redo the work.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
