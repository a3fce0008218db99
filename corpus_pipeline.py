"""From raw documents to packed training sequences, in four steps.

Each step reads what the one before it wrote as Parquet; all but the last keep the columns of the
documents table.  Documents go when no language explains them, when they are abusive, and when a near
copy of them stays; the rest is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwalk.llm.jobs import toxicity_model
from fieldwalk.llm.language_id import detect_language, language_model
from fieldwalk.llm.near_duplicates import link_near_duplicates
from fieldwalk.llm.packing import pack_documents
from fieldwalk.llm.texts import staged, table
from fieldwalk.llm.tokenizers_io import tokenizer_path
from fieldwalk.llm.toxicity import toxicity_score


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that no mixture of the learned languages explains: null, without letters, or noise.

    The languages are learned from the rows that name theirs; if none does, all documents stay.
    """
    model = language_model(docs)
    return docs.where(F.size(detect_language(F.col("text"), model)["languages"]) > 0) if model.languages else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose probability of being abusive is 0.5 or more; null and empty texts stay."""
    return docs.where(toxicity_score(F.col("text"), toxicity_model(spark, sf_dir, docs)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows without an id stay, as do null and empty texts.  Rows that repeat an id are one document: the row
    with the smallest text digest speaks for it and is the one that stays.
    """
    groups = staged(link_near_duplicates(docs), "groups")
    kept = groups.where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("times"))
    one_each = docs.join(kept.select("doc_id"), "doc_id", "left_semi")
    if not kept.where("times > 1").isEmpty():
        rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
        speaking_first = Window.partitionBy("doc_id").orderBy(F.md5(F.coalesce("text", F.lit(""))), F.struct("text", *rest))
        one_each = one_each.withColumn("__turn", F.row_number().over(speaking_first)).where("__turn = 1").drop("__turn")
    return one_each.unionByName(docs.where("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences, neighbours in wording together; a null or empty text is its end id alone."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [("language", keep_known_languages), ("toxicity", drop_toxic),
          ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
