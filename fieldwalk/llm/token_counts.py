"""Token counts kept in a cache table, so that a text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.tokenizers_io import read_bytes, word_counter

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"


def content_digest(text: F.Column) -> F.Column:
    """Digest of a text with each run of blanks, tabs and line ends as one blank.

    Such runs never reach a token of the vocabularies counted here.
    """
    return F.md5(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def count_tokens(docs: DataFrame, cache_path: str, tokenizer_file: str) -> DataFrame:
    """Tokens of every text, as (doc_id, n_bytes, n_tokens).

    ``docs`` has doc_id and text; other columns are ignored.  Counts stored in the table at
    ``cache_path`` for this tokenizer file are joined by digest; only distinct texts that
    it lacks are encoded, and their counts are appended.  A null text counts as empty: 0
    bytes, 0 tokens.  Repeated rows and null ids each give their own row.
    """
    spark = docs.sparkSession
    content = read_bytes(tokenizer_file)
    version = hashlib.sha256(content).hexdigest()[:16]
    vocabulary = spark.sparkContext.broadcast(content)

    @F.pandas_udf("bigint")
    def n_tokens(texts: pd.Series) -> pd.Series:
        count = word_counter(vocabulary.value).count
        return texts.map(count)

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        # Two runs may have appended the same text.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                .where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("digest", content_digest(F.col("text")))
    # first() is combined before the shuffle: a text copied a million times is sent once per task.
    misses = (keyed.join(stored(), "digest", "left_anti")
              .groupBy("digest").agg(F.first("text").alias("text")))
    (misses.select(F.lit(version).alias("tokenizer"), "digest", n_tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    return (keyed.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
            .join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens"))
