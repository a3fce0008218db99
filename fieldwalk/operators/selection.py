"""Exact "first k rows per group by a hash order", distributed.

Balancing and stratified splits keep, in each class, the k rows with the
smallest md5 text.  A window over the class would send the whole class to
one task, so the order is resolved in two steps instead: rows are counted
per (group, hash prefix) bucket - a table whose size depends on the prefix
length, not on the data - and cumulative counts over the buckets show which
buckets lie wholly inside or outside the first k; rows are ranked only
within their bucket, which the join has already placed in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the hash used as bucket: 16**5 buckets per group.
PREFIX_DIGITS = 5


def first_k_flag(rows: DataFrame, group: str, order_hex: str, tiebreak: list[str],
                 k_per_group: DataFrame, out_col: str = "in_first_k",
                 prefix_digits: int = PREFIX_DIGITS) -> DataFrame:
    """Add ``out_col``: true for the k rows of each group smallest by (order_hex, *tiebreak).

    ``k_per_group`` has columns ``group`` and ``k``; groups missing from it keep
    no row.
    """
    keyed = rows.withColumn("__bucket", F.substring(F.col(order_hex), 1, prefix_digits))
    counts = keyed.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    running = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    spans = (counts.withColumn("__upto", F.sum("__cnt").over(running))
             .join(k_per_group.select(F.col(group), F.col("k").alias("__k")), group, "left")
             .withColumn("__k", F.coalesce("__k", F.lit(0)))
             .withColumn("__before", F.col("__upto") - F.col("__cnt")))
    joined = keyed.join(spans.select(group, "__bucket", "__before", "__upto", "__k"),
                        [group, "__bucket"])
    in_bucket = Window.partitionBy(group, "__bucket").orderBy(order_hex, *tiebreak)
    flag = (F.when(F.col("__upto") <= F.col("__k"), F.lit(True))
            .when(F.col("__before") >= F.col("__k"), F.lit(False))
            .otherwise(F.col("__before") + F.row_number().over(in_bucket) <= F.col("__k")))
    return joined.withColumn(out_col, flag).drop("__bucket", "__before", "__upto", "__k")
