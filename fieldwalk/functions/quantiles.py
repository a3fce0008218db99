"""Exact quantiles and order statistics without gathering a column into one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer.
Here the k-th smallest value is found by narrowing a bracket instead: an
approximate quantile sketch (``percentile_approx``, rank error at most
``m / accuracy``) proposes a narrow value range around the wanted rank, one
pass counts the values below and inside it, and the search repeats inside
the range until it holds few enough values to be ordered directly.  Each
pass is an ordinary distributed aggregate; only a handful of numbers reach
the driver.  Ties are handled by counting values equal to the bracket ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.functions.geo import is_missing

# Values inside a bracket that are ordered directly.
DIRECT_LIMIT = 50_000
# Accuracy of the sketch used to narrow the bracket.
SKETCH_ACCURACY = 10_000


def kth_smallest(values: DataFrame, col: str, k: int) -> float | None:
    """The k-th smallest (0-based) non-missing value of ``col``."""
    data = values.select(F.col(col).cast("double").alias("v")).where(~is_missing("v"))
    lo, hi = None, None          # open bracket ends; None means unbounded
    offset = 0                   # values below the bracket
    for _ in range(64):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("v") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("v") < F.lit(hi))
        inside = data.where(cond)
        m = inside.count()
        if m == 0 or k - offset < 0 or k - offset >= m:
            return None
        if m <= DIRECT_LIMIT:
            row = inside.orderBy("v").offset(k - offset).limit(1).first()
            return None if row is None else float(row[0])
        r = (k - offset + 0.5) / m
        d = 2.0 / SKETCH_ACCURACY
        qs = [max(r - d, 0.0), min(r + d, 1.0)]
        a, b = inside.agg(F.percentile_approx("v", qs, SKETCH_ACCURACY)).first()[0]
        stats = inside.agg(
            F.sum(F.when(F.col("v") < F.lit(a), 1).otherwise(0)).alias("below_a"),
            F.sum(F.when(F.col("v") == F.lit(a), 1).otherwise(0)).alias("at_a"),
            F.sum(F.when(F.col("v") < F.lit(b), 1).otherwise(0)).alias("below_b"),
            F.sum(F.when(F.col("v") == F.lit(b), 1).otherwise(0)).alias("at_b")).first()
        rank = k - offset
        below_a, at_a = int(stats["below_a"]), int(stats["at_a"])
        below_b, at_b = int(stats["below_b"]), int(stats["at_b"])
        if below_a <= rank < below_a + at_a:
            return float(a)
        if below_b <= rank < below_b + at_b:
            return float(b)
        if rank < below_a:
            hi = a
        elif rank >= below_b + at_b:
            offset += below_b + at_b
            lo = b
        else:
            offset += below_a + at_a
            lo, hi = a, b
    raise RuntimeError("order statistic search did not converge")


def exact_quantile(values: DataFrame, col: str, p: float, n: int | None = None) -> float | None:
    """The p-quantile with linear interpolation between closest ranks (Spark's ``percentile``)."""
    if n is None:
        n = values.where(~is_missing(col)).count()
    if n == 0:
        return None
    h = (n - 1) * p
    lower, upper = math.floor(h), math.ceil(h)
    v_lower = kth_smallest(values, col, lower)
    if upper == lower:
        return v_lower
    v_upper = kth_smallest(values, col, upper)
    return v_lower + (h - lower) * (v_upper - v_lower)


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    n = values.where(~is_missing(col)).count()
    return [exact_quantile(values, col, p, n) for p in probs]
