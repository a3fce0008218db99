"""Approximate nearest neighbours by low-dimensional stable projections and kd-trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwalk.llm.texts import staged

PROJECTED = 8
#: A neighbour that is missed was projected farther than this share of its peers would be.
CONFIDENCE = 0.99
#: Rows per shard, queries per block, and rows of the sample on which the cell tree is fitted.
SHARD_ROWS = 10_000
QUERY_BLOCK = 20_000
SAMPLE_ROWS = 50_000
LEAF_ROWS = 128


def chi_square_quantile(p: float, degrees: int) -> float:
    """Wilson and Hilferty's approximation, good to about one percent here."""
    low, high = -8.0, 8.0
    for _ in range(60):
        z = (low + high) / 2
        low, high = (z, high) if 0.5 * math.erfc(-z / math.sqrt(2)) < p else (low, z)
    return degrees * (1 - 2 / (9 * degrees) + z * math.sqrt(2 / (9 * degrees))) ** 3


def split_tree(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Median splits along the widest axis, as a heap of (axis, threshold) with 2^depth - 1 nodes."""
    nodes, level = [], [points]
    for _ in range(depth):
        below = []
        for part in level:
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            nodes.append((axis, cut))
            below += [part[part[:, axis] < cut], part[part[:, axis] >= cut]]
        level = below
    return nodes


def cell_of(points: np.ndarray, nodes: list[tuple[int, float]]) -> np.ndarray:
    """The leaf of the split tree in which each point lies."""
    at = np.zeros(len(points), np.int64)
    axes, cuts = np.array([n[0] for n in nodes], int), np.array([n[1] for n in nodes])
    for _ in range((len(nodes) + 1).bit_length() - 1):
        right = points[np.arange(len(points)), axes[at]] >= cuts[at]
        at = 2 * at + 1 + right
    return at - len(nodes)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each axis-parallel box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap ** 2).sum(-1)


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree over one shard."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        axis = int(np.argmax(np.ptp(points[rows], axis=0)))
        order = rows[np.argsort(points[rows, axis], kind="stable")]
        todo += [order[:len(order) // 2], order[len(order) // 2:]]
    return done


def search_shard(shard: pd.DataFrame, queries: pd.DataFrame, k: int, top: float, limit: float) -> pd.DataFrame:
    """The k best inner products of each query within one shard.

    Leaves are visited in order of their projected distance.  A query stops when the next leaf lies
    farther than ``limit`` times its k-th squared distance so far: by the chi-square law of the
    projection, nearer vectors would hardly be found there.  ``top`` is the largest squared norm.
    """
    columns = ["query_id", "vec_id", "score"]
    if shard.empty or queries.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                             "score": pd.Series(dtype="float64")})
    vectors = np.stack(shard["vector"].to_numpy()).astype(np.float64)
    vectors, first, copy_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    points = np.stack(shard["point"].to_numpy())[first]
    order = np.lexsort((shard["vec_id"].to_numpy(), copy_of.ravel()))
    ids = np.split(shard["vec_id"].to_numpy()[order],
                   np.cumsum(np.bincount(copy_of.ravel(), minlength=len(vectors)))[:-1])
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    asked_points = np.stack(queries["point"].to_numpy())
    leaves = _leaves(points)
    far = box_distances(asked_points, np.array([points[r].min(0) for r in leaves]),
                        np.array([points[r].max(0) for r in leaves]))
    turn = np.argsort(far, axis=1, kind="stable")
    width = k + 1  # the query itself may be among them
    best = np.full((len(asked), width), -np.inf)
    found = np.full((len(asked), width), -1)
    reach = queries["reach"].to_numpy(float)
    base = (asked ** 2).sum(1) + top
    active = np.arange(len(asked))
    for step in range(len(leaves)):
        kth = np.minimum(base - 2 * best.min(1), reach)
        leaf = turn[active, step]
        going = far[active, leaf] <= limit * kth[active] * (1 + 1e-9)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            who, rows = active[leaf == one], leaves[one]
            scores = np.concatenate([best[who], asked[who] @ vectors[rows].T], axis=1)
            names = np.concatenate([found[who], np.broadcast_to(rows, (len(who), len(rows)))], axis=1)
            keep = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            best[who] = np.take_along_axis(scores, keep, 1)
            found[who] = np.take_along_axis(names, keep, 1)
    out = []
    for i, query in enumerate(queries["query_id"].to_numpy()):
        rows = found[i][found[i] >= 0]
        exact = (vectors[rows] * asked[i]).sum(axis=1)  # the same sum wherever a vector is stored
        pairs = [(query, v, s) for r, s in zip(rows, exact) for v in ids[r][:width] if v != query]
        out += sorted(pairs, key=lambda p: (-p[2], p[1]))[:k]
    return pd.DataFrame(out, columns=columns)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k rows with the largest inner product for each query row, as (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries, a query is never its own
    neighbour.  Vectors gain one coordinate that makes the largest product the smallest distance.
    A kd-tree over projected points, fitted on about SAMPLE_ROWS rows, deals all rows to cells;
    crowded cells are split by a hash of the id.  A query first searches its own cell, then
    every cell whose box passes the chi-square test with the distance found there.

    Rows without id, and vectors that are null, zero, of another length than most, or hold null or
    non-finite values take no part.  Repeated ids count once.  Fewer than k candidates give fewer rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asked"))
              .where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0),
                                                              F.lit(False)))
              .withColumn("norm", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sizes = (usable.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"), F.max("norm").alias("top"))
             .orderBy(F.desc("n"), "d").head())
    if sizes is None:
        return empty
    dimensions, rows, top = sizes["d"], sizes["n"], sizes["top"]
    directions = np.random.default_rng(11).standard_normal((dimensions + 1, PROJECTED))
    limit = chi_square_quantile(CONFIDENCE, PROJECTED)

    @F.pandas_udf("array<double>")
    def project(vector: pd.Series, norm: pd.Series, asked: pd.Series) -> pd.Series:
        lift = np.sqrt(np.maximum(top - norm.to_numpy(), 0)) * ~asked.to_numpy()
        return pd.Series(list(np.column_stack([np.stack(vector.to_numpy()), lift]) @ directions))

    usable = usable.where(F.size("vector") == dimensions).dropDuplicates(["vec_id"])
    points = usable.withColumn("point", project("vector", "norm", F.lit(False)))
    share = min(1.0, SAMPLE_ROWS / rows)
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("point")
    depth = max(0, math.ceil(math.log2(rows / SHARD_ROWS)))
    fitted = sample.toPandas()["point"] if depth else []
    nodes = split_tree(np.stack(fitted.to_numpy()), depth) if len(fitted) else []

    @F.pandas_udf("bigint")
    def cell(point: pd.Series) -> pd.Series:
        return pd.Series(cell_of(np.stack(point.to_numpy()), nodes) if nodes else np.zeros(len(point), int))

    points = staged(points.withColumn("cell", cell("point")), "vector-points")
    edges = [f(F.get("point", F.lit(i))).alias(f"{n}{i}") for i in range(PROJECTED)
             for f, n in ((F.min, "low"), (F.max, "high"))]
    # One row per cell, about rows / SHARD_ROWS of them.
    boxes = points.groupBy("cell").agg(F.count("*").alias("n"), *edges).orderBy("cell").toPandas()
    low, high = (boxes[[f"{n}{i}" for i in range(PROJECTED)]].to_numpy(float) for n in ("low", "high"))
    cells, parts = boxes["cell"].to_numpy(), np.ceil(boxes["n"].to_numpy() / SHARD_ROWS).astype(int)
    blocks = max(1, math.ceil(points.where("asked").count() / QUERY_BLOCK))

    @F.pandas_udf("array<struct<cell: bigint, part: int>>")
    def shards_within(point: pd.Series, reach: pd.Series) -> pd.Series:
        near = box_distances(np.stack(point.to_numpy()), low, high) <= limit * reach.to_numpy()[:, None] * (1 + 1e-9)
        return pd.Series([[{"cell": int(cells[c]), "part": p} for c in np.flatnonzero(row) for p in range(parts[c])]
                          for row in near])

    queries = staged(
        points.where("asked").withColumn("point", project("vector", "norm", F.lit(True)))
        .select(F.col("vec_id").alias("query_id"), "vector", "point", "norm", F.col("cell").alias("home"),
                F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")), "vector-queries")
    size = F.element_at(F.map_from_arrays(F.array(*map(F.lit, cells.tolist())), F.array(*map(F.lit, parts.tolist()))),
                        F.col("cell"))
    shards = (points.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), size).cast("int"))
              .select("cell", "part", "vec_id", "vector", "point",
                      F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def search(rows_: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return search_shard(rows_, asked, k, top, limit)

    def visit(asked: DataFrame) -> DataFrame:
        key = ["cell", "part", "block"]
        return (shards.groupBy(*key).cogroup(asked.groupBy(*key))
                .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))

    at_home = queries.select("query_id", "vector", "point", "block", F.col("home").alias("cell"),
                             F.lit(float("inf")).alias("reach"))
    first = staged(visit(at_home.withColumn("part", F.explode(F.sequence(F.lit(0), size - 1)))), "home-neighbours")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = (first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k)
           .select("query_id", "score"))
    reach = F.coalesce(F.col("norm") + top - 2 * F.col("score"), F.lit(float("inf")))
    onward = (queries.join(kth, "query_id", "left").withColumn("reach", reach)
              .withColumn("shard", F.explode(shards_within("point", "reach")))
              .where("shard.cell != home")
              .select("query_id", "vector", "point", "block", "shard.cell", "reach", "shard.part"))
    return (first.union(visit(onward)).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
