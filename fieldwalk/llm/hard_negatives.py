"""Hard negatives: rows of another label that lie almost as close to an anchor as its positives.

Vectors are cut in two halves, and each half is coded by its nearest centre of a small codebook; the
pairs of codes are the cells of an inverted multi-index.  A row's inner product with an anchor is at
most the sum over both halves of the centre's product and the anchor's length times the code's
radius.  An anchor visits cells from the highest such bound down, merging the two sorted half lists
with a heap, and stops where the bound proves that no cell left can change its answer.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwalk.llm.texts import staged

#: Components are multiplied by this and rounded down, so that scores are integers.
SCALE = 256
#: Rows on which the codebooks are fitted; all rows are coded.
SAMPLE_ROWS = 20_000
#: Rows per cell on average, rows per task, and anchors that share one copy of a task's rows.
CELL_ROWS, SHARD_ROWS, ANCHOR_BLOCK = 512, 16_384, 100_000
MAX_CODES = 256
#: Rows that an anchor sees before the scores found decide which cells it must still visit.
FIRST_ROWS = 4_096
FOUND = "anchor_id bigint, window int, vec_id bigint, score bigint"


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of a k-means clustering; the same for the same points."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        code, _ = nearest_centre(points, centres)
        sizes = np.bincount(code, minlength=len(centres))
        for c in np.flatnonzero(sizes):
            centres[c] = points[code == c].mean(axis=0)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each point and its distance to that centre."""
    code = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return code, np.sqrt(((points - centres[code]) ** 2).sum(axis=1))


@dataclass
class MultiIndex:
    centres: list[np.ndarray]  # one codebook per half
    radii: list[np.ndarray]    # farthest row of each code
    rows: np.ndarray           # rows per cell; a cell is first code * codes + second code
    shard: np.ndarray          # first shard of each cell
    parts: np.ndarray          # shards over which a crowded cell is dealt

    def bounds(self, anchor: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Highest and lowest half scores that rows of each code can have."""
        cut = self.centres[0].shape[1]
        halves = (anchor[:cut], anchor[cut:])
        middle = [c @ h for c, h in zip(self.centres, halves)]
        slack = [r * math.sqrt(h @ h) * (1 + 1e-9) + 1e-3 for r, h in zip(self.radii, halves)]
        return [m + s for m, s in zip(middle, slack)], [m - s for m, s in zip(middle, slack)]

    def visits(self, anchor: np.ndarray, low: float, high: float, onward: bool) -> list[int]:
        """Filled cells that can hold scores from ``low`` to ``high``, highest bound first.

        The first visit ends after FIRST_ROWS rows; the ``onward`` one takes up there.
        """
        highest, lowest = self.bounds(anchor)
        cells, seen = [], 0
        for bound, first, second in pairs_by_sum(*highest):
            if bound < low:
                break
            cell = first * len(self.centres[1]) + second
            if not self.rows[cell] or lowest[0][first] + lowest[1][second] > high:
                continue
            if onward == (seen >= FIRST_ROWS):
                cells.append(cell)
            elif not onward:
                break
            seen += self.rows[cell]
        return cells


def pairs_by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of places in two lists, by descending sum of their values."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as doubles while all their products are exact in doubles, else as 64-bit integers."""
    values = _stacked(vectors)
    largest = np.abs(values).max(initial=0)
    return values if largest ** 2 * values.shape[1] < 2 ** 52 else values.astype(np.int64)


def best_in_windows(rows: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest scores, smaller ids first among equals, in each window of each anchor over its cells."""
    vectors, ids = _matrix(rows["vector"]), rows["vec_id"].to_numpy()
    labels, cells = rows["label"].to_numpy(), rows["cell"].to_numpy()
    out = []
    for start in range(0, len(asked), 256):
        block = asked.iloc[start:start + 256]
        scores = _matrix(block["vector"]) @ vectors.T
        for anchor, label, same, visited, windows, score in zip(block["vec_id"], block["label"], block["same"],
                                                                block["cells"], block["windows"], scores):
            able = np.flatnonzero(((labels == label) == same) & (ids != anchor) & np.isin(cells, visited))
            score = score[able]
            for window in windows:
                inside = np.flatnonzero((score >= window["low"]) & (score <= window["high"]))
                if len(inside) > k:
                    inside = inside[score[inside] >= np.partition(score[inside], -k)[-k]]
                order = np.lexsort((ids[able[inside]], -score[inside]))[:k]
                out += [(anchor, window["no"], ids[able[i]], int(score[i])) for i in inside[order]]
    return pd.DataFrame(out, columns=["anchor_id", "window", "vec_id", "score"])


def _build_index(rows: DataFrame, total: int) -> tuple[MultiIndex, DataFrame]:
    """Fit the codebooks on a sample, code all rows, and deal the cells to shards of bounded size."""
    share = min(1.0, SAMPLE_ROWS / total)
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000
    sample = rows.where(chosen).select("vector").toPandas()
    points = _stacked((sample if len(sample) else rows.limit(1).toPandas())["vector"])
    codes = min(MAX_CODES, len(points), math.ceil(math.sqrt(total / CELL_ROWS)))
    cut = points.shape[1] // 2
    centres = [fit_codebook(half, codes) for half in (points[:, :cut], points[:, cut:])]

    @F.pandas_udf("struct<a: int, b: int, far_a: double, far_b: double>")
    def code(vector: pd.Series) -> pd.DataFrame:
        values = _stacked(vector)
        (a, far_a), (b, far_b) = (nearest_centre(h, c) for h, c in zip((values[:, :cut], values[:, cut:]), centres))
        return pd.DataFrame({"a": a, "b": b, "far_a": far_a, "far_b": far_b})

    coded = staged(rows.withColumn("code", code("vector")), "coded-vectors")
    # At most MAX_CODES squared rows.
    filled = (coded.groupBy("code.a", "code.b").agg(F.count("*").alias("n"), F.max("code.far_a").alias("far_a"),
                                                   F.max("code.far_b").alias("far_b")).toPandas())
    radii = [np.zeros(codes), np.zeros(codes)]
    for half, radius in zip("ab", radii):
        np.maximum.at(radius, filled[half].to_numpy(int), filled[f"far_{half}"].to_numpy())
    sizes = np.zeros(codes * codes, np.int64)
    sizes[(filled["a"] * codes + filled["b"]).to_numpy(int)] = filled["n"]
    parts = np.maximum(1, -(-sizes // SHARD_ROWS))
    shard, at, held = np.zeros(len(sizes), np.int64), 0, 0
    for cell, size in enumerate(sizes):
        if held and held + size > SHARD_ROWS:
            at, held = at + 1, 0
        shard[cell], held = at, held + size
        if parts[cell] > 1:
            at, held = at + int(parts[cell]), 0
    index = MultiIndex(centres, radii, sizes, shard, parts)

    @F.pandas_udf("struct<cell: int, shard: bigint>")
    def place(a: pd.Series, b: pd.Series, spread: pd.Series) -> pd.DataFrame:
        cell = (a * codes + b).to_numpy()
        return pd.DataFrame({"cell": cell, "shard": shard[cell] + spread.to_numpy() % parts[cell]})

    placed = coded.withColumn("place", place("code.a", "code.b", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))))
    return index, placed.select("vec_id", "label", "vector", "place.cell", "place.shard")


def _search(rows: DataFrame, index: MultiIndex, requests: DataFrame, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the k best rows in every window of every request.

    A request is an anchor's vec_id, label and vector, ``same`` (rows of its own label or of others) and its
    windows (no, low, high).  The first visit gives a k-th score, which raises the lower end of the window
    for the second.
    """
    known = rows.sparkSession.sparkContext.broadcast(index)

    def visits(onward: bool) -> Column:
        @F.pandas_udf("array<struct<shard: bigint, cells: array<int>>>")
        def cells_to_visit(vector: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
            out = []
            for anchor, least, most in zip(_stacked(vector), low, high):
                by_shard: dict[int, list[int]] = {}
                for cell in known.value.visits(anchor, least, most, onward):
                    for part in range(known.value.parts[cell]):
                        by_shard.setdefault(int(known.value.shard[cell]) + part, []).append(cell)
                out.append([{"shard": s, "cells": c} for s, c in by_shard.items()])
            return pd.Series(out)
        return cells_to_visit("vector", F.array_min("windows.low"), F.array_max("windows.high"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for batch in batches:  # a shard's rows come first, then the anchors that visit it
            for at, part in batch.groupby(["shard", "block"], sort=False):
                if at != key:
                    key, held = at, []
                asked = part["windows"].notna()
                if not asked.all():
                    held.append(part[~asked])
                if asked.any() and held:
                    held = [pd.concat(held)]
                    yield best_in_windows(held[0], part[asked], k)

    def visit(asked: DataFrame, onward: bool) -> DataFrame:
        sent = staged(asked.withColumn("to", F.explode(visits(onward))).select(
            "vec_id", "label", "vector", "same", "windows", "to.cells", "to.shard"), "anchor-visits")
        blocks = sent.groupBy("shard").agg(F.ceil(F.count("*") / ANCHOR_BLOCK).alias("blocks"))
        anchors = sent.join(blocks, "shard").select(
            "shard", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"), F.lit(None).cast("int").alias("cell"),
            "vec_id", "label", "vector", "same", "windows", "cells")
        there = rows.join(blocks, "shard").select(
            "shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "cell", "vec_id",
            "label", "vector", F.lit(None).cast("boolean").alias("same"),
            F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"),
            F.lit(None).cast("array<int>").alias("cells"))
        return (there.union(anchors).repartition("shard", "block")
                .sortWithinPartitions("shard", "block", F.isnotnull("windows")).mapInPandas(scan, FOUND))

    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    first = staged(visit(requests, onward=False), "first-visits")
    kth = (best(first).where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id"))
           .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("kth")))
    raised = F.transform("windows", lambda w: F.struct(
        w["no"].alias("no"), F.greatest(w["low"], F.element_at("kth", w["no"]).cast("double")).alias("low"),
        w["high"].alias("high")))
    onward = requests.join(kth, "vec_id", "left").withColumn("windows", raised).drop("kth")
    return best(first.union(visit(onward, onward=True)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives as (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` selects the anchors.  An anchor's
    positives are the rows of its label with the highest scores.  For each positive, the negatives are the
    highest-scoring rows of other labels within ``band``, in per cent of the positive's score.  Scores are
    inner products of the vectors times 256, rounded down; equal scores rank by smaller id.  The result is
    exact.

    Rows without id, label or vector, with null or non-finite components, or of another length than most
    vectors take no part.  Of rows that repeat an id one counts.  Fewer rows than asked for give what there
    is; no rows give an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                            & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
              .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                      whole.alias("vector"), is_anchor.alias("anchor"))
              .groupBy("vec_id").agg(F.max(F.struct("label", "vector", "anchor")).alias("row"))
              .select("vec_id", "row.*"))
    usable = staged(usable, "usable-vectors")
    sizes = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").head()
    if sizes is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    usable = usable.where(F.size("vector") == sizes["d"])
    # Equal vectors of one label score alike everywhere: only the smallest ids among them can be chosen.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    distinct = (usable.select("vec_id", "label", "vector").withColumn("copy", F.row_number().over(copies))
                .where(F.col("copy") <= max(positives + 1, negatives)).drop("copy"))
    index, rows = _build_index(distinct, sizes["count"])
    rows = staged(rows, "indexed-vectors")
    window = "struct<no: int, low: double, high: double>"
    anchors = usable.where("anchor").drop("anchor")
    everything = F.array(F.struct(F.lit(0), F.lit(-math.inf), F.lit(math.inf)).cast(window))
    near = staged(_search(rows, index, anchors.select("*", F.lit(True).alias("same"), everything.alias("windows")),
                          positives).select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
                                            F.col("score").alias("positive_score")), "positives")
    # Whole scores s with band[0] * positive <= 100 * s <= band[1] * positive.
    bands = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("window"), F.ceil(F.col("positive_score") * band[0] / 100).cast("double"),
        F.floor(F.col("positive_score") * band[1] / 100).cast("double")).cast(window)).alias("windows"))
    found = _search(rows, index, anchors.join(bands, "vec_id").select(
        "vec_id", "label", "vector", F.lit(False).alias("same"), "windows"), negatives)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
