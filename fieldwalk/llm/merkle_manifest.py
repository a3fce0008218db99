"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows are leaves of one tree per group (for documents: per source), with sixteen children to a
node; the groups' roots are leaves of a last tree, whose root vouches for the whole dataset.  A
proof names the other children at each level up to that root, so that a single row can be checked
without reading any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwalk.llm.texts import staged

FAN_OUT = 16
#: Levels that are nested into one row: blocks of 16^3 = 4096 leaves.
BLOCK_LEVELS = 3
DIGEST_CHARS = 64
PATH = "array<struct<run: string, place: int>>"


def field(value: Column) -> Column:
    """A value so written that neighbouring fields cannot run into each other; null differs from any text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their rank within ``tree`` and the tree's ``size``, without a task that sees a whole tree.

    Rows are range-sorted and numbered as they lie; one small row per sorted range and tree says
    how many rows of that tree came before.
    """
    ordered = ["tree_order", *order]
    placed = staged(rows.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("at", 33)), "merkle-leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    offsets = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return (placed.join(offsets, ["tree", "part"])
            .withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift", "tree_order"))


def _nested(leaves: DataFrame) -> DataFrame:
    """Blocks of leaves (tree, size, rank, digest, body), each rolled up into one row.

    The digits of a rank are grouped away from the last to the first; every step keeps its
    children as an array of structs and adds the run of their digests and the digest above them.
    A level of a tree that is down to one node passes it on unhashed.
    """
    digits = [F.shiftright("rank", 4 * i).bitwiseAND(FAN_OUT - 1).cast("int").alias(f"d{i}")
              for i in range(BLOCK_LEVELS)]
    keys = ["tree", "size", "block"]
    nodes = (leaves.select("tree", "size", F.shiftright("rank", 4 * BLOCK_LEVELS).alias("block"), *digits,
                           "digest", "body").repartition("tree", "size", "block"))
    for level in range(BLOCK_LEVELS):
        above = [f"d{i}" for i in range(level + 1, BLOCK_LEVELS)]
        child = F.struct(F.col(f"d{level}").alias("place"), "digest", "body")
        nodes = (nodes.groupBy(*keys, *above).agg(F.sort_array(F.collect_list(child)).alias("children"))
                 .withColumn("run", F.array_join("children.digest", ""))
                 .withColumn("hashed", F.col("size") > F.lit(FAN_OUT ** level).cast("bigint"))
                 .select(*keys, *above, F.when(F.col("hashed"), F.sha2("run", 256))
                         .otherwise(F.col("children")[0]["digest"]).alias("digest"),
                         F.struct(F.when(F.col("hashed"), F.col("run")).alias("run"), "children").alias("body")))
    return nodes


def _unnested(blocks: DataFrame) -> DataFrame:
    """The leaves of blocks (tree, digest, body, path, top), each with its ``path`` up to the top."""
    rows = blocks
    for _ in range(BLOCK_LEVELS):
        rows = (rows.select("tree", "path", "top", "body.run", F.explode("body.children").alias("child"))
                .select("tree", "top", "child.digest", "child.body",
                        F.when(F.col("run").isNull(), F.col("path")).otherwise(
                            F.concat(F.array(F.struct("run", "child.place")).cast(PATH), F.col("path"))).alias("path")))
    return rows


def _paths(leaves: DataFrame) -> DataFrame:
    """(tree, rank, digest, body, path, top) for every leaf: its way up to the top of its tree.

    Trees larger than a block are rolled up again over the blocks' digests.
    """
    blocks = staged(_nested(leaves), "merkle-blocks")
    return _unnested(_with_paths(blocks))


def _with_paths(blocks: DataFrame) -> DataFrame:
    """Adds to each block the path from its digest to the top of its tree."""
    if blocks.where("block > 0").isEmpty():
        return blocks.select("tree", "block", "digest", "body", F.array().cast(PATH).alias("path"),
                             F.col("digest").alias("top"))
    per_block = F.lit(FAN_OUT ** BLOCK_LEVELS)
    upper = _paths(blocks.select("tree", F.ceil(F.col("size") / per_block).alias("size"), F.col("block").alias("rank"),
                                 "digest", F.col("block").alias("body")))
    return (blocks.select("tree", "block", "digest", "body")
            .join(upper.select("tree", F.col("body").alias("block"), "path", "top"), ["tree", "block"]))


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, order: str,
                     carried: list[str] | None = None) -> DataFrame:
    """One row per row of ``rows``: its leaf, its group's root, the dataset's root, and its proof.

    ``columns`` are covered by the leaf's digest, in this order.  Leaves of a ``group`` ascend by
    ``order``; groups ascend by their value, null first.  Returns the ``carried`` columns, leaf,
    subroot, root and ``proof``, an array of (run, place): at each level the digests of the
    whole run of siblings and the place of the row's own among them.

    Null values have a digest of their own, and null is a group like any other.  Rows that tie in
    ``order`` ascend by leaf digest, so repeated rows are leaves each and their order is
    immaterial.  Without rows there is no manifest: the result is empty.  Columns that are not named
    play no part.
    """
    carried = carried if carried is not None else [order]
    leaves = staged(rows.select(field(F.col(group)).alias("tree"), F.col(group).alias("tree_order"),
                                F.col(order).alias("row_order"), leaf_digest(*map(F.col, columns)).alias("digest"),
                                F.struct(*carried).alias("body")), "merkle-digests")
    names = leaves.select("tree", "tree_order").distinct()
    ranked = _ranked(leaves, ["row_order", "digest"]).drop("row_order")
    blocks = staged(_with_paths(staged(_nested(ranked), "merkle-blocks")), "merkle-groups")
    groups = blocks.where("block = 0").select("tree", "top").join(names, "tree").select(
        F.lit("").alias("tree"), "tree_order", F.col("top").alias("digest"), F.col("tree").alias("body"))
    roots = _paths(_ranked(groups, [])).select(
        F.col("body").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    whole = blocks.join(roots, "tree").select(
        F.struct("tree", F.col("top").alias("subroot"), "root").alias("tree"), "body",
        F.concat("path", "rest").alias("path"), "top")
    return _unnested(whole).select("body.*", F.col("digest").alias("leaf"), "tree.subroot", "tree.root",
                                   F.col("path").alias("proof"))


def _before(step: Column) -> Column:
    return F.substring(step["run"], F.lit(1), step["place"] * DIGEST_CHARS)


def _after(step: Column) -> Column:
    return F.substring(step["run"], (step["place"] + 1) * DIGEST_CHARS + 1, F.length(step["run"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof as one text, level by level from the leaf, left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(_before(s), _after(s))), "")


def folded(proof: Column, leaf: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings in ``proof``; equal to the root if the row is genuine."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(_before(s), digest, _after(s)), 256))
