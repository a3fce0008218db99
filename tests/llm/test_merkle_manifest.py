"""The manifest and its proofs, compared with a plain hash tree on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldwalk.llm import merkle_manifest
from fieldwalk.llm.merkle_manifest import dataset_manifest, folded, leaf_digest, siblings

SCHEMA = "doc_id bigint, text string, source string, leaf string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf the siblings before and after it at every level."""
    steps, nodes, width = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for i, step in enumerate(steps):
            place = i // width
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            step.append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        nodes, width = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], width * 16
    return nodes[0], steps


def plain_manifest(rows):
    groups = {}
    for doc_id, text, source in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest(field(doc_id), field(text)), doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda r: r[:3])]) for s in order]
    root, upper = plain_tree([top for top, _ in trees])
    out = []
    for source, (top, steps), rest in zip(order, trees, upper):
        for (_, _, leaf, doc_id), step in zip(sorted(groups[source], key=lambda r: r[:3]), steps):
            out.append((doc_id, leaf, top, root, "".join(b + a for b, a in step + rest)))
    return out


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, block_levels):
    """With small blocks the trees are rolled up several times over."""
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    rng = random.Random(1)
    # One source holds most rows; others hold one row, exactly one run, or one row more.
    rows = [(i, f"text {i} é", "hot") for i in range(700)] + [(1000 + i, None, None) for i in range(17)]
    rows += [(2000 + i, "", "B") for i in range(16)] + [(3000, "one", "a"), (None, "no id", "a"), (5, "again", "é")]
    rows += [(4000, "twice", "a")] * 2 + [(5000 + i, "x", f"s{i}") for i in range(20)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = dataset_manifest(docs, ["doc_id", "text"], "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("proof")))
    assert by_id(map(tuple, got.collect())) == by_id(plain_manifest(rows))


def test_proofs_expose_changed_rows(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "s", None, None) for i in range(300)], SCHEMA)
    changed = docs.withColumn("claimed", leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") % 3 == 0, F.lower("text"))
                                                     .otherwise(F.col("text"))))
    proofs = dataset_manifest(changed, ["doc_id", "text"], "source", "doc_id", ["doc_id", "claimed"])
    rows = proofs.select("doc_id", (folded(F.col("proof"), F.col("claimed")) == F.col("root")).alias("genuine")).collect()
    assert len(rows) == 300 and all(r.genuine == (r.doc_id % 3 != 0) for r in rows)


def test_single_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", "s", None, None)], SCHEMA)
    row = dataset_manifest(one, ["doc_id", "text"], "source", "doc_id").head()
    assert row.leaf == row.subroot == row.root == digest("1:1", "1:a") and row.proof == []
    assert dataset_manifest(one.limit(0), ["doc_id", "text"], "source", "doc_id").count() == 0
