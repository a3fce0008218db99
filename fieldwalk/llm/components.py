"""Connected components of links that are themselves a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.texts import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round takes the smallest label among neighbours and then the label of that label, so
    long chains shorten by half.  Labels are written to shared storage after every round.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("step"))
        target = labels.select(F.col("id").alias("step"), F.col("component").alias("beyond"))
        after = staged(lower.join(target, "step").select(
            "id", F.least("step", "beyond").alias("component"), "before"), "labels")
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels
