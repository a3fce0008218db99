"""Near-duplicate documents by an inverted join over MinHash signature coordinates."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.llm.components import connected_components
from fieldwalk.llm.shingles import shingle_set, signature
from fieldwalk.llm.texts import staged

#: Coordinates of a signature, and how many must agree before two full sets are compared.
#: Texts of similarity 0.8 agree on 25.6 of 32 on average and on fewer than 14 about once in
#: a million pairs.
COORDINATES = 32
MATCHES = 14
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _summaries(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.pandas_udf("n_shingles bigint, digest binary, signature array<bigint>")
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, shingle_words)
            rows.append((len(shingles), hashlib.md5(shingles.tobytes()).digest(),
                         signature(shingles, COORDINATES)))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])

    return docs.select("doc_id", summary(F.coalesce("text", F.lit(""))).alias("s")).select("doc_id", "s.*")


def _prefix_postings(classes: DataFrame) -> DataFrame:
    """Post each text under its rarest coordinate values, as (value, id, weight).

    Two texts that agree on MATCHES coordinates also share one of the COORDINATES - MATCHES + 1
    values that are rarest for either of them, so the long lists of common values are skipped.
    ``weight`` counts how often other texts have the same values: within a group of near copies it is
    largest for the text from which the others differ least.
    """
    values = classes.select("id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (values.join(shared, "value").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"),
                   F.sum("n").alias("weight")))
    # Values that no other text has are the rarest and take up the first places.
    places = F.size("common") - (MATCHES - 1)
    return (ranked.where(places > 0)
            .select("id", "weight", F.explode(F.slice("common", F.lit(1), places)).alias("v"))
            .select(F.col("v.value").alias("value"), "id", "weight"))


def _alike(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures agree on enough coordinates."""
    signatures = classes.select("id", "signature")
    joined = (pairs.join(signatures.toDF("b", "signature_b"), "b")
              .join(signatures.toDF("a", "signature_a"), "a"))
    return joined.where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b")


def _shingle_sets(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, items): the full shingle sets of the chosen documents."""
    @F.pandas_udf("array<bigint>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, shingle_words).view("int64") for text in texts])

    return (docs.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
            .select(F.col("doc_id").alias("id"), full_set("text").alias("items")).dropDuplicates(["id"]))


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, common, union): sizes of the full sets' intersection and union."""
    common = F.size(F.array_intersect("items_a", "items_b")).cast("bigint")
    joined = pairs.join(sets.toDF("b", "items_b"), "b").join(sets.toDF("a", "items_a"), "a")
    return (joined.select("a", "b", common.alias("common"), (F.size("items_a") + F.size("items_b")).alias("both"))
            .select("a", "b", "common", (F.col("both") - F.col("common")).alias("union")))


def _linked(distances: DataFrame, percent: int) -> DataFrame:
    return distances.where(100 * F.col("common") >= percent * F.col("union")).select("a", "b")


def _deviations(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What each member (leader, id) has and its leader lacks, or the other way round.

    Adds ``items`` and, in units of 1 / (2 * (100 + percent)) items, ``excess``: two members are linked just
    when their deviations share (excess_a + excess_b) items or more.  ``need`` is the least number of shared
    items with any member of another component; it is never below 1, as one of the two has no link to the leader.
    """
    deviation = F.concat(F.array_except("items_id", "items_leader"), F.array_except("items_leader", "items_id"))
    slack = F.col("size_leader") * (100 - percent)
    partner = F.when(F.col("excess") <= slack, slack + 1).otherwise(-slack)
    return (members.join(sets.toDF("id", "items_id"), "id").join(sets.toDF("leader", "items_leader"), "leader")
            .select(*members.columns, F.size("items_id").cast("bigint").alias("size"),
                    F.size("items_leader").cast("bigint").alias("size_leader"), deviation.alias("items"))
            .withColumn("excess", F.size("items") * (100 + percent) - F.col("size") * (100 - percent))
            .withColumn("need", F.ceil((F.col("excess") + partner) / (2 * (100 + percent))).cast("int"))
            .drop("size", "size_leader"))


def _pairs_apart(spokes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members (a, b) of one leader that are in different components and may be linked all the same.

    Near copies of one text have nearly all shingles in common, so they are told apart by their deviations
    from the leader: linked members of different components share some.  Members are posted under their
    rarest deviations only, as many as it takes to meet every partner, and a meeting counts only if the
    deviations after it can still make up a link.
    """
    members = spokes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("leader", "component").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("leader").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    apart = staged(_deviations(members.join(main, "leader"), sets, percent), "apart")
    items = apart.select("leader", "id", F.explode("items").alias("item"))
    shared = items.groupBy("leader", "item").agg(F.count("*").alias("n")).where("n > 1")
    common = (items.join(shared, ["leader", "item"]).groupBy("leader", "id")
              .agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("common")))
    # Deviations that no other member has are the rarest and take up the first places.
    places = F.size("common") - F.col("need") + 1
    posted = staged(apart.drop("items").join(common, ["leader", "id"]).where(places > 0)
                    .select("leader", "id", "component", "main", "excess", F.size("common").alias("n"),
                            F.posexplode(F.slice("common", F.lit(1), places)).alias("place", "c"))
                    .select("leader", F.col("c.item").alias("item"), "id", "component", "main", "excess",
                            (F.col("n") - F.col("place")).alias("ahead")), "deviations")
    outside = posted.where("component != main").select(
        "leader", "item", F.col("id").alias("a"), F.col("component").alias("component_a"),
        F.col("excess").alias("excess_a"), F.col("ahead").alias("ahead_a"))
    return (outside.join(posted, ["leader", "item"])
            .where((F.col("component_a") != F.col("component"))
                   & (2 * (100 + percent) * F.least("ahead_a", "ahead") >= F.col("excess_a") + F.col("excess")))
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def link_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns (doc_id, n_shingles, component_id, kept), one row per row of ``docs``; component_id
    is the smallest id reachable over links, kept marks that document.  Texts with equal sets
    form one class and are compared once.  Members of a value list are compared with its most typical
    text, and only members that this leaves in different components with each other, where they deviate from
    it alike: a large group of near copies never yields all its pairs.

    Null and empty texts have no shingles and link with nothing.  A row without an id is reported
    with a null component and kept.  Rows that repeat an id count as one document, the row with the
    smallest content digest speaks for it.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    repeated = staged(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1"),
                      "repeated-ids")
    if not repeated.isEmpty():
        digest = F.md5(F.coalesce("text", F.lit("")))
        speaking = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by("text", digest).alias("text"))
        once = staged(docs.join(repeated, docs["doc_id"] == repeated["doc_id"], "left_anti").unionByName(speaking), "one-text-each")
        linked = link_near_duplicates(once, shingle_words, percent)
        times = F.explode(F.array_repeat(F.lit(0), F.coalesce("n", F.lit(1)).cast("int")))
        return (linked.join(repeated, "doc_id", "left").withColumn("time", times)
                .select(*linked.columns))
    summaries = staged(_summaries(docs, shingle_words), "summaries")
    classes = staged(summaries.where("doc_id is not null and n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    postings = staged(_prefix_postings(classes), "postings")
    lists = staged(postings.groupBy("value").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"),
                                                 F.count("*").alias("n")).where("n > 1"), "lists")
    sets = staged(_shingle_sets(postings.join(lists, "value"), docs, shingle_words), "shingle-sets")

    spokes = postings.join(lists, "value").where("id != leader").select("value", "leader", "id")
    to_leader = spokes.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = staged(_linked(_distances(to_leader, sets), percent), "links")
    groups = connected_components(links)
    apart = _pairs_apart(spokes.select("leader", "id").distinct(), groups, sets, percent)
    more = staged(_linked(_distances(_alike(apart, classes), sets), percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    class_groups = (classes.join(groups, "id", "left")
                    .select("digest", F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (summaries.join(class_groups, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
