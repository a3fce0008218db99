"""Best-first search over a tree of pages that follows the density of the data.

Rows are range-sorted along a Hilbert curve and cut into pages of 64; sixty-four pages make a
page of the next level, and so on up to one root per group.  A parent knows for each child a centre,
a radius, the number of rows and the highest value in it, so a search can tell how good anything inside
could be at best.  A dense district simply has more, smaller pages: nothing depends on a fixed cell size.

A search runs for all queries at once.  Every round joins the pages that the queries asked for, and
each query, looking at what it has opened so far, either settles its answer or names the pages that
could still change it.  What a query reads depends on how hard its question is, not on how many rows
lie around it.

A page is one row whose children are packed as a NumPy record array, and so is what a query has opened.
Between rounds the queries lie in the checkpoint folder, only for as long as the next round needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.functions import grid
from fieldwalk.functions.geo import EARTH_RADIUS_M
from fieldwalk.session import cut_lineage, remove_work_path, work_path

#: Rows per page, and children per parent, as powers of two.
PAGE_BITS, FAN_BITS = 6, 6
#: Wanted pages up to which they are sent to the tasks that hold the tree.
BROADCAST_WANTED = 200_000
#: Wanted pages per task of a round, so that a round with few open queries has few tasks.
PAGES_PER_TASK = 1_000
#: Entries after which the queries of a batch are cut into parts.
ENTRIES_AT_ONCE = 50_000
#: Level of entries that are rows themselves; pages count from 0.
ROW = -1

#: A row, or a page that has not been opened; ``id`` is the row's id or the number of the page.
ENTRY = np.dtype([("level", "i1"), ("id", "i8"), ("lat", "f8"), ("lon", "f8"), ("radius", "f4"), ("value", "f8"),
                  ("rows", "i4")])
_LEVEL_BITS = 56  # where the level stands in the number of a page
_QUERY = ["q", "q_limit", "q_lat", "q_lon", "grp"]
_ASKED = "q bigint, q_limit double, q_lat double, q_lon double, grp string"
_STATE = f"{_ASKED}, entries binary, wanted array<bigint>"
_PAGE = "grp string, parent bigint, entries binary, lat double, lon double, radius double, value double, rows bigint"

#: From the query of each entry that was opened, the entries, the number of the query that each belongs to, and the
#: round: the rows chosen so far, those of a query in order, the entries whose pages are wanted, and all entries that
#: may still matter.
ChooseAll = Callable[[dict, dict, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: From the entries of many opened pages, the query of each entry and the places where pages begin: which entries
#: may matter, whatever else their query opens.
Useful = Callable[[dict, dict, np.ndarray], np.ndarray]


def metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """``geo.haversine_m`` for arrays."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    half_lat, half_lon = np.sin((p2 - p1) / 2), np.sin((np.radians(lon2) - np.radians(lon1)) / 2)
    a = np.clip(half_lat * half_lat + np.cos(p1) * np.cos(p2) * (half_lon * half_lon), 0.0, 1.0)
    return EARTH_RADIUS_M * (2.0 * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a)))


def _whole(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted batches cut so that all rows with the same keys lie in one, and where these runs start."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        new = np.zeros(len(batch), bool)
        for key in keys:
            values = batch[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
            new[0] |= bool(held) and held[-1][key].iloc[-1] != values[0]
        starts = np.flatnonzero(new)
        if len(starts):
            yield _runs(pd.concat([*held, batch.iloc[:starts[-1]]], ignore_index=True), keys)
            held, batch = [], batch.iloc[starts[-1]:]
        held.append(batch)
    if held:
        yield _runs(pd.concat(held, ignore_index=True), keys)


def _runs(frame: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    new = np.ones(len(frame), bool)
    new[1:] = np.any([frame[key].to_numpy()[1:] != frame[key].to_numpy()[:-1] for key in keys], axis=0)
    return frame, np.flatnonzero(new)


@dataclass
class PageTree:
    pages: DataFrame  # grp, page, entries
    top: int          # level of the roots
    upper: DataFrame  # the few pages above those that hold rows


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per page (grp, parent) with its packed children and what its own parent must know."""
    for frame, starts in _whole(batches, ["grp", "parent"]):
        entries = np.empty(len(frame), ENTRY)
        for name in ENTRY.names:
            entries[name] = frame[name].to_numpy()
        # Rounding must not make a page smaller than it is.
        entries["radius"] = np.where(frame["level"] == ROW, 0, np.nextafter(entries["radius"], np.float32(np.inf)))
        sizes = np.diff([*starts, len(frame)])
        lat, lon = (np.add.reduceat(entries[c], starts) / sizes for c in ("lat", "lon"))
        reach = metres(np.repeat(lat, sizes), np.repeat(lon, sizes), entries["lat"], entries["lon"]) + entries["radius"]
        yield pd.DataFrame({
            "grp": frame["grp"].to_numpy()[starts], "parent": frame["parent"].to_numpy()[starts],
            "entries": [entries[at:at + size].tobytes() for at, size in zip(starts, sizes)], "lat": lat, "lon": lon,
            "radius": np.maximum.reduceat(reach, starts), "value": np.maximum.reduceat(entries["value"], starts),
            "rows": np.minimum(np.add.reduceat(entries["rows"].astype("i8"), starts), np.iinfo("i4").max)})


def build_tree(rows: DataFrame) -> PageTree:
    """A tree over rows (grp, id, lat, lon, value), none of them null.

    Thin out rows that share a position first: a page cannot be narrower than one point.
    """
    order = ["grp", "curve", "id"]
    # Stored first, as a range partitioning reads its input twice.
    placed = (cut_lineage(rows.withColumn("curve", grid.curve_place("lat", "lon"))).repartitionByRange(*order)
              .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    pages = cut_lineage(placed.select(
        "grp", F.shiftright("at", PAGE_BITS).alias("parent"), F.lit(ROW).alias("level"), "id", "lat", "lon",
        F.lit(0.0).alias("radius"), "value", F.lit(1).alias("rows")).mapInPandas(_pack, _PAGE))
    # Partition number and place in it, without the unused bits between them.
    unused = 33 - PAGE_BITS
    part, place = F.shiftright("parent", unused), F.col("parent").bitwiseAND((1 << unused) - 1)
    ends = pages.agg(F.max(part).alias("part"), F.max(place).alias("place")).first()
    bits = int(ends["place"] or 0).bit_length()
    pages = pages.withColumn("parent", F.shiftleft(part, bits) + place)
    top, last, levels = 0, ((int(ends["part"] or 0) + 1) << bits) - 1, []
    while True:
        number = F.lit(top << _LEVEL_BITS) + F.col("parent")
        levels.append(pages.select("grp", number.alias("page"), "entries"))
        if not last:
            break
        pages = cut_lineage(
            pages.select("grp", F.shiftright("parent", FAN_BITS).alias("parent"), F.lit(top).alias("level"),
                         number.alias("id"), "lat", "lon", "radius", "value", "rows")
            .repartition("grp", "parent").sortWithinPartitions("grp", "parent").mapInPandas(_pack, _PAGE))
        top, last = top + 1, last >> FAN_BITS
    upper = reduce(DataFrame.union, levels[1:], levels[0].limit(0))
    shuffles = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree = cut_lineage(levels[0].union(upper).repartition(shuffles, "grp", "page"))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return PageTree(tree, top, cut_lineage(upper.repartition(min(cores, shuffles), "grp", "page")) if top else tree)


def _unpacked(packed: bytes) -> tuple[np.ndarray, dict]:
    entries = np.frombuffer(packed, ENTRY)
    return entries, {name: np.ascontiguousarray(entries[name]) for name in ENTRY.names}


def _narrow(useful: Useful) -> Callable:
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            sizes = frame["entries"].str.len().to_numpy(int) // ENTRY.itemsize
            entries, columns = _unpacked(b"".join(frame["entries"]))
            ends = np.cumsum(sizes)
            keep = useful({c: np.repeat(frame[c].to_numpy(), sizes) for c in _QUERY[:4]}, columns, ends - sizes)
            cuts = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
            entries = entries[keep]
            kept = [entries[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:])]
            yield frame.assign(entries=kept)
    return step


def first_of_each(entries: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """The first n of each query's ``entries``, which are sorted by query."""
    starts = np.flatnonzero(np.diff(of[entries], prepend=-1))
    return entries[np.arange(len(entries)) - np.repeat(starts, np.diff([*starts, len(entries)])) < n]


def in_parts(choose: ChooseAll) -> ChooseAll:
    """``choose`` for some queries after others, so that its arrays stay small."""
    def choose_all(query: dict, e: dict, of: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        starts = starts[np.diff(starts // ENTRIES_AT_ONCE, prepend=-1) > 0]
        found = [[np.empty(0, int)] * 3]
        for start, stop in zip(starts, [*starts[1:], len(of)]):
            own = choose(*({c: v[start:stop] for c, v in part.items()} for part in (query, e)), of[start:stop], turn)
            found.append([start + part for part in own])
        return tuple(map(np.concatenate, zip(*found)))

    return choose_all


def _round(choose: ChooseAll, turn: int) -> Callable:
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in _whole(batches, ["q", "q_limit"]):
            sizes = frame["entries"].str.len().to_numpy(int) // ENTRY.itemsize
            entries, columns = _unpacked(b"".join(frame["entries"]))
            asked = frame.iloc[starts][_QUERY]
            of = np.repeat(np.repeat(np.arange(len(starts)), np.diff([*starts, len(frame)])), sizes)
            chosen, wanted, kept = choose({c: asked[c].to_numpy()[of] for c in _QUERY[:4]}, columns, of, turn)
            wanted = np.sort(wanted)
            pages = np.bincount(of[wanted], minlength=len(asked))
            carried = np.zeros(len(of), bool)
            carried[kept] = True
            carried[wanted] = False
            left = np.concatenate([np.flatnonzero(carried & (pages > 0)[of]), chosen[pages[of[chosen]] == 0]])
            left = left[np.argsort(of[left], kind="stable")]
            ends, page_ends = np.cumsum(np.bincount(of[left], minlength=len(asked))), np.cumsum(pages)
            entries, numbers = entries[left], columns["id"][wanted]
            yield asked.assign(entries=[entries[i:j].tobytes() for i, j in zip([0, *ends], ends)],
                               wanted=[numbers[i:j] for i, j in zip([0, *page_ends], page_ends)])
    return step


def _answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        found = [np.frombuffer(packed, ENTRY) for packed in frame["entries"]]
        sizes = [len(entries) for entries in found]
        rows = np.concatenate([np.empty(0, ENTRY), *found])
        yield frame[_QUERY].loc[frame.index.repeat(sizes)].assign(
            **{name: rows[name] for name in ("id", "lat", "lon", "value")},
            place=np.concatenate([np.empty(0, int), *map(np.arange, sizes)]))


def _stored(spark: SparkSession, state: DataFrame) -> tuple[str, DataFrame]:
    """``state`` written to a folder of its own, settled queries apart from the others."""
    path = work_path(spark, "search")
    state.withColumn("settled", F.size("wanted") == 0).write.partitionBy("settled").parquet(path)
    return path, spark.read.schema(f"{_STATE}, settled boolean").parquet(path)


def search(tree: PageTree, queries: DataFrame, choose: ChooseAll, useful: Useful) -> DataFrame:
    """The rows that ``choose`` settles on for each query, ``place`` telling their order from 0.

    ``queries`` has q, q_limit, q_lat, q_lon and grp; (q, q_limit) is distinct.  Returns these with id, lat,
    lon, value and place.  A query whose group has no rows, or that finds nothing, has no row.
    """
    spark = queries.sparkSession
    shuffles, cores = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    root = F.array(F.lit(tree.top << _LEVEL_BITS))
    path, state = _stored(spark, queries.select(*_QUERY, F.lit(b"").alias("entries"), root.alias("wanted")))
    settled, turn = None, 0
    while True:
        open_ones = state.where(~F.col("settled"))
        pages = open_ones.agg(F.sum(F.size("wanted"))).first()[0] or 0
        if settled is not None and not pages:
            return settled.select(*_QUERY, "entries").mapInPandas(
                _answers, f"{_ASKED}, id bigint, lat double, lon double, value double, place int")
        wanted = open_ones.select(*_QUERY, F.explode("wanted").alias("page"))
        # Queries go down one level a round at most, so the first rounds need not read the pages that hold rows.
        level = tree.upper if turn < tree.top else tree.pages
        fresh = (level.join(F.broadcast(wanted) if pages <= BROADCAST_WANTED else wanted, ["grp", "page"])
                 .select(*_QUERY, "entries").mapInPandas(_narrow(useful), f"{_ASKED}, entries binary"))
        opened = fresh.union(open_ones.where(F.length("entries") > 0).select(*_QUERY, "entries"))
        last, turn = path, turn + 1
        tasks = min(shuffles, max(cores, pages // PAGES_PER_TASK))
        path, state = _stored(spark, opened.repartition(tasks, "q", "q_limit").sortWithinPartitions("q", "q_limit")
                              .mapInPandas(_round(choose, turn), _STATE))
        remove_work_path(spark, f"{last}/settled=false")
        chosen = state.where("settled")
        settled = chosen if settled is None else settled.union(chosen)
