"""Exact nearest-neighbour search on the sphere, with no distance cap.

Candidates lie in a page tree (``page_tree``), whose pages are small where candidates are dense.  A
query opens the pages that could hold something nearer than what it has seen, until none could.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwalk.functions.geo import haversine_m, is_missing
from fieldwalk.operators.page_tree import ROW, ChooseAll, Useful, build_tree, first_of_each, metres, search
from fieldwalk.session import cut_lineage

#: Pages that a query asks for at once, the nearest first; after some rounds twice as many in each further one.
PAGES_AT_ONCE = 3
EAGER_AFTER = 4
#: Nearest rows found up to which they are sent to the tasks that read the candidates.
BROADCAST_FOUND = 200_000


def _within(away: np.ndarray, e: dict, of: np.ndarray, k: int) -> np.ndarray:
    """For each entry, a distance within which its query has k rows for certain, some perhaps in pages not opened yet."""
    most = away + e["radius"]
    order = np.lexsort((most, of))
    total = np.cumsum(e["rows"][order], dtype="i8")
    first = np.flatnonzero(np.diff(of, prepend=-1))
    before = (total - e["rows"][order])[first]
    enough = order[total - np.repeat(before, np.diff([*first, len(of)])) >= k]
    reach = np.full(of[-1] + 1 if len(of) else 0, np.inf)
    queries, nearest_first = np.unique(of[enough], return_index=True)
    reach[queries] = most[enough[nearest_first]]
    return reach[of]


def k_nearest(k: int) -> tuple[ChooseAll, Useful]:
    """The k nearest rows by distance, id, latitude and longitude, and the pages that could hold a nearer one."""
    def measure(query: dict, e: dict, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        away = metres(query["q_lat"], query["q_lon"], e["lat"], e["lon"])
        # Rounding must not close a page that holds the nearest row.
        least = (away - e["radius"]) * (1 - 1e-9) - 1e-3
        return away, least, least <= _within(away, e, of, k)

    def choose(query: dict, e: dict, of: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        away, least, near = measure(query, e, of)
        rows, pages = np.flatnonzero(near & (e["level"] == ROW)), np.flatnonzero(near & (e["level"] != ROW))
        rows = rows[np.lexsort((e["lon"][rows], e["lat"][rows], e["id"][rows], away[rows], of[rows]))]
        nearest_first = pages[np.lexsort((away[pages], np.maximum(least[pages], 0), of[pages]))]
        best = first_of_each(rows, of, k)
        at_once = PAGES_AT_ONCE << min(max(turn - EAGER_AFTER, 0), 20)
        return best, first_of_each(nearest_first, of, at_once), np.concatenate([best, pages])

    def useful(query: dict, e: dict, starts: np.ndarray) -> np.ndarray:
        return measure(query, e, np.repeat(np.arange(len(starts)), np.diff([*starts, len(e["id"])])))[2]

    return choose, useful


def nearest(queries: DataFrame, candidates: DataFrame, *, key: str, lat: str, lon: str,
            cand_id: str, cand_lat: str, cand_lon: str, payload: str | None = None) -> DataFrame:
    """For every query row with both coordinates, its nearest candidate.

    Ties in distance go to the lower ``cand_id``, then lower latitude and longitude.  Returns ``key``,
    ``cand_id``, ``cand_lat``, ``cand_lon``, the text column ``payload`` if named, and ``distance_m``.  Query
    rows without coordinates, or with no candidate at all, get no row.  Candidates without id or both
    coordinates are never chosen.
    """
    known = candidates.where(F.col(cand_id).isNotNull() & ~is_missing(cand_lat) & ~is_missing(cand_lon)).select(
        F.col(cand_id).alias("id"), F.col(cand_lat).alias("lat"), F.col(cand_lon).alias("lon"),
        *([F.col(payload).alias("tag")] if payload else []))
    first = known.groupBy("lat", "lon").agg(F.min("id").alias("id")).select(
        F.lit("").alias("grp"), "id", "lat", "lon", F.lit(0.0).alias("value"))
    asked = queries.where(~is_missing(lat) & ~is_missing(lon)).select(
        F.col(key).alias("q"), F.lit(0.0).alias("q_limit"), F.col(lat).alias("q_lat"), F.col(lon).alias("q_lon"),
        F.lit("").alias("grp"))
    found = search(build_tree(first), asked, *k_nearest(1)).select("q", "q_lat", "q_lon", "id", "lat", "lon")
    if payload:
        found = cut_lineage(found)
        places = found.select("id", "lat", "lon").distinct()
        tags = (known.join(F.broadcast(places) if found.count() <= BROADCAST_FOUND else places, ["id", "lat", "lon"])
                .groupBy("id", "lat", "lon").agg(F.min(F.struct("tag")).alias("least")))
        found = found.join(tags, ["id", "lat", "lon"]).withColumn("tag", F.col("least.tag"))
    return found.select(F.col("q").alias(key), F.col("id").alias(cand_id), F.col("lat").alias(cand_lat),
                        F.col("lon").alias(cand_lon), *([F.col("tag").alias(payload)] if payload else []),
                        haversine_m("q_lat", "q_lon", "lat", "lon").alias("distance_m"))
