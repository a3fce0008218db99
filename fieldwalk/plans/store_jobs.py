"""Keeping the zoned dataset current as new prospect records are delivered.

Deliveries are merged batch by batch.  Per id the stored row is the
delivered row with the greatest ``updated_at`` seen so far, so a late older
version changes nothing and repeats collapse; ids of existing accounts are
never stored.  The zone is part of the stored row, so a prospect that moved
is stored under its new zone and no longer under the old one.

Every merge writes a new version of the dataset (partitioned by zone) and
then commits it (``sources.versioned``) with the time of its last delivery.
A later run, after a stop or after new deliveries, takes up the rows received
from that time on: more may have come at that very time, and merging a row twice
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.operators import prep, zoning
from fieldwalk.session import work_path
from fieldwalk.sources import tables
from fieldwalk.sources.tables import ZONED_PROSPECTS
from fieldwalk.sources.versioned import CommitLog
from fieldwalk.sources.zoned_store import read_zoned, write_zoned


def merge_batch(current: DataFrame | None, batch_zoned: DataFrame) -> DataFrame:
    """The stored table after merging one zoned batch: latest version per id."""
    cols = [f.name for f in ZONED_PROSPECTS.fields]
    rows = batch_zoned.select(*cols) if current is None else current.select(*cols).unionByName(batch_zoned.select(*cols))
    return prep.latest_versions(rows).select(*cols)


def cut_times(rows: DataFrame) -> list[int]:
    """Quartiles of received_at in microseconds, where the first build is cut into batches."""
    micros = rows.agg(F.percentile_approx(F.unix_micros("received_at"), [0.25, 0.5, 0.75], 10_000)).first()[0]
    return sorted(set(micros or []))


def _outdated(current: DataFrame, latest: DataFrame, history: DataFrame) -> bool:
    """Whether stored ids have become accounts, or rows that came at the last committed time are not merged yet."""
    stored = current.select("id", F.col("updated_at").alias("stored_at"))
    unmerged = zoning.exclude_known(latest, history).join(stored, "id", "left").where(
        F.col("stored_at").isNull() | (F.col("updated_at") > F.col("stored_at")))
    return not (unmerged.isEmpty() and current.join(history, "id", "left_semi").isEmpty())


def upsert_deliveries(spark: SparkSession, rows: DataFrame, history: DataFrame, zones: DataFrame, store: str,
                      cuts: Sequence[int]) -> DataFrame:
    """Merge all rows received since the store's last commit, in batches cut at ``cuts`` (microseconds).

    A batch holds the rows received up to its cut; the last one everything after.
    Ids that have become accounts since they were stored are dropped.
    """
    log = CommitLog(spark, store)
    box_grid = zoning.BoxGrid(zones)
    last, done = log.last(), log.through()
    current = read_zoned(spark, last[1]) if last else None
    received = F.unix_micros("received_at")
    newest = rows.agg(F.max(received)).first()[0]
    ends = [] if newest is None else [*(c for c in sorted(cuts) if c < newest), newest]
    ends = [end for end in ends if done is None or end > done]
    if not ends and current is not None and _outdated(current, rows.where(received == done), history):
        ends = [done]
    for end in ends:
        batch = rows.where((received <= end) & (received >= (done if done is not None else -(1 << 62))))
        merged = merge_batch(current, zoning.assign_zone(batch, zones, box_grid=box_grid))
        step = 0 if last is None else last[0] + 1
        folder = log.new_folder(step)
        write_zoned(zoning.exclude_known(merged, history), folder)
        log.commit(step, folder, end)
        current, last, done = read_zoned(spark, folder), (step, folder), end
    return spark.createDataFrame([], ZONED_PROSPECTS) if current is None else current


def upsert_zoned_prospects(spark: SparkSession, base_dir: str, store: str | None = None,
                           cutoffs: Sequence[int] | None = None) -> DataFrame:
    """Bring the zoned store up to date with all deliveries; a new store is built batch by batch.

    ``cutoffs`` are received_at times in microseconds at which batches end; by
    default the quartiles.
    """
    rows = tables.prospects(spark, base_dir)
    return upsert_deliveries(spark, rows, tables.account_history(spark, base_dir), tables.zones(spark, base_dir),
                             store or work_path(spark, "store"), cut_times(rows) if cutoffs is None else cutoffs)


def delivery_changes(spark: SparkSession, base_dir: str, since: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """Prospects that deliveries since a time added, moved to another zone or repriced.

    Both versions of an id, the newest of all its records and the newest of those received before
    ``since``, come from one aggregation.  Existing accounts are left out.
    """
    before = F.col("received_at") < F.lit(since).cast("timestamp")
    version = F.struct("lat_x", "lon_x", "fee_value")
    kept = zoning.exclude_known(tables.prospects(spark, base_dir), tables.account_history(spark, base_dir))
    both = kept.groupBy("id").agg(F.max_by(version, "updated_at").alias("new"),
                                  F.max_by(version, F.when(before, F.col("updated_at"))).alias("old"))
    zones = tables.zones(spark, base_dir)
    flat = both.select("id", F.col("old").isNull().alias("added"),
                       *(F.col(f"{v}.{c}").alias(f"{v}_{c}") for v in ("new", "old") for c in ("lat_x", "lon_x", "fee_value")))
    for v in ("old", "new"):
        flat = zoning.assign_zone(flat, zones, lat=f"{v}_lat_x", lon=f"{v}_lon_x", out_col=f"{v}_jurisdiction")
    moved = F.col("old_jurisdiction") != F.col("new_jurisdiction")
    change = (F.when(F.col("added"), "added").when(moved, "moved")
              .when(~F.col("old_fee_value").eqNullSafe(F.col("new_fee_value")), "repriced"))
    return flat.withColumn("change", change).where("change is not null").select(
        "id", "change", F.when(~F.col("added"), F.col("old_jurisdiction")).alias("old_jurisdiction"),
        "new_jurisdiction", F.col("old_fee_value").alias("old_fee"), F.col("new_fee_value").alias("new_fee"))
