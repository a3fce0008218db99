"""Zoning and per-zone daily counts as Structured Streaming jobs.

New delivery files (Parquet, declared schema) are picked up as they land.
Each record is handled exactly as in the batch job: rows of existing
accounts are dropped with a stream-static anti join and the rest get their
zone from the broadcast box grid.  The zoned rows go to a Parquet file sink
partitioned by zone; the sink's commit log and the query's checkpoint make
every delivered row land exactly once, across stops and restarts.

The daily counts group the zoned stream by zone and UTC day of
``updated_at`` under a 32-day watermark, which admits every promised late
row while keeping the state bounded.  Results are merged per micro-batch
into a versioned result table keyed by the batch id, so replaying a batch
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwalk.operators import zoning
from fieldwalk.sources.tables import PROSPECTS, ZONED_PROSPECTS
from fieldwalk.sources.versioned import CommitLog

# Lateness admitted by the daily counts.
LATENESS = "32 days"


def zoned_stream(spark: SparkSession, input_dir: str, history: DataFrame, zones: DataFrame,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame of zoned rows from delivery files landing in ``input_dir``."""
    reader = spark.readStream.schema(PROSPECTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(input_dir)
    zoned = zoning.zone_rows(records, history, zones)
    return zoned.select(*[f.name for f in ZONED_PROSPECTS.fields])


def start_zone_stream(spark: SparkSession, input_dir: str, history: DataFrame, zones: DataFrame,
                      output_dir: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append zoned rows to ``output_dir`` partitioned by zone; progress kept in ``checkpoint``."""
    writer = (zoned_stream(spark, input_dir, history, zones, max_files_per_trigger)
              .writeStream.format("parquet").partitionBy("jurisdiction")
              .option("path", output_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_zone_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Committed rows of the zone stream's sink (the sink's log hides unfinished files)."""
    return spark.read.schema(ZONED_PROSPECTS).parquet(output_dir).select(
        *[f.name for f in ZONED_PROSPECTS.fields])


def daily_zone_counts(zoned: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows and fee total per zone and UTC day of ``updated_at``, with a watermark."""
    fee = F.when(~F.isnan("fee_value"), F.col("fee_value"))
    return (zoned.withWatermark("updated_at", lateness)
            .groupBy("jurisdiction", F.window("updated_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(fee).alias("fee_total"))
            .select("jurisdiction",
                    F.date_from_unix_date(F.floor(F.unix_micros("w.start") / F.lit(86_400_000_000)).cast("int"))
                    .alias("day"),
                    "row_count", "fee_total"))


def _merge_into(result_root: str):
    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        log = CommitLog(spark, result_root)
        if log.done(epoch):
            return
        last = log.last()
        updates = batch.select("jurisdiction", "day", "row_count", "fee_total")
        if last is None:
            merged = updates
        else:
            previous = spark.read.parquet(last[1])
            merged = previous.join(updates, ["jurisdiction", "day"], "left_anti").unionByName(updates)
        folder = log.new_folder(epoch)
        merged.write.mode("errorifexists").parquet(folder)
        log.commit(epoch, folder)
    return merge


def start_daily_counts(spark: SparkSession, input_dir: str, history: DataFrame, zones: DataFrame,
                       result_root: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-zone daily counts current in the versioned table at ``result_root``."""
    counts = daily_zone_counts(zoned_stream(spark, input_dir, history, zones, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update").foreachBatch(_merge_into(result_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_counts(spark: SparkSession, result_root: str) -> DataFrame:
    last = CommitLog(spark, result_root).last()
    if last is None:
        return spark.createDataFrame([], "jurisdiction string, day date, row_count bigint, fee_total double")
    return spark.read.parquet(last[1]).select("jurisdiction", "day", F.col("row_count").cast("long"),
                                              "fee_total")
