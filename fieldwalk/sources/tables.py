"""Declared schemas of the planning tables and readers for a folder of them.

Tables are read with these schemas rather than inferred ones, so a file
with a missing column reads that column as NULL instead of changing the
shape of every downstream job, and zone labels such as ``01`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROSPECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("lat_x", T.DoubleType()),
    T.StructField("lon_x", T.DoubleType()),
    T.StructField("fee_value", T.DoubleType()),
    T.StructField("estimate_count", T.IntegerType()),
    T.StructField("employees", T.IntegerType()),
    T.StructField("floor_area", T.DoubleType()),
    T.StructField("signed", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

ZONED_PROSPECTS = T.StructType(
    PROSPECTS.fields + [T.StructField("jurisdiction", T.StringType())])

ACCOUNT_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("account_code", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("signed_on", T.DateType()),
    T.StructField("annual_value", T.DoubleType()),
    T.StructField("owner", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("jurisdiction", T.StringType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
])

START_POINTS = T.StructType([
    T.StructField("start_no", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("agent_code", T.StringType()),
    T.StructField("plan_day", T.DateType()),
])

ROUTE_STOPS = T.StructType([
    T.StructField("route_id", T.StringType()),
    T.StructField("jurisdiction_id", T.StringType()),
    T.StructField("stop_order", T.IntegerType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("estimated_fee_value", T.DoubleType()),
])

SCHEMAS = {
    "prospects": PROSPECTS,
    "account_history": ACCOUNT_HISTORY,
    "zones": ZONES,
    "start_points": START_POINTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the planning tables stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prospects")


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_history")


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "zones")


def start_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "start_points")
