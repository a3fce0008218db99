"""File jobs: zone exports to CSV, their merge, and reading delivered files.

``export_zone_csv`` and ``merge_zone_csvs`` work on the dataset that
``zoning_jobs.zone_prospects`` stores; the readers turn delivered files into
the DataFrames the other jobs take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldwalk.operators import zoning
from fieldwalk.operators.zoning import UNKNOWN
from fieldwalk.plans.zoning_jobs import zone_prospects
from fieldwalk.session import work_path
from fieldwalk.sources import csv_files, parquet_scan, start_files, tables, workbooks, zoned_store


def export_zone_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    labels: Sequence[str] | None = None, zoned_path: str | None = None) -> DataFrame:
    """Export the chosen zones (default: every label present) as CSV; returns the rows read back."""
    if zoned_path is None:
        zoned_path = work_path(spark, "zoned")
        zone_prospects(spark, base_dir, zoned_path)
    out_dir = out_dir or work_path(spark, "exports")
    written = csv_files.export_zones(spark, zoned_path, out_dir, labels)
    return csv_files.read_zone_exports(spark, out_dir, written)


def merge_zone_csvs(spark: SparkSession, base_dir: str, out_path: str | None = None,
                    export_dir: str | None = None, labels: Sequence[str] | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Merge zone CSV exports (default: every exported label but ``Unknown``) into one CSV file.

    Without an export folder the zones are zoned and exported first.
    """
    if export_dir is None:
        export_dir = work_path(spark, "exports")
        export_zone_csv(spark, base_dir, export_dir)
    if labels is None:
        folders = (csv_files.exported_files(spark, export_dir).select("folder").distinct()
                   .orderBy("folder").collect())
        labels = [r[0] for r in folders if r[0] != csv_files.label_folder(UNKNOWN)]
        paths = [f"{export_dir.rstrip('/')}/{name}" for name in labels]
    else:
        paths = [f"{export_dir.rstrip('/')}/{csv_files.label_folder(label)}" for label in labels]
    out_path = out_path or work_path(spark, "merged")
    return csv_files.merge_csv_folders(spark, paths, out_path, overwrite)


def zone_delivery_files(spark: SparkSession, prospect_folder: str, workbook_folder: str, zone_file: str,
                        extra: T.StructType = T.StructType(), out_path: str | None = None,
                        report_path: str | None = None) -> DataFrame:
    """Zone a delivery straight from its files and store it by zone; returns the stored rows.

    Prospects come as CSV files, past accounts as workbooks and zones as a CSV file in order of priority.
    Columns are found by name; those that ``extra`` declares are kept with their type, others are left
    out.  Lines and workbooks that cannot be read are listed, with the reason, below ``report_path``.
    """
    out_path, report_path = out_path or work_path(spark, "zoned"), report_path or work_path(spark, "set-aside")
    delivered = T.StructType([*tables.PROSPECTS.fields, *extra.fields])
    load = csv_files.load_csv(spark, prospect_folder, delivered)
    known = workbooks.history_ids_from_workbooks(spark, workbook_folder)
    csv_files.write_csv(load.quarantine, f"{report_path}/lines")
    csv_files.write_csv(known.problems, f"{report_path}/workbooks")
    kept = zoning.exclude_known(load.rows, known.ids)
    zoned_store.write_zoned(zoning.assign_zone(kept, start_files.read_zone_file(spark, zone_file)), out_path)
    stored = T.StructType([*delivered.fields, T.StructField("jurisdiction", T.StringType())])
    return zoned_store.read_zoned(spark, out_path, stored)


def load_prospects_csv(spark: SparkSession, folder: str) -> csv_files.CsvLoad:
    """Delivered prospect CSV files: typed rows, quarantined lines and counts per file."""
    return csv_files.load_csv(spark, folder)


def number_start_points(spark: SparkSession, folder: str) -> DataFrame:
    """Start-point CSV files numbered by position."""
    return start_files.read_start_files(spark, folder)


def tolerant_zone_scan(spark: SparkSession, folder: str) -> parquet_scan.TolerantScan:
    """Rows of the good zoned Parquet files of a folder, and the skipped files."""
    return parquet_scan.scan_zoned_folder(spark, folder)


def history_ids_from_workbooks(spark: SparkSession, folder: str) -> workbooks.WorkbookIds:
    """Ids of the first sheet of every workbook in a folder, and the files that gave none."""
    return workbooks.history_ids_from_workbooks(spark, folder)
