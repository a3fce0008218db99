import io
import re
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwalk.plans import file_jobs, store_jobs, zoning_jobs, zoning_sql
from fieldwalk.sources import  workbooks
from fieldwalk.sources.tables import PROSPECTS
from fieldwalk.streaming import zone_stream
from fieldwalk.sources import tables
from helpers import assert_matches_sql, duck


def _awkward_rows(spark):
    # Made-up prospect rows with text that is hard to quote.
    base = dict(category="cafe", segment="micro", district=None, lat_x=41.8, lon_x=12.4, fee_value=1.5,
                estimate_count=1, employees=None, floor_area=None, signed=None,
                updated_at=datetime(2024, 1, 1, 10, 0, 0, 123456), received_at=datetime(2024, 1, 2))
    names = ['comma, inside', 'quote " inside', 'line\nbreak', '  outer spaces  ', '', None,
             'àccénted – dash', 'x' * 5000]
    rows = []
    for i, n in enumerate(names):
        r = dict(base, id=i, name=n, address=n)
        if i == 1:
            r["fee_value"] = float("nan")
        rows.append(tuple(r[f.name] for f in PROSPECTS.fields))
    return spark.createDataFrame(rows, PROSPECTS)


def test_zone_exports_and_merge(spark, small, tmp_path):
    zoned = str(tmp_path / "zoned")
    zoning_jobs.zone_prospects(spark, small, zoned)
    exports = str(tmp_path / "exports")
    back = file_jobs.export_zone_csv(spark, small, exports, zoned_path=zoned)
    assert_matches_sql(back, small, zoning_sql.ZONE_PROSPECTS_SQL)
    empty = file_jobs.export_zone_csv(spark, small, exports, labels=["NO-SUCH-ZONE"], zoned_path=zoned)
    assert empty.count() == 0
    merged = file_jobs.merge_zone_csvs(spark, small, str(tmp_path / "merged"), export_dir=exports)
    _, rows = duck(small, zoning_sql.ZONE_PROSPECTS_SQL)
    assert merged.count() == sum(1 for r in rows if r[-1] != "Unknown")
    assert len(list((tmp_path / "merged").glob("*.csv"))) == 1
    with pytest.raises(Exception):
        file_jobs.merge_zone_csvs(spark, small, str(tmp_path / "merged"), export_dir=exports)


def _workbook(header, rows):
    """A tiny made-up workbook: first sheet with ids as numbers, numeric text and blanks."""
    strings, cells = [], []
    for r, values in enumerate([header] + rows, start=1):
        out = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, int):
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif c == 0 and r % 2:
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                strings.append(v)
                out.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>7</v></c>'
                   '</row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings)
                   + "</sst>")
    return buf.getvalue()


def test_workbook_ids(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(_workbook(["name", "id"], [["a", 11], ["b", "12"], ["c", None],
                                                                    ["d", "1.3E1"]]))
    (tmp_path / "two.xlsx").write_bytes(_workbook(["id"], [[11], ["20"]]))
    (tmp_path / "bad.xlsx").write_bytes(b"PK not a zip")
    (tmp_path / "noid.xlsx").write_bytes(_workbook(["code"], [["x"]]))
    result = workbooks.history_ids_from_workbooks(spark, str(tmp_path))
    got = sorted((r.id, r.source_file) for r in result.ids.collect())
    assert got == [(11, "one.xlsx"), (11, "two.xlsx"), (12, "one.xlsx"), (13, "one.xlsx"), (20, "two.xlsx")]
    assert {(r.source_file, r.reason) for r in result.problems.collect()} == {
        ("bad.xlsx", "unreadable"), ("noid.xlsx", "no_id_column")}


def test_workbooks_without_references_or_damaged(spark, tmp_path):
    with zipfile.ZipFile(io.BytesIO(_workbook(["name", "id"], [["a", 11], ["b", 12]]))) as book:
        parts = {name: re.sub(rb' r="[A-Z]+[0-9]+"', b"", book.read(name)) for name in book.namelist()}
    with zipfile.ZipFile(tmp_path / "plain.xlsx", "w", zipfile.ZIP_DEFLATED) as book:
        for name, content in parts.items():
            book.writestr(name, content)
        sheet = book.getinfo("xl/worksheets/sheet1.xml")
    damaged = bytearray((tmp_path / "plain.xlsx").read_bytes())
    start = sheet.header_offset + 30 + len(sheet.filename)
    damaged[start:start + 20] = b"\xff" * 20  # made-up damage inside the compressed sheet
    (tmp_path / "damaged.xlsx").write_bytes(damaged)
    result = workbooks.history_ids_from_workbooks(spark, str(tmp_path))
    assert sorted((r.id, r.source_file) for r in result.ids.collect()) == [(11, "plain.xlsx"), (12, "plain.xlsx")]
    assert [tuple(r) for r in result.problems.collect()] == [("damaged.xlsx", "unreadable")]


def test_upsert_takes_up_new_deliveries_and_accounts(spark, small, tmp_path):
    rows, history = tables.prospects(spark, small), tables.account_history(spark, small)
    zones, store = tables.zones(spark, small), str(tmp_path / "grown")
    middle = store_jobs.cut_times(rows)[1]
    early = rows.where(F.unix_micros("received_at") <= middle)
    few = history.where("id % 2 = 0")
    store_jobs.upsert_deliveries(spark, early, few, zones, store, store_jobs.cut_times(early))
    grown = store_jobs.upsert_deliveries(spark, rows, few, zones, store, store_jobs.cut_times(rows))
    assert grown.where("id % 2 = 1").join(history, "id", "left_semi").count() > 0
    final = store_jobs.upsert_deliveries(spark, rows, history, zones, store, [])
    assert_matches_sql(final, small, zoning_sql.LATEST_KEPT_ROWS_SQL)


def test_upsert_merges_rows_that_share_the_last_committed_time(spark, small, tmp_path):
    rows, history = tables.prospects(spark, small), tables.account_history(spark, small)
    # All rows arrive at one time, in two deliveries.
    rows = rows.withColumn("received_at", F.lit(datetime(2026, 1, 1)).cast("timestamp"))
    zones, store = tables.zones(spark, small), str(tmp_path / "tied")
    store_jobs.upsert_deliveries(spark, rows.where("id % 3 = 0"), history, zones, store, [])
    final = store_jobs.upsert_deliveries(spark, rows, history, zones, store, [])
    want = rows.join(history, "id", "left_anti").select("id").distinct().count()
    assert final.count() == want
    versions = len(list((tmp_path / "tied").glob("step=*")))
    store_jobs.upsert_deliveries(spark, rows, history, zones, store, [])
    assert len(list((tmp_path / "tied").glob("step=*"))) == versions  # nothing new, nothing written


def test_upsert_equals_latest_kept_versions(spark, small, tmp_path):
    store = str(tmp_path / "store")
    result = store_jobs.upsert_zoned_prospects(spark, small, store)
    assert_matches_sql(result, small, zoning_sql.LATEST_KEPT_ROWS_SQL)
    # A restart applies nothing twice and ends in the same table.
    again = store_jobs.upsert_zoned_prospects(spark, small, store)
    assert_matches_sql(again, small, zoning_sql.LATEST_KEPT_ROWS_SQL)


def test_delivery_changes_match_sql(spark, small):
    assert_matches_sql(store_jobs.delivery_changes(spark, small), small, zoning_sql.DELIVERY_CHANGES_SQL)


def test_zone_stream_survives_restarts(spark, small, tmp_path):
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = tables.prospects(spark, small).withColumn("__k", F.pmod(F.hash("id", "updated_at"), F.lit(4)))
    history, zones = tables.account_history(spark, small), tables.zones(spark, small)
    for wave in ((0, 1), (2, 3)):
        for k in wave:
            rows.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(str(inbox / f"d{k}"))
        zone_stream.start_zone_stream(spark, str(inbox) + "/*", history, zones, out, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(zone_stream.read_zone_stream_output(spark, out), small, zoning_sql.ZONE_PROSPECTS_SQL)


def test_daily_counts_stream_equals_batch(spark, small, tmp_path):
    inbox, result, ckpt = tmp_path / "inbox", str(tmp_path / "res"), str(tmp_path / "ckpt")
    # Deliveries arrive in the order of received_at, which bounds how late a row can be.
    rows = tables.prospects(spark, small).withColumn("__k", F.ntile(3).over(Window.orderBy("received_at")) - 1)
    history, zones = tables.account_history(spark, small), tables.zones(spark, small)
    for wave in ((0,), (1, 2)):
        for k in wave:
            rows.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(str(inbox / f"d{k}"))
        zone_stream.start_daily_counts(spark, str(inbox) + "/*", history, zones, result, ckpt,
                                       max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(zone_stream.read_daily_counts(spark, result), small, zoning_sql.ZONE_DAY_COUNTS_SQL)
