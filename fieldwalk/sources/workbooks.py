"""Ids from the first sheet of spreadsheet workbooks (.xlsx), read by Spark executors.

Spark has no workbook source, so the files are listed and loaded with the
``binaryFile`` source and each is decoded inside a task with ``zipfile`` and
an incremental XML parser: the first sheet's header row is searched for the
``id`` column and every non-blank cell below it is emitted.  Numbers,
numeric text, shared strings and inline strings are understood; later
sheets are never opened.  Each workbook is decoded by one task, so a folder
of workbooks is decoded in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwalk.session import cut_lineage

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


class WorkbookError(Exception):
    pass


@dataclass
class WorkbookIds:
    ids: DataFrame        # id bigint, source_file string
    problems: DataFrame   # source_file string, reason string


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("no sheet")
    rel_id = sheets[0].get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise WorkbookError("first sheet not found")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    for _, item in ET.iterparse(io.BytesIO(book.read("xl/sharedStrings.xml"))):
        if item.tag == f"{_MAIN}si":
            out.append("".join(t.text or "" for t in item.iter(f"{_MAIN}t")))
            item.clear()
    return out


def _column(ref: str | None, before: int) -> int:
    """Number of a cell's column; cells without a reference follow the one ``before``."""
    if ref is None:
        return before + 1
    number = 0
    for letter in re.match(r"[A-Z]+", ref).group(0):
        number = number * 26 + ord(letter) - 64
    return number


def _row_cells(row, strings: list[str]) -> dict[int, str | None]:
    cells, column = {}, 0
    for cell in row.iter(f"{_MAIN}c"):
        column = _column(cell.get("r"), column)
        cells[column] = _cell_text(cell, strings)
    return cells


def _cell_text(cell, strings: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    return value.text


def _as_id(text: str | None) -> int | None:
    if text is None or text.strip() == "":
        return None
    try:
        number = Decimal(text.strip())
    except InvalidOperation as err:
        raise WorkbookError(f"not a number: {text!r}") from err
    if number != number.to_integral_value():
        raise WorkbookError(f"not an integer: {text!r}")
    return int(number)


def first_sheet_ids(content: bytes, header: str = "id") -> list[int]:
    """Ids under the ``header`` column of the first sheet, blanks skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet = _first_sheet_path(book)
        strings = _shared_strings(book)
        column, ids, first_row = None, [], True
        for _, row in ET.iterparse(io.BytesIO(book.read(sheet))):
            if row.tag != f"{_MAIN}row":
                continue
            cells = _row_cells(row, strings)
            if first_row:
                column = next((col for col, text in cells.items() if text == header), None)
                if column is None:
                    raise WorkbookError("no id column")
                first_row = False
            else:
                value = _as_id(cells.get(column))
                if value is not None:
                    ids.append(value)
            row.clear()
        if column is None:
            raise WorkbookError("no id column")
        return ids


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                ids = first_sheet_ids(bytes(content))
                yield pd.DataFrame({"id": pd.Series(ids, dtype="int64"), "source_file": name, "reason": None})
            except Exception as err:  # damage shows as many kinds of error; each is reported, none stops the rest
                reason = "no_id_column" if str(err) == "no id column" else "unreadable"
                yield pd.DataFrame({"id": pd.Series([None], dtype="Int64"), "source_file": [name],
                                    "reason": [reason]})


def history_ids_from_workbooks(spark: SparkSession, folder: str) -> WorkbookIds:
    """One row per non-blank id cell of the first sheet of every ``*.xlsx`` in ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select("path", "content"))
    decoded = files.mapInPandas(_decode, "id bigint, source_file string, reason string")
    decoded = cut_lineage(decoded)
    ids = decoded.where(F.col("reason").isNull()).select("id", "source_file")
    problems = decoded.where(F.col("reason").isNotNull()).select("source_file", "reason")
    return WorkbookIds(ids, problems)
