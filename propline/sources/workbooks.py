"""Spreadsheet feeds: the first sheet of each ``.xlsx`` workbook as feed lines.

Workbooks are read as binary files, so Spark spreads them over the cluster,
one file per row; ``mapInPandas`` parses each workbook's first sheet with the
standard library (a workbook is a zip of XML parts) and emits one CSV text
line per sheet row, quoted the way a spreadsheet saves CSV.  The lines then
go through the same cleaning and loading as CSV feeds; row 1 is the header.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propline.sources.number_formats import cell_formats, shown

# The parser runs in Python workers; ship it by value so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
LINE_SCHEMA = "file_path string, file_size bigint, modified_at timestamp_ntz, line_no int, line string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _row_number(ref: str) -> int:
    return int(re.search(r"\d+", ref).group(0))


def _csv_cell(value: str) -> str:
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def _merged(sheet: ET.Element) -> list[tuple[int, int, int, int]]:
    """(top, left, bottom, right) of the merged ranges."""
    ranges = []
    for merged in sheet.iter(f"{{{NS['m']}}}mergeCell"):
        first, last = (merged.get("ref").split(":") * 2)[:2]
        ranges.append((_row_number(first), _column_index(first), _row_number(last), _column_index(last)))
    return ranges


def _text(item: ET.Element) -> str:
    """Text of a string and its runs; reading guides above it are left out."""
    return "".join(t.text or "" for part in (item, *item.findall("m:r", NS)) for t in part.findall("m:t", NS))


def first_sheet_rows(content: bytes) -> list[list[str]]:
    """Cell text of the first worksheet, row by row (missing cells '')."""
    return [cells for _, cells in numbered_rows(content)]


def numbered_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """Rows of the first worksheet that the file holds, with their numbers.  Numbers
    with a format are shown as a spreadsheet shows them."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", NS)
        rel_id = sheet.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rel_id)
        part = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared, formats = [], []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS)]
        if "xl/styles.xml" in z.namelist():
            formats = cell_formats(ET.fromstring(z.read("xl/styles.xml")))
        properties = wb.find("m:workbookPr", NS)
        late = properties is not None and properties.get("date1904") in ("1", "true")
        rows = []
        sheet = ET.fromstring(z.read(part))
        merged, number = _merged(sheet), 0
        for row in sheet.iter(f"{{{NS['m']}}}row"):
            cells: dict[int, str] = {}
            column = -1
            number = int(row.get("r") or number + 1)
            across = [r for r in merged if r[0] <= number <= r[2]]
            for c in row.findall("m:c", NS):
                kind, v = c.get("t"), c.find("m:v", NS)
                if kind == "s":
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = "".join(map(_text, c.findall("m:is", NS)))
                elif v is None or not v.text or kind == "e":
                    text = ""
                elif kind == "b":
                    text = "TRUE" if v.text.strip() == "1" else "FALSE"
                elif kind == "str":
                    text = v.text
                else:
                    style = int(c.get("s") or 0)
                    text = shown(v.text, formats[style] if style < len(formats) else "General", late)
                # A cell may leave out its reference; it then follows the one before it.
                column = _column_index(c.get("r")) if c.get("r") else column + 1
                hidden = any(left <= column <= right and (number, column) != (top, left) for top, left, _, right in across)
                cells[column] = "" if hidden else text
            width = max(cells) + 1 if cells else 0
            rows.append((number, [cells.get(i, "") for i in range(width)]))
        return rows


def _parse(batches):
    for pdf in batches:
        out = []
        for path, size, modified, content in zip(pdf["path"], pdf["length"], pdf["modificationTime"], pdf["content"]):
            for i, cells in enumerate(first_sheet_rows(bytes(content))):
                out.append((path, size, modified, i + 1, ",".join(_csv_cell(c) for c in cells)))
        yield pd.DataFrame(out, columns=["file_path", "file_size", "modified_at", "line_no", "line"])


def _cells(batches):
    for pdf in batches:
        rows = [(path, number, cells) for path, content in zip(pdf["path"], pdf["content"])
                for number, cells in numbered_rows(bytes(content))]
        yield pd.DataFrame(rows, columns=["file_path", "row_no", "cells"])


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of every workbook below ``folder``: ``file_path``,
    ``row_no``, ``cells``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx")
             .load(folder).select("path", "content"))
    return files.mapInPandas(_cells, "file_path string, row_no int, cells array<string>")


def read_workbooks(spark: SparkSession, glob: str) -> DataFrame:
    """Feed lines of every workbook matching ``glob`` (line 1 is the header)."""
    files = spark.read.format("binaryFile").load(glob) \
        .withColumn("modificationTime", F.col("modificationTime").cast("timestamp_ntz"))
    return files.mapInPandas(_parse, LINE_SCHEMA)
