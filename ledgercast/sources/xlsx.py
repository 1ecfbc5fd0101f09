"""Plan workbook files (.xlsx) to one row per non-empty cell.

Workbooks land as files, one per firm. Spark lists and reads them with the
``binaryFile`` source, so the files spread over tasks; each task opens its
files with the standard library (an .xlsx is a zip of XML parts) and yields
typed cells: shared and inline strings, numbers, cached formula values, and
serial dates for cells whose number format is a date format.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Built-in number formats that display dates (ECMA-376 numFmtId 14-22 and 45-47).
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
EPOCH = dt.date(1899, 12, 30)

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("col_no", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("number", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code, re.I)) and "h" not in code.lower()
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.findall("m:sheets/m:sheet", NS):
        t = target[s.get(f"{{{REL_NS}}}id")].lstrip("/")
        out.append((s.get("name"), t if t.startswith("xl/") else f"xl/{t}"))
    return out


def read_workbook(data: bytes) -> Iterator[tuple]:
    """(sheet, row, column, text, number, date) for every non-empty cell of a workbook."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
    dates = _date_styles(z)
    for name, part in _sheet_paths(z):
        root = ET.fromstring(z.read(part))
        for c in root.iter(f"{{{NS['m']}}}c"):
            ref = re.match(r"([A-Z]+)([0-9]+)", c.get("r"))
            col, row = column_number(ref.group(1)), int(ref.group(2))
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
                yield name, row, col, text, None, None
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                yield name, row, col, shared[int(v.text)], None, None
            elif kind in ("str", "e"):
                yield name, row, col, v.text, None, None
            elif kind == "b":
                yield name, row, col, None, float(v.text), None
            else:
                number = float(v.text)
                if int(c.get("s", "0")) in dates:
                    yield name, row, col, None, None, EPOCH + dt.timedelta(days=int(number))
                else:
                    yield name, row, col, None, number, None


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend((path, *cell) for cell in read_workbook(bytes(content)))
        yield pd.DataFrame(out, columns=CELL_SCHEMA.names)


def scan_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Cells of every workbook file under ``path`` (a folder or glob), with the firm id taken
    from a ``firm_<id>`` file name when present."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    cells = files.select("path", "content").mapInPandas(_cells, CELL_SCHEMA)
    firm = F.regexp_extract("path", r"firm_([0-9]+)\.xlsx$", 1)
    return cells.select(
        F.when(firm != "", firm.cast("long")).alias("firm_id"), "sheet", "row_no", "col_no", "text", "number", "date",
        "path",
    )
