"""Readers of the raw daily feed files into the feed-row tables.

* Transaction files: ``;``-separated text with a header line; the seven columns bind by
  position and all text is kept as written (amounts keep their decimal comma).
* Blacklist and terminal workbooks (``.xlsx``): read with ``binaryFile`` and decoded on
  the executors, one workbook per row, from the first sheet; the header row is skipped
  and columns bind by position. Dates stored as day serials are converted.

Each reader adds ``file_name`` so the rows can be matched with the arrival listing.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger._workers import ship_by_value

ship_by_value(__name__)

TRANSACTION_COLUMNS = ("trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
BLACKLIST_SCHEMA = "entry_dt date, passport_num string, file_name string"
TERMINAL_SCHEMA = ("terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
                   "file_name string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Day zero of the 1900 date system used by workbook serial dates.
_SERIAL_ZERO = dt.date(1899, 12, 30)


def read_transaction_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of ``;``-separated transaction files (header dropped), all columns as text."""
    schema = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS)
    return (spark.read.schema(schema).option("header", True).option("sep", ";")
            .option("enforceSchema", True).option("mode", "PERMISSIVE").csv(path)
            .select(*TRANSACTION_COLUMNS, F.col("_metadata.file_name").alias("file_name")))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(content: bytes) -> list[list]:
    """Cell values of the first worksheet of an ``.xlsx`` file, row by row (strings or
    numbers; missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                cells[idx] = _text(c.find("m:is", _NS))
            elif kind in ("str", "e") and v is not None:
                cells[idx] = v.text
            elif v is not None and v.text is not None:
                cells[idx] = float(v.text) if re.fullmatch(r"-?[0-9.]+(E-?[0-9]+)?", v.text) else v.text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _as_date(v):
    if v is None:
        return None
    if isinstance(v, float):
        return _SERIAL_ZERO + dt.timedelta(days=int(v))
    text = str(v).strip()
    for fmt in ("%Y-%m-%d", "%d.%m.%Y", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else str(v)
    return v


def _decode(batches, kind: str):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            for row in first_sheet_rows(bytes(content))[1:]:
                row = (row + [None] * 4)[:4]
                if kind == "blacklist":
                    out.append((_as_date(row[0]), _as_text(row[1]), name))
                else:
                    out.append((*[_as_text(v) for v in row], name))
        cols = ["entry_dt", "passport_num", "file_name"] if kind == "blacklist" else \
            ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "file_name"]
        yield pd.DataFrame(out, columns=cols)


def _read_workbooks(spark: SparkSession, path: str, kind: str, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(lambda it: _decode(it, kind), schema)


def read_blacklist_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the first sheet of every blacklist workbook: (entry_dt, passport_num, file_name)."""
    return _read_workbooks(spark, path, "blacklist", BLACKLIST_SCHEMA)


def read_terminal_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the first sheet of every terminal workbook (four text columns and file_name)."""
    return _read_workbooks(spark, path, "terminals", TERMINAL_SCHEMA)
