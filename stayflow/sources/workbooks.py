"""Records of whole spreadsheet and CSV files, read in parallel by file.

Files arrive as rows of name and bytes, from a table or a folder. Every record keeps its file, its
number and the file's header, so files with other columns or another column order share one
table. All values are text: date cells become ``yyyy-MM-dd HH:mm:ss``, other numbers plain decimals.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Number formats that every workbook has for dates and times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Text in quotes or brackets and escaped characters say nothing about the kind of a format.
_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')


def _column(reference: str) -> int:
    n = 0
    for letter in re.match("[A-Z]*", reference)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(element: ET.Element | None) -> str | None:
    """Text of a plain or formatted string, without phonetic hints."""
    if element is None:
        return None
    return "".join(t.text or "" for t in [*element.findall(f"{_M}t"), *element.findall(f"{_M}r/{_M}t")])


def _date_styles(styles: ET.Element) -> set[int]:
    """Numbers of the cell styles that show a number as a date or time."""
    own = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.iter(f"{_M}numFmt")}
    formats = [int(x.get("numFmtId") or 0) for x in styles.findall(f"{_M}cellXfs/{_M}xf")]
    shows_date = lambda i: bool(re.search("[dmyhs]", _LITERAL.sub("", own[i]).lower())) if i in own else i in _DATE_FORMATS
    return {style for style, i in enumerate(formats) if shows_date(i)}


def _number(text: str, is_date: bool, start: datetime) -> str:
    if is_date:
        return str(start + timedelta(seconds=round(float(text) * 86400)))
    value = Decimal(text)
    return str(int(value)) if value == value.to_integral_value() else format(value, "f")


def sheet_records(content: bytes) -> list[list[str | None]]:
    """Rows of a workbook's first sheet; absent cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        part = lambda name: ET.fromstring(z.read(name)) if name in z.namelist() else ET.Element("none")
        workbook, styles = part("xl/workbook.xml"), _date_styles(part("xl/styles.xml"))
        shared = [_text(item) for item in part("xl/sharedStrings.xml").findall(f"{_M}si")]
        first = workbook.find(f"{_M}sheets/{_M}sheet").get(_REL)
        target = next(r.get("Target") for r in part("xl/_rels/workbook.xml.rels") if r.get("Id") == first)
        sheet = part(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/"))
    properties = workbook.find(f"{_M}workbookPr")
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    records = []
    for row in sheet.iter(f"{_M}row"):
        cells: dict[int, str | None] = {}
        for cell in row.findall(f"{_M}c"):
            kind, value = cell.get("t", "n"), cell.findtext(f"{_M}v")
            if kind == "inlineStr":
                value = _text(cell.find(f"{_M}is"))
            elif value is not None and kind == "s":
                value = shared[int(value)]
            elif value is not None and kind == "n":
                value = _number(value, int(cell.get("s") or 0) in styles, start)
            elif kind == "e":
                value = None
            cells[_column(cell.get("r")) if cell.get("r") else len(cells)] = value
        records.append([cells.get(i) for i in range(max(cells, default=-1) + 1)])
    return records


def csv_records(content: bytes) -> list[list[str | None]]:
    """Records of a comma-separated UTF-8 file; empty fields are None, and fields may be as long as the file."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [[value or None for value in record] for record in lines if record]


def read_records(files: DataFrame) -> DataFrame:
    """``file_name, number, header, record`` for files given as ``file_name, content``.

    Record 0 is the header itself, with white space around its names removed. Files whose name ends in
    ``.csv`` are read as CSV, all others as workbooks.
    """

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame.file_name, frame.content, strict=True):
                records = (csv_records if name.lower().endswith(".csv") else sheet_records)(bytes(content))
                header = [h and h.strip() for h in records[0]] if records else []
                yield pd.DataFrame({"file_name": name, "number": range(len(records)), "header": [header] * len(records), "record": records})

    schema = "file_name string, number long, header array<string>, record array<string>"
    return files.select("file_name", "content").mapInPandas(decode, schema)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """The records of every file in a folder."""
    files = spark.read.format("binaryFile").load(path)
    return read_records(files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))


def field(name: str) -> Column:
    """A record's value under the header ``name``; null where the file has no such column."""
    at = F.array_position("header", name)
    return F.when(at > 0, F.try_element_at("record", F.nullif(at, F.lit(0)).cast("int")))
