"""Readers of the raw shop exports: CSV, caret-separated CSV, JSON, XML and workbooks.

Every field is read as text under a declared schema (no inference), so the
contracts, not the reader, decide what a value means. CSV, JSON Lines and XML
split across tasks; a whole-document JSON array or a workbook is one task per
file, so their scale comes from many files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                  quoted_line_breaks: bool = True) -> DataFrame:
    """CSV with a header row, every field as text; empty fields read as null.

    Quotes inside quoted fields are doubled, as spreadsheet and pandas exports
    write them. A quoted field may hold line breaks; such a file is read by one task,
    so turn ``quoted_line_breaks`` off for large exports that have none.
    """
    return (spark.read.option("header", True).option("sep", sep).option("multiLine", quoted_line_breaks)
            .option("quote", '"').option("escape", '"')
            .option("enforceSchema", False).schema(text_schema(columns)).csv(path))


def read_json_document(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """A JSON document holding an array of objects (or JSON Lines with
    ``multi_line=False``), every field as text."""
    return spark.read.schema(text_schema(columns)).option("multiLine", multi_line).json(path)


def read_xml(spark: SparkSession, path: str, columns: list[str], row_tag: str) -> DataFrame:
    """XML with one row per ``row_tag`` element, every field as text; absent children are null.

    Surrounding white space is kept: it is part of the stored value, and
    trimming would merge rows that differ only there.
    """
    return (spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
            .schema(text_schema(columns)).xml(path))


_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_first_sheet(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet of an .xlsx workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.iter(f"{_SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_SHEET_NS}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = next(book.iter(f"{_SHEET_NS}sheet"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_REL_NS}Relationship")
                      if r.get("Id") == first.get(_DOC_REL))
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{_SHEET_NS}row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(f"{_SHEET_NS}c"):
            kind = c.get("t")
            v = c.find(f"{_SHEET_NS}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{_SHEET_NS}t"))
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The first sheet of every workbook under ``path``, first row as header, cells as text.

    Files are read with the ``binaryFile`` source and parsed on executors, one
    task per file, so a folder of workbooks loads in parallel.
    """
    return parse_workbooks(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path), columns)


def parse_workbooks(files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of the workbooks in the binary column ``content``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = workbook_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                body = [dict(zip(header, r)) for r in rows[1:]]
                yield pd.DataFrame([{c: rec.get(c) for c in columns} for rec in body], columns=columns)

    return files.select("content").mapInPandas(parse, text_schema(columns))


def read_or_empty(spark: SparkSession, reader: Callable[[], DataFrame], columns: list[str]) -> DataFrame:
    """The reader's frame, or an empty frame of text columns when the path is missing."""
    try:
        df = reader()
        df.schema  # resolves the path now
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], text_schema(columns))
        raise
