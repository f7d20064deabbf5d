"""Spreadsheet workbooks (.xlsx): the first sheet, its first row as the header.

Files are scanned with Spark's ``binaryFile`` source and decoded on
executors with ``mapInPandas``, so many workbooks decode in parallel, one
file at a time and its rows as a stream; the packed file and its shared texts must fit in a task's memory. Values are
converted to the caller's schema by header name; a workbook that cannot be
read is reported in the ``error`` column of :func:`decode_workbooks`.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from curbside.session import ship_library

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
BATCH = 10_000  # rows converted at a time


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node: ElementTree.Element) -> str:
    """The text of a string item: plain or in runs, without reading aids; _xHHHH_ stands for a character XML cannot hold."""
    parts = [*node.findall(f"{MAIN}t"), *node.findall(f"{MAIN}r/{MAIN}t")]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """What a cell holds, as text; None for an empty cell, '' for one with an empty text."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{MAIN}is")
        return None if node is None else _text(node)
    value = cell.find(f"{MAIN}v")
    if value is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text or ("" if kind == "str" else None)


def _finished(source, tag: str) -> Iterator[ElementTree.Element]:
    """The elements named ``tag`` as they end, each freed when the next one is asked for."""
    parents: list[ElementTree.Element] = []
    for event, element in ElementTree.iterparse(source, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == f"{MAIN}{tag}":
            yield element
            if parents:
                parents[-1].remove(element)


def first_sheet_rows(data: bytes) -> Iterator[list[str | None]]:
    """Rows of the first worksheet as text, in sheet order, gaps filled with None."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
        rel_id = first.get(f"{REL}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as file:
                shared = [_text(item) for item in _finished(file, "si")]
        with book.open(sheet_path) as file:
            for row in _finished(file, "row"):
                values: dict[int, str | None] = {}
                for position, cell in enumerate(row.iter(f"{MAIN}c")):
                    ref = cell.get("r")
                    values[_column_index(ref) if ref else position] = _cell_text(cell, shared)
                yield [values.get(i) for i in range(max(values) + 1 if values else 0)]


def _convert(text: str | None, kind):
    """A cell's text as a value of ``kind``; whole numbers keep all their digits."""
    if text is None or isinstance(kind, StringType):
        return text
    if not text.strip():
        return None
    if isinstance(kind, (LongType, IntegerType)):
        number = Decimal(text.strip())
        return int(number) if number == number.to_integral_value() else None
    return float(text) if isinstance(kind, DoubleType) else text


def _frames(rows: Iterator[list[str | None]], schema: StructType) -> Iterator[pd.DataFrame]:
    """The rows below the header as frames of ``schema``; rows without any value are skipped."""
    header = [(h or "").strip() for h in next(rows, [])]
    position = {h: i for i, h in enumerate(header)}
    missing = [n for n in schema.fieldNames() if n not in position]
    if missing:
        raise ValueError(f"missing columns {missing}")
    filled = (row for row in rows if any(v is not None for v in row))
    while part := list(islice(filled, BATCH)):
        columns = {}
        for field in schema:
            at = position[field.name]
            values = [_convert(row[at] if at < len(row) else None, field.dataType) for row in part]
            whole = isinstance(field.dataType, (LongType, IntegerType))
            columns[field.name] = pd.array(values, dtype="Int64") if whole else pd.Series(values, dtype=object)
        yield pd.DataFrame(columns)


def decode_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, by header name.

    Adds ``source_file`` and ``error``: a workbook that cannot be read to its end gives
    one row more with only its name and the error.
    """
    ship_library(spark)
    out_schema = StructType([*schema.fields, StructField("source_file", StringType()), StructField("error", StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                try:
                    for frame in _frames(first_sheet_rows(bytes(content)), schema):
                        yield frame.assign(source_file=file_path, error=None)
                except Exception as err:
                    row = dict.fromkeys(schema.fieldNames()) | {"source_file": file_path, "error": f"{type(err).__name__}: {err}"}
                    yield pd.DataFrame([row])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    return files.mapInPandas(decode, out_schema)


def split_problems(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, problems): decoded rows, and the workbooks that could not be read."""
    rows = decoded.where(F.col("error").isNull()).drop("source_file", "error")
    problems = decoded.where(F.col("error").isNotNull()).select("source_file", "error")
    return rows, problems


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The rows and problems of the workbooks at ``path``; each is decoded anew when it is used."""
    return split_problems(decode_workbooks(spark, path, schema))
