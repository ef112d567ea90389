"""One named sheet from many spreadsheet workbooks (.xlsx), read in parallel.

Spark's ``binaryFile`` source lists and reads the workbooks; each task opens its
files' zip containers and reads the sheet's cells (numbers, shared or inline strings
and blanks; formulas contribute their cached value). The first row is the header, with
repeated names suffixed ``.1``, ``.2`` (see ``strata.sources.delimited``). Every output
row carries its source file and 1-based sheet row number.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.delimited import dedupe_headers

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
_PLAIN_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?")


@cache
def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    for s in book.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(_REL)].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise KeyError(f"sheet {sheet!r} not found")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of one sheet; missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        root = ElementTree.fromstring(zf.read(_sheet_path(zf, sheet)))
    rows = []
    for row in root.iter(_ROW):
        cells: dict[int, str | None] = {}
        for c in row.iterfind(_CELL):
            col = _column_index(c.get("r").rstrip("0123456789"))
            kind = c.get("t")
            v = c.find(_VALUE)
            if kind == "s" and v is not None:
                cells[col] = strings[int(v.text)]
            elif kind == "inlineStr":
                cells[col] = "".join(t.text or "" for t in c.iter(_TEXT))
            elif v is not None and v.text and kind in (None, "n"):
                plain = _PLAIN_NUMBER.fullmatch(v.text)
                cells[col] = v.text if plain else format(Decimal(v.text), "f")  # large numbers may have an exponent
            else:
                cells[col] = None if v is None else v.text
        width = max(cells) + 1 if cells else 0
        rows.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return rows


def sheet_cells(files: DataFrame, sheet: str, names: list[str]) -> DataFrame:
    """Cell texts of ``sheet`` from workbooks given as rows of ``path`` and ``content``.

    Columns are matched to the (deduplicated) header by name; blank cells and absent columns
    are null. Output adds ``source_file`` and ``sheet_row``.
    """
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType())]
        + [T.StructField(n, T.StringType()) for n in names]
    )

    def cells(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                where = {h: i for i, h in enumerate(dedupe_headers([h or "" for h in rows[0][1]]))}
                places = [where.get(n, -1) for n in names]
                yield pd.DataFrame(
                    [[path, number, *[values[i] if 0 <= i < len(values) else None for i in places]]
                     for number, values in rows[1:]],
                    columns=schema.fieldNames(), dtype=object)

    return files.select("path", "content").mapInPandas(cells, schema)


def read_workbooks(spark: SparkSession, path_glob: str) -> DataFrame:
    """``path`` and ``content`` of every workbook matching ``path_glob``."""
    return spark.read.format("binaryFile").load(path_glob).select("path", "content")


def read_sheet(spark: SparkSession, path_glob: str, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows of ``sheet`` from every workbook matching ``path_glob``, typed by ``schema``.

    A blank cell, or one that does not cast to its column's type, is null; ``sheet_cells``
    keeps the raw text. Output adds ``source_file`` and ``sheet_row``.
    """
    text = sheet_cells(read_workbooks(spark, path_glob), sheet, schema.fieldNames())
    return text.select("source_file", "sheet_row",
                       *[F.col(_quoted(n)).try_cast(schema[n].dataType).alias(n) for n in schema.fieldNames()])


def _quoted(name: str) -> str:
    """A column reference that keeps dots and spaces in the name literal."""
    return "`" + name.replace("`", "``") + "`"
