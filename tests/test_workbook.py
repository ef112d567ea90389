"""Reading one sheet from several workbooks, with a repeated header and blanks."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import types as T

from strata.sources import workbook
from strata.sources.workbook import read_sheet

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _write_book(path: str, sheets: dict[str, list[list]]) -> None:
    """A minimal workbook; its cell values are made up for the test."""
    strings: list[str] = []
    sheet_xml = {}
    for name, rows in sheets.items():
        body = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    strings.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            body.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml[name] = f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELS}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
            f'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
            for i in range(len(sheets))
        )
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, n in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheet_xml[n])
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')


def test_reads_named_sheet_from_many_books(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    header = ["Year", "Gross domestic product", "Personal income", "Gross domestic product"]
    _write_book(os.path.join(folder, "a.xlsx"), {
        "Notes": [["ignore me"]],
        "Merged Data": [header, [2013, 10.5, 7, 10.5], [2014, None, 8, 11.0]],
    })
    _write_book(os.path.join(folder, "b.xlsx"), {"Merged Data": [header, [2015, 12.25, "n/a", 12.0]]})
    schema = T.StructType([
        T.StructField("Year", T.IntegerType()),
        T.StructField("Gross domestic product", T.DoubleType()),
        T.StructField("Personal income", T.DoubleType()),
        T.StructField("Gross domestic product.1", T.DoubleType()),
    ])
    rows = read_sheet(spark, os.path.join(folder, "*.xlsx"), "Merged Data", schema).orderBy("Year").collect()
    assert [r["Year"] for r in rows] == [2013, 2014, 2015]
    assert rows[1]["Gross domestic product"] is None
    assert rows[2]["Personal income"] is None
    assert rows[2]["Gross domestic product.1"] == 12.0
    assert rows[0]["sheet_row"] == 2 and rows[0]["source_file"].endswith("a.xlsx")


def test_plain_numbers_are_taken_as_they_stand(tmp_path, monkeypatch):
    """Only a number with an exponent is written out; most cells need no conversion."""
    path = tmp_path / "book.xlsx"
    _write_book(str(path), {"S": [["a", "b", "c"], [12, -0.5, "007"]], "T": [["a"], ["1.5E3"], [1e22]]})
    assert workbook.sheet_rows(path.read_bytes(), "T")[1:] == [(2, ["1.5E3"]), (3, ["1" + 22 * "0"])]
    monkeypatch.setattr(workbook, "Decimal", None)
    assert workbook.sheet_rows(path.read_bytes(), "S")[1] == (2, ["12", "-0.5", "007"])
