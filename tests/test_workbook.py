"""Workbook decoding: generated .xlsx files reproduce the grid they were written from."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape
from panelkit.sources.workbook import decode_workbook


def _col_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(ord("A") + r) + out
    return out


def write_xlsx(path: str, grid: dict[str, list[tuple[int, list]]]) -> None:
    """A minimal .xlsx writer for tests: even columns use shared strings, odd ones inline strings."""
    shared: list[str] = []
    index: dict[str, int] = {}
    sheet_xml = []
    for rows in grid.values():
        body = []
        for row_idx, cells in rows:
            cs = []
            for j, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{_col_letters(j)}{row_idx + 1}"
                if j % 2 == 0:
                    if v not in index:
                        index[v] = len(shared)
                        shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
                else:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            body.append(f'<row r="{row_idx + 1}">{"".join(cs)}</row>')
        sheet_xml.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{''.join(body)}</sheetData></worksheet>"
        )
    names = list(grid)
    book = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        + "".join(
            f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, n in enumerate(names)
        )
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(names))
        )
        + "</Relationships>"
    )
    sst = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        + "</sst>"
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)


def _trimmed(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def test_decoder_reads_gaps_rich_and_shared_text(tmp_path):
    path = os.path.join(tmp_path, "one.xlsx")
    write_xlsx(path, {"Per capita": [(0, ["Title"]), (3, ["Country", None, "2023"]), (4, ["A, b", "x", "1.5e-05"])]})
    got = list(decode_workbook(open(path, "rb").read()))
    assert got == [
        ("Per capita", 0, ["Title"]),
        ("Per capita", 3, ["Country", None, "2023"]),
        ("Per capita", 4, ["A, b", "x", "1.5e-05"]),
    ]
