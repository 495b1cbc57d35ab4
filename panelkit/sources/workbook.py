"""Spreadsheet workbooks (.xlsx) read as sheet grids on the executors.

``spark.read.format("binaryFile")`` lists the workbook files; each file is
decoded inside one task by ``mapInPandas`` into rows of
``(workbook, sheet, row_idx, cells)``: the same grid shape the sheet jobs
consume.  An .xlsx file is a zip of XML parts, so the standard library is
enough: the decoder reads sheet names through the workbook relationships,
shared and inline strings, and each cell's stored text, placed by its cell
reference so gaps become NULL.  Parallelism is one task per file; a workbook
is bounded by the format, and any number of files spreads over the cluster.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelkit.vocabulary import SHEET_NAMES

GRID_SCHEMA = "workbook string, sheet string, row_idx bigint, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target)
        )
        out.append((sheet.get("name"), path))
    return out


def decode_workbook(content: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """Yield ``(sheet, row_idx, cells)`` for every stored row of the chosen sheets."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in archive.namelist():
        strings = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in strings.iter(f"{_MAIN}si")]
    wanted = set(sheets) if sheets is not None else None
    for name, part in _sheet_parts(archive):
        if wanted is not None and name not in wanted:
            continue
        root = ElementTree.fromstring(archive.read(part))
        next_row = 0
        for row in root.iter(f"{_MAIN}row"):
            r = row.get("r")
            row_idx = int(r) - 1 if r else next_row
            next_row = row_idx + 1
            cells: dict[int, str | None] = {}
            next_col = 0
            for c in row.iter(f"{_MAIN}c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else next_col
                next_col = col + 1
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    value = _text_of(node) if node is not None else None
                else:
                    value = v.text if v is not None else None
                cells[col] = value
            width = max(cells) + 1 if cells else 0
            yield name, row_idx, [cells.get(i) for i in range(width)]


def workbook_scan(
    spark: SparkSession,
    path_glob: str,
    sheets: Sequence[str] | None = SHEET_NAMES,
) -> DataFrame:
    """Decode every workbook matching ``path_glob`` into a sheet grid.

    ``workbook`` is the file path, so equal territory names in different
    workbooks never collide downstream.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    chosen = list(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                for sheet, row_idx, cells in decode_workbook(bytes(content), chosen):
                    rows.append((path, sheet, row_idx, cells))
            yield pd.DataFrame(rows, columns=["workbook", "sheet", "row_idx", "cells"])

    return files.mapInPandas(decode, GRID_SCHEMA)
