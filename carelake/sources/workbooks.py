"""Reading bed-capacity workbooks (``.xlsx``) into sheet rows.

Spark has no spreadsheet source, so each workbook's bytes are unpacked on
the executors with ``zipfile`` and the C expat parser inside
``mapInPandas``.  The reader emits one row per sheet row, together with the
sheet's header row, so pairing cells with headers needs no join later.
Cells are read as stored: shared and inline strings, numbers as their
stored text ('20.0' stays '20.0'), booleans and cached formula values;
skipped cells become ''.  Unreadable files yield a single row carrying an
error so that callers can quarantine them.
"""

from __future__ import annotations

import sys
import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors receive this module's code with the task, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROWS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("md5", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

# Sheet rows handed to Spark at a time.
ROWS_AT_ONCE = 2_000

_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class WorkbookError(Exception):
    pass


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


CHUNK = 1 << 16


def _no_doctype(*_args) -> None:
    raise WorkbookError("entity declarations are not accepted")


def _parse(zf: zipfile.ZipFile, part: str, start=None, end=None, chars=None) -> Iterator[None]:
    """Unzip and parse one part piece by piece; control returns to the caller after each."""
    parser = expat.ParserCreate(namespace_separator="|")
    parser.StartDoctypeDeclHandler = _no_doctype
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.buffer_text = True
    with zf.open(part) as stream:
        while piece := stream.read(CHUNK):
            parser.Parse(piece)
            yield
    parser.Parse(b"", True)
    yield


def _read(*args) -> None:
    """Parse a whole part."""
    for _ in _parse(*args):
        pass


def _local(name: str) -> str:
    return name.rsplit("|", 1)[-1]


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out: list[str] = []
    state = {"in_si": False, "in_t": False, "in_rph": False, "buf": []}

    def start(name, attrs):
        tag = _local(name)
        if tag == "si":
            state["in_si"], state["buf"] = True, []
        elif tag == "rPh":
            state["in_rph"] = True
        elif tag == "t" and state["in_si"] and not state["in_rph"]:
            state["in_t"] = True

    def end(name):
        tag = _local(name)
        if tag == "si":
            out.append("".join(state["buf"]))
            state["in_si"] = False
        elif tag == "rPh":
            state["in_rph"] = False
        elif tag == "t":
            state["in_t"] = False

    def chars(text):
        if state["in_t"]:
            state["buf"].append(text)

    _read(zf, "xl/sharedStrings.xml", start, end, chars)
    return out


def _sheet_list(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels: dict[str, str] = {}

    def rel_start(name, attrs):
        if _local(name) == "Relationship":
            rels[attrs.get("Id")] = attrs.get("Target", "")

    _read(zf, "xl/_rels/workbook.xml.rels", rel_start)
    sheets: list[tuple[str, str]] = []

    def wb_start(name, attrs):
        if _local(name) == "sheet":
            rid = attrs.get(f"{_REL_NS}|id")
            target = rels.get(rid, "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            sheets.append((attrs.get("name", ""), path))

    _read(zf, "xl/workbook.xml", wb_start)
    return sheets


def _sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(zero-based row index, cells) for every row present in a worksheet, while it is unzipped."""
    rows: list[tuple[int, list[str]]] = []
    st = {"row": None, "cells": None, "next_row": 0, "next_col": 0, "col": 0, "type": None,
          "text": None, "capture": False, "in_is": False, "in_rph": False}

    def start(name, attrs):
        tag = _local(name)
        if tag == "row":
            r = attrs.get("r")
            st["row"] = int(r) - 1 if r and r.isdigit() else st["next_row"]
            st["cells"], st["next_col"] = {}, 0
        elif tag == "c" and st["cells"] is not None:
            ref = _CELL_REF.match(attrs.get("r", "") or "")
            st["col"] = _column_index(ref.group(1)) if ref else st["next_col"]
            st["type"], st["text"] = attrs.get("t", "n"), None
        elif tag == "is":
            st["in_is"], st["text"] = True, []
        elif tag == "rPh":
            st["in_rph"] = True
        elif tag == "v" or (tag == "t" and st["in_is"] and not st["in_rph"]):
            st["capture"] = True
            if tag == "v":
                st["text"] = []

    def end(name):
        tag = _local(name)
        if tag in ("v", "t"):
            st["capture"] = False
        elif tag == "rPh":
            st["in_rph"] = False
        elif tag == "is":
            st["in_is"] = False
        elif tag == "c" and st["cells"] is not None:
            raw = "".join(st["text"]) if st["text"] is not None else None
            if raw is not None:
                kind = st["type"]
                if kind == "s":
                    idx = int(raw) if raw.strip().isdigit() else -1
                    value = shared[idx] if 0 <= idx < len(shared) else ""
                elif kind == "b":
                    value = "TRUE" if raw.strip() == "1" else "FALSE"
                else:
                    value = raw
                st["cells"][st["col"]] = value
            st["next_col"] = st["col"] + 1
        elif tag == "row" and st["cells"] is not None:
            cells = st["cells"]
            width = max(cells) + 1 if cells else 0
            rows.append((st["row"], [cells.get(i, "") for i in range(width)]))
            st["next_row"] = st["row"] + 1
            st["cells"] = None

    def chars(text):
        if st["capture"] and st["text"] is not None:
            st["text"].append(text)

    for _ in _parse(zf, part, start, end, chars):
        yield from rows
        rows.clear()


def read_workbook(content: bytes) -> list[tuple[str, int, Iterator[tuple[int, list[str]]]]]:
    """All sheets of one workbook: (name, index, rows), where rows are read as they are taken.

    Every part is parsed to its end before, so a damaged workbook gives no row.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
        shared, sheets = _shared_strings(zf), _sheet_list(zf)
        for _, path in sheets:
            _read(zf, path)
        return [(name, index, _sheet_rows(zf, path, shared)) for index, (name, path) in enumerate(sheets)]
    except (zipfile.BadZipFile, zlib.error, KeyError, expat.ExpatError, ValueError, OSError, EOFError, NotImplementedError, RuntimeError) as exc:
        raise WorkbookError(str(exc)) from exc


def _records(key: str, arrived_at, md5: str, content: bytes) -> Iterator[tuple]:
    """Rows of one workbook from each sheet's second row on, or one row that tells why it cannot be read."""
    try:
        sheets = read_workbook(content)
    except WorkbookError as exc:
        yield key, arrived_at, md5, None, None, None, None, None, str(exc) or "unreadable"
        return
    for name, index, rows in sheets:
        header = None
        for row_no, cells in rows:
            if row_no == 1:
                header = cells
            if row_no >= 1:
                yield key, arrived_at, md5, name, index, row_no, cells, header, None


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in SHEET_ROWS.fields]
    for batch in batches:
        records = itertools.chain.from_iterable(_records(*row) for row in batch[columns[:3] + ["content"]].itertuples(index=False, name=None))
        while out := list(itertools.islice(records, ROWS_AT_ONCE)):
            yield pd.DataFrame(out, columns=columns)


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Every sheet row after row 0 of every distinct (key, content), plus unreadable-file markers.

    Rows carry the latest arrival of their own content, where it is known.
    """
    arrived = F.col("arrived_at") if "arrived_at" in workbooks.columns else F.lit(None).cast("timestamp")
    distinct = workbooks.select("key", "content", arrived.alias("arrived_at")).groupBy("key", F.md5("content").alias("md5")).agg(
        F.max("arrived_at").alias("arrived_at"), F.min("content").alias("content"))
    return distinct.mapInPandas(_split_batches, SHEET_ROWS)


def workbook_sheet_split(workbooks: DataFrame) -> DataFrame:
    """(key, sheet, sheet_index, row_no, cells) for readable workbooks."""
    return sheet_rows(workbooks).where(F.col("error").isNull()).select(
        "key", "sheet", "sheet_index", "row_no", "cells")


def unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks that could not be read, with the reason, for the quarantine."""
    return sheet_rows(workbooks).where(F.col("error").isNotNull()).select("key", "error")
