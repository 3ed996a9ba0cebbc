"""Landed archives and workbooks decoded on the executors.

A workbook cannot be split, so parallelism is per landed file: files are
spread over tasks by a hash of their path, and each task decodes its files
with ``zipfile`` and a streaming XML parse inside ``mapInPandas``, yielding
rows in Arrow batches. Nothing but file bytes and decoded rows moves between
the JVM and the Python workers, and no file passes through the Spark driver.

Decoding rules (first tab in workbook order, row 1 as header):

* shared strings, inline strings and formula strings are text (lower-cased);
* number cells give the number text stored in the cell; booleans give
  'true' / 'false'; cells left out of the sheet are NULL;
* a sheet row with at least one cell is an output row, ``sheet_row`` being
  its row number in the sheet.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.functions.text import normalize_header_name

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")

# What reading a damaged archive, sheet or cell raises.
_DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, OSError, EOFError, RuntimeError)

# Quarantine reasons for landed files that yield no sheet rows.
UNREADABLE = "unreadable"
NO_WORKBOOK = "no_workbook"
NOT_LANDING_TYPE = "not_landing_type"
EMPTY_SHEET = "empty_sheet"


class UnreadableWorkbook(Exception):
    """The archive or workbook cannot be opened or parsed."""


# --------------------------------------------------------------------------------------
# Per-file helpers (run inside tasks)
# --------------------------------------------------------------------------------------

def archive_members(content: bytes) -> list[str]:
    """Member names in archive directory order; raises UnreadableWorkbook if not a zip."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [info.filename for info in archive.infolist()]
    except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
        raise UnreadableWorkbook(str(exc)) from exc


def first_workbook_member(members: Sequence[str]) -> str | None:
    """The first member whose name ends in '.xlsx', ignoring case."""
    for name in members:
        if name.lower().endswith(".xlsx"):
            return name
    return None


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - 64)
    return index


def _text_of(element) -> str:
    """Concatenated <t> text of a shared-string item or inline string (rich runs included)."""
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise UnreadableWorkbook("workbook has no sheets")
    rel_id = sheets[0].get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise UnreadableWorkbook("first sheet has no relationship target")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _text_of(inline).lower()
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)].lower()
    if kind == "b":
        return "true" if v.text.strip() == "1" else "false"
    if kind in ("str", "e"):
        return v.text.lower()
    return v.text


def sheet_rows(workbook_bytes: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: text}) for every row of the first tab that holds a cell.

    Header cells are returned as stored (row 1 is not lower-cased here: header
    names are normalised separately).
    """
    try:
        book = zipfile.ZipFile(io.BytesIO(workbook_bytes))
        sheet_path = _first_sheet_path(book)
        shared = _shared_strings(book)
        stream = book.open(sheet_path)
    except _DAMAGE as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    number = 0
    try:
        for _, elem in ElementTree.iterparse(stream, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            # Rows and cells without a reference follow the one before.
            number = int(elem.get("r") or number + 1)
            cells: dict[int, str | None] = {}
            next_col = 1
            for cell in elem.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                match = _CELL_REF.match(ref) if ref else None
                col = _column_index(match.group(1)) if match else next_col
                next_col = col + 1
                if number == 1:
                    cells[col] = _raw_cell_text(cell, shared)
                else:
                    cells[col] = _cell_value(cell, shared)
            if cells:
                yield number, cells
            elem.clear()
    except _DAMAGE as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    finally:
        stream.close()
        book.close()


def _raw_cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _text_of(inline)
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "true" if v.text.strip() == "1" else "false"
    return v.text


def workbook_bytes_of(path: str, content: bytes) -> bytes | None:
    """The workbook inside a landed file: the file itself for '.xlsx', the first
    '.xlsx' member for '.zip'; None when an archive holds no workbook."""
    lower = path.lower()
    if lower.endswith(".xlsx"):
        return content
    members = archive_members(content)
    member = first_workbook_member(members)
    if member is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return archive.read(member)
    except _DAMAGE as exc:
        raise UnreadableWorkbook(str(exc)) from exc


# --------------------------------------------------------------------------------------
# Spark jobs
# --------------------------------------------------------------------------------------

def ship_code_with_tasks() -> None:
    """Send this package's code to the Python workers inside each task.

    The decoders below run in Python workers on executors, which may not
    have this package installed; pickling its functions by value lets them
    run anywhere the task runs.
    """
    import wagewise
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(wagewise)


def _spread(landed: DataFrame) -> DataFrame:
    """Spread landed files over tasks by path so each task decodes a few whole files."""
    ship_code_with_tasks()
    return landed.repartition(F.col("path"))


def _by_suffix(landed: DataFrame, suffix: str) -> DataFrame:
    return landed.where(F.lower(F.col("path")).endswith(suffix))


MEMBER_SCHEMA = "path string, position int, member string, is_workbook boolean, chosen boolean"


def list_archive_members(landed: DataFrame) -> DataFrame:
    """Every member of every readable '.zip' archive, marking the workbook the ingest reads."""

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    names = archive_members(content)
                except UnreadableWorkbook:
                    continue
                chosen = first_workbook_member(names)
                seen = False
                for i, name in enumerate(names):
                    is_book = name.lower().endswith(".xlsx")
                    pick = is_book and name == chosen and not seen
                    seen = seen or pick
                    out.append((path, i, name, is_book, pick))
            yield pd.DataFrame(out, columns=["path", "position", "member", "is_workbook", "chosen"])

    zips = _spread(_by_suffix(landed, ".zip").select("path", "content"))
    return zips.mapInPandas(members, MEMBER_SCHEMA)


def decode_files(landed: DataFrame, columns: Sequence[str], chunk_rows: int = 10000) -> DataFrame:
    """Decode each landed file's first sheet: (path, sheet_row, *columns, reason, length), all cells as text.

    Header names are normalised; cells under a header outside ``columns`` are
    dropped and columns without a header are NULL. A file that cannot be
    opened, is damaged anywhere, or holds no rows gives a single row with the reason and its
    length instead: a file's rows leave the task only once its last one has been read. A file whose
    headers are empty or collide after normalisation fails the job, unless no columns are asked for.
    """
    cols = list(columns)
    fields = [("path", "string", pa.string()), ("sheet_row", "int", pa.int32()), *[(c, "string", pa.string()) for c in cols],
              ("reason", "string", pa.string()), ("length", "long", pa.int64())]
    types = pa.schema([(name, kind) for name, _, kind in fields])

    def packed(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.types)], schema=types)

    def sheet(path: str, content: bytes) -> tuple[str | None, list[pa.RecordBatch]]:
        """Why a file has no rows, or its rows."""
        if not path.lower().endswith((".zip", ".xlsx")):
            return NOT_LANDING_TYPE, []
        try:
            book = workbook_bytes_of(path, content)
            if book is None:
                return NO_WORKBOOK, []
            out: list[list] = []
            read: list[pa.RecordBatch] = []
            positions: dict[int, int] = {}
            for number, cells in sheet_rows(book):
                if number == 1:
                    names = _checked_names(path, {pos: (text or "") for pos, text in cells.items()}) if cols else {}
                    positions = {pos: 2 + cols.index(name) for pos, name in names.items() if name in cols}
                    continue
                record = [path, number] + [None] * (len(cols) + 2)
                for pos, text in cells.items():
                    if pos in positions:
                        record[positions[pos]] = text
                out.append(record)
                if len(out) >= chunk_rows:
                    read.append(packed(out))
                    out = []
            if out:
                read.append(packed(out))
            return (None, read) if read else (EMPTY_SHEET, [])
        except UnreadableWorkbook:
            return UNREADABLE, []

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, content in zip(*(c.to_pylist() for c in batch.columns)):
                reason, rows = sheet(path, content)
                yield from rows if reason is None else [packed([[path, None, *[None] * len(cols), reason, length]])]

    files = _spread(landed.select("path", "length", "content"))
    return files.mapInArrow(decode, ", ".join(f"{name} {kind}" for name, kind, _ in fields))


def rows_of_files(decoded: DataFrame) -> DataFrame:
    """The sheet rows out of decoded files."""
    return decoded.where("reason IS NULL").drop("reason", "length")


def files_without_rows(decoded: DataFrame) -> DataFrame:
    """(path, reason, length) of the decoded files that gave no rows."""
    return decoded.where("reason IS NOT NULL").select("path", "reason", "length")


def quarantine_reasons(landed: DataFrame) -> DataFrame:
    """Landed files that yield no sheet rows, with the reason and their byte length."""
    return files_without_rows(decode_files(landed, []))


def _checked_names(path: str, headers: dict[int, str]) -> dict[int, str]:
    names = {}
    seen: dict[str, str] = {}
    for pos, header in sorted(headers.items()):
        name = normalize_header_name(header)
        if not name:
            raise ValueError(f"{path}: header {header!r} in column {pos} normalises to an empty name")
        if name in seen:
            raise ValueError(f"{path}: headers {seen[name]!r} and {header!r} both normalise to {name!r}")
        seen[name] = header
        names[pos] = name
    return names


HEADER_SCHEMA = "path string, position int, header string"


def header_cells(landed: DataFrame) -> DataFrame:
    """(path, position, header) for every header cell (row 1) of each readable landed sheet."""

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    book = workbook_bytes_of(path, content)
                    if book is None:
                        continue
                    for number, cells in sheet_rows(book):
                        if number == 1:
                            out += [(path, pos, text) for pos, text in sorted(cells.items())]
                        break
                except UnreadableWorkbook:
                    continue
            yield pd.DataFrame(out, columns=["path", "position", "header"])

    landing = landed.where(F.lower(F.col("path")).endswith(".zip") | F.lower(F.col("path")).endswith(".xlsx"))
    return _spread(landing.select("path", "content")).mapInPandas(headers, HEADER_SCHEMA)
