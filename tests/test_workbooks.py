"""Workbook and archive decoding, checked by a round trip through hand-built files.

The workbooks below are made up for the test: a few wage-sheet rows written
as spreadsheet XML with shared strings, inline strings, numbers, booleans and
skipped cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter
from datetime import datetime

import pytest

from wagewise.plans import ingest
from wagewise.schema import WAGE_SHEET_COLUMNS
from wagewise.sources import workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, kind, shared):
    if value is None:
        return ""
    if kind == "s":
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    if kind == "b":
        return f'<c r="{ref}" t="b"><v>{value}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_workbook(rows, notes_first=False):
    """rows: list of (row number, [(column letter, value, kind)])."""
    shared: list[str] = []
    body = "".join(f'<row r="{n}">' + "".join(_cell(f"{c}{n}", v, k, shared) for c, v, k in cells) + "</row>"
                   for n, cells in rows)
    sheet = f'<?xml version="1.0"?><worksheet {_NS}><sheetData>{body}</sheetData></worksheet>'
    notes = f'<?xml version="1.0"?><worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row></sheetData></worksheet>'
    order = ('<sheet name="Notes" sheetId="2" r:id="rId2"/><sheet name="Data" sheetId="1" r:id="rId1"/>'
             if notes_first else '<sheet name="Data" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>')
    book = f'<?xml version="1.0"?><workbook {_NS} {_RNS}><sheets>{order}</sheets></workbook>'
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="x"/></Relationships>')
    sst = f'<?xml version="1.0"?><sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def make_archive(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


WAGE_ROWS = [
    (1, [("A", "Area", "s"), ("B", "Occ Title", "inline"), ("C", "OCC_CODE", "s"), ("D", "TOT_EMP", "inline"),
         ("E", "Annual", "s")]),
    (2, [("A", "24", "inline"), ("B", "  Façade Installers ", "s"), ("C", "47-2031", "s"), ("D", "1250", "n"),
         ("E", "1", "b")]),
    (3, [("A", "24", "inline"), ("C", "29-1141", "inline"), ("D", "1.5E3", "n")]),
    (5, [("B", "Nurses", "s"), ("E", "0", "b")]),
]


@pytest.fixture(scope="module")
def landed(spark):
    good = make_archive([("w/readme.txt", b"notes"), ("w/area_24_dl.XLSX", make_workbook(WAGE_ROWS, notes_first=False))])
    two_books = make_archive([("a.xlsx", make_workbook(WAGE_ROWS)), ("b.xlsx", make_workbook(WAGE_ROWS[:1]))])
    empty_sheet = make_archive([("e.xlsx", make_workbook(WAGE_ROWS[:1]))])
    notes_only = make_archive([("readme.txt", b"no workbook here")])
    rows = [
        ("in/good.zip", good), ("in/two.ZIP", two_books), ("in/empty.zip", empty_sheet),
        ("in/notes.zip", notes_only), ("in/broken.zip", good[:60]), ("in/readme.txt", b"x"),
    ]
    return spark.createDataFrame([(p, datetime(2025, 1, 1), len(c), c) for p, c in rows],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_members_and_choice(landed):
    got = {(r.path, r.position): (r.member, r.is_workbook, r.chosen)
           for r in workbooks.list_archive_members(landed).collect()}
    assert got[("in/good.zip", 0)] == ("w/readme.txt", False, False)
    assert got[("in/good.zip", 1)] == ("w/area_24_dl.XLSX", True, True)
    assert got[("in/two.ZIP", 1)] == ("b.xlsx", True, False)
    assert not any(p == "in/broken.zip" for p, _ in got)


def test_decode_round_trip(landed):
    rows = {(r.path, r.sheet_row): r for r in ingest.wage_archive_rows(landed).collect()}
    good = {k[1]: v for k, v in rows.items() if k[0] == "in/good.zip"}
    assert sorted(good) == [2, 3, 5]
    assert good[2].occ_title == "  façade installers " and good[2].tot_emp == "1250"
    assert good[2].annual == "true" and good[2].area == "24" and good[2].occ_code == "47-2031"
    assert good[3].occ_title is None and good[3].tot_emp == "1.5E3"
    assert good[5].annual == "false" and good[5].area is None
    assert good[2].a_mean is None
    assert not any(p in ("in/broken.zip", "in/notes.zip", "in/empty.zip") for p, _ in rows)


def test_a_damaged_file_gives_no_rows_and_stops_no_other(spark):
    header = WAGE_ROWS[0]

    def broken_after(rows: int) -> bytes:
        """A sheet whose XML ends in the middle of a row (made up for the test)."""
        book = make_workbook([header, *((n, [("A", "24", "n")]) for n in range(2, rows + 2))])
        with zipfile.ZipFile(io.BytesIO(book)) as z:
            members = [(i.filename, z.read(i)) for i in z.infolist()]
        return make_archive([("b.xlsx", make_archive([(n, d.replace(b"</sheetData></worksheet>", b"<row r=") if "sheet1" in n else d) for n, d in members]))])

    good = make_archive([("g.xlsx", make_workbook(WAGE_ROWS))])
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("d.xlsx", make_workbook(WAGE_ROWS))
    damaged = bytearray(buf.getvalue())
    damaged[60:90] = bytes(30)
    plain = make_workbook(WAGE_ROWS)
    with zipfile.ZipFile(io.BytesIO(plain)) as z:
        members = [(i.filename, re.sub(rb' r="[A-Z]*[0-9]+"', b"", z.read(i))) for i in z.infolist()]
    files = {"good.zip": good, "5000.zip": broken_after(5000), "25000.zip": broken_after(25000), "bytes.zip": bytes(damaged),
             "plain.zip": make_archive([("p.xlsx", make_archive(members))])}
    landed = spark.createDataFrame([(p, datetime(2025, 1, 1), len(c), c) for p, c in files.items()],
                                   "path string, modification_time timestamp, length bigint, content binary")
    found = Counter(r.path for r in ingest.wage_archive_rows(landed).collect())
    assert found == {"good.zip": 3, "plain.zip": 3}
    assert {r.path: r.reason for r in workbooks.quarantine_reasons(landed).collect()} == {p: "unreadable" for p in ("5000.zip", "25000.zip", "bytes.zip")}


def test_quarantine_reasons(landed):
    got = {r.path: r.reason for r in workbooks.quarantine_reasons(landed).collect()}
    assert got == {"in/empty.zip": "empty_sheet", "in/notes.zip": "no_workbook", "in/broken.zip": "unreadable",
                   "in/readme.txt": "not_landing_type"}


def test_headers_normalised_both_ways(landed):
    got = {(r.path, r.position): (r.header, r.normalized) for r in ingest.normalized_headers(landed).collect()}
    assert got[("in/good.zip", 2)] == ("Occ Title", "occ_title")
    for header, name in got.values():
        assert workbooks.normalize_header_name(header) == name
    assert workbooks.normalize_header_name("O*NET-SOC Code") == "onet_soc_code"
    assert workbooks.normalize_header_name("Größe") == "gre"


def test_colliding_headers_fail(spark):
    clash = make_archive([("c.xlsx", make_workbook([(1, [("A", "Occ Code", "s"), ("B", "OCC_CODE", "s")]),
                                                     (2, [("A", "1", "n")])]))])
    df = spark.createDataFrame([("c.zip", datetime(2025, 1, 1), len(clash), clash)],
                               "path string, modification_time timestamp, length bigint, content binary")
    with pytest.raises(Exception, match="normalise"):
        ingest.wage_archive_rows(df).collect()
    with pytest.raises(ValueError):
        ingest.normalized_headers(df)


def test_landed_test_data_ingests(spark, sf_mid):
    wages = ingest.run_ingest_wage_archives(spark, sf_mid)
    assert wages.count() > 0
    assert wages.where("sheet_row < 2").count() == 0
    assert wages.columns == ["path", "sheet_row", *WAGE_SHEET_COLUMNS]
