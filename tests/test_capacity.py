"""Workbook reading, header-keyed records and the ICU report."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

from carelake.operators import capacity
from carelake.sources import workbooks as wb

REGION = "Region 11 - Chicago Hospitals"


def _col(i: int) -> str:
    return chr(65 + i)


def make_xlsx(sheets: dict[str, list[list[str | float | None]]]) -> bytes:
    """A minimal .xlsx: text in shared strings, numbers as values, None as a skipped cell."""
    shared: list[str] = []
    parts = {}
    for n, (_name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(xml_rows) + "</sheetData></worksheet>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_tags = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, name in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns}><sheets>{sheet_tags}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


# Made-up hospitals and counts for the test.
BEDS = make_xlsx({REGION: [
    ["Snapshot taken 2020-12-04 11:00"],
    ["region 11 - chicago hospitals", "bed capacity: adult icu", "bed availability: adult icu"],
    ["Alpha", 20.0, 5.0], ["Beta", 10.0, 12.0], ["Gamma", "--", 3.0]],
    "Empty": [["Snapshot taken 2020-12-04 11:00"]]})
COVID = make_xlsx({REGION: [
    ["Snapshot taken 2020-12-04 11:00"],
    ["region 11 - chicago hospitals", "covids pts in icu status"],
    ["Alpha", 4.0], ["Gamma", 1.0]]})
WHEN = dt.datetime(2020, 12, 4, 11, 30)


def workbooks_df(spark):
    rows = [("juvare/daily_havbed/2020-12-04 1100 beds.xlsx", WHEN, BEDS),
            ("juvare/cdph_idph/2020-12-04 1100 covid.xlsx", WHEN, COVID),
            ("juvare/daily_havbed/2020-12-04.xlsx", WHEN, BEDS),
            ("juvare/daily_havbed/2020-13-40 beds.xlsx", WHEN, BEDS),
            ("juvare/daily_havbed/2020-12-5 0900 broken.xlsx", WHEN, b"not a zip")]
    return spark.createDataFrame(rows, "key string, arrived_at timestamp, content binary")


def test_sheet_split_reads_cells_as_stored(spark):
    rows = wb.workbook_sheet_split(workbooks_df(spark)).where("key like '%1100 beds%'").orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2, 3, 4]
    assert rows[1].cells == ["Alpha", "20.0", "5.0"]
    assert rows[3].cells == ["Gamma", "--", "3.0"]
    bad = wb.unreadable_workbooks(workbooks_df(spark)).collect()
    assert [r.key for r in bad] == ["juvare/daily_havbed/2020-12-5 0900 broken.xlsx"]


def test_snapshot_dates(spark):
    got = {r.key.split("/")[-1]: (r.token, r.snapshot_date, r.status)
           for r in capacity.snapshot_date(workbooks_df(spark).select("key")).collect()}
    assert got["2020-12-04 1100 beds.xlsx"] == ("2020-12-04", dt.date(2020, 12, 4), "OK")
    assert got["2020-12-04.xlsx"][2] == "QUARANTINED"
    assert got["2020-13-40 beds.xlsx"][2] == "QUARANTINED"
    assert got["2020-12-5 0900 broken.xlsx"] == ("2020-12-5", dt.date(2020, 12, 5), "OK")


def test_table_names_and_records(spark):
    recs = capacity.sheet_records(workbooks_df(spark)).collect()
    names = {r.table_name for r in recs}
    assert names == {"daily_have_bed_region_11___chicago_hospitals", "daily_cpdh_idph_region_11___chicago_hospitals"}
    alpha = [r for r in recs if r.hospital == "Alpha" and r.table_name.startswith("daily_have_bed_")][0]
    assert alpha.values["bed capacity: adult icu"] == "20.0"


def test_icu_report_matches_worked_example(spark):
    joined = capacity.capacity_join(capacity.sheet_records_full(workbooks_df(spark)))
    got = {r.hospital: (r.capacity, r.occupied, r.available, r.covid_icu)
           for r in capacity.icu_report(joined, "2020-12-04", REGION).collect()}
    d = Decimal
    assert got == {"Alpha": (d("20.0000"), d("15.0000"), d("5.0000"), d("4.0000")),
                   "Beta": (d("10.0000"), d("-2.0000"), d("12.0000"), None),
                   "Gamma": (None, None, None, d("1.0000"))}


def test_csv_reports_bind_by_name(spark):
    # Made-up CSV reports with reordered columns and a quoted name.
    a = 'collection_date,hospital_name,icu_beds\r\n2020-08-09,"Alpha, North",5\r\n2020-08-09,Beta,\r\n'
    b = "icu_beds,collection_date,hospital_name\n7,2020-08-09,Beta\nx,bad-date,Beta\n"
    files = spark.createDataFrame([("emr", dt.date(2020, 8, 9), "a.csv", a), ("hhs2", dt.date(2020, 8, 9), "b.csv", b)],
                                  "type string, day date, name string, content string")
    rows = capacity.capacity_csv_rows(files).collect()
    assert {(r.name, r.line_no, r.values["hospital_name"]) for r in rows} == {
        ("a.csv", 1, "Alpha, North"), ("a.csv", 2, "Beta"), ("b.csv", 1, "Beta"), ("b.csv", 2, "Beta")}
    daily = {(r.type, r.hospital_name): (r.icu_beds, r.n_reports) for r in capacity.hhs_icu_daily(
        capacity.capacity_csv_rows(files)).collect()}
    assert daily == {("emr", "Alpha, North"): (5, 1), ("emr", "Beta"): (None, 1), ("hhs2", "Beta"): (7, 1)}
