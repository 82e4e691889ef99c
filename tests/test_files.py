import io
import zipfile

from stayflow.plans import file_jobs
from stayflow.sources.workbooks import csv_records, field, read_records, sheet_records

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook() -> bytes:
    """A made-up workbook: its first sheet is the second file, with shared, formatted, inline, date and number cells."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="A" sheetId="2" r:id="r2"/><sheet name="B" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy"/><numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="22"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t> name </t></si><si><r><t>long </t></r><r><t>text</t></r></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>when</t></is></c></row>'
                                    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" s="1"><v>43831.5</v></c></row>'
                                    '<row r="3"><c r="A3"><v>31.50</v></c><c r="B3" s="3"><v>7</v></c><c r="C3" s="2"><v>43831.000011574</v></c></row></sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_workbook_cells():
    assert sheet_records(workbook()) == [
        [" name ", None, "when"], ["long text", None, "2020-01-01 12:00:00"], ["31.50", "7", "2020-01-01 00:00:01"]]


def test_csv_fields():
    text = '﻿name,note\r\n" a ","x, ""y""\nz"\r\n,\r\n'
    assert csv_records(text.encode()) == [["name", "note"], [" a ", 'x, "y"\nz'], [None, None]]
    assert csv_records(b"a," + b"b" * 200_000) == [["a", "b" * 200_000]]


def test_records_of_both_kinds_share_a_table(spark):
    files = spark.createDataFrame([("a.xlsx", workbook()), ("b.csv", b"when,other\nnow,1\n")], "file_name string, content binary")
    rows = read_records(files).filter("number > 0").select("file_name", "number", field("name").alias("name"), field("when").alias("at"))
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a.xlsx", 1, "long text", "2020-01-01 12:00:00"), ("a.xlsx", 2, "31.50", "2020-01-01 00:00:01"), ("b.csv", 1, None, "now")]


def test_register_and_upload_jobs(spark, sf001):
    visits = file_jobs.clean_register_files(spark, sf001)
    assert visits.count() == visits.select("no_registrasi").distinct().count() > 500
    assert visits.filter("los not between 0 and 19 or usia is null or ruang_perawatan is null").count() == 0
    scored = file_jobs.score_upload_files(spark, sf001)
    per_file = scored.groupBy("file_name").agg({"baris": "max", "predicted": "count"}).collect()
    assert per_file and all(r["max(baris)"] == r["count(predicted)"] for r in per_file)
