"""Workbook data source: round trips, row limits and foreign workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from stocksight.sources import workbooks

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("amount", T.DecimalType(19, 9)),
    T.StructField("at", T.TimestampNTZType()), T.StructField("ok", T.BooleanType())])

# Made-up values chosen to stress the cell encoding: Arabic text, padding,
# control characters, a literal escape-like sequence and a carriage return.
ROWS = [
    (1, "منتج تجريبي", 54.12, Decimal("0.000000000"), dt.datetime(2024, 1, 5, 10, 30), True),
    (2, "  padded\t", -0.1, Decimal("-12.345678901"), dt.datetime(1999, 12, 31, 0, 0), False),
    (3, "ctl\x1cchar _x0041_ cr\rlf", 1e-300, None, None, None),
    (4, "", None, Decimal("1234567890.123456789"), dt.datetime(2024, 2, 29, 23, 59, 59, 999_999), True),
    (9_007_199_254_740_993, None, 3.141592653589793, Decimal("1"), None, False),
]


def _fresh():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "books")


def _books(path):
    return [os.path.join(path, n) for n in os.listdir(path) if n.endswith(".xlsx")]


def test_round_trip_keeps_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    path = _fresh()
    workbooks.write_workbooks(df, path, "Cleaned Data")
    back = workbooks.read_workbooks(spark, path, SCHEMA, "Cleaned Data").collect()
    assert sorted(map(tuple, back), key=lambda r: r[0]) == sorted(ROWS, key=lambda r: r[0])


def test_blank_rows_and_empty_results_are_kept(spark):
    blank = spark.createDataFrame([(None,) * 6, (1, "x", None, None, None, None)], SCHEMA)
    path, empty = _fresh(), _fresh()
    workbooks.write_workbooks(blank.coalesce(1), path)
    assert workbooks.read_workbooks(spark, path, SCHEMA).count() == 2
    workbooks.write_workbooks(blank.limit(0), empty)
    (book,) = _books(empty)
    with open(book, "rb") as stream:
        assert list(workbooks.cell_texts(stream)) == [SCHEMA.names]


def test_row_limit_starts_new_files(spark):
    df = spark.createDataFrame([(i, f"n{i}", float(i), None, None, None)
                                for i in range(25)], SCHEMA).coalesce(1)
    path = _fresh()
    workbooks.write_workbooks(df, path, max_rows=10)
    assert len(_books(path)) == 3 == len([n for n in os.listdir(path) if not n.startswith(".")])
    assert workbooks.read_workbooks(spark, path, SCHEMA).count() == 25


def test_a_second_export_replaces_the_first(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = _fresh()
    workbooks.write_workbooks(df.repartition(4), path)
    workbooks.write_workbooks(df.limit(1), path)
    assert workbooks.read_workbooks(spark, path, SCHEMA).count() == 1
    earlier, = os.listdir(os.path.join(os.path.dirname(path), "_earlier"))
    assert workbooks.read_workbooks(spark, f"{os.path.dirname(path)}/_earlier/{earlier}", SCHEMA).count() == len(ROWS)


def _foreign_workbook(path):
    """A workbook as other tools write it: shared strings, gaps, date serials."""
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="D2"><v>45296.5</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="str"><v>x</v></c></row>'
        '</sheetData></worksheet>')
    strings = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
               '<si><t> id </t></si><si><t>name</t></si><si><t>at</t></si>'
               '<si><r><t>not</t></r><r><t> a number</t></r></si></sst>')
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
          '<sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="/xl/worksheets/sheet1.xml"/>'
            '</Relationships>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", wb)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", strings)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)


def test_reads_shared_strings_gaps_and_serial_dates(spark):
    folder = _fresh()
    os.makedirs(folder)
    _foreign_workbook(os.path.join(folder, "extract.xlsx"))
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("at", T.TimestampNTZType())])
    rows = sorted(map(tuple, workbooks.read_workbooks(spark, folder, schema, "Data").collect()),
                  key=str)
    assert rows == sorted([(7, None, dt.datetime(2024, 1, 5, 12, 0)), (None, "x", None)], key=str)


def test_cells_that_do_not_fit_are_null(spark):
    texts = ["7", " 8 ", "7.5", "1E3", "99999999999999999999", "x", "2024-01-05 10:30:00", "45296.5", "true", ""]
    path = _fresh()
    workbooks.write_workbooks(spark.createDataFrame([(t,) * 4 for t in texts], "i string, d string, t string, b string"),
                              path)
    found = workbooks.read_workbooks(spark, path, "i int, d decimal(9,1), t timestamp_ntz, b boolean, none int").collect()
    assert {r.i for r in found} == {7, 8, 1000, None}
    assert {r.d for r in found} == {*map(Decimal, ("7", "8", "7.5", "1000", "45296.5")), None}
    assert {dt.datetime(2024, 1, 5, 10, 30), dt.datetime(2024, 1, 5, 12)} <= {r.t for r in found}
    assert {r.b for r in found} == {True, None} and {r.none for r in found} == {None}


def test_a_very_long_row_is_kept(spark):
    long = [(1, "x" * 3_000_000, None, None, None, None), (2, "short", None, None, None, None)]
    path = _fresh()
    workbooks.write_workbooks(spark.createDataFrame(long, SCHEMA).coalesce(1), path, "S")
    back = workbooks.read_workbooks(spark, path, SCHEMA, "S").collect()
    assert sorted(map(tuple, back)) == long


def test_rows_are_read_without_building_elements(tmp_path, monkeypatch):
    path = str(tmp_path / "made-up.xlsx")
    workbooks._archive(path, "S", iter(['<row><c><v>1</v></c><c/><c t="inlineStr"><is><t>a</t><t>_x0041_</t></is></c></row>'] * 3))
    monkeypatch.setattr(workbooks.ElementTree, "iterparse", None)
    with open(path, "rb") as stream:
        assert list(workbooks.cell_texts(stream, "S")) == [["1", None, "aA"]] * 3


def test_rows_written_plainly_are_not_parsed(tmp_path, monkeypatch):
    path, parsed = str(tmp_path / "made-up.xlsx"), []
    workbooks._archive(path, "S", iter(['<row><c><v>1</v></c><c/></row>'] * 9))
    monkeypatch.setattr(workbooks, "BLOCK", 100)
    monkeypatch.setattr(workbooks, "_parsed_rows", lambda blocks, _: parsed.append(b"".join(blocks)) or iter(()))
    with open(path, "rb") as stream:
        assert list(workbooks.cell_texts(stream, "S")) == [["1", None]] * 9
    assert b"<row" not in parsed[0]


@pytest.mark.parametrize("odd, cells", [  # made-up rows, written in unusual ways
    ("<!-- </row> --><row><c><v>2</v></c></row>", ["2"]),
    ('<row><c t="str"><v><![CDATA[</row>&]]></v></c></row>', ["</row>&"]),
    ('<row r="2"/>', []), ("\n<row ><c ><v>&#50;</v></c></row>", ["2"]),
    ('<row><c t="str"><f>A1</f><v>2</v></c><c><v></v></c></row>', ["2", ""]),
    ('<row r="2" ht="9"><c r="B2" s="1" t="b"><v>1</v></c><c r="D2" t="s"><v>0</v></c></row>', [None, "true", None, "sh"]),
    ('<row><c t="inlineStr"><is><t>&amp;lt;&quot;_x0041_</t></is></c><c t="inlineStr"/></row>', ['&lt;"A', ""])])
@pytest.mark.parametrize("block", [40, 1 << 18])
def test_unusual_rows_are_kept_in_place(odd, cells, block, monkeypatch):
    monkeypatch.setattr(workbooks, "BLOCK", block)
    plain = '<row><c t="str"><v>a&lt;</v></c><c/></row>'
    sheet = f'<?xml version="1.0" encoding="UTF-8"?>\n<worksheet xmlns="{workbooks.MAIN}"><sheetData>{plain}{plain}{odd}{plain}</sheetData></worksheet>'
    assert list(workbooks._sheet_rows(io.BytesIO(sheet.encode()), ["sh"])) == [["a<", None]] * 2 + [cells, ["a<", None]]
