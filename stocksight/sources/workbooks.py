"""Spreadsheet workbooks (.xlsx), written and read by Spark jobs.

A workbook is a zip archive with one XML file per sheet.  Column functions
turn rows into cells and cells into typed values; tasks only put finished row
texts into archives, and take cell texts out of them.  Each task writes its own
workbooks and every workbook is read by one task.  Files are reached through
``pyarrow.fs``, so folders may be on any shared storage it knows.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from xml.etree import ElementTree
from xml.parsers.expat import ParserCreate
from xml.sax.saxutils import quoteattr, unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.session import ship_package
from stocksight.sources.paths import filesystem
from stocksight.sources.stored import new_folder, replace_folder

# A worksheet holds 1,048,576 rows; one is the header.
MAX_DATA_ROWS = 1_048_575
# Dates are days since this one.
EPOCH = "timestamp_ntz'1899-12-30 00:00:00'"
DAY = 86_400
# XML cannot carry these characters (and reads a carriage return as a line
# feed), so workbooks write them as _xHHHH_.
UNWRITABLE = "".join(map(chr, (*range(0x00, 0x09), *range(0x0B, 0x20), 0xFFFE, 0xFFFF)))

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
ROW, CELL, VALUE, TEXT = (f"{MAIN}}}{name}" for name in ("row", "c", "v", "t"))
# A sheet's beginning, its rows and its cells as most programs write them: a cell
# has a place, then either text, or a kind and a value.  The last group takes
# whatever is written in another way.
PLAIN_HEAD = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:<\?xml(?: (?:version|standalone)=[\"'][\w.]+[\"']| encoding=[\"'](?i:utf-8)[\"'])*\s*\?>\s*)?"
    rb'<worksheet(?: [^<>]*)? xmlns="%b"[^<>]*>(?:<(?!!)[^<>]*>)*' % MAIN.encode())
PLAIN_ROW = re.compile("<row(?: [^<>]*[^<>/])?>")
PLAIN_CELL = re.compile(
    '<c(?: r="([A-Z]+)[0-9]+")?(?: s="[0-9]+")?(?:/>|(?: t="(inlineStr)"><is><t(?: xml:space="preserve")?>([^<]*)</t></is>'
    '|(?: t="(b|e|n|s|str)")?><v>([^<]+)</v>)</c>)|(.)', re.DOTALL)
BLOCK = 1 << 18


# Writing

def _text(text: Column) -> Column:
    """Text with everything escaped that XML or the format would misread."""
    value = F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                      F.lit(">"), F.lit("&gt;"))
    # Text that looks like an escape has its underscore escaped.
    value = F.regexp_replace(value, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    escaped = F.reduce(F.split(F.lit(UNWRITABLE), ""), value, lambda part, c: F.when(c == "", part).otherwise(
        F.replace(part, c, F.format_string("_x%04X_", F.ascii(c)))))
    unwritable = "\\x00-\\x08\\x0b-\\x1f\\x{fffe}\\x{ffff}"
    # Most texts hold none of these characters and stay as they are.
    return F.when(text.rlike(f"[&<>_{unwritable}]"), F.when(text.rlike(f"[{unwritable}]"), escaped).otherwise(
        value)).otherwise(text)


def _cell(field: T.StructField) -> Column:
    """The cell that holds a column's value: a number, a date, a truth value or text."""
    value, kind = F.col(_quoted(field.name)), field.dataType
    text = F.concat(F.lit('<c t="inlineStr"><is><t xml:space="preserve">'), _text(value.cast("string")),
                    F.lit("</t></is></c>"))

    def plain(number: Column, attributes: str = "") -> Column:
        return F.concat(F.lit(f"<c{attributes}><v>"), number.cast("string"), F.lit("</v></c>"))

    if isinstance(kind, T.BooleanType):
        cell = plain(value.cast("int"), ' t="b"')
    elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        since = (value.cast("timestamp_ntz") - F.expr(EPOCH)).cast("interval second")
        cell = plain(since.cast("decimal(20,6)") / DAY, f' s="{2 if isinstance(kind, T.DateType) else 1}"')
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        cell = F.when(F.isnan(value) | (F.abs(value) == float("inf")), text).otherwise(plain(value))
    else:
        cell = plain(value) if isinstance(kind, T.NumericType) else text
    return F.coalesce(cell, F.lit("<c/>"))


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _archive(path: str, sheet: str, rows: Iterator[str]) -> None:
    """Write one workbook whose only sheet holds ``rows``; it appears once it is complete.

    Each text of ``rows`` holds one or more rows.
    """
    def relations(*targets: str) -> str:
        return f'<Relationships xmlns="{PACKAGE}/relationships">' + "".join(
            f'<Relationship Id="r{i}" Type="{DOCUMENT}/{kind}" Target="{target}"/>'
            for i, (kind, target) in enumerate(t.split("=") for t in targets)) + "</Relationships>"

    def part(name: str, kind: str) -> str:
        return f'<Override PartName="/xl/{name}.xml" ContentType="{CONTENT}.{kind}+xml"/>'

    formats = "".join(f'<xf numFmtId="{n}" applyNumberFormat="1"/>' for n in (0, 22, 14))  # general, time, date
    files = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" ContentType='
                               '"application/vnd.openxmlformats-package.relationships+xml"/>'
                               + part("workbook", "sheet.main") + part("sheet", "worksheet")
                               + part("styles", "styles") + "</Types>",
        "_rels/.rels": relations("officeDocument=xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": relations("worksheet=sheet.xml", "styles=styles.xml"),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT}"><sheets><sheet name={quoteattr(sheet)} '
                           'sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><fonts><font/></fonts><fills><fill/></fills><borders><border/>'
                         f"</borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs>{formats}</cellXfs></styleSheet>",
    }
    store, target = filesystem(path)
    unfinished = target.removesuffix(".xlsx") + ".unfinished"
    with store.open_output_stream(unfinished) as out, zipfile.ZipFile(
            out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
        with archive.open("xl/sheet.xml", "w", force_zip64=True) as xml:
            xml.write(f'<worksheet xmlns="{MAIN}"><sheetData>'.encode())
            for row in rows:
                xml.write(row.encode())
            xml.write(b"</sheetData></worksheet>")
    store.move(unfinished, target)


def write_workbooks(df: DataFrame, folder: str, sheet: str = "Sheet1", max_rows: int = MAX_DATA_ROWS) -> None:
    """Write ``df`` as the workbooks of ``folder``, in place of those from an earlier run.

    Every workbook has one sheet with the column names in its first row and at
    most ``max_rows`` further rows; no rows give one workbook with the names.
    """
    spark, new = df.sparkSession, new_folder(folder)
    ship_package(spark)
    store, target = filesystem(new)
    store.create_dir(target, recursive=True)
    names = spark.range(1).select(_row([F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'), _text(F.lit(n)), F.lit("</t></is></c>"))
        for n in df.columns])).first()[0]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, texts in groupby(_dealt(batches, max_rows), itemgetter(0)):
            # A repeated task writes the same names again.
            name = f"part-{part:05d}-{number:03d}.xlsx"
            _archive(f"{new}/{name}", sheet, chain((names,), (text for _, text in texts)))
            yield pa.record_batch([pa.array([name])], names=["name"])

    written = df.select(_row([_cell(f) for f in df.schema.fields])).mapInArrow(write, "name string")
    if not written.count():
        _archive(f"{new}/part-00000-000.xlsx", sheet, iter((names,)))
    replace_folder(spark, new, folder)


def _dealt(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[tuple[int, str]]:
    """The number of a workbook and the text of its next rows, at most ``max_rows`` a workbook."""
    done = 0
    for rows in (batch.column(0) for batch in batches):
        while len(rows):
            some = rows.slice(0, min(1_000, max_rows - done % max_rows))
            yield done // max_rows, "".join(some.to_pylist())
            done, rows = done + len(some), rows.slice(len(some))


def _row(cells: list[Column]) -> Column:
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>")).alias("row")


# Reading

def _letters(reference: str) -> int:
    """Column number, from 0, of a cell reference such as ``AB12``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - 64
    return number - 1


def _unescaped(text: str) -> str:
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _value(kind: str | None, value: str | None, shared: list[str]) -> str | None:
    """The text of a cell of ``kind`` with ``value``."""
    if kind == "inlineStr":
        return _unescaped(value)
    if kind == "s" and value is not None:
        return shared[int(value)]
    if kind == "b" and value is not None:
        return "true" if value.strip() == "1" else "false"
    return value


def _plain_rows(xml: str, shared: list[str]) -> list[list[str | None]] | None:
    """Rows as cell texts, found by pattern; None if any is not written plainly.

    ``xml`` holds rows without the end tag of the last one.
    """
    if "\r" in xml or "&#" in xml:
        return None
    found = []
    for row in xml.split("</row>"):
        if not (start := PLAIN_ROW.match(row)):
            return None
        cells: list[str | None] = []
        for place, inline, text, kind, value, other in PLAIN_CELL.findall(row, start.end()):
            if other:
                return None
            if place:
                cells += [None] * (_letters(place) - len(cells))
            value = text if inline else value or None
            if value and "&" in value:
                value = unescape(value, {"&quot;": '"', "&apos;": "'"})
            cells.append(_value(inline or kind, value, shared) if inline or kind else value)
        found.append(cells)
    return found


def _sheet_rows(sheet, shared: list[str]) -> Iterator[list[str | None]]:
    """The rows of a sheet's XML as cell texts.

    Rows are found by pattern, which is several times faster than parsing.  From
    the first one on that is not written plainly, the sheet is parsed.
    """
    rest = sheet.read(BLOCK)
    head = rest[:max(rest.find(b"<row"), 0)]
    if PLAIN_HEAD.fullmatch(head):
        rest = rest[len(head):]
        while True:
            rows, end, tail = rest.rpartition(b"</row>")
            if end:
                if (found := _plain_rows(rows.decode(), shared)) is None:
                    break
                yield from found
            rest = tail
            if not (block := sheet.read(BLOCK)):
                break
            rest += block
        rest = head + rest
    yield from _parsed_rows(chain((rest,), iter(lambda: sheet.read(BLOCK), b"")), shared)


def _parsed_rows(blocks: Iterator[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    """The rows of a sheet's XML as cell texts, taken while it is parsed: no elements are built."""
    rows: list[list[str | None]] = []
    cells: list[str | None] = []
    kind = value = None
    parser = ParserCreate(namespace_separator="}")
    parser.buffer_text = True

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, kind, value
        if name == CELL:
            if place := attributes.get("r"):
                cells += [None] * (_letters(place) - len(cells))
            kind = attributes.get("t")
            value = "" if kind == "inlineStr" else None
        elif name == (TEXT if kind == "inlineStr" else VALUE):
            value = value or ""
            parser.CharacterDataHandler = add
        elif name == ROW:
            cells = []

    def add(text: str) -> None:
        nonlocal value
        value += text

    def end(name: str) -> None:
        if name == CELL:
            cells.append(_value(kind, value, shared))
        elif name == VALUE or name == TEXT:
            parser.CharacterDataHandler = None
        elif name == ROW:
            rows.append(cells)

    parser.StartElementHandler, parser.EndElementHandler = start, end
    for block in blocks:
        parser.Parse(block)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)


def cell_texts(stream, sheet: int | str = 0) -> Iterator[list[str | None]]:
    """The rows of a sheet, given by place or name, as the texts of their cells."""
    with zipfile.ZipFile(stream) as archive:
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(f".//{{{MAIN}}}sheet")
        chosen = [s for i, s in enumerate(sheets) if sheet in (i, s.get("name"))]
        if not chosen:
            raise ValueError(f"workbook has no sheet {sheet!r}")
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels"))}
        target = targets[chosen[0].get(f"{{{DOCUMENT}}}id")].lstrip("/").removeprefix("xl/")
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            for _, element in ElementTree.iterparse(archive.open("xl/sharedStrings.xml")):
                if element.tag == f"{{{MAIN}}}si":
                    shared.append(_unescaped("".join(t.text or "" for t in element.iter(f"{{{MAIN}}}t"))))
                    element.clear()
        yield from _sheet_rows(archive.open(f"xl/{target}"), shared)


def _typed(text: Column, kind: T.DataType) -> Column:
    """A cell's text as a value of the declared type, null where it does not fit."""
    number = text.try_cast("decimal(38,18)")
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        return F.when(number == F.floor(number), number.try_cast(kind))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        # With eight digits before the point, the product keeps all digits behind it.
        days = text.try_cast("decimal(26,18)")
        seconds = F.when(F.abs(days) < 3_000_000, (days * DAY).try_cast("decimal(18,6)"))
        moment = F.expr(EPOCH) + F.make_dt_interval(secs=seconds)
        return F.coalesce(moment, text.try_cast("timestamp_ntz")).cast(kind)
    return text.try_cast(kind)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType | str,
                   sheet: int | str = 0) -> DataFrame:
    """All rows of the workbooks in ``folder`` under ``schema``, one task per workbook.

    The first row of the chosen sheet names the columns, matched after trimming
    surrounding spaces.  Empty cells, missing columns and cells that do not fit
    their declared type are null; a blank row gives a row of nulls.
    """
    ship_package(spark)
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, local = filesystem(path)
            with store.open_input_file(local) as stream:
                rows = cell_texts(stream, sheet)
                header = [(h or "").strip() for h in next(rows, ())]
                places = [header.index(n) if n in header else len(header) for n in names]
                while block := list(islice(rows, 1_000)):
                    texts = pa.array([row[p] if p < len(row) else None for row in block for p in places], pa.string())
                    ends = pa.array(range(0, len(texts) + 1, len(names)), pa.int32())
                    yield pa.record_batch([pa.ListArray.from_arrays(ends, texts)], names=["cells"])

    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path")
    return books.mapInArrow(read, "cells array<string>").select(*[
        _typed(F.col("cells")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
