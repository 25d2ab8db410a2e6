"""Raw sales uploads: headed Latin-1 CSV files and .xlsx workbooks stored as rows.

Each upload is one row ``(file_name, body)``. A small helper for each kind lays
a file out as rows of cell texts, header first, as wide as they are; column
lookup and typing then run as Spark expressions that both kinds share. A file
that can't be read has an empty header, so it counts as lacking every column.
"""

from __future__ import annotations

import csv
import io
import sys
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillwise.functions.timestamps import parse_sales_timestamp

#: Header names a sales upload must carry, each mapped to our column name.
REQUIRED_COLUMNS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

#: Field texts read as a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

LINE_COLUMNS = ["file_name", "line_no", "invoice", "stock_code", "description", "quantity",
                "invoice_date", "invoice_ts", "price", "customer_id", "country"]

#: Rows of a file: the header has line_no 0.
ROWS_SCHEMA = "file_name string, line_no long, fields array<string>"


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """The plain files under a folder or glob as uploads, ``(file_name, body)``."""
    return (spark.read.format("binaryFile").load(path)
            .select(F.substring_index("path", "/", -1).alias("file_name"), F.col("content").alias("body")))


def csv_rows(body: bytes) -> list[tuple[int, list[str]]]:
    """``(number, field texts)`` of every non-blank row, the header being 0; quotes may span lines."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(body.decode("latin-1"), newline=""))
    return list(enumerate(row for row in rows if len(row) > 1 or "".join(row).strip(" ")))


def _expand(read):
    """A ``mapInPandas`` function that lays out the files of each batch with ``read``."""
    def expand(batches):
        for batch in batches:
            for name, body in zip(batch["file_name"], batch["body"]):
                try:
                    rows = read(bytes(body))
                except (zipfile.BadZipFile, ET.ParseError, KeyError, AttributeError, IndexError, ValueError):
                    rows = []
                if not rows or rows[0][0] != 0:
                    rows = [(0, []), *rows]
                yield pd.DataFrame([(name, *row) for row in rows], columns=["file_name", "line_no", "fields"])
    return expand


def upload_rows(files: DataFrame, kind: str = "csv") -> DataFrame:
    """``(file_name, line_no, fields)`` for the header and every data row; kind is csv or xlsx."""
    read = csv_rows if kind == "csv" else workbook_rows
    return files.select("file_name", "body").mapInPandas(_expand(read), ROWS_SCHEMA)


def headers(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("line_no") == 0).select("file_name", F.col("fields").alias("header"))


def _missing(value: Column) -> Column:
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def _whole(value: Column) -> Column:
    """The text of a whole number, such as ``6`` or ``6.0``, as a long; else null."""
    number = value.try_cast("decimal(38,9)")
    return F.coalesce(value.try_cast("bigint"),
                      F.when(number == F.floor(number), number.cast("decimal(38,0)").try_cast("bigint")))


def typed_lines(rows: DataFrame, kind: str = "csv") -> DataFrame:
    """Typed sales lines of the files whose header has every required column.

    CSV files write missing values as one of MISSING_TOKENS; in a workbook only
    an absent cell is missing and every text stands for itself.
    """
    places = [F.array_position("header", name).alias(ours) for name, ours in REQUIRED_COLUMNS.items()]
    complete = headers(rows).select("file_name", F.struct(*places).alias("at")).filter(
        " AND ".join(f"at.{ours} > 0" for ours in REQUIRED_COLUMNS.values()))
    clean = _missing if kind == "csv" else (lambda value: value)
    value = {ours: clean(F.try_element_at("fields", F.col(f"at.{ours}").cast("int")))
             for ours in REQUIRED_COLUMNS.values()}
    return rows.filter(F.col("line_no") > 0).join(complete, "file_name").select(
        "file_name", "line_no", value["invoice"].alias("invoice"),
        value["stock_code"].alias("stock_code"), value["description"].alias("description"),
        _whole(value["quantity"]).alias("quantity"), value["invoice_date"].alias("invoice_date"),
        parse_sales_timestamp(value["invoice_date"]).alias("invoice_ts"),
        value["price"].try_cast("double").alias("price"),
        value["customer_id"].alias("customer_id"), value["country"].alias("country"))


def read_sales_csv(files: DataFrame) -> DataFrame:
    """Typed sales lines of every uploaded CSV file that has all required columns."""
    return typed_lines(upload_rows(files))


def column_report(heads: DataFrame) -> DataFrame:
    """One row per file and required column, with whether the header has it (exact match)."""
    names = F.array(*[F.lit(n) for n in REQUIRED_COLUMNS])
    return heads.select("file_name", "header", F.explode(names).alias("column_name")) \
        .select("file_name", "column_name",
                F.coalesce(F.array_contains(F.col("header"), F.col("column_name")),
                           F.lit(False)).alias("present"))


def check_columns(files: DataFrame) -> DataFrame:
    return column_report(headers(upload_rows(files)))


def missing_columns(heads: DataFrame) -> DataFrame:
    """Files lacking a required column, with the missing names in header order of the list."""
    report = column_report(heads)
    return (report.groupBy("file_name")
            .agg(F.collect_list(F.when(~F.col("present"), F.col("column_name"))).alias("missing"))
            .filter(F.size("missing") > 0))


def quarantined_files(files: DataFrame) -> DataFrame:
    return missing_columns(headers(upload_rows(files)))


# Workbooks.

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers without a decimal part."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e18:
        return str(int(value))
    return repr(value)


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.findall(f"{_MAIN}si")]


def workbook_rows(body: bytes) -> list[tuple[int, list[str | None]]]:
    """``(number, cell texts by column)`` of every non-empty row of the first sheet, its first row being 0."""
    book = zipfile.ZipFile(io.BytesIO(body))
    shared = _shared_strings(book)
    sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    out = []
    for n, row in enumerate(sheet.iter(f"{_MAIN}row"), start=1):
        number = int(row.get("r", n))
        cells: dict[int, str] = {}
        for k, cell in enumerate(row.findall(f"{_MAIN}c")):
            col = _column_index(cell.get("r")) if cell.get("r") else k
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
            else:
                v = cell.find(f"{_MAIN}v")
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    text = shared[int(v.text)]
                elif kind == "n":
                    text = _number_text(v.text)
                elif kind == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                else:
                    text = v.text
            cells[col] = text
        if cells:
            width = max(cells) + 1
            out.append((number - 1, [cells.get(i) for i in range(width)]))
    return out


def read_sales_workbooks(books: DataFrame) -> DataFrame:
    """Typed sales lines of every workbook whose first sheet has all required columns."""
    return typed_lines(upload_rows(books, "xlsx"), "xlsx")


def quarantined_workbooks(books: DataFrame) -> DataFrame:
    return missing_columns(headers(upload_rows(books, "xlsx")))
