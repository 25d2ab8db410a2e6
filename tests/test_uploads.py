"""Upload readers: CSV bodies and workbooks made up for the test, checked against Python's csv."""

from __future__ import annotations

import csv
import io
import zipfile

from tillwise.sources import tables, uploads

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
          "Customer ID", "Country"]

# Made-up uploads covering the formats the readers must accept.
GOOD = ('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\r\n'
        '536365,085123A,"WHITE HEART, LARGE",6,12/1/2010 8:26,2.55,17850,United Kingdom\r\n'
        '536366,22633,"HAND WARMER ""UNION"" JACK",NA,2010-12-01 08:28:00,1.85,,France\r\n'
        '536367,84879,CRÈME MUG ,32,N/A,1.69,13047,Île\r\n'
        '\r\n\r\n').encode("latin-1")
SWAPPED = ('StockCode,Invoice,Description,Quantity,InvoiceDate,Price,Customer ID,Country,Notes\n'
           '10002,C536379,Discount,-1,12/1/2010 9:41,27.5,14527,United Kingdom,call back\n').encode("latin-1")
NO_COUNTRY = ('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n'
              '1,2,x,1,12/1/2010 9:41,1.0,3\n').encode("latin-1")
MISSPELT = ('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer Id,Country\n'
            '1,2,x,1,12/1/2010 9:41,1.0,3,UK\n').encode("latin-1")


def files_frame(spark, items):
    return spark.createDataFrame(items, "file_name string, body binary")


def brute_force(name, body):
    reader = csv.reader(io.StringIO(body.decode("latin-1"), newline=""))
    rows = [r for r in reader if len(r) > 1 or "".join(r).strip() != ""]
    header, data = rows[0], rows[1:]
    if any(h not in header for h in HEADER):
        return []
    out = []
    for n, r in enumerate(data, start=1):
        get = {h: (r[header.index(h)] if header.index(h) < len(r) else None) for h in HEADER}
        get = {h: (None if v in uploads.MISSING_TOKENS or v is None else v) for h, v in get.items()}
        out.append((name, n, get["Invoice"], get["StockCode"], get["Description"],
                    int(get["Quantity"]) if get["Quantity"] else None, get["InvoiceDate"],
                    float(get["Price"]) if get["Price"] else None, get["Customer ID"], get["Country"]))
    return out


def test_csv_uploads_parse_like_the_csv_module(spark):
    items = [("good.csv", GOOD), ("swapped.csv", SWAPPED), ("no_country.csv", NO_COUNTRY),
             ("misspelt.csv", MISSPELT)]
    got = sorted(tuple(r[c] for c in ["file_name", "line_no", "invoice", "stock_code", "description",
                                      "quantity", "invoice_date", "price", "customer_id", "country"])
                 for r in uploads.read_sales_csv(files_frame(spark, items)).collect())
    want = sorted(sum((brute_force(n, b) for n, b in items), []))
    assert got == want
    assert ("good.csv", 3, "536367", "84879", "CRÈME MUG ", 32, None, 1.69, "13047", "Île") in got


def test_column_report_and_quarantine(spark):
    items = [("good.csv", GOOD), ("no_country.csv", NO_COUNTRY), ("misspelt.csv", MISSPELT)]
    report = {(r.file_name, r.column_name): r.present
              for r in uploads.check_columns(files_frame(spark, items)).collect()}
    assert len(report) == 24
    assert report[("misspelt.csv", "Customer ID")] is False
    assert report[("no_country.csv", "Country")] is False
    assert all(report[("good.csv", h)] for h in HEADER)
    quarantine = {r.file_name: list(r.missing)
                  for r in uploads.quarantined_files(files_frame(spark, items)).collect()}
    assert quarantine == {"no_country.csv": ["Country"], "misspelt.csv": ["Customer ID"]}


def made_up_workbook() -> bytes:
    """A minimal .xlsx, invented for the test: shared and inline strings, numbers, a gap, two sheets."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
              "Customer ID", "Country", "United Kingdom"]
    sst = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    head = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    row2 = ('<c r="A2"><v>536365</v></c><c r="B2" t="inlineStr"><is><t>085123A</t></is></c>'
            '<c r="C2" t="inlineStr"><is><t>CRÈME "MUG"</t></is></c><c r="D2"><v>6</v></c>'
            '<c r="E2" t="inlineStr"><is><t>12/1/2010 8:26</t></is></c><c r="F2"><v>2.55</v></c>'
            '<c r="G2"><v>17850</v></c><c r="H2" t="s"><v>8</v></c>')
    row4 = ('<c r="A4" t="inlineStr"><is><t>C536379</t></is></c><c r="D4"><v>-1</v></c>'
            '<c r="F4"><v>27.5</v></c>')
    sheet = (f'<worksheet {ns}><sheetData><row r="1">{head}</row><row r="2">{row2}</row>'
             f'<row r="3"></row><row r="4">{row4}</row></sheetData></worksheet>')
    notes = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c></row></sheetData></worksheet>'
    book = (f'<workbook {ns} {rns}><sheets><sheet name="Sales" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes)
    return buf.getvalue()


def test_workbook_first_sheet(spark):
    books = files_frame(spark, [("book.xlsx", made_up_workbook())])
    got = {r.line_no: r for r in uploads.read_sales_workbooks(books).collect()}
    assert sorted(got) == [1, 3]
    first = got[1]
    assert (first.invoice, first.stock_code, first.description, first.quantity, first.price,
            first.customer_id, first.country) == ("536365", "085123A", 'CRÈME "MUG"', 6, 2.55,
                                                   "17850", "United Kingdom")
    assert first.invoice_ts is not None
    assert (got[3].invoice, got[3].quantity, got[3].stock_code) == ("C536379", -1, None)


def test_sample_uploads_have_lines(spark, small_dir):
    files = tables.read_sales_files(spark, small_dir)
    bodies = files.collect()
    want = sum((brute_force(r.file_name, bytes(r.body)) for r in bodies), [])
    assert uploads.read_sales_csv(files).count() == len(want)


def wide_csv() -> bytes:
    """Made up for the test: 90 extra columns first, a line break inside quotes and a whole ``6.0``."""
    extra = ",".join(f"x{i}" for i in range(90))
    return (f'{extra},{",".join(HEADER)}\n{"," * 89},1,2,"two\nlines, ""quoted""",6.0,12/1/2010 9:41,1.5,3,UK\n'
            f'{"," * 89},2,2,5" pipe,6.5,"12/1/2010 9:41\n",1.5,3,UK\n').encode("latin-1")


def test_wide_files_and_line_breaks_in_quotes(spark):
    rows = uploads.read_sales_csv(files_frame(spark, [("wide.csv", wide_csv()), ("empty.csv", b"")])).collect()
    found = [(r.line_no, r.description, r.quantity, r.invoice_ts is not None) for r in sorted(rows, key=lambda r: r.line_no)]
    assert found == [(1, 'two\nlines, "quoted"', 6, True), (2, '5" pipe', None, False)]


def test_workbook_text_is_kept_and_bad_books_are_set_aside(spark):
    body = made_up_workbook()
    source = zipfile.ZipFile(io.BytesIO(body))
    changed = io.BytesIO()
    head_only = io.BytesIO()
    with zipfile.ZipFile(changed, "w") as text_book, zipfile.ZipFile(head_only, "w") as head_book:
        for name in source.namelist():
            part = source.read(name)
            text_book.writestr(name, part.replace("CRÈME \"MUG\"".encode(), b"N/A"))
            head_book.writestr(name, part.split(b'<row r="2">')[0] + b"</sheetData></worksheet>"
                               if name.endswith("sheet1.xml") else part.replace(b"Country", b"Land"))
    books = files_frame(spark, [("text.xlsx", changed.getvalue()), ("head.xlsx", head_only.getvalue()),
                                ("broken.xlsx", b"no workbook")])
    assert {r.description for r in uploads.read_sales_workbooks(books).collect()} == {"N/A", None}
    aside = {r.file_name: list(r.missing) for r in uploads.quarantined_workbooks(books).collect()}
    assert aside == {"head.xlsx": ["Country"], "broken.xlsx": HEADER}


def test_plain_files_become_uploads(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(GOOD)
    files = uploads.read_upload_folder(spark, str(tmp_path))
    assert [r.file_name for r in files.collect()] == ["good.csv"]
    assert uploads.read_sales_csv(files).count() == 3


def test_lines_of_several_files_are_cleaned_together(spark, tmp_path):
    """Made-up files whose line numbers overlap; one of them can't be opened and one lacks columns."""
    from tillwise.plans import uploads as upload_jobs

    head = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    line = "1,{},{},2,{},1.5,,France\n"
    csv_files, books, out = tmp_path / "csv", tmp_path / "books", tmp_path / "out"
    csv_files.mkdir(), books.mkdir()
    (csv_files / "a.csv").write_text(head + line.format("X", "OLD", "1/5/2022 9:00") * 2)
    (csv_files / "b.csv").write_text(head + line.format("X", "NEW", "1/5/2022 9:00")
                                     + line.format("X", "", "1/5/2022 9:00") + line.format("X", "BAD", "soon"))
    (csv_files / "c.csv").write_text("Invoice,Price\n1,2\n")
    (books / "broken.xlsx").write_bytes(b"no workbook")
    paths = upload_jobs.write_clean_uploads(spark, str(csv_files), str(books), str(out))
    clean = upload_jobs.read_clean_uploads(spark, paths["clean_sales"])
    got = sorted((row.file_type, row.file_name, row.line_no, row.description, row.customer_id)
                 for row in clean.collect())
    assert got == [("csv", "a.csv", 1, "OLD", "Unknown"), ("csv", "a.csv", 2, "OLD", "Unknown"),
                   ("csv", "b.csv", 1, "NEW", "Unknown"), ("csv", "b.csv", 2, "NEW", "Unknown")]
    assert {row.file_name for row in spark.read.parquet(paths["quarantine"]).collect()} == {"c.csv", "broken.xlsx"}
    assert [row.line_no for row in spark.read.parquet(paths["unparseable_lines"]).collect()] == [3]
