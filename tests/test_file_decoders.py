"""Point-file and workbook decoders on small files the tests build."""

import datetime as dt
import struct
import zipfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from curbside.plans.dimensions import ingest_codes
from curbside.sources.workbooks import read_workbooks


def write_point_pair(folder, stem, records):
    """A two-file point shapefile: records are (id, house, street, created, lon, lat)."""
    body = b""
    for i, (_, _, _, _, lon, lat) in enumerate(records, start=1):
        shape = struct.pack("<idd", 1, lon, lat)
        body += struct.pack(">ii", i, len(shape) // 2) + shape
    header = struct.pack(">i20xi", 9994, (100 + len(body)) // 2) + struct.pack("<ii8d", 1000, 1, *([0.0] * 8))
    with open(f"{folder}/{stem}.shp", "wb") as fh:
        fh.write(header + body)
    fields = [("ADDRESS_ID", "N", 10), ("H_NO", "C", 8), ("ST_NAME", "C", 16), ("CREATED", "C", 19), ("side", "C", 4)]
    record_len = 1 + sum(w for _, _, w in fields)
    dbf = struct.pack("<B3BIHH20x", 3, 125, 1, 1, len(records), 32 + 32 * len(fields) + 1, record_len)
    for name, kind, width in fields:
        dbf += name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4 + struct.pack("<BB", width, 0) + b"\x00" * 14
    dbf += b"\x0d"
    for address_id, house, street, created, _, _ in records:
        dbf += b" " + str(address_id).encode().rjust(10) + house.encode().ljust(8) + street.encode().ljust(16) + created.encode().ljust(19) + b"L   "
    with open(f"{folder}/{stem}.dbf", "wb") as fh:
        fh.write(dbf + b"\x1a")


def write_workbook(path, header, rows):
    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    lines = "".join(
        f'<row r="{r}">' + "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values)) + "</row>"
        for r, values in enumerate([header, *rows], start=1)
    )
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{lines}</sheetData></worksheet>")


def test_workbooks_first_sheet_by_header(spark, scratch):
    write_workbook(f"{scratch}/one.xlsx", ["code", "text", "fine"], [[1, "ONE", 65], [2, None, 115.0]])
    write_workbook(f"{scratch}/two.xlsx", ["fine", "code", "text"], [[50, 3, "THREE"], [None, None, None]])
    with open(f"{scratch}/bad.xlsx", "wb") as fh:
        fh.write(b"not a workbook")  # deliberately corrupted, made up for the test
    schema = StructType([StructField("code", LongType()), StructField("text", StringType()), StructField("fine", LongType())])
    rows, problems = read_workbooks(spark, scratch, schema)
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([(1, "ONE", 65), (2, None, 115), (3, "THREE", 50)], key=repr)
    assert [r.source_file.rsplit("/", 1)[-1] for r in problems.collect()] == ["bad.xlsx"]
    assert ingest_codes(spark, scratch, f"{scratch}/codes", schema).count() == 3
    assert spark.read.parquet(f"{scratch}/codes-unreadable").count() == 1


def test_workbook_values_return_exactly(spark, scratch):
    texts = ["007", "NA", "", " two  spaces ", "É\nx", "1e5", "a_x000D_b_x005F_x0041_"]
    write_workbook(f"{scratch}/one.xlsx", ["code", "text"], [[9007199254740993 + i, t] for i, t in enumerate(texts)] + [[None, "x"]])
    schema = StructType([StructField("code", LongType()), StructField("text", StringType())])
    rows, problems = read_workbooks(spark, scratch, schema)
    wanted = [(9007199254740993 + i, t) for i, t in enumerate(texts[:-1] + ["a\rb_x0041_"])] + [(None, "x")]
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(wanted, key=repr) and problems.count() == 0
