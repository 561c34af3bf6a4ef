"""The JVM CSV scan against Python's csv module, on made-up files with odd rows."""

import csv
import io
import os

from pyspark.sql import functions as F

from tributary.sources import csv as src

csv.field_size_limit(10_000_000)

# Made-up files: quoted delimiters and newlines, doubled quotes, short and
# surplus rows, blank lines, CRLF, BOM, Latin-1, empty first field.
FILES = [
    (1, "a.csv", 'id,title,desc\r\n1,"x, y","he said ""hi"""\r\n\r\n2,short\r\n3,a,b,surplus\r\n'.encode()),
    (2, "b.csv", '\ufeffid;name;notes\n1;"multi\nline";ok\n;"lead empty";z\n'.encode("utf-8")),
    (3, "c.csv", "id\tname\n1\tcaf\xe9\n2\tna\xefve\n".encode("latin-1")),
    (4, "d.csv", b"id|v\n"),
    (5, "e.csv", b""),
    (7, "g.csv", b'size,n\n5" pipe,3\nx,y\n6" rod,4\n"a"b,"open to the end\nof it'),
    (8, "h.csv", b'k,v\n1,' + b"x" * 1_000_000 + b'\n2,"' + b'y""z,' * 200_000 + b'"\n'),
    (6, "f.csv", 'k,v\n1,5 "inch" screen\n2,"quoted"\n'.encode()),
]


def expected(files, delims):
    out = {}
    for fid, _, content in files:
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        text = text.lstrip("\ufeff")
        rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=delims[fid]))
        if not rows:
            continue
        n = 0
        for row in rows[1:]:
            if row == []:
                continue
            n += 1
            for i, h in enumerate(rows[0]):
                out[(fid, n, h)] = row[i] if i < len(row) else None
    return out


def check(spark, df):
    delims = {r.file_id: r.delimiter for r in src.decoded_files(df).collect()}
    got = {(r.file_id, r.row_number, r.column): r.value for r in src.cells_long(src.file_records(df)).collect()}
    assert got == expected([(r.file_id, r.file_name, bytes(r.content)) for r in df.collect()], delims)
    return delims


def test_scan_matches_python_csv(spark):
    df = spark.createDataFrame(FILES, "file_id long, file_name string, content binary")
    delims = check(spark, df)
    assert delims == {1: ",", 2: ";", 3: "\t", 4: "|", 7: ",", 8: ",", 5: ",", 6: ","}


def test_encodings(spark):
    df = spark.createDataFrame(FILES, "file_id long, file_name string, content binary")
    rows = {r.file_id: r for r in df.select("file_id", src.decode(F.col("content")).alias("d")).collect()}
    assert rows[2].d.bom and rows[2].d.encoding == "utf-8" and rows[2].d.text.startswith("id;")
    assert rows[3].d.encoding == "latin-1" and "café" in rows[3].d.text


def test_scan_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    df = spark.read.parquet(os.path.join(folder, "csv_files.parquet"))
    check(spark, df.select("file_id", "file_name", "content"))


def test_the_head_of_a_file_is_cut_into_records_once(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("text"))
    plan = texts.select(src.detect_delimiter(F.col("text")).alias("delimiter"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_extract_all") == 1
