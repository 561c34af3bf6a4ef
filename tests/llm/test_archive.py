import base64
import hashlib

from tributary.llm import archive

# Made-up pages: repeated payloads, a blank one, one that looks like a record.
PAGES = [(4, "http://a/1", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, None, "<p>same</p>"), (5, "u\r\nX-Page-ID: 77", "é\r\n\r\nWARC/1.1\r\n"),
         (6, "http://b", None), (7, "http://c", ""), (8, "", "x" * 300_000), (8, "", "x" * 300_000), (None, "http://d", "<p>same</p>"), (None, "http://e", "alone")]


def expected(pages, min_bytes):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= min_bytes and first.get(html or "") != page_id
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", first[html or ""] if revisit else None))
    return sorted(out, key=str)


def test_records_come_back_whole(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    for min_bytes in (0, 5):
        path = str(tmp_path / f"a{min_bytes}")
        archive.write_archive(pages, path, min_bytes)
        records = archive.read_archive(spark, path)
        rows = records.collect()
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=str) == expected(PAGES, min_bytes)
        assert sorted(bytes(r.payload) for r in rows) == sorted((p[2] or "").encode() for p in PAGES)
        assert spark.read.parquet(f"{path}/payloads").count() == len({p[2] or "" for p in PAGES})
    archive.export_warc(records, str(tmp_path / "warc"))
    data = b"".join(f.read_bytes() for f in sorted((tmp_path / "warc").glob("part-*")))
    found = 0
    while data:  # a WARC reader: header, then as many bytes as it says, then two line breaks
        header, _, data = data.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        size = int(header.rpartition(b"Content-Length: ")[2])
        block, data = data[:size], data[size:]
        assert data[:4] == b"\r\n\r\n"
        data, found = data[4:], found + 1
        if b"WARC-Type: response" in header:
            payload = block.partition(b"\r\n\r\n")[2]
            assert base64.b32encode(hashlib.sha1(payload).digest()) in header
    assert found == len(PAGES)


def test_empty_table(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archive.read_archive(spark, str(tmp_path / "none")).count() == 0
