"""Scanning landed CSV files held as binary content in a table.

Each landing is decoded (UTF-8 without BOM, else Latin-1), its delimiter
detected from the head, and its text cut into RFC 4180 records with a
quote-aware regular expression, so quoted delimiters, quoted newlines and
doubled quotes survive.  Record ordinals come from the record's position
in its own file, so they do not depend on how files are split into tasks.
All of it runs on the JVM with built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate delimiters, in tie-break order.
DELIMITERS = [",", ";", "\t", "|"]
HEAD_CHARS = 4096
# A quoted field: only a quote at the start of a field opens one.  It runs to
# its closing quote, doubled quotes aside, or to the end of the file.  All
# repetitions are possessive, so a long field needs no deep recursion.
QUOTED_RE = r'"(?:[^"]++|"")*+(?:"|\z)'
BOM = "\ufeff"


def _class(delims: str) -> str:
    return delims.replace("\t", "\\t")


def record_re(delims: str) -> str:
    """A record whose fields end at any of ``delims``.  Blank lines produce no match."""
    d = _class(delims)
    field = rf"(?:{QUOTED_RE})?+[^{d}\r\n]*+"
    return rf"(?=[^\r\n]){field}(?:[{d}]{field})*+"


def _field_re(delim: str) -> str:
    # Every field is matched together with the delimiter before it; callers
    # prefix the record with one delimiter, so no match is ever empty.
    d = _class(delim)
    return rf"[{d}]((?:{QUOTED_RE})?+[^{d}]*+)"


def decode(content: Column) -> Column:
    """struct(text, encoding, bom): UTF-8 if the bytes are valid UTF-8
    (a leading BOM removed), else Latin-1."""
    raw = content.cast("string")
    utf8 = F.is_valid_utf8(raw)
    bom = F.hex(F.substring(content, 1, 3)) == F.lit("EFBBBF")
    text = F.when(utf8, F.regexp_replace(raw, "^" + BOM, "")).otherwise(F.decode(content, "ISO-8859-1"))
    return F.struct(text.alias("text"), F.when(utf8, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
                    bom.alias("bom"))


def _count_outside_quotes(record: Column, delim: str) -> Column:
    bare = F.regexp_replace(record, rf"(^|[{_class(''.join(DELIMITERS))}]){QUOTED_RE}", "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(delim), F.lit(""))) + 1


def _candidate_score(head: Column, delim: str, rank: int) -> Column:
    """struct(fields, preference, delimiter) when ``delim`` qualifies, else NULL."""
    def score(counts: Column) -> Column:
        header_n = F.try_element_at(counts, F.lit(1))
        agree = F.size(F.filter(counts, lambda c: c == header_n))
        ok = (header_n > 1) & (agree * 2 > F.size(counts))
        return F.when(ok, F.struct(header_n.alias("n"), F.lit(-rank).alias("pref"), F.lit(delim).alias("d")))

    return _once(F.transform(head, lambda r: _count_outside_quotes(r, delim)), score)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def detect_delimiter(text: Column) -> Column:
    """The delimiter of a decoded file, judged on its head.

    Records wholly inside the first 4,096 characters are examined.  A
    candidate qualifies when the header splits into more than one field
    and more than half of the head records split into that same number;
    of those, the one giving most fields wins (ties in candidate order);
    if none qualifies, ','.
    """
    def in_head(recs: Column) -> Column:
        # The header, and the records up to the one whose end leaves the head.
        start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("records"))

        def add(seen: Column, rec: Column) -> Column:
            chars = seen["chars"] + F.length(rec) + 1
            return F.struct(chars.alias("chars"), (seen["records"] + (chars <= HEAD_CHARS).cast("int")).alias("records"))

        return F.slice(recs, 1, F.greatest(F.aggregate(recs, start, add)["records"], F.lit(1)))

    recs = F.regexp_extract_all(F.substring(text, 1, HEAD_CHARS + 1024), F.lit(record_re("".join(DELIMITERS))), 0)
    best = _once(_once(recs, in_head), lambda head: F.greatest(*(_candidate_score(head, d, rank) for rank, d in enumerate(DELIMITERS))))
    return F.coalesce(best["d"], F.lit(","))


def detect_quoted(text: Column, delim: Column) -> Column:
    """True if any field in the head starts with a double quote."""
    head = F.substring(text, 1, HEAD_CHARS)
    return _by_delimiter(delim, lambda d: head.rlike(rf'(^|[{_class(d)}\r\n])"'))


def _by_delimiter(delim: Column, column: Callable[[str], Column]) -> Column:
    return F.coalesce(*(F.when(delim == d, column(d)) for d in DELIMITERS))


def split_records(text: Column, delim: Column) -> Column:
    return _by_delimiter(delim, lambda d: F.regexp_extract_all(text, F.lit(record_re(d)), 0))


def split_fields(record: Column, delim: Column) -> Column:
    """Fields of one record for the file's delimiter, unquoted
    (a quoted field loses its quotes and "" becomes "; what follows the
    closing quote is kept as it is)."""
    parts = _by_delimiter(delim, lambda d: F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(_field_re(d)), 1))
    inner = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$'
    return F.transform(parts, lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, inner, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, inner, 2))).otherwise(f))


def decoded_files(csv_files: DataFrame) -> DataFrame:
    """csv_files plus text, encoding, bom and delimiter."""
    dec = csv_files.withColumn("_d", decode(F.col("content")))
    dec = dec.select(*[c for c in csv_files.columns if c != "content"], "_d.text", "_d.encoding", "_d.bom")
    return dec.withColumn("delimiter", detect_delimiter(F.col("text")))


def file_records(csv_files: DataFrame) -> DataFrame:
    """One row per data record: file columns, header (array), row_number
    (1-based, blank lines excluded) and cells (array of struct(column,
    value) in header order: missing trailing cells NULL, surplus dropped)."""
    files = decoded_files(csv_files)
    recs = files.withColumn("_recs", split_records(F.col("text"), F.col("delimiter")))
    recs = recs.withColumn("header", split_fields(F.try_element_at(F.col("_recs"), F.lit(1)), F.col("delimiter")))
    keep = [c for c in csv_files.columns if c != "content"] + ["encoding", "delimiter", "header"]
    rows = recs.select(*keep, F.posexplode(F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(1))))
                       .alias("_i", "_rec"))
    rows = rows.withColumn("row_number", (F.col("_i") + 1).cast("long"))
    fields = split_fields(F.col("_rec"), F.col("delimiter"))
    cells = F.transform(F.col("header"), lambda h, i: F.struct(
        h.alias("column"), F.try_element_at(fields, i + 1).alias("value")))
    return rows.withColumn("cells", cells).drop("_i", "_rec")


def latest_landings(csv_files: DataFrame) -> DataFrame:
    """Only the latest landing of each file_name (landed_at, then file_id).

    The choice is made on narrow columns; contents are joined back once.
    """
    chosen = csv_files.groupBy("file_name").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    return csv_files.join(chosen.select("file_id"), "file_id", "left_semi")


def cells_long(records: DataFrame) -> DataFrame:
    """One row per (file_id, row_number, column) with the raw value."""
    return records.select("file_id", "row_number", F.inline("cells"))
