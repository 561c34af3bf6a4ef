"""Jobs over the unified record table of a tables folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import records as rec
from tributary.session import prepare
from tributary.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "unified_records")


def unified_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified record cleaned for output."""
    return rec.unified_view(_records(spark, tables_dir))


def filter_source(spark: SparkSession, tables_dir: str, source_type: str = "RSS") -> DataFrame:
    """Ids of records of one source type (validated, any case)."""
    return rec.apply_filter(_records(spark, tables_dir), rec.source_predicate(source_type)).select("id")


def filter_category(spark: SparkSession, tables_dir: str, term: str = "market") -> DataFrame:
    """Ids of records whose stored category contains ``term``, ignoring case."""
    return rec.apply_filter(_records(spark, tables_dir), rec.contains_predicate("category", term)).select("id")


def filter_author(spark: SparkSession, tables_dir: str, term: str = "desk") -> DataFrame:
    """Ids of records whose stored author contains ``term``, ignoring case."""
    return rec.apply_filter(_records(spark, tables_dir), rec.contains_predicate("author", term)).select("id")


def text_search(spark: SparkSession, tables_dir: str, term: str = "urgent") -> DataFrame:
    """Ids of records whose title or description contains ``term``."""
    return rec.apply_filter(_records(spark, tables_dir), rec.search_predicate(term)).select("id")


def filter_date_range(spark: SparkSession, tables_dir: str,
                      start: datetime | None = datetime(2024, 2, 1, tzinfo=timezone.utc),
                      end: datetime | None = datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc)) -> DataFrame:
    """Ids of records published within the inclusive bounds."""
    return rec.apply_filter(_records(spark, tables_dir), rec.date_range_predicate(start, end)).select("id")


def sort_records(spark: SparkSession, tables_dir: str, sort_by: str = "published_at",
                 order: str = "DESC") -> DataFrame:
    """Every record's id and 1-based position in the requested order."""
    return rec.sort_records(_records(spark, tables_dir), sort_by, order)


def paginate(spark: SparkSession, tables_dir: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of records newest-created first."""
    return rec.paginate(_records(spark, tables_dir), page, page_size).select("id", "position")


def page_totals(spark: SparkSession, tables_dir: str, search: str = "urgent",
                source_type: str = "api", page_size: int = 20) -> DataFrame:
    """Count and page count of records matching a search within one source."""
    pred = rec.record_filter(source_type=source_type, search=search)
    return rec.page_totals(_records(spark, tables_dir), pred, page_size)


def data_query(spark: SparkSession, tables_dir: str, page: int = 2) -> DataFrame:
    """A page of rss records in a 'markets' category mentioning 'report',
    published from 15 January 2024, sorted by title."""
    out = rec.data_query(_records(spark, tables_dir), source_type="rss", category="markets",
                         author="", search="report", start=datetime(2024, 1, 15, tzinfo=timezone.utc),
                         end=None, sort_by="title", order="asc", page=page, page_size=20)
    return out.select("id", "position", "title", "description", "category", "published_at",
                      "total_items", "total_pages")


def records_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count per source type and in total."""
    return rec.records_by_source(_records(spark, tables_dir))


def lookup(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Requested records by id, cleaned; unknown ids have found false."""
    return rec.lookup_records(_records(spark, tables_dir), ids).select(
        "id", "found", "title", "description", "source_type", "published_at")


def tags_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tag arrays of every unified record."""
    return _records(spark, tables_dir).select(
        F.lit("unified").alias("origin"), F.col("id").cast("string").alias("ref"),
        rec.clean_tag_list(F.col("tags")).alias("tags"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; tests compare each job with it.

# Python's str.strip() white space as an RE2 character class.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _clean_sql(column: str) -> str:
    return f"nullif(substr(regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g'), 1, 500), '')"


_CLEAN_TAGS_SQL = (f"CASE WHEN len(list_filter(list_transform(tags, lambda t: regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')),"
                   " lambda t: t IS NOT NULL AND t <> '')) > 0 THEN list_filter(list_transform(tags, lambda t: "
                   f"regexp_replace(t, '^{_WS}+|{_WS}+$', '', 'g')), lambda t: t IS NOT NULL AND t <> '') END")

UNIFIED_VIEW_SQL = f"""
SELECT id, source_type, source_id, {_clean_sql('title')} AS title, {_clean_sql('description')} AS description,
       {_clean_sql('content')} AS content, {_clean_sql('author')} AS author, {_clean_sql('category')} AS category,
       {_CLEAN_TAGS_SQL} AS tags, url, published_at, raw_id, created_at, updated_at, extra_data
FROM unified_records
"""

FILTER_SOURCE_SQL = "SELECT id FROM unified_records WHERE source_type = 'rss'"

FILTER_CATEGORY_SQL = "SELECT id FROM unified_records WHERE category ILIKE '%market%'"

FILTER_AUTHOR_SQL = "SELECT id FROM unified_records WHERE author ILIKE '%desk%'"

TEXT_SEARCH_SQL = "SELECT id FROM unified_records WHERE title ILIKE '%urgent%' OR description ILIKE '%urgent%'"

FILTER_DATE_RANGE_SQL = """
SELECT id FROM unified_records
WHERE published_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND published_at <= TIMESTAMPTZ '2024-02-29 23:59:59+00'
"""

SORT_RECORDS_SQL = """
SELECT id, row_number() OVER (ORDER BY published_at DESC NULLS FIRST, id DESC) AS position FROM unified_records
"""

PAGINATE_SQL = """
SELECT id, position - 100 AS position FROM (
  SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position FROM unified_records)
WHERE position BETWEEN 101 AND 150
"""

PAGE_TOTALS_SQL = """
SELECT count(*) AS total_items, greatest(1, ceil(count(*) / 20.0))::BIGINT AS total_pages
FROM unified_records
WHERE source_type = 'api' AND (title ILIKE '%urgent%' OR description ILIKE '%urgent%')
"""

DATA_QUERY_SQL = f"""
WITH hits AS (
  SELECT * FROM unified_records
  WHERE source_type = 'rss' AND category ILIKE '%markets%'
    AND (title ILIKE '%report%' OR description ILIKE '%report%')
    AND published_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00'),
ranked AS (SELECT *, row_number() OVER (ORDER BY title ASC NULLS LAST, id ASC) AS n FROM hits),
totals AS (SELECT count(*) AS total_items, greatest(1, ceil(count(*) / 20.0))::BIGINT AS total_pages FROM hits)
SELECT id, n - 20 AS position, {_clean_sql('title')} AS title, {_clean_sql('description')} AS description,
       {_clean_sql('category')} AS category, published_at, total_items, total_pages
FROM ranked, totals WHERE n BETWEEN 21 AND 40
"""

RECORDS_BY_SOURCE_SQL = """
SELECT source_type, count(*) AS records FROM unified_records GROUP BY source_type
UNION ALL SELECT '*', count(*) FROM unified_records
"""
