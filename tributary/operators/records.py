"""Queries over the unified record table: cleaning, filters, sort, pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.ordering import with_position
from tributary.functions.text import clean_tag_list, clean_text, like_term

SOURCE_TYPES = ("api", "csv", "rss")
TEXT_COLUMNS = ("title", "description", "content", "author", "category")
UNIFIED_COLUMNS = ("id", "source_type", "source_id", "title", "description", "content",
                   "author", "category", "tags", "url", "published_at", "raw_id",
                   "created_at", "updated_at", "extra_data")
MAX_PAGE_SIZE = 100


def unified_view(records: DataFrame, *others: str) -> DataFrame:
    """All 15 unified columns cleaned for output, then ``others`` as they are.

    Text columns are trimmed, cut to 500 code points and blank becomes NULL;
    tags lose NULL and blank items.  Filters run on stored values, so this
    projection goes last.
    """
    cleaned = {c: clean_text(F.col(c)) for c in TEXT_COLUMNS}
    cleaned["tags"] = clean_tag_list(F.col("tags"))
    return records.select(*[cleaned.get(c, F.col(c)).alias(c) for c in UNIFIED_COLUMNS], *others)


def source_predicate(source_type: str | None) -> Column | None:
    """Equality with a validated, lower-cased source type; '' means none."""
    if not source_type:
        return None
    value = source_type.lower()
    if value not in SOURCE_TYPES:
        raise ValueError(f"unknown source_type {source_type!r}; expected one of {SOURCE_TYPES}")
    return F.col("source_type") == F.lit(value)


def contains_predicate(column: str, term: str | None) -> Column | None:
    """Case-insensitive LIKE '%term%' on the stored value; '' means none."""
    if not term:
        return None
    return F.col(column).ilike(like_term(term))


def search_predicate(term: str | None) -> Column | None:
    """Term in the stored title or description (content is not searched)."""
    if not term:
        return None
    pattern = like_term(term)
    return F.col("title").ilike(pattern) | F.col("description").ilike(pattern)


def date_range_predicate(start: datetime | None, end: datetime | None) -> Column | None:
    """Inclusive bounds on published_at; NULL dates fail either bound."""
    preds = []
    if start is not None:
        preds.append(F.col("published_at") >= F.lit(start))
    if end is not None:
        preds.append(F.col("published_at") <= F.lit(end))
    return _all(preds)


def _all(preds: list[Column | None]) -> Column | None:
    preds = [p for p in preds if p is not None]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def record_filter(source_type: str | None = None, category: str | None = None,
                  author: str | None = None, search: str | None = None,
                  start: datetime | None = None, end: datetime | None = None) -> Column | None:
    """AND of the optional record filters; None when no filter is set."""
    return _all([source_predicate(source_type), contains_predicate("category", category),
                 contains_predicate("author", author), search_predicate(search),
                 date_range_predicate(start, end)])


def apply_filter(records: DataFrame, predicate: Column | None) -> DataFrame:
    return records if predicate is None else records.where(predicate)


def sort_order(sort_by: str = "created_at", order: str = "desc") -> list[Column]:
    """Sort columns: unknown names mean created_at; 'desc' in any case is
    descending with NULLs first, anything else ascending with NULLs last;
    ties break by id in the same direction."""
    column = sort_by if sort_by in UNIFIED_COLUMNS else "created_at"
    if (order or "").lower() == "desc":
        return [F.col(column).desc_nulls_first(), F.col("id").desc()]
    return [F.col(column).asc_nulls_last(), F.col("id").asc()]


def sort_records(records: DataFrame, sort_by: str = "created_at", order: str = "desc") -> DataFrame:
    """Every record's id with its 1-based position in the requested order."""
    return with_position(records.select("id", sort_by if sort_by in UNIFIED_COLUMNS else "created_at"),
                         sort_order(sort_by, order)).select("id", "position")


def validate_page(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError("page must be >= 1")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be in 1..{MAX_PAGE_SIZE}")


def paginate(records: DataFrame, page: int = 1, page_size: int = 20,
             sort_by: str = "created_at", order: str = "desc") -> DataFrame:
    """One page of sorted records with position within the page from 1.

    Planned as a top-k (TakeOrderedAndProject) so only page * size rows
    per task reach the final sort.
    """
    validate_page(page, page_size)
    ordering = sort_order(sort_by, order)
    top = records.orderBy(*ordering).offset((page - 1) * page_size).limit(page_size)
    return _number_small(top, ordering)


def _number_small(rows: DataFrame, ordering: list[Column]) -> DataFrame:
    """Number an already-limited (at most one page) result."""
    from pyspark.sql import Window
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*ordering)).cast("long"))


def page_totals(records: DataFrame, predicate: Column | None, page_size: int = 20) -> DataFrame:
    """total_items and total_pages = max(1, ceil(items / size))."""
    validate_page(1, page_size)
    counted = apply_filter(records, predicate).agg(F.count(F.lit(1)).alias("total_items"))
    return counted.select(
        "total_items",
        F.greatest(F.lit(1), F.ceil(F.col("total_items") / F.lit(page_size))).cast("long").alias("total_pages"))


def data_query(records: DataFrame, source_type: str | None = None, category: str | None = None,
               author: str | None = None, search: str | None = None,
               start: datetime | None = None, end: datetime | None = None,
               sort_by: str = "created_at", order: str = "desc",
               page: int = 1, page_size: int = 20) -> DataFrame:
    """The main record read: filter, count, sort, page and clean.

    Each returned row carries the totals of the same filter.  The page is a
    top-k over the filtered scan; the totals are one count aggregate.
    """
    predicate = record_filter(source_type, category, author, search, start, end)
    filtered = apply_filter(records, predicate)
    cleaned = unified_view(paginate(filtered, page, page_size, sort_by, order), "position")
    totals = page_totals(records, predicate, page_size)
    return _attach_single_row(cleaned, totals)


def _attach_single_row(rows: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (equi-join on a constant)."""
    return (rows.withColumn("_one", F.lit(1))
            .join(F.broadcast(single.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def lookup_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested id: found, and the cleaned record or NULLs."""
    view = unified_view(records)
    req = ids.select(F.col("id").cast("long").alias("id")).dropDuplicates(["id"])
    return (req.join(view, "id", "left")
            .withColumn("found", F.col("source_type").isNotNull()))


def records_by_source(records: DataFrame) -> DataFrame:
    """Row count per present source type plus a '*' total (0 when empty)."""
    per = records.groupBy("source_type").agg(F.count(F.lit(1)).alias("records"))
    total = per.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records")) \
        .select(F.lit("*").alias("source_type"), "records")
    return per.unionByName(total)
