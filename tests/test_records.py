"""Record queries on ten made-up unified rows."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tributary.functions.ordering import with_position
from tributary.operators import records as rec

UTC = timezone.utc


def unified(spark, n=10):
    rows = []
    for i in range(n):
        src = ["csv", "api", "rss"][i % 3]
        rows.append((i + 1, src, str(i + 1), f" Title {i} ", f"Desc {i}", None, f"Author {i}",
                     "Markets" if i % 2 == 0 else "tech", ["x", " ", None], None,
                     datetime(2024, 1, i + 1, tzinfo=UTC) if i != 9 else None, i + 1,
                     datetime(2024, 2, 1, tzinfo=UTC), None, None))
    return spark.createDataFrame(rows, "id long, source_type string, source_id string, title string, description string, "
                                       "content string, author string, category string, tags array<string>, url string, "
                                       "published_at timestamp, raw_id long, created_at timestamp, updated_at timestamp, "
                                       "extra_data string")


def test_totals_and_filters(spark):
    df = unified(spark)
    assert rec.page_totals(df, None, 5).first().asDict() == {"total_items": 10, "total_pages": 2}
    empty = df.where("false")
    assert rec.page_totals(empty, None, 5).first().total_pages == 1
    assert rec.apply_filter(df, rec.source_predicate("CSV")).count() == 4
    with pytest.raises(ValueError):
        rec.source_predicate("ftp")
    assert rec.apply_filter(df, rec.contains_predicate("category", "MARK")).count() == 5
    assert rec.apply_filter(df, rec.contains_predicate("category", "m_rk%")).count() == 5
    assert rec.apply_filter(df, rec.search_predicate("title 1")).count() == 1


def test_sort_nulls_and_pages(spark):
    df = unified(spark)
    pos = {r.id: r.position for r in rec.sort_records(df, "published_at", "DESC").collect()}
    assert pos[10] == 1 and pos[9] == 2 and pos[1] == 10
    asc = {r.id: r.position for r in rec.sort_records(df, "published_at", "asc").collect()}
    assert asc[10] == 10 and asc[1] == 1
    page = rec.paginate(df, 2, 3, "published_at", "asc").collect()
    assert [(r.id, r.position) for r in page] == [(4, 1), (5, 2), (6, 3)]
    assert rec.paginate(df, 9, 3).count() == 0
    with pytest.raises(ValueError):
        rec.paginate(df, 0, 3)


def test_view_cleans(spark):
    r = rec.unified_view(unified(spark)).where("id = 1").first()
    assert r.title == "Title 0" and list(r.tags) == ["x"]


def test_positions_match_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k"))
    order = [F.col("k").desc(), F.col("id").asc()]
    mine = {r.id: r.position for r in with_position(df, order, num_partitions=7).collect()}
    ref = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert mine == ref
