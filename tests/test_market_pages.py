"""How the pages of market polls are dealt to tasks, on made-up pages."""

from pyspark.sql import functions as F

from tributary.sources.market import market_page_scan


def test_pages_of_one_split_are_parsed_by_several_tasks(spark):
    text = "array_join(transform(sequence(1, 1500), i -> sha2(concat(page_response_id, ':', i), 256)), '')"
    pages = (spark.range(0, 4, 1, 4).where("id = 3").selectExpr("explode(sequence(1L, 80L)) as page_response_id")
             .selectExpr("page_response_id", "page_response_id as poll_id", "1L as page", "timestamp'2024-01-01' as fetched_at",
                         "timestamp'2024-01-01' as landed_at", "200L as http_status", f"""concat('[{{"id":"', {text}, '"}}]') as body"""))
    rows = market_page_scan(pages).select("poll_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.poll_id for r in rows) == list(range(1, 81))
    assert len({r.task for r in rows}) > 1
