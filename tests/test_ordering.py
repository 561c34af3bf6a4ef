from pyspark.sql import functions as F

from tributary.functions.ordering import with_new_ids, with_position


def test_every_position_and_id_is_used_once(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 1000).alias("k"), "id", F.repeat(F.lit("x"), 40).alias("other"))
    seen = with_position(rows, [F.col("k"), F.col("id")]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(seen) == (1_000_000, 1, 1_000_000)
    given = with_new_ids(rows.drop("id"), spark.range(50), "id").agg(F.countDistinct("id"), F.min("id")).first()
    assert given[0] == 1_000_000 and given[1] >= 50
