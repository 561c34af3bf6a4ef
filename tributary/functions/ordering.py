"""Distributed positions and successor rows.

Both helpers avoid a window without a partition (which runs in one task):
rows are range-partitioned by the sort order, numbered inside their
partition, and shifted by the row counts of earlier partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import partitions, shared_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row under ``order``.

    ``order`` must be a total order (end it with a unique column) so the
    numbering is deterministic.  The sorted rows are written to the shared
    folder once: a range shuffle that ran again for the counts could draw
    other bounds and repeat positions.  The offsets table has one row per
    partition and is broadcast.
    """
    n = num_partitions or partitions(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pos_part", F.spark_partition_id())
              .withColumn("_pos_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    path = f"{shared_dir(df.sparkSession)}/tributary_positions/{uuid.uuid4().hex}"
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.select(
        "_pos_part",
        F.coalesce(F.sum("_pos_n").over(
            Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_pos_offset"))
    return (ranged.join(F.broadcast(offsets), "_pos_part")
            .withColumn(name, F.col("_pos_offset") + F.col("_pos_local") + 1)
            .drop("_pos_part", "_pos_local", "_pos_offset"))


def next_id(current: DataFrame, id_col: str) -> Column:
    """Distinct ids above all of ``current``, in no order and without a shuffle."""
    return F.monotonically_increasing_id() + F.lit((current.agg(F.max(id_col)).first()[0] or 0) + 1)


def with_new_ids(rows: DataFrame, current: DataFrame, id_col: str) -> DataFrame:
    """Give ``rows`` distinct ids above all of ``current``."""
    return rows.withColumn(id_col, next_id(current, id_col))


def pair_with_next(df: DataFrame, group_cols: Sequence[str], time_col: str, tie_col: str,
                   bucket_seconds: int = 3600, suffix: str = "_next") -> DataFrame:
    """Attach to each row the next row of its group by (time, tie).

    Rows are windowed per (group, time bucket), so one busy group is spread
    over many tasks.  The last row of a bucket takes the first row of the
    next non-empty bucket of its group, looked up in a per-bucket summary
    that has one row per (group, bucket).  Columns of the successor carry
    ``suffix``; rows without one get NULLs.
    """
    cols = [c for c in df.columns]
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))
    keyed = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(time_col, tie_col)
    nxt = keyed
    for c in cols:
        nxt = nxt.withColumn(c + suffix, F.lead(c).over(w))
    # First row of every (group, bucket), and the next non-empty bucket.
    firsts = (keyed.groupBy(*group_cols, "_bucket")
              .agg(F.min_by(F.struct(*cols), F.struct(time_col, tie_col)).alias("_first")))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    following = firsts.select(*group_cols, "_bucket",
                              F.lead("_first").over(wb).alias("_follow"))
    joined = nxt.join(following, [*group_cols, "_bucket"], "left")
    # Decide once whether the successor is in the same bucket, before any
    # successor column is overwritten.
    out = joined.withColumn("_in_bucket", F.col(tie_col + suffix).isNotNull())
    for c in cols:
        out = out.withColumn(c + suffix, F.when(F.col("_in_bucket"), F.col(c + suffix))
                             .otherwise(F.col("_follow")[c]))
    return out.drop("_bucket", "_follow", "_in_bucket")


def carry_last(df: DataFrame, group_cols: Sequence[str], at: Column, ties: Sequence[Column], value: Column, name: str,
               bucket: int = 3_600_000_000) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the row's group up to and including the row.

    Rows are ordered by ``at`` (a whole number, such as microseconds; negate
    it to look ahead instead) and then by ``ties``.  Windows span one
    ``bucket`` of ``at``; what earlier buckets end with comes from a table
    with one row per group and bucket, so one busy group uses many tasks.
    """
    keyed = df.withColumns({"_at": at, "_bucket": F.floor(at / F.lit(bucket)), "_value": value})
    order = [F.col("_at"), *ties]
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    present = F.col("_value").isNotNull()
    ends = (keyed.groupBy(*group_cols, "_bucket").agg(F.max_by("_value", F.when(present, F.struct(*order))).alias("_end"))
            .select(*group_cols, "_bucket", F.last("_end", True).over(earlier).alias("_before")))
    return (keyed.withColumn("_here", F.last("_value", True).over(within)).join(ends, [*group_cols, "_bucket"], "left")
            .withColumn(name, F.coalesce("_here", "_before")).select(*df.columns, name))
