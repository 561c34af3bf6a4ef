"""Tables, scratch space and Arrow batches shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import shared_dir

# Python workers see a batch at a time; very long texts fill one early.
BATCH_BYTES = 32 * 1024 * 1024
HOT_SHARE = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Bound the bytes of the Arrow batches that Python workers receive."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's shared folder."""
    try:
        root = shared_dir(spark)
    except RuntimeError:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/tributary_llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and lets
    several readers share one computation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_lookup(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``values`` holds for their ``key``, null where it holds none.

    ``values`` has one row a key.  Keys with over a ``HOT_SHARE``-th of all
    rows, of which there are fewer than that, are looked up by broadcast; their
    rows stay where they are spread instead of meeting in one task.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    hot = counts.join(F.broadcast(total), F.col("_rows") * HOT_SHARE > F.col("_all")).select(key)
    held = F.struct(*(c for c in values.columns if c != key))
    few = values.join(F.broadcast(hot), key).select(key, held.alias("_hot"))
    salt = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.monotonically_increasing_id(), F.lit(HOT_SHARE)))
    spread = rows.join(F.broadcast(few), key, "left").withColumn("_salt", salt.cast("int"))
    found = spread.join(values.select(key, held.alias("_cold"), F.lit(0).alias("_salt")), [key, "_salt"], "left")
    return found.select(*rows.columns, F.coalesce("_hot", "_cold").alias("_value")).select(*rows.columns, "_value.*")


def held_out(folds: int, fold: int) -> Column:
    """Whether ``doc_id`` falls into the fold of a split that never trains; a null id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, allowed: Column) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of at most ``per_class`` labelled documents of each class.

    Ids are drawn by hash, so a rerun draws the same.  A document with both
    labels counts as 1.  The ids are few and broadcast; texts do not move.
    """
    known = (labels.where(allowed & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("y")))
    drawn = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "y"))
