"""Reading the landed and stored tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables whose rows are whole payloads (files, JSON bodies, XML
# documents) that every job parses, with the unique key of each.
PAYLOAD_KEYS = {
    "csv_files": "file_id",
    "ticker_responses": "response_id",
    "market_pages": "page_response_id",
    "feed_docs": "fetch_id",
    "coin_lists": "poll_id",
    "raw_payloads": "raw_id",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``.

    Payload tables are spread over the cluster's cores when their scan
    yields fewer splits than cores (see ``spread``).
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    key = PAYLOAD_KEYS.get(name)
    return spread(df, key) if key else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on its unique ``key`` over all cores when its
    scan yields fewer partitions than the cluster has cores.

    Parsing payloads is CPU-bound and a small table stored as one row
    group scans as one task.  A large scan already has at least one split
    per core and is returned unchanged, so it pays no shuffle.  The key is
    unique, so no partition is skewed; the explicit partition count keeps
    adaptive execution from coalescing the spread away.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, key)
