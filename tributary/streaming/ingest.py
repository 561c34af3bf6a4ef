"""Keeping the unified store current from landed files with Structured Streaming.

Each landed table (CSV files, coin lists, ticker responses, market pages,
feed documents) is a Parquet file stream.  Every micro-batch runs the
incremental load on the records that it touches: it normalises them with the
builders of the batch loads, gates them against the raw store, and writes
record versions, drift findings and, last, its row in the run ledger, each
below its own folder ``stream=<table>/batch=<id>``.  A batch that is replayed
overwrites its folders, and readers see only batches in the ledger, so
stopping at any point loses and doubles nothing.

Which version of a record counts is decided when the store is read: the one
fetched last, whatever order versions arrived in.  So micro-batches neither
rewrite nor wait for one another, and no watermark drops late rows.  Records
that need two landed tables, or several pages, are built from all that has
landed; whichever part is streamed last finds the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import drift as dr
from tributary.operators import merge as mg
from tributary.operators.loading import decide_actions
from tributary.plans import loads as ld
from tributary.plans.common import content_name, run_name, store_for
from tributary.session import prepare
from tributary.sources.tables import PAYLOAD_KEYS, read_table, spread

# The source type, fetch time and landing id of the records of each landed table.
LANDED = {
    "csv_files": ("csv", "landed_at", "file_id"),
    "coin_lists": ("api", "fetched_at", "response_id"),
    "ticker_responses": ("api", "fetched_at", "response_id"),
    "market_pages": ("rss", "fetched_at", "page_response_id"),
    "feed_docs": ("rss", "fetched_at", "fetch_id"),
}
TABLES = {
    "versions": "source_type string, source_name string, source_key string, source_file string, version_at timestamp, "
                "version_id long, position long, action string, reason string, payload string, " + ", ".join(
                    f"{c} {dict(tags='array<string>', published_at='timestamp').get(c, 'string')}" for c in ld.CONTENT),
    "drift_findings": "source_type string, source_key string, field_name string, drift_type string, expected_type string, "
                      "actual_type string, confidence_score double, sample_value string",
    "run_history": "status string, records_extracted long, records_loaded long, records_skipped long, records_failed long",
}


@dataclass(frozen=True)
class IngestLog:
    """The tables of one stream deployment, below a folder that the cluster shares."""

    spark: SparkSession
    root: str

    def write(self, table: str, stream: str, batch_id: int, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{table}/stream={stream}/batch={batch_id}"
        rows.select(*(f.split(" ")[0] for f in TABLES[table].split(", "))).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[table]).parquet(path)

    def read(self, table: str) -> DataFrame:
        """All rows of finished micro-batches, with their ``stream`` and ``batch``."""
        def all_rows(name: str) -> DataFrame:
            schema = f"{TABLES[name]}, stream string, batch long"
            try:
                return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
            except AnalysisException:  # no batch yet
                return self.spark.createDataFrame([], schema)

        runs = all_rows("run_history")
        return runs if table == "run_history" else all_rows(table).join(runs.select("stream", "batch"), ["stream", "batch"], "left_semi")

    def rejects(self) -> DataFrame:
        """Every refused version once, also where two streams came upon it."""
        version = ["source_type", "source_key", "version_at", "version_id"]
        return (self.read("versions").where("action = 'rejected'").select(*version, "source_name", "reason", "payload")
                .dropDuplicates(version))

    def findings(self) -> DataFrame:
        """Every drift finding on a record once, whichever streams and versions had it."""
        return self.read("drift_findings").drop("stream", "batch").distinct()


def touched_records(table: str, rows: DataFrame, landing: dict[str, str], checkpoints: DataFrame) -> DataFrame:
    """The normalised records that ``rows``, new in a landed table, add or change."""
    def landed(name: str) -> DataFrame:
        return rows.sparkSession.read.parquet(landing[name])

    def same_polls(name: str) -> DataFrame:
        return landed(name).join(rows.select("poll_id").distinct(), "poll_id", "left_semi")

    if table == "csv_files":
        return ld.csv_batch(rows)
    if table == "ticker_responses":
        return ld.ticker_batch(same_polls("coin_lists"), rows)
    if table == "coin_lists":
        return ld.ticker_batch(same_polls("coin_lists"), same_polls("ticker_responses"))
    if table == "market_pages":
        return ld.market_batch(same_polls("market_pages"))
    return ld.feed_batch(rows, checkpoints)


def record(log: IngestLog, table: str, rows: DataFrame, batch_id: int, landing: dict[str, str], raw: DataFrame,
           expected: DataFrame, checkpoints: DataFrame) -> None:
    """Load one micro-batch of ``table`` and write all that follows from it."""
    source_type, at, landing_id = LANDED[table]
    rows = spread(rows, PAYLOAD_KEYS[table])
    batch = touched_records(table, rows, landing, checkpoints).withColumn("source_type", F.lit(source_type))
    none = F.lit(None)
    batch = batch.withColumns({"version_at": F.col(at), "version_id": F.col(landing_id).cast("long"),
                               **{c: none.cast(t) for c, t in (("source_file", "string"), ("position", "long")) if c not in batch.columns}})
    columns = [f.split(" ")[0] for f in TABLES["versions"].split(", ")]
    versions = decide_actions(batch, raw, source_type).select(*columns)
    if table == "csv_files":  # one row without a key for each landing, as it may hold no record
        versions = versions.unionByName(rows.select(
            F.lit(source_type).alias("source_type"), F.col("file_name").alias("source_file"), F.col("landed_at").alias("version_at"),
            F.col("file_id").cast("long").alias("version_id")), allowMissingColumns=True)
    written = log.write("versions", table, batch_id, versions).where("source_key is not null")
    payloads = written.where("action <> 'unchanged'").select(
        F.col("source_key").alias("raw_id"), F.col("source_type").alias("raw_table"), F.col("payload").alias("raw_payload"))
    log.write("drift_findings", table, batch_id, dr.drift_report(payloads, expected).withColumnRenamed("raw_id", "source_key"))
    action = F.col("action")
    log.write("run_history", table, batch_id, written.agg(
        F.when(F.count_if(action == "rejected") > 0, "partial").otherwise("success").alias("status"),
        F.count_if(action != "unchanged").alias("records_extracted"), F.count_if(action.isin("insert", "update")).alias("records_loaded"),
        F.count_if(action == "unchanged").alias("records_skipped"), F.count_if(action == "rejected").alias("records_failed")))


def start(log: IngestLog, landing: dict[str, str], raw: DataFrame, expected: DataFrame, checkpoints: DataFrame,
          files_per_batch: int = 100) -> list[StreamingQuery]:
    """Stream all that has landed below each table's ``landing`` path into ``log``; a restart goes on where it stopped."""
    def begin(table: str, path: str) -> StreamingQuery:
        # A file stream takes a single file only where a pattern names it.
        stream = (log.spark.readStream.schema(log.spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(f"{path[:-1]}[{path[-1]}]"))
        return (stream.writeStream.foreachBatch(lambda rows, batch_id: record(log, table, rows, batch_id, landing, raw, expected, checkpoints))
                .option("checkpointLocation", f"{log.root}/_progress/{table}").trigger(availableNow=True).start())

    return [begin(table, path) for table, path in landing.items()]


def unified_state(log: IngestLog, unified: DataFrame, raw: DataFrame) -> DataFrame:
    """The unified store after the stream, one row per source type and natural key.

    Of each record the version fetched last counts.  Where that is refused, or
    equals what was stored before, the stored record stays as it is; so does
    one that the newest landing of its CSV file no longer holds.  Stored
    records are keyed by their raw record's natural key; of several with the
    same key, the one with the newest payload stays.
    """
    versions, keys = log.read("versions"), ["source_type", "source_key"]
    columns = [*keys, *(c for c in ld.CONTENT if c != "content")]
    newest = mg.latest_per_key(versions.where("source_key is not null"), keys, ["version_at", "version_id", -F.col("position")])
    files = (versions.where("source_file is not null").groupBy("source_file")
             .agg(F.max(F.struct("version_at", "version_id")).alias("landing")))
    gone = F.coalesce(F.struct("version_at", "version_id") < F.col("landing"), F.lit(False))
    loaded = newest.join(files, "source_file", "left").where(F.col("action").isin("insert", "update") & ~gone).select(*columns)
    stored = (unified.join(raw.select("raw_id", F.col("source_id").alias("natural"), "ingested_at"), "raw_id", "left")
              .withColumn("source_key", F.coalesce("natural", "source_id")))
    stored = mg.latest_per_key(stored.select(*columns, "ingested_at", "raw_id", "id"), keys, ["ingested_at", "raw_id", "id"])
    return loaded.unionByName(stored.join(loaded.select(*keys), keys, "left_anti").select(*columns))


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unified store after everything landed was read as streams; equal to a batch load of it."""
    prepare(spark)
    raw, expected, checkpoints, unified = (read_table(spark, tables_dir, t) for t in (
        "raw_payloads", "expected_fields", "checkpoint_state", "unified_records"))
    scope = content_name(run_name(spark, tables_dir, "stream_ingest", *LANDED), raw, expected, checkpoints)
    log = IngestLog(spark, store_for(spark, tables_dir, scope).root)
    for query in start(log, {t: f"{tables_dir.rstrip('/')}/{t}.parquet" for t in LANDED}, raw, expected, checkpoints):
        query.awaitTermination()
    return unified_state(log, unified, raw)
