"""Ticker responses as a stream through the whole incremental load.

Every micro-batch appends what it found to six tables, each below its own
folder ``batch=<id>``, and enters itself in the run ledger last.  A batch that
is replayed overwrites its folders, and readers see only batches that are in
the ledger, so nothing is lost or doubled when a stream stops at any point.

A response's final standing depends on all others, early and late.  It is
therefore decided when the tables are read, from narrow columns, and no
micro-batch rewrites or waits for what others wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.jsontext import with_parsed_json
from tributary.operators import drift as dr
from tributary.operators import market as mk
from tributary.operators.merge import CONTENT_FIELDS, latest_per_key
from tributary.plans.common import content_name, store_for
from tributary.sources.market import TICKER_PROVIDER
from tributary.sources.tables import PAYLOAD_KEYS, read_table, spread

# Each micro-batch costs some thirty Spark jobs, whatever its size.
FILES_PER_BATCH = 100
# Bodies that hold no fields to compare with the contract.
NO_FIELDS = ("http_status", "invalid_json", "not_object")
TABLES = {
    "responses": "response_id long, poll_id long, coin_id string, fetched_at timestamp, http_status long, body_digest string, "
                 "reason string, drifts long, source_key string",
    "raw": "response_id long, poll_id long, coin_id string, fetched_at timestamp, http_status long, reason string, source_key string, "
           "payload string",
    "unified": "response_id long, source_key string, " + ", ".join(
        f"{c} {dict(tags='array<string>', published_at='timestamp').get(c, 'string')}" for c in CONTENT_FIELDS),
    "rejects": "response_id long, reason string, payload string",
    "drift_findings": "response_id long, field_name string, drift_type string, expected_type string, actual_type string, "
                      "confidence_score double, sample_value string",
    "run_history": "status string, records_extracted long, records_loaded long, records_failed long",
}


@dataclass(frozen=True)
class ResponseLog:
    """The tables of one stream, below a folder that the cluster shares."""

    spark: SparkSession
    root: str

    def _write(self, table: str, batch_id: int, rows: DataFrame) -> DataFrame:
        path = f"{self.root}/{table}/batch={batch_id}"
        names = [f.split(" ")[0] for f in TABLES[table].split(", ")]
        rows.select(*names).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(TABLES[table]).parquet(path)

    def read(self, table: str) -> DataFrame:
        """All rows of finished batches, with their ``batch``."""
        def all_rows(name: str) -> DataFrame:
            schema = f"{TABLES[name]}, batch long"
            try:
                return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
            except AnalysisException:  # no batch yet
                return self.spark.createDataFrame([], schema)

        runs = all_rows("run_history")
        return runs if table == "run_history" else all_rows(table).join(runs.select("batch"), "batch", "left_semi")

    def record(self, rows: DataFrame, batch_id: int, expected: DataFrame) -> None:
        """Judge one micro-batch and write all that follows from it.

        Responses are read and judged once, into the raw table, on all cores;
        the other tables follow from that one.
        """
        key = mk.snapshot_key(TICKER_PROVIDER, F.col("coin_id"), F.col("fetched_at"))
        rows = spread(rows, PAYLOAD_KEYS["ticker_responses"])
        raw = self._write("raw", batch_id, mk.reject_reasons(rows).withColumns({"source_key": key, "payload": F.col("body")}))
        typed = raw.where(~F.coalesce("reason", F.lit("")).isin(*NO_FIELDS)).select(
            F.col("response_id").alias("raw_id"), F.lit("api").alias("raw_table"), F.col("payload").alias("raw_payload"))
        findings = self._write("drift_findings", batch_id, dr.drift_report(typed, expected).withColumnRenamed("raw_id", "response_id"))
        counts = findings.groupBy("response_id").agg(F.count(F.lit(1)).alias("drifts"))
        narrow = raw.withColumn("body_digest", F.sha2("payload", 256)).drop("payload")
        known = self._write("responses", batch_id, narrow.join(counts, "response_id", "left")
                            .withColumn("drifts", F.coalesce("drifts", F.lit(0)).cast("long")))
        self._write("rejects", batch_id, raw.where("reason is not null"))
        good = with_parsed_json(raw.where("reason is null").withColumnRenamed("payload", "body"), "body")
        self._write("unified", batch_id, mk.normalize_tickers(good))
        self._write("run_history", batch_id, known.agg(
            F.when(F.count("reason") > 0, "partial").otherwise("success").alias("status"), F.count(F.lit(1)).alias("records_extracted"),
            F.count_if(F.col("reason").isNull()).alias("records_loaded"), F.count("reason").alias("records_failed")))

    def outcomes(self) -> DataFrame:
        """Every response once: duplicate, rejected, superseded or current.

        Of equal deliveries the one with the largest id counts, and of a
        coin's accepted responses of one day the latest.  Both are maxima,
        combined before any shuffle, and looked up by the response's own id.
        """
        rows = self.read("responses")
        same = ("poll_id", "coin_id", "fetched_at", "http_status", "body_digest")
        first = rows.groupBy(*same).agg(F.max("response_id").alias("response_id")).select("response_id", F.lit(True).alias("counts"))
        known = rows.join(first, "response_id", "left")
        last = (known.where("counts and reason is null").groupBy("source_key")
                .agg(F.max(F.struct("fetched_at", "response_id")).alias("last")).select(F.col("last.response_id").alias("response_id"), F.lit(True).alias("latest")))
        outcome = (F.when(F.col("counts").isNull(), "duplicate").when(F.col("reason").isNotNull(), "rejected")
                   .when(F.col("latest").isNull(), "superseded").otherwise("current"))
        return known.join(last, "response_id", "left").select(
            "response_id", outcome.alias("outcome"), F.when(outcome == "rejected", F.col("reason")).alias("reason"),
            F.when(outcome == "duplicate", 0).otherwise(F.col("drifts")).cast("long").alias("drifts"))

    def raw_store(self) -> DataFrame:
        """The latest payload of every key, rejected ones included."""
        return latest_per_key(self.read("raw").select("response_id", "source_key", "fetched_at", "payload"), ["source_key"],
                              ["fetched_at", "response_id"])

    def unified_store(self) -> DataFrame:
        """The normalised current responses."""
        return self.read("unified").drop("batch").join(self.outcomes().where("outcome = 'current'"), "response_id", "left_semi")


def start(log: ResponseLog, landing: str, expected: DataFrame, files_per_batch: int = 1) -> StreamingQuery:
    """Stream all ticker responses landed below ``landing`` into ``log``; a restart goes on where it stopped."""
    schema = log.spark.read.parquet(landing).schema
    # A file stream takes a single file only where a pattern names it.
    pattern = f"{landing[:-1]}[{landing[-1]}]"
    stream = log.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    return (stream.writeStream.foreachBatch(lambda rows, batch_id: log.record(rows, batch_id, expected))
            .option("checkpointLocation", f"{log.root}/_progress").trigger(availableNow=True).start())


def stream_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed ticker response, after all were read as a stream."""
    expected = read_table(spark, tables_dir, "expected_fields")
    landing = f"{tables_dir.rstrip('/')}/ticker_responses.parquet"
    store = store_for(spark, tables_dir, content_name("stream_outcomes", spark.read.parquet(landing), expected))
    log = ResponseLog(spark, store.root)
    start(log, landing, expected, FILES_PER_BATCH).awaitTermination()
    return log.outcomes()
