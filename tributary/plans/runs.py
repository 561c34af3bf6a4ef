"""Jobs over the run ledger of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import runs as ops
from tributary.plans.common import AS_OF
from tributary.session import prepare
from tributary.sources.tables import read_table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "run_history")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows folded from run start and finish events."""
    prepare(spark)
    return ops.run_ledger(read_table(spark, tables_dir, "run_events"))


def trailing_period(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    return ops.trailing_period(_runs(spark, tables_dir), hours, AS_OF).select("run_id")


def run_success_rate(spark: SparkSession, tables_dir: str, hours: int = 720) -> DataFrame:
    return ops.success_rate(ops.trailing_period(_runs(spark, tables_dir), hours, AS_OF))


def run_avg_duration(spark: SparkSession, tables_dir: str, hours: int = 720) -> DataFrame:
    return ops.avg_duration(ops.trailing_period(_runs(spark, tables_dir), hours, AS_OF))


def etl_stats(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    records = read_table(spark, tables_dir, "unified_records")
    return ops.etl_stats(_runs(spark, tables_dir), records, hours, AS_OF)


def runs_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.runs_by_status(_runs(spark, tables_dir), 24, AS_OF)


def duration_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duration_by_source(_runs(spark, tables_dir), 24, AS_OF)


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.source_freshness(_runs(spark, tables_dir))


def failed_skipped_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.failed_skipped_totals(_runs(spark, tables_dir), 24, AS_OF)


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "unified_records")
    return ops.metrics_table(_runs(spark, tables_dir), records, AS_OF)


def latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_runs(_runs(spark, tables_dir))


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.load_status(_runs(spark, tables_dir))


def list_runs(spark: SparkSession, tables_dir: str, source_type: str | None = "api",
              status: str | None = "failed", limit: int = 10, offset: int = 0) -> DataFrame:
    return ops.list_runs(_runs(spark, tables_dir), source_type, status, limit, offset).select("run_id", "position")


def lookup(spark: SparkSession, tables_dir: str, run_ids: DataFrame) -> DataFrame:
    """Requested runs without traceback; unknown ids have found false."""
    return ops.lookup_runs(_runs(spark, tables_dir), run_ids).select(
        "run_id", "found", "source_type", "status", "started_at", "completed_at", "duration_seconds",
        "records_loaded", "error_message")


def run_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.run_compare(_runs(spark, tables_dir))


def run_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.run_anomalies(_runs(spark, tables_dir))


def run_history_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.run_history_anomalies(_runs(spark, tables_dir))


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.batch_summary(_runs(spark, tables_dir)).select(
        "day", F.col("processed").cast("long"), F.col("succeeded").cast("long"),
        F.col("failed").cast("long"), "elapsed_seconds")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; tests compare each job with it.  The
# reporting instant is 2024-04-01 00:00:00 UTC.

_LAST_24H = "started_at >= TIMESTAMPTZ '2024-03-31 00:00:00+00'"
_LAST_720H = "started_at >= TIMESTAMPTZ '2024-03-02 00:00:00+00'"

TRAILING_PERIOD_SQL = f"SELECT run_id FROM run_history WHERE {_LAST_24H}"

LIST_RUNS_SQL = """
SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id ASC) AS position
FROM run_history WHERE source_type = 'api' AND status = 'failed'
QUALIFY position <= 10
"""

LATEST_RUNS_SQL = """
WITH scoped AS (
  SELECT '*' AS scope, * FROM run_history UNION ALL SELECT source_type AS scope, * FROM run_history),
kinds AS (
  SELECT scope, 'any' AS kind, run_id, started_at, completed_at FROM scoped
  UNION ALL SELECT scope, status, run_id, started_at, completed_at FROM scoped WHERE status IN ('success', 'failed'))
SELECT scope, kind, run_id, completed_at FROM kinds
QUALIFY row_number() OVER (PARTITION BY scope, kind ORDER BY started_at DESC, run_id DESC) = 1
"""

LOAD_STATUS_SQL = """
SELECT r.status AS last_status, coalesce(r.completed_at, r.started_at) AS last_run_at
FROM (SELECT 1) AS one LEFT JOIN (
  SELECT * FROM run_history ORDER BY started_at DESC, run_id DESC LIMIT 1) AS r ON true
"""

RUN_SUCCESS_RATE_SQL = f"""
SELECT count(*) AS runs, coalesce(avg(CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END), 0.0) AS success_rate
FROM run_history WHERE {_LAST_720H}
"""

RUN_AVG_DURATION_SQL = f"SELECT coalesce(avg(duration_seconds), 0.0) AS avg_duration FROM run_history WHERE {_LAST_720H}"

RUNS_BY_STATUS_SQL = f"""
SELECT s.status, count(r.run_id) AS runs
FROM (VALUES ('running'), ('success'), ('failed'), ('partial')) AS s(status)
LEFT JOIN (SELECT * FROM run_history WHERE {_LAST_24H}) AS r ON r.status = s.status
GROUP BY s.status
"""

DURATION_BY_SOURCE_SQL = f"""
SELECT source_type, avg(duration_seconds) AS avg_duration FROM run_history
WHERE {_LAST_24H} AND duration_seconds IS NOT NULL
GROUP BY source_type HAVING avg(duration_seconds) <> 0
"""

SOURCE_FRESHNESS_SQL = """
SELECT source_type, epoch_us(max(completed_at)) / 1e6 AS last_success_epoch FROM run_history
WHERE status = 'success' AND completed_at IS NOT NULL GROUP BY source_type
"""

FAILED_SKIPPED_TOTALS_SQL = f"""
SELECT coalesce(sum(records_failed), 0)::BIGINT AS failed, coalesce(sum(records_skipped), 0)::BIGINT AS skipped
FROM run_history WHERE {_LAST_24H}
"""

BATCH_SUMMARY_SQL = """
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS processed,
       count(*) FILTER (WHERE status = 'success') AS succeeded, count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(sum(duration_seconds), 0.0) AS elapsed_seconds
FROM run_history GROUP BY 1
"""

RUN_LEDGER_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
s AS (SELECT * FROM e WHERE event = 'start'),
f AS (SELECT * FROM e WHERE event = 'finish')
SELECT s.run_id, s.source_type, coalesce(f.status, 'running') AS status, s.event_at AS started_at,
       f.event_at AS completed_at, (epoch_us(f.event_at) - epoch_us(s.event_at)) / 1e6 AS duration_seconds,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_extracted END AS records_extracted,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_transformed END AS records_transformed,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_loaded END AS records_loaded,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_skipped END AS records_skipped,
       CASE WHEN f.run_id IS NULL THEN 0 ELSE f.records_failed END AS records_failed,
       f.error_message, CASE WHEN f.run_id IS NULL THEN s.checkpoint_data ELSE f.checkpoint_data END AS checkpoint_data
FROM s LEFT JOIN f USING (run_id)
"""

_LATEST = "(SELECT * FROM run_history {} ORDER BY started_at DESC, run_id DESC LIMIT 1)"

ETL_STATS_SQL = f"""
SELECT (SELECT count(*) FROM unified_records) AS total_records,
       (SELECT count(*) FROM run_history WHERE {_LAST_24H}) AS runs_last_period,
       (SELECT coalesce(avg(CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END), 0.0)
          FROM run_history WHERE {_LAST_24H}) AS success_rate,
       (SELECT coalesce(avg(duration_seconds), 0.0) FROM run_history WHERE {_LAST_24H}) AS avg_duration,
       (SELECT run_id FROM {_LATEST.format('')}) AS last_run_id,
       (SELECT status FROM {_LATEST.format('')}) AS last_run_status,
       (SELECT completed_at FROM {_LATEST.format("WHERE status = 'success'")}) AS last_success_at,
       (SELECT completed_at FROM {_LATEST.format("WHERE status = 'failed'")}) AS last_failure_at
"""

METRICS_TABLE_SQL = f"""
SELECT 'records_total' AS metric, 'source' AS label, source_type AS label_value, count(*)::DOUBLE AS value
FROM unified_records GROUP BY source_type
UNION ALL SELECT 'etl_runs_24h', 'status', status, runs::DOUBLE FROM ({RUNS_BY_STATUS_SQL})
UNION ALL SELECT 'etl_duration_seconds', 'source', source_type, avg_duration FROM ({DURATION_BY_SOURCE_SQL})
UNION ALL SELECT 'etl_last_success_timestamp', 'source', source_type, last_success_epoch FROM ({SOURCE_FRESHNESS_SQL})
UNION ALL SELECT 'etl_failed_records_24h', '', '', failed::DOUBLE FROM ({FAILED_SKIPPED_TOTALS_SQL})
UNION ALL SELECT 'etl_skipped_records_24h', '', '', skipped::DOUBLE FROM ({FAILED_SKIPPED_TOTALS_SQL})
"""

_RUN_PAIRS_SQL = """
WITH p AS (
  SELECT run_id AS run_a, lead(run_id) OVER w AS run_b, source_type, status AS status_a, lead(status) OVER w AS status_b,
         records_loaded AS la, lead(records_loaded) OVER w AS lb, duration_seconds AS da,
         lead(duration_seconds) OVER w AS db, lead(started_at) OVER w AS started_b
  FROM run_history WINDOW w AS (PARTITION BY source_type ORDER BY started_at, run_id))
SELECT run_a, run_b, source_type, status_a, status_b, started_b,
       CASE WHEN la <> 0 AND lb <> 0 THEN lb - la END AS records_diff,
       CASE WHEN la <> 0 AND lb <> 0 THEN (lb - la)::DOUBLE / la * 100 END AS records_pct,
       CASE WHEN da <> 0 AND db <> 0 THEN db - da END AS duration_diff,
       CASE WHEN da <> 0 AND db <> 0 THEN (db - da) / da * 100 END AS duration_pct
FROM p WHERE run_b IS NOT NULL
"""

RUN_COMPARE_SQL = f"""
SELECT run_a, run_b, source_type, status_a, status_b, records_diff, records_pct, duration_diff, duration_pct
FROM ({_RUN_PAIRS_SQL})
"""

_ANOMALY_ROWS_SQL = f"""
WITH c AS ({_RUN_PAIRS_SQL})
SELECT run_a, run_b, source_type, started_b, 'record_count_anomaly' AS anomaly_type,
       CASE WHEN abs(records_pct) > 90 THEN 'high' ELSE 'medium' END AS severity,
       printf('Record count changed by %.1f%%', records_pct) AS description
FROM c WHERE abs(records_pct) > 50
UNION ALL
SELECT run_a, run_b, source_type, started_b, 'duration_anomaly', 'medium',
       printf('Duration increased by %.1f%%', duration_pct)
FROM c WHERE duration_pct > 100
UNION ALL
SELECT run_a, run_b, source_type, started_b, 'status_change', CASE WHEN status_b = 'failed' THEN 'high' ELSE 'low' END,
       'Status changed from ' || status_a || ' to ' || status_b
FROM c WHERE status_a <> status_b
"""

RUN_ANOMALIES_SQL = f"SELECT run_a, run_b, anomaly_type, severity, description FROM ({_ANOMALY_ROWS_SQL})"

RUN_HISTORY_ANOMALIES_SQL = f"""
SELECT source_type, anomaly_type, severity, count(*) AS anomalies, max(started_b) AS latest_at
FROM ({_ANOMALY_ROWS_SQL}) GROUP BY source_type, anomaly_type, severity
"""
