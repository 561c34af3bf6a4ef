"""Run ledger and run analytics over the run history table.

Every report is one aggregate per table; no run rows are collected to the
driver.  Wherever the service would read the clock, an ``as_of`` argument
is taken instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.ordering import pair_with_next

RUN_STATUSES = ("running", "success", "failed", "partial")
SOURCE_TYPES = ("api", "csv", "rss")
COUNTERS = ("records_extracted", "records_transformed", "records_loaded",
            "records_skipped", "records_failed")
MAX_HOURS = 720


# --------------------------------------------------------------------- ledger
def run_ledger(events: DataFrame) -> DataFrame:
    """Fold start and finish events into one ledger row per started run.

    A single aggregate on run_id (one shuffle, partial aggregation on the
    map side).  Exact repeats of an event are copies, so max() over the
    finish-only values returns that event's value.
    """
    is_start = F.col("event") == "start"
    is_finish = F.col("event") == "finish"

    def of(cond, col):
        return F.max(F.when(cond, F.col(col)))

    agg = events.groupBy("run_id").agg(
        of(is_start, "event_at").alias("started_at"),
        of(is_start, "source_type").alias("source_type"),
        F.max(is_start.cast("int")).alias("_has_start"),
        F.max(is_finish.cast("int")).alias("_has_finish"),
        of(is_finish, "event_at").alias("_finish_at"),
        of(is_finish, "status").alias("_finish_status"),
        of(is_finish, "error_message").alias("_error"),
        of(is_finish, "checkpoint_data").alias("_finish_cp"),
        of(is_start, "checkpoint_data").alias("_start_cp"),
        *[of(is_finish, c).alias("_" + c) for c in COUNTERS],
    ).where(F.col("_has_start") == 1)
    done = F.col("_has_finish") == 1
    duration = (F.unix_micros("_finish_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return agg.select(
        "run_id", "source_type",
        F.when(done, F.col("_finish_status")).otherwise(F.lit("running")).alias("status"),
        "started_at",
        F.when(done, F.col("_finish_at")).alias("completed_at"),
        F.when(done, duration).alias("duration_seconds"),
        *[F.when(done, F.col("_" + c)).otherwise(F.lit(0)).cast("long").alias(c) for c in COUNTERS],
        F.when(done, F.col("_error")).alias("error_message"),
        F.when(done, F.col("_finish_cp")).otherwise(F.col("_start_cp")).alias("checkpoint_data"),
    )


# ------------------------------------------------------------ trailing period
def trailing_period(runs: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    """Runs with started_at >= as_of - hours (no upper bound)."""
    if not 1 <= hours <= MAX_HOURS:
        raise ValueError(f"hours must be in 1..{MAX_HOURS}")
    if as_of is None:
        raise ValueError("as_of is required")
    return runs.where(F.col("started_at") >= F.lit(as_of - timedelta(hours=hours)))


def success_rate(runs: DataFrame) -> DataFrame:
    """runs and the fraction with status 'success'; 0 and 0.0 when empty."""
    return runs.agg(F.count(F.lit(1)).alias("runs"),
                    F.count_if(F.col("status") == "success").alias("_ok")).select(
        F.col("runs").cast("long"),
        F.coalesce(F.try_divide(F.col("_ok").cast("double"), F.col("runs").cast("double")),
                   F.lit(0.0)).alias("success_rate"))


def avg_duration(runs: DataFrame) -> DataFrame:
    """Mean non-NULL duration of runs of any status; 0.0 when none."""
    return runs.agg(F.coalesce(F.avg("duration_seconds"), F.lit(0.0)).alias("avg_duration"))


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def _join_rows(*frames: DataFrame) -> DataFrame:
    """Join one-row frames side by side (equi-join on a constant key)."""
    out = _one(frames[0])
    for f in frames[1:]:
        out = out.join(F.broadcast(_one(f)), "_one")
    return out.drop("_one")


def _latest_key():
    return F.struct("started_at", "run_id")


def latest_run(runs: DataFrame) -> DataFrame:
    """The latest-started run overall (ties: greatest run_id), as one row."""
    key = _latest_key()
    return runs.agg(
        F.max_by("run_id", key).alias("last_run_id"),
        F.max_by("status", key).alias("last_run_status"),
        F.max_by("completed_at", key).alias("_completed"),
        F.max_by("started_at", key).alias("_started"),
        F.max_by(F.col("completed_at"), F.when(F.col("status") == "success", key)).alias("last_success_at"),
        F.max_by(F.col("completed_at"), F.when(F.col("status") == "failed", key)).alias("last_failure_at"),
    )


def load_status(runs: DataFrame) -> DataFrame:
    """Status of the latest-started run and its completion, else start, time."""
    return latest_run(runs).select(
        F.col("last_run_status").alias("last_status"),
        F.coalesce("_completed", "_started").alias("last_run_at"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Latest run of any status, successful and failed, overall and per source.

    One rollup aggregate: the grand total row is scope '*'.
    """
    key = _latest_key()
    kinds = {"any": None, "success": "success", "failed": "failed"}
    aggs = []
    for kind, status in kinds.items():
        ordering = key if status is None else F.when(F.col("status") == status, key)
        aggs.append(F.struct(F.max_by("run_id", ordering).alias("run_id"),
                             F.max_by("completed_at", ordering).alias("completed_at")).alias(kind))
    rolled = runs.rollup("source_type").agg(F.grouping("source_type").alias("_g"), *aggs)
    scoped = rolled.withColumn("scope", F.when(F.col("_g") == 1, F.lit("*")).otherwise(F.col("source_type")))
    stacked = scoped.select("scope", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k)["run_id"].alias("run_id"),
                 F.col(k)["completed_at"].alias("completed_at")) for k in kinds])).alias("r"))
    return stacked.select("scope", "r.kind", "r.run_id", "r.completed_at").where(F.col("run_id").isNotNull())


def etl_stats(runs: DataFrame, records: DataFrame, hours: int = 24,
              as_of: datetime | None = None) -> DataFrame:
    """One-row service statistics."""
    period = trailing_period(runs, hours, as_of)
    total = records.agg(F.count(F.lit(1)).cast("long").alias("total_records"))
    rate = success_rate(period).withColumnRenamed("runs", "runs_last_period")
    dur = avg_duration(period)
    last = latest_run(runs).select("last_run_id", "last_run_status", "last_success_at", "last_failure_at")
    return _join_rows(total, rate, dur, last)


def runs_by_status(runs: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    """Counts in the period for all four statuses, zero-filled."""
    period = trailing_period(runs, hours, as_of)
    counts = period.groupBy("status").agg(F.count(F.lit(1)).alias("runs"))
    statuses = runs.sparkSession.createDataFrame([(s,) for s in RUN_STATUSES], "status string")
    return (statuses.join(counts, "status", "left")
            .select("status", F.coalesce("runs", F.lit(0)).cast("long").alias("runs")))


def duration_by_source(runs: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    """Mean non-NULL duration per source in the period; zero means omitted."""
    period = trailing_period(runs, hours, as_of)
    return (period.groupBy("source_type").agg(F.avg("duration_seconds").alias("avg_duration"))
            .where(F.col("avg_duration").isNotNull() & (F.col("avg_duration") != 0)))


def source_freshness(runs: DataFrame) -> DataFrame:
    """All-time latest completion of successful runs per source, epoch seconds."""
    ok = runs.where((F.col("status") == "success") & F.col("completed_at").isNotNull())
    return ok.groupBy("source_type").agg(
        (F.unix_micros(F.max("completed_at")) / F.lit(1_000_000.0)).alias("last_success_epoch"))


def failed_skipped_totals(runs: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    period = trailing_period(runs, hours, as_of)
    return period.agg(F.coalesce(F.sum("records_failed"), F.lit(0)).cast("long").alias("failed"),
                      F.coalesce(F.sum("records_skipped"), F.lit(0)).cast("long").alias("skipped"))


def metrics_table(runs: DataFrame, records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """All gauges as (metric, label, label_value, value)."""
    per_source = records.groupBy("source_type").agg(F.count(F.lit(1)).alias("v"))

    def gauge(df, metric, label, label_col, value_col):
        return df.select(F.lit(metric).alias("metric"), F.lit(label).alias("label"),
                         (F.col(label_col) if label_col else F.lit("")).alias("label_value"),
                         F.col(value_col).cast("double").alias("value"))

    totals = failed_skipped_totals(runs, 24, as_of)
    return (gauge(per_source, "records_total", "source", "source_type", "v")
            .unionByName(gauge(runs_by_status(runs, 24, as_of), "etl_runs_24h", "status", "status", "runs"))
            .unionByName(gauge(duration_by_source(runs, 24, as_of), "etl_duration_seconds", "source",
                               "source_type", "avg_duration"))
            .unionByName(gauge(source_freshness(runs), "etl_last_success_timestamp", "source",
                               "source_type", "last_success_epoch"))
            .unionByName(gauge(totals, "etl_failed_records_24h", "", None, "failed"))
            .unionByName(gauge(totals, "etl_skipped_records_24h", "", None, "skipped")))


# ------------------------------------------------------------------- listing
def list_runs(runs: DataFrame, source_type: str | None = None, status: str | None = None,
              limit: int = 10, offset: int = 0) -> DataFrame:
    """Runs newest first (ties by run_id), filtered, one page; top-k plan."""
    if source_type is not None and source_type not in SOURCE_TYPES:
        raise ValueError(f"unknown source_type {source_type!r}")
    if status is not None and status not in RUN_STATUSES:
        raise ValueError(f"unknown status {status!r}")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be in 1..100")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    df = runs
    if source_type is not None:
        df = df.where(F.col("source_type") == source_type)
    if status is not None:
        df = df.where(F.col("status") == status)
    from pyspark.sql import Window
    order = [F.col("started_at").desc(), F.col("run_id").asc()]
    page = df.orderBy(*order).offset(offset).limit(limit)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def lookup_runs(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """One row per requested run id: found, and the run without its traceback."""
    req = run_ids.select("run_id").dropDuplicates(["run_id"])
    found = runs.drop("error_traceback").withColumn("found", F.lit(True))
    return (req.join(found, "run_id", "left")
            .withColumn("found", F.coalesce("found", F.lit(False))))


# -------------------------------------------------------------- comparisons
def _diff_cols(a, b, kind):
    ok = a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)
    return (F.when(ok, b - a), F.when(ok, (b - a).cast("double") / a.cast("double") * 100.0))


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Differences for pairs with a_/b_ prefixed run columns.

    records and durations: b - a and (b - a) / a * 100, only when both are
    non-NULL and non-zero.  So a fall to zero loaded records has no
    difference and raises no count anomaly.
    """
    rd, rp = _diff_cols(F.col("a_records_loaded"), F.col("b_records_loaded"), "records")
    dd, dp = _diff_cols(F.col("a_duration_seconds"), F.col("b_duration_seconds"), "duration")
    return pairs.select(
        F.col("a_run_id").alias("run_a"), F.col("b_run_id").alias("run_b"),
        F.col("a_source_type").alias("source_type"),
        F.col("a_status").alias("status_a"), F.col("b_status").alias("status_b"),
        rd.cast("long").alias("records_diff"), rp.alias("records_pct"),
        dd.cast("double").alias("duration_diff"), dp.alias("duration_pct"),
        F.col("b_started_at").alias("started_b"))


_RUN_COLS = ("run_id", "source_type", "status", "records_loaded", "duration_seconds", "started_at")


def consecutive_pairs(runs: DataFrame) -> DataFrame:
    """Each run and the next run of its source by (started_at, run_id)."""
    base = runs.select(*_RUN_COLS)
    paired = pair_with_next(base, ["source_type"], "started_at", "run_id", suffix="_nx")
    paired = paired.where(F.col("run_id_nx").isNotNull())
    return paired.select(*[F.col(c).alias("a_" + c) for c in _RUN_COLS],
                         *[F.col(c + "_nx").alias("b_" + c) for c in _RUN_COLS])


def run_compare(runs: DataFrame) -> DataFrame:
    """Comparison of every run with the next run of the same source."""
    return compare_pairs(consecutive_pairs(runs)).drop("started_b")


def compare_runs(runs: DataFrame, id_pairs: DataFrame) -> DataFrame:
    """Comparison of given (run_a, run_b) pairs; an unknown id is an error.

    The check is one count over the joined pairs, not a collect of runs.
    """
    sel = runs.select(*_RUN_COLS)
    a = sel.select(*[F.col(c).alias("a_" + c) for c in _RUN_COLS])
    b = sel.select(*[F.col(c).alias("b_" + c) for c in _RUN_COLS])
    joined = (id_pairs.join(a, id_pairs["run_a"] == a["a_run_id"], "left")
              .join(b, id_pairs["run_b"] == b["b_run_id"], "left"))
    missing = joined.where(F.col("a_run_id").isNull() | F.col("b_run_id").isNull()).limit(1).count()
    if missing:
        raise ValueError("run not found")
    return compare_pairs(joined.drop("run_a", "run_b")).drop("started_b")


def _pct_text(col):
    return F.regexp_replace(F.format_number(col, 1), ",", "")


def anomalies(compared: DataFrame) -> DataFrame:
    """Zero or more anomaly rows per compared pair."""
    rp, dp = F.col("records_pct"), F.col("duration_pct")
    count_anom = F.when(F.abs(rp) > 50, F.struct(
        F.lit("record_count_anomaly").alias("anomaly_type"),
        F.when(F.abs(rp) > 90, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        F.concat(F.lit("Record count changed by "), _pct_text(rp), F.lit("%")).alias("description")))
    dur_anom = F.when(dp > 100, F.struct(
        F.lit("duration_anomaly").alias("anomaly_type"), F.lit("medium").alias("severity"),
        F.concat(F.lit("Duration increased by "), _pct_text(dp), F.lit("%")).alias("description")))
    status_anom = F.when(F.col("status_a") != F.col("status_b"), F.struct(
        F.lit("status_change").alias("anomaly_type"),
        F.when(F.col("status_b") == "failed", F.lit("high")).otherwise(F.lit("low")).alias("severity"),
        F.concat(F.lit("Status changed from "), F.col("status_a"), F.lit(" to "),
                 F.col("status_b")).alias("description")))
    exploded = compared.select("*", F.explode(F.array_compact(F.array(count_anom, dur_anom, status_anom)))
                               .alias("an"))
    return exploded.select("*", "an.anomaly_type", "an.severity", "an.description").drop("an")


def run_anomalies(runs: DataFrame) -> DataFrame:
    return anomalies(compare_pairs(consecutive_pairs(runs))).select(
        "run_a", "run_b", "anomaly_type", "severity", "description")


def run_history_anomalies(runs: DataFrame) -> DataFrame:
    """Anomalies over each source's whole history, counted per kind."""
    found = anomalies(compare_pairs(consecutive_pairs(runs)))
    return found.groupBy("source_type", "anomaly_type", "severity").agg(
        F.count(F.lit(1)).alias("anomalies"), F.max("started_b").alias("latest_at"))


def batch_summary(runs: DataFrame) -> DataFrame:
    """Per UTC start day: runs, successes, failures and summed durations."""
    return runs.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0.0)).alias("elapsed_seconds"))
