"""Shared pieces of the named jobs: the reporting instant and the store."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import prepare, shared_dir
from tributary.store import Store

# The instant the jobs report "now" at, so results do not depend on the clock.
AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def store_for(spark: SparkSession, tables_dir: str, scope: str) -> Store:
    """The store of one job over one tables folder, under the shared folder.

    Each job keeps its own scope, seeded from the folder's tables, so jobs
    do not see one another's writes and their results do not depend on the
    order they run in.
    """
    prepare(spark)
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return Store(spark, f"{shared_dir(spark)}/tributary_store/{key}/{scope}")


SEED_TABLES = ("raw_payloads", "unified_records", "drift_findings", "expected_fields", "checkpoint_state", "run_history")


def load_store(spark: SparkSession, tables_dir: str, scope: str) -> Store:
    """The store of a load, which starts from the tables that ``SEED_TABLES`` names.

    Any change in those tables starts a new store from them; a table that
    cannot be read counts as its absence.
    """
    def digest(name: str) -> str:
        try:
            return content_name(name, spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))
        except AnalysisException:
            return name

    seeds = hashlib.sha1("/".join(map(digest, SEED_TABLES)).encode()).hexdigest()[:12]
    return store_for(spark, tables_dir, f"{scope}-{seeds}")


# What tells one landing of a table from another.
LANDING_COLUMNS = {
    "csv_files": ("file_id", "landed_at"), "coin_lists": ("poll_id", "landed_at"),
    "ticker_responses": ("response_id", "landed_at"), "market_pages": ("page_response_id", "landed_at"),
    "feed_docs": ("fetch_id", "fetched_at"), "raw_payloads": ("raw_id", "ingested_at"),
}


def fingerprint(rows: DataFrame) -> str:
    """A short digest of a set of rows, whatever their order."""
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{found[0]}:{found[1]}".encode()).hexdigest()[:16]


def run_name(spark: SparkSession, tables_dir: str, job: str, *tables: str) -> str:
    """The run id of ``job`` over what has landed in ``tables``.

    Unchanged input gives the same id, so a rerun replays the finished run;
    once more rows have landed, the job runs anew.
    """
    return "-".join([job, *(fingerprint(spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet")
                                        .select(*LANDING_COLUMNS[t])) for t in tables)])


def _row_digest(rows: DataFrame) -> Column:
    # Hashing skips nulls, so which columns are null is hashed as well.
    return F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns))


def content_name(job: str, *tables: DataFrame) -> str:
    """The run id of ``job`` over all that ``tables`` hold; any changed value gives another."""
    return "-".join([job, *(fingerprint(t.select(_row_digest(t).alias("digest"))) for t in tables)])


def current_rows(store: Store, table: str, seed: DataFrame, key: str) -> DataFrame:
    """The newest version of ``table``, with the rows that ``seed`` changed since.

    Rows of a key that was added, changed or removed in the seed after that
    version was made are taken from the seed; the store's own changes to the
    others stay.  Needs ``note_seed`` before each commit.
    """
    run = store.latest_run(table)
    if run is None or not store.committed(f"{table}_seed", run):
        return seed
    then, now = store.version(f"{table}_seed", run), seed.select(key, _row_digest(seed).alias("digest"))
    changed = now.exceptAll(then).union(then.exceptAll(now)).select(key).distinct()
    return (store.version(table, run).join(changed, key, "left_anti").select(*seed.columns)
            .unionByName(seed.join(changed, key, "left_semi").select(*seed.columns)))


def note_seed(store: Store, table: str, seed: DataFrame, key: str, run_id: str) -> None:
    """Record what ``seed`` held when ``run_id`` made its version of ``table``."""
    if not store.committed(f"{table}_seed", run_id):
        store.commit(f"{table}_seed", seed.select(key, _row_digest(seed).alias("digest")), run_id)


def run_once(store: Store, table: str, run_id: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Commit ``compute()`` as ``table`` for ``run_id`` unless already committed.

    A finished run is not recomputed against stores it has itself changed;
    its recorded output is returned instead.
    """
    if store.committed(table, run_id):
        return store.version(table, run_id)
    return store.commit(table, compute(), run_id)
