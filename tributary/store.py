"""Versioned Parquet tables in a shared folder.

Every run writes its rows to ``<root>/<table>/run=<run_id>`` and then
appends one row to ``<root>/<table>/_log``.  Readers take the newest logged
version, so a version becomes visible only after its data is fully written;
a crash in between leaves an unlogged folder that nobody reads.  Writing the
same run again overwrites its own folder, which makes a replayed run
idempotent.  This assumes one writer per table at a time.

Tables that are merged by key are partitioned by a hash of the key.  A merge
reads and writes only the partitions that hold keys of its batch; the others
stay in the folders of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64
PART = "key_part"
LOG_SCHEMA = "run_id string, seq long, parts array<int>, committed_at timestamp"


class Version(NamedTuple):
    """One committed version; ``parts`` are the key partitions it holds, None for a whole table."""
    run_id: str
    seq: int
    parts: list[int] | None


class Store:
    """A folder of versioned tables, seeded from existing tables.

    The commit log of each table (one small row per committed version) is
    read once per Store and kept in memory; this Store's own commits
    update that copy.  The data itself never passes through the driver.
    ``parts`` is the number of key partitions of merged tables; choose it so
    that one holds a few files, and keep it for the life of the store.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._logs: dict[str, list[Version]] = {}

    def _log(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def _entries(self, table: str) -> list[Version]:
        """Every committed version of ``table``."""
        if table not in self._logs:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self._log(table)).select(*Version._fields).collect()
            except AnalysisException:
                rows = []
            self._logs[table] = [Version(*r) for r in rows]
        return self._logs[table]

    def _newest_first(self, table: str) -> list[Version]:
        return sorted(self._entries(table), key=lambda v: (v.seq, v.run_id), reverse=True)

    def latest_run(self, table: str) -> str | None:
        """run_id of the newest committed version, or None."""
        return next((v.run_id for v in self._newest_first(table)), None)

    def committed(self, table: str, run_id: str) -> bool:
        return any(v.run_id == run_id for v in self._entries(table))

    def _holders(self, table: str) -> dict[int, str]:
        """The newest run that wrote each key partition; empty if the newest version is a whole table."""
        held: dict[int, str] = {}
        for version in self._newest_first(table):
            if version.parts is None:  # replaced by the first merge after it
                break
            for part in version.parts:
                held.setdefault(part, version.run_id)
        return held

    def _read_parts(self, table: str, held: dict[int, str]) -> DataFrame:
        paths = [f"{self.path(table, run)}/{PART}={part}" for part, run in sorted(held.items())]
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths).drop("run", PART)

    def current(self, table: str, seed: DataFrame | None = None) -> DataFrame | None:
        """The newest committed state, else ``seed``."""
        held, run = self._holders(table), self.latest_run(table)
        if run is None:
            return seed
        return self._read_parts(table, held) if held else self.spark.read.parquet(self.path(table, run))

    def history(self, table: str, seed: DataFrame) -> DataFrame:
        """``seed`` and all that any run added to ``table``, for logs that only grow.

        Each run commits its own rows alone, so old ones are never copied.
        """
        runs = [self.path(table, v.run_id) for v in self._entries(table)]
        return seed.unionByName(self.spark.read.parquet(*runs).select(*seed.columns)) if runs else seed

    def version(self, table: str, run_id: str) -> DataFrame:
        """What ``run_id`` wrote: the whole table, or after a merge the partitions it changed."""
        parts = next(v.parts for v in self._entries(table) if v.run_id == run_id)
        if parts is None:
            return self.spark.read.parquet(self.path(table, run_id))
        return self._read_parts(table, dict.fromkeys(parts, run_id)) if parts else self.current(table).limit(0)

    def _log_version(self, table: str, run_id: str, parts: list[int] | None) -> None:
        entries = self._entries(table)
        seq = max((v.seq for v in entries), default=-1) + 1
        entry = self.spark.createDataFrame([(run_id, seq, parts, datetime.now(timezone.utc))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log(table))
        entries.append(Version(run_id, seq, parts))

    def commit(self, table: str, df: DataFrame, run_id: str) -> DataFrame:
        """Write ``df`` as the whole table of ``run_id`` and make it current."""
        df.write.mode("overwrite").parquet(self.path(table, run_id))
        self._log_version(table, run_id, None)
        return self.version(table, run_id)

    def merge(self, table: str, batch: DataFrame, keys: Sequence[str], run_id: str, seed: DataFrame,
              merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Commit ``merged(stored, everything)``, where ``stored`` has all rows that ``batch`` may replace.

        ``stored`` is the part of ``everything`` whose ``keys`` fall into the
        partitions of the batch's keys.  The first merge writes all of them.
        ``batch`` is read more than once, so pass rows read from a table.
        """
        everything, held = self.current(table, seed), self._holders(table)
        part = F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")
        stored = everything
        if held:
            touched = [r[0] for r in batch.select(part).distinct().collect()]
            if not touched:
                return self._log_version(table, run_id, [])
            known = {p: held[p] for p in touched if p in held}
            stored = self._read_parts(table, known) if known else everything.limit(0)
        # Rebalancing gives each partition few files, and splits a large one over several tasks.
        rows = merged(stored, everything).withColumn(PART, part).hint("rebalance", F.col(PART))
        path = self.path(table, run_id)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(path)
        parts = sorted(r[0] for r in self.spark.read.schema(f"{PART} int").parquet(path).distinct().collect())
        if parts:
            self._log_version(table, run_id, parts)
        else:  # neither store nor batch has a row
            self.commit(table, everything.limit(0), run_id)
