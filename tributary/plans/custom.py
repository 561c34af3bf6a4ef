"""Loading a source that the user defines by its records, key and transform."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.jsontext import variant_kind
from tributary.functions.text import strip_ws
from tributary.operators import drift as dr
from tributary.operators import merge as mg
from tributary.operators.loading import Seeds, load
from tributary.plans.common import AS_OF, content_name, store_for
from tributary.session import prepare
from tributary.sources.tables import read_table
from tributary.store import Store


@dataclass(frozen=True)
class CustomSource:
    """A dataset of the user's own.

    ``key`` names a record, ``payload`` is its JSON text and ``order`` tells
    which of several records of one key is the latest.  ``transform`` gives
    the content fields that the source has (see ``merge.CONTENT_FIELDS``);
    ``reject`` is null for good records, else why one is refused.
    """

    name: str
    key: Column
    payload: Column
    order: tuple[str, ...]
    ingested_at: Column
    transform: dict[str, Column]
    reject: Column
    source_type: str = "api"


def deliver(store: Store, source: CustomSource, records: DataFrame, seeds: Seeds, as_of: datetime) -> DataFrame:
    """Load one delivery of ``records`` and return its outcome, one row a key.

    The delivery passes through the same steps as any other load: gate, raw
    and unified stores, drift log, rejects, checkpoint and run ledger.  The
    same records again give the stored outcome and change nothing.
    """
    run_id = content_name(source.name, records)
    kinds = dict(seeds.unified.dtypes)
    content = [source.transform.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in mg.CONTENT_FIELDS]
    others = [c for c in records.columns if c not in mg.CONTENT_FIELDS and c != "ingested_at"]
    keyed = records.select(source.key.alias("source_key"), F.lit(source.name).alias("source_name"), source.payload.alias("payload"),
                           source.ingested_at.alias("ingested_at"), source.reject.isNotNull().alias("rejected"), source.reject.alias("reason"),
                           *content, *others)
    latest = mg.latest_per_key(keyed, ["source_key"], list(source.order))

    def marks(outcome: DataFrame) -> DataFrame:
        loaded = outcome.where(F.col("action").isin("insert", "update"))
        return loaded.groupBy("source_name").agg(
            F.lit(source.source_type).alias("source_type"), F.max_by("source_key", F.struct(*source.order)).alias("last_source_id"),
            F.count(F.lit(1)).alias("last_offset"), F.lit(None).cast("string").alias("checkpoint_metadata"))

    return load(store, run_id, latest, source.source_type, source.source_type, seeds, as_of, marks, recheck_rejected=False)


def payload_source(name: str) -> CustomSource:
    """Stored API payloads as a source: one record per subject, which needs a title.

    The subject is what stands between the first two colons of a
    ``source_id``, or all of it.
    """
    parsed = F.try_parse_json("raw_payload")

    def text(field: str) -> Column:
        return F.when(variant_kind(F.try_variant_get(parsed, f"$.{field}", "variant")) == "str", F.try_variant_get(parsed, f"$.{field}", "string"))

    subject = r"(?s)^[^:]*:([^:]*):.*$"
    return CustomSource(
        name, key=F.when(F.col("source_id").rlike(subject), F.regexp_extract("source_id", subject, 1)).otherwise(F.col("source_id")),
        payload=F.col("raw_payload"), order=("ingested_at", "raw_id"), ingested_at=F.col("ingested_at"),
        transform={"title": text("title"), "url": text("url")},
        reject=F.when(F.coalesce(strip_ws(text("title")), F.lit("")) == "", F.lit("no_title")))


def custom_source(spark: SparkSession, tables_dir: str, until: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Load the stored API payloads as a source of their own, in two deliveries.

    The first holds what was ingested before ``until``, the second all rows.
    The source's stores start empty.
    """
    prepare(spark)
    raw = read_table(spark, tables_dir, "raw_payloads").where("raw_table = 'api'")
    expected = read_table(spark, tables_dir, "expected_fields")
    empty = [spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet").limit(0)
             for t in ("raw_payloads", "unified_records", "drift_findings", "checkpoint_state", "run_history")]
    seeds = Seeds(raw=empty[0], unified=empty[1], drift=empty[2], expected=expected, checkpoints=empty[3], runs=empty[4])
    store = store_for(spark, tables_dir, content_name("custom_source", raw, expected))
    source, out = payload_source("stored_payloads"), []
    drifts = dr.drift_report(raw, expected).groupBy("raw_id").agg(F.count(F.lit(1)).alias("found"))
    for number, records in enumerate((raw.where(F.col("ingested_at") < F.lit(until)), raw), 1):
        outcome = deliver(store, source, records.select("raw_id", "source_id", "raw_payload", "ingested_at"), seeds, AS_OF)
        loaded = F.col("action").isin("insert", "update")
        out.append(outcome.join(drifts, "raw_id", "left").select(
            F.lit(number).cast("long").alias("delivery"), "source_key", "raw_id", "action",
            F.when(loaded, F.col("title")).alias("title"), F.when(loaded, F.col("url")).alias("url"),
            F.when(F.col("action") == "unchanged", 0).otherwise(F.coalesce("found", F.lit(0))).cast("long").alias("drifts")))
    return out[0].union(out[1])
