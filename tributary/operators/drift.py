"""Schema drift: field typing, name matching and the four drift kinds.

Payloads are parsed once.  Findings depend only on a payload's source and on
the names and types of its fields, so they are decided once for every
distinct shape and then looked up.  The similarity UDF sees distinct name
pairs only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.jsontext import parse_object_map, variant_head, variant_kind, variant_text, variant_truthy
from tributary.functions.ordering import with_new_ids, with_position
from tributary.functions.similarity import name_similarity
from tributary.session import materialized

THRESHOLD = 0.8
SAMPLE_LIMIT = 200
# Type pairs that are not reported as a change, in either direction.
COMPATIBLE_TYPES = [("int", "float"), ("str", "int"), ("str", "float"),
                    ("datetime", "str"), ("list", "str")]

DRIFT_COLUMNS = ("id", "source_type", "detected_at", "field_name", "expected_type", "actual_type",
                 "drift_type", "confidence_score", "sample_value", "resolved", "resolved_at")


# ------------------------------------------------------------------ typing
def _kind(value: Column, head: Column, text: Column) -> Column:
    """``variant_kind``; numbers too large to be held as written go by their ``text``, null for others."""
    kind = variant_kind(value, head)
    whole = F.when(text.rlike(r"^-?\d+$"), "int").otherwise("float")
    return F.when(text.isNotNull() & kind.isin("int", "float"), whole).otherwise(kind)


def payload_fields(raw: DataFrame, meta: bool = True) -> DataFrame:
    """One row per (raw_id, top-level field) with its runtime type.

    Columns: raw_id, source_type (the raw table), shape_id, position, field,
    type and sample (JSON text, strings unquoted, first 200 characters, NULL
    if not truthy).  ``shape_id`` is one for all payloads of a source with the
    same names and types.  Names that start with '_' are left out unless
    ``meta``.  A payload without fields has one row with a NULL field.
    """
    fields = parse_object_map(F.col("raw_payload"))
    kept = fields if meta else F.map_filter(fields, lambda k, v: ~k.startswith("_"))
    # Parsed numbers beyond 64 bits no longer tell whether they were written whole.
    texts = F.when(F.col("raw_payload").rlike(r"\d{19}"), F.from_json("raw_payload", "map<string,string>"))
    parsed = raw.select("raw_id", F.col("raw_table").alias("source_type"), F.inline(F.array(F.struct(kept.alias("_m"), texts.alias("_texts")))))
    entries = F.transform(F.map_entries("_m"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"), variant_head(e["value"]).alias("head")))
    typed = F.transform(entries, lambda e: F.struct(
        e["key"].alias("field"), _kind(e["value"], e["head"], F.try_element_at("_texts", e["key"])).alias("type"), e["value"].alias("_v")))
    shaped = parsed.where("_m is not null").select("raw_id", "source_type", F.inline(F.array(F.struct(typed.alias("_fields")))))
    shape = F.sort_array(F.transform("_fields", lambda f: F.struct(f["field"].alias("field"), f["type"].alias("type"))))
    shaped = shaped.withColumn("shape_id", F.sha2(F.to_json(F.struct("source_type", shape.alias("shape"))), 256))
    rows = shaped.select("raw_id", "source_type", "shape_id", F.posexplode_outer("_fields").alias("position", "_f")).select(
        "raw_id", "source_type", "shape_id", "position", "_f.*")
    sample = F.when(variant_truthy(F.col("_v"), F.col("type")), F.substring(variant_text(F.col("_v"), F.col("type")), 1, SAMPLE_LIMIT))
    return rows.select("raw_id", "source_type", "shape_id", "position", "field", "type", sample.alias("sample"))


def field_types(raw: DataFrame) -> DataFrame:
    return payload_fields(raw).where("field is not null").select("raw_id", "field", "type")


# ---------------------------------------------------------------- contract
def expected_contract(expected: DataFrame) -> DataFrame:
    """The expected (source_type, field_name, expected_type) rows, de-duplicated."""
    return expected.select("source_type", "field_name", "expected_type") \
        .dropDuplicates(["source_type", "field_name"])


def replace_contract(expected: DataFrame, source_type: str, fields: dict[str, str]) -> DataFrame:
    """Replace one source's whole contract; other sources are unchanged."""
    spark = expected.sparkSession
    new_rows = spark.createDataFrame([(source_type, k, v) for k, v in fields.items()],
                                     "source_type string, field_name string, expected_type string")
    kept = expected_contract(expected).where(F.col("source_type") != F.lit(source_type))
    return kept.unionByName(new_rows)


# ----------------------------------------------------------------- matching
def name_scores(names: DataFrame, contract: DataFrame) -> DataFrame:
    """Score distinct (source_type, name) rows against their source's fields.

    Returns source_type, name, candidate, expected_type, score
    (ratio(name, candidate)) and score_rev (ratio(candidate, name)).
    """
    distinct = names.select("source_type", "name").distinct()
    pairs = distinct.join(contract.withColumnRenamed("field_name", "candidate"), "source_type")
    return pairs.select("source_type", "name", "candidate", "expected_type",
                        name_similarity(F.col("name"), F.col("candidate")).alias("score"),
                        name_similarity(F.col("candidate"), F.col("name")).alias("score_rev"))


def field_match(raw: DataFrame, expected: DataFrame) -> DataFrame:
    names = payload_fields(raw).where("field is not null").select("source_type", F.col("field").alias("name"))
    return name_scores(names, expected_contract(expected)).select("source_type", "name", "candidate", "score")


def _best(scores: DataFrame, keys: list[str], score_col: str, cand_col: str, extra: list[str]) -> DataFrame:
    """Best candidate per key: highest score, ties by smallest candidate name."""
    # The scores table has one row per distinct (name, candidate) pair, so
    # this window runs over a small table.
    w = Window.partitionBy(*keys).orderBy(F.col(score_col).desc(), F.col(cand_col).asc())
    ranked = scores.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return ranked.select(*keys, F.col(cand_col).alias("best"), F.col(score_col).alias("best_score"), *extra)


# ------------------------------------------------------------------- report
def _compatible(expected_type, actual_type):
    cond = expected_type == actual_type
    for a, b in COMPATIBLE_TYPES:
        cond = cond | ((expected_type == a) & (actual_type == b)) | ((expected_type == b) & (actual_type == a))
    return cond


def _shape_findings(shapes: DataFrame, contract: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """What drifts in each shape: findings on fields that it has, and on fields that it lacks.

    ``shapes`` has a row for every field of every distinct shape.
    """
    fields = shapes.where("field is not null")
    scores = name_scores(fields.select("source_type", F.col("field").alias("name")), contract)
    known = contract.withColumnRenamed("field_name", "field")

    # Fields outside the contract: renamed if one of its names is close enough, else new.
    best = _best(scores, ["source_type", "name"], "score", "candidate", ["expected_type"]).withColumnRenamed("name", "field")
    score = F.coalesce("best_score", F.lit(0.0))
    renamed = score >= threshold
    unexpected = fields.join(known, ["source_type", "field"], "left_anti").join(best, ["source_type", "field"], "left").select(
        "shape_id", "field", F.when(renamed, "renamed_field").otherwise("new_field").alias("drift_type"),
        F.when(renamed, F.col("expected_type")).alias("expected_type"),
        F.when(renamed, score).otherwise(1.0 - score).alias("confidence_score"), F.when(renamed, F.col("best")).alias("matched_field"))
    changed = fields.join(known, ["source_type", "field"]).where(
        ~_compatible(F.col("expected_type"), F.col("type")) | (F.col("type") == "null")).select(
        "shape_id", "field", F.lit("type_change"), "expected_type", F.lit(1.0), F.lit(None).cast("string"))

    # Fields of the contract that are absent, unless a field of the shape is close enough.
    absent = (shapes.select("shape_id", "source_type").distinct().join(known, "source_type")
              .join(fields.select("shape_id", "field"), ["shape_id", "field"], "left_anti"))
    close = scores.select("source_type", F.col("name"), F.col("candidate").alias("field"), "score_rev")
    nearest = (fields.withColumnRenamed("field", "name").join(close, ["source_type", "name"])
               .groupBy("shape_id", "field").agg(F.max("score_rev").alias("best_score")))
    best_score = F.coalesce("best_score", F.lit(0.0))
    missing = absent.join(nearest, ["shape_id", "field"], "left").where(best_score < threshold).select(
        "shape_id", "field", F.lit("missing_field").alias("drift_type"), "expected_type", (1.0 - best_score).alias("confidence_score"),
        F.lit(None).cast("string").alias("matched_field"))
    return unexpected.union(changed), missing


def drift_report(raw: DataFrame, expected: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """All drift findings per payload.

    Columns: raw_id, source_type, field_name, drift_type, expected_type,
    actual_type, confidence_score, sample_value, matched_field.

    Every payload is parsed once, into its fields with types and samples.
    What drifts depends only on the source, the field names and the types, so
    it is decided once for each such shape and looked up for every payload.
    """
    rows = materialized(payload_fields(raw, meta=False), "payload-fields")
    shapes = materialized(rows.select("shape_id", "source_type", "field", "type").distinct(), "payload-shapes")
    present, missing = _shape_findings(shapes, expected_contract(expected), threshold)
    columns = ("raw_id", "source_type", F.col("field").alias("field_name"), "drift_type", "expected_type")
    none = F.lit(None).cast("string")
    return rows.join(present, ["shape_id", "field"]).select(
        *columns, F.col("type").alias("actual_type"), "confidence_score", F.col("sample").alias("sample_value"), "matched_field").union(
        rows.where("coalesce(position, 0) = 0").drop("field").join(missing, "shape_id").select(
            *columns, none, "confidence_score", none, "matched_field"))


REPORT_COLUMNS = ("raw_id", "field_name", "drift_type", "expected_type", "actual_type",
                  "confidence_score", "sample_value")


# -------------------------------------------------------------- drift log
def new_log_rows(report: DataFrame, raw: DataFrame, log: DataFrame) -> DataFrame:
    """Drift-log rows for a report: one unresolved row per finding, with ids not used in ``log``."""
    stamped = report.join(raw.select("raw_id", F.col("ingested_at").alias("detected_at")), "raw_id")
    return with_new_ids(stamped, log, "id").select(
        "id", "raw_id", "source_type", "detected_at", "field_name",
        "expected_type", "actual_type", "drift_type", "confidence_score", "sample_value",
        F.lit(False).alias("resolved"), F.lit(None).cast("timestamp").alias("resolved_at"))


def resolve(drifts: DataFrame, ids: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Mark ids resolved at ``as_of`` (again if already resolved).

    Returns (updated drift table, per requested id: found, resolved, resolved_at).
    """
    req = ids.select(F.col("id").cast("long").alias("id")).dropDuplicates(["id"])
    hit = req.withColumn("_hit", F.lit(True))
    updated = (drifts.join(hit, "id", "left")
               .withColumn("resolved", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("resolved")))
               .withColumn("resolved_at", F.when(F.col("_hit"), F.lit(as_of).cast("timestamp"))
                           .otherwise(F.col("resolved_at")))
               .drop("_hit"))
    found = req.join(drifts.select("id", F.lit(True).alias("found")), "id", "left")
    report = found.select(
        "id", F.coalesce("found", F.lit(False)).alias("found"),
        F.when(F.col("found"), F.lit(True)).alias("resolved"),
        F.when(F.col("found"), F.lit(as_of).cast("timestamp")).alias("resolved_at"))
    return updated.select(*drifts.columns), report


def list_drifts(drifts: DataFrame, source_type: str | None = None, resolved: bool | None = None,
                limit: int = 50) -> DataFrame:
    """Findings newest first (ties: id descending), filtered, up to ``limit``."""
    if not 1 <= limit <= 200:
        raise ValueError("limit must be in 1..200")
    df = drifts
    if source_type:
        df = df.where(F.col("source_type") == source_type)
    if resolved is not None:
        df = df.where(F.col("resolved") == F.lit(resolved))
    order = [F.col("detected_at").desc(), F.col("id").desc()]
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def unresolved_drifts(drifts: DataFrame, source_type: str | None = None) -> DataFrame:
    """All unresolved findings newest first, with global positions."""
    df = drifts.where(~F.col("resolved"))
    if source_type:
        df = df.where(F.col("source_type") == source_type)
    return with_position(df, [F.col("detected_at").desc(), F.col("id").desc()])


def drift_summary(drifts: DataFrame) -> DataFrame:
    """Per (source, field, kind): counts, unresolved, first/last seen, mean confidence."""
    return drifts.groupBy("source_type", "field_name", "drift_type").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(~F.col("resolved")).alias("unresolved"),
        F.min("detected_at").alias("first_seen"),
        F.max("detected_at").alias("last_seen"),
        F.avg("confidence_score").alias("mean_confidence"))
