"""Jobs over landed CSV files: scans, cell cleaning, typing and normalising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import cells as cl
from tributary.functions.text import null_token, split_tag_text
from tributary.plans.records import tags_from_records
from tributary.session import prepare
from tributary.sources import csv as src
from tributary.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "csv_files")


def _records(spark: SparkSession, tables_dir: str, latest: bool = False) -> DataFrame:
    files = _files(spark, tables_dir)
    if latest:
        files = src.latest_landings(files)
    return src.file_records(files)


def _typed(spark: SparkSession, tables_dir: str, latest: bool = False) -> DataFrame:
    recs = _records(spark, tables_dir, latest)
    return recs.withColumn("typed", cl.typed_cells(F.col("cells")))


def source_key(file_name, row_number):
    return F.concat(file_name, F.lit(":"), row_number.cast("string"))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cell of every landing: header name and raw cell text."""
    return src.cells_long(_records(spark, tables_dir))


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = src.cells_long(_records(spark, tables_dir))
    return cells.select("file_id", "row_number", "column", null_token(F.col("value")).alias("value"))


def cell_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir)
    return typed.select("file_id", "row_number", F.inline("typed")).select(
        "file_id", "row_number", "column", "kind", F.col("json").alias("value_json"))


def multi_format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = cl.with_cell_lookups(_typed(spark, tables_dir), "typed")
    return typed.select("file_id", "row_number", cl.record_date().alias("published_at"))


def alias_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = cl.with_cell_lookups(_typed(spark, tables_dir), "typed")
    return typed.select("file_id", "row_number", *[cl.alias_value(f).alias(f) for f in cl.ALIASES])


def extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir)
    return typed.select("file_id", "row_number", cl.extra_json(F.col("typed")).alias("extra_data"))


def normalized_records(typed: DataFrame) -> DataFrame:
    """The nine unified content fields of typed CSV records.

    Columns starting with '_' are dropped first; no field is required.
    """
    visible = F.filter(F.col("typed"), lambda c: ~c["column"].startswith("_"))
    t = cl.with_cell_lookups(typed.withColumn("_vis", visible), "_vis")
    out = t.select(
        "*",
        *[cl.alias_value(f).alias(f) for f in ("title", "description", "content", "author", "category")],
        split_tag_text(cl.tags_text()).alias("tags"),
        cl.alias_value("url").alias("url"),
        cl.record_date().alias("published_at"),
        cl.extra_json(F.col("_vis")).alias("extra_data"),
    ).drop("_vis")
    return cl.drop_cell_lookups(out)


CONTENT = ["title", "description", "content", "author", "category", "tags", "url", "published_at", "extra_data"]


def csv_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir, latest=True)
    out = normalized_records(typed)
    return out.select(source_key(F.col("file_name"), F.col("row_number")).alias("source_key"), *CONTENT)


def tags_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    unified = tags_from_records(spark, tables_dir)
    typed = cl.with_cell_lookups(_typed(spark, tables_dir, latest=True), "typed")
    csv_tags = typed.where(cl.cell(cl.TAGS_FIELD).isNotNull()).select(
        F.lit("csv").alias("origin"), source_key(F.col("file_name"), F.col("row_number")).alias("ref"),
        split_tag_text(cl.tags_text()).alias("tags"))
    return unified.unionByName(csv_tags)


def csv_mixed_dialects(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = src.decoded_files(_files(spark, tables_dir))
    return files.select("file_id", "delimiter", src.detect_quoted(F.col("text"), F.col("delimiter")).alias("quoted"),
                        F.lit(True).alias("has_header"))


def csv_mixed_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir).withColumn("_d", src.decode(F.col("content")))
    first_line = F.regexp_replace(F.substring_index(F.col("_d.text"), "\n", 1), "\r$", "")
    return files.select("file_id", F.col("_d.encoding").alias("encoding"), F.col("_d.bom").alias("bom"),
                        first_line.alias("header"))


def csv_row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir)
    return recs.select("file_id", F.col("file_name").alias("source_file"), "row_number",
                       source_key(F.col("file_name"), F.col("row_number")).alias("source_key"))


def file_summaries(csv_files: DataFrame) -> DataFrame:
    """Per landing: header and record count, without exploding records."""
    files = src.decoded_files(csv_files).withColumn("_recs", src.split_records(F.col("text"), F.col("delimiter")))
    header = src.split_fields(F.try_element_at(F.col("_recs"), F.lit(1)), F.col("delimiter"))
    return files.select("file_id", "file_name", "source_name", header.alias("columns"),
                        F.greatest(F.size("_recs") - 1, F.lit(0)).cast("long").alias("records"))


def csv_multi_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per file name (latest landing): header, record count, status."""
    summary = file_summaries(src.latest_landings(_files(spark, tables_dir)))
    return summary.select("file_name", "source_name", "columns", "records",
                          F.lit(0).cast("long").alias("rejected"),
                          F.when(F.col("columns").isNotNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"))


def offset_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and skipped record counts per file against its source's offset."""
    summary = file_summaries(src.latest_landings(_files(spark, tables_dir)))
    cps = read_table(spark, tables_dir, "checkpoint_state").select("source_name", "last_offset")
    # One row per source: adaptive execution broadcasts it once measured small.
    joined = summary.join(cps, "source_name", "left")
    skipped = F.least(F.col("records"), F.greatest(F.coalesce("last_offset", F.lit(0)), F.lit(0)))
    return joined.select("file_name", (F.col("records") - skipped).cast("long").alias("kept"),
                         skipped.cast("long").alias("skipped"))
