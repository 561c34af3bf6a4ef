"""Jobs that keep their results notice when a table they read has changed."""

import tempfile
from datetime import datetime

import pytest

from tributary.plans import  market

RAW = ("raw_id long, raw_table string, source_id string, raw_payload string, ingested_at timestamp, "
       "checksum string, source_file string, row_number long, feed_url string")
UNIFIED = ("id long, source_type string, source_id string, title string, description string, content string, "
           "author string, category string, tags array<string>, url string, published_at timestamp, raw_id long, "
           "created_at timestamp, updated_at timestamp, extra_data string")
MARKS = ("source_name string, source_type string, last_source_id string, last_processed_at timestamp, "
         "last_offset long, checkpoint_metadata string, updated_at timestamp")
FINDINGS = ("id long, source_type string, detected_at timestamp, field_name string, expected_type string, "
            "actual_type string, drift_type string, confidence_score double, sample_value string, "
            "resolved boolean, resolved_at timestamp")


@pytest.fixture
def put(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, schema, *rows):
        width = schema.count(",") + 1
        spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder
    return write


def test_unified_upsert(spark, put):
    put("raw_payloads", RAW, (1, "api", "k", '{"title":"new"}'))
    folder = put("unified_records", UNIFIED, (5, "csv", "a", "old"))
    assert {r.title for r in market.unified_upsert(spark, folder).collect()} == {"old", "new"}
    put("unified_records", UNIFIED, (5, "csv", "a", None, "old"), (6, "csv", "b", "more"))
    assert {r.title for r in market.unified_upsert(spark, folder).collect()} == {None, "more", "new"}


CONTRACT = "source_type string, field_name string, expected_type string"
RUNS = ("run_id string, source_type string, status string, started_at timestamp, completed_at timestamp, duration_seconds double, "
        "records_extracted long, records_transformed long, records_loaded long, records_skipped long, records_failed long, "
        "error_message string, error_traceback string, checkpoint_data string, run_metadata string")
