"""A user-defined source against plain Python, delivered twice."""

import json
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from tributary.operators import drift
from tributary.plans import custom
from tributary.plans.common import content_name, store_for

UNTIL = datetime(2024, 3, 1, tzinfo=timezone.utc)


def plain_deliveries(raw, findings, until):
    """Every delivery and key: the latest payload, compared with the one stored before."""
    stored, out = {}, {}
    for number, rows in enumerate(([r for r in raw if r.ingested_at < until], raw), 1):
        latest = {}
        for r in rows:
            parts = r.source_id.split(":")
            key = parts[1] if len(parts) > 2 else r.source_id
            latest[key] = max(latest.get(key, r), r, key=lambda x: (x.ingested_at, x.raw_id))
        for key, r in latest.items():
            payload = {k: v for k, v in json.loads(r.raw_payload).items() if not k.startswith("_")}
            title, url = payload.get("title"), payload.get("url")
            if key in stored and stored[key] == payload:
                action = "unchanged"
            elif not isinstance(title, str) or not title.strip():
                action = "rejected"
            else:
                action = "update" if key in stored else "insert"
            shown = (title, url if isinstance(url, str) else None) if action in ("insert", "update") else (None, None)
            out[number, key] = (r.raw_id, action, *shown, 0 if action == "unchanged" else findings[r.raw_id])
        stored |= {k: {a: b for a, b in json.loads(r.raw_payload).items() if not a.startswith("_")} for k, r in latest.items()}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(folder, "raw_payloads.parquet")).where("raw_table = 'api'")
    expected = spark.read.parquet(os.path.join(folder, "expected_fields.parquet"))
    findings = Counter(r.raw_id for r in drift.drift_report(raw, expected).collect())
    until = UNTIL.replace(tzinfo=None) if raw.first().ingested_at.tzinfo is None else UNTIL
    plain = plain_deliveries(raw.collect(), findings, until)
    rows = {(r[0], r[1]): tuple(r)[2:] for r in custom.custom_source(spark, folder).collect()}
    assert rows == plain
    assert {r[1] for r in rows.values()} >= {"insert", "unchanged"}

    def sizes():
        store = store_for(spark, folder, content_name("custom_source", raw, expected))
        logs = [store.history(t, store.current(t).limit(0)).count() for t in ("run_history", "drift_findings", "rejects")]
        return logs + [store.current("raw_payloads").count(), store.current("unified_records").count()]

    before = sizes()
    assert before[0] == 2 and before[1] == sum(r[4] for r in plain.values()) and before[2] == sum(r[1] == "rejected" for r in plain.values())
    assert before[3] == len({k for _, k in plain})
    assert {(r[0], r[1]): tuple(r)[2:] for r in custom.custom_source(spark, folder).collect()} == plain
    assert sizes() == before
