"""The response stream against plain Python, for several batch sizes and a stop in mid-batch."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tributary.operators import drift, market
from tributary.streaming import outcomes


def plain_outcomes(rows, reasons, drifts):
    copies, days = {}, {}
    for r in rows:
        same = r.poll_id, r.coin_id, r.fetched_at, r.http_status, r.body
        copies[same] = max(copies.get(same, 0), r.response_id)
    alone = [r for r in rows if copies[r.poll_id, r.coin_id, r.fetched_at, r.http_status, r.body] == r.response_id]
    for r in alone:
        if reasons[r.response_id] is None:
            day = r.coin_id, r.fetched_at.date()
            days[day] = max(days.get(day, (r.fetched_at, r.response_id)), (r.fetched_at, r.response_id))
    current, alone = {i for _, i in days.values()}, {r.response_id for r in alone}
    out = {}
    for r in rows:
        i, reason = r.response_id, reasons[r.response_id]
        outcome = "duplicate" if i not in alone else "rejected" if reason else "current" if i in current else "superseded"
        out[i] = (outcome, reason if outcome == "rejected" else None,
                  0 if outcome == "duplicate" or reason in outcomes.NO_FIELDS else drifts[i])
    return out


@pytest.mark.parametrize("folder,files", [("sf0.001", 1), ("sf0.001", 4), ("odd", 3)])
def test_outcomes(spark, data_root, folder, files, monkeypatch):
    folder = os.path.join(data_root, folder)
    tickers = spark.read.parquet(os.path.join(folder, "ticker_responses.parquet"))
    expected = spark.read.parquet(os.path.join(folder, "expected_fields.parquet"))
    reasons = {r.response_id: r.reason for r in market.reject_reasons(tickers).collect()}
    raw = tickers.selectExpr("response_id as raw_id", "'api' as raw_table", "body as raw_payload")
    drifts = Counter(r.raw_id for r in drift.drift_report(raw, expected).collect())
    want = plain_outcomes(tickers.collect(), reasons, drifts)

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tickers.repartition(files, "response_id").write.parquet(f"{scratch}/landing")
    log = outcomes.ResponseLog(spark, f"{scratch}/log")
    if files > 1:  # the second batch stops after half of its tables
        write = outcomes.ResponseLog._write

        def broken(self, table, batch_id, rows):
            if batch_id == 1 and table == "rejects":
                raise OSError("the disk is gone")
            return write(self, table, batch_id, rows)

        monkeypatch.setattr(outcomes.ResponseLog, "_write", broken)
        with pytest.raises(StreamingQueryException):
            outcomes.start(log, f"{scratch}/landing", expected).awaitTermination()
        assert 0 < log.outcomes().count() < len(want)
        monkeypatch.setattr(outcomes.ResponseLog, "_write", write)
    outcomes.start(log, f"{scratch}/landing", expected).awaitTermination()

    assert {r[0]: tuple(r)[1:] for r in log.outcomes().collect()} == want
    assert log.outcomes().count() == log.read("raw").count() == len(want)
    assert log.read("run_history").count() == files
    assert {r.response_id: r.reason for r in log.read("rejects").collect()} == {i: r for i, r in reasons.items() if r}
    assert {r.response_id for r in log.unified_store().collect()} == {i for i, (o, *_) in want.items() if o == "current"}
    assert log.read("drift_findings").count() == sum(n for i, n in drifts.items() if reasons[i] not in outcomes.NO_FIELDS)


def test_small_files_share_a_micro_batch(spark, tmp_path, monkeypatch):
    at = "timestamp '2024-01-15 10:00:00'"
    spark.range(0, 6, 1, 6).selectExpr("id response_id", "id poll_id", "'btc-bitcoin' coin_id", f"{at} fetched_at", f"{at} landed_at",
                                       "200L http_status", """'{"id":"btc-bitcoin"}' body""").write.parquet(f"{tmp_path}/ticker_responses.parquet")
    spark.createDataFrame([("api", "id", "str")], "source_type string, field_name string, expected_type string").write.parquet(
        f"{tmp_path}/expected_fields.parquet")
    batches, record = [], outcomes.ResponseLog.record
    monkeypatch.setattr(outcomes.ResponseLog, "record", lambda log, rows, batch, expected: (batches.append(batch), record(log, rows, batch, expected)))
    found = {r.response_id: r.outcome for r in outcomes.stream_outcomes(spark, str(tmp_path)).collect()}
    assert found == {**dict.fromkeys(range(5), "superseded"), 5: "current"}
    assert batches == [0]
