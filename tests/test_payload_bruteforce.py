"""Payload checksums and market page rows against plain-Python JSON
handling, over every raw payload and landed market page."""

import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from tributary.plans import market


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_payload_checksum(spark, tables):
    want = {}
    for r in pq.read_table(os.path.join(tables, "raw_payloads.parquet")).to_pylist():
        obj = {k: v for k, v in json.loads(r["raw_payload"]).items() if not k.startswith("_")}
        canonical = json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        want[r["raw_id"]] = hashlib.sha256(canonical.encode("utf-8")).hexdigest()
    got = {r.raw_id: r.checksum for r in market.payload_checksum_job(spark, tables).collect()}
    assert got == want


def pages_taken(pages):
    """(poll_id, page, position) -> (coin_id, fetched_at, record text)."""
    first = {}
    for p in pages:
        key = (p["poll_id"], p["page"])
        if key not in first or (p["landed_at"], p["page_response_id"]) < (first[key]["landed_at"],
                                                                           first[key]["page_response_id"]):
            first[key] = p
    out = {}
    for poll in {k[0] for k in first}:
        n = 1
        while n <= 3 and (poll, n) in first:
            p = first[(poll, n)]
            try:
                items = json.loads(p["body"]) if p["http_status"] == 200 else None
            except ValueError:
                items = None
            if not isinstance(items, list) or not items:
                break
            for i, item in enumerate(items):
                out[(poll, n, i)] = (item.get("id") if isinstance(item, dict) else None,
                                     p["fetched_at"].replace(tzinfo=None),
                                     json.dumps(item, separators=(",", ":"), ensure_ascii=False))
            if len(items) < 100:
                break
            n += 1
    return out


def test_market_page_scan(spark, tables):
    want = pages_taken(pq.read_table(os.path.join(tables, "market_pages.parquet")).to_pylist())
    got = {(r.poll_id, r.page, r.position): (r.coin_id, r.fetched_at, r.record)
           for r in market.market_page_scan(spark, tables).collect()}
    assert got == want
