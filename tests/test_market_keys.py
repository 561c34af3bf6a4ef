"""Snapshot keys, titles, URLs and ISO dates of made-up market rows,
checked against a plain-Python statement of the same rules."""

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest

from tributary.plans import market

FETCHED = datetime(2024, 2, 3, 23, 59, 59, tzinfo=timezone.utc)

# Made-up ticker bodies: a full one, one without name or id, one with a
# day-first date, one with an offset, and an error body.
TICKERS = [
    {"id": "btc-bitcoin", "name": "Bitcoin", "symbol": "btc", "last_updated": "2024-02-03T10:00:00Z"},
    {"symbol": "xyz", "last_updated": "03/02/2024 10:00"},
    {"id": "eth-ethereum", "name": "Ether", "symbol": None, "last_updated": "2024-02-03T10:00:00+02:00"},
    {"id": "odd-coin", "name": "Ödd Cöin", "symbol": "odd"},
    {"error": "id not found"},
]
# Made-up market page of three rows (short page, so the scan takes it).
PAGE = [{"id": "bitcoin", "name": "Bitcoin", "symbol": "btc", "last_updated": "2024-02-03T09:00:00.123Z"},
        {"name": "NoId", "symbol": "nid"},
        {"id": "solana", "symbol": "sol", "last_updated": "yesterday"}]


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tickers = [(i + 1, 10, (b.get("id") or "x"), FETCHED, FETCHED, 200 if "error" not in b else 404, json.dumps(b))
               for i, b in enumerate(TICKERS)]
    spark.createDataFrame(tickers, "response_id long, poll_id long, coin_id string, fetched_at timestamp, "
                          "landed_at timestamp, http_status long, body string") \
        .write.parquet(os.path.join(folder, "ticker_responses.parquet"))
    spark.createDataFrame([(1, 20, 1, FETCHED, FETCHED, 200, json.dumps(PAGE))],
                          "page_response_id long, poll_id long, page long, fetched_at timestamp, "
                          "landed_at timestamp, http_status long, body string") \
        .write.parquet(os.path.join(folder, "market_pages.parquet"))
    return folder


def expected_rows():
    """(provider, record_id, position, body) of every row the jobs cover."""
    rows = [("coinpaprika", i + 1, 0, b) for i, b in enumerate(TICKERS) if "error" not in b]
    rows += [("coingecko", 1, i, b) for i, b in enumerate(PAGE)]
    return rows


def test_snapshot_key(spark, tables):
    got = {(r.provider, r.record_id, r.position): r.source_key
           for r in market.snapshot_key(spark, tables).collect()}
    want = {(p, rid, pos): f"{p}:{b.get('id') or ''}:2024-02-03" for p, rid, pos, b in expected_rows()}
    assert got == want


def test_title_and_url(spark, tables):
    got = {(r.provider, r.record_id, r.position): (r.title, r.url)
           for r in market.coin_title_url(spark, tables).collect()}
    base = {"coinpaprika": "https://coinpaprika.com/coin/", "coingecko": "https://www.coingecko.com/en/coins/"}
    want = {(p, rid, pos): (f"{b.get('name') or 'Unknown'} ({(b.get('symbol') or '').upper()})",
                            base[p] + (b.get("id") or ""))
            for p, rid, pos, b in expected_rows()}
    assert got == want


def test_iso_timestamp(spark, tables):
    got = {(r.provider, r.record_id, r.position): r.parsed
           for r in market.iso_timestamp(spark, tables).collect()}

    def parse(text):
        if not text or "T" not in text:
            return None
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    want = {(p, rid, pos): parse(b.get("last_updated")) for p, rid, pos, b in expected_rows()}
    assert got == want
