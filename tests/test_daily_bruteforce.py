"""Daily snapshots and daily price history against plain Python."""

import json
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tests.test_market_bruteforce import reason
from tests.test_payload_bruteforce import pages_taken
from tributary.plans import market

# Rejects of the normaliser itself; over-long titles and URLs are load-time
# rejects, not normaliser rejects.
ACCEPTED = (None, "title_too_long", "url_too_long")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    tickers = pq.read_table(os.path.join(path, "ticker_responses.parquet")).to_pylist()
    pages = pq.read_table(os.path.join(path, "market_pages.parquet")).to_pylist()
    return path, [r for r in tickers if reason(r) in ACCEPTED], pages


def usd_price(row):
    quotes = json.loads(row["body"]).get("quotes")
    usd = quotes.get("USD") if isinstance(quotes, dict) else None
    price = usd.get("price") if isinstance(usd, dict) else None
    return float(price) if price is not None else None


def test_daily_snapshot(spark, tables):
    path, accepted, _ = tables
    best = {}
    for r in accepted:
        key = (r["coin_id"], r["fetched_at"].date())
        if key not in best or (r["fetched_at"], r["response_id"]) > (best[key]["fetched_at"], best[key]["response_id"]):
            best[key] = r
    want = {k: (r["response_id"], r["fetched_at"].replace(tzinfo=None), usd_price(r)) for k, r in best.items()}
    got = {(r.coin_id, r.day): (r.response_id, r.fetched_at, r.price)
           for r in market.daily_snapshot(spark, path).collect()}
    assert got == want


def test_coin_price_history(spark, tables):
    path, accepted, pages = tables
    first = {}
    for p in pages:
        key = (p["poll_id"], p["page"])
        if key not in first or (p["landed_at"], p["page_response_id"]) < (first[key]["landed_at"],
                                                                           first[key]["page_response_id"]):
            first[key] = p
    groups = {}
    for r in accepted:
        price = usd_price(r)
        if price is not None:
            groups.setdefault(("coinpaprika", r["coin_id"], r["fetched_at"].date()), []).append(
                (r["fetched_at"], r["response_id"], price))
    for (poll, page, _), (coin, fetched, record) in pages_taken(pages).items():
        price = json.loads(record).get("current_price")
        if price is not None and coin is not None:
            fetched = fetched.replace(tzinfo=timezone.utc)
            groups.setdefault(("coingecko", coin, fetched.date()), []).append(
                (fetched, first[(poll, page)]["page_response_id"], float(price)))
    want = {k: (max(xs)[2], max(x[2] for x in xs), min(x[2] for x in xs), len({x[0] for x in xs}))
            for k, xs in groups.items()}
    got = {(r.provider, r.coin_id, r.day): (r.close, r.high, r.low, r.polls)
           for r in market.coin_price_history(spark, path).collect()}
    assert got == want
