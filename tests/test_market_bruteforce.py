"""Ticker summaries, rejects, tags and flattened quotes against a
plain-Python statement of the rules, over every landed ticker response."""

import json
import re
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from tributary.plans import market

BAD = object()
MEASURES = ("price", "percent_change_24h", "market_cap", "volume_24h")
TOP = ["id", "symbol", "rank", "circulating_supply", "total_supply", "max_supply", "is_active", "is_new"]
# (output key, quotes.USD key, 0 when absent)
QUOTES = [("current_price", "price", True), ("market_cap", "market_cap", True), ("volume_24h", "volume_24h", True),
          ("percent_change_1h", "percent_change_1h", False), ("percent_change_24h", "percent_change_24h", True),
          ("percent_change_7d", "percent_change_7d", True), ("percent_change_30d", "percent_change_30d", True),
          ("ath_price", "ath_price", False), ("ath_date", "ath_date", False)]


def parse(body, **kw):
    try:
        return json.loads(body, **kw)
    except ValueError:
        return BAD


def as_written(body):
    """The body with every number kept as its literal text."""
    return parse(body, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s))


def money(x, places):
    return format(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN), f",.{places}f")


def usd_of(v):
    q = v.get("quotes")
    return q.get("USD") if isinstance(q, dict) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(path, "ticker_responses.parquet"),
                         columns=["response_id", "http_status", "body", "fetched_at"]).to_pylist()
    return path, rows


def objects(rows, **kw):
    for r in rows:
        if r["http_status"] == 200:
            v = parse(r["body"], **kw)
            if isinstance(v, dict):
                yield r["response_id"], v


def test_market_summary(spark, tables):
    path, rows = tables
    want = {}
    for rid, v in objects(rows, parse_float=Decimal):
        usd = usd_of(v)
        if usd is None:
            continue
        p, c, m, vol = [usd.get(k, 0) for k in MEASURES]
        if None in (p, c, m, vol):
            want[rid] = None
        else:
            want[rid] = (f"Current Price: ${money(p, 6)} | 24h Change: {float(c):+.2f}% | "
                         f"Market Cap: ${money(m, 0)} | 24h Volume: ${money(vol, 0)}")
    got = {r.response_id: r.summary for r in market.market_summary(spark, path).collect()}
    assert got == want


def reason(r):
    if r["http_status"] != 200:
        return "http_status"
    v = parse(r["body"])
    if v is BAD:
        return "invalid_json"
    if not isinstance(v, dict):
        return "not_object"
    q = v.get("quotes", BAD)
    if q is None or (isinstance(q, dict) and "USD" in q and q["USD"] is None):
        return "null_quotes"
    if "symbol" in v and v["symbol"] is None:
        return "null_symbol"
    usd = usd_of(v)
    if isinstance(usd, dict) and any(k in usd and usd[k] is None for k in MEASURES):
        return "null_measure"
    if len(f"{v.get('name') or 'Unknown'} ({(v.get('symbol') or '').upper()})") > 500:
        return "title_too_long"
    if len("https://coinpaprika.com/coin/" + (v.get("id") or "")) > 1024:
        return "url_too_long"
    return None


def test_reject_rows(spark, tables):
    path, rows = tables
    got = {r.response_id: r.reason for r in market.reject_rows(spark, path).collect()}
    assert got == {r["response_id"]: reason(r) for r in rows}


def test_ticker_tags(spark, tables):
    path, rows = tables
    want = {}
    for rid, v in objects(rows):
        tags = [f"rank-{v['rank']}"] if v.get("rank") else []
        usd = usd_of(v)
        change = usd.get("percent_change_24h") if isinstance(usd, dict) else None
        if change is not None and change != 0:
            tags.append("bullish" if change > 0 else "bearish")
        if v.get("is_new") is True:
            tags.append("new-listing")
        want[str(rid)] = tags or None
    got = {r.ref: (list(r.tags) if r.tags is not None else None)
           for r in market.market_tags(spark, path).collect() if r.origin == "ticker"}
    assert got == want


def test_quote_flatten(spark, tables):
    path, rows = tables
    want = {}
    for rid, v in objects(rows, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s)):
        usd = usd_of(v)
        usd = usd if isinstance(usd, dict) else {}
        out = {("coin_id" if k == "id" else k): v.get(k) for k in TOP}
        for key, name, zero in QUOTES:
            out[key] = usd[name] if name in usd else (("num", "0") if zero else None)
        want[rid] = out
    got = {r.response_id: as_written(r.extra_data) for r in market.quote_flatten(spark, path).collect()}
    assert got == want


# Market extra_data: (output key, input key, 0 when absent).
MARKET_FIELDS = [("coin_id", "id", False), ("symbol", "symbol", False), ("current_price", "current_price", True),
                 ("market_cap", "market_cap", True), ("market_cap_rank", "market_cap_rank", False),
                 ("total_volume", "total_volume", True), ("high_24h", "high_24h", False),
                 ("low_24h", "low_24h", False), ("price_change_24h", "price_change_24h", False),
                 ("price_change_percentage_24h", "price_change_percentage_24h", True),
                 ("price_change_percentage_7d", "price_change_percentage_7d_in_currency", False),
                 ("price_change_percentage_30d", "price_change_percentage_30d_in_currency", False),
                 ("circulating_supply", "circulating_supply", False), ("total_supply", "total_supply", False),
                 ("ath", "ath", False), ("ath_change_percentage", "ath_change_percentage", False),
                 ("atl", "atl", False), ("image", "image", False)]
STARRED = ("current_price", "market_cap", "total_volume", "price_change_percentage_24h")


def iso_time(text):
    from datetime import datetime, timezone
    if not isinstance(text, str) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)", text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_market_normalize(spark, tables):
    from tests.test_payload_bruteforce import pages_taken
    path, _ = tables
    pages = pq.read_table(os.path.join(path, "market_pages.parquet")).to_pylist()
    want = {}
    for key, (_, fetched, record) in pages_taken(pages).items():
        v = json.loads(record, parse_float=Decimal)
        if ("symbol" in v and v["symbol"] is None) or any(k in v and v[k] is None for k in STARRED):
            want[key] = (True,) + (None,) * 8
            continue
        p, c, m, vol = [v.get(k, 0) for k in ("current_price", "price_change_percentage_24h", "market_cap",
                                              "total_volume")]
        tags = [f"rank-{v['market_cap_rank']}"] if v.get("market_cap_rank") else []
        if c:
            tags.append("bullish" if c > 0 else "bearish")
        raw = as_written(record)
        extra = {out: raw[src] if src in raw else (("num", "0") if zero else None) for out, src, zero in MARKET_FIELDS}
        last = v.get("last_updated")
        published = None if "last_updated" not in v or last is None else (iso_time(last) or fetched)
        want[key] = (False, f"{v.get('name') or 'Unknown'} ({(v.get('symbol') or '').upper()})",
                     f"Current Price: ${money(p, 2)} | 24h Change: {float(c):+.2f}% | "
                     f"Market Cap: ${money(m, 0)} | 24h Volume: ${money(vol, 0)}",
                     "CoinGecko", "cryptocurrency", tags or None,
                     "https://www.coingecko.com/en/coins/" + (v.get("id") or ""), published, extra)
    got = {}
    for r in market.market_normalize(spark, path).collect():
        got[(r.poll_id, r.page, r.position)] = (
            r.rejected, r.title, r.description, r.author, r.category, list(r.tags) if r.tags is not None else None,
            r.url, r.published_at, as_written(r.extra_data) if r.extra_data is not None else None)
    assert got == want


def test_ticker_normalize(spark, tables):
    path, rows = tables
    want = {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        v = parse(r["body"])
        if not isinstance(v, dict):
            continue
        rejected = reason(r) not in (None, "title_too_long", "url_too_long")
        if rejected:
            want[r["response_id"]] = (True, None, None, None, None)
            continue
        published = iso_time(v.get("last_updated")) or r["fetched_at"].replace(tzinfo=None)
        want[r["response_id"]] = (False, r["body"], "CoinPaprika", "cryptocurrency", published)
    got = {x.response_id: (x.rejected, x.content, x.author, x.category, x.published_at)
           for x in market.ticker_normalize(spark, path).collect()}
    assert got == want
