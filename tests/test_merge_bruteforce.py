"""Coin/ticker join, raw and unified upserts, the incremental gate and run
counters against plain Python over the whole test tables."""

import hashlib
import json
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tributary.plans import market


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)

    def read(name):
        return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()
    return path, read


def object_body(row):
    if row["http_status"] != 200:
        return None
    try:
        value = json.loads(row["body"])
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_coin_ticker_join(spark, tables):
    path, read = tables
    coins = {}
    for lst in read("coin_lists"):
        if lst["poll_kind"] != "full" or lst["http_status"] != 200:
            continue
        try:
            items = json.loads(lst["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        active = [e for e in items if isinstance(e, dict) and e.get("is_active") is True][:100]
        coins.update({(lst["poll_id"], e["id"]): e for e in active if e.get("id")})
    want = {}
    for r in read("ticker_responses"):
        body = object_body(r)
        key = (r["poll_id"], r["coin_id"])
        if body is not None and key in coins:
            merged = json.dumps({**coins[key], **body}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
            want.setdefault(key, set()).add((r["fetched_at"].replace(tzinfo=None), merged))
    got = {}
    for r in market.coin_ticker_join(spark, path).collect():
        got.setdefault((r.poll_id, r.coin_id), set()).add((r.fetched_at, r.merged))
    assert got == want


def current_and_batch(read):
    current = {}
    for r in read("raw_payloads"):
        key = (r["raw_table"], r["source_id"])
        if key not in current or (r["ingested_at"], r["raw_id"]) > (current[key]["ingested_at"], current[key]["raw_id"]):
            current[key] = r
    batch = {}
    for r in read("ticker_responses"):
        if object_body(r) is None:
            continue
        key = ("api", f"coinpaprika:{r['coin_id']}:{r['fetched_at'].strftime('%Y-%m-%d')}")
        if key not in batch or (r["fetched_at"], r["response_id"]) > (batch[key]["fetched_at"],
                                                                       batch[key]["response_id"]):
            batch[key] = r
    return current, batch


def without_meta(text):
    return {k: v for k, v in json.loads(text).items() if not k.startswith("_")}


def test_raw_upsert(spark, tables):
    path, read = tables
    current, batch = current_and_batch(read)
    want = {k: (r["raw_id"], r["raw_payload"], r["ingested_at"].replace(tzinfo=None), r["checksum"],
                r["source_file"], r["row_number"], r["feed_url"]) for k, r in current.items()}
    for key, r in batch.items():
        old = current.get(key) or {}
        digest = hashlib.sha256(json.dumps(without_meta(r["body"]), sort_keys=True, separators=(",", ":"),
                                           ensure_ascii=False).encode("utf-8")).hexdigest()
        want[key] = (old.get("raw_id"), r["body"], r["fetched_at"].replace(tzinfo=None), digest,
                     old.get("source_file"), old.get("row_number"), old.get("feed_url"))
    rows = market.raw_upsert(spark, path).collect()
    got = {(r.raw_table, r.source_id): (r.raw_id if (r.raw_table, r.source_id) in current else None, r.raw_payload,
                                        r.ingested_at, r.checksum, r.source_file, r.row_number, r.feed_url)
           for r in rows}
    assert got == want
    ids = [r.raw_id for r in rows]
    assert len(ids) == len(set(ids))


def test_incremental_gate(spark, tables):
    path, read = tables
    current, batch = current_and_batch(read)
    marks = {r["source_name"]: r["last_source_id"] for r in read("checkpoint_state")}
    mark = marks.get("coinpaprika")
    want = {}
    for (_, key), r in batch.items():
        old = current.get(("api", key))
        want[("default", key)] = old is None or without_meta(old["raw_payload"]) != without_meta(r["body"])
        want[("mark", key)] = mark is None or key > mark
    got = {(r.mode, r.source_id): r.passed for r in market.incremental_gate(spark, path).collect()}
    assert got == want


ARTICLE_KEYS = ("title", "description", "content", "author", "category", "tags", "url", "created_at")
AS_OF = datetime(2024, 4, 1)


def iso(text):
    if not isinstance(text, str) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)", text):
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def test_unified_upsert(spark, tables):
    path, read = tables
    current, _ = current_and_batch(read)
    batch = {}
    for (table, _), r in current.items():
        if table != "api":
            continue
        try:
            v = json.loads(r["raw_payload"])
        except ValueError:
            continue
        if not isinstance(v, dict) or not any(k in v for k in ARTICLE_KEYS):
            continue
        text = {k: v.get(k) if isinstance(v.get(k), str) else None
                for k in ("title", "description", "content", "author", "category", "url")}
        tags = v.get("tags") if isinstance(v.get("tags"), list) else None
        batch[("api", str(r["raw_id"]))] = (r["raw_id"], text, tags, iso(v.get("created_at")))
    want = {}
    for r in read("unified_records"):
        key = (r["source_type"], r["source_id"])
        want[key] = (r["id"], r["title"], r["author"], r["raw_id"], r["created_at"].replace(tzinfo=None),
                     r["updated_at"].replace(tzinfo=None) if r["updated_at"] else None, r["published_at"])
    for key, (raw_id, text, tags, published) in batch.items():
        old = want.get(key)
        want[key] = (old[0] if old else None, text["title"], text["author"], raw_id,
                     old[4] if old else AS_OF, AS_OF if old else None,
                     published.replace(tzinfo=timezone.utc) if published else None)
    rows = market.unified_upsert(spark, path).collect()
    stored = {(r["source_type"], r["source_id"]) for r in read("unified_records")}
    got = {(r.source_type, r.source_id): (r.id if (r.source_type, r.source_id) in stored else None, r.title,
                                          r.author, r.raw_id, r.created_at, r.updated_at,
                                          r.published_at.replace(tzinfo=timezone.utc) if r.published_at else None)
           for r in rows}
    norm = {k: v[:6] + ((v[6].replace(tzinfo=None) if v[6] else None),) for k, v in want.items()}
    assert {k: v[:6] + ((v[6].replace(tzinfo=None) if v[6] else None),) for k, v in got.items()} == norm
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))


def test_run_counters(spark, tables):
    from tests.test_market_bruteforce import reason
    path, read = tables
    coins = {}
    for lst in read("coin_lists"):
        if lst["poll_kind"] != "full" or lst["http_status"] != 200:
            continue
        try:
            items = json.loads(lst["body"])
        except ValueError:
            continue
        if isinstance(items, list):
            active = [e for e in items if isinstance(e, dict) and e.get("is_active") is True][:100]
            coins.update({(lst["poll_id"], e["id"]): e for e in active if e.get("id")})
    kept = {}
    for r in read("ticker_responses"):
        body = object_body(r)
        if body is None or (r["poll_id"], r["coin_id"]) not in coins:
            continue
        copy = (r["poll_id"], r["coin_id"], r["fetched_at"], r["body"])
        if copy not in kept or (r["landed_at"], r["response_id"]) < (kept[copy]["landed_at"],
                                                                     kept[copy]["response_id"]):
            kept[copy] = r
    by_key = {}
    for r in kept.values():
        merged = {k: v for k, v in {**coins[(r["poll_id"], r["coin_id"])], **json.loads(r["body"])}.items()
                  if not k.startswith("_")}
        key = (r["coin_id"], r["fetched_at"].date())
        by_key.setdefault(key, []).append((r["fetched_at"], r["response_id"], r, merged))
    counts = {}
    for records in by_key.values():
        previous = None
        for _, _, r, merged in sorted(records, key=lambda x: (x[0], x[1])):
            c = counts.setdefault(r["poll_id"], [0, 0, 0])
            if previous is not None and merged == previous:
                c[1] += 1
            else:
                c[0] += 1
                c[2] += reason(r) not in (None, "title_too_long", "url_too_long")
            previous = merged
    want = {poll: (e, e - f, e - f, s, f, "success" if f == 0 else "partial") for poll, (e, s, f) in counts.items()}
    got = {r.poll_id: (r.records_extracted, r.records_transformed, r.records_loaded, r.records_skipped,
                       r.records_failed, r.status) for r in market.run_counters(spark, path).collect()}
    assert got == want
