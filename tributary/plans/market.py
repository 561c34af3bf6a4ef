"""Jobs over landed market data: coin lists, tickers and market pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.jsontext import is_object, merge_objects, payload_checksum, strip_meta_canonical, with_parsed_json
from tributary.operators import market as mk
from tributary.operators import merge as mg
from tributary.plans.common import AS_OF, content_name, run_name, run_once, store_for
from tributary.session import prepare
from tributary.sources import market as src
from tributary.sources.tables import read_table

UNIFIED_FIELDS = ["title", "description", "content", "author", "category", "tags", "url", "published_at",
                  "extra_data"]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def _object_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 ticker responses whose body is a JSON object (all deliveries)."""
    t = _read(spark, tables_dir, "ticker_responses").where(F.col("http_status") == 200)
    t = with_parsed_json(t, "body")
    return t.where(is_object(F.col("_v")))


def ticker_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.ticker_scan(_read(spark, tables_dir, "coin_lists"))


def active_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.active_coins(_read(spark, tables_dir, "coin_lists")).select("poll_id", "coin_id", "position")


def coin_ticker_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = src.coin_ticker_join(_read(spark, tables_dir, "coin_lists"), _read(spark, tables_dir, "ticker_responses"))
    return joined.select("poll_id", "coin_id", "fetched_at",
                         merge_objects(F.col("coin_element"), F.col("body")).alias("merged"))


def market_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.market_page_scan(_read(spark, tables_dir, "market_pages")).select(
        "poll_id", "page", "position", "coin_id", "fetched_at", "record")


def fetch_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.fetch_provenance(_read(spark, tables_dir, "ticker_responses"), _read(spark, tables_dir, "market_pages"))


def quote_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _object_tickers(spark, tables_dir)
    return mk.with_extra_text(t, "body", "_v", mk.TICKER_EXTRA, "extra_data").select("response_id", "extra_data")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _object_tickers(spark, tables_dir)
    usd = F.try_variant_get(F.col("_v"), "$.quotes.USD", "variant")
    t = t.where(usd.isNotNull() & ~F.is_variant_null(usd))
    return t.select("response_id", mk.summary_text(F.col("_v"), "$.quotes.USD.price", "$.quotes.USD.percent_change_24h",
                                                   "$.quotes.USD.market_cap", "$.quotes.USD.volume_24h", 6).alias("summary"))


def market_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _object_tickers(spark, tables_dir).select(
        F.lit("ticker").alias("origin"), F.col("response_id").cast("string").alias("ref"),
        mk.tags(F.col("_v"), "$.rank", "$.quotes.USD.percent_change_24h", "$.is_new").alias("tags"))
    m = src.market_page_scan(_read(spark, tables_dir, "market_pages")).select(
        F.lit("market").alias("origin"),
        F.concat_ws(":", F.col("poll_id").cast("string"), F.col("page").cast("string"),
                    F.col("position").cast("string")).alias("ref"),
        mk.tags(F.try_parse_json("record"), "$.market_cap_rank", "$.price_change_percentage_24h", None).alias("tags"))
    return t.unionByName(m)


def ticker_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = mk.normalize_tickers(_object_tickers(spark, tables_dir))
    return out.select("response_id", "rejected", *UNIFIED_FIELDS)


def market_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = src.market_page_scan(_read(spark, tables_dir, "market_pages"))
    out = mk.normalize_markets(rows)
    return out.select("poll_id", "page", "position", "rejected",
                      *[c for c in UNIFIED_FIELDS if c != "content"])


def _market_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status-200 object ticker and every market page row, as
    (provider, record_id, position, fetched_at, _v): position is the row's
    place in its page, 0 for tickers."""
    t = _object_tickers(spark, tables_dir).select(
        F.lit(src.TICKER_PROVIDER).alias("provider"), F.col("response_id").alias("record_id"),
        F.lit(0).cast("long").alias("position"), "fetched_at", "_v")
    m = src.market_page_scan(_read(spark, tables_dir, "market_pages")).select(
        F.lit(src.MARKET_PROVIDER).alias("provider"), F.col("page_response_id").alias("record_id"),
        F.col("position").cast("long"), "fetched_at", F.try_parse_json("record").alias("_v"))
    return t.unionByName(m)


def snapshot_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshot key of every ticker and market row:
    '<provider>:<coin id>:<UTC fetch day>', a missing id empty."""
    rows = _market_records(spark, tables_dir)
    coin = F.try_variant_get(F.col("_v"), "$.id", "string")
    key = F.when(F.col("provider") == src.TICKER_PROVIDER,
                 mk.snapshot_key(src.TICKER_PROVIDER, coin, F.col("fetched_at"))) \
        .otherwise(mk.snapshot_key(src.MARKET_PROVIDER, coin, F.col("fetched_at")))
    return rows.select("provider", "record_id", "position", key.alias("source_key"))


def coin_title_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title '<name> (<SYMBOL>)' ('Unknown' for a missing name) and the
    provider's coin page URL of every ticker and market row."""
    rows = _market_records(spark, tables_dir)
    coin = F.coalesce(F.try_variant_get(F.col("_v"), "$.id", "string"), F.lit(""))
    base = F.when(F.col("provider") == src.TICKER_PROVIDER, F.lit(mk.TICKER_URL)).otherwise(F.lit(mk.MARKET_URL))
    return rows.select("provider", "record_id", "position", mk.title_text(F.col("_v")).alias("title"),
                       F.concat(base, coin).alias("url"))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """last_updated of every ticker and market row, as text and parsed from
    ISO-8601 with 'Z' or an offset (NULL when absent or in another shape)."""
    rows = _market_records(spark, tables_dir)
    text = F.try_variant_get(F.col("_v"), "$.last_updated", "string")
    return rows.select("provider", "record_id", "position", text.alias("last_updated"),
                       mk.iso_timestamp(text).alias("parsed"))


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason per landed ticker response; rejects are written with their payload."""
    reasons = mk.reject_reasons(_read(spark, tables_dir, "ticker_responses"))
    store = store_for(spark, tables_dir, "reject_rows")
    run_once(store, "ticker_rejects", run_name(spark, tables_dir, "reject_rows", "ticker_responses"),
             lambda: reasons.where(F.col("reason").isNotNull()).select(
                 "response_id", "poll_id", "coin_id", "fetched_at", "http_status", "reason",
                 F.col("body").alias("payload")))
    return reasons.select("response_id", "reason")


def _accepted_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _object_tickers(spark, tables_dir)
    return t.where(mk.ticker_reject_reason(F.col("_v")).isNull())


def daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's last accepted poll of each UTC day (partial max_by aggregate)."""
    t = _accepted_tickers(spark, tables_dir).select(
        "coin_id", F.to_date("fetched_at").alias("day"), "response_id", "fetched_at",
        F.try_variant_get(F.col("_v"), "$.quotes.USD.price", "double").alias("price"))
    return mg.latest_per_key(t, ["coin_id", "day"], ["fetched_at", "response_id"]).select(
        "coin_id", "day", "response_id", "fetched_at", "price")


def coin_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily close, high, low and fetch count per coin and provider."""
    # A re-delivery repeats its fetch's time and body, so it changes neither
    # the close, high and low nor the count of distinct fetch times: no
    # shuffle of bodies is needed to drop it.
    t = _accepted_tickers(spark, tables_dir).select(
        F.lit(src.TICKER_PROVIDER).alias("provider"), "coin_id", "fetched_at",
        F.col("response_id").alias("record_id"),
        F.try_variant_get(F.col("_v"), "$.quotes.USD.price", "double").alias("price"))
    m = src.market_page_scan(_read(spark, tables_dir, "market_pages")).select(
        F.lit(src.MARKET_PROVIDER).alias("provider"), "coin_id", "fetched_at",
        F.col("page_response_id").alias("record_id"),
        F.try_variant_get(F.try_parse_json("record"), "$.current_price", "double").alias("price"))
    prices = t.unionByName(m).where(F.col("price").isNotNull() & F.col("coin_id").isNotNull())
    return prices.groupBy("provider", "coin_id", F.to_date("fetched_at").alias("day")).agg(
        F.max_by("price", F.struct("fetched_at", "record_id")).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.count_distinct("fetched_at").alias("polls"))


def payload_checksum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _read(spark, tables_dir, "raw_payloads")
    return raw.select("raw_id", payload_checksum(F.col("raw_payload")).alias("checksum"))


def ticker_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batch of status-200 object tickers: latest fetch per daily key."""
    t = _object_tickers(spark, tables_dir).select(
        mk.snapshot_key(src.TICKER_PROVIDER, F.col("coin_id"), F.col("fetched_at")).alias("source_id"),
        "fetched_at", "response_id", "body")
    latest = mg.latest_per_key(t, ["source_id"], ["fetched_at", "response_id"])
    return latest.select(F.lit("api").alias("raw_table"), "source_id", F.col("body").alias("raw_payload"),
                         F.col("fetched_at").alias("ingested_at"))


def raw_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ticker batch into the raw store and return the merged store."""
    store = store_for(spark, tables_dir, "raw_upsert")
    raw = _read(spark, tables_dir, "raw_payloads")
    return run_once(store, "raw_payloads", content_name("raw_upsert", raw, _read(spark, tables_dir, "ticker_responses")),
                    lambda: mg.merge_raw(raw, ticker_batch(spark, tables_dir)))


ARTICLE_KEYS = ["title", "description", "content", "author", "category", "tags", "url", "created_at"]


def article_batch(raw: DataFrame) -> DataFrame:
    """Article-shaped api payloads normalised per unified field name."""
    api = mg.current_raw(raw.where(F.col("raw_table") == "api"))
    v = F.try_parse_json("raw_payload")
    rows = api.withColumn("_v", v).where(F.col("_v").isNotNull() & (
        F.regexp_extract(F.schema_of_variant("_v"), r"^([A-Z]+)", 1) == "OBJECT"))
    m = F.col("_v").try_cast("map<string,variant>")
    rows = rows.where(F.exists(F.map_keys(m), lambda k: k.isin(*ARTICLE_KEYS)))

    def text(key):
        sub = F.try_variant_get(F.col("_v"), f"$.{key}", "variant")
        kind = F.regexp_extract(F.schema_of_variant(sub), r"^([A-Z]+)", 1)
        return F.when(kind == "STRING", F.try_variant_get(F.col("_v"), f"$.{key}", "string"))

    created = text("created_at")
    return rows.select(
        F.lit("api").alias("source_type"), F.col("raw_id").cast("string").alias("source_id"), "raw_id",
        text("title").alias("title"), text("description").alias("description"), text("content").alias("content"),
        text("author").alias("author"), text("category").alias("category"),
        F.try_variant_get(F.col("_v"), "$.tags", "array<string>").alias("tags"),
        text("url").alias("url"), mk.iso_timestamp(created).alias("published_at"),
        F.lit(None).cast("string").alias("extra_data"))


def unified_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = store_for(spark, tables_dir, "unified_upsert")
    raw = _read(spark, tables_dir, "raw_payloads")
    unified = _read(spark, tables_dir, "unified_records")
    return run_once(store, "unified_records", content_name("unified_upsert", raw, unified),
                    lambda: mg.merge_unified(unified, article_batch(raw), AS_OF))


def incremental_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate decisions for the ticker batch in both modes.

    default: new key, or payload changed as a JSON object ('_' keys ignored).
    mark: key greater than the coinpaprika checkpoint's last key.
    """
    batch = ticker_batch(spark, tables_dir).withColumnRenamed("source_id", "source_key") \
        .withColumnRenamed("raw_payload", "payload")
    raw = _read(spark, tables_dir, "raw_payloads")
    default = mg.change_actions(batch, raw, "api").select(
        F.lit("default").alias("mode"), F.col("source_key").alias("source_id"),
        (F.col("action") != "unchanged").alias("passed"))
    cps = _read(spark, tables_dir, "checkpoint_state").where(F.col("source_name") == src.TICKER_PROVIDER) \
        .select(F.col("last_source_id").alias("_mark")).limit(1)
    marked = batch.withColumn("_one", F.lit(1)).join(
        F.broadcast(cps.withColumn("_one", F.lit(1))), "_one", "left").select(
        F.lit("mark").alias("mode"), F.col("source_key").alias("source_id"),
        mg.string_mark_gate(F.col("source_key"), F.col("_mark")).alias("passed"))
    return default.unionByName(marked)


def run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five record counters and status per full poll, from per-record outcomes.

    A record is skipped when its payload equals the previous poll's payload
    of the same daily key in the input.
    """
    from pyspark.sql import Window
    joined = src.coin_ticker_join(_read(spark, tables_dir, "coin_lists"), _read(spark, tables_dir, "ticker_responses"))
    rows = joined.select(
        "poll_id", "response_id", "fetched_at", "_v",
        mk.snapshot_key(src.TICKER_PROVIDER, F.col("coin_id"), F.col("fetched_at")).alias("key"),
        strip_meta_canonical(F.try_parse_json(merge_objects(F.col("coin_element"), F.col("body")))).alias("_canon"))
    w = Window.partitionBy("key").orderBy("fetched_at", "response_id")
    rows = rows.withColumn("_prev", F.lag("_canon").over(w))
    skipped = F.coalesce(F.col("_prev") == F.col("_canon"), F.lit(False))
    failed = ~skipped & mk.ticker_reject_reason(F.col("_v")).isNotNull()
    per = rows.groupBy("poll_id").agg(
        F.count_if(~skipped).alias("records_extracted"),
        F.count_if(skipped).alias("records_skipped"),
        F.count_if(failed).alias("records_failed"))
    loaded = F.col("records_extracted") - F.col("records_failed")
    return per.select(
        "poll_id", F.col("records_extracted").cast("long"), loaded.cast("long").alias("records_transformed"),
        loaded.cast("long").alias("records_loaded"), F.col("records_skipped").cast("long"),
        F.col("records_failed").cast("long"),
        F.when(F.col("records_failed") == 0, F.lit("success")).otherwise(F.lit("partial")).alias("status"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the scans above return; tests compare each job with it.

_LISTED_COINS_SQL = """
SELECT l.poll_id, l.poll_kind, e.key::BIGINT AS position, e.value ->> 'id' AS coin_id, e.value ->> 'name' AS name,
       e.value ->> 'symbol' AS symbol, TRY_CAST(e.value ->> 'rank' AS BIGINT) AS rank,
       TRY_CAST(e.value ->> 'is_new' AS BOOLEAN) AS is_new, TRY_CAST(e.value ->> 'is_active' AS BOOLEAN) AS is_active
FROM coin_lists AS l, json_each(l.body) AS e
WHERE l.http_status = 200 AND json_valid(l.body) AND json_type(l.body) = 'ARRAY'
"""

TICKER_SCAN_SQL = f"""
SELECT poll_id, position, coin_id, name, symbol, rank, is_new, is_active FROM ({_LISTED_COINS_SQL})
"""

ACTIVE_COINS_SQL = f"""
SELECT poll_id, coin_id, position FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY position) AS n
  FROM ({_LISTED_COINS_SQL}) WHERE poll_kind = 'full' AND is_active)
WHERE n <= 100 AND coin_id IS NOT NULL AND coin_id <> ''
"""

FETCH_PROVENANCE_SQL = """
SELECT 'coinpaprika' AS provider, response_id AS record_id,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS fetched_at_text
FROM ticker_responses
UNION ALL
SELECT 'coingecko', page_response_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')
FROM market_pages
"""
