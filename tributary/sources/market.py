"""Scans of landed market-data responses: coin lists, tickers, market pages.

Bodies are JSON text.  Arrays are split into element texts on the JVM
(``from_json`` to ``array<string>`` keeps each element's text as written)
and each element is read through VARIANT paths, which tell an absent key
(SQL NULL) from an explicit JSON null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.jsontext import array_item_texts, array_items, is_object, with_parsed_json

TICKER_PROVIDER = "coinpaprika"
MARKET_PROVIDER = "coingecko"
ACTIVE_COIN_LIMIT = 100
MARKET_PAGE_SIZE = 100
MARKET_MAX_PAGES = 3


def coin_list_entries(coin_lists: DataFrame) -> DataFrame:
    """One row per element of every status-200 coin list that is a JSON array.

    position is 0-based within the array; text fields are NULL when absent
    or null.
    """
    ok = coin_lists.where(F.col("http_status") == 200).select(
        "poll_id", "poll_kind", "fetched_at", array_items(F.col("body")).alias("_items"))
    rows = ok.select("poll_id", "poll_kind", "fetched_at", F.posexplode("_items").alias("position", "element"))
    v = F.try_parse_json(F.col("element"))
    return rows.select(
        "poll_id", "poll_kind", "fetched_at", F.col("position").cast("long"), "element",
        F.try_variant_get(v, "$.id", "string").alias("coin_id"),
        F.try_variant_get(v, "$.name", "string").alias("name"),
        F.try_variant_get(v, "$.symbol", "string").alias("symbol"),
        F.try_variant_get(v, "$.rank", "bigint").alias("rank"),
        F.try_variant_get(v, "$.is_new", "boolean").alias("is_new"),
        F.try_variant_get(v, "$.is_active", "boolean").alias("is_active"))


def ticker_scan(coin_lists: DataFrame) -> DataFrame:
    return coin_list_entries(coin_lists).select(
        "poll_id", "position", "coin_id", "name", "symbol", "rank", "is_new", "is_active")


def active_coins(coin_lists: DataFrame, limit: int = ACTIVE_COIN_LIMIT) -> DataFrame:
    """Per full poll, the first ``limit`` active coins in list order, then
    those without an id dropped (so fewer may remain).

    The cut is done inside each list (array filter and slice), so it needs
    no shuffle and no per-poll window.
    """
    ok = coin_lists.where((F.col("http_status") == 200) & (F.col("poll_kind") == "full")).select(
        "poll_id", "fetched_at", array_items(F.col("body")).alias("_items"))
    indexed = F.transform("_items", lambda e, i: F.struct(i.cast("long").alias("position"), e.alias("element")))
    active = F.filter(indexed, lambda s: F.coalesce(
        F.try_variant_get(F.try_parse_json(s["element"]), "$.is_active", "boolean"), F.lit(False)))
    cut = ok.select("poll_id", "fetched_at", F.explode(F.slice(active, 1, limit)).alias("s"))
    rows = cut.select("poll_id", "fetched_at", "s.position", "s.element",
                      F.try_variant_get(F.try_parse_json(F.col("s.element")), "$.id", "string").alias("coin_id"))
    return rows.where(F.col("coin_id").isNotNull() & (F.col("coin_id") != ""))


def valid_tickers(tickers: DataFrame) -> DataFrame:
    """Status-200 responses with a JSON object body, re-deliveries once.

    A re-delivery repeats (poll_id, coin_id, fetched_at, body); the earliest
    landed copy (smallest response_id among equal landings) is kept.
    """
    ok = with_parsed_json(tickers.where(F.col("http_status") == 200), "body")
    ok = ok.where(F.col("_v").isNotNull() & is_object(F.col("_v")))
    return dedupe_deliveries(ok, ["poll_id", "coin_id", "fetched_at", "body"], "response_id")


def dedupe_deliveries(df: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Keep one row per ``key``: the earliest landed_at, then smallest id.

    Aggregates on a hash of the key so wide text columns are compared
    once; the chosen ids are joined back.
    """
    hashed = df.withColumn("_dk", F.xxhash64(*key))
    chosen = hashed.groupBy("_dk", *[k for k in key if k != "body"]).agg(
        F.min_by(id_col, F.struct("landed_at", id_col)).alias(id_col))
    return hashed.join(chosen.select(id_col), id_col, "left_semi").drop("_dk")


def coin_ticker_join(coin_lists: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each poll's active coins joined to that poll's valid ticker responses.

    An equi-join on (poll_id, coin_id); the hot coin is spread across polls,
    so no key holds a large share of either side.  Both sides are shuffled:
    lists of coins compress so well that their file size would make Spark
    broadcast all their elements.
    """
    coins = active_coins(coin_lists).select("poll_id", "coin_id", F.col("element").alias("coin_element"),
                                            F.col("position").alias("list_position"))
    return valid_tickers(tickers).join(coins.hint("merge"), ["poll_id", "coin_id"])


def market_page_scan(market_pages: DataFrame, page_size: int = MARKET_PAGE_SIZE,
                     max_pages: int = MARKET_MAX_PAGES) -> DataFrame:
    """Rows of the pages each market poll really took.

    Pages are taken in order from 1; a non-200, non-array or empty page
    stops the poll before it, a short page is taken and then stops, a
    missing page number stops, and pages after ``max_pages`` are never
    taken.  Decisions use a narrow per-page summary; bodies are read once
    more only for the taken pages, which a shuffle deals evenly to the tasks
    that parse them, however few row groups hold them.
    """
    narrow = market_pages.select(
        "page_response_id", "poll_id", "page", "landed_at", "http_status",
        F.json_array_length("body").alias("_n"))
    first = narrow.groupBy("poll_id", "page").agg(
        F.min_by(F.struct("page_response_id", "http_status", "_n"),
                 F.struct("landed_at", "page_response_id")).alias("r")).select("poll_id", "page", "r.*")
    bad = (F.col("http_status") != 200) | F.col("_n").isNull() | (F.col("_n") == 0)
    short = ~bad & (F.col("_n") < page_size)
    per_poll = first.groupBy("poll_id").agg(
        F.min(F.when(bad, F.col("page"))).alias("_first_bad"),
        F.min(F.when(short, F.col("page"))).alias("_first_short"),
        F.collect_set(F.when(F.col("page").between(1, max_pages + 1), F.col("page"))).alias("_present"))
    first_missing = F.least(*[F.when(~F.array_contains("_present", F.lit(k)), F.lit(k))
                              for k in range(1, max_pages + 2)])
    limit = F.least(F.lit(max_pages), F.col("_first_short"), F.col("_first_bad") - 1, first_missing - 1)
    taken = first.join(per_poll, "poll_id").where((F.col("page") >= 1) & (F.col("page") <= limit)) \
        .select("page_response_id")
    pages = market_pages.join(taken.hint("merge"), "page_response_id", "left_semi")
    rows = pages.select("page_response_id", "poll_id", "page", "fetched_at",
                        F.posexplode(array_item_texts(F.col("body"))).alias("position", "record"))
    return rows.select(
        "poll_id", "page", F.col("position").cast("long"),
        F.try_variant_get(F.try_parse_json("record"), "$.id", "string").alias("coin_id"),
        "fetched_at", "record", "page_response_id")


def fetch_provenance(tickers: DataFrame, market_pages: DataFrame) -> DataFrame:
    """Provider and ISO fetch time text of every landed market response."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    t = tickers.select(F.lit(TICKER_PROVIDER).alias("provider"), F.col("response_id").alias("record_id"),
                       F.date_format("fetched_at", fmt).alias("fetched_at_text"))
    m = market_pages.select(F.lit(MARKET_PROVIDER).alias("provider"), F.col("page_response_id").alias("record_id"),
                            F.date_format("fetched_at", fmt).alias("fetched_at_text"))
    return t.unionByName(m)
