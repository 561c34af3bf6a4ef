"""Normalising market data (tickers and market pages) into unified fields.

Everything is a projection over one parsed VARIANT per record.  Number
texts in extra_data are taken as written; money amounts are formatted
from their decimal value with half-even rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.jsontext import NUMBER_HEADS, object_text, variant_head, with_parsed_json, with_value_texts

TICKER_AUTHOR = "CoinPaprika"
MARKET_AUTHOR = "CoinGecko"
CATEGORY = "cryptocurrency"
TICKER_URL = "https://coinpaprika.com/coin/"
MARKET_URL = "https://www.coingecko.com/en/coins/"
TITLE_LIMIT = 500
URL_LIMIT = 1024

# Ticker extra_data: (output key, JSON path, default text when absent).
TICKER_EXTRA = [
    ("coin_id", "$.id", None), ("symbol", "$.symbol", None), ("rank", "$.rank", None),
    ("circulating_supply", "$.circulating_supply", None), ("total_supply", "$.total_supply", None),
    ("max_supply", "$.max_supply", None), ("is_active", "$.is_active", None), ("is_new", "$.is_new", None),
    ("current_price", "$.quotes.USD.price", "0"), ("market_cap", "$.quotes.USD.market_cap", "0"),
    ("volume_24h", "$.quotes.USD.volume_24h", "0"), ("percent_change_1h", "$.quotes.USD.percent_change_1h", None),
    ("percent_change_24h", "$.quotes.USD.percent_change_24h", "0"),
    ("percent_change_7d", "$.quotes.USD.percent_change_7d", "0"),
    ("percent_change_30d", "$.quotes.USD.percent_change_30d", "0"),
    ("ath_price", "$.quotes.USD.ath_price", None), ("ath_date", "$.quotes.USD.ath_date", None),
]

# Market extra_data: (output key, JSON path, default text when absent).
MARKET_EXTRA = [
    ("coin_id", "$.id", None), ("symbol", "$.symbol", None), ("current_price", "$.current_price", "0"),
    ("market_cap", "$.market_cap", "0"), ("market_cap_rank", "$.market_cap_rank", None),
    ("total_volume", "$.total_volume", "0"), ("high_24h", "$.high_24h", None), ("low_24h", "$.low_24h", None),
    ("price_change_24h", "$.price_change_24h", None),
    ("price_change_percentage_24h", "$.price_change_percentage_24h", "0"),
    ("price_change_percentage_7d", "$.price_change_percentage_7d_in_currency", None),
    ("price_change_percentage_30d", "$.price_change_percentage_30d_in_currency", None),
    ("circulating_supply", "$.circulating_supply", None), ("total_supply", "$.total_supply", None),
    ("ath", "$.ath", None), ("ath_change_percentage", "$.ath_change_percentage", None),
    ("atl", "$.atl", None), ("image", "$.image", None),
]

# ISO-8601 date-time with a 'Z' or numeric offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def _present_null(v: Column, path: str) -> Column:
    """True when ``path`` exists and holds an explicit JSON null."""
    sub = F.try_variant_get(v, path, "variant")
    return sub.isNotNull() & F.is_variant_null(sub)


def with_extra_text(df: DataFrame, text_col: str, parsed_col: str, spec, name: str) -> DataFrame:
    """Add ``name``: the JSON object of ``spec`` (key, path, default text
    when absent) over the parsed record, numbers as written."""
    cols = [(f"_ex{i}", path) for i, (_, path, _) in enumerate(spec)]
    out = with_value_texts(df, text_col, parsed_col, cols)
    pairs = [(key, F.coalesce(F.col(f"_ex{i}"), F.lit(default)) if default is not None else F.col(f"_ex{i}"))
             for i, (key, _, default) in enumerate(spec)]
    return out.withColumn(name, object_text(pairs)).drop(*[c for c, _ in cols])


def _money(v: Column, path: str, decimals: int) -> Column:
    """The amount with thousands separators, read in the finest type that holds it; 0 when absent."""
    fitting = [F.format_number(_get(v, path, dtype), decimals) for dtype in ("decimal(38,18)", "decimal(38,6)", "double")]
    return F.coalesce(*fitting, F.format_number(F.lit(0), decimals))


def _signed_change(v: Column, path: str) -> Column:
    text = F.regexp_replace(_money(v, path, 2), ",", "")
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def summary_text(v: Column, price: str, change: str, cap: str, volume: str, price_decimals: int) -> Column:
    """'Current Price: $P | 24h Change: C% | Market Cap: $M | 24h Volume: $V'.

    Absent amounts are 0; an explicit null in any of the four gives NULL.
    """
    any_null = _present_null(v, price) | _present_null(v, change) | _present_null(v, cap) | _present_null(v, volume)
    text = F.concat(F.lit("Current Price: $"), _money(v, price, price_decimals),
                    F.lit(" | 24h Change: "), _signed_change(v, change),
                    F.lit("% | Market Cap: $"), _money(v, cap, 0),
                    F.lit(" | 24h Volume: $"), _money(v, volume, 0))
    return F.when(~any_null, text)


def tags(v: Column, rank_path: str, change_path: str, is_new_path: str | None) -> Column:
    """rank-N when the rank is truthy, bullish/bearish by the sign of the
    change, new-listing when is_new is true; NULL when no tag applies."""
    rank = F.try_variant_get(v, rank_path, "variant")
    head = variant_head(rank)
    rank_num = _get(v, rank_path, "double")
    rank_truthy = rank.isNotNull() & (
        (head.isin(*NUMBER_HEADS) & (rank_num != 0)) |
        ((head == "STRING") & (F.length(_get(v, rank_path, "string")) > 0)) |
        ((head == "BOOLEAN") & _get(v, rank_path, "boolean")))
    rank_text = F.when(head == "STRING", _get(v, rank_path, "string")).otherwise(F.to_json(rank))
    change = _get(v, change_path, "double")
    items = [F.when(rank_truthy, F.concat(F.lit("rank-"), rank_text)),
             F.when(change > 0, F.lit("bullish")).when(change < 0, F.lit("bearish"))]
    if is_new_path:
        items.append(F.when(F.coalesce(_get(v, is_new_path, "boolean"), F.lit(False)), F.lit("new-listing")))
    arr = F.array_compact(F.array(*items))
    return F.when(F.size(arr) > 0, arr)


def title_text(v: Column) -> Column:
    name = F.coalesce(_get(v, "$.name", "string"), F.lit("Unknown"))
    symbol = F.upper(F.coalesce(_get(v, "$.symbol", "string"), F.lit("")))
    return F.concat(name, F.lit(" ("), symbol, F.lit(")"))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset as a UTC timestamp, else NULL."""
    return F.when(text.rlike(ISO_WITH_ZONE), F.try_to_timestamp(text))


def ticker_reject_reason(v: Column) -> Column:
    """Why ticker_normalize would reject a parsed object body, else NULL."""
    quotes_null = _present_null(v, "$.quotes") | _present_null(v, "$.quotes.USD")
    symbol_null = _present_null(v, "$.symbol")
    measure_null = (_present_null(v, "$.quotes.USD.price") | _present_null(v, "$.quotes.USD.percent_change_24h")
                    | _present_null(v, "$.quotes.USD.market_cap") | _present_null(v, "$.quotes.USD.volume_24h"))
    return (F.when(quotes_null, F.lit("null_quotes")).when(symbol_null, F.lit("null_symbol"))
            .when(measure_null, F.lit("null_measure")))


def normalize_tickers(df: DataFrame) -> DataFrame:
    """Add rejected and the unified content fields to valid ticker rows.

    ``df`` needs body, _v (its variant) and fetched_at.
    """
    v = F.col("_v")
    reason = ticker_reject_reason(v)
    ok = reason.isNull()
    fields = {
        "title": title_text(v),
        "description": summary_text(v, "$.quotes.USD.price", "$.quotes.USD.percent_change_24h",
                                    "$.quotes.USD.market_cap", "$.quotes.USD.volume_24h", 6),
        "content": F.col("body"),
        "author": F.lit(TICKER_AUTHOR),
        "category": F.lit(CATEGORY),
        "tags": tags(v, "$.rank", "$.quotes.USD.percent_change_24h", "$.is_new"),
        "url": F.concat(F.lit(TICKER_URL), F.coalesce(_get(v, "$.id", "string"), F.lit(""))),
        "published_at": F.coalesce(iso_timestamp(_get(v, "$.last_updated", "string")), F.col("fetched_at")),
        "extra_data": F.col("_extra"),
    }
    out = with_extra_text(df, "body", "_v", TICKER_EXTRA, "_extra")
    out = out.withColumn("reject_reason", reason).withColumn("rejected", ~ok)
    for name, col in fields.items():
        out = out.withColumn(name, F.when(ok, col))
    return out.drop("_extra")


def market_reject_reason(v: Column) -> Column:
    measure_null = (_present_null(v, "$.current_price") | _present_null(v, "$.market_cap")
                    | _present_null(v, "$.total_volume") | _present_null(v, "$.price_change_percentage_24h"))
    return F.when(_present_null(v, "$.symbol"), F.lit("null_symbol")).when(measure_null, F.lit("null_measure"))


def normalize_markets(df: DataFrame) -> DataFrame:
    """Add rejected and the unified content fields to market page rows.

    ``df`` needs record (element JSON text) and fetched_at.  An absent
    last_updated gives a NULL date; an unparseable one the fetch time.
    """
    out = with_parsed_json(df, "record")
    v = F.col("_v")
    reason = market_reject_reason(v)
    ok = reason.isNull()
    last = _get(v, "$.last_updated", "string")
    fields = {
        "title": title_text(v),
        "description": summary_text(v, "$.current_price", "$.price_change_percentage_24h",
                                    "$.market_cap", "$.total_volume", 2),
        "content": F.col("record"),
        "author": F.lit(MARKET_AUTHOR),
        "category": F.lit(CATEGORY),
        "tags": tags(v, "$.market_cap_rank", "$.price_change_percentage_24h", None),
        "url": F.concat(F.lit(MARKET_URL), F.coalesce(_get(v, "$.id", "string"), F.lit(""))),
        "published_at": F.when(last.isNotNull(), F.coalesce(iso_timestamp(last), F.col("fetched_at"))),
        "extra_data": F.col("_extra"),
    }
    out = with_extra_text(out, "record", "_v", MARKET_EXTRA, "_extra")
    out = out.withColumn("reject_reason", reason).withColumn("rejected", ~ok)
    for name, col in fields.items():
        out = out.withColumn(name, F.when(ok, col))
    return out.drop("_extra")


def reject_reasons(tickers: DataFrame) -> DataFrame:
    """First failing check of every landed ticker response, NULL when good."""
    tickers = with_parsed_json(tickers, "body", "_rv")
    v = F.col("_rv")
    title = title_text(v)
    url = F.concat(F.lit(TICKER_URL), F.coalesce(_get(v, "$.id", "string"), F.lit("")))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(v.isNull(), F.lit("invalid_json"))
              .when(F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1) != "OBJECT", F.lit("not_object"))
              .otherwise(F.coalesce(ticker_reject_reason(v),
                                    F.when(F.length(title) > TITLE_LIMIT, F.lit("title_too_long")),
                                    F.when(F.length(url) > URL_LIMIT, F.lit("url_too_long")))))
    return tickers.withColumn("reason", reason).drop("_rv")


def snapshot_key(provider: str, coin_id: Column, fetched_at: Column) -> Column:
    """'<provider>:<coin id>:<yyyy-MM-dd of the fetch, UTC>'."""
    return F.concat(F.lit(provider + ":"), F.coalesce(coin_id, F.lit("")), F.lit(":"),
                    F.date_format(fetched_at, "yyyy-MM-dd"))
