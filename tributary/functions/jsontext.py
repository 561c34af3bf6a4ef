"""JSON text helpers: field typing on VARIANT, canonical text for digests."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


# What ``variant_head`` says of numbers.
NUMBER_HEADS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse_object_map(text: Column) -> Column:
    """A JSON object as map<string, variant>; NULL for invalid JSON or non-objects."""
    return F.try_parse_json(text).try_cast("map<string,variant>")


def with_parsed_json(df: DataFrame, text_col: str, name: str = "_v") -> DataFrame:
    """Add ``name``: the VARIANT of the JSON text ``text_col`` (NULL when
    invalid), parsed once per row at this point of the plan.

    A parsed column used by several filter conditions would otherwise be
    substituted into each of them when the filters are pushed down, so the
    text would be parsed once per condition, and below any repartition
    that spread the rows over the cluster.  A value produced by a generator
    is not substituted, so the parse runs exactly once, after the spread.
    """
    parsed = F.struct(F.try_parse_json(text_col).alias(name))
    return df.select("*", F.inline(F.array(parsed)))


def variant_head(value: Column) -> Column:
    """The first word of a value's schema: BIGINT, STRING, OBJECT and so on."""
    return F.regexp_extract(F.schema_of_variant(value), r"^([A-Z]+)", 1)


def variant_kind(value: Column, head: Column | None = None) -> Column:
    """Runtime type tag of a JSON value: null, bool, int, float, str, list, dict.

    A number without fraction or exponent is int; bool is never int.
    Whole numbers beyond 64 bits, up to 38 digits, are held as decimals.
    Each condition reads the value's ``variant_head``; pass it as a column
    (or a field, inside a lambda) that holds it, and it is found only once.
    """
    head = variant_head(value) if head is None else head
    large_int = ((head == "DECIMAL") & F.try_variant_get(value, "$", "bigint").isNull()
                 & ~F.to_json(value).contains("."))
    return (F.when(value.isNull(), F.lit(None))
            .when(F.is_variant_null(value), F.lit("null"))
            .when(head == "BOOLEAN", F.lit("bool"))
            .when(head.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | large_int, F.lit("int"))
            .when(head.isin("DECIMAL", "DOUBLE", "FLOAT"), F.lit("float"))
            .when(head == "STRING", F.lit("str"))
            .when(head == "ARRAY", F.lit("list"))
            .when(head == "OBJECT", F.lit("dict"))
            .otherwise(F.lower(head)))


def _python_json_text(text: str | None) -> str | None:
    if text is None:
        return None
    return json.dumps(json.loads(text), ensure_ascii=False)


@pandas_udf(StringType())
def _python_json_text_udf(s: pd.Series) -> pd.Series:
    return s.map(_python_json_text)


def variant_text(value: Column, kind: Column) -> Column:
    """JSON text of a value as a JSON writer holding it as a float, list or
    object prints it, strings unquoted.

    A decimal written with a zero fraction (``4.0``) keeps its ``.0``.
    Lists, objects and exponent numbers are re-printed with ', ' and ': '
    separators and shortest float digits (``["x", "y"]``, ``1e-05``) by an
    Arrow-batched helper that only sees those values.
    """
    raw = F.to_json(value)
    nested = kind.isin("list", "dict") | ((kind == "float") & raw.rlike("[eE]"))
    reprinted = _python_json_text_udf(F.when(nested, raw))
    return (F.when(kind == "str", F.try_variant_get(value, "$", "string"))
            .when(nested, reprinted)
            .when((kind == "float") & ~raw.rlike(r"[.eE]"), F.concat(raw, F.lit(".0")))
            .otherwise(raw))


def variant_truthy(value: Column, kind: Column) -> Column:
    """False for null, false, 0, 0.0, '', [] and {}."""
    return (F.when(kind == "null", F.lit(False))
            .when(kind == "bool", F.try_variant_get(value, "$", "boolean"))
            .when(kind.isin("int", "float"), F.try_variant_get(value, "$", "double") != 0)
            .when(kind == "str", F.length(F.try_variant_get(value, "$", "string")) > 0)
            .when(kind == "list", F.size(F.try_variant_get(value, "$", "array<variant>")) > 0)
            .when(kind == "dict", F.size(F.try_variant_get(value, "$", "map<string,variant>")) > 0)
            .otherwise(F.lit(True)))


def canonical_json_text(text: str | None, drop_meta: bool = True) -> str | None:
    """Compact JSON with keys sorted at every level and non-ASCII kept.

    Top-level keys starting with '_' are dropped when ``drop_meta``.
    Numbers keep the JSON reading of a float/int (``4.0`` stays ``4.0``).
    """
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    if drop_meta and isinstance(value, dict):
        value = {k: v for k, v in value.items() if not k.startswith("_")}
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pandas_udf(StringType())
def _canonical_udf(s: pd.Series) -> pd.Series:
    return pd.Series([canonical_json_text(x) for x in s], dtype="object")


@pandas_udf(StringType())
def _canonical_keep_meta_udf(s: pd.Series) -> pd.Series:
    return pd.Series([canonical_json_text(x, drop_meta=False) for x in s], dtype="object")


def canonical_json(text: Column, drop_meta: bool = True) -> Column:
    """Canonical JSON text of a payload column (see ``canonical_json_text``)."""
    return (_canonical_udf if drop_meta else _canonical_keep_meta_udf)(text)


def payload_checksum(text: Column) -> Column:
    """Lower-case hex SHA-256 of the canonical JSON, '_' keys ignored."""
    return F.sha2(canonical_json(text), 256)


_NUMBER_HEADS = ("DECIMAL", "DOUBLE", "FLOAT")


def float_repr(text: Column) -> Column:
    """The text of a double ('1.25E7', '3.6E-5') as JSON writers print it.

    Plain digits for exponents of -4 to 15 (12500000.0), else a lower-case
    exponent of two or more digits (3.6e-05).
    """
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    sign = F.regexp_extract(text, "^-", 0)
    whole = F.regexp_extract(text, r"^-?([0-9]+)", 1)
    part = F.regexp_replace(F.regexp_extract(text, r"\.([0-9]+)E", 1), "^0$", "")
    digits = F.concat(whole, part)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0"))
    return (F.when(exponent.isNull(), text)
            .when(exponent.between(-4, -1), F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
            .when(exponent.between(0, 15), F.concat(sign, F.substr(padded, F.lit(1), exponent + 1), F.lit("."),
                                                    F.substr(padded, exponent + 2)))
            .otherwise(F.concat(sign, whole, F.when(part != "", F.concat(F.lit("."), part)).otherwise(F.lit("")),
                                F.format_string("e%+03d", exponent))))


def with_value_texts(df: DataFrame, text_col: str, parsed_col: str,
                     paths: list[tuple[str, str]]) -> DataFrame:
    """Add, for each (column name, JSON path), the JSON text of the value
    at that path of ``parsed_col`` (the variant of ``text_col``).

    NULL when the key is absent, 'null' for an explicit null, strings
    quoted and escaped.  Decimal numbers keep their digits (VARIANT stores
    them as decimals), numbers held as doubles print as ``float_repr`` says,
    a float written with a zero fraction keeps its '.0', and a negative
    zero keeps its sign.

    Each path is read once, its type once, and its text once: the work is
    staged over three projections because sub-expressions inside CASE
    branches are not shared.
    """
    n = len(paths)
    parsed = F.col(parsed_col)
    staged = df.select("*", *[F.try_variant_get(parsed, path, "variant").alias(f"_vt_s{i}")
                              for i, (_, path) in enumerate(paths)])
    staged = staged.select("*", *[c for i in range(n) for c in (
        F.regexp_extract(F.schema_of_variant(f"_vt_s{i}"), r"^([A-Z]+)", 1).alias(f"_vt_h{i}"),
        F.to_json(f"_vt_s{i}").alias(f"_vt_j{i}"))])
    outs = []
    for i, (name, path) in enumerate(paths):
        sub, head, raw = F.col(f"_vt_s{i}"), F.col(f"_vt_h{i}"), F.col(f"_vt_j{i}")
        number = head.isin(*_NUMBER_HEADS)
        zero = F.try_variant_get(sub, "$", "double") == F.lit(0.0)
        # VARIANT drops the sign of a negative zero, so only zeros are read again.
        negative = F.get_json_object(F.col(text_col), path).startswith("-")
        outs.append(F.when(sub.isNull(), F.lit(None).cast("string"))
                    .when(F.is_variant_null(sub), F.lit("null"))
                    .when(number & zero & negative, F.lit("-0.0"))
                    .when(head == "DOUBLE", float_repr(raw))
                    .when(number & ~raw.rlike(r"[.eE]"), F.concat(raw, F.lit(".0")))
                    .otherwise(raw).alias(name))
    temps = [f"_vt_{k}{i}" for i in range(n) for k in "shj"]
    return staged.select("*", *outs).drop(*temps)


# Separators of stored JSON documents (extra_data): ', ' between members
# and ': ' after keys, as in the unified store.  Raw payloads are compact.
ITEM_SEP, KEY_SEP = ", ", ": "


def object_text(pairs: list[tuple[str, Column]], compact: bool = False) -> Column:
    """A JSON object from (key, JSON value text) pairs, in order.

    A NULL value text is written as null.  Separators are those of the
    stored documents unless ``compact``.
    """
    item_sep, key_sep = (",", ":") if compact else (ITEM_SEP, KEY_SEP)
    parts: list[Column] = [F.lit("{")]
    for i, (key, val) in enumerate(pairs):
        parts.append(F.lit((item_sep if i else "") + json.dumps(key, ensure_ascii=False) + key_sep))
        parts.append(F.coalesce(val, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def array_items(text: Column) -> Column:
    """Elements of a JSON array as compact JSON texts; NULL unless an array."""
    return F.when(F.json_array_length(text).isNotNull(), F.from_json(text, "array<string>"))


def _compact_items(text: str | None) -> list[str] | None:
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    return [json.dumps(item, separators=(",", ":"), ensure_ascii=False) for item in value]


@pandas_udf(ArrayType(StringType()))
def _compact_items_udf(s: pd.Series) -> pd.Series:
    return s.map(_compact_items)


def array_item_texts(text: Column) -> Column:
    """Elements of a JSON array as compact JSON texts in their key order,
    numbers written as a JSON round trip writes them (1667703300.8, not
    1.6677033008E9); NULL unless an array.

    Spark's JSON reader re-prints numbers in Java notation when it keeps an
    element as text, so records that are stored or compared as text go
    through this Arrow-batched helper instead.
    """
    return _compact_items_udf(text)


def is_object(parsed: Column) -> Column:
    """Whether a JSON value is an object; NULL for NULL.  Only objects can be
    read as a struct, which spares printing the schema of all they hold."""
    return F.when(parsed.isNotNull(), F.try_variant_get(parsed, "$", "struct<_:variant>").isNotNull())


def strip_meta_canonical(parsed: Column) -> Column:
    """JVM-side canonical text for equality tests: keys sorted, '_' keys dropped.

    Numbers compare by value (1 equals 1.0), as parsed JSON objects do.
    """
    m = parsed.try_cast("map<string,variant>")
    kept = F.map_filter(m, lambda k, v: ~k.startswith("_"))
    return F.to_json(F.to_variant_object(kept))


def merge_objects_text(base: str | None, over: str | None) -> str | None:
    """Shallow merge of two JSON objects, ``over`` winning on shared keys
    (even with null), as compact JSON with sorted keys."""
    if base is None or over is None:
        return None
    try:
        a, b = json.loads(base), json.loads(over)
    except (ValueError, TypeError):
        return None
    if not isinstance(a, dict) or not isinstance(b, dict):
        return None
    return json.dumps({**a, **b}, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pandas_udf(StringType())
def _merge_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([merge_objects_text(x, y) for x, y in zip(a, b)], dtype="object")


def merge_objects(base: Column, over: Column) -> Column:
    """Column form of ``merge_objects_text``."""
    return _merge_udf(base, over)
