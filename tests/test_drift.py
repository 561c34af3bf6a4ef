"""Drift kinds on made-up article payloads against the api contract."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tributary.functions.jsontext import variant_kind
from tributary.functions.similarity import gestalt_ratio
from tributary.operators import drift as dr

API = [("id", "str"), ("title", "str"), ("description", "str"), ("content", "str"), ("author", "str"),
       ("category", "str"), ("tags", "list"), ("url", "str"), ("created_at", "datetime"), ("updated_at", "datetime")]
BASE = {"id": "1", "title": "t", "description": "d", "content": "c", "author": "a", "category": "x",
        "tags": ["a"], "url": "u", "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z"}


def report(spark, payloads):
    raw = spark.createDataFrame([(i + 1, "api", json.dumps(p), datetime(2024, 1, 1)) for i, p in enumerate(payloads)],
                                "raw_id long, raw_table string, raw_payload string, ingested_at timestamp")
    expected = spark.createDataFrame([("api", f, t) for f, t in API], "source_type string, field_name string, expected_type string")
    return {(r.raw_id, r.field_name, r.drift_type): r for r in dr.drift_report(raw, expected).collect()}


def test_ratio_matches_known_values():
    assert gestalt_ratio("titel", "title") == 0.8
    assert abs(gestalt_ratio("descrption", "description") - 20 / 21) < 1e-12


def test_kinds(spark):
    renamed = {k: v for k, v in BASE.items() if k != "description"}
    renamed["descrption"] = "d"
    payloads = [dict(BASE, extra_field=1), {"id": "1"}, dict(BASE, tags=5), renamed,
                dict(BASE, title=None), dict(BASE, tags="a,b"), dict(BASE, _meta=1)]
    got = report(spark, payloads)
    assert got[(1, "extra_field", "new_field")].expected_type is None
    assert len([k for k in got if k[0] == 2 and k[2] == "missing_field"]) == 9
    assert got[(3, "tags", "type_change")].actual_type == "int"
    r = got[(4, "descrption", "renamed_field")]
    assert abs(r.confidence_score - 20 / 21) < 1e-12 and r.matched_field == "description"
    assert (4, "description", "missing_field") not in got
    t = got[(5, "title", "type_change")]
    assert t.actual_type == "null" and t.sample_value is None
    assert not [k for k in got if k[0] in (6, 7)]


def test_field_types(spark):
    raw = spark.createDataFrame([(1, "api", '{"a":1,"b":1.0,"c":true,"d":null,"e":"s","f":[],"g":{},"h":1e5}')],
                                "raw_id long, raw_table string, raw_payload string")
    got = {r.field: r.type for r in dr.field_types(raw).collect()}
    assert got == {"a": "int", "b": "float", "c": "bool", "d": "null", "e": "str", "f": "list", "g": "dict", "h": "float"}


def test_whole_numbers_beyond_64_bits_are_int(spark):
    cases = {"99999999999999999999": "int", "100000000000000000000": "int", "-9223372036854775809": "int", "4.0": "float",
             "4": "int", "1e20": "float", "99999999999999999999.5": "float"}
    df = spark.createDataFrame([(c,) for c in cases], "v string").select("v", F.try_parse_json("v").alias("p"))
    assert dict(df.select("v", variant_kind(F.col("p"))).collect()) == cases


def test_large_numbers_keep_the_type_they_are_written_with(spark):
    payload = '{"a":250000000000000000000.0,"b":%s,"c":12345678901234567890,"d":1e30,"e":-9223372036854775809,"f":"12345678901234567890","g":3,"h":0.5}' % ("1" * 40)
    raw = spark.createDataFrame([(1, "api", payload)], "raw_id long, raw_table string, raw_payload string")
    assert {r.field: r.type for r in dr.field_types(raw).collect()} == {
        "a": "float", "b": "int", "c": "int", "d": "float", "e": "int", "f": "str", "g": "int", "h": "float"}
