"""Tests for strict JSON parsing. The malformed documents are synthetic test data."""

from datetime import UTC, datetime

from fleetloom.operators import json_fields as fields
from fleetloom.operators.json_fields import extract_json_fields, extract_json_array


def read(spark, documents: list[str | None], **field_specs) -> dict:
    df = spark.createDataFrame([(doc,) for doc in documents], "json string")
    parsed_rows = extract_json_fields(df, "json", field_specs).toArrow().to_pylist()
    return {row.pop("json"): tuple(row.values()) for row in parsed_rows}


def test_malformed_or_non_object_json_yields_null_fields(spark):
    valid_doc = '{"a": "x"}'
    invalid_docs = [
        None,
        "",
        "null",
        "5",
        valid_doc[:-1],
        valid_doc + "}",
        valid_doc + " {}",
        f"{valid_doc},{valid_doc}",
        f"[{valid_doc}]",
        valid_doc + "]}",
        valid_doc + '],"ended":true}',
        valid_doc + '],"more":[{}',
        valid_doc + ',{}],"more":[{}',
        "{'a': 'x'}",
        '{"a": "x", "b": NaN}',
        '{"a": "x", "b": 01}',
        '{"a": "x", "b": "raw\ttab"}',
        '{"inner": {"n": 1,}, "a": "x"}',
        '{"a": "x", "inner": {"n": 1}',
    ]
    field_specs = {
        "sound": fields.is_object(),
        "a": fields.text("a"),
        "n": fields.integer("inner", "n"),
    }
    actual = read(spark, [f" \r\n{valid_doc}\t\n", "{}", *invalid_docs], **field_specs)
    assert actual.pop(f" \r\n{valid_doc}\t\n") == (True, "x", None)
    assert actual.pop("{}") == (True, None, None)
    assert actual == dict.fromkeys(invalid_docs, (False, None, None))


def test_extracts_only_values_of_declared_type(spark):
    expected = {
        '"7"': ("7", None, None, None),
        '""': ("", None, None, None),
        '"true"': ("true", None, None, None),
        '"NaN"': ("NaN", None, None, None),
        '"[é]"': ("[é]", None, None, None),
        "-0": (None, 0, 0.0, None),
        "-2E-7": (None, None, -2e-7, None),
        "1e999": (None, None, float("inf"), None),
        "7": (None, 7, 7.0, None),
        "7.5": (None, None, 7.5, None),
        "1" + "0" * 20: (None, None, 1e20, None),
        "true": (None, None, None, True),
        "null": (None, None, None, None),
        '[7, {"t": "x"}]': (None, None, None, None),
        '{"t": "x"}': (None, None, None, None),
    }
    documents = {
        f'{{"t": {v}, "i": {v}, "n": {v}, "f": {v}, "last": "kept"}}': v
        for v in expected
    }
    actual = read(
        spark,
        list(documents),
        t=fields.text("t"),
        i=fields.integer("i"),
        n=fields.number("n"),
        f=fields.flag("f"),
        last=fields.text("last"),
    )
    assert actual == {
        doc: (*expected[value], "kept") for doc, value in documents.items()
    }


def test_keys_are_case_sensitive_and_dots_are_literal(spark):
    documents = [
        '{"a.b": "flat", "a": {"b": "nested"}}',
        '{"A.B": "x", "a": [{"b": "x"}]}',
    ]
    actual = read(
        spark, documents, flat=fields.text("a.b"), nested=fields.text("a", "b")
    )
    assert [actual[doc] for doc in documents] == [("flat", "nested"), (None, None)]


def test_epoch_millis_accepts_only_years_1678_through_2261(spark):
    min_timestamp = datetime(1678, 1, 1, tzinfo=UTC)
    max_timestamp = datetime(2261, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC)
    min_ms, max_ms = (
        round(dt.timestamp() * 1000) for dt in (min_timestamp, max_timestamp)
    )
    documents = [
        f'{{"at": {epoch}}}'
        for epoch in (min_ms - 1, min_ms, max_ms, max_ms + 1, 2**63 - 1)
    ]
    actual = read(spark, documents, at=fields.epoch_millis("at"))
    assert [actual[doc][0] for doc in documents] == [
        None,
        min_timestamp,
        max_timestamp,
        None,
        None,
    ]


def test_maps_preserve_key_order_and_keep_last_value_for_duplicate_keys(spark):
    document = '{"z": 1, "é": "2", "z": "商", "n": [2], "m": null}'
    assert read(spark, [document], all=fields.map_field()) == {
        document: ([("z", "商"), ("é", "2"), ("n", "[2]"), ("m", None)],)
    }
    assert read(spark, [document], all=fields.string_map_field()) == {
        document: ([("z", "商"), ("é", "2"), ("n", None), ("m", None)],)
    }


def test_top_level_array_must_be_well_formed(spark):
    documents = [
        '[{"a":1}, null]',
        '[{"a":1}',
        '[{"a":1}]]',
        '{"a":1}',
        '[1],"x":[2]',
        "[1],[2]",
    ]
    df = spark.createDataFrame([(doc,) for doc in documents], "json string")
    actual = dict(extract_json_array(df, "json", "items").collect())
    assert [actual[doc] for doc in documents] == [['{"a":1}', None], *[None] * 5]
