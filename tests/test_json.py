"""Strict JSON parsing and typed field access agree with a plain-Python parser."""

from __future__ import annotations

import json

import pytest
from brute import FAIL, number_at, strict, string_at, text_at
from pyspark.sql import functions as F

from duneflow.functions.dates import iso_day
from duneflow.functions.json import field_number, field_string, field_text, parse_strict
from duneflow.functions.text import tokens

# Made-up message bodies covering valid values of every type and the ways a
# body can fail to be exactly one JSON value.
BODIES = [
    '{"a":1}', '{"a":1} junk', "1 2", "42", "null", "[1]", '{"a":1,"a":2}', "NaN", "",
    "   ", "hello", '"x"', ' {"b": 1.50} ', "{'a':1}", '{"a":01}', '{"a":1}\n', "[1,2",
    "true", '{"a":"\\u00e9"}', '{"a": Infinity}', '{"a":1,}', "// c\n1", '{"a":1}, "x"',
    '[{"a":1}]', '{"a": {"b": [1, "two", null]}}', '{"amount": "  3.5 "}', "-0", "1e5",
    '{"amount": true}', '{"amount": "n/a"}', '{"amount": null}', '{"amount": 2}',
    '{"k": "données ✓ 中文 🎉"}', '["unterminated', '{"a":1}}', "{}", "[]",
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, body string")
    v = parse_strict(F.col("body"))
    rows = df.select("i", v.isNull().alias("failed"), F.to_json(v).alias("json"),
                     field_number(v, "$.amount").alias("amount"),
                     field_string(v, "$.a").alias("a_str"),
                     field_text(v, "$.a").alias("a_text")).orderBy("i").collect()
    return rows


def test_validity_matches_python(parsed):
    for row in parsed:
        expected = strict(BODIES[row["i"]])
        assert row["failed"] == (expected is FAIL), BODIES[row["i"]]


def test_values_match_python(parsed):
    for row in parsed:
        expected = strict(BODIES[row["i"]])
        if expected is FAIL:
            continue
        assert json.loads(row["json"]) == expected, BODIES[row["i"]]
        assert row["amount"] == number_at(expected, "amount"), BODIES[row["i"]]
        assert row["a_str"] == string_at(expected, "a"), BODIES[row["i"]]
        if not isinstance(expected, dict) or not isinstance(expected.get("a"), (dict, list)):
            assert row["a_text"] == text_at(expected, "a"), BODIES[row["i"]]


def test_repeated_key_keeps_last(parsed):
    row = next(r for r in parsed if BODIES[r["i"]] == '{"a":1,"a":2}')
    assert json.loads(row["json"]) == {"a": 2}


def test_iso_day_accepts_only_real_days(spark):
    texts = ["2024-02-29", "2023-02-29", "2024/01/05", "05.01.2024", "", None, "2024-1-05",
             "2024-12-31", " 2024-12-31"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", iso_day(F.col("t")).alias("d")).collect()
    got = {r["t"]: r["d"] for r in rows}
    assert str(got["2024-02-29"]) == "2024-02-29" and str(got["2024-12-31"]) == "2024-12-31"
    assert all(got[t] is None for t in texts if t not in ("2024-02-29", "2024-12-31"))


def test_tokens_lower_case_and_keep_accents(spark):
    row = spark.createDataFrame([("Zélnymi, KIFENWA! a_b 42x—ok",)], "t string").select(
        tokens(F.col("t")).alias("k")).first()
    assert row["k"] == ["zélnymi", "kifenwa", "a_b", "42x", "ok"]


def test_long_numbers_keep_their_digits_in_text_columns(spark):
    from duneflow.operators.mapping import ColumnMapping, TableSpec, accepted_objects, apply_mapping
    digits = "123456789012345678901234567890123456789012345"
    lines = spark.createDataFrame([('{"id": 1, "id": ' + digits + "}",), ('{"id": "007"}',), ('{"id": [1, "a"]}',)], "line string")
    spec = TableSpec("t", (ColumnMapping("id", "string", "id", "string"),))
    rows = apply_mapping(accepted_objects(lines, ("line",)), spec).collect()
    assert [r["id"] for r in rows] == [digits, "007", '[1,"a"]']


def test_strings_are_found_at_every_depth(spark):
    from pyspark.sql import functions as F

    from duneflow.functions.json import all_strings, parse_strict
    texts = ['{"a": "x: \\"y\\"", "b": {"c": ["z", 1, {"d": "w:"}]}}', '["p", ["q"]]', '"alone"', "5", '{"k\\"": "é\\\\"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, body string").select("n", all_strings(parse_strict(F.col("body"))).alias("s"))
    assert [r["s"] for r in rows.orderBy("n").collect()] == [['x: "y"', "z", "w:"], ["p", "q"], ["alone"], [], ["é\\"]]


def test_tokens_are_cut_before_lower_casing(spark):
    from pyspark.sql import functions as F

    from duneflow.functions.text import tokens
    assert spark.range(1).select(tokens(F.lit("İstanbul, ÉTÉ_2")).alias("t")).first()["t"] == ["i̇stanbul", "été_2"]


def test_one_column_exports_keep_empty_rows(spark, tmp_path):
    from duneflow.sources.export import export_delimited
    rows = spark.createDataFrame([("a",), (None,), ("",), ("  b ",)], "x string")
    assert sorted(r["x"] for r in export_delimited(rows, f"{tmp_path}/one").collect()) == ["", "", "  b ", "a"]
