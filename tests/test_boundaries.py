"""Boundary cases of coercion and constraints, on small rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from recordguard import models
from recordguard.contract import Contract, Decimal, Field, ListOf
from recordguard.functions import checks
from recordguard.operators.dump import dump_json, dump_records
from recordguard.operators.validate import ERRORS, validate_json, validate_table
from recordguard.sources.kv_text import lines, parse_pairs


def _codes(spark, contract, payloads, strict=None):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "row_key bigint, payload string")
    out = validate_json(df, "payload", contract, keep=["row_key"], strict=strict)
    rows = out.select("row_key", F.transform(ERRORS, lambda e: F.concat(e.loc, F.lit(":"), e.code)).alias("e")).collect()
    return {r.row_key: sorted(r.e) for r in rows}


def _one(name, type_, **kw):
    return Contract(fields=(Field(name, type_, **kw),))


@pytest.mark.parametrize(
    "value,ok",
    [('"123"', True), ('" 123 "', True), ("42.0", True), ("1.5", False), ('"1.5"', False),
     ("true", False), ('""', False), ('"9223372036854775808"', False), ("9223372036854775808", False)],
)
def test_lax_int(spark, value, ok):
    codes = _codes(spark, _one("x", "bigint"), [f'{{"x":{value}}}'])
    assert (codes[0] == []) == ok, codes


@pytest.mark.parametrize("value,ok", [('"1.5"', True), ('"1e2"', True), ("3", True), ('"1.5d"', False), ('"NaN"', False)])
def test_lax_float(spark, value, ok):
    codes = _codes(spark, _one("x", "double"), [f'{{"x":{value}}}'])
    assert (codes[0] == []) == ok, codes


@pytest.mark.parametrize("value,ok", [('"on"', True), ('"No"', True), ("1", True), ("2", False), ('"maybe"', False)])
def test_lax_bool(spark, value, ok):
    codes = _codes(spark, _one("x", "boolean"), [f'{{"x":{value}}}'])
    assert (codes[0] == []) == ok, codes


@pytest.mark.parametrize("value,ok", [('"42"', True), ("42", False), ('{"a":1}', False)])
def test_string_never_converts(spark, value, ok):
    codes = _codes(spark, _one("x", "string"), [f'{{"x":{value}}}'])
    assert (codes[0] == []) == ok, codes


@pytest.mark.parametrize("value,expected", [(1, []), (120, []), (0, ["age:gt"]), (121, ["age:le"])])
def test_age_bounds(spark, value, expected):
    assert _codes(spark, models.USER.select(["age"]), [json.dumps({"age": value})])[0] == expected


@pytest.mark.parametrize(
    "value,code",
    [("abc", None), ("abcdefghij", None), ("élan", None), ("ab", "min_length"), ("abcdefghijk", "max_length"),
     ("a b", "pattern"), ("abc\n", "pattern")],
)
def test_username(spark, value, code):
    got = _codes(spark, models.USER.select(["username"]), [json.dumps({"username": value})])[0]
    assert got == ([] if code is None else [f"username:{code}"])


@pytest.mark.parametrize(
    "value,code",
    [("9999.99", None), ("1.500", None), ("99999999.99", None), ("1.005", "decimal_places"),
     ("100000000", "decimal_digits"), ('"12.300"', None), ("123456789.123", "decimal_digits")],
)
def test_decimal(spark, value, code):
    got = _codes(spark, _one("b", Decimal(10, 2)), [f'{{"b":{value}}}'])[0]
    assert got == ([] if code is None else [f"b:{code}"])


@pytest.mark.parametrize(
    "value,ok",
    [("john.doe@example.com", True), ("A@EXAMPLE.COM", True), ("a@b", False), ("a..b@x.com", False),
     ("a b@x.com", False), ("a@-x.com", False), ("x" * 250 + "@a.com", False)],
)
def test_email(spark, value, ok):
    assert (_codes(spark, _one("e", "email"), [json.dumps({"e": value})])[0] == []) == ok


@pytest.mark.parametrize(
    "value,normalised",
    [("http://tastybites.com", "http://tastybites.com/"), ("HTTPS://A.com:8080/x?y#z", "https://a.com:8080/x?y#z"),
     ("ftp://a.com", None), ("tastybites.com", None), ("http://", None)],
)
def test_url(spark, value, normalised):
    df = spark.createDataFrame([(value,)], "w string")
    row = df.select(checks.url_ok(F.col("w")).alias("ok"), checks.url_normalise(F.col("w")).alias("n")).first()
    assert row.ok == (normalised is not None)
    if normalised:
        assert row.n == normalised


@pytest.mark.parametrize("value,ok", [("Joe's-1", True), ("a&b", False), ("a#1", False), ("a,b", False), ("", False)])
def test_restaurant_name(spark, value, ok):
    assert (_codes(spark, models.RESTAURANT.select(["name"]), [json.dumps({"name": value})])[0] == []) == ok


def test_json_record_shapes(spark):
    # Made-up payloads: good, malformed, array, repeated key, trailing text, padded.
    payloads = ['{"id":1}', "{bad", "[1]", '{"id":1,"id":2}', '{"id":1} x', '  {"id":1}\n', None, "", "null"]
    codes = _codes(spark, _one("id", "bigint"), payloads)
    assert codes[0] == [] and codes[5] == []
    for i in (1, 2, 3, 4, 6, 7, 8):
        assert codes[i] == ["$:json_invalid"], (i, codes[i])


def test_missing_null_default(spark):
    c = Contract(fields=(Field("id", "bigint"), Field("name", "string", default="Jane Doe")))
    df = spark.createDataFrame([(0, '{"id":"123"}'), (1, '{"id":1,"name":null}'), (2, '{"name":"N"}')], "k bigint, p string")
    rows = {r.k: r for r in validate_json(df, "p", c, keep=["k"]).collect()}
    assert rows[0]["id"] == 123 and rows[0]["name"] == "Jane Doe" and rows[0]["_fields_set"] == ["id"]
    assert [e.code for e in rows[1][ERRORS]] == ["null"]
    assert [e.code for e in rows[2][ERRORS]] == ["missing"]


def test_strict_mode(spark):
    c = Contract(fields=(Field("id", "bigint"), Field("username", "string")))
    lax = _codes(spark, c, ['{"id":"42","username":"john_doe"}'])
    strict = _codes(spark, c, ['{"id":"42","username":"john_doe"}'], strict=True)
    assert lax[0] == [] and strict[0] == ["id:type"]


def test_employee_list(spark):
    staff = Contract(fields=(Field("employees", ListOf(models.EMPLOYEE, min_length=2)),))
    emp = {"name": "A", "position": "Chef", "email": "a@x.com"}
    cases = [[emp, emp], [emp], [], None, [emp, None]]
    got = _codes(spark, staff, [json.dumps({"employees": c}) for c in cases])
    assert got[0] == []
    assert got[1] == ["employees:min_length"]
    assert got[2] == ["employees:min_length"]
    assert got[3] == ["employees:null"]
    assert got[4] == ["employees.1:null"]


def test_forbidden_keys(spark):
    # Made-up owner records; the password key carries no real secret.
    c = models.OWNER_RECORD_RULES
    got = _codes(spark, c, ['{"name":"John Doe","email":"j@x.com","password":null}', '{"name":"John Doe","email":"j@x.com","note":"password"}', '{"name":"JohnDoe","email":"j@x.com"}'])
    assert got[0] == ["$:rule"] and got[1] == [] and got[2] == ["$:rule"]


def test_title_case(spark):
    df = spark.createDataFrame([("o'neil mc-donald",), ("a1b c_d",)], "s string")
    out = [r.t for r in df.select(checks.title_letter_runs(F.col("s")).alias("t")).collect()]
    assert out == ["O'Neil Mc-Donald", "A1B C_D"]


def test_typed_table_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, 5.0, "AUTO"), (2, None, "AUTOMOBILE1"), (3, float("nan"), None)],
                               "c_custkey bigint, c_acctbal double, c_mktsegment string")
    rows = {r.c_custkey: sorted(e.loc + ":" + e.code for e in r[ERRORS]) for r in validate_table(df, models.CUSTOMER, keep=["c_custkey"]).collect()}
    assert rows == {1: [], 2: ["c_acctbal:null", "c_mktsegment:max_length"], 3: ["c_acctbal:gt", "c_mktsegment:null"]}


def test_extra_columns_of_typed_tables(spark):
    df = spark.createDataFrame([(1, 5.0, "AUTO", 7)], "c_custkey bigint, c_acctbal double, c_mktsegment string, note bigint")
    forbid = validate_table(df, models.CUSTOMER.with_options(extra="forbid"), keep=["c_custkey"]).first()
    assert [(e.loc, e.code) for e in forbid[ERRORS]] == [("note", "extra")]
    allow = validate_table(df, models.CUSTOMER.with_options(extra="allow"), keep=["c_custkey"]).first()
    assert allow[ERRORS] == [] and allow["_extra"] == {"note": "7"}
    assert validate_table(df, models.CUSTOMER, keep=["c_custkey"]).first()[ERRORS] == []


def test_computed_values_are_dumped(spark):
    person = models.person_computed(2026)
    df = spark.createDataFrame([("Ann Lee", 1990)], "full_name string, birth_year bigint")
    valid = validate_table(df, person)
    assert dump_json(valid, person).first().json == '{"name":"Ann Lee","birth_year":1990,"age":36}'
    assert dump_records(valid, person).first().asDict() == {"name": "Ann Lee", "birth_year": 1990, "age": 36}


def test_damaged_settings_file(spark):
    # Deliberately broken text: one byte that is not valid UTF-8.
    df = spark.createDataFrame([(1, bytearray(b"A=1\nB=\xff2\n"), None), (2, bytearray(b"C=\xe9"), "latin-1")], "file_id bigint, content binary, encoding string")
    pairs = parse_pairs(lines(df, ["file_id"]), ["file_id"]).collect()
    assert {(r.file_id, r.key, r.value) for r in pairs} == {(1, "A", "1"), (1, "B", "\ufffd2"), (2, "C", "\u00e9")}
