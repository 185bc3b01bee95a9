"""Rules, undeclared keys and defaults inside nested records, on invented records without real secrets."""

import json

import pytest
from pyspark.sql import functions as F

from recordguard import models
from recordguard.contract import AfterRule, Contract, Field, ForbidKeys, ListOf
from recordguard.operators.validate import ERRORS, validate_json, validate_table

ANN = {"name": "Ann Lee", "email": "ann@Example.COM"}
STAFF = Contract(
    extra="forbid",
    fields=(Field("name", "string"), Field("pay", "bigint", default=1)),
    before=(ForbidKeys(("pin",)),),
    after=(AfterRule(lambda v: v["name"] != "nobody", "Somebody must work here"),),
)
TEAM = Contract(fields=(Field("owner", models.OWNER_RECORD_RULES), Field("staff", ListOf(STAFF), default=[], nullable=True)))


def judged(spark, contract, records, **kw):
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "i int, payload string")
    out = validate_json(rows, "payload", contract, keep=["i"], **kw).orderBy("i").collect()
    return [(sorted(f"{e['loc']}:{e['code']}" for e in r[ERRORS]), r) for r in out]


@pytest.mark.parametrize(
    "owner,errors",
    [
        (ANN, []),
        ({**ANN, "password": None}, ["owner:rule"]),
        ({"card_number": "made up", "email": 5}, ["owner:rule"]),
        ({"name": "Ann", "email": "ann@example.com"}, ["owner:rule"]),
        ({"name": "Ann", "email": "ann"}, ["owner.email:email"]),
        ({"name": "Ann Lee"}, ["owner.email:missing"]),
        ("Ann Lee", ["owner:type"]),
        (None, ["owner:null"]),
    ],
)
def test_rules_of_a_nested_record(spark, owner, errors):
    got, row = judged(spark, TEAM, [{"owner": owner}])[0]
    assert got == errors
    assert (row.owner is None) == bool(errors)
    if not errors:
        assert row.owner.email == "ann@example.com" and row.staff == []


def test_rules_of_records_in_a_list(spark):
    staff = [{"name": "A B"}, {"name": "x", "pin": 1, "other": 2}, {"name": "nobody"}, {"name": "C", "rank": 1, "age": 3}, None, 7, {"pay": "12"}]
    got, row = judged(spark, TEAM, [{"owner": ANN, "staff": staff}])[0]
    assert got == ["staff.1:rule", "staff.2:rule", "staff.3.age:extra", "staff.3.rank:extra", "staff.4:null", "staff.5:type", "staff.6.name:missing"]
    assert row.staff is None
    got, row = judged(spark, TEAM, [{"owner": ANN, "staff": [{"name": "A B"}, {"name": "C", "pay": "12"}]}])[0]
    assert got == [] and [(s.name, s.pay) for s in row.staff] == [("A B", 1), ("C", 12)]


def test_typed_records_follow_the_same_rules(spark):
    rows = spark.createDataFrame(
        [(1, ("Ann Lee", "a@b.org", None), [("x", 2)]), (2, ("Ann", "a@b.org", None), [("nobody", 1), None])],
        "id int, owner struct<name: string, email: string, note: string>, staff array<struct<name: string, pay: bigint>>",
    )
    found = {r.id: [(e["loc"], e.code) for e in r[ERRORS]] for r in validate_table(rows, TEAM, keep=["id"]).collect()}
    assert found == {1: [], 2: [("owner", "rule"), ("staff.0", "rule"), ("staff.1", "null")]}


def test_lists_of_lists(spark):
    grid = Contract(fields=(Field("grid", ListOf(ListOf("bigint", min_length=1))),))
    rows = judged(spark, grid, [{"grid": [[1, "2"], [3]]}, {"grid": [[1], [], ["x", None]]}])
    assert rows[0][0] == [] and rows[0][1].grid == [[1, 2], [3]]
    assert rows[1][0] == ["grid.1:min_length", "grid.2.0:type", "grid.2.1:null"]


def test_each_nested_check_stands_once_in_the_plan(spark):
    rows = spark.createDataFrame([(1, "{}")], "i int, payload string")
    checked = validate_json(rows, "payload", Contract(fields=(Field("owner", models.OWNER),)), keep=["i"])
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") + plan.count("rlike") <= 2  # the pattern of an address, and the opening brace of the payload


@pytest.mark.parametrize(
    "value,code",
    [("12.0000000000000000001", "decimal_digits"), ('"1e-20"', "decimal_digits"), ('"0.5e1"', None), ("1e3", None), ("1e8", "decimal_digits"),
     ('"00012.50"', None), ('"-0.00"', None), ('"1e999999999999"', "decimal_digits"), ("0.001", "decimal_places")],
)
def test_decimals_are_judged_before_rounding(spark, value, code):
    rows = spark.createDataFrame([(f'{{"balance": {value}}}',)], "payload string")
    row = validate_json(rows, "payload", models.USER.select(["balance"])).first()
    assert [e.code for e in row[ERRORS]] == ([code] if code else [])
    assert (row.balance is None) == (code is not None)


def test_whole_numbers_have_no_hidden_fraction(spark):
    rows = spark.createDataFrame([('{"age": 12.00000000000000000001}',), ('{"age": 12.0}',)], "payload string")
    assert [r.age for r in validate_json(rows, "payload", models.USER.select(["age"])).collect()] == [None, 12]


def test_undeclared_numbers_keep_their_fraction(spark):
    contract = models.USER.select(["age"]).with_options(extra="allow")
    rows = spark.createDataFrame([('{"age": 5, "weight": 169.0, "s": "1.0", "n": null, "o": {"b": 1, "a": [2.0]}}',), ("{",)], "payload string")
    first, broken = validate_json(rows, "payload", contract).collect()
    assert first["_extra"] == {"weight": "169.0", "s": "1.0", "n": None, "o": '{"b":1,"a":[2.0]}'}
    assert broken["_extra"] is None


def test_null_as_missing(spark):
    rows = spark.createDataFrame([(None, [1, None])], "age bigint, friends array<bigint>")
    contract = Contract(fields=(Field("age", "bigint", default=7), Field("friends", ListOf("bigint"), default=[0])))
    lenient = validate_table(rows, contract, null_as_missing=True).first()
    assert lenient.age == 7 and [e["loc"] for e in lenient[ERRORS]] == ["friends.1"] and lenient["_fields_set"] == ["friends"]
    assert [e.code for e in validate_table(rows.select("age", F.lit(None).cast("array<bigint>").alias("friends")), contract).first()[ERRORS]] == ["null", "null"]
