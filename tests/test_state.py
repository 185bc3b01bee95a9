"""State and streams on small invented rows: any order, any cut into batches, empty and one-sided inputs."""

import datetime as dt
import os
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordguard.operators.merge import CurrentTable
from recordguard.operators.rules import python_rule
from recordguard.plans import customers, members, signups, streams
from recordguard.sources.tables import SCHEMAS
from recordguard.storage import run_dir
from recordguard.streaming import ingest

GOOD = (
    '{"signup_id": "0123456789abcdef0123456789abcdef", "username": "john_doe", "name": "John Doe", "email": "john@mail.example", '
    '"age": 30, "height": 5.9, "is_active": true, "balance": 10.25, "favorite_numbers": [1, 2], "birth_year": 1990}'
)
NOON = dt.datetime(2026, 3, 29, 12)


def payload_rows():
    """Invented payloads; one client's clock is years ahead."""
    hours = [0, 1, 2, 30, 80, 200, 1]
    rows = [(i, NOON + dt.timedelta(hours=h, minutes=5), NOON + dt.timedelta(hours=h), "web", "a", GOOD if i % 2 else "{}") for i, h in enumerate(hours)]
    return rows + [(90, NOON, dt.datetime(2030, 1, 1), "ios", "b", GOOD), (91, NOON + dt.timedelta(hours=25), NOON, "ios", "b", GOOD)]


def folder(spark, name, slices):
    out = run_dir(spark, f"test-{uuid.uuid4().hex}")
    for rows in slices:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
    return out


def as_set(df):
    return {tuple(str(v) for v in r) for r in df.collect()}


def test_trend_does_not_depend_on_batches(spark):
    rows = payload_rows()
    whole = folder(spark, "signup_payloads", [rows])
    newest_first = folder(spark, "signup_payloads", [rows[7:], rows[4:7], rows[:4]])
    want = as_set(streams.violation_trend_hourly(spark, whole))
    assert len(want) == 7 and as_set(streams.violation_trend_hourly(spark, newest_first)) == want
    assert as_set(streams.signup_stream_ingest(spark, newest_first)) == as_set(signups.signup_json_ingest(spark, whole))


def test_small_files_share_a_batch(spark):
    rows = payload_rows()
    files = folder(spark, "signup_payloads", [rows[7:], rows[4:7], rows[:4]]) + "/signup_payloads.parquet"
    clean, trends = [], []
    for size, batches in (({}, 1), ({"bytes_per_batch": 1}, 3)):
        out = run_dir(spark, "test-stream")
        ingest.stream_ingest(ingest.read_stream(spark, files, **size), out, f"{out}/checkpoint")
        ingest.run_trend(ingest.read_stream(spark, files, **size), out, f"{out}/trend-checkpoint")
        assert len(os.listdir(f"{out}/batches")) == len(os.listdir(f"{out}/counts")) == batches
        clean.append(as_set(ingest.read_sink(spark, out, valid=True)))
        trends.append(as_set(ingest.read_trend(spark, out)))
    assert clean[0] == clean[1] and len(clean[0]) == 5
    assert trends[0] == trends[1] and len(trends[0]) == 7


@pytest.mark.parametrize("payload,clean", [(GOOD, 2), ("{}", 0)])
def test_ingest_of_one_sided_input(spark, payload, clean):
    rows = [(i, NOON, NOON, "web", "a", payload) for i in range(2)]
    tables = signups.ingest(spark, folder(spark, "signup_payloads", [rows]))
    assert (tables["clean"].count(), tables["quarantine"].count()) == (clean, 2 - clean)


def test_merge_reopens_stored_state(spark):
    schema = "k long, at long, member long, v string"
    new, old = [(1, 5, 1, "new"), (2, 1, 1, "b")], [(1, 2, 2, "old"), (3, 1, 1, "c")]
    for order in ([new, old], [old, new], [new, old, new]):
        path = run_dir(spark, "test-merge")
        for rows in order:
            CurrentTable(spark, path, "k", ["at"], "member", "n").merge(spark.createDataFrame(rows, schema))
        got = CurrentTable(spark, path, "k", ["at"], "member", "n").read().select("k", "v", "n")
        assert as_set(got) == {("1", "new", "2"), ("2", "b", "1"), ("3", "c", "1")}


def test_current_member_keeps_names_as_stored(spark, sf001):
    stored = members.members(spark, sf001).select("member_id", "updated_at", "username", "email")
    current = members.member_current_merge(spark, sf001).select(*stored.columns)
    assert current.count() > 0 and current.exceptAll(stored.distinct()).count() == 0


def test_extreme_values_do_not_end_a_job(spark):
    year = [(1, NOON, *[None] * 9, -(2**63))]
    data = folder(spark, "member_records", [year])
    assert members.check_min_age(spark, data).first().ok
    assert members.member_import_validation(spark, data).count() == 1
    accounts = folder(spark, "customer", [[(1, "a", 1, float("nan"), "b"), (2, "a", 1, 3.0, "b")]])
    assert customers.fail_fast(spark, accounts).count() == 1


def test_python_rule_keeps_long_integers(spark):
    same = python_rule(lambda v: v, T.LongType())
    values = [9007199254740993, None, 1]
    df = spark.createDataFrame(pd.DataFrame({"v": ["a", "b", "c"]})).coalesce(1)
    as_long = python_rule(lambda v: dict(zip("abc", values))[v], T.LongType())
    assert [r[0] for r in df.select(as_long(F.col("v"))["value"]).collect()] == values
    assert spark.range(1).select(same(F.col("id"))["value"]).first()[0] == 0


def test_late_report(spark):
    data = folder(spark, "signup_payloads", [payload_rows()])
    assert as_set(signups.late_signup_report(spark, data)) == {("ios", "2026-03-30", "1", "0")}
