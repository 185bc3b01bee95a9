"""Laws and known totals of the jobs over the shared test tables."""

import pytest
from pyspark.sql import functions as F

from recordguard.plans import customers, events, orders, restaurants, signups, streams
from recordguard.sources.tables import read_table


def test_event_totals(spark, sf001):
    rows = events.event_props_breakage(spark, sf001).groupBy("code").agg(F.sum("n_errors").alias("n")).collect()
    assert {r.code: r.n for r in rows} == {"gt": 93, "le": 1966}


def test_customer_split_counts(spark, sf001):
    sides = {r.side: r["count"] for r in customers.split_quarantine(spark, sf001).groupBy("side").count().collect()}
    assert sides == {"clean": 1106, "quarantine": 394}
    v = customers.validate_customers(spark, sf001)
    assert v.where(~F.col("valid")).count() == 394


def test_fail_fast_raises_on_invalid_rows(spark, sf001):
    assert customers.fail_fast(spark, sf001).count() == 1106
    with pytest.raises(Exception, match="validation failed"):
        customers.enforce_customers(read_table(spark, sf001, "customer")).select("c_custkey").count()


def test_assemble_nested_counts(spark, sf001):
    out = orders.assemble_nested(spark, sf001)
    assert out.count() == 15000
    assert out.where(~F.col("valid")).count() == 1377
    assert out.where(F.col("n_lines") == 0).count() == 257


def test_signup_ingest_partitions_input(spark, sf001):
    paths = signups.ingest(spark, sf001)
    clean = paths["clean"].count()
    quarantine = paths["quarantine"]
    total = read_table(spark, sf001, "signup_payloads").count()
    assert clean + quarantine.count() == total
    # The quarantine never carries secret-bearing payload fields.
    assert "payload" not in quarantine.columns
    assert quarantine.where(F.col("username").isNotNull()).count() == 0


def test_strict_acceptance_implies_lax(spark, sf001):
    lax = signups.coerce_lax(spark, sf001).alias("l")
    strict = signups.coerce_strict(spark, sf001).alias("s")
    fields = ["age", "height", "is_active", "balance"]
    lax_rows = {r.payload_id: r for r in lax.collect()}
    for r in strict.collect():
        other = lax_rows[r.payload_id]
        for f in fields:
            if r[f] is not None:
                assert other[f] == r[f], (r.payload_id, f)


def test_dump_roundtrip_is_stable(spark, sf001):
    out = signups.dump_roundtrip_check(spark, sf001)
    assert out.count() > 0
    assert out.where(~F.col("same")).count() == 0


def test_stream_equals_batch(spark, sf001):
    batch = signups.signup_json_ingest(spark, sf001)
    stream = streams.signup_stream_ingest(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_listing_errors_use_indexed_paths(spark, sf001):
    out = restaurants.restaurant_listing_ingest(spark, sf001)
    paths = {e for r in out.select(F.explode("errors").alias("e")).collect() for e in [r.e]}
    assert any(p.startswith("employees.") and p.split(".")[1].isdigit() for p in paths)
    assert out.count() == read_table(spark, sf001, "restaurant_listings").count()
