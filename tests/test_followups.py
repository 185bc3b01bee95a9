"""Jobs that compare, follow or merge records over time, on invented rows, against values worked out by hand or in plain Python."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from tables import by_key, folder

from recordguard import models
from recordguard.operators.skew import join_by_key
from recordguard.plans import members, restaurants, signups

NOON = dt.datetime(2026, 3, 29, 12)
GOOD = {"username": "john_doe", "email": "john@mail.example", "age": 30, "height": 5.9, "is_active": True, "balance": 10.25, "favorite_numbers": [1, 2]}


def payload(i, at, account, source="web", **changes):
    """An invented sign-up message; the value ``...`` leaves its key out."""
    record = {k: v for k, v in {**GOOD, **changes}.items() if v is not ...}
    return (i, NOON + dt.timedelta(minutes=at), NOON, source, account, json.dumps(record))


def test_contract_tightening(spark):
    rows = [
        payload(1, 0, "a", age="30", note=1),
        payload(2, 0, "a", age="30", balance="5.5"),
        payload(3, 0, "b", favorite_numbers=[1, "2", 3.0]),
        payload(3, 0, "b", favorite_numbers=[1, "2", 3.0]),
        payload(4, 0, None, note=1, **{"a.b": None}),
        payload(5, 0, "c", is_active=...),
        payload(6, 0, "c", age="old", note=1),
        payload(7, 0, "c", source="ios", Username="x"),
        (8, NOON, NOON, "web", "d", '{"age": 1'),
    ]
    got = by_key(signups.contract_tightening_impact(spark, folder(spark, signup_payloads=rows)), "source", "change", "cause")
    assert got == {
        ("web", "strict", "age"): (2, 1, 1), ("web", "strict", "balance"): (1, 0, 1), ("web", "strict", "favorite_numbers"): (2, 2, 1),
        ("web", "forbid", "note"): (2, 1, 1), ("web", "forbid", "a.b"): (1, 0, 0), ("ios", "forbid", "Username"): (1, 1, 1),
    }


def test_tightening_parses_each_payload_once(spark, sf001):
    plan = signups.contract_tightening_impact(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_rejected_accounts(spark):
    rng = random.Random(4)
    rows = [payload(rng.randrange(60), rng.randrange(40), rng.choice(["hot"] * 5 + ["a", "b", "c", None]), age=rng.choice([30, 300, "x"])) for _ in range(300)]
    rows += [payload(900, 5, "fine"), payload(901, 3, "even", age=0), payload(902, 3, "even"), payload(903, 3, "even", height=..., age=0), *rows[:40]]
    want = {}
    for account in {r[4] for r in rows if r[4]}:
        judged = []
        for r in {r for r in rows if r[4] == account}:
            sent = json.loads(r[5])
            errors = {"age:type"} if sent["age"] == "x" else {"age:le"} if sent["age"] == 300 else {"age:gt"} if sent["age"] == 0 else set()
            judged.append((r[1], r[0], errors | (set() if "height" in sent else {"height:missing"})))
        bad = [j for j in judged if j[2]]
        if bad:
            last = max(j[0] for j in bad)
            resolved = min((j[0] for j in judged if not j[2] and j[0] > last), default=None)
            latest = sorted(set().union(*(j[2] for j in bad if j[0] == last)))
            want[account,] = (len({j[1] for j in bad}), min(j[0] for j in bad), last, latest, resolved)
    for order in (rows, rows[::-1]):
        assert by_key(signups.rejected_account_followup(spark, folder(spark, signup_payloads=order)), "account_ref") == want


def member(i, at, **changes):
    """One version of an invented member."""
    record = {"username": "ann_lee", "full_name": "Ann Lee", "email": "ann@Mail.example", "age": 30, "height": 170.0, "is_active": True,
              "balance": None, "favorite_numbers": [1, 2], "friends": None, "birth_year": 1990} | changes
    return (i, NOON + dt.timedelta(days=at), *record.values())


def test_member_versions(spark):
    rows = [
        member(1, 0), member(1, 0), member(1, 2, age=31, email="ann@mail.EXAMPLE"), member(1, 1, age=30, full_name="Ann L"),
        member(1, 3, age=-1), member(1, 4, age=500, height=float("nan"), favorite_numbers=[2, 1]), member(2, 0),
    ]
    got = by_key(members.member_version_diff(spark, folder(spark, member_records=rows)), "member_id", "updated_at")
    day = [NOON + dt.timedelta(days=i) for i in range(5)]
    assert got == {
        (1, day[1]): (day[0], []), (1, day[2]): (day[1], ["age"]), (1, day[3]): (day[2], ["age"]), (1, day[4]): (day[3], ["favorite_numbers", "height"]),
    }


def test_profiles(spark):
    rows = [
        member(1, 0), member(2, 0, full_name=None, age=None, height=None, friends=[]), member(3, 0, age=17, height=170.5, friends=[4, None]),
        member(4, 0, height=float("inf")), member(5, 0, height=49.0), member(6, 0, height=301.0),
    ]
    data = folder(spark, member_records=rows)
    got = {r.id: (r.name, r.age, r.height, r.friends, r.errors) for r in members.member_profile_import(spark, data).collect()}
    assert got == {
        1: ("Ann Lee", 30, 170, [0], []), 2: ("John Doe", None, None, [], []), 3: ("Ann Lee", None, None, None, ["age:ge", "friends.1:null", "height:type"]),
        4: ("Ann Lee", 30, None, [0], ["height:type"]), 5: ("Ann Lee", 30, None, [0], ["height:ge"]), 6: ("Ann Lee", 30, None, [0], ["height:le"]),
    }
    described = members.profile_import(spark, data, out := folder(spark)).schema["age"].metadata
    assert described == {"title": "The age of the user", "comment": "do not lie!"}
    assert spark.read.parquet(f"{out}/profiles").schema["age"].metadata == described


def listing(i, name, email):
    return (i, NOON, name, None, ("Ann Lee", email), None, None, 5, True, None)


def message(i, name, email, **more):
    return (i, NOON, "plateful", json.dumps({"name": name, "owner": {"email": email, **more}}))


def test_owners_of_several_restaurants(spark):
    typed = [listing(1, "One", "a@X.org"), listing(2, None, "a@x.org"), listing(3, "One", "b@x.org"), listing(4, "Two", "no address"), listing(5, "", "c@x.org")]
    sent = [message(1, "Two", "a@x.ORG"), message(2, 7, "a@x.org"), message(3, "One", "b@x.org"), message(4, "Six", "A@x.org"), message(5, "C", "c@x.org"),
            (6, NOON, "plateful", '{"name": "Q", "owner": {"email": "a@x.org", "email": "a@x.org"}}'), (7, NOON, "plateful", None)]
    got = by_key(restaurants.listing_owner_dedup(spark, folder(spark, restaurant_listings=typed, listing_messages=sent)), "origin", "id")
    assert got == {
        ("typed", 1): ("a@x.org", "One", 2, 4), ("typed", 2): ("a@x.org", None, 2, 4), ("json", 1): ("a@x.org", "Two", 2, 4),
        ("json", 2): ("a@x.org", None, 2, 4), ("typed", 5): ("c@x.org", "", 2, 2), ("json", 5): ("c@x.org", "C", 2, 2),
    }


def test_partner_listings_leave_secrets_out(spark):
    # Invented listings; "made up" stands for a secret value.
    staff = [{"name": "A B", "position": "Cook", "email": "a@b.org", "password": "made up"}] * 2
    good = {"name": "Joe's", "owner": {"name": "Ann Lee", "email": "a@B.org"}, "address": dict.fromkeys(("street", "city", "state", "zip_code"), "x"),
            "employees": staff, "number_of_seats": "50", "delivery": "yes", "website": "HTTP://A.org", "card_number": "made up"}
    sent = [good, {**good, "owner": {"password": "made up"}, "number_of_seats": 0}, {**good, "owner": {"name": "Ann", "email": "a@b.org"}}]
    data = folder(spark, listing_messages=[(i, NOON, "plateful", json.dumps(s)) for i, s in enumerate(sent)] + [(9, NOON, "plateful", "[]")])
    rows = {r.message_id: r for r in restaurants.partner_listing_ingest(spark, data).collect()}
    assert {i: r.errors for i, r in rows.items()} == {0: [], 1: ["number_of_seats:gt", "owner:rule"], 2: ["owner:rule"], 9: ["$:json_invalid"]}
    assert (rows[0].owner.email, rows[0].number_of_seats, rows[0].delivery, rows[0].website) == ("a@b.org", 50, True, "http://a.org/")
    assert all(r.name is None and r.employees is None for i, r in rows.items() if i)
    written = restaurants.partner_ingest(spark, data)
    assert "made up" not in str(written.collect())


def env(i, service, content, rank=1, at=0, encoding=None):
    return (i, service, rank, f"/{i}", encoding, bytearray(content if isinstance(content, bytes) else content.encode()), NOON + dt.timedelta(days=at))


def test_common_keys_stay_where_they_are(spark):
    rows = spark.range(3000).select((F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))).alias("k"), F.col("id").alias("v"))
    table = rows.where("k % 5 != 0").groupBy("k").agg(F.count("*").alias("n"))
    for how in ("inner", "left"):
        want = {tuple(r) for r in rows.join(table, "k", how).collect()}
        assert {tuple(r) for r in join_by_key(rows, table, "k", "n", how).collect()} == want


def test_age_of_an_extreme_birth_year(spark):
    data = folder(spark, member_records=[member(1, 0, birth_year=-(2**63)), member(2, 0)])
    assert by_key(members.computed_column(spark, data), "member_id", "updated_at", "name") == {
        (1, NOON, "Ann Lee"): (-(2**63), None, True), (2, NOON, "Ann Lee"): (1990, 36, True)
    }
    assert models.PROFILE.field("age").title
