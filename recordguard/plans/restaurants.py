"""Jobs over typed, nested restaurant listings and their separately sent menus.

Listings carry nested owner and address structs and an employee list. Their
contract is evaluated with ``transform`` over lists and struct field access,
all inside Spark; error paths are dotted with 0-based list indexes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard import models
from recordguard.contract import Contract, Field, ListOf, Rule
from recordguard.functions import checks
from recordguard.functions import errors as E
from recordguard.operators import dump, nest, report
from recordguard.operators.skew import join_by_key
from recordguard.operators.validate import ERRORS, FIELDS_SET, OBJ, parse_payloads, validate_column, validate_json, validate_table
from recordguard.sources.tables import read_table
from recordguard.storage import keep_rows, run_dir, spread

RESTAURANT_FIELDS = [f.name for f in models.RESTAURANT.fields]
MESSAGE_KEYS = ["message_id", "received_at", "partner"]

# Menu items: name and a finite price required; ingredients optional, without null elements.
MENU_ITEM = Contract(
    name="menu_item",
    fields=(
        Field("name", "string"),
        Field("price", "double", rules=(Rule(lambda x: ~F.isnan(x), "Input should be a finite number"),)),
        Field("ingredients", ListOf("string"), default=None, nullable=True),
    ),
)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "restaurant_listings"))


def _valid():
    return F.size(F.col(ERRORS)) == 0


def check_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites as HTTP(S) URLs; scheme and host lower-cased, empty path made ``/``."""
    w = F.col("website")
    staged = listings(spark, data_dir).select("listing_id", "website", checks.url_ok(w).alias("ok"))
    return staged.select("listing_id", "ok", F.when(F.col("ok"), checks.url_normalise(w)).alias("normalised"))


def validate_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested owner record, with dotted error paths."""
    c = Contract(name="listing_owner", fields=(Field("owner", models.OWNER),))
    v = validate_table(listings(spark, data_dir), c, keep=["listing_id"])
    return v.select(
        "listing_id", _valid().alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"),
        F.col("owner")["email"].alias("owner_email"),
    )


def validate_struct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee in order, with indexed paths; at least two employees."""
    c = Contract(name="listing_staff", fields=(Field("employees", ListOf(models.EMPLOYEE, min_length=2)),))
    raw = listings(spark, data_dir)
    raw = raw.withColumn("_n_raw", F.when(F.col("employees").isNull(), F.lit(None)).otherwise(F.size("employees")))
    v = validate_table(raw, c, keep=["listing_id", "_n_raw"])
    # Elements with at least one error, by index; the rest are valid.
    bad = F.array_distinct(
        F.transform(
            F.filter(F.col(ERRORS), lambda e: e["loc"].rlike(r"^employees\.[0-9]+(\.|$)")),
            lambda e: F.regexp_extract(e["loc"], r"^employees\.([0-9]+)", 1),
        )
    )
    n_valid = F.col("_n_raw") - F.size(bad)
    return v.select(
        "listing_id", _valid().alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"),
        n_valid.cast("int").alias("n_valid_elements"),
    )


def validate_column_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees column against the bare type list-of-employee."""
    v = validate_column(listings(spark, data_dir), "employees", ListOf(models.EMPLOYEE), keep=["listing_id"])
    return v.select("listing_id", _valid().alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"))


def field_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner's name must contain a space; nulls are not checked."""
    name = F.col("owner")["name"]
    ok = checks.contains_space(name)
    return listings(spark, data_dir).select(
        "listing_id", ok.alias("ok"), F.when(~ok, F.lit(models.OWNER_NAME_MESSAGE)).alias("message")
    )


def field_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner names that pass the rule, title-cased by letter runs."""
    name = F.col("owner")["name"]
    out = F.when(checks.contains_space(name), checks.title_letter_runs(name))
    return listings(spark, data_dir).select("listing_id", out.alias("owner_name"))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_table(listings(spark, data_dir), models.RESTAURANT, keep=["listing_id"])


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate listings; write clean and quarantined listings in one pass. Returns the written table."""
    out_dir = out_dir or run_dir(spark, "restaurant_listing_ingest")
    return report.split_write(_validated(spark, data_dir), os.path.join(out_dir, "validated"))


def restaurant_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity, path-level errors and the normalised website of every listing."""
    back = ingest(spark, data_dir)
    return back.select(
        "listing_id",
        _valid().alias("valid"),
        E.error_strings(F.col(ERRORS)).alias("errors"),
        F.when(_valid(), F.col("website")).alias("website"),
    )


def partner_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the listings that partners send as JSON; write clean and quarantined ones in one pass.

    The quarantine half keeps the message's key, arrival and errors only, so no value of
    a secret key is copied. Returns the written table.
    """
    out_dir = out_dir or run_dir(spark, "partner_listing_ingest")
    messages = spread(read_table(spark, data_dir, "listing_messages"))
    v = validate_json(messages, "payload", models.PARTNER_LISTING, keep=MESSAGE_KEYS)
    return report.split_write(v.drop(FIELDS_SET), os.path.join(out_dir, "validated"), quarantine_cols=MESSAGE_KEYS)


def partner_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and errors of every partner listing, and the normalised listing if it is valid."""
    written = partner_ingest(spark, data_dir)
    return written.select("message_id", _valid().alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"), *RESTAURANT_FIELDS)


def listing_owner_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, typed or sent as JSON, whose owner's e-mail address stands under several restaurant names.

    Addresses are compared with their domain in lower case, names exactly; a missing name is
    none. A chain's address may belong to a large part of all listings.
    """
    typed = read_table(spark, data_dir, "restaurant_listings").select(
        F.lit("typed").alias("origin"), F.col("listing_id").alias("id"), "name", F.col("owner")["email"].alias("email")
    )
    sent = parse_payloads(read_table(spark, data_dir, "listing_messages"), "payload", ["message_id"], only_parsed=True)
    texts = [F.try_variant_get(OBJ, path, "variant").alias(name) for name, path in (("name", "$.name"), ("email", "$.owner.email"))]
    sent = sent.select(F.lit("json").alias("origin"), F.col("message_id").alias("id"), *texts)
    only_text = [F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string")).alias(c) for c in ("name", "email")]
    every = typed.unionByName(sent.select("origin", "id", *only_text)).where(checks.email_ok(F.col("email")))
    out_dir = run_dir(spark, "listing_owner_dedup")
    every.select("origin", "id", checks.email_normalise(F.col("email")).alias("owner_email"), "name").write.parquet(os.path.join(out_dir, "listings"))
    every = spark.read.parquet(os.path.join(out_dir, "listings"))
    owners = every.groupBy("owner_email").agg(F.countDistinct("name").alias("n_names"), F.count("*").alias("n_listings")).where("n_names > 1")
    owners.write.parquet(os.path.join(out_dir, "owners"))
    owners = spark.read.parquet(os.path.join(out_dir, "owners"))
    return join_by_key(every, owners, "owner_email", "n_listings").select("origin", "id", "owner_email", "name", "n_names", "n_listings")


def nested_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing errors by path pattern (list indexes as ``*``) and code."""
    v = _validated(spark, data_dir)
    rows = v.select("listing_id", F.inline(F.array_distinct(F.col(ERRORS))))
    rows = rows.select("listing_id", report.wildcard_indexes(F.col("loc")).alias("path"), "code")
    return rows.groupBy("path", "code").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct("listing_id").alias("n_listings")
    )


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listings as typed nested records, fields in declared order, values normalised."""
    out_dir = run_dir(spark, "restaurant_dump")
    valid = keep_rows(_validated(spark, data_dir), _valid())
    dumped = dump.dump_records(valid, models.RESTAURANT, keep=["listing_id"])
    dumped.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def menu_assembly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate menu items, nest the valid ones under their listing in menu order.

    Writes the item quarantine, the report of items without a known listing and
    the nested restaurant table; returns the nested table.
    """
    out_dir = run_dir(spark, "menu_assembly")
    items = read_table(spark, data_dir, "menu_entries").dropDuplicates(["entry_id"])
    checked = validate_table(items, MENU_ITEM, keep=["entry_id", "listing_id", "position"])
    checked.write.mode("overwrite").parquet(os.path.join(out_dir, "items"))
    checked = spark.read.parquet(os.path.join(out_dir, "items"))
    base = read_table(spark, data_dir, "restaurant_listings").select("listing_id", "name", "location")
    known = base.select(F.col("listing_id").alias("_lid"))

    orphans = checked.join(known, checked["listing_id"] == known["_lid"], "left_anti")
    orphans.select("entry_id", "listing_id").write.mode("overwrite").parquet(os.path.join(out_dir, "orphan_items"))
    keep_rows(checked, ~_valid()).write.mode("overwrite").parquet(os.path.join(out_dir, "item_quarantine"))

    attached = checked.where(F.col("listing_id").isNotNull())
    valid_items = attached.where(F.size(ERRORS) == 0)
    nested = nest.nest(
        base,
        valid_items,
        "listing_id",
        "listing_id",
        "foods",
        element=["name", "price", "ingredients"],
        sort_by=[F.col("position").isNull(), F.col("position"), F.col("entry_id")],
    )
    invalid_counts = (
        attached.where(F.size(ERRORS) > 0)
        .groupBy(F.col("listing_id").alias("_lid"))
        .agg(F.countDistinct("entry_id").alias("n_invalid_items"))
    )
    out = nested.join(invalid_counts, nested["listing_id"] == invalid_counts["_lid"], "left").drop("_lid")
    out = out.withColumn("n_invalid_items", F.coalesce(F.col("n_invalid_items"), F.lit(0)).cast("bigint"))
    out = out.withColumn(
        "valid", F.col("name").isNotNull() & F.col("location").isNotNull() & (F.col("n_invalid_items") == 0)
    )
    path = os.path.join(out_dir, "restaurants")
    out.select("listing_id", "name", "location", "foods", "n_invalid_items", "valid").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)

