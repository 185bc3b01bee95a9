"""Jobs over sign-up messages: JSON payloads validated against the user contract.

Every job reads ``signup_payloads`` with its declared schema, parses each
payload once and evaluates the contract as column expressions. Per-row jobs are
single narrow scans; reports aggregate with partial (map-side) aggregation, so
a source or account that sends a large share of all rows never lands in one
task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard import models
from recordguard.contract import Contract, Decimal, Field, ListOf, type_name
from recordguard.functions import errors as E
from recordguard.functions.checks import decimal_parts
from recordguard.functions.coerce import (
    decimal_from_variant,
    from_variant,
    settle_decimal,
)
from recordguard.functions.kinds import kind_of
from recordguard.operators import dump, merge, report
from recordguard.operators.engine import Source, before_rules, variant_path
from recordguard.operators.skew import join_by_key
from recordguard.operators.validate import (
    ERRORS,
    EXTRA,
    FIELDS_SET,
    OBJ,
    key_present,
    parse_payloads,
    validate_json,
    validate_parsed,
)
from recordguard.sources.tables import read_table
from recordguard.storage import keep_rows, run_dir, spread

KEEP = ["payload_id", "received_at", "sent_at", "source", "account_ref"]
USER_FIELDS = list(models.USER_FIELDS)
REQUIRED = [f.name for f in models.USER.fields if f.required]
SECRET_KEYS = ("password", "card_number")

# Target types of the coercion reports.
COERCE = Contract(
    name="coerce",
    fields=(
        Field("age", "bigint", default=None, nullable=True),
        Field("height", "double", default=None, nullable=True),
        Field("is_active", "boolean", default=None, nullable=True),
        Field("balance", Decimal(10, 2), default=None, nullable=True),
    ),
)
# Both ways of tightening the user contract at once; what a payload lacks or leaves null is no cause.
TIGHTENED = models.USER.with_options(
    name="tightened",
    extra="forbid",
    fields=(*COERCE.fields, *(Field(n, "string", default=None, nullable=True) for n in ("username", "email")),
            Field("favorite_numbers", ListOf("bigint"), default=None, nullable=True)),
)
OPTIONAL = Contract(
    name="optional",
    fields=(
        Field("username", "string"),
        Field("email", "string", default=None, nullable=True),
        Field("birth_year", "bigint", default=None, nullable=True),
    ),
)
ACTIVE_DEFAULT = Contract(name="active_default", fields=(Field("is_active", "boolean", default=True),))
GENERATED = Contract(
    name="generated",
    fields=(
        Field(
            "signup_id",
            "string",
            nullable=True,
            default=lambda column: F.md5(column("payload_id").cast("string")),
        ),
        Field("favorite_numbers", ListOf("bigint"), default=[0], nullable=True),
    ),
)
FULL_NAME = Contract(name="full_name", fields=(Field("name", "string", alias="full_name"),))
USER_ALIAS = Contract(
    name="user_alias", fields=(Field("name", "string", alias="username", serialization_alias="username"),)
)
NUMBERS = Contract(name="numbers", fields=(Field("favorite_numbers", ListOf("bigint")),))


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "signup_payloads"))


def validated(spark: SparkSession, data_dir: str, contract: Contract = models.USER, **kw) -> DataFrame:
    """Sign-ups validated against ``contract``, with the message columns kept."""
    return validate_json(payloads(spark, data_dir), "payload", contract, keep=KEEP, **kw)


def _errors() -> Column:
    return E.error_strings(F.col(ERRORS))


def _valid() -> Column:
    return F.size(F.col(ERRORS)) == 0


def _first_code() -> Column:
    return F.try_element_at(F.col(ERRORS), F.lit(1))["code"]


# ---------------------------------------------------------------- validation


def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields, validity and sorted ``loc:code`` errors of every payload."""
    v = validated(spark, data_dir)
    return v.select("payload_id", *USER_FIELDS, _valid().alias("valid"), _errors().alias("errors"))


def extra_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`validate_signups` over parseable payloads; undeclared keys play no part."""
    v = validated(spark, data_dir, only_parsed=True)
    return v.select("payload_id", *USER_FIELDS, _valid().alias("valid"), _errors().alias("errors"))


def extra_forbid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys are errors: their sorted names, and overall validity."""
    v = validated(spark, data_dir, models.USER.with_options(extra="forbid"), only_parsed=True)
    extra = F.array_sort(F.transform(F.filter(F.col(ERRORS), lambda e: e["code"] == "extra"), lambda e: e["loc"]))
    return v.select("payload_id", extra.alias("extra_keys"), _valid().alias("valid"))


def extra_allow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared keys kept as a map of key to text; validity as without them."""
    v = validated(spark, data_dir, models.USER.with_options(extra="allow"), only_parsed=True)
    return v.select("payload_id", F.col(EXTRA).alias("extra"), _valid().alias("valid"))


def coerce_lax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lax conversion of age, height, is_active and balance; failures as codes."""
    v = validated(spark, data_dir, COERCE, only_parsed=True)
    return v.select("payload_id", "age", "height", "is_active", "balance", _errors().alias("errors"))


def coerce_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict conversion: only values already of the declared kind are accepted."""
    v = validated(spark, data_dir, COERCE, strict=True, only_parsed=True)
    return v.select("payload_id", "age", "height", "is_active", "balance", _errors().alias("errors"))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of required fields whose key is absent, in ascending order."""
    p = parse_payloads(payloads(spark, data_dir), "payload", ["payload_id"], only_parsed=True)
    missing = [F.when(~key_present(F.col(OBJ), k), F.array(F.lit(k))).otherwise(F.array().cast("array<string>")) for k in REQUIRED]
    return p.select("payload_id", F.array_sort(F.concat(*missing)).alias("missing"))


def fields_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract fields each payload supplied, in declared order, null values included."""
    p = parse_payloads(payloads(spark, data_dir), "payload", ["payload_id"], only_parsed=True)
    parts = [
        F.when(key_present(F.col(OBJ), k), F.array(F.lit(k))).otherwise(F.array().cast("array<string>"))
        for k in USER_FIELDS
    ]
    return p.select("payload_id", F.concat(*parts).alias("fields_set"))


def optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required username; optional, nullable email and birth year."""
    v = validated(spark, data_dir, OPTIONAL, only_parsed=True)
    return v.select("payload_id", "username", "email", "birth_year", _errors().alias("errors"))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_active defaults to true when missing; an explicit null stays an error."""
    v = validated(spark, data_dir, ACTIVE_DEFAULT, only_parsed=True)
    defaulted = ~F.array_contains(F.col(FIELDS_SET), "is_active")
    return v.select("payload_id", "is_active", defaulted.alias("defaulted"), _first_code().alias("error"))


def generate_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated defaults: a repeatable 32-hex id per payload, and the list [0]."""
    v = validated(spark, data_dir, GENERATED, only_parsed=True)
    generated = ~F.array_contains(F.col(FIELDS_SET), "signup_id")
    return v.select("payload_id", "signup_id", generated.alias("generated"), "favorite_numbers")


def input_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field ``name`` read from the input key ``full_name``."""
    v = validated(spark, data_dir, FULL_NAME, only_parsed=True)
    return v.select("payload_id", "name", _first_code().alias("error"))


def validate_scalar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each favorite_numbers element converted to bigint, with indexed errors."""
    v = validated(spark, data_dir, NUMBERS, only_parsed=True)
    return v.select("payload_id", "favorite_numbers", F.array_sort(_errors()).alias("errors"))


def record_rule_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records carrying a password or card_number key are rejected, values unseen."""
    p = parse_payloads(payloads(spark, data_dir), "payload", ["payload_id"], only_parsed=True)
    err = before_rules(Source(variant=F.col(OBJ)), models.OWNER_RECORD_RULES)
    return p.select("payload_id", err.isNotNull().alias("rejected"), err["msg"].alias("message"))


def record_rule_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner records: before-rule, field checks, then the after-rule on valid rows."""
    v = validated(spark, data_dir, models.OWNER_RECORD_RULES, only_parsed=True)
    rule = F.filter(F.col(ERRORS), lambda e: e["code"] == "rule")
    return v.select(
        "payload_id",
        _valid().alias("valid"),
        _errors().alias("errors"),
        F.try_element_at(rule, F.lit(1))["msg"].alias("rule_message"),
    )


# ---------------------------------------------------------------- output


def write_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Write the valid records' JSON lines, and a table of them beside their typed values; returns the table's path."""
    out_dir = out_dir or run_dir(spark, "signup_dump_json")
    v = keep_rows(validated(spark, data_dir), _valid())
    docs = dump.dump_json(v, models.USER, keep=["payload_id"] + USER_FIELDS)
    table = os.path.join(out_dir, "table")
    docs.write.mode("overwrite").parquet(table)
    spark.read.parquet(table).select("json").write.mode("overwrite").text(os.path.join(out_dir, "lines"))
    return table


def dump_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One compact JSON document per valid record, fields in declared order."""
    return spark.read.parquet(write_documents(spark, data_dir)).select("payload_id", "json")


def dump_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump valid records to JSON, validate the documents again, compare the values.

    The documents are read back from storage, so the second validation sees
    exactly what was written.
    """
    docs = spark.read.parquet(write_documents(spark, data_dir))
    docs = docs.select("payload_id", *[F.col(c).alias(f"first_{c}") for c in USER_FIELDS], "json")
    again = validate_json(docs, "json", models.USER, keep=["payload_id"] + [f"first_{c}" for c in USER_FIELDS])
    same = _valid()
    for c in USER_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"first_{c}"))
    return again.select("payload_id", same.alias("same"))


def dump_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field ``name`` read from ``username``, dumped under both names."""
    v = keep_rows(validated(spark, data_dir, USER_ALIAS, only_parsed=True), _valid())
    by_alias = dump.dump_json(v, USER_ALIAS, keep=["payload_id", "name"], by_alias=True).withColumnRenamed("json", "by_alias")
    return dump.dump_json(by_alias, USER_ALIAS, keep=["payload_id", "by_alias"]).withColumnRenamed("json", "by_name")


# ---------------------------------------------------------------- ingest


def ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Validate every payload; write clean, quarantine and error-row tables.

    Validation runs once: its result is written partitioned by validity and
    both halves, plus the error rows, are read back from that table. The
    quarantine half keeps only the message key, arrival time and errors, so
    no secret value is ever copied. Returns the written tables.
    """
    out_dir = out_dir or run_dir(spark, "signup_json_ingest")
    v = validated(spark, data_dir)
    clean_cols = KEEP + USER_FIELDS
    written = report.split_write(
        v.select(*clean_cols, ERRORS), os.path.join(out_dir, "validated"), quarantine_cols=["payload_id", "received_at"]
    )
    quarantine = written.where(~F.col(report.VALID)).drop(report.VALID)
    errors_path = os.path.join(out_dir, "error_rows")
    errors = report.error_rows(quarantine, ["payload_id", "received_at"])
    errors.write.mode("overwrite").parquet(errors_path)
    return {
        "clean": written.where(report.VALID).drop(report.VALID),
        "quarantine": quarantine,
        "errors": spark.read.schema(errors.schema).parquet(errors_path),
    }


def signup_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of :func:`ingest`: typed rows with no error, repeats kept."""
    paths = ingest(spark, data_dir)
    return paths["clean"].select(
        "payload_id", "received_at", "source", "account_ref", *USER_FIELDS
    )


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per error: payload key, arrival time, path, code and message."""
    return report.error_rows(validated(spark, data_dir), ["payload_id", "received_at"])


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per source, path (list indexes as ``*``) and code."""
    return report.violation_summary(validated(spark, data_dir), ["source"], "payload_id")


def quarantine_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and quarantined payloads per day of arrival and source."""
    v = validated(spark, data_dir)
    g = v.groupBy(F.to_date("received_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_valid()).alias("n_clean"),
    )
    return g.select(
        "day",
        "source",
        "n_rows",
        "n_clean",
        (F.col("n_rows") - F.col("n_clean")).alias("n_quarantined"),
        ((F.col("n_rows") - F.col("n_clean")) / F.col("n_rows")).alias("quarantine_rate"),
    )


def sensitive_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads carrying password or card_number keys per source and day; values unread."""
    p = parse_payloads(payloads(spark, data_dir), "payload", ["source", "received_at"])
    pw = key_present(F.col(OBJ), "password")
    card = key_present(F.col(OBJ), "card_number")
    return p.groupBy("source", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(pw, F.lit(False))).alias("n_password"),
        F.count_if(F.coalesce(card, F.lit(False))).alias("n_card_number"),
        F.count_if(F.coalesce(pw | card, F.lit(False))).alias("n_either"),
    )


# ---------------------------------------------------------------- profiles


def contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract field, the JSON kinds found in parseable payloads, with counts."""
    p = parse_payloads(payloads(spark, data_dir), "payload", [], only_parsed=True)
    kinds = []
    for k in USER_FIELDS:
        v = F.try_variant_get(F.col(OBJ), variant_path(k), "variant")
        kind = F.coalesce(kind_of(F.schema_of_variant(v)), F.lit("missing"))
        kinds.append(F.struct(F.lit(k).alias("field"), kind.alias("kind")))
    counts = p.select(F.inline(F.array(*kinds))).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n_rows"))
    declared = F.create_map(*[x for f in models.USER.fields for x in (F.lit(f.name), F.lit(type_name(f.type)))])
    required = F.create_map(*[x for f in models.USER.fields for x in (F.lit(f.name), F.lit(f.required))])
    return counts.select(
        "field", "kind", declared[F.col("field")].alias("declared_type"), required[F.col("field")].alias("required"), "n_rows"
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values lax mode accepts only by converting them (strict mode rejects), per source and field."""
    p = parse_payloads(payloads(spark, data_dir), "payload", ["source"], only_parsed=True)
    fields = [(f.name, f.type) for f in COERCE.fields]
    raw = p.select(
        "source",
        *[F.try_variant_get(F.col(OBJ), variant_path(n), "variant").alias(n) for n, _ in fields],
    )
    raw = raw.select("source", *[F.struct(F.col(n).alias("v"), F.schema_of_variant(n).alias("s")).alias(n) for n, _ in fields])
    texts, digits = {}, {}
    for n, t in fields:
        if isinstance(t, Decimal):
            for mode in ("lax", "strict"):
                text, accepted = decimal_from_variant(F.col(n)["v"], F.col(n)["s"], mode == "strict")
                texts |= {f"{n}_{mode}": text, f"{n}_{mode}_ok": accepted}
                digits |= {f"{n}_{mode}_{i}": part for i, part in enumerate(decimal_parts(F.col(f"{n}_{mode}")))}
    raw = raw.withColumns(texts).withColumns(digits)
    per_field = []
    for n, t in fields:
        v, s = F.col(n)["v"], F.col(n)["s"]
        present = v.isNotNull() & ~F.is_variant_null(v)
        if isinstance(t, Decimal):
            lax_code, strict_code = (
                settle_decimal(F.col(f"{n}_{mode}"), F.col(f"{n}_{mode}_ok"), [F.col(f"{n}_{mode}_{i}") for i in range(3)], t)[1]
                for mode in ("lax", "strict")
            )
        else:
            lax_code = F.when(from_variant(v, s, t, False).isNull(), "type")
            strict_code = F.when(from_variant(v, s, t, True).isNull(), "type")
        coerced = present & lax_code.isNull() & strict_code.isNotNull()
        per_field.append(F.struct(F.lit(n).alias("field"), present.alias("present"), coerced.alias("coerced")))
    flat = raw.select("source", F.inline(F.array(*per_field)))
    agg = flat.groupBy("source", "field").agg(
        F.count_if("present").alias("n_present"), F.count_if("coerced").alias("n_coerced")
    )
    return agg.where(F.col("n_present") > 0)


def _value_identity(v: Column) -> Column:
    """Kind plus compact JSON text (strings decoded), so 34 and "34" differ."""
    schema = F.schema_of_variant(v)
    text = F.when(schema == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    return F.concat(kind_of(schema), F.lit(":"), text)


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per contract field (HyperLogLog++, 1% standard error)."""
    p = parse_payloads(payloads(spark, data_dir), "payload", [], only_parsed=True)
    items = []
    for k in USER_FIELDS:
        v = F.try_variant_get(F.col(OBJ), variant_path(k), "variant")
        ident = F.when(v.isNotNull() & ~F.is_variant_null(v), _value_identity(v))
        items.append(F.struct(F.lit(k).alias("field"), ident.alias("ident")))
    flat = p.select(F.inline(F.array(*items)))
    return flat.groupBy("field").agg(
        F.approx_count_distinct("ident", 0.01).cast("double").alias("distinct_values"),
        F.count("ident").alias("n_present"),
    )


def approx_error_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per source and error code (HyperLogLog++)."""
    v = validated(spark, data_dir)
    codes = F.array_distinct(F.transform(F.col(ERRORS), lambda e: e["code"]))
    flat = v.select("source", "account_ref", F.explode(codes).alias("code"))
    agg = flat.groupBy("source", "code").agg(
        F.approx_count_distinct("account_ref", 0.01).cast("double").alias("n_accounts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("account_ref").alias("_with_account"),
    )
    return agg.where(F.col("_with_account") > 0).drop("_with_account")


def contract_tightening_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which now valid sign-ups would fail if the contract became strict or forbade undeclared keys, by cause.

    Both changes are judged on the parsed payload that the present contract has accepted.
    ``n_sole`` counts the rows that have no other cause under the same change.
    """
    parsed = parse_payloads(payloads(spark, data_dir), "payload", ["source", "account_ref"], only_parsed=True)
    now = keep_rows(validate_parsed(parsed, models.USER, keep=["source", "account_ref", OBJ]), _valid())
    tried = validate_parsed(now.select("source", "account_ref", OBJ), TIGHTENED, keep=["source", "account_ref"], strict=True)

    def causes(change: str, found: Column) -> Column:
        names = F.array_distinct(found)
        return F.transform(names, lambda c: F.struct(F.lit(change).alias("change"), c.alias("cause"), (F.size(names) == 1).alias("sole")))

    undeclared = F.transform(F.filter(ERRORS, lambda e: e["code"] == "extra"), lambda e: e["loc"])
    converted = F.transform(F.filter(ERRORS, lambda e: e["code"] != "extra"), lambda e: F.substring_index(e["loc"], ".", 1))
    rows = tried.select("source", "account_ref", F.inline(F.concat(causes("strict", converted), causes("forbid", undeclared))))
    return rows.groupBy("source", "change", "cause").agg(
        F.count("*").alias("n_rows"), F.count_if("sole").alias("n_sole"), F.countDistinct("account_ref").alias("n_accounts")
    )


def rejected_account_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with rejected sign-ups: when, the latest errors, and when a later valid one resolved it.

    An account may send a large part of all sign-ups. Its rows are reduced in every task
    before they meet, first by instant and then by account.
    """
    v = keep_rows(validated(spark, data_dir), F.col("account_ref").isNotNull())
    path = run_dir(spark, "rejected_account_followup")
    v.select("account_ref", "payload_id", "received_at", _errors().alias("errors")).write.parquet(os.path.join(path, "judged"))
    judged = spark.read.parquet(os.path.join(path, "judged"))
    rejected, valid = judged.where(F.size("errors") > 0), judged.where(F.size("errors") == 0)
    instants = rejected.groupBy("account_ref", "received_at").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors")))).alias("errors"))
    latest = instants.groupBy("account_ref").agg(
        F.min("received_at").alias("first_rejected_at"), F.max("received_at").alias("last_rejected_at"), F.max_by("errors", "received_at").alias("last_errors")
    )
    counts = rejected.groupBy("account_ref").agg(F.countDistinct("payload_id").alias("n_rejected"))
    received = valid.groupBy("account_ref").agg(F.count("*").alias("n_valid"))
    latest.join(counts, "account_ref").join(received, "account_ref", "left").write.parquet(os.path.join(path, "accounts"))
    accounts = spark.read.parquet(os.path.join(path, "accounts"))
    since = join_by_key(valid.select("account_ref", "received_at"), accounts.select("account_ref", "last_rejected_at", "n_valid"), "account_ref", "n_valid")
    resolved = since.where("received_at > last_rejected_at").groupBy("account_ref").agg(F.min("received_at").alias("resolved_at"))
    return accounts.join(resolved, "account_ref", "left").select(
        "account_ref", "n_rejected", "first_rejected_at", "last_rejected_at", "last_errors", "resolved_at"
    )


# ---------------------------------------------------------------- current state


def account_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean payload per account, merged into a current-state table.

    The merge keeps the greatest (sent_at, received_at, payload_id) per account,
    so the order of merges and repeated merges do not change the table.
    """
    v = validated(spark, data_dir)
    clean = keep_rows(v, _valid() & F.col("account_ref").isNotNull()).select(
        "account_ref", "payload_id", "sent_at", "received_at", *USER_FIELDS
    )
    table = merge.CurrentTable(
        spark,
        run_dir(spark, "account_current"),
        key="account_ref",
        order=["sent_at_known", "sent_at", "received_at", "payload_id"],
        member="payload_id",
        count_name="n_valid_payloads",
    )
    clean = clean.withColumn("sent_at_known", F.col("sent_at").isNotNull())
    table.merge(clean)
    state = table.read()
    return state.select("account_ref", "payload_id", "sent_at", *USER_FIELDS, "n_valid_payloads")


# ---------------------------------------------------------------- lateness


def late_signup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads received more than 24 hours after they were sent, per source and day, and how many are invalid."""
    late = payloads(spark, data_dir).where(F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 24 HOURS"))
    v = validate_json(late, "payload", models.USER, keep=["source", "received_at"])
    v = v.select("source", F.to_date("received_at").alias("day"), (F.size(ERRORS) > 0).alias("invalid"))
    return v.groupBy("source", "day").agg(F.count(F.lit(1)).alias("n_late"), F.count_if("invalid").alias("n_invalid"))
