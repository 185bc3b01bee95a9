"""Jobs over the typed member export (``member_records``).

The export is typed, so nothing is missing: a SQL NULL is an explicit null.
Field checks are single narrow scans; the current-state merge is one
aggregation keyed by member with partial aggregation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordguard import models
from recordguard.contract import Contract, Field
from recordguard.functions import checks
from recordguard.functions import errors as E
from recordguard.operators import dump, merge, report
from recordguard.operators.rules import owner_name_rule, python_rule as make_python_rule
from recordguard.operators.validate import ERRORS, validate_table
from recordguard.sources.tables import read_table
from recordguard.storage import run_dir, spread

AS_OF_YEAR = 2026  # ages are counted as of 2026-05-01; only the year matters
KEYS = ["member_id", "updated_at"]
RANGES = Contract(
    name="member_ranges",
    fields=(
        Field("age", "bigint", gt=0, le=120, nullable=True),
        Field("height", "double", gt=0.0, nullable=True),
    ),
)


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "member_records"))


def _username() -> Column:
    return F.col("username")


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """0 < age <= 120 and height > 0 (NaN fails); nulls are not range-checked."""
    v = validate_table(members(spark, data_dir), RANGES, keep=KEYS)
    return v.select(*KEYS, E.error_strings(F.col(ERRORS)).alias("errors"))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username length in code points, 3 to 10 inclusive."""
    m = members(spark, data_dir)
    n = F.char_length(_username())
    return m.select(*KEYS, n.alias("n_chars"), checks.length_code(n, min_length=3, max_length=10).alias("code"))


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username is one or more Unicode letters, digits or underscores, to the true end."""
    return members(spark, data_dir).select(*KEYS, checks.matches(_username(), r"^\w+$").alias("matches"))


def check_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance within 10 digits and 2 decimal places, never rounded."""
    parts = ["whole", "fraction", "exponent"]
    found = [c.alias(n) for n, c in zip(parts, checks.decimal_parts(F.col("balance").cast("string")))]
    m = members(spark, data_dir).select(*KEYS, "balance", *found)
    code = checks.decimal_code(*[F.col(n) for n in parts], 10, 2)
    staged = m.select(*KEYS, "balance", code.alias("code"))
    return staged.select(
        *KEYS, F.when(F.col("code").isNull(), F.col("balance").cast("decimal(10,2)")).alias("balance"), "code"
    )


def check_list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """favorite_numbers holds at least one element (null elements count)."""
    lst = F.col("favorite_numbers")
    n = F.when(lst.isNull(), F.lit(None)).otherwise(F.size(lst))
    code = F.when(lst.isNull(), F.lit("null")).when(F.size(lst) < 1, F.lit("min_length"))
    return members(spark, data_dir).select(*KEYS, n.cast("int").alias("n_elements"), code.alias("code"))


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail format check; the domain of a passing address is lower-cased."""
    e = F.col("email")
    m = members(spark, data_dir).select(*KEYS, "email", checks.email_ok(e).alias("ok"))
    return m.select(*KEYS, "ok", F.when(F.col("ok"), checks.email_normalise(e)).alias("normalised"))


def check_min_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members must be 18 or older, counted as the as-of year minus birth year."""
    ok = F.col("birth_year") <= AS_OF_YEAR - 18  # no subtraction that an extreme year could overflow
    return members(spark, data_dir).select(
        *KEYS, ok.alias("ok"), F.when(~ok, F.lit(models.ADULT_MESSAGE)).alias("message")
    )


def computed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and birth year validated, with age computed on valid rows."""
    v = validate_table(members(spark, data_dir), models.person_computed(AS_OF_YEAR), keep=KEYS)
    return v.select(*KEYS, "name", "birth_year", "age", (F.size(ERRORS) == 0).alias("valid"))


def python_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-written Python validator over full names: title case, or its error."""
    rule = make_python_rule(owner_name_rule)
    r = members(spark, data_dir).select(*KEYS, rule(F.col("full_name")).alias("r"))
    return r.select(*KEYS, F.col("r")["value"].alias("value"), F.col("r")["error"].alias("error"))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members checked against the user contract; ``sent_username`` and ``sent_email`` hold the input as it came."""
    rows = members(spark, data_dir).withColumns({"sent_username": F.col("username"), "sent_email": F.col("email")})
    v = validate_table(rows, models.USER, keep=[*KEYS, "birth_year", "sent_username", "sent_email"])
    valid = F.size(ERRORS) == 0
    return v.withColumn(
        "computed_age", F.when(valid, F.try_subtract(F.lit(AS_OF_YEAR).cast("long"), F.col("birth_year")))
    )


def member_import_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export against the user contract; write clean and quarantined members.

    One pass writes both halves (partitioned by validity); the result is read
    back from that table.
    """
    back = report.split_write(_validated(spark, data_dir), os.path.join(run_dir(spark, "member_import"), "validated"))
    return back.select(
        *KEYS, (F.size(ERRORS) == 0).alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"), "computed_age"
    )


def profile_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate members against the profile contract; write valid and quarantined profiles in one pass.

    Null counts as not supplied. Columns that the contract doesn't declare pass through.
    Returns the written table, whose columns keep the declared titles and descriptions.
    """
    rows = members(spark, data_dir)
    others = [c for c in rows.columns if c not in models.PROFILE.accepted_keys()]
    v = validate_table(rows, models.PROFILE, keep=others, null_as_missing=True)
    profiles = dump.dump_records(v, models.PROFILE, keep=[ERRORS, *others])
    return report.split_write(profiles, os.path.join(out_dir or run_dir(spark, "member_profile_import"), "profiles"))


def member_profile_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with their validity and errors, and the member's other columns."""
    written = profile_import(spark, data_dir)
    fields = [f.name for f in models.PROFILE.fields]
    others = [c for c in written.columns if c not in (*fields, ERRORS, report.VALID)]
    return written.select(*fields, (F.size(ERRORS) == 0).alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"), *others)


def member_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which validated fields changed from each version of a member to the next.

    Rows with the same member and time are copies of one version. A field that fails its
    checks is null, so going from one failing value to another is no change.
    """
    versions = _validated(spark, data_dir).select(*KEYS, *models.USER_FIELDS).dropDuplicates(KEYS)
    order = Window.partitionBy("member_id").orderBy("updated_at")
    before = F.lag(F.struct("updated_at", *models.USER_FIELDS)).over(order)
    paired = versions.withColumn("before", before).where(F.col("before").isNotNull())
    changed = [F.when(~F.col(f).eqNullSafe(F.col("before")[f]), F.lit(f)) for f in sorted(models.USER_FIELDS)]
    return paired.select(*KEYS, F.col("before.updated_at").alias("previous_updated_at"), F.array_compact(F.array(*changed)).alias("changed_fields"))


def member_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per member with its validation result, merged incrementally.

    Versions of one member with the same ``updated_at`` are copies, so the
    latest version is a total order per member and the merge is idempotent.
    """
    v = _validated(spark, data_dir)
    rows = v.select(
        "member_id",
        "updated_at",
        F.col("sent_username").alias("username"),
        F.col("sent_email").alias("email"),
        (F.size(ERRORS) == 0).alias("valid"),
        E.error_strings(F.col(ERRORS)).alias("errors"),
    )
    table = merge.CurrentTable(
        spark,
        run_dir(spark, "member_current"),
        key="member_id",
        order=["updated_at"],
        member="updated_at",
        count_name="n_versions",
    )
    table.merge(rows)
    cur = table.read()
    return cur.select("member_id", "updated_at", "n_versions", "username", "email", "valid", "errors")
