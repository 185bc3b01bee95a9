"""Typed-table validation over customer accounts.

Contract: ``c_acctbal`` a positive number (NaN fails), ``c_mktsegment`` a
string of at most 9 characters; SQL nulls are errors. The jobs show the three
ways a pipeline consumes a validation: per-row results, a clean/quarantine
split written in one pass, and a fail-fast gate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard import models
from recordguard.functions import errors as E
from recordguard.operators import report
from recordguard.operators.validate import ERRORS, validate_table
from recordguard.sources.tables import read_table
from recordguard.storage import run_dir

COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer")


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, validity and sorted ``field:code`` errors of every customer."""
    v = validate_table(customers(spark, data_dir), models.CUSTOMER, keep=["c_custkey"])
    return v.select("c_custkey", (F.size(ERRORS) == 0).alias("valid"), E.error_strings(F.col(ERRORS)).alias("errors"))


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined customers in one pass; report each row's side."""
    out = os.path.join(run_dir(spark, "customer_split"), "validated")
    v = validate_table(customers(spark, data_dir), models.CUSTOMER, keep=COLUMNS)
    back = report.split_write(v.select(*COLUMNS, ERRORS), out)
    side = F.when(F.col(report.VALID), F.lit("clean")).otherwise(F.lit("quarantine"))
    return back.select("c_custkey", side.alias("side"))


def enforce_customers(df: DataFrame) -> DataFrame:
    """``df`` unchanged when every row passes the customer contract; otherwise the job fails."""
    v = validate_table(df, models.CUSTOMER, keep=df.columns)
    return report.enforce(v.select(*df.columns, ERRORS))


def fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a positive balance and a short segment, passed through the gate."""
    c = customers(spark, data_dir)
    wanted = c.where((F.col("c_acctbal") > 0) & ~F.isnan("c_acctbal") & (F.char_length("c_mktsegment") <= 9))
    return enforce_customers(wanted)
