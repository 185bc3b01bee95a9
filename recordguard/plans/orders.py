"""Parents assembled from child rows of a second table: orders with their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordguard.functions import errors as E
from recordguard.operators.nest import nest
from recordguard.sources.tables import read_table

LINE_FIELDS = ["l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"]
MIN_LINES = 2


def assemble_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its lines as a sorted list, then a list-length check (at least 2)."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", *LINE_FIELDS)
    nested = nest(orders, lines, "o_orderkey", "l_orderkey", "lines", element=LINE_FIELDS)
    n = F.size("lines")
    err = F.when(n < MIN_LINES, E.error("lines", "min_length", E.message("min_length", f"{MIN_LINES} items")))
    return nested.select(
        "o_orderkey", "lines", n.cast("int").alias("n_lines"), err.isNull().alias("valid")
    )
