"""Readers for the raw input tables, each with a declared schema.

A declared schema spares Spark from reading file footers to infer one, and fixes the
columns and types a job sees: a column that a file lacks is read as null, one of another
type fails at read time. Parquet scans push column pruning and filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "signup_payloads": "payload_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz, "
    "source string, account_ref string, payload string",
    "restaurant_listings": "listing_id bigint, submitted_at timestamp_ntz, name string, location string, "
    "owner struct<name:string,email:string>, "
    "address struct<street:string,city:string,state:string,zip_code:string>, "
    "employees array<struct<name:string,position:string,email:string>>, "
    "number_of_seats bigint, delivery boolean, website string",
    "menu_entries": "entry_id bigint, listing_id bigint, position int, name string, price double, "
    "ingredients array<string>, loaded_at timestamp_ntz",
    "member_records": "member_id bigint, updated_at timestamp_ntz, username string, full_name string, "
    "email string, age bigint, height double, is_active boolean, balance decimal(20,3), "
    "favorite_numbers array<bigint>, friends array<bigint>, birth_year bigint",
    "services": "service_id bigint, service_name string, env_prefix string, owner_team string, "
    "created_at timestamp_ntz",
    "listing_messages": "message_id bigint, received_at timestamp_ntz, partner string, payload string",
    "env_files": "file_id bigint, service_id bigint, source_rank int, path string, encoding string, "
    "content binary, modified_at timestamp_ntz",
    "setting_pairs": "service_id bigint, source_rank int, line int, key string, value string, "
    "captured_at timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
