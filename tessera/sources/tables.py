"""Parquet tables by name inside a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The shop sources as stored tables: every field still raw text.
SHOP_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "payments": "shop_payments",
    "events": "shop_events",
}

SHOP_COLUMNS = {
    "customers": ["customer_id", "full_name", "email", "phone", "city", "created_at"],
    "products": ["product_id", "product_name", "category", "price", "currency", "is_active"],
    "orders": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "currency",
               "order_timestamp", "status"],
    "payments": ["payment_id", "order_id", "payment_method", "amount", "currency", "payment_timestamp"],
    "events": ["event_id", "customer_id", "event_type", "event_timestamp", "product_id"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five raw shop sources stored as Parquet, keyed by source name.

    A column that a table lacks stays absent; its contract then quarantines every row.
    """
    tables = {src: read_table(spark, data_dir, table) for src, table in SHOP_TABLES.items()}
    return {src: t.select(*[c for c in SHOP_COLUMNS[src] if c in t.columns]) for src, t in tables.items()}


def table_state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short text that changes whenever a file of the named tables is added, replaced or removed.

    Only names, sizes and times of the files are read, not their content.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select("path", "length", "modificationTime"))
    found = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return "-".join(str(x) for x in found)


def union(frames: list[DataFrame]) -> DataFrame:
    """All rows of frames with the same columns."""
    return reduce(DataFrame.unionByName, frames)
