"""Data-quality reports over one shop load.

They read the annotated frames of :class:`~tessera.plans.shop_etl.ShopLoad`, so
the rules are evaluated once per load whatever the number of reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_missing
from tessera.operators.validation import TYPED, Contract, validate
from tessera.plans.shop_etl import CASCADED, SOURCES, ShopLoad
from tessera.sources.tables import SHOP_COLUMNS, SHOP_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def percent(part, whole) -> F.Column:
    """100 * part / whole rounded half-even to 2 places; 0.0 for an empty whole."""
    return F.coalesce(F.bround(F.try_divide(part * F.lit(100.0), whole), 2), F.lit(0.0))


def contract_cast(raw: DataFrame, contract: Contract) -> DataFrame:
    """Distinct raw rows typed by the contract; what is missing or does not type is null."""
    typed = validate(raw.distinct(), contract, unique=False)
    return typed.select(*[F.col(TYPED + f.name).cast(f.dtype).alias(f.name) for f in contract.fields])


def failure_cases(load: ShopLoad) -> DataFrame:
    """Every single rule failure of every validated row, with the failing value."""
    return _union([load.failures(s) for s in SOURCES])


def distinct_failures(load: ShopLoad) -> DataFrame:
    """Each distinct (source, column, check, failure_case) with its number of rows."""
    return (failure_cases(load).groupBy("source", "column", "check", "failure_case")
            .agg(F.count(F.lit(1)).alias("rows")))


def quality_summary(load: ShopLoad) -> DataFrame:
    """Rows in, clean, quarantined, clean percentage and batch verdict per source."""
    parts = []
    for s in SOURCES:
        agg = load.annotated(s).agg(F.count(F.lit(1)).alias("total"),
                                    F.count_if(F.col("valid")).alias("clean"))
        parts.append(agg.select(F.lit(s).alias("source"), "total", "clean"))
    return _union(parts).select(
        "source", "total", "clean", (F.col("total") - F.col("clean")).alias("quarantined"),
        percent(F.col("clean"), F.col("total")).alias("clean_pct"),
        (F.col("total") == F.col("clean")).alias("is_valid"))


def _null_counts(df: DataFrame, columns: list[str], missing) -> DataFrame:
    """One row per column: column, type, nulls, from one aggregate pass."""
    types = dict(df.dtypes)
    agg = df.agg(*[F.count_if(missing(F.col(c))).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(c).cast("bigint").alias("nulls"))
        for c in columns])).alias("s")).select("s.*")
    return stacked


def before_after_report(load: ShopLoad) -> DataFrame:
    """Type and null count of each contract column before and after validation."""
    parts = []
    for s in SOURCES:
        contract = load.contract(s)
        before = load.validated(s).drop("failed", "valid")
        if s == "customers":
            before = before.withColumnRenamed("record_id", "customer_id")
        cols = contract.field_names
        tokens = contract.missing_tokens
        b = _null_counts(before, cols, lambda c: is_missing(c.cast("string"), tokens)) \
            .select("column", F.col("type").alias("type_before"), F.col("nulls").alias("nulls_before"))
        after = load.clean(s)
        a = _null_counts(after, [c for c in cols if c in after.columns], lambda c: c.isNull()) \
            .select("column", F.col("type").alias("type_after"), F.col("nulls").alias("nulls_after"))
        parts.append(b.join(a, "column", "left").select(
            F.lit(s).alias("source"), "column", "type_before", "type_after", "nulls_before", "nulls_after",
            F.col("type_after").isNull().alias("dropped")))
    return _union(parts)


def fk_orphans(clean_orders: DataFrame, clean_customers: DataFrame,
               fk: str = "customer_id", parent_key: str = "customer_id") -> DataFrame:
    """Child rows whose non-null key is absent from the parent keys."""
    if fk not in clean_orders.columns:
        return clean_orders.select("order_id", F.lit(None).cast("bigint").alias(fk)).limit(0)
    parents = clean_customers.select(F.col(parent_key).alias(fk)).distinct()
    return clean_orders.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti").select("order_id", fk)


def quarantine_triage(load: ShopLoad) -> DataFrame:
    """Rejected payments with a present, allowed method and a usable amount."""
    v = load.validated("payments")
    bad_cols = F.exists("failed", lambda code: code.startswith("payment_method:") | code.startswith("amount:"))
    return v.where(~F.col("valid") & ~bad_cols).select(*SHOP_COLUMNS["payments"], "failed")


def dedup_exact_rows(raw_events: DataFrame) -> DataFrame:
    """Distinct rows of the raw event source with their number of copies."""
    return raw_events.groupBy(*raw_events.columns).agg(F.count(F.lit(1)).alias("copies"))


def etl_summary(load: ShopLoad) -> DataFrame:
    """Per source: rows read, distinct rows, clean rows after the cascade,
    quarantined rows (validation and cascade), cascade rejects and clean share."""
    parts = []
    for s in SOURCES:
        received = load.raw[s] if s in load.raw else load.annotated(s).limit(0)
        read = received.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("source", F.lit(s))
        ann = (load.annotated(s).agg(F.count(F.lit(1)).alias("rows_distinct"),
                                     F.count_if(F.col("valid")).alias("_valid"))
               .withColumn("source", F.lit(s)))
        if s in CASCADED:
            fk = load.cascaded(s).agg(F.count_if(F.col("fk_violation_reason").isNotNull()).alias("fk_rejected"))
            row = read.join(ann, "source").join(fk.withColumn("source", F.lit(s)), "source")
        else:
            row = read.join(ann, "source").withColumn("fk_rejected", F.lit(0).cast("bigint"))
        parts.append(row)
    return _union(parts).select(
        "source", "rows_read", "rows_distinct",
        (F.col("_valid") - F.col("fk_rejected")).alias("clean_rows"),
        (F.col("rows_distinct") - F.col("_valid") + F.col("fk_rejected")).alias("quarantined_rows"),
        "fk_rejected",
        percent(F.col("_valid") - F.col("fk_rejected"), F.col("rows_distinct")).alias("clean_pct"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

DEDUP_EXACT_ROWS_SQL = """
SELECT event_id, customer_id, event_type, event_timestamp, product_id, count(*) AS copies
FROM shop_events GROUP BY ALL
"""


def _null_census_sql() -> str:
    """Reference SQL for the null census, one SELECT per column of the five sources."""
    from tessera.functions.text import WHITESPACE

    token_sources = {"shop_customers", "shop_payments", "shop_products"}
    tokens = "'N/A', 'NA', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'"
    parts = []
    for source, table in SHOP_TABLES.items():
        for c in SHOP_COLUMNS[source]:
            stripped = f"trim({c}, '{WHITESPACE}')"
            missing = f"{c} IS NULL OR {stripped} = ''"
            if table in token_sources:
                missing += f" OR {stripped} IN ({tokens})"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({c}) AS nulls, count_if({missing}) AS missing FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_CENSUS_SQL = _null_census_sql()
