"""Star schema over the cascaded shop tables.

Five dimensions and three facts. Surrogate keys are dense integers in natural-key
order (:mod:`tessera.operators.keys`), so a rebuild gives the same keys whatever the
partitioning. Facts find the keys of their dimensions from the ranks of the natural ids,
not by a join with the dimension's rows. Calendar attributes are derived once per distinct
date rather than once per fact row; fact date and time keys are arithmetic on the
timestamp and need no join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import id_ranks, with_dense_key, with_rank
from tessera.plans.shop_etl import ShopLoad
from tessera.session import at_once
from tessera.sources.sinks import read_output

TABLES = ("dim_customer", "dim_product", "dim_order_status", "dim_date", "dim_time",
          "fact_orders", "fact_events", "fact_payments")


def date_key(ts: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """HHmmss as an integer; fractions of a second are dropped."""
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


class StarSchema:
    """The eight star tables of one :class:`ShopLoad`, as lazy DataFrames."""

    def __init__(self, load: ShopLoad):
        self.load = load
        self.as_of = F.lit(load.as_of).cast("timestamp_ntz")

    @cached_property
    def customer_ranks(self) -> DataFrame:
        return id_ranks(self.load.clean("customers"), "customer_id")

    @cached_property
    def product_ranks(self) -> DataFrame:
        return id_ranks(self.load.clean("products"), "product_id")

    @cached_property
    def dim_customer(self) -> DataFrame:
        clean = self.load.clean("customers")
        return (with_rank(clean, "customer_id", self.customer_ranks, "customer_key")
                .select("customer_key", "customer_id", "full_name", "email", "phone", "city",
                        "created_at", self.as_of.alias("loaded_at")))

    @cached_property
    def dim_product(self) -> DataFrame:
        clean = self.load.clean("products")
        return (with_rank(clean, "product_id", self.product_ranks, "product_key")
                .select("product_key", "product_id", "product_name", "category", "price", "currency",
                        F.col("is_active").cast("int").alias("is_active"),
                        self.as_of.alias("loaded_at")))

    @cached_property
    def dim_order_status(self) -> DataFrame:
        statuses = self.load.survivors("orders").select(F.col("status").alias("status_name")).distinct()
        return with_dense_key(statuses, ["status_name"], "status_key", num_partitions=1) \
            .select("status_key", "status_name")

    def _moments(self) -> DataFrame:
        ts = [self.load.survivors("events").select(F.col("event_timestamp").alias("ts")),
              self.load.survivors("orders").select(F.col("order_timestamp").alias("ts")),
              self.load.survivors("payments").select(F.col("payment_timestamp").alias("ts"))]
        return ts[0].unionByName(ts[1]).unionByName(ts[2]).where(F.col("ts").isNotNull())

    @cached_property
    def dim_date(self) -> DataFrame:
        dates = self._moments().select(F.to_date("ts").alias("full_date")).distinct()
        return dates.select(
            date_key(F.col("full_date")).alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.dayofmonth("full_date").alias("day"),
            F.date_format("full_date", "EEEE").alias("day_of_week"),
            F.when(F.dayofweek("full_date").isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"))

    @cached_property
    def dim_time(self) -> DataFrame:
        return (self._moments().select(time_key(F.col("ts")).alias("time_key")).distinct()
                .select("time_key",
                        (F.col("time_key") / 10000).cast("int").alias("hour"),
                        ((F.col("time_key") / 100).cast("int") % 100).cast("int").alias("minute"),
                        (F.col("time_key") % 100).cast("int").alias("second")))

    @cached_property
    def fact_orders(self) -> DataFrame:
        # Rows are cut to what the table holds before they are joined.
        orders = self.load.survivors("orders").where(F.col("order_timestamp").isNotNull()).select(
            "order_id", "customer_id", "product_id", "status", "quantity", "unit_price", "currency",
            date_key(F.col("order_timestamp")).alias("order_date_key"),
            time_key(F.col("order_timestamp")).alias("order_time_key"))
        f = with_rank(orders, "customer_id", self.customer_ranks, "customer_key").drop("customer_id")
        f = with_rank(f, "product_id", self.product_ranks, "product_key").drop("product_id")
        # Statuses of surviving orders come from the contract's allow-list, so this
        # dimension has at most six rows whatever the data size.
        status = self.dim_order_status.select(F.col("status_name").alias("_status"), "status_key")
        f = f.join(F.broadcast(status), f["status"] == status["_status"], "left").drop("_status", "status")
        f = with_rank(f, "order_id", id_ranks(orders, "order_id"), "order_key")
        return f.select(
            "order_key", "order_id", "customer_key", "product_key", "status_key", "quantity", "unit_price",
            (F.col("quantity") * F.col("unit_price")).alias("total_amount"), "currency",
            "order_date_key", "order_time_key")

    @cached_property
    def fact_events(self) -> DataFrame:
        events = self.load.survivors("events").where(F.col("event_timestamp").isNotNull()).select(
            "event_id", "customer_id", "product_id", "event_type",
            date_key(F.col("event_timestamp")).alias("event_date_key"),
            time_key(F.col("event_timestamp")).alias("event_time_key"))
        f = with_rank(events, "product_id", self.product_ranks, "product_key").drop("product_id")
        f = with_rank(f, "customer_id", self.customer_ranks, "customer_key").drop("customer_id")
        f = with_rank(f, "event_id", id_ranks(events, "event_id"), "event_key")
        return f.select("event_key", "event_id", "customer_key", "product_key", "event_type", "event_date_key",
                        "event_time_key")

    @cached_property
    def fact_payments(self) -> DataFrame:
        payments = self.load.survivors("payments").where(F.col("payment_timestamp").isNotNull()).select(
            "payment_id", "order_id", "payment_method", "amount", "currency",
            date_key(F.col("payment_timestamp")).alias("payment_date_key"),
            time_key(F.col("payment_timestamp")).alias("payment_time_key"))
        f = with_rank(payments, "payment_id", id_ranks(payments, "payment_id"), "payment_key")
        return f.select("payment_key", "payment_id", "order_id", "payment_method", "amount", "currency",
                        "payment_date_key", "payment_time_key")

    def tables(self) -> dict[str, DataFrame]:
        for ready in (TABLES[:5], TABLES[5:]):  # facts look up the dimensions
            at_once(lambda name: getattr(self, name), ready)
        return {name: getattr(self, name) for name in TABLES}


class StoredStar:
    """The star tables of a published run, by the names they have in :class:`StarSchema`."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark, self.root, self.run_id = spark, root, run_id

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_output(self.spark, self.root, name, self.run_id)
