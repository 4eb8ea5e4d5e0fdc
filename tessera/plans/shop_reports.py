"""Business questions answered from the star schema.

Amounts of every status and currency add as plain numbers, as the reports were
specified; callers that want one currency filter ``fact_orders`` first. Top-k
reports break ties on the natural key so results are deterministic; Spark plans
``orderBy(...).limit(k)`` as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.profiling import exact_quantiles
from tessera.session import stored


def top_customers(fact_orders: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest summed order amount."""
    spend = fact_orders.groupBy("customer_key").agg(F.sum("total_amount").alias("buy_sum"))
    return (spend.join(dim_customer.select("customer_key", "customer_id", "full_name"), "customer_key")
            .orderBy(F.col("buy_sum").desc(), F.col("customer_id").asc()).limit(k)
            .select("customer_id", "full_name", "buy_sum"))


def monthly_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar month through the date dimension, sorted by year and month."""
    per_day = fact_orders.groupBy("order_date_key").agg(F.sum("total_amount").alias("revenue"))
    return (per_day.join(dim_date.select("date_key", "year", "month"),
                         per_day["order_date_key"] == dim_date["date_key"])
            .groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))
            .orderBy("year", "month"))


def popular_products(fact_orders: DataFrame, dim_product: DataFrame, k: int = 15) -> DataFrame:
    """The k products with the most units sold."""
    units = fact_orders.groupBy("product_key").agg(F.sum("quantity").alias("units_sold"))
    return (units.join(dim_product.select("product_key", "product_id", "product_name"), "product_key")
            .orderBy(F.col("units_sold").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", "product_name", F.col("units_sold").cast("bigint").alias("units_sold")))


def last_activity(fact_orders: DataFrame, dim_customer: DataFrame, dim_date: DataFrame,
                  k: int = 5) -> DataFrame:
    """The k customers with the most orders and the date of each one's latest order."""
    per = fact_orders.groupBy("customer_key").agg(F.count(F.lit(1)).alias("total_orders"),
                                                  F.max("order_date_key").alias("_last_key"))
    dates = dim_date.select(F.col("date_key").alias("_last_key"), F.col("full_date").alias("last_order_date"))
    return (per.join(dim_customer.select("customer_key", "customer_id", "full_name"), "customer_key")
            .orderBy(F.col("total_orders").desc(), F.col("customer_id").asc()).limit(k)
            .join(dates, "_last_key", "left")
            .orderBy(F.col("total_orders").desc(), F.col("customer_id").asc())
            .select("customer_id", "full_name", "total_orders", "last_order_date"))


def customers_without_orders(dim_customer: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Customers whose key occurs in no order fact (NOT EXISTS semantics)."""
    return (dim_customer.select("customer_key", "full_name")
            .join(fact_orders.select("customer_key").where(F.col("customer_key").isNotNull()),
                  "customer_key", "left_anti"))


def customers_without_orders_not_in(dim_customer: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """The same list under SQL NOT IN: one null key among the facts empties the result.

    The null test is an uncorrelated EXISTS, which Spark runs as a one-row
    scalar subquery, so no nested-loop join is planned whatever the size of
    the facts.
    """
    has_null_key = fact_orders.where(F.col("customer_key").isNull()).exists()
    return customers_without_orders(dim_customer, fact_orders).where(~has_null_key)


def revenue_series(fact_orders: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue per 'category|currency': series_id, ds (month start), y."""
    per_day = (fact_orders.groupBy("product_key", "currency", "order_date_key")
               .agg(F.sum("total_amount").alias("y")))
    joined = (per_day.join(dim_product.select("product_key", "category"), "product_key")
              .join(dim_date.select("date_key", "full_date"), per_day["order_date_key"] == dim_date["date_key"]))
    return (joined.groupBy(F.concat_ws("|", "category", "currency").alias("series_id"),
                           F.trunc("full_date", "month").alias("ds"))
            .agg(F.sum("y").alias("y")))


def _score(rows: DataFrame, column: str, count: int, groups: int = 5) -> Column:
    """1 to ``groups``: one more for each cut below the value, so that equal values score alike.

    ``count * i / groups`` values, rounded up, lie at or below cut ``i``.
    """
    if not count:
        return F.lit(1)
    places = [-(-count * i // groups) - 1 for i in range(1, groups)]
    cuts = exact_quantiles(rows, column, [(p + 0.5) / max(count - 1, 1) for p in places]).first()
    return sum((F.when(F.col(column) > cuts[f"_lo{i}"], 1).otherwise(0) for i in range(groups - 1)), F.lit(1))


def customer_rfm(fact_orders: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every customer with an order, scored from 1 to 5 by how recently, how often and for how much they ordered."""
    per = fact_orders.groupBy("customer_key").agg(
        F.max("order_date_key").alias("date_key"), F.count(F.lit(1)).alias("orders"),
        F.round(F.sum("total_amount"), 2).cast("double").alias("amount"))
    rows = stored(per.join(dim_customer.select("customer_key", "customer_id"), "customer_key")
                  .join(dim_date.select("date_key", F.col("full_date").alias("last_order_date")), "date_key", "left")
                  .withColumn("day", F.unix_date("last_order_date")), "customer-orders")
    count = rows.count()
    return rows.select("customer_id", "last_order_date", "orders", "amount",
                       _score(rows, "day", count).alias("recency"), _score(rows, "orders", count).alias("frequency"),
                       _score(rows, "amount", count).alias("monetary"))
