"""Analyses of clean shop rows: purchase funnel, payment reconciliation, sales of relisted products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import fold_homoglyphs, strip_whitespace


def purchase_funnel(events: DataFrame) -> DataFrame:
    """product_id, viewers, carted, buyers: customers who viewed, then put in the cart, then bought.

    Each step counts at or after the one before it. Events are reduced to one row per
    product and customer before products are counted.
    """
    pair = ["product_id", "customer_id"]
    kind, at = F.col("event_type"), F.col("event_timestamp")
    steps = events.where(F.col("product_id").isNotNull()).select(*pair, "event_type", "event_timestamp")
    viewed = (steps.where(kind.isin("view", "purchase")).groupBy(*pair)
              .agg(F.min(F.when(kind == "view", at)).alias("viewed"), F.max(F.when(kind == "purchase", at)).alias("bought"))
              .where(F.col("viewed").isNotNull()))
    carts = steps.where(kind == "add_to_cart").select(*pair, at.alias("at")).distinct()
    carted = (viewed.join(carts, pair).where(F.col("at") >= F.col("viewed"))
              .groupBy(*pair).agg(F.min("at").alias("carted")))
    return viewed.join(carted, pair, "left").groupBy("product_id").agg(
        F.count("customer_id").alias("viewers"), F.count("carted").alias("carted"),
        F.count(F.when(F.col("bought") >= F.col("carted"), 1)).alias("buyers"))


def _money(amount: Column) -> Column:
    return amount.cast("decimal(28,6)")


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What every order costs, what was paid in its currency, and whether the two agree to a cent.

    Returns order_id, status, currency, due, paid, payments, other_currency, state.
    Payments in another currency are counted, not converted.
    """
    sums = payments.groupBy("order_id", F.col("currency").alias("_in")).agg(
        F.sum(_money(F.col("amount"))).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    same = F.col("currency").eqNullSafe(F.col("_in"))
    due = F.round(F.col("quantity") * _money(F.col("unit_price")), 2)
    per_order = (orders.select("order_id", "status", "currency", due.alias("due")).join(sums, "order_id", "left")
                 .groupBy("order_id", "status", "currency", "due")
                 .agg(F.round(F.coalesce(F.sum(F.when(same, F.col("_sum"))), F.lit(0)), 2).alias("paid"),
                      F.coalesce(F.sum(F.when(same, F.col("_n"))), F.lit(0)).alias("payments"),
                      F.coalesce(F.sum(F.when(~same, F.col("_n"))), F.lit(0)).alias("other_currency")))
    state = (F.when(F.abs(F.col("due") - F.col("paid")) <= F.lit("0.01").cast("decimal(3,2)"), "paid")
             .when(F.col("paid") == 0, "unpaid").when(F.col("paid") < F.col("due"), "underpaid").otherwise("overpaid"))
    return per_order.select("order_id", "status", "currency", F.col("due").cast("double").alias("due"),
                            F.col("paid").cast("double").alias("paid"), "payments", "other_currency",
                            state.alias("state"))


def relisted_product_sales(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per product and over all listings of the same item.

    Listings are one item if their category is equal and their name is too, look-alike
    letters and outer white space aside. Returns product_id, item_id (smallest
    product_id), listings, units_sold, item_units_sold.
    """
    sold = orders.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold"))
    rows = (products.select("product_id", "category", strip_whitespace(fold_homoglyphs("product_name")).alias("name"))
            .join(sold, "product_id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0))))
    item = Window.partitionBy("category", "name")
    return rows.select("product_id", F.min("product_id").over(item).alias("item_id"),
                       F.count(F.lit(1)).over(item).alias("listings"), "units_sold",
                       F.sum("units_sold").over(item).alias("item_units_sold"))
