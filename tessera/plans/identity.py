"""Entity resolution: id chains, look-alike names and groups of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import parse_long
from tessera.functions.text import fold_homoglyphs
from tessera.operators.components import connected_components
from tessera.operators.dedup import drop_exact_duplicates
from tessera.operators.keys import dense_codes


def id_chains(id_changes: DataFrame) -> DataFrame:
    """id, new_id: every id that appears, mapped to the smallest id of its connected group."""
    edges = id_changes.where(F.col("new_id").isNotNull()).select(F.col("id").alias("u"), F.col("new_id").alias("v"))
    vertices = (id_changes.select("id")
                .unionByName(id_changes.select(F.col("new_id").alias("id"))))
    return connected_components(edges, vertices).select("id", F.col("label").alias("new_id"))


def listens_by_resolved_user(listens: DataFrame, chains: DataFrame) -> DataFrame:
    """user_id (resolved), plays, songs, first_listen, last_listen.

    Plays are reduced to (user, song) counts before the id mapping is joined,
    so the join sees one row per listener and song instead of one per play.
    """
    plays = listens.select("listen_id", "user_id", "song_id", "listen_time").dropDuplicates(["listen_id"])
    per_user_song = plays.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("_plays"), F.min("listen_time").alias("_first"),
        F.max("listen_time").alias("_last"))
    mapping = chains.select(F.col("id").alias("user_id"), F.col("new_id").alias("_resolved"))
    resolved = (per_user_song.join(mapping, "user_id", "left")
                .withColumn("_user", F.coalesce("_resolved", "user_id")))
    return (resolved.groupBy(F.col("_user").alias("user_id")).agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.countDistinct("song_id").alias("songs"),
        F.min("_first").alias("first_listen"),
        F.max("_last").alias("last_listen")))


def listener_retention(listens: DataFrame, chains: DataFrame) -> DataFrame:
    """cohort, month_no, cohort_size, active, retention: how many new listeners of a month still play later.

    A listener whose id changed stays one listener. Plays are reduced to active months first.
    """
    months = listens.where(F.col("listen_time").isNotNull()).select(
        "user_id", F.trunc("listen_time", "month").alias("month")).distinct()
    mapping = chains.select(F.col("id").alias("user_id"), F.col("new_id").alias("_resolved"))
    active = (months.join(mapping, "user_id", "left")
              .select(F.coalesce("_resolved", "user_id").alias("user"), "month").distinct())
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user")))
    month_no = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).alias("month_no")
    counts = active.groupBy("cohort", month_no).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "month_no", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def fold_product_names(products: DataFrame) -> DataFrame:
    """raw_name, folded_name for every distinct non-null product name."""
    names = products.select(F.col("product_name").alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    return names.select("raw_name", fold_homoglyphs("raw_name").alias("folded_name"))


def homoglyph_groups(products: DataFrame) -> DataFrame:
    """product_id, name (folded), group_id: dense 0-based rank of the folded name."""
    rows = drop_exact_duplicates(products).select("product_id", fold_homoglyphs("product_name").alias("name"))
    codes = dense_codes(rows, "name", "group_id", start=0)
    return rows.join(codes, "name", "left").select("product_id", "name", "group_id")


def _shared_groups(rows: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Rows whose keys (null equal to null) several ids share: smallest id, id, number of ids, keys.

    One row per member, so the result grows with the input, not with the square of a group.
    """
    groups = rows.groupBy(*keys).agg(F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    r, g = rows.alias("r"), groups.where("group_size > 1").alias("g")
    return (r.join(g, [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys])
            .select("g.group_id", f"r.{id_col}", "g.group_size", *[f"r.{k}" for k in keys]))


def product_twin_groups(products: DataFrame) -> DataFrame:
    """group_id, product_id, group_size, product_name, category: products with the same name and category as stored."""
    rows = (drop_exact_duplicates(products)
            .select(parse_long("product_id").alias("product_id"), "product_name", "category")
            .where(F.col("product_id").isNotNull()).distinct())
    return _shared_groups(rows, "product_id", ["product_name", "category"])


def customer_duplicate_groups(clean_customers: DataFrame) -> DataFrame:
    """group_id, customer_id, group_size, full_name, city: clean customers equal on standardised name and city."""
    return _shared_groups(clean_customers.select("customer_id", "full_name", "city"), "customer_id",
                          ["full_name", "city"])


def customer_persons(clean_customers: DataFrame) -> DataFrame:
    """customer_id, person_id: customers who share an email, a phone, or both name and city are one person.

    Links carry over. Names are compared with look-alike letters folded, and a missing city
    equals a missing city. Everybody who shares a value is linked to the smallest id that has
    it, so a value shared by a million customers makes a million links, not a million pairs.
    """
    c = clean_customers.select("customer_id", "email", "phone", fold_homoglyphs("full_name").alias("name"), "city")
    edges = [_shared_groups(c.where(F.col(keys[0]).isNotNull()), "customer_id", keys)
             .select(F.col("group_id").alias("u"), F.col("customer_id").alias("v"))
             for keys in (["email"], ["phone"], ["name", "city"])]
    people = connected_components(edges[0].unionByName(edges[1]).unionByName(edges[2]),
                                  c.select(F.col("customer_id").alias("id")))
    return people.select(F.col("id").alias("customer_id"), F.col("label").alias("person_id"))


def person_records(clean_customers: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    """person_id, members, email, phone, orders: one merged record per person.

    Email and phone come from the person's smallest customer_id that has one.
    """
    def first_known(column: str) -> Column:
        known = F.when(F.col(column).isNotNull(), F.struct("customer_id", column))
        return F.min(known)[column].alias(column)

    placed = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (clean_customers.select("customer_id", "email", "phone").join(persons, "customer_id")
            .join(placed, "customer_id", "left").groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("members"), first_known("email"), first_known("phone"),
                 F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

FOLD_PRODUCT_NAMES_SQL = """
SELECT DISTINCT product_name AS raw_name,
       translate(product_name, 'аосерхуікТВНМАОСЕ', 'aocepxyikTBHMAOCE') AS folded_name
FROM shop_products WHERE product_name IS NOT NULL
"""

HOMOGLYPH_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_products),
f AS (SELECT product_id, translate(product_name, 'аосерхуікТВНМАОСЕ', 'aocepxyikTBHMAOCE') AS name FROM d),
g AS (SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS group_id
      FROM (SELECT DISTINCT name FROM f WHERE name IS NOT NULL))
SELECT f.product_id, f.name, g.group_id FROM f LEFT JOIN g USING (name)
"""

PRODUCT_TWIN_GROUPS_SQL = """
WITH t AS (SELECT DISTINCT
        CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id,
        product_name, category FROM shop_products),
g AS (SELECT min(product_id) OVER w AS group_id, product_id, count(*) OVER w AS group_size, product_name, category
      FROM t WHERE product_id IS NOT NULL WINDOW w AS (PARTITION BY product_name, category))
SELECT * FROM g WHERE group_size > 1
"""

ID_CHAINS_SQL = """
WITH RECURSIVE e AS (
    SELECT id AS a, new_id AS b FROM id_changes WHERE new_id IS NOT NULL
    UNION SELECT new_id, id FROM id_changes WHERE new_id IS NOT NULL),
v AS (SELECT id FROM id_changes UNION SELECT new_id FROM id_changes WHERE new_id IS NOT NULL),
r(id, lbl) AS (
    SELECT id, id FROM v
    UNION SELECT e.a, r.lbl FROM r JOIN e ON e.b = r.id WHERE r.lbl < e.a)
SELECT id, min(lbl) AS new_id FROM r GROUP BY id
"""
