"""Named jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet file per table) and returns a lazy DataFrame. They are
the entry points a scheduler calls; the logic lives in :mod:`tessera.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import standardize
from tessera.functions.parse import parse_timestamp
from tessera.operators import forecast as forecasting
from tessera.operators import profiling
from tessera.operators.dedup import drop_exact_duplicates
from tessera.plans import audience, charts, identity, music, quality, shop_analysis, shop_reports
from tessera.plans.shop_contracts import clock, products_contract
from tessera.plans.shop_etl import ShopLoad, standardize_customers
from tessera.plans.shop_publish import (cascade, ingest, load_summary, publish_quarantines, publish_shop_load,
                                        publish_tables, register_star_views)
from tessera.plans.warehouse import TABLES, StoredStar
from tessera.session import scratch_path, stored, warehouse_path
from tessera.streaming import events, listens
from tessera.sources.sinks import latest_run
from tessera.sources.tables import SHOP_COLUMNS, SHOP_TABLES, read_shop_tables, read_table, table_state


def shop_load(spark: SparkSession, data_dir: str, as_of: str | None = None, cache: bool = True) -> ShopLoad:
    """A new load over ``data_dir`` as it is now; ``as_of`` is the time of loading (default: now)."""
    return ShopLoad(read_shop_tables(spark, data_dir), as_of=as_of, cache=cache)


def _source_state(spark: SparkSession, data_dir: str, as_of: str | None) -> str:
    return f"{table_state(spark, data_dir, list(SHOP_TABLES.values()))} {as_of or clock()[:10]}"


def refreshed(spark: SparkSession, data_dir: str, as_of: str | None = None) -> str:
    """Load the sources into the warehouse; returns the run's id."""
    state = _source_state(spark, data_dir, as_of)
    return publish_shop_load(shop_load(spark, data_dir, as_of), warehouse_path(spark), state=state)


def loaded_star(spark: SparkSession, data_dir: str, as_of: str | None = None) -> StoredStar:
    """The star schema in the warehouse, loaded anew only if it doesn't show the sources as they are now.

    A run counts as current if no file of the sources has changed since and its load time
    is ``as_of``, or today where none is given.
    """
    root = warehouse_path(spark)
    run_id = latest_run(spark, root, TABLES[0], _source_state(spark, data_dir, as_of))
    return StoredStar(spark, root, run_id or refreshed(spark, data_dir, as_of))


# -- cleaning -------------------------------------------------------------

def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw event rows with the number of stored copies of each."""
    return quality.dedup_exact_rows(read_table(spark, data_dir, "shop_events"))


def standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw customer row in standard form."""
    return standardize_customers(read_table(spark, data_dir, "shop_customers"))


# -- validation and ingest ------------------------------------------------

def validate_source(source: str):
    def job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
        return shop_load(spark, data_dir, as_of, cache=False).validated(source)
    job.__doc__ = f"Rows of the {source} source annotated with their failed rules."
    job.__name__ = f"validate_{source}"
    return job


def ingest_source(source: str):
    def job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
        return ingest(shop_load(spark, data_dir, as_of), source, warehouse_path(spark))
    job.__doc__ = f"Load the {source} source: publish its quarantine and return its clean, typed rows."
    job.__name__ = f"ingest_{source}"
    return job


validate_customers = validate_source("customers")
validate_products = validate_source("products")
validate_orders = validate_source("orders")
validate_payments = validate_source("payments")
validate_events = validate_source("events")
ingest_customers = ingest_source("customers")
ingest_products = ingest_source("products")
ingest_orders = ingest_source("orders")
ingest_payments = ingest_source("payments")
ingest_events = ingest_source("events")


def fk_cascade(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Move orders, events and payments without a parent to quarantine; returns them with the reason."""
    return cascade(shop_load(spark, data_dir, as_of), warehouse_path(spark))


def fk_orphans(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean orders whose customer is not a clean customer."""
    load = shop_load(spark, data_dir, as_of)
    return quality.fk_orphans(load.clean("orders"), load.clean("customers"))


def failure_cases(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every rule failure of every validated shop row, with the failing value."""
    return quality.failure_cases(shop_load(spark, data_dir, as_of, cache=False))


def distinct_failures(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Distinct failure kinds per source with their frequency."""
    return quality.distinct_failures(shop_load(spark, data_dir, as_of, cache=False))


def quality_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Validation totals and verdict per shop source."""
    return quality.quality_summary(shop_load(spark, data_dir, as_of, cache=False))


def before_after_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Column types and null counts before and after validation."""
    return quality.before_after_report(shop_load(spark, data_dir, as_of))


def quarantine_tables(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publish the quarantines of the five sources; returns their rows with the reasons."""
    return publish_quarantines(shop_load(spark, data_dir, as_of), warehouse_path(spark))


def quarantine_triage(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rejected payments that have a method and a usable amount."""
    return quality.quarantine_triage(shop_load(spark, data_dir, as_of))


# -- star schema and reports ----------------------------------------------

def star_table(name: str):
    def job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
        return getattr(loaded_star(spark, data_dir, as_of), name)
    job.__doc__ = f"The {name} table of the shop star schema."
    job.__name__ = name
    return job


dim_customer = star_table("dim_customer")
dim_product = star_table("dim_product")
dim_order_status = star_table("dim_order_status")
dim_date = star_table("dim_date")
dim_time = star_table("dim_time")
fact_orders = star_table("fact_orders")
fact_events = star_table("fact_events")
fact_payments = star_table("fact_payments")


def top_customers(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Ten customers with the largest total order amount."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.top_customers(star.fact_orders, star.dim_customer)


def top_customers_end_to_end(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """From raw customers, products and orders to the ten largest spenders.

    Only the three sources it needs are read: validation, the customer and
    product checks of the cascade, then spend per surviving customer.
    """
    load = shop_load(spark, data_dir, as_of)
    load.prepare(("customers", "products", "orders"))
    orders = load.survivors("orders")
    spend = orders.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("buy_sum"))
    return (spend.join(load.clean("customers").select("customer_id", "full_name"), "customer_id")
            .orderBy(F.col("buy_sum").desc(), F.col("customer_id").asc()).limit(10)
            .select("customer_id", "full_name", "buy_sum"))


def monthly_revenue(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Order revenue per calendar month."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.monthly_revenue(star.fact_orders, star.dim_date)


def popular_products(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Fifteen products with the most units sold."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.popular_products(star.fact_orders, star.dim_product)


def last_activity(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Five customers with the most orders and their latest order date."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.last_activity(star.fact_orders, star.dim_customer, star.dim_date)


def customers_without_orders(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers with no order facts."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.customers_without_orders(star.dim_customer, star.fact_orders)


def customers_without_orders_not_in(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Customers with no order facts under SQL NOT IN semantics."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.customers_without_orders_not_in(star.dim_customer, star.fact_orders)


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Buying customers scored by how recently, how often and for how much they ordered."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.customer_rfm(star.fact_orders, star.dim_customer, star.dim_date)


def revenue_series(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Monthly revenue series per product category and currency."""
    star = loaded_star(spark, data_dir, as_of)
    return shop_reports.revenue_series(star.fact_orders, star.dim_product, star.dim_date)


# -- cleaning of single columns -------------------------------------------

def _distinct_raw(spark: SparkSession, data_dir: str, table: str, column: str, out: str) -> DataFrame:
    raw = read_table(spark, data_dir, table)
    return raw.select(F.col(column).alias(out)).where(F.col(out).isNotNull()).distinct()


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_phone, phone for every distinct raw customer phone."""
    d = _distinct_raw(spark, data_dir, "shop_customers", "phone", "raw_phone")
    return d.select("raw_phone", standardize.clean_phone("raw_phone").alias("phone"))


def clean_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_city, city for every distinct raw customer city."""
    d = _distinct_raw(spark, data_dir, "shop_customers", "city", "raw_city")
    return d.select("raw_city", standardize.clean_city("raw_city").alias("city"))


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_name, full_name for every distinct raw customer name."""
    d = _distinct_raw(spark, data_dir, "shop_customers", "full_name", "raw_name")
    return d.select("raw_name", standardize.clean_name("raw_name").alias("full_name"))


def clean_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_email, email for every distinct raw customer email."""
    d = _distinct_raw(spark, data_dir, "shop_customers", "email", "raw_email")
    return d.select("raw_email", standardize.clean_email("raw_email").alias("email"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_text, parsed for every distinct raw timestamp text of the shop sources."""
    parts = [_distinct_raw(spark, data_dir, t, c, "raw_text") for t, c in (
        ("shop_customers", "created_at"), ("shop_orders", "order_timestamp"),
        ("shop_payments", "payment_timestamp"), ("shop_events", "event_timestamp"))]
    texts = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()
    return texts.select("raw_text", parse_timestamp("raw_text").alias("parsed"))


def contract_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw products with every column typed by the product contract."""
    return quality.contract_cast(read_table(spark, data_dir, "shop_products"), products_contract())


def fold_homoglyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_name, folded_name for every distinct raw product name."""
    return identity.fold_product_names(read_table(spark, data_dir, "shop_products"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """song_id, duration_ms with missing durations set to the mean duration."""
    return music.impute_mean(read_table(spark, data_dir, "songs"))


# -- music ----------------------------------------------------------------

def _music(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listen_id of the play log."""
    (listens,) = _music(spark, data_dir, "listens")
    return music.distinct_plays(listens).select("listen_id", "user_id", "song_id", "listen_time", "region")


def monthly_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with a known song per calendar month."""
    (listens,) = _music(spark, data_dir, "listens")
    return music.monthly_listens(listens)


def genre_region_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per genre and region."""
    listens, songs, song_genres = _music(spark, data_dir, "listens", "songs", "song_genres")
    return music.genre_region_listens(listens, songs, song_genres)


def song_play_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every played song with its plays and percent rank."""
    (listens,) = _music(spark, data_dir, "listens")
    return music.song_play_percent_rank(listens)


def top_percentile_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist credited on the most top-20% songs."""
    listens, song_artists, artists = _music(spark, data_dir, "listens", "song_artists", "artists")
    return music.top_percentile_artist(listens, song_artists, artists)


def top_album_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album with the most plays of Rock songs."""
    t = _music(spark, data_dir, "listens", "songs", "albums", "artists", "song_genres")
    return music.top_album_in_genre(*t)


def top_collab_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album with the most collaboration songs."""
    t = _music(spark, data_dir, "song_artists", "songs", "albums", "artists")
    return music.top_collab_album(*t)


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of song duration and distinct plays."""
    songs, listens = _music(spark, data_dir, "songs", "listens")
    return music.duration_play_correlation(songs, listens)


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists whose audience overlaps most with that of each artist."""
    return audience.related_artists(audience.artist_listeners(*_music(spark, data_dir, "listens", "song_artists")))


def artist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten artists for every listener that they have never played, judged by the artists they know."""
    listeners = stored(audience.artist_listeners(*_music(spark, data_dir, "listens", "song_artists")), "listeners")
    related = stored(audience.related_artists(listeners), "related_artists")
    return audience.artist_recommendations(listeners, related)


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most played songs of each week, with their course over the weeks before."""
    return charts.weekly_chart(*_music(spark, data_dir, "listens", "songs"))


def artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's part of every month's royalties, by plays and by listeners."""
    return charts.artist_royalties(*_music(spark, data_dir, "listens", "song_artists"))


# -- shop analyses --------------------------------------------------------

def purchase_funnel(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per product, how many customers viewed it, put it in the cart and bought it."""
    return shop_analysis.purchase_funnel(shop_load(spark, data_dir, as_of).survivors("events"))


def payment_reconciliation(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every order with what is due, what was paid and whether the two agree."""
    load = shop_load(spark, data_dir, as_of)
    return shop_analysis.payment_reconciliation(load.survivors("orders"), load.survivors("payments"))


def relisted_product_sales(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Units sold of every product and of all listings of the same item."""
    load = shop_load(spark, data_dir, as_of)
    return shop_analysis.relisted_product_sales(load.clean("products"), load.survivors("orders"))


# -- profiles -------------------------------------------------------------

_TOKEN_SOURCES = ("customers", "payments", "products")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the five shop sources after exact-duplicate removal."""
    raw = read_shop_tables(spark, data_dir)
    parts = [profiling.column_profile(drop_exact_duplicates(raw[s]), SHOP_TABLES[s]) for s in raw]
    return _union(parts)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the play log with approximate distinct counts."""
    return profiling.column_profile(read_table(spark, data_dir, "listens"), "listens", approximate=True)


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nulls and text read as missing per column of the raw shop sources."""
    raw = read_shop_tables(spark, data_dir)
    return _union([profiling.null_census(raw[s], SHOP_TABLES[s], s in _TOKEN_SOURCES) for s in raw])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of the enumerated shop columns and the play log's region."""
    spec = [("shop_events", ["event_type"]), ("shop_orders", ["status", "currency"]),
            ("shop_payments", ["payment_method", "currency"]), ("listens", ["region"])]
    return _union([profiling.value_counts(read_table(spark, data_dir, t), t, cols) for t, cols in spec])


def numeric_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """count, mean, std, min, quartiles, max of clean order quantity and unit price."""
    return profiling.numeric_summary(shop_load(spark, data_dir, as_of).clean("orders"), ["quantity", "unit_price"])


def quarantine_profile(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Column profile of the payments rejected by validation."""
    rejected = shop_load(spark, data_dir, as_of).validated("payments").where(~F.col("valid"))
    return profiling.column_profile(rejected.select(*SHOP_COLUMNS["payments"]), "payment_quarantine")


# -- entity resolution ----------------------------------------------------

def id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id mapped to the smallest id of its chain of changes."""
    return identity.id_chains(read_table(spark, data_dir, "id_changes"))


def listens_by_resolved_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per listener after merging changed user ids."""
    return identity.listens_by_resolved_user(read_table(spark, data_dir, "listens"), id_chains(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New listeners per month and how many of them still play in later months."""
    return identity.listener_retention(read_table(spark, data_dir, "listens"), id_chains(spark, data_dir))


def homoglyph_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows grouped by their look-alike-folded names."""
    return identity.homoglyph_groups(read_table(spark, data_dir, "shop_products"))


def product_twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share name and category with another, one row each."""
    return identity.product_twin_groups(read_table(spark, data_dir, "shop_products"))


def customer_duplicate_groups(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean customers who share standardised name and city with another, one row each."""
    return identity.customer_duplicate_groups(shop_load(spark, data_dir, as_of).clean("customers"))


def customer_master(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every clean customer with the person they are, that person's contact data and orders.

    Publishes one merged record per person in the warehouse as ``customer_master``.
    """
    load = shop_load(spark, data_dir, as_of)
    customers, orders = load.clean("customers"), load.survivors("orders")
    persons = stored(identity.customer_persons(customers), "persons")
    records = publish_tables(warehouse_path(spark), {
        "customer_master": identity.person_records(customers, persons, orders)})["customer_master"]
    return persons.join(records, "person_id").select(
        "customer_id", "person_id", "members", "email", "phone", "orders")


# -- forecasting ----------------------------------------------------------

def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays per main artist."""
    listens, songs, albums = _music(spark, data_dir, "listens", "songs", "albums")
    return music.artist_monthly_series(listens, songs, albums)


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """History months and the next twelve month starts of every artist series."""
    return forecasting.future_calendar(monthly_series(spark, data_dir))


def forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_series(monthly_series(spark, data_dir))


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next twelve months of every artist series: series_id, ds, yhat, trend, yearly."""
    return forecast_all(spark, data_dir).where("is_future").select("series_id", "ds", "yhat", "trend", "yearly")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted and predicted values of every artist series split into trend and yearly parts."""
    return forecast_all(spark, data_dir).select("series_id", "ds", "is_future", "trend", "yearly", "yhat")


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample mean absolute percentage error of every artist series."""
    return forecasting.in_sample_mape(forecast_all(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Next twelve months of every category and currency revenue series."""
    return (forecasting.forecast_series(revenue_series(spark, data_dir, as_of)).where("is_future")
            .select("series_id", "ds", "yhat", "trend", "yearly"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- publishing -----------------------------------------------------------

def shop_etl_load(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Run the whole shop load, publish its outputs in the warehouse and return
    the per-source summary of the committed run."""
    root = warehouse_path(spark)
    return load_summary(spark, root, refreshed(spark, data_dir, as_of))


def warehouse_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rebuild and publish the star schema, register its tables as views, and
    return each table's row count."""
    root = warehouse_path(spark)
    return register_star_views(spark, root, refreshed(spark, data_dir, as_of))


# -- streams --------------------------------------------------------------

def listens_stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays maintained by a streaming read of the play log, run until caught up."""
    root = scratch_path(spark, "listens_stream")
    schema = read_table(spark, data_dir, "listens").schema
    stream = listens.table_stream(spark, f"{data_dir.rstrip('/')}/listens.parquet", schema)
    listens.start_monthly_listens(stream, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return listens.current_monthly_listens(spark, f"{root}/sink")


def events_stream_ingest(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Clean events maintained by a streaming, stateful validation of the event source."""
    root = scratch_path(spark, "events_stream")
    schema = read_table(spark, data_dir, "shop_events").schema
    stream = listens.table_stream(spark, f"{data_dir.rstrip('/')}/shop_events.parquet", schema)
    events.start_event_validation(stream, f"{root}/sink", f"{root}/checkpoint", as_of).awaitTermination()
    return events.current_clean_events(spark, f"{root}/sink", as_of)
