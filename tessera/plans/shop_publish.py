"""Writing a shop load: clean tables, quarantines, the star schema and the run summary.

The outputs are five clean tables, five quarantines, the eight star tables, the
summary, and every validated row with its verdict, from which a later load goes on.
:func:`publish_shop_load` writes them under a new run id and commits the run only
after all of them are complete (:mod:`tessera.sources.sinks`). Rerunning after a stop
simply publishes a new, complete run; readers never see the stopped one. Surrogate keys follow
natural-key order, so every run over the same input writes identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.quality import etl_summary
from tessera.plans.shop_etl import CASCADED, SOURCES, ShopLoad
from tessera.plans.warehouse import TABLES, StarSchema
from tessera.session import at_once
from tessera.sources.sinks import commit_run, latest_run, new_run_id, read_output, write_output
from tessera.sources.tables import SHOP_COLUMNS, union

SUMMARY = "etl_summary"


def shop_outputs(load: ShopLoad, star: StarSchema | None = None) -> dict[str, DataFrame]:
    """Every output of a load, by name, in write order."""
    star = star or StarSchema(load)
    load.prepare()
    out: dict[str, DataFrame] = {}
    for s in SOURCES:
        out[f"clean_{s}"] = load.survivors(s)
    for s in SOURCES:
        out[f"quarantine_{s}"] = load.quarantine(s)
    for s in SOURCES:
        out[f"rows_{s}"] = load.stored_rows(s)
    out.update(star.tables())
    out[SUMMARY] = etl_summary(load)
    return out


def write_run(load: ShopLoad, root: str, run_id: str, names: list[str] | None = None,
              star: StarSchema | None = None) -> list[str]:
    """Write the named outputs (default: all) of ``run_id`` without committing it."""
    load.prepare()
    for wave in (("customers", "products"), ("orders", "events"), ("payments",)):  # parents before children
        rows = [s for s in wave if names is None or f"rows_{s}" in names]
        at_once(lambda s: write_output(load.stored_rows(s), root, f"rows_{s}", run_id), rows)
        for s in rows:  # the written rows have every verdict, so no join has to find it again
            load.go_on_from(s, read_output(load.annotated(s).sparkSession, root, f"rows_{s}", run_id))
    outputs = shop_outputs(load, star)
    chosen = names or list(outputs)
    at_once(lambda name: write_output(outputs[name], root, name, run_id),
            [n for n in chosen if not n.startswith("rows_")])
    return chosen


def publish_shop_load(load: ShopLoad, root: str, star: StarSchema | None = None, state: str | None = None) -> str:
    """Write all outputs of the load under a fresh run id, then commit it. Returns the run id.

    ``state`` tells which state of the sources was loaded (:func:`tessera.sources.tables.table_state`).
    """
    spark = load.annotated("customers").sparkSession
    run_id = new_run_id()
    names = write_run(load, root, run_id, star=star)
    commit_run(spark, root, run_id, names, state)
    return run_id


def publish_tables(root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables as one committed run and return them as they were written."""
    spark, run_id = next(iter(tables.values())).sparkSession, new_run_id()
    at_once(lambda name: write_output(tables[name], root, name, run_id), tables)
    commit_run(spark, root, run_id, list(tables))
    return {name: read_output(spark, root, name, run_id) for name in tables}


def ingest(load: ShopLoad, source: str, root: str) -> DataFrame:
    """Publish one source's clean rows and its quarantine together; returns the clean rows."""
    tables = {f"clean_{source}": load.clean(source), f"quarantine_{source}": load.invalid(source)}
    return publish_tables(root, tables)[f"clean_{source}"]


def cascade(load: ShopLoad, root: str) -> DataFrame:
    """Publish orders, events and payments without orphans, and their quarantines with them.

    Returns source, record_id, reason of every row that moved.
    """
    tables = {f"clean_{s}": load.survivors(s) for s in CASCADED}
    publish_tables(root, tables | {f"quarantine_{s}": load.quarantine(s) for s in CASCADED})
    return load.fk_rejects()


def publish_quarantines(load: ShopLoad, root: str) -> DataFrame:
    """Publish the five quarantines together; returns source, record_id, failed, fk_violation_reason as written."""
    written = publish_tables(root, {f"quarantine_{s}": load.quarantine(s) for s in SOURCES})
    return union([written[f"quarantine_{s}"].select(
        F.lit(s).alias("source"), F.col(SHOP_COLUMNS[s][0]).alias("record_id"), "failed", "fk_violation_reason")
        for s in SOURCES])


def load_summary(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The per-source summary rows of the latest (or given) committed run."""
    return read_output(spark, root, SUMMARY, run_id).select(
        "source", "rows_read", "rows_distinct", "clean_rows", "quarantined_rows", "fk_rejected", "clean_pct")


def register_star_views(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Expose the committed star tables as temporary views named after them.

    Returns table_name, row_count of the tables as written.
    """
    run_id = run_id or latest_run(spark, root, TABLES[0])
    parts = []
    for name in TABLES:
        table = read_output(spark, root, name, run_id)
        table.createOrReplaceTempView(name)
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
