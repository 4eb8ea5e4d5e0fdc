"""Changes to a stored shop load: new deliveries merged in, rejected rows repaired.

A published load keeps every validated row with its verdict (``rows_<source>``,
:meth:`tessera.plans.shop_etl.ShopLoad.stored_rows`). A change judges only the rows it
brings, and then what depends on them:

- a row that comes again is ignored; an id that comes again with other content fails
  the unique rule in every version, the stored ones included;
- rows that were too far in the future are judged again by the new clock;
- orders and events are looked up again only if they are new or a parent of theirs came
  or went, payments only if their order did.

The result equals a load of everything delivered so far. It is published as a run of its
own; the earlier run stays readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import parse_long
from tessera.functions.text import strip_whitespace
from tessera.operators.validation import TYPED, essential, validate
from tessera.plans.shop_contracts import (EVENT_TYPES, ORDER_CURRENCIES, ORDER_STATUSES, PAYMENT_CURRENCIES,
                                          PAYMENT_METHODS, PRODUCT_CATEGORIES, PRODUCT_CURRENCIES)
from tessera.plans.shop_etl import PARENTS, RAW_PREFIX, RECORD_COLUMN, SOURCES, ShopLoad
from tessera.plans.shop_publish import publish_shop_load
from tessera.sources.sinks import committed_runs, every_run, latest_run, read_output
from tessera.sources.tables import SHOP_COLUMNS, union

# Values that a repair restores when only case or surrounding space differ.
ALLOWED_VALUES = {
    "products": {"category": PRODUCT_CATEGORIES, "currency": PRODUCT_CURRENCIES},
    "orders": {"status": ORDER_STATUSES, "currency": ORDER_CURRENCIES},
    "payments": {"payment_method": PAYMENT_METHODS, "currency": PAYMENT_CURRENCIES},
    "events": {"event_type": EVENT_TYPES},
}
NUMBERS = {"products": ("price",), "orders": ("unit_price",), "payments": ("amount",)}


def _survived() -> Column:
    return F.col("valid") & F.col("fk_violation_reason").isNull()


class ChangedLoad(ShopLoad):
    """A load that starts from stored rows; subclasses say how a source's rows change.

    Rows carry ``was`` (survived before), ``_settled`` (judged before and not changed) and
    ``_reason`` (what the foreign keys gave then).
    """

    def __init__(self, before: dict[str, DataFrame], as_of: str | None = None,
                 delivery: dict[str, DataFrame] | None = None):
        super().__init__(delivery or {}, as_of)
        self.before = before
        self._moved: dict[str, DataFrame] = {}

    def held(self, source: str) -> DataFrame:
        return (self.before[source].drop("former").withColumn("was", _survived()).withColumn("_settled", F.lit(True))
                .withColumnRenamed("fk_violation_reason", "_reason"))

    @staticmethod
    def fresh(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"was": F.lit(False), "_settled": F.lit(False),
                                 "_reason": F.lit(None).cast("string")})

    def moved(self, source: str) -> DataFrame:
        """``_pk``: ids of a source that survive now but did not before, or the other way round."""
        if source not in self._moved:
            changed = self.verdicts(source).where(F.col("was") != _survived())
            self._moved[source] = self._keep(changed.select(parse_long(RECORD_COLUMN[source]).alias("_pk")).distinct())
        return self._moved[source]

    def judged(self, source: str) -> DataFrame:
        rows = self.annotated(source)
        columns, settled = rows.columns, F.col("_settled")
        for fk, parent in PARENTS[source].items():
            rows = self._flag(rows, F.col(TYPED + fk), self.moved(parent), f"_moved_{parent}")
            settled = settled & F.col(f"_moved_{parent}").isNull()
        rows, reason = self.look_up(source, rows, F.col("valid") & ~settled)
        return rows.select(*columns, F.when(F.col("valid") & settled, F.col("_reason")).otherwise(reason)
                           .alias("fk_violation_reason"))


class MergedLoad(ChangedLoad):
    """Stored rows with the raw rows of a new delivery."""

    def validate_source(self, source: str) -> DataFrame:
        record = RECORD_COLUMN[source]
        prefix = RAW_PREFIX if source == "customers" else ""
        raw = [prefix + c for c in SHOP_COLUMNS[source]]
        held = self.held(source)
        early = F.exists("failed", lambda code: code.endswith(":future"))
        again = held.where(early).select(*[F.col(prefix + c).alias(c) for c in SHOP_COLUMNS[source]])
        held = held.where(~early)

        new = union([*self.distinct_rows(source, self.raw[source].unionByName(again, allowMissingColumns=True))])
        # Stored rows matter to the delivery only where it has their id. Ids alone are shuffled to find those,
        # and rows are compared in full afterwards.
        found = self.id_number(source).alias("_pk")
        shared = self._keep(new.select(found).distinct().join(held.select(found), "_pk", "left_semi"))
        stored_text = held.select(record, TYPED + self.contract(source).key, *raw)
        same = self._keep(self._flag(stored_text, found, shared, "_shared").where("_shared")
                          .select(parse_long(record).alias("_id"), *raw))
        new = new.alias("n").join(same.alias("s"), [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in raw],
                                  "left_anti")
        ids = new.select(parse_long(record).alias("_pk")).unionByName(same.select(F.col("_id").alias("_pk")))
        return self.fail_repeated(source, held.unionByName(self.fresh(new)), ids)


class RepairedLoad(ChangedLoad):
    """Stored rows of which rejected ones that were merely badly written are put right.

    Allowed values are restored from text that differs in case or surrounding space, and
    decimal commas and spaces are taken out of amounts. A row whose id is repeated stays out.
    """

    def held(self, source: str) -> DataFrame:
        codes = F.when(~F.col("valid"), F.col("failed")).otherwise(F.array().cast("array<string>"))
        return super().held(source).withColumn("former", codes)

    def validate_source(self, source: str) -> DataFrame:
        held, contract = self.held(source), self.contract(source)
        if source not in ALLOWED_VALUES:
            return held
        columns = SHOP_COLUMNS[source]
        candidate = ~F.col("valid") & ~F.array_contains("failed", f"{contract.key}:unique")
        rows = held.where(candidate).select(F.struct("*").alias("_old"), *columns).withColumns(repairs(source))
        judged = self._keep(essential(validate(rows, contract, unique=False)))
        # The stored text stays as it came, so that the row is known when it comes again.
        now = self.fresh(judged.where("valid").withColumns({c: F.col("_old")[c] for c in [*columns, "former"]}))
        return (held.where(~candidate).unionByName(now.drop("_old"))
                .unionByName(judged.where("NOT valid").select("_old.*")))


def repairs(source: str) -> dict[str, Column]:
    """The columns of a source that can be repaired, as expressions over its raw text."""
    out = {}
    for column, values in ALLOWED_VALUES[source].items():
        known = F.create_map(*[F.lit(x) for v in values for x in (v.lower(), v)])
        out[column] = F.coalesce(F.try_element_at(known, F.lower(strip_whitespace(F.col(column)))), F.col(column))
    for column in NUMBERS.get(source, ()):
        out[column] = F.translate(F.regexp_replace(column, r"(?U)\s", ""), ",", ".")
    return out


def stored_state(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The validated rows of a published run (default: the latest), by source."""
    run_id = run_id or latest_run(spark, root, f"rows_{SOURCES[0]}")
    return {s: read_output(spark, root, f"rows_{s}", run_id) for s in SOURCES}


def merge_delivery(spark: SparkSession, root: str, delivery: dict[str, DataFrame], as_of: str | None = None) -> str:
    """Merge raw rows of the five sources into the latest stored load; returns the id of the new run."""
    return publish_shop_load(MergedLoad(stored_state(spark, root), as_of, delivery), root)


def replay_quarantine(spark: SparkSession, root: str, as_of: str | None = None) -> str:
    """Repair what can be repaired of the latest stored load's quarantines; returns the id of the new run."""
    return publish_shop_load(RepairedLoad(stored_state(spark, root), as_of), root)


def changes(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """source, rows_before, rows_after, inserted, removed: surviving ids around a run (default: the latest)."""
    was, now = F.col("was"), _survived()
    counts = {"rows_before": was, "rows_after": now, "inserted": now & ~was, "removed": was & ~now}
    return union([rows.agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
                  .select(F.lit(source).alias("source"), *counts)
                  for source, rows in stored_state(spark, root, run_id).items()])


def recovered(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """source, record_id, repaired: rows that a replay brought back, with the columns that had failed."""
    columns = F.array_sort(F.array_distinct(F.transform("former", lambda c: F.split_part(c, F.lit(":"), F.lit(1)))))
    return union([rows.where(_survived() & ~F.col("was")).select(
        F.lit(source).alias("source"), parse_long(RECORD_COLUMN[source]).alias("record_id"), columns.alias("repaired"))
        for source, rows in stored_state(spark, root, run_id).items()])


def quarantine_history(spark: SparkSession, root: str) -> DataFrame:
    """source, record_id, first_load, state, failed, fk_violation_reason over all published loads.

    One row per distinct raw row that was ever quarantined. Loads are numbered from 1;
    ``state`` is ``open`` if the latest one left the row in quarantine, else ``released``,
    and the reasons are those of the last load that did.
    """
    parts = []
    for source in SOURCES:
        name, columns = f"quarantine_{source}", SHOP_COLUMNS[source]
        runs = committed_runs(spark, root).where(F.col("output") == name).select(
            F.col("run_id").alias("run"), F.row_number().over(Window.orderBy("run_id")).alias("load"),
            F.count(F.lit(1)).over(Window.partitionBy()).alias("loads"))
        rows = every_run(spark, root, name).join(F.broadcast(runs), "run")
        verdict = F.max_by(F.struct("failed", "fk_violation_reason"), "load").alias("verdict")
        last = F.when(F.max("load") == F.max("loads"), "open").otherwise("released")
        found = rows.groupBy(*columns).agg(F.min("load").alias("first_load"), last.alias("state"), verdict)
        parts.append(found.select(F.lit(source).alias("source"), F.col(columns[0]).alias("record_id"),
                                  "first_load", "state", "verdict.*"))
    return union(parts)


def revenue_restatement(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """year, month, reported, restated, change, added, removed: monthly revenue in two published loads.

    Both are read as stored. ``added`` and ``removed`` count the orders that only the later
    or only the earlier load has.
    """
    def orders(run_id: str, name: str) -> DataFrame:
        return read_output(spark, root, "fact_orders", run_id).select(
            "order_id", F.floor(F.col("order_date_key") / 100).cast("int").alias("month"),
            F.col("total_amount").alias(name))

    months = (orders(before, "reported").join(orders(after, "restated"), ["order_id", "month"], "full_outer")
              .groupBy("month").agg(F.round(F.coalesce(F.sum("reported"), F.lit(0.0)), 2).alias("reported"),
                                    F.round(F.coalesce(F.sum("restated"), F.lit(0.0)), 2).alias("restated"),
                                    F.count_if(F.col("reported").isNull()).alias("added"),
                                    F.count_if(F.col("restated").isNull()).alias("removed")))
    return months.select(
        F.floor(F.col("month") / 100).cast("int").alias("year"), (F.col("month") % 100).alias("month"), "reported",
        "restated", F.round(F.col("restated") - F.col("reported"), 2).alias("change"), "added", "removed")
