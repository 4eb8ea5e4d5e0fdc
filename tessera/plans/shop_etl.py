"""The shop load: deduplicate, standardise, validate, cascade foreign keys.

:class:`ShopLoad` holds the lazy plans of one load over five raw sources. Each
source's rows are judged once and stored, because the clean table, the quarantine and the
reports all read them. Deduplication, the unique rule and the foreign-key cascade then
shuffle ids only: the repeated and the missing ones are stored, and joined wherever the
rows are read. Only rows whose id comes again are compared in full. Nothing is collected; every output is a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import parse_long, parse_timestamp
from tessera.functions.standardize import clean_city, clean_email, clean_name, clean_phone
from tessera.functions.text import null_if_missing
from tessera.operators.dedup import drop_exact_duplicates
from tessera.operators.validation import TYPED, VALUE, essential, failure_rows, typed_clean, validate
from tessera.plans.shop_contracts import clock, contract_for
from tessera.session import at_once, stored
from tessera.sources.tables import SHOP_COLUMNS

SOURCES = ("customers", "products", "orders", "payments", "events")
CASCADED = ("orders", "events", "payments")
# Foreign keys of the cascaded sources, in the order in which a missing parent is reported.
PARENTS = {"orders": {"customer_id": "customers", "product_id": "products"},
           "events": {"customer_id": "customers", "product_id": "products"},
           "payments": {"order_id": "orders"}}
# First column of each validated source: the row's identity in reports.
RECORD_COLUMN = {"customers": "record_id", "products": "product_id", "orders": "order_id",
                 "payments": "payment_id", "events": "event_id"}


RAW_PREFIX = "_raw_"


def standardize_customers(raw: DataFrame, keep_raw: bool = False, distinct: bool = True) -> DataFrame:
    """Distinct raw customer rows (all of them without ``distinct``) in standard form, ready for validation.

    Export tokens such as 'N/A' read as null first; rows are never merged.
    With ``keep_raw`` the stored text rides along as ``_raw_<column>`` so the
    quarantine can show what was received.
    """
    d = drop_exact_duplicates(raw) if distinct else raw

    def raw_col(name: str):
        return null_if_missing(F.col(name), tokens=True)

    standard = {"customer_id": F.col, "full_name": lambda c: clean_name(raw_col(c)),
                "email": lambda c: clean_email(raw_col(c)), "phone": lambda c: clean_phone(raw_col(c)),
                "city": lambda c: clean_city(raw_col(c)), "created_at": lambda c: parse_timestamp(raw_col(c))}
    names = {"customer_id": "record_id"}
    kept = [(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(RAW_PREFIX + c)
            for c in SHOP_COLUMNS["customers"]] if keep_raw else []
    # A column that the source lacks stays absent, so that its contract reports it.
    return d.select(*[make(c).alias(names.get(c, c)) for c, make in standard.items() if c in raw.columns], *kept)


def validation_input(source: str, raw: DataFrame, distinct: bool = True) -> DataFrame:
    """What a source's contract checks: standardised customers, raw rows otherwise, without copies if ``distinct``."""
    if source == "customers":
        return standardize_customers(raw, keep_raw=True, distinct=distinct)
    return drop_exact_duplicates(raw) if distinct else raw


def output_columns(source: str) -> list[str]:
    """Columns of the validated view of a source, before the annotations."""
    if source == "customers":
        return ["record_id", "full_name", "email", "phone", "city", "created_at"]
    return SHOP_COLUMNS[source]


class ShopLoad:
    """One load of the five shop sources.

    ``raw`` maps source names to DataFrames of raw text columns (as produced by
    :mod:`tessera.sources.files` or :func:`tessera.sources.tables.read_shop_tables`).
    Rows more recent than ``as_of`` (default: now) allows are quarantined. With
    ``cache`` each source is validated once and kept as a table in the shared
    checkpoint folder, which belongs to this load alone: a new load reads anew.
    """

    def __init__(self, raw: dict[str, DataFrame], as_of: str | None = None, cache: bool = True):
        self.raw = raw
        self.as_of = clock(as_of)
        self.cache = cache
        self._annotated: dict[str, DataFrame] = {}
        self._verdicts: dict[str, DataFrame] = {}

    # -- validation -------------------------------------------------------
    def contract(self, source: str):
        return contract_for(source, self.as_of)

    def validate_source(self, source: str) -> DataFrame:
        if not self.cache:
            return essential(validate(validation_input(source, self.raw[source]), self.contract(source)))
        single, shared = self.distinct_rows(source, self.raw[source])
        return single.unionByName(self.fail_repeated(source, shared, shared.select(
            parse_long(RECORD_COLUMN[source]).alias("_pk"))))

    def id_number(self, source: str) -> Column:
        """A number that judged rows with the same id share; text that is no number goes by its hash."""
        record = RECORD_COLUMN[source]
        return F.coalesce(F.col(TYPED + self.contract(source).key), parse_long(record), F.xxhash64(record))

    def distinct_rows(self, source: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The distinct rows of a source, judged one by one: those with an id of their own, and those that share one.

        Rows are stored as they come. Copies have the same id, so only rows whose id comes
        again, mostly few, are shuffled to find them.
        """
        rows = self._keep(essential(validate(validation_input(source, raw, distinct=False), self.contract(source),
                                             unique=False)))
        number = self.id_number(source)
        again = self._keep(rows.groupBy(number.alias("_pk")).count().where("count > 1").select("_pk"))
        rows = self._flag(rows, number, again, "_again")
        shared = self._keep(drop_exact_duplicates(rows.where("_again").drop("_again")))
        return rows.where("_again IS NULL").drop("_again"), shared

    def fail_repeated(self, source: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
        """``rows``, judged one by one, after the unique rule: those whose id comes twice or more in ``ids`` fail."""
        key, record = self.contract(source).key, RECORD_COLUMN[source]
        repeated = self._keep(ids.where(F.col("_pk").isNotNull()).groupBy("_pk").count().where("count > 1")
                              .select("_pk"))
        rows = self._flag(rows, parse_long(record), repeated, "_repeated")
        more = F.array_sort(F.array_union("failed", F.array(F.lit(f"{key}:unique"))))
        return (rows.withColumn("failed", F.when(F.col("_repeated"), more).otherwise(F.col("failed")))
                .withColumn("valid", F.size("failed") == 0)
                .withColumn(VALUE + key, F.when(F.col("_repeated"), F.col(record)).otherwise(F.col(VALUE + key)))
                .drop("_repeated"))

    def annotated(self, source: str) -> DataFrame:
        """Validated rows of a source: raw (or standardised) columns plus annotations."""
        if source not in self._annotated:
            self._annotated[source] = self.validate_source(source)
        return self._annotated[source]

    def prepare(self, sources: tuple[str, ...] = SOURCES) -> None:
        """Validate several sources side by side."""
        at_once(self.annotated, sources)

    def validated(self, source: str) -> DataFrame:
        """The validate_<source> view: input columns, ``failed`` and ``valid``."""
        return self.annotated(source).select(*output_columns(source), "failed", "valid")

    def clean(self, source: str) -> DataFrame:
        """Typed rows with no failure (before the foreign-key cascade)."""
        return typed_clean(self.annotated(source), self.contract(source))

    def failures(self, source: str) -> DataFrame:
        """One row per failure code of the source."""
        return failure_rows(self.annotated(source), self.contract(source), RECORD_COLUMN[source]) \
            .select(F.lit(source).alias("source"), "*")

    # -- foreign keys -----------------------------------------------------
    @staticmethod
    def _flag(rows: DataFrame, key: Column, ids: DataFrame, flag: str) -> DataFrame:
        """``rows`` with ``flag``, true where ``key`` is among the ids (``_pk``, each once), else null.

        The ids are stored and mostly few, which lets Spark send them to the rows. Rows without a
        key are spread over other keys, so that they don't meet in one task if the ids are many.
        """
        other = -F.pmod(F.xxhash64(*rows.columns[:2]), F.lit(9999))
        marked = ids.select(F.col("_pk").alias("_marked"), F.lit(True).alias(flag))
        rows = rows.withColumn("_sought", F.coalesce(key, other))
        rows = rows.join(marked, F.col("_sought") == F.col("_marked"), "left")
        return rows.withColumn(flag, F.when(key.isNotNull(), F.col(flag))).drop("_sought", "_marked")

    def _keep(self, df: DataFrame) -> DataFrame:
        return stored(df, "shop_rows") if self.cache else df

    def look_up(self, source: str, rows: DataFrame, sought: Column) -> tuple[DataFrame, Column]:
        """``rows`` with helper columns, and the reason why a ``sought`` row fails the foreign keys, if it does.

        Each parent id that the rows name is looked up once, and only the missing ones come back.
        """
        reason = F.lit(None).cast("string")
        for fk, parent in reversed(PARENTS[source].items()):
            named = (rows.where(sought & F.col(TYPED + fk).isNotNull())
                     .select(F.col(TYPED + fk).alias("_pk")).distinct())
            found = self.survivors(parent).select(F.col(fk).alias("_pk"))
            missing = self._keep(named.join(found, "_pk", "left_anti"))
            rows = self._flag(rows, F.col(TYPED + fk), missing, f"_no_{parent}")
            reason = F.when(F.col(f"_no_{parent}"), f"{fk.removesuffix('_id')}_not_found").otherwise(reason)
        return rows, F.when(sought, reason)

    def judged(self, source: str) -> DataFrame:
        """The validated rows of a cascaded source with ``fk_violation_reason``."""
        rows = self.annotated(source)
        found, reason = self.look_up(source, rows, F.col("valid"))
        return found.select(*rows.columns, reason.alias("fk_violation_reason"))

    def verdicts(self, source: str) -> DataFrame:
        """Every validated row with ``fk_violation_reason``, null where it is invalid or no parent is missing."""
        if source not in self._verdicts:
            self._verdicts[source] = self.judged(source) if source in CASCADED else \
                self.annotated(source).withColumn("fk_violation_reason", F.lit(None).cast("string"))
        return self._verdicts[source]

    def go_on_from(self, source: str, rows: DataFrame) -> None:
        """Read a source from its :meth:`stored_rows` as they were written from now on."""
        self._annotated[source], self._verdicts[source] = rows.drop("fk_violation_reason"), rows

    def cascaded(self, source: str) -> DataFrame:
        """The clean orders, events or payments with ``fk_violation_reason``."""
        return typed_clean(self.verdicts(source), self.contract(source), "fk_violation_reason")

    def survivors(self, source: str) -> DataFrame:
        """Clean rows that also pass the cascade (customers and products are not cascaded)."""
        if source not in CASCADED:
            return self.clean(source)
        return self.cascaded(source).where(F.col("fk_violation_reason").isNull()).drop("fk_violation_reason")

    def fk_rejects(self) -> DataFrame:
        """source, record_id, reason of every clean row the cascade rejects."""
        key = {"orders": "order_id", "events": "event_id", "payments": "payment_id"}
        parts = [self.cascaded(s).where(F.col("fk_violation_reason").isNotNull())
                 .select(F.lit(s).alias("source"), F.col(key[s]).alias("record_id"),
                         F.col("fk_violation_reason").alias("reason"))
                 for s in CASCADED]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    # -- quarantine -------------------------------------------------------
    @staticmethod
    def _raw_columns(source: str) -> list[Column]:
        prefix = RAW_PREFIX if source == "customers" else ""
        return [F.col(prefix + c).alias(c) for c in SHOP_COLUMNS[source]]

    def invalid(self, source: str) -> DataFrame:
        """Rows that fail validation: every raw column, ``failed`` and an empty ``fk_violation_reason``."""
        return (self.annotated(source).where(~F.col("valid"))
                .select(*self._raw_columns(source), "failed", F.lit(None).cast("string").alias("fk_violation_reason")))

    def quarantine(self, source: str) -> DataFrame:
        """Rejected rows of one source with every raw column, ``failed`` and ``fk_violation_reason``.

        Column order is fixed: the source's columns, then the two reason columns.
        """
        return self.rejected(source, self.verdicts(source))

    def rejected(self, source: str, rows: DataFrame) -> DataFrame:
        """The quarantine of a source, taken from its :meth:`verdicts` or :meth:`stored_rows`."""
        return (rows.where(~F.col("valid") | F.col("fk_violation_reason").isNotNull())
                .select(*self._raw_columns(source), "failed", "fk_violation_reason"))

    def stored_rows(self, source: str) -> DataFrame:
        """Every validated row with ``fk_violation_reason``, and ``was``: whether it survived before this load.

        This is all that a later load needs to add a delivery without reading the source again.
        """
        rows = self.verdicts(source)
        if "was" not in rows.columns:
            rows = rows.withColumn("was", F.lit(False))
        return rows.drop("_settled", "_reason")

    def quarantine_summary(self) -> DataFrame:
        """source, record_id, failed, fk_violation_reason over all five quarantines."""
        first = {"customers": "customer_id"}
        parts = [self.quarantine(s).select(F.lit(s).alias("source"),
                                           F.col(first.get(s, RECORD_COLUMN[s])).cast("string").alias("record_id"),
                                           "failed", "fk_violation_reason") for s in SOURCES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
