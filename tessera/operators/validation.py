"""Declarative row contracts and the validation job.

A :class:`Contract` lists typed fields with rules. :func:`validate` annotates
every row with ``failed`` (sorted, distinct ``column:rule`` codes) and ``valid``,
keeping the raw columns, so one annotated frame feeds the clean table, the
quarantine and every report without re-evaluating the rules.

Three-valued logic is explicit: a missing value fails only ``required``; a
present value that does not type fails only ``type``; value rules see typed,
present values only. The ``unique`` rule is a grouped count joined back, so
a hot key is pre-aggregated map-side instead of landing in one window task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import parse_as
from tessera.functions.text import MISSING_TOKENS, strip_whitespace

# Prefixes of the helper columns that validate() adds next to the raw columns.
TYPED = "_typed_"
MISSING = "_missing_"
VALUE = "_value_"
STRIPPED = "_stripped_"


@dataclass(frozen=True)
class Check:
    """A named value rule; ``fails`` gets the typed column and is true on failure."""

    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """One contract column.

    ``source`` is the input column holding the value (default: ``name``).
    ``missing`` says how absence is recognised: ``"raw"`` applies the source's
    missing-text rule, ``"null"`` looks for nulls and blank text only (for already
    standardised or typed input). ``typed_input`` skips parsing: the input already has the type.
    """

    name: str
    dtype: str = "string"
    required: bool = False
    unique: bool = False
    checks: tuple[Check, ...] = ()
    source: str | None = None
    missing: str = "raw"
    typed_input: bool = False

    @property
    def input_col(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class Contract:
    """A named set of fields; ``missing_tokens`` marks export formats (CSV, workbook)
    whose 'N/A'-style tokens mean 'no value'."""

    source: str
    fields: tuple[Field, ...]
    missing_tokens: bool = False
    key: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def below(limit: float) -> Check:
    return Check("range", lambda c: c < F.lit(limit))


def outside(low_exclusive: float | None = None, high_inclusive: float | None = None,
            low_inclusive: float | None = None) -> Check:
    """Range rule: fails at or below ``low_exclusive``, below ``low_inclusive``
    or above ``high_inclusive``."""

    def fails(c: Column) -> Column:
        cond = F.lit(False)
        if low_exclusive is not None:
            cond = cond | (c <= F.lit(low_exclusive))
        if low_inclusive is not None:
            cond = cond | (c < F.lit(low_inclusive))
        if high_inclusive is not None:
            cond = cond | (c > F.lit(high_inclusive))
        return cond

    return Check("range", fails)


def allowed(*values: str) -> Check:
    """Case-sensitive, untrimmed allow-list."""
    return Check("allowed", lambda c: ~c.isin(*values))


def min_length(n: int, name: str = "length", strip: bool = False) -> Check:
    from tessera.functions.text import strip_whitespace

    return Check(name, lambda c: F.length(strip_whitespace(c) if strip else c) < n)


def pattern(regex: str, name: str = "pattern") -> Check:
    return Check(name, lambda c: ~c.rlike(regex))


def matches(regex: str, name: str) -> Check:
    """Fails when the value matches ``regex`` (a forbidden shape)."""
    return Check(name, lambda c: c.rlike(regex))


def _text(c: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def validate(df: DataFrame, contract: Contract, unique: bool = True) -> DataFrame:
    """Annotate each row with the contract's failures.

    Output: the input columns, then per field ``_typed_<f>``, ``_missing_<f>``
    and ``_value_<f>`` (checked value as text, null when missing), then
    ``failed array<string>`` and ``valid boolean``. Without ``unique``, rows are
    judged one by one and nothing is shuffled.
    """
    present = set(df.columns)
    out = df
    codes: list[Column] = []
    for f in contract.fields:
        if f.input_col not in present:
            out = out.withColumn(f.input_col, F.lit(None).cast("string"))
            codes.append(F.lit(f"{f.name}:missing_column"))
    # Stage 1: trim each text field once.
    parsed = [f for f in contract.fields if not f.typed_input]
    out = out.withColumns({STRIPPED + f.name: strip_whitespace(F.col(f.input_col)) for f in parsed})
    # Stage 2: missing flags, from the raw value and its trimmed text.
    flags = {}
    for f in contract.fields:
        raw = F.col(f.input_col)
        if not f.typed_input:
            s = F.col(STRIPPED + f.name)
            cond = raw.isNull() | (s == F.lit(""))
            if contract.missing_tokens and f.missing == "raw":
                cond = cond | s.isin(*MISSING_TOKENS)
            flags[MISSING + f.name] = F.coalesce(cond, F.lit(True))
        else:
            flags[MISSING + f.name] = raw.isNull()
    out = out.withColumns(flags)
    # Stage 3: typed values and checked text, present values only.
    typed = {}
    for f in contract.fields:
        raw, m = F.col(f.input_col), F.col(MISSING + f.name)
        if f.typed_input or f.dtype == "string":
            value = raw
        else:
            value = parse_as(F.col(STRIPPED + f.name), f.dtype, stripped=True)
        typed[TYPED + f.name] = F.when(~m, value)
        typed[VALUE + f.name] = F.when(~m, _text(raw, f.dtype if f.typed_input else "string"))
    out = out.withColumns(typed).drop(*[STRIPPED + f.name for f in parsed])
    for f in contract.fields:
        m, t = F.col(MISSING + f.name), F.col(TYPED + f.name)
        if f.required:
            codes.append(F.when(m, F.lit(f"{f.name}:required")))
        if f.dtype != "string" and not f.typed_input:
            codes.append(F.when(~m & t.isNull(), F.lit(f"{f.name}:type")))
        for chk in f.checks:
            codes.append(F.when(t.isNotNull() & F.coalesce(chk.fails(t), F.lit(False)),
                                F.lit(f"{f.name}:{chk.name}")))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*codes)))) if codes \
        else F.array().cast("array<string>")
    out = out.withColumn("failed", failed)
    return fail_repeated(out, contract) if unique else out.withColumn("valid", F.size("failed") == 0)


def fail_repeated(annotated: DataFrame, contract: Contract) -> DataFrame:
    """Apply the unique rule, the only one that looks at other rows, to rows annotated without it."""
    for f in contract.fields:
        if f.unique:
            annotated, repeated = _flag_repeated(annotated, TYPED + f.name)
            more = F.array_sort(F.array_append("failed", F.lit(f"{f.name}:unique")))
            annotated = (annotated.withColumn("failed", F.when(repeated, more).otherwise(F.col("failed")))
                         .drop(f"_dup_{TYPED}{f.name}"))
    return annotated.withColumn("valid", F.size("failed") == 0)


def essential(annotated: DataFrame) -> DataFrame:
    """Annotated rows as they are worth storing: typed values of valid rows, checked text of failed ones."""
    keep = []
    for c in annotated.columns:
        if c.startswith(TYPED):
            keep.append(F.when(F.col("valid"), F.col(c)).alias(c))
        elif c.startswith(VALUE):
            keep.append(F.when(~F.col("valid"), F.col(c)).alias(c))
        elif not c.startswith(MISSING):
            keep.append(F.col(c))
    return annotated.select(*keep)


def _flag_repeated(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Mark rows whose non-null ``key`` occurs more than once.

    The count is a grouped aggregate (partial counts per task, then one shuffle
    of one row per key), joined back on the key; the join is skew-safe under
    adaptive execution, unlike a window that sorts a hot key in one task. Null keys
    count 0 instead of being filtered out, and the join is null-safe: a filter would
    reach below the deduplication and have every row shuffled a second time.
    """
    flag = f"_dup_{key}"
    repeated = (df.groupBy(key).agg(F.count(key).alias("count"))
                .where(F.col("count") > 1).select(F.col(key).alias(flag + "_k"), F.lit(True).alias(flag)))
    joined = df.join(repeated, df[key].eqNullSafe(repeated[flag + "_k"]), "left").drop(flag + "_k")
    return joined, F.coalesce(F.col(flag), F.lit(False))


def typed_clean(annotated: DataFrame, contract: Contract, *more: str) -> DataFrame:
    """The clean rows, typed, under the contract's column names, with ``more`` columns as they are."""
    return (annotated.where("valid")
            .select(*[F.col(TYPED + f.name).cast(f.dtype).alias(f.name) for f in contract.fields], *more))


def rejected(annotated: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows that fail the contract, with their raw columns and ``failed``."""
    return annotated.where(~F.col("valid")).select(*raw_columns, "failed")


def failure_rows(annotated: DataFrame, contract: Contract, record_col: str) -> DataFrame:
    """One row per failure code: record_id, column, check, failure_case."""
    values = F.create_map(*[x for f in contract.fields for x in (F.lit(f.name), F.col(VALUE + f.name))])
    exploded = annotated.select(F.col(record_col).cast("string").alias("record_id"),
                                values.alias("_values"), F.explode("failed").alias("code"))
    parts = F.split("code", ":", 2)
    return exploded.select(
        "record_id",
        parts.getItem(0).alias("column"),
        parts.getItem(1).alias("check"),
        F.try_element_at("_values", parts.getItem(0)).alias("failure_case"))
