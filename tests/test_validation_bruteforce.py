"""Validation checked against a plain-Python, row-by-row reading of the contracts."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tessera import jobs

TOKENS = {"N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", "None"}
AS_OF = datetime(2025, 7, 1)
INT64 = 2 ** 63


def missing(v, tokens):
    if v is None:
        return True
    s = v.strip()
    return s == "" or (tokens and s in TOKENS)


def as_int(v):
    s = v.strip()
    if re.fullmatch(r"[+-]?[0-9]+", s):
        n = int(s)
        if -INT64 <= n < INT64:
            return n
    return None


def as_float(v):
    s = v.strip()
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


def as_bool(v):
    s = v.strip().lower()
    return True if s in ("true", "1", "yes") else False if s in ("false", "0", "no") else None


def as_ts(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", v.strip())
    if not m:
        return None
    try:
        return datetime(*map(int, m.groups()))
    except ValueError:
        return None


PARSE = {"int": as_int, "float": as_float, "bool": as_bool, "ts": as_ts, "str": lambda v: v}

# (column, type, required, unique, [(rule, fails(typed))])
SPECS = {
    "shop_orders": (False, [
        ("order_id", "int", True, True, [("range", lambda x: x < 1)]),
        ("customer_id", "int", True, False, [("range", lambda x: x < 1)]),
        ("product_id", "int", True, False, [("range", lambda x: x < 1)]),
        ("quantity", "int", True, False, [("range", lambda x: x <= 0)]),
        ("unit_price", "float", True, False, [("range", lambda x: x < 0 or x > 1_000_000)]),
        ("currency", "str", True, False, [("allowed", lambda x: x not in {"USD", "EUR", "RUB", "GBP", "CNY"})]),
        ("order_timestamp", "ts", True, False, [("too_old", lambda x: x < datetime(2020, 1, 1)),
                                               ("future", lambda x: x > AS_OF + timedelta(days=1))]),
        ("status", "str", True, False, [("allowed", lambda x: x not in {
            "pending", "processing", "completed", "cancelled", "refunded", "shipped"})]),
    ]),
    "shop_payments": (True, [
        ("payment_id", "int", True, True, [("range", lambda x: x < 1)]),
        ("order_id", "int", True, False, [("range", lambda x: x < 1)]),
        ("payment_method", "str", True, False, [("allowed", lambda x: x not in {
            "card", "paypal", "bank_transfer", "crypto", "apple_pay", "google_pay"})]),
        ("amount", "float", True, False, [("range", lambda x: x <= 0 or x > 50_000_000)]),
        ("currency", "str", True, False, [("allowed", lambda x: x not in {
            "USD", "EUR", "RUB", "GBP", "CNY", "KZT"})]),
        ("payment_timestamp", "ts", True, False, [("too_old", lambda x: x < datetime(2010, 1, 1)),
                                                 ("future", lambda x: x > AS_OF + timedelta(days=365))]),
    ]),
    "shop_events": (False, [
        ("event_id", "int", True, True, [("range", lambda x: x < 1)]),
        ("customer_id", "int", True, False, [("range", lambda x: x < 1)]),
        ("event_type", "str", True, False, [("allowed", lambda x: x not in {
            "view", "login", "purchase", "click", "add_to_cart", "logout", "search"})]),
        ("event_timestamp", "ts", True, False, [("future", lambda x: x > AS_OF + timedelta(days=1))]),
        ("product_id", "int", False, False, [("range", lambda x: x < 1)]),
    ]),
    "shop_products": (True, [
        ("product_id", "int", True, True, [("range", lambda x: x < 1)]),
        ("product_name", "str", True, False, [
            ("length", lambda x: len(x.strip()) < 2),
            ("capitals", lambda x: re.fullmatch(r"[A-ZА-ЯЁ\s]{4,}", x) is not None)]),
        ("category", "str", True, False, [("allowed", lambda x: x not in {
            "Electronics", "Clothing", "Home", "Books", "Sports", "Toys", "Food", "Beauty", "Other"})]),
        ("price", "float", True, False, [("range", lambda x: x <= 0 or x > 10_000_000)]),
        ("currency", "str", True, False, [("allowed", lambda x: x not in {"USD", "EUR", "RUB", "GBP", "CNY"})]),
        ("is_active", "bool", True, False, []),
    ]),
}


def brute_force(table: str, pdf: pd.DataFrame) -> Counter:
    tokens, spec = SPECS[table]
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in pdf.itertuples(index=False)]
    rows = list(dict.fromkeys(rows))  # exact duplicates removed, order kept
    cols = list(pdf.columns)
    typed_ids: Counter = Counter()
    per_row = []
    for r in rows:
        rec = dict(zip(cols, r))
        codes = set()
        typed = {}
        for name, kind, required, _, rules in spec:
            v = rec[name]
            if missing(v, tokens):
                if required:
                    codes.add(f"{name}:required")
                typed[name] = None
                continue
            t = PARSE[kind](v)
            if t is None:
                codes.add(f"{name}:type")
            else:
                for rule, fails in rules:
                    if fails(t):
                        codes.add(f"{name}:{rule}")
            typed[name] = t
        key = spec[0][0]
        if typed[key] is not None:
            typed_ids[typed[key]] += 1
        per_row.append((r, codes, typed[key]))
    out = Counter()
    for r, codes, k in per_row:
        if k is not None and typed_ids[k] > 1:
            codes.add(f"{spec[0][0]}:unique")
        out[(r, tuple(sorted(codes)))] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,job", [
    ("shop_orders", jobs.validate_orders), ("shop_payments", jobs.validate_payments),
    ("shop_events", jobs.validate_events), ("shop_products", jobs.validate_products)])
def test_validation_matches_brute_force(spark, folder, table, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
    want = brute_force(table, pdf)
    got_df = job(spark, data_dir, str(AS_OF))
    cols = list(pdf.columns)
    got = Counter()
    for row in got_df.collect():
        got[(tuple(row[c] for c in cols), tuple(row["failed"]))] += 1
        assert row["valid"] == (len(row["failed"]) == 0)
    assert sum(got.values()) == sum(want.values())
    diff = [(k, want[k], got[k]) for k in set(want) | set(got) if want[k] != got[k]]
    assert not diff, diff[:5]
