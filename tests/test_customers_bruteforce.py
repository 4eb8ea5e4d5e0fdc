"""Customer standardisation and validation against a plain-Python reading of the rules."""

import os
import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from tessera import jobs

TOKENS = {"N/A", "NA", "n/a", "NaN", "nan", "null", "NULL", "None"}
SENTINELS = {"UNKNOWN", "N/A", "NAN", ""}


def title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def phone(v):
    t = v.strip()
    if t.upper() in SENTINELS:
        return None
    d = re.sub(r"[\s\-.()]", "", t)
    m = re.fullmatch(r"(?:\+7|7|8)?([3489][0-9]{9})", d)
    if m:
        return "+7" + m.group(1)
    if re.fullmatch(r"\+[0-689][0-9]{7,14}", d):
        return d
    return None


def city(v):
    s = v.strip().lower()
    s = re.sub(r"^(?:(?:п|ст|г|д|с|к|клх)\.\s*|(?:клх|поселок|город|станция|деревня|село)\s+)", "", s, count=1)
    s = re.sub(r"\s*\([^)]*\)", "", s)
    s = title(s.strip())
    return {"Питер": "Санкт-Петербург", "Спб": "Санкт-Петербург", "Мск": "Москва"}.get(s, s)


def name(v):
    t = v.strip()
    if t.upper() in SENTINELS:
        return None
    t = re.sub(r"^(?:(?:г-н|товарищ)\s+|тов\.\s*)", "", t, count=1, flags=re.IGNORECASE)
    return title(" ".join(t.split()))


def email(v):
    s = v.strip().lower()
    if s in {"unknown", "nan", "null", ""} or not re.fullmatch(r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}", s):
        return None
    return s


def ts(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", v.strip())
    if not m:
        return None
    try:
        return datetime(*map(int, m.groups()))
    except ValueError:
        return None


def present(v):
    return None if v is None or v.strip() == "" or v.strip() in TOKENS else v


def expected(pdf):
    rows = list(dict.fromkeys(tuple(None if pd.isna(x) else x for x in r) for r in pdf.itertuples(index=False)))
    std = []
    for cid, full_name, mail, tel, town, created in rows:
        f = lambda fn, v: None if present(v) is None else fn(v)
        std.append((cid, f(name, full_name), f(email, mail), f(phone, tel), f(city, town), f(ts, created)))
    ids = []
    for r in std:
        cid = present(r[0])
        ids.append(int(cid.strip()) if cid is not None and re.fullmatch(r"[+-]?[0-9]+", cid.strip()) else None)
    counts = Counter(i for i in ids if i is not None)
    out = Counter()
    for r, i in zip(std, ids):
        codes = set()
        if present(r[0]) is None:
            codes.add("customer_id:required")
        elif i is None:
            codes.add("customer_id:type")
        elif counts[i] > 1:
            codes.add("customer_id:unique")
        if r[1] is None:
            codes.add("full_name:required")
        elif len(r[1]) < 3:
            codes.add("full_name:length")
        if r[3] is not None and not re.fullmatch(r"\+7[0-9]{10}", r[3]):
            codes.add("phone:pattern")
        if r[4] is not None and len(r[4]) < 2:
            codes.add("city:length")
        out[(r, tuple(sorted(codes)))] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = expected(pd.read_parquet(os.path.join(data_dir, "shop_customers.parquet")))
    got = Counter()
    for r in jobs.validate_customers(spark, data_dir).collect():
        got[((r["record_id"], r["full_name"], r["email"], r["phone"], r["city"], r["created_at"]),
             tuple(r["failed"]))] += 1
    diff = [(k, want[k], got[k]) for k in set(want) | set(got) if want[k] != got[k]]
    assert not diff, diff[:6]
