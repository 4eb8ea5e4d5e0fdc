"""Profiles against exact counts computed by pandas."""

import os

import pandas as pd

from tessera import jobs


def test_approximate_profile_within_five_percent(spark, odd_dir):
    got = {r["column_name"]: r for r in jobs.column_profile_approx(spark, odd_dir).collect()}
    pdf = pd.read_parquet(os.path.join(odd_dir, "listens.parquet"))
    for c in pdf.columns:
        exact = pdf[c].dropna().nunique()
        r = got[c]
        assert r["rows"] == len(pdf) and r["nulls"] == int(pdf[c].isna().sum())
        assert r["non_null"] + r["nulls"] == r["rows"]
        assert abs(r["distinct_values"] - exact) <= 0.05 * exact, (c, r["distinct_values"], exact)


def test_exact_profile_matches_pandas(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile(spark, odd_dir).collect()}
    for table in ("shop_customers", "shop_orders"):
        pdf = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet")).drop_duplicates()
        for c in pdf.columns:
            r = got[(table, c)]
            assert r["rows"] == len(pdf) and r["nulls"] == int(pdf[c].isna().sum())
            assert r["distinct_values"] == pdf[c].dropna().nunique()
            assert r["dtype"] == "string"
