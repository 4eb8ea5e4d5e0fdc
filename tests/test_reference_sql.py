"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from tessera import jobs
from tessera.sql import reference_sql
from tests.compare import assert_same

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    job = {"standardize_customers": jobs.standardized_customers}.get(name) or getattr(jobs, name)
    assert_same(job(spark, odd_dir), odd_dir, sql)
