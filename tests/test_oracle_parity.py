"""Each job with reference SQL returns the same rows as the SQL (DuckDB) on the test tables."""

import os

import pytest

from tidemark.plans import customer_jobs, maintenance, rental_jobs
from tidemark.sql import oracle_queries
from tidemark.streaming import jobs as stream_jobs

from .compare import diff, duck, duck_rows, spark_rows
from .conftest import data_root

MODULES = (customer_jobs, rental_jobs, maintenance, stream_jobs)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, name):
    source = os.path.join(data_root(), os.environ.get("TEST_SF", "sf0.01"))
    got = spark_rows(job(name)(spark, source))
    want = duck_rows(duck(source), oracle_queries()[name])
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}\n{diff(got, want)}"
    assert got == want, f"{name}\n{diff(got, want)}"
