"""Spark queries against the DuckDB reference SQL on the sf0.01 tables."""

import datetime
import decimal

import duckdb
import pytest

from wholesail.plans import jobs
from wholesail.plans.reference_sql import reference_sql
from wholesail.sources.tables import RAW_FEEDS


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in RAW_FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, sf001, duck, name):
    res = duck.execute(reference_sql()[name])
    cols = [d[0] for d in res.description]
    expected = _sorted(res.fetchall())
    got = _sorted(getattr(jobs, name)(spark, sf001).select(*cols).collect())
    assert got == expected
