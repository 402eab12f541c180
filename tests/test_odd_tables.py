"""Behaviour on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from wholesail.plans import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", ["order_key_profile", "check_fact_orphans", "reconcile_fact_rows",
                                  "order_join_fanout", "missing_product_impact", "recovery_summary"])
def test_reports_count_instead_of_raising(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() > 0


def test_audit_reports_failures(spark, odd):
    report = jobs.data_quality_audit(spark, odd)
    failed = {r.check_name for r in report.where(F.col("status") == "FAIL").collect()}
    assert "not_null:customer_name" in failed


def test_gated_job_stops(spark, odd):
    with pytest.raises(Exception, match="NULL"):
        jobs.clean_customers(spark, odd).collect()


def test_repeated_order_ids_are_profiled(spark, odd):
    r = jobs.order_key_profile(spark, odd).first()
    assert r.duplicated_keys > 0 and not r.is_primary_key


def test_refresh_stops_at_first_failed_gate(spark, odd):
    from wholesail.plans.refresh import Refresh

    run = Refresh(spark, odd)
    with pytest.raises(Exception, match="silver customers: NULL"):
        run.run()
    assert [entry[2] for entry in run.log if entry[1] != "raw"] == []


def test_refresh_publishes_every_layer(spark, sf0001):
    from wholesail.plans.refresh import Refresh

    report = {r.table_name: r for r in Refresh(spark, sf0001).run().collect()}
    assert all(r.status in ("PASS", "READ") for r in report.values())
    fact = spark.read.parquet(report["fact_sales"].path)
    assert fact.count() == report["fact_sales"].rows > 0
    overview = spark.read.parquet(report["sales_overview"].path)
    assert overview.agg({"line_count": "sum"}).first()[0] == report["fact_sales"].rows
