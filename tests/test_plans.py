import re

import pytest

from pyspark.sql import functions as F

from wholesail.plans import gold, jobs
from wholesail.plans.chain import SalesChain, WrittenSalesChain
from wholesail.plans.gates import fail_on_repeated_key
from wholesail.session import written


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf0001):
    plan = _plan(jobs.fact_sales(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedup_uses_partial_group_limit(spark, sf0001):
    plan = _plan(jobs.clean_order_lines(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        read = re.findall("ReadSchema: struct<(.*?)>", _plan(jobs.missing_product_impact(spark, sf0001)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert read and not any("line_note" in columns for columns in read)


def test_lines_are_deduplicated_before_those_without_product_go(spark, sf0001):
    # A copy with a product must not replace a later one that lost it.
    plan = _plan(jobs.dashboard_kpis(spark, sf0001))
    latest_copy = plan.index("Window [row_number() windowspecdefinition(line_id")
    assert "isnotnull(product_id" in plan[:latest_copy]
    assert "IsNotNull(product_id)" not in plan[latest_copy:].split("FileScan")[1]


def test_written_chain_builds_its_large_tables_once(spark, sf0001):
    kept = WrittenSalesChain(spark, sf0001, enforce=False)
    assert "Exchange" not in _plan(kept.fact) and "Exchange" not in _plan(kept.overview)
    built = SalesChain(spark, sf0001, enforce=False).fact
    assert kept.fact.count() == built.count() > 0 and kept.fact.exceptAll(built).isEmpty()


@pytest.mark.parametrize("job", ["daily_product_demand", "sales_overview", "mart_sales_performance", "mart_customer_product_mix"])
def test_partitions_of_a_grain_grow_with_the_lines(spark, sf0001, monkeypatch, job):
    monkeypatch.setattr(gold, "ROWS_PER_PARTITION", 50)
    lines = spark.read.parquet(f"{sf0001}/erp_order_lines.parquet").count()
    plan = _plan(getattr(jobs, job)(spark, sf0001))
    # The last shuffle deals out the fact; everything after it stays in place.
    last = re.search(r"Exchange (\w+)\((.*?)\), (\w+)", plan)
    assert last[1] == "hashpartitioning" and last[3] == "REPARTITION_BY_NUM"
    assert re.sub(r"#\d+", "", last[2]) == f"order_date, product_id, {-(-lines // 50)}"


def test_order_totals_are_summed_before_attributes_widen_the_lines(spark, sf0001):
    plan = _plan(jobs.fact_sales(spark, sf0001))
    # Header, product, channel and calendar are joined above the window, to rows that have their total.
    assert plan[:plan.index("Window [sum(")].count("Join") >= 4


def test_a_mart_in_key_order_is_checked_and_sorted_without_another_shuffle(spark, sf0001):
    fact, keys = written(SalesChain(spark, sf0001).fact), gold.MART_SALES_PERFORMANCE_KEYS
    mart = fail_on_repeated_key(gold.mart_sales_performance(fact, in_order=True), keys, "mart")
    assert _plan(mart.sortWithinPartitions(*keys)).count("Exchange") == 1
    built = gold.mart_sales_performance(fact)
    assert mart.count() == built.count() > 0 and mart.exceptAll(built).isEmpty()
    # Made up for the test: every line has a brand of its own, so that days with several lines repeat their key.
    twice = fact.unionByName(fact.withColumn("brand", F.col("line_id")))
    with pytest.raises(Exception, match="mart: repeated order_date, product_id, channel_id"):
        fail_on_repeated_key(gold.mart_sales_performance(twice, in_order=True), keys, "mart").collect()
