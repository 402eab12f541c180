"""The published sales tables after several runs, each with newly landed files."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from wholesail.plans import gold, jobs
from wholesail.plans.incremental import SalesStore
from wholesail.session import written

FEEDS = ("crm_customers", "crm_segments", "crm_statuses", "erp_orders", "erp_order_lines", "erp_products", "ref_channels", "ref_calendar")


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def land(spark, base, feed, rows, **values):
    """Append changed copies of ``rows`` to a feed as a new file of a later day."""
    lineage = {"load_date": F.lit(dt.date(2026, 12, 1)), "source_file": F.lit(f"test/{feed}/{uuid.uuid4()}.csv"),
               "ingestion_timestamp": F.lit(dt.datetime(2026, 12, 1)).cast(rows.schema["ingestion_timestamp"].dataType)}
    path = os.path.join(base, f"{feed}.parquet")
    rows.withColumns(lineage | {k: F.lit(v) for k, v in values.items()}).select(spark.read.parquet(path).columns).write.mode("append").parquet(path)


def test_runs_with_new_files_equal_a_full_rebuild(spark, sf0001, tmp_path):
    base, root = str(tmp_path / "feeds"), str(tmp_path / "store")
    feeds = {feed: spark.read.parquet(os.path.join(sf0001, f"{feed}.parquet")) for feed in FEEDS}
    feeds["erp_orders"] = feeds["erp_orders"].where("load_date < '2021-04-10'")
    feeds["erp_order_lines"] = feeds["erp_order_lines"].join(feeds["erp_orders"], "order_id", "left_semi")
    for feed, rows in feeds.items():
        rows.write.parquet(os.path.join(base, f"{feed}.parquet"))
    store = SalesStore(spark, root)
    assert store.bring_up_to_date(base, landed_before=dt.date(2021, 2, 20), lines_may_wait=True)
    first = store.read("fact_sales").count()
    assert store.bring_up_to_date(base)
    fact = written(jobs.fact_sales(spark, base))
    assert 0 < first < fact.count()
    same_rows(store.read("fact_sales"), fact)
    same_rows(store.read("sales_overview"), gold.sales_overview(fact))
    same_rows(spark.table("current_mart_customer_sales").drop("part"), gold.mart_customer_sales(fact))

    # Nothing new: the same release, also for a store opened anew.
    store = SalesStore(spark, root)
    before = store.number, store.parts
    assert not store.bring_up_to_date(base)
    assert (store.number, store.parts) == before

    # A line that moves to another order, and a product with another brand.
    lines = spark.read.parquet(os.path.join(base, "erp_order_lines.parquet")).where("product_id IS NOT NULL")
    line = lines.orderBy("line_id").limit(1)
    other = lines.agg(F.max("order_id")).first()[0]
    land(spark, base, "erp_order_lines", line, order_id=other, quantity="7")
    products = spark.read.parquet(os.path.join(base, "erp_products.parquet"))
    changed = [r.asDict() | {"brand": "New brand"} if r.product_id == "P0002" else r.asDict() for r in products.collect()]
    spark.createDataFrame(changed, products.schema).write.mode("overwrite").parquet(os.path.join(base, "erp_products.parquet"))
    kept = store.parts["order_headers"]
    assert store.bring_up_to_date(base)
    fact = written(jobs.fact_sales(spark, base))
    moved = fact.where(F.col("line_id") == line.first().line_id).first()
    assert (moved.order_id, moved.quantity_sold) == (other, 7)
    same_rows(store.read("fact_sales"), fact)
    same_rows(store.read("sales_overview"), gold.sales_overview(fact))
    assert kept != store.parts["order_headers"]

    # A line without an order waits where that is allowed; else the run fails and changes nothing.
    land(spark, base, "erp_order_lines", line, line_id="made-up-line", order_id="made-up-order")
    before = store.number, store.parts
    with pytest.raises(Exception, match="without order header"):
        store.bring_up_to_date(base)
    store = SalesStore(spark, root)
    assert (store.number, store.parts) == before
    same_rows(spark.table("current_fact_sales").drop("part"), fact)
    assert store.bring_up_to_date(base, lines_may_wait=True)
    same_rows(store.read("fact_sales"), fact)
    order = spark.read.parquet(os.path.join(base, "erp_orders.parquet")).limit(1)
    land(spark, base, "erp_orders", order, order_id="made-up-order")
    assert store.bring_up_to_date(base)
    assert store.read("fact_sales").where("line_id = 'made-up-line'").count() == 1
    same_rows(store.read("fact_sales"), jobs.fact_sales(spark, base))
