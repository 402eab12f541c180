"""What every job promises: fresh files, stopped runs, split hot keys."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wholesail.plans import jobs, silver
from wholesail.plans.gates import GateError


def test_jobs_see_newly_landed_files(spark, sf0001, tmp_path):
    channels = spark.read.parquet(os.path.join(sf0001, "ref_channels.parquet")).orderBy("channel_id")
    target = str(tmp_path / "ref_channels.parquet")
    channels.limit(1).write.parquet(target)
    assert jobs.clean_channels(spark, str(tmp_path)).count() == 1
    channels.offset(1).write.mode("append").parquet(target)
    assert jobs.clean_channels(spark, str(tmp_path)).count() == channels.count()


def test_empty_feed_stops_the_job(spark, sf0001, tmp_path):
    spark.read.parquet(os.path.join(sf0001, "ref_channels.parquet")).limit(0).write.parquet(str(tmp_path / "ref_channels.parquet"))
    with pytest.raises(GateError, match="no rows"):
        jobs.clean_channels(spark, str(tmp_path))


def test_lineage_and_sync_time_types(spark, sf0001):
    suppliers = jobs.clean_suppliers(spark, sf0001)
    assert dict(suppliers.dtypes)["ingestion_timestamp"] == "timestamp"
    raw = spark.read.parquet(os.path.join(sf0001, "erp_suppliers.parquet")).limit(1)
    for text, valid in (("2026-03-01 10:00:00", True), ("2026-03-01", False), ("2026", False), (" 2026-03-01 10:00:00", False)):
        row = silver.clean_suppliers(raw.withColumn("synced_at", F.lit(text)), enforce=False).first()
        assert (row.synced_at is not None) == valid


def test_orders_of_a_large_customer_are_split(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        chain = jobs._chain(spark, sf001)
        hot = F.when(F.crc32("order_id") % 10 < 7, "C00000000001").otherwise(F.col("customer_id"))
        orders = silver.integrate_orders_customers(chain.orders_standardized.withColumn("customer_id", hot), chain.customers,
                                                   chain.segments, chain.statuses)
        joined = orders.repartition(3, "order_id")
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_session_without_configured_checkpoint_folder(sf0001, tmp_path):
    """A plain Spark installation: no configuration files, no checkpoint folder."""
    code = ("import sys; from wholesail.session import local_session; from wholesail.plans import jobs\n"
            "print(jobs.complete_demand_series(local_session(cores=2, shuffle_partitions=2), sys.argv[1]).count())")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    run = subprocess.run([sys.executable, "-c", code, sf0001], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0 and int(run.stdout.split()[-1]) > 0, run.stderr[-2000:]
