import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wholesail.plans.gates import GateError
from wholesail.sources.sinks import compact_table, register_table, replace_table, table_detail


def _check_positive(df):
    if df.where(F.col("v") <= 0).count():
        raise GateError("non-positive v")


def test_replace_validates_then_registers(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    good = spark.createDataFrame([(i, i % 3) for i in range(1, 50)], "v int, k int")
    path = replace_table(spark, good, target, cluster_by=["k", "v"], check=_check_positive, name="sinktest.t")
    assert spark.table("sinktest.t").count() == 49
    bad = spark.createDataFrame([(0, 1)], "v int, k int")
    with pytest.raises(GateError):
        replace_table(spark, bad, target, check=_check_positive, name="sinktest.t")
    # The failed version was never published.
    assert spark.table("sinktest.t").count() == 49
    # Range-partitioned by the clustering columns: files hold non-overlapping key ranges.
    ranges = sorted((r.lo, r.hi) for r in spark.read.parquet(path).groupBy("_metadata.file_path")
                    .agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_compact_and_detail(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src = os.path.join(base, "src")
    spark.range(100).repartition(7).write.parquet(src)
    out = compact_table(spark, src, os.path.join(base, "dst"), cluster_by=["id"], files=1)
    d = table_detail(spark, out).first()
    assert d.format == "parquet" and d.num_files == 1 and d.size_in_bytes > 0
    assert spark.read.parquet(out).count() == 100
    register_table(spark, "sinktest.compacted", out)
    assert spark.table("sinktest.compacted").count() == 100
