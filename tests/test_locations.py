import os

import pytest
from pyspark.sql import functions as F

from wholesail.plans import jobs


def test_unknown_regions_are_counted(spark, sf0001, tmp_path):
    listed = spark.read.parquet(os.path.join(sf0001, "ref_locations.parquet"))
    wrong = F.when(F.col("location_id") == listed.agg(F.min("location_id")).first()[0], "Atlantis").otherwise(F.col("region"))
    listed.withColumn("region", wrong).write.parquet(str(tmp_path / "ref_locations.parquet"))
    assert jobs.clean_locations(spark, str(tmp_path)).count() == listed.count() == 22
    assert jobs.location_rules(spark, str(tmp_path)).first().violations == 1
    assert jobs.location_rules(spark, sf0001).first().violations == pytest.approx(0)
