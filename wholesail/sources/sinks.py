"""Writing curated tables: full replacement laid out by clustering columns,
compaction, registration in the session catalog and a table's file detail.

A replacement writes a new directory, checks it, and only then is the table
pointed at it, so readers never see an unchecked table. One writer per table
is assumed; there is no transaction log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _version_path(target: str) -> str:
    return f"{target.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str] = (), partitions: int | None = None,
                    partition_by: Sequence[str] = (), dealt: bool = False) -> str:
    """Write ``df`` as Parquet, range-partitioned and sorted by ``cluster_by`` so
    row-group statistics let later scans skip data on those columns. With ``dealt`` it
    is range-partitioned by them already."""
    out = df
    if cluster_by:
        cols = [F.col(c) for c in cluster_by]
        if not dealt:
            out = out.repartitionByRange(partitions, *cols) if partitions else out.repartitionByRange(*cols)
        out = out.sortWithinPartitions(*cols)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_table(spark: SparkSession, df: DataFrame, target: str, cluster_by: Sequence[str] = (),
                  check: Callable[[DataFrame], None] | None = None, name: str | None = None,
                  partitions: int | None = None) -> str:
    """Write a new version under ``target``, run ``check`` on what was written
    (it raises to stop), then register it as ``name``. Returns the version path."""
    path = write_clustered(df, _version_path(target), cluster_by, partitions)
    written = spark.read.parquet(path)
    if check is not None:
        check(written)
    if name:
        register_table(spark, name, path)
    return path


def compact_table(spark: SparkSession, source: str, target: str, cluster_by: Sequence[str] = (),
                  files: int = 1) -> str:
    """Rewrite a table's rows into ``files`` clustered files in a new directory."""
    return write_clustered(spark.read.parquet(source), _version_path(target), cluster_by, files)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Point ``[database.]name`` at ``path`` (an external Parquet table); the
    database is created if needed. Files are never deleted by re-pointing."""
    if "." in name:
        db = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def register_parts(spark: SparkSession, name: str, version: str, schema: StructType, parts: Mapping[str, str]) -> None:
    """Point the view ``name`` at a table whose partitions lie in different folders.

    ``parts`` maps each value of the partition column ``part`` to its folder. The table is
    created as ``<name>_<version>`` first and the view switched to it in one statement, so
    readers see either all old or all new partitions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != "part")
    table = f"{name}_{version}"
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({columns}, part STRING) USING parquet PARTITIONED BY (part) "
                  f"LOCATION '{next(iter(parts.values())).rsplit('/', 1)[0]}'")
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"PARTITION (part='{p}') LOCATION '{path}'" for p, path in sorted(parts.items())))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """Format, file count and bytes of a Parquet table. Lists its files without opening them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("length")
    return files.agg(F.lit("parquet").alias("format"), F.count(F.lit(1)).alias("num_files"),
                     F.sum("length").alias("size_in_bytes"))
