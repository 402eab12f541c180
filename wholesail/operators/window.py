"""Window operators: per-key deduplication, partition totals, ties, lags, rolling means.

Top-1-per-key filters keep the ``row_number() == 1`` shape so Spark plans a
partial ``WindowGroupLimit`` before the shuffle: each map task forwards at most
one row per key, which also tames hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.operators.relational import completeness_score
from wholesail.session import written

# Recency order of landed copies: latest ingestion first, then load day, then file.
LINEAGE_ORDER = ("ingestion_timestamp", "load_date", "source_file")


def _keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_latest(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = LINEAGE_ORDER,
                 break_ties: bool = False) -> DataFrame:
    """Keep the top row per key by the ``order`` columns, all descending (NULLs last).

    Feeds whose copies tied on ``order`` are identical need no further tie-break,
    which lets Spark prune the columns a caller does not read. With
    ``break_ties`` the remaining columns settle ties so the pick is repeatable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordering = [F.col(c).desc_nulls_last() for c in order]
    if break_ties:
        rest = [c for c in df.columns if c not in keys and c not in order]
        ordering += [F.col(c).asc_nulls_last() for c in rest]
    return _keep_first(df, keys, ordering)


def dedup_most_complete(df: DataFrame, key: str | Sequence[str], scored: Sequence[str],
                        tiebreak: Sequence[str]) -> DataFrame:
    """Keep the copy with the most non-NULL ``scored`` columns; ``tiebreak`` columns,
    descending, settle equal scores. An older, fuller copy beats a newer, sparser one."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in tiebreak]
    ordering = ([completeness_score(scored).desc()] + [F.col(c).desc_nulls_last() for c in tiebreak]
                + [F.col(c).asc_nulls_last() for c in rest])
    return _keep_first(df, keys, ordering)


def mark_first(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Put true on one row of each group of equal ``keys`` and false on its others."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1)


def partition_total(df: DataFrame, key: str, col: str | Column, out: str) -> DataFrame:
    """Put the key's total of ``col`` on each of its rows."""
    return df.withColumn(out, F.sum(col).over(Window.partitionBy(key)))


def best_with_ties(df: DataFrame, key: str, score: str, id_col: str) -> DataFrame:
    """Per key: the best row (score descending, id ascending), the best score and how
    many rows share it. One window partitioning, no self-join."""
    part = Window.partitionBy(key)
    ranked = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(id_col).asc())
    return (
        df.withColumn("_best", F.max(score).over(part))
        .withColumn("tied_count", F.count_if(F.col(score) == F.col("_best")).over(part))
        .withColumn("_rn", F.row_number().over(ranked))
        .where(F.col("_rn") == 1)
        .drop("_rn", "_best")
    )


def lag_features(df: DataFrame, key: str, time: str, col: str, lags: Sequence[int],
                 prefix: str = "lag_") -> DataFrame:
    """Value ``n`` rows back within the key, NULL before that."""
    w = Window.partitionBy(key).orderBy(time)
    return df.withColumns({f"{prefix}{n}": F.lag(col, n).over(w) for n in lags})


def rolling_features(df: DataFrame, key: str, time: str, col: str, sizes: Sequence[int],
                     prefix: str = "roll_") -> DataFrame:
    """Mean of the previous ``n`` rows, current row excluded; short frames at the start."""
    base = Window.partitionBy(key).orderBy(time)
    return df.withColumns({
        f"{prefix}{n}": F.avg(F.col(col).cast("double")).over(base.rowsBetween(-n, -1)) for n in sizes
    })


def lower_share(df: DataFrame, col: str, out: str) -> DataFrame:
    """Put on each row the share of all rows whose ``col`` is strictly lower, from 0 to below 1.

    Rows are counted per distinct value, and the values dealt to tasks by range, so no task
    sorts them all; only the row count of each range comes together. NULL has no lower rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_rows"))
    ranges = written(counts.repartitionByRange(col).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.sum("_rows").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    total = df.select(F.count("*")).scalar()
    lower = ranges.join(starts, "_range").select(col, ((F.col("_start") + F.coalesce(F.sum("_rows").over(within), F.lit(0))) / total).alias(out))
    return df.join(lower, col, "left").select(*df.columns, F.coalesce(out, F.lit(0.0)).alias(out))
