"""Exact aggregations and distinct operators. Spark runs them as partial + final
aggregates, so hot keys are combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six additive measures of a sales grain, in output order.
ADDITIVE_MEASURES = (
    "quantity_sold",
    "gross_sales_amount",
    "net_sales_amount",
    "total_cost_amount",
    "gross_margin_amount",
    "line_count",
)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, chosen repeatably: the smallest of the remaining columns.

    An aggregate, not a window, so a hot key is reduced map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def sales_measures(with_average: bool = True, measures: Sequence[str] = ADDITIVE_MEASURES) -> list[Column]:
    """Aggregate expressions: sums of the additive measures, distinct orders and,
    optionally, the mean order total over the group's lines."""
    exprs = [F.sum(m).alias(m) for m in measures]
    exprs.append(F.count_distinct("order_id").alias("order_count"))
    if with_average:
        exprs.append(F.avg("order_total_amount").alias("avg_order_total_amount"))
    return exprs


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table, by count descending then value."""
    return df.groupBy(col).count().orderBy(F.desc("count"), F.asc_nulls_first(col))


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Keys occurring more than once, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
