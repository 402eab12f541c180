"""Sorted previews, top-k groups and keeping all rows of the top members.

Top-k is a global ``orderBy().limit(k)``: Spark plans it as a
``TakeOrderedAndProject`` that keeps k rows per task, so the sort never
gathers the full input in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_preview(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Multi-key, mixed-direction sort with a limit."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, dims: Sequence[str], measure: Column, k: int, name: str,
          rank_col: str | None = "rank") -> DataFrame:
    """The k largest groups of ``dims`` by ``measure``; ties by the dims ascending.

    With ``rank_col`` set, the rows carry their 1-based rank.
    """
    grouped = df.groupBy(*dims).agg(measure.alias(name))
    top = grouped.orderBy(F.col(name).desc_nulls_last(), *[F.col(d).asc_nulls_first() for d in dims]).limit(k)
    if rank_col is None:
        return top
    # k rows at most: the ranking window runs over the limited result only.
    from pyspark.sql import Window
    w = Window.orderBy(F.col(name).desc_nulls_last(), *[F.col(d).asc_nulls_first() for d in dims])
    return top.select(F.row_number().over(w).alias(rank_col), *dims, name)


def keep_top_members(df: DataFrame, dim: str, measure: Column, n: int) -> DataFrame:
    """All rows of the ``n`` members of ``dim`` with the largest measure."""
    members = top_k(df, [dim], measure, n, "_m", rank_col=None).select(dim)
    return df.join(members, on=dim, how="left_semi")
