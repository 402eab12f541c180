"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unpivot_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[str],
                    name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """One wide row to ``(name, value)`` rows; the metric columns must share a type."""
    return df.unpivot(list(ids), list(metrics), name_col, value_col)
