"""Job gates.

Row-level gates are attached lazily: a filter whose predicate raises when a
row breaks a rule. It runs inside the same scan and whole-stage-codegen span
as the job itself, so checking costs no extra pass over the data. Gates that
need a whole table (row counts, grain, reconciled totals) run as one fused
aggregate over a written table; see ``wholesail.plans.quality``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class GateError(ValueError):
    """A job's input or output broke one of its rules."""


def fail_rows(df: DataFrame, violations: Mapping[str, Column], table: str) -> DataFrame:
    """Raise, when evaluated, on the first row where a violation predicate is true.

    A NULL predicate does not fail. Rows pass through unchanged.
    """
    checks = [
        F.when(F.coalesce(pred, F.lit(False)), F.raise_error(F.lit(f"{table}: {name}")))
        for name, pred in violations.items()
    ]
    if not checks:
        return df
    return df.where(F.coalesce(*[c.cast("boolean") for c in checks], F.lit(True)))


def fail_on_nulls(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Raise on a NULL in any of ``cols`` (one SQL predicate, parsed once)."""
    if not cols:
        return df
    checks = ", ".join(
        f"CASE WHEN `{c}` IS NULL THEN CAST(raise_error('{table}: NULL {c}') AS BOOLEAN) END" for c in cols)
    return df.where(F.expr(f"coalesce({checks}, true)"))


def fail_on_repeated_key(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Raise when a key occurs on more than one row.

    A window count over the key: its hash partitioning is the one a later
    shuffle join on the same key needs, so Spark can reuse it.
    """
    w = Window.partitionBy(*keys)
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(w))
    label = ", ".join(keys)
    return fail_rows(counted, {f"repeated {label}": F.col("_key_rows") > 1}, table).drop("_key_rows")
