"""Projections, predicates, defaults, joins and key-set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the listed columns by constants, keeping each column's type."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()
    })


def completeness_score(cols: Sequence[str]) -> Column:
    """Number of the listed columns that are not NULL."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def classify(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first true condition, else ``default``."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def enrich_left(base: DataFrame, lookup: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Many-to-one left equi-join: every base row stays, unmatched lookups read NULL.

    No broadcast hint is given: Catalyst broadcasts the lookup when its estimated
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks the
    real size at run time; a larger lookup is joined by a shuffle, with AQE
    splitting skewed keys of the base side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return base.join(lookup, on=keys, how="left")


def key_difference(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of ``a`` absent from ``b``; NULL never matches."""
    left = a.select(key).where(F.col(key).isNotNull()).distinct()
    return left.join(b.select(key), on=key, how="left_anti")


def key_intersection(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys present in both ``a`` and ``b``."""
    left = a.select(key).where(F.col(key).isNotNull()).distinct()
    return left.join(b.select(key), on=key, how="left_semi")


def active_on_date(dates: DataFrame, entities: DataFrame, date_col: str, id_col: str,
                   start_col: str, end_col: str) -> DataFrame:
    """One row per (date, entity) where start ≤ date ≤ end; a NULL end is open.

    An interval join without a theta join: each entity's interval, clipped to the
    range of ``dates``, is expanded with ``sequence`` and then equi-joined to the
    dates. Entities with a NULL start or an end before the start give no rows.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    start = F.greatest(F.col(start_col), lo)
    end = F.least(F.coalesce(F.col(end_col), hi), hi)
    spans = (
        entities
        .where(F.col(start_col).isNotNull())
        .where(F.col(end_col).isNull() | (F.col(end_col) >= F.col(start_col)))
        .select(id_col, start.alias("_start"), end.alias("_end"))
        .where(F.col("_start") <= F.col("_end"))
        .select(id_col, F.explode(F.sequence("_start", "_end")).alias(date_col))
    )
    return dates.select(date_col).distinct().join(spans, on=date_col, how="inner").select(date_col, id_col)
