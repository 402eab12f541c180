"""Profiling: NULL shares, key profiles and coverage, join fan-out, grain changes
and the size and spread of order lines without a product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.operators.aggregate import ADDITIVE_MEASURES, duplicate_groups
from wholesail.operators.relational import key_difference


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """NULL count and percentage (4 places; 0 for an empty table) per column, worst first."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.lit(i).alias("_pos"))
        for i, c in enumerate(cols)])).alias("_c"))
    out = long.select(
        "_c.column_name", "_c.null_count", "_c._pos",
        F.coalesce(F.round(F.try_divide(F.col("_c.null_count") * 100.0, F.col("_rows").cast("double")), 4),
                   F.lit(0.0)).alias("null_pct"))
    if only_missing:
        out = out.where(F.col("null_count") > 0)
    return out.orderBy(F.col("null_count").desc(), F.col("_pos")).select("column_name", "null_count", "null_pct")


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct non-NULL keys, NULL keys, duplicated keys, surplus rows and
    whether the column is a primary key. Two-level aggregation, no self-join."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint")
        .alias("surplus_rows"),
    )
    return agg.withColumn("is_primary_key", (F.col("null_keys") == 0) & (F.col("duplicated_keys") == 0))


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys on each side, left-only, right-only and shared, and
    the match rate 100 × shared / left (0 when the left is empty). One full
    outer join of the two distinct key sets."""
    lk = left.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_l", F.lit(True))
    rk = right.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_r", F.lit(True))
    both = lk.join(rk, on=key, how="full_outer")
    agg = both.agg(
        F.count_if(F.col("_l").isNotNull()).alias("left_keys"),
        F.count_if(F.col("_r").isNotNull()).alias("right_keys"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNull()).alias("left_only"),
        F.count_if(F.col("_l").isNull() & F.col("_r").isNotNull()).alias("right_only"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).alias("shared"),
    )
    rate = F.coalesce(F.try_divide(F.col("shared") * 100.0, F.col("left_keys").cast("double")), F.lit(0.0))
    return agg.withColumn("match_rate", rate)


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct customer ids of the CRM that never placed an order (exact match)."""
    return key_difference(customers, orders, "customer_id")


def join_fanout(base: DataFrame, lookups: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Rows of ``base`` before and after a left join to each lookup, and the
    lookup's duplicated keys. Computed from per-key counts: rows after =
    Σ base rows per key × max(1, lookup rows per key), so no join is run at
    detail level."""
    base_counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_b"))
    rows_before = base.select(F.count(F.lit(1))).scalar()
    out = None
    for name, lk in lookups.items():
        lk_counts = lk.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
        joined = base_counts.join(lk_counts.where(F.col(key).isNotNull()), on=key, how="left")
        after = joined.agg(F.sum(F.col("_b") * F.coalesce(F.col("_k"), F.lit(1))).cast("bigint").alias("rows_after"))
        dup = lk_counts.where(F.col(key).isNotNull() & (F.col("_k") > 1)).select(F.count(F.lit(1))).scalar()
        part = after.select(F.lit(name).alias("lookup"), rows_before.alias("rows_before"), "rows_after",
                            dup.alias("duplicated_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_key_groups(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys occurring more than once, with their row counts."""
    return duplicate_groups(df.where(F.col(key).isNotNull()), [key], "row_count")


def weather_profile(weather: DataFrame) -> DataFrame:
    """Per city: mean temperature, lowest minimum, highest maximum, mean rainfall,
    humidity and wind, each rounded to 2 places."""
    def r2(c):
        return F.round(c, 2).cast("decimal(38,2)")
    return weather.groupBy("city").agg(
        r2(F.avg("avg_temperature")).alias("mean_temperature"),
        r2(F.min("min_temperature")).alias("lowest_temperature"),
        r2(F.max("max_temperature")).alias("highest_temperature"),
        r2(F.avg("precipitation_mm")).alias("mean_precipitation_mm"),
        r2(F.avg("avg_humidity")).alias("mean_humidity"),
        r2(F.avg("wind_kmh")).alias("mean_wind_kmh"),
    )


def grain_change_impact(fact: DataFrame, grain: Sequence[str], extra: str) -> DataFrame:
    """Rows gained by adding ``extra`` to ``grain`` and whether the six totals stay
    exactly equal. Both grains aggregate the fact once; totals come from them."""
    measures = [F.sum(m).alias(m) for m in ADDITIVE_MEASURES]
    a = fact.groupBy(*grain).agg(*measures)
    b = fact.groupBy(*grain, extra).agg(*measures)

    def totals(df, suffix):
        t = df.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(38,4)").alias(m) for m in ADDITIVE_MEASURES])
        return t.unpivot(["rows"], list(ADDITIVE_MEASURES), "measure", "total").select(
            "measure", F.col("rows").alias(f"rows_{suffix}"), F.col("total").alias(f"total_{suffix}"))

    out = totals(a, "a").join(totals(b, "b"), on="measure")
    return out.select("measure", "rows_a", "rows_b", "total_a", "total_b",
                      (F.col("total_a") == F.col("total_b")).alias("equal"))


def _pct(part, whole):
    return F.coalesce(F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), 4), F.lit(0.0))


def missing_key_impact(lines: DataFrame, key: str = "product_id") -> DataFrame:
    """Lines, quantity, net and cost without a key, and their shares of the totals
    (percentages to 4 places, 0 when a total is 0)."""
    q = F.col("quantity")
    net = q * F.col("unit_sale_price")
    cost = q * F.col("unit_cost")
    miss = F.col(key).isNull()
    agg = lines.agg(
        F.count_if(miss).alias("missing_lines"),
        F.count(F.lit(1)).alias("total_lines"),
        F.coalesce(F.sum(F.when(miss, q)), F.lit(0)).cast("bigint").alias("missing_quantity"),
        F.coalesce(F.sum(q), F.lit(0)).alias("_tq"),
        F.coalesce(F.sum(F.when(miss, net)), F.lit(0)).cast("decimal(38,4)").alias("missing_net"),
        F.sum(net).alias("_tn"),
        F.coalesce(F.sum(F.when(miss, cost)), F.lit(0)).cast("decimal(38,4)").alias("missing_cost"),
        F.sum(cost).alias("_tc"),
    )
    return agg.select(
        "missing_lines", "total_lines", "missing_quantity", "missing_net", "missing_cost",
        _pct(F.col("missing_lines"), F.col("total_lines")).alias("line_share"),
        _pct(F.col("missing_quantity"), F.col("_tq")).alias("quantity_share"),
        _pct(F.col("missing_net"), F.col("_tn")).alias("net_share"),
        _pct(F.col("missing_cost"), F.col("_tc")).alias("cost_share"),
    )


def missing_key_distribution(lines: DataFrame, orders: DataFrame, key: str = "product_id") -> DataFrame:
    """Lines without a key counted by channel, customer and order year, with the
    customers affected; NULL values form their own group."""
    missing = lines.where(F.col(key).isNull()).select("order_id")
    joined = missing.join(orders.select("order_id", "channel_id", "customer_id", "order_date"), "order_id")
    joined = joined.withColumn("order_year", F.year("order_date").cast("string"))
    out = None
    for dim in ("channel_id", "customer_id", "order_year"):
        part = joined.groupBy(F.col(dim).alias("value")).agg(
            F.count(F.lit(1)).alias("missing_lines"),
            F.count_distinct("customer_id").alias("customers_affected"))
        part = part.select(F.lit(dim).alias("dimension"), "value", "missing_lines", "customers_affected")
        out = part if out is None else out.unionByName(part)
    return out
