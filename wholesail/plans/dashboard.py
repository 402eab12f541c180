"""The queries behind the sales dashboard, over the analytics overview.

Every visual reads the overview restricted to a half-open date period and
ranks by gross sales. Salesperson visuals leave out the 'UNKNOWN'
salesperson. Shares divide by the period's grand total, taken as a scalar
subquery, so no Cartesian product or single-partition window is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.operators.ranking import keep_top_members, top_k
from wholesail.plans.gold import UNKNOWN_SALESPERSON, month_name_pt

# Period the saved dashboard pages filter on: [start, end).
DEFAULT_PERIOD = (dt.date(2021, 1, 11), dt.date(2026, 1, 26))


def in_period(overview: DataFrame, period: tuple[dt.date, dt.date] | None = DEFAULT_PERIOD) -> DataFrame:
    """Rows with start ≤ order_date < end; all rows when ``period`` is None."""
    if period is None:
        return overview
    start, end = period
    return overview.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))


def _assigned(overview: DataFrame) -> DataFrame:
    return overview.where(F.col("salesperson_id") != F.lit(UNKNOWN_SALESPERSON))


def _gross():
    return F.sum("gross_sales_amount").alias("gross_sales")


def dashboard_kpis(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross, net, margin and margin % (margin / net, NULL when net is 0)."""
    agg = in_period(overview, period).agg(
        F.sum("gross_sales_amount").alias("gross_sales"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("gross_margin_amount").alias("margin"))
    return agg.select("gross_sales", "net_sales", "margin",
                      F.try_divide(F.col("margin").cast("double"), F.col("net_sales").cast("double")).alias("margin_pct"))


def date_hierarchy(overview: DataFrame) -> DataFrame:
    """One row per day from 1 January of the first year to 31 December of the last."""
    bounds = overview.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date"))
    d = F.col("date")
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter_label"),
        F.month(d).alias("month"),
        month_name_pt(F.month(d)).alias("month_name"),
        F.dayofmonth(d).alias("day"),
    )


def monthly_sales_trend(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross and net sales by year and month."""
    return in_period(overview, period).groupBy("year", "month").agg(
        _gross(), F.sum("net_sales_amount").alias("net_sales"))


def top_products_gross(overview: DataFrame, period=DEFAULT_PERIOD, sizes=(5, 20)) -> DataFrame:
    """Top product names by gross sales, one list per size; ties by name."""
    rows = in_period(overview, period)
    out = None
    for n in sizes:
        part = top_k(rows, ["product_name"], F.sum("gross_sales_amount"), n, "gross_sales").select(
            F.lit(n).alias("top_n"), "rank", "product_name", "gross_sales")
        out = part if out is None else out.unionByName(part)
    return out


def sales_by_channel(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross sales per channel name, largest first."""
    return (in_period(overview, period).groupBy("channel_name").agg(_gross())
            .orderBy(F.col("gross_sales").desc(), F.col("channel_name").asc()))


def _mix(overview: DataFrame, period, dims: list[str]) -> DataFrame:
    """Gross per value of each dimension and its share of the period total.

    The period total is the sum of one dimension's group totals (NULL values
    form a group), taken by a window partitioned by dimension over the
    already-aggregated rows, so the detail rows are scanned once.
    """
    rows = in_period(overview, period)
    out = None
    for d in dims:
        part = rows.groupBy(F.col(d).alias("value")).agg(_gross())
        part = part.select(F.lit(d).alias("dimension"), "value", "gross_sales")
        out = part if out is None else out.unionByName(part)
    total = F.sum("gross_sales").over(Window.partitionBy("dimension"))
    share = F.try_divide(F.col("gross_sales").cast("double"), total.cast("double"))
    return out.select("dimension", "value", "gross_sales", share.alias("share"))


def product_mix(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross by category, and gross with its share of the period total by brand.

    Both dimensions carry a share; each dimension's shares sum to 1.
    """
    return _mix(overview, period, ["category", "brand"])


def customer_mix(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross by customer city, and gross with share by segment and by commercial cluster."""
    return _mix(overview, period, ["customer_city", "segment", "commercial_cluster"])


def top_customers_gross(overview: DataFrame, period=DEFAULT_PERIOD, n: int = 20) -> DataFrame:
    """The n customers with the highest gross sales; ties by customer id."""
    return top_k(in_period(overview, period), ["customer_id"], F.sum("gross_sales_amount"), n,
                 "gross_sales").select("rank", "customer_id", "gross_sales")


def salesperson_ranking(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross sales per assigned salesperson, largest first."""
    return (_assigned(in_period(overview, period)).groupBy("salesperson_id").agg(_gross())
            .orderBy(F.col("gross_sales").desc(), F.col("salesperson_id").asc()))


def salesperson_by_year(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross sales per year and assigned salesperson."""
    return _assigned(in_period(overview, period)).groupBy("year", "salesperson_id").agg(_gross())


def salesperson_by_channel(overview: DataFrame, period=DEFAULT_PERIOD) -> DataFrame:
    """Gross sales per channel and assigned salesperson."""
    return _assigned(in_period(overview, period)).groupBy("channel_name", "salesperson_id").agg(_gross())


def salesperson_top_products(overview: DataFrame, period=DEFAULT_PERIOD, n: int = 10) -> DataFrame:
    """The overall top n products by gross among assigned rows, split by salesperson.

    Not a top n per person: members are ranked once, after leaving out
    unassigned rows, then broken down.
    """
    rows = _assigned(in_period(overview, period))
    members = keep_top_members(rows, "product_name", F.sum("gross_sales_amount"), n)
    return members.groupBy("product_name", "salesperson_id").agg(_gross())


def monthly_channel_margin(overview: DataFrame, period=None) -> DataFrame:
    """Gross, net, margin and margin % (margin / net, NULL when net is 0) by
    year, month and channel."""
    agg = in_period(overview, period).groupBy("year", "month", "channel_name").agg(
        F.sum("gross_sales_amount").alias("gross_sales"),
        F.sum("net_sales_amount").alias("net_sales"),
        F.sum("gross_margin_amount").alias("margin"))
    return agg.withColumn("margin_pct", F.try_divide(F.col("margin").cast("double"),
                                                     F.col("net_sales").cast("double")))
