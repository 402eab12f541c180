"""Business KPIs and breakdowns over the sales fact and marts.

Order counts come from distinct order ids of the fact: a mart's
``order_count`` is distinct within each of its groups, so summing it over
products or days overcounts orders that span groups (``kpi_consistency``
shows by how much).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.operators.ranking import top_k


def _measures_2dp():
    return [
        F.sum("quantity_sold").alias("quantity_sold"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
        F.round(F.sum("gross_margin_amount"), 2).cast("decimal(38,2)").alias("gross_margin_amount"),
        F.count_distinct("order_id").alias("order_count"),
    ]


def average_ticket(net, orders):
    """Revenue per order, NULL when there are no orders."""
    return F.try_divide(net, orders.cast("decimal(20,0)")).cast("decimal(38,6)")


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Net revenue, distinct orders and the average ticket (revenue per order)."""
    agg = fact.agg(F.sum("net_sales_amount").alias("net_revenue"),
                   F.count_distinct("order_id").alias("order_count"))
    return agg.select("net_revenue", "order_count",
                      average_ticket(F.col("net_revenue"), F.col("order_count")).alias("average_ticket"))


def kpi_consistency(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """The KPIs from the fact and from each mart; mart order counts are sums of
    per-group distinct counts and may exceed the fact's."""
    rows = [sales_kpis(fact).select(F.lit("fact_sales").alias("source"), "*")]
    for name, mart in marts.items():
        agg = mart.agg(F.sum("net_sales_amount").alias("net_revenue"),
                       F.sum("order_count").alias("order_count"))
        rows.append(agg.select(F.lit(name).alias("source"), "net_revenue", "order_count",
                               average_ticket(F.col("net_revenue"), F.col("order_count")).alias("average_ticket")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def top_customers_net(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the highest net revenue; ties by customer id."""
    grouped = fact.groupBy("customer_id").agg(
        F.sum("net_sales_amount").alias("net_revenue"),
        F.sum("gross_margin_amount").cast("decimal(38,4)").alias("gross_margin_amount"),
        F.sum("quantity_sold").alias("quantity_sold"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return _rank_limit(grouped, "net_revenue", ["customer_id"], k).select(
        "rank", "customer_id", "net_revenue", "gross_margin_amount", "quantity_sold", "order_count")


def top_products_net(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest net revenue; ties by product id."""
    grouped = fact.groupBy("product_id", "product_name").agg(
        F.sum("net_sales_amount").alias("net_revenue"), F.sum("quantity_sold").alias("quantity_sold"))
    return _rank_limit(grouped, "net_revenue", ["product_id", "product_name"], k).select(
        "rank", "product_id", "product_name", "net_revenue", "quantity_sold")


def top_combinations(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top k customer × product × channel and customer × product combinations by net."""
    net = F.sum("net_sales_amount")
    a = top_k(fact, ["customer_id", "product_id", "channel_name"], net, k, "net_revenue")
    b = top_k(fact.withColumn("channel_name", F.lit(None).cast("string")),
              ["customer_id", "product_id", "channel_name"], net, k, "net_revenue")
    cols = ["rank", "customer_id", "product_id", "channel_name", "net_revenue"]
    return (a.select(F.lit("customer_product_channel").alias("level"), *cols)
            .unionByName(b.select(F.lit("customer_product").alias("level"), *cols)))


def _rank_limit(grouped: DataFrame, measure: str, ties: list[str], k: int) -> DataFrame:
    from pyspark.sql import Window
    order = [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_first() for t in ties]
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def customer_breakdown(fact: DataFrame) -> DataFrame:
    """Net, margin (2 places), quantity and distinct orders by segment, customer type
    and district; NULL values form their own group."""
    return _breakdown(fact, ["segment", "customer_type", "district"])


def _breakdown(fact: DataFrame, dims: list[str]) -> DataFrame:
    out = None
    for d in dims:
        part = fact.groupBy(F.col(d).alias("value")).agg(*_measures_2dp()).select(
            F.lit(d).alias("dimension"), "value", "quantity_sold", "net_sales_amount", "gross_margin_amount",
            "order_count")
        out = part if out is None else out.unionByName(part)
    return out


def product_channel_breakdown(fact: DataFrame) -> DataFrame:
    """The same measures by channel, by product and by customer × product."""
    levels = {
        "channel": ["channel_name"],
        "product": ["product_id"],
        "customer_product": ["customer_id", "product_id"],
    }
    out = None
    for level, dims in levels.items():
        part = fact.groupBy(*dims).agg(*_measures_2dp())
        for c in ("channel_name", "product_id", "customer_id"):
            if c not in dims:
                part = part.withColumn(c, F.lit(None).cast("string"))
        part = part.select(F.lit(level).alias("level"), "channel_name", "product_id", "customer_id",
                           "quantity_sold", "net_sales_amount", "gross_margin_amount", "order_count")
        out = part if out is None else out.unionByName(part)
    return out


def daily_sales(fact: DataFrame) -> DataFrame:
    """The six additive measures and distinct orders per order date."""
    from wholesail.operators.aggregate import sales_measures
    return fact.groupBy("order_date").agg(*sales_measures(with_average=False))
