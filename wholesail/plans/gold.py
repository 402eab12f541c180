"""Gold layer: dimensions, the sales fact, three marts and the analytics overview.

The fact reads the cleaned feeds (not the dimensions), as one row per
deduplicated order line with a product, and copies the dimension attributes
in so the marts and the overview are plain aggregations of it.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.functions.numeric import line_amounts
from wholesail.operators.aggregate import sales_measures
from wholesail.operators.relational import enrich_left, fill_defaults
from wholesail.operators.window import partition_total
from wholesail.plans.gates import fail_on_nulls, fail_on_repeated_key, fail_rows

# Portuguese month names, January first.
MONTH_NAMES_PT = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
                  "Setembro", "Outubro", "Novembro", "Dezembro")
# Portuguese weekday names, Monday first.
DAY_NAMES_PT = ("Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
                "Sábado", "Domingo")
# Salesperson id given to fact rows whose order names none.
UNKNOWN_SALESPERSON = "UNKNOWN"

CALENDAR_COLUMNS = ("calendar_date", "year", "month", "day", "quarter", "month_name", "day_of_week",
                    "day_name", "is_weekend", "is_month_start", "is_month_end")


def month_name_pt(month) -> F.Column:
    """Portuguese name of a month number."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_PT]), month)


def calendar_attributes(date_col: str = "calendar_date") -> list[F.Column]:
    """Year, month, day, quarter, Portuguese names, weekday with Monday = 1, weekend,
    month start (day ≤ 5) and month end (day ≥ 25)."""
    d = F.col(date_col)
    weekday = F.weekday(d) + 1
    day = F.dayofmonth(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        day.alias("day"),
        F.quarter(d).alias("quarter"),
        month_name_pt(F.month(d)).alias("month_name"),
        weekday.alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_PT]), weekday).alias("day_name"),
        (weekday >= 6).alias("is_weekend"),
        (day <= 5).alias("is_month_start"),
        (day >= 25).alias("is_month_end"),
    ]


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with the calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    return days.select("calendar_date", *calendar_attributes())


def dim_calendar(calendar: DataFrame, enforce: bool = True) -> DataFrame:
    """Calendar dimension: the eleven calendar columns, one row per date, no NULLs."""
    out = calendar.select(*CALENDAR_COLUMNS)
    if not enforce:
        return out
    out = fail_on_nulls(out, CALENDAR_COLUMNS, "gold calendar")
    return fail_on_repeated_key(out, ["calendar_date"], "gold calendar")


CUSTOMER_ATTRIBUTES = ("customer_type", "customer_city", "district", "segment", "value_potential",
                       "commercial_cluster", "customer_status")


def dim_customer(orders_customers: DataFrame, enforce: bool = True) -> DataFrame:
    """Customer dimension holding only customers with at least one order."""
    cols = ("customer_id", *CUSTOMER_ATTRIBUTES)
    out = orders_customers.select(*cols).distinct()
    if not enforce:
        return out
    out = fail_on_nulls(out, cols, "gold customer")
    return fail_on_repeated_key(out, ["customer_id"], "gold customer")


PRODUCT_COLUMNS = ("product_id", "product_name", "category", "brand", "weight_grams", "list_price",
                   "base_cost", "supplier_id", "launched_on", "ended_on", "product_status", "popularity",
                   "promo_sensitivity", "seasonal_factor")


def dim_product(products: DataFrame, lines: DataFrame, enforce: bool = True) -> DataFrame:
    """Product dimension holding only products sold on some order line.

    A sold id missing from the master fails, as does a repeated product id.
    """
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    master = products.select(*PRODUCT_COLUMNS).withColumn("_in_master", F.lit(True))
    out = sold.join(master, on="product_id", how="left")
    if not enforce:
        return out.select(*PRODUCT_COLUMNS)
    out = fail_rows(out, {"sold product missing from master": F.col("_in_master").isNull()}, "gold product")
    out = out.select(*PRODUCT_COLUMNS)
    return fail_on_repeated_key(out, ["product_id"], "gold product")


def dim_channel(channels: DataFrame, enforce: bool = True) -> DataFrame:
    """Channel dimension: id, name and description; unique and without NULLs."""
    cols = ("channel_id", "channel_name", "channel_description")
    if not enforce:
        return channels.select(*cols)
    out = fail_on_nulls(channels.select(*cols), cols, "gold channel")
    return fail_on_repeated_key(out, ["channel_id"], "gold channel")


def dim_supplier(suppliers: DataFrame, enforce: bool = True) -> DataFrame:
    """Supplier dimension: six columns and lineage; unique id; key columns filled."""
    cols = ("supplier_id", "supplier_name", "country", "supplier_status", "legacy_code", "synced_at",
            "load_date", "ingestion_timestamp", "source_file")
    if not enforce:
        return suppliers.select(*cols)
    out = fail_on_nulls(suppliers.select(*cols), ("supplier_id", "supplier_name", "country"), "gold supplier")
    return fail_on_repeated_key(out, ["supplier_id"], "gold supplier")


WEATHER_COLUMNS = ("weather_date", "city", "avg_temperature", "min_temperature", "max_temperature",
                   "did_rain", "precipitation_mm", "avg_humidity", "wind_kmh", "weather_source")


def dim_weather(weather: DataFrame, enforce: bool = True) -> DataFrame:
    """Weather dimension keyed by (date, city) with the readings and their source."""
    if not enforce:
        return weather.select(*WEATHER_COLUMNS)
    out = fail_on_nulls(weather.select(*WEATHER_COLUMNS), WEATHER_COLUMNS, "gold weather")
    return fail_on_repeated_key(out, ["weather_date", "city"], "gold weather")


FACT_COLUMNS = (
    "line_id", "order_id", "order_date", "customer_id", "product_id", "channel_id", "salesperson_id",
    "supplier_id", "product_name", "category", "brand", "product_status", "channel_name", "year",
    "quarter", "month", "month_name", "customer_type", "customer_city", "district", "segment",
    "commercial_cluster", "customer_status", "quantity_sold", "gross_sales_amount", "net_sales_amount",
    "total_cost_amount", "gross_margin_amount", "line_count", "order_total_amount",
)


def fact_sales(lines: DataFrame, orders_customers: DataFrame, products: DataFrame, channels: DataFrame,
               calendar: DataFrame, enforce: bool = True) -> DataFrame:
    """Sales fact: one row per deduplicated order line with a product.

    Lines join their order header (a line without one fails the job), then
    product, channel and calendar attributes by many-to-one left joins. A
    missing salesperson becomes 'UNKNOWN'. Amounts follow ``line_amounts`` and
    each row carries its order's total net over the order's fact rows.

    Without ``enforce`` nothing raises: lines without a header are left out
    (an inner join) and NULL attributes stay, for checks to count.

    Plan: lines are shuffled once, by order_id and before any attribute widens them. Their
    order's total and its header are both found there; the small lookups are broadcast by
    Catalyst's size check.
    """
    with_product = lines.where(F.col("product_id").isNotNull()).select(
        "line_id", "order_id", "product_id", "quantity", "unit_list_price", "unit_sale_price", "unit_cost")
    with_product = partition_total(with_product, "order_id", F.col("quantity") * F.col("unit_sale_price"), "order_total_amount")
    headers = orders_customers.select(
        "order_id", "order_date", "customer_id", "channel_id", "salesperson_id", "customer_type",
        "customer_city", "district", "segment", "commercial_cluster", "customer_status",
        F.lit(True).alias("_has_header"))
    product_lookup = products.select("product_id", "product_name", "category", "brand", "product_status",
                                     "supplier_id")
    channel_lookup = channels.select("channel_id", "channel_name")
    calendar_lookup = calendar.select(F.col("calendar_date").alias("order_date"), "year", "quarter", "month",
                                      "month_name")
    if enforce:
        # The gated lookups are rebalanced: their joins then meet plain shuffles, whose
        # hot products and dates Spark can split.
        fact = with_product.join(headers, on="order_id", how="left")
        fact = fail_rows(fact, {"order line without order header": F.col("_has_header").isNull()}, "gold fact")
        product_lookup = fail_on_repeated_key(product_lookup, ["product_id"], "gold fact: product lookup").hint("rebalance")
        calendar_lookup = fail_on_repeated_key(calendar_lookup, ["order_date"], "gold fact: calendar lookup").hint("rebalance")
    else:
        fact = with_product.join(headers, on="order_id", how="inner")
    fact = enrich_left(fact, product_lookup, "product_id")
    fact = enrich_left(fact, channel_lookup, "channel_id")
    fact = enrich_left(fact, calendar_lookup, "order_date")
    fact = fill_defaults(fact, {"salesperson_id": UNKNOWN_SALESPERSON})
    fact = line_amounts(fact.withColumnRenamed("quantity", "quantity_sold"), quantity="quantity_sold")
    if not enforce:
        return fact.select(*FACT_COLUMNS)
    fact = fail_rows(fact, {
        "NULL product_name": F.col("product_name").isNull(),
        "NULL channel_name": F.col("channel_name").isNull(),
        "NULL year": F.col("year").isNull(),
        "NULL salesperson_id": F.col("salesperson_id").isNull(),
    }, "gold fact")
    return fact.select(*FACT_COLUMNS)


MART_CUSTOMER_SALES_KEYS = ("order_date", "customer_id", "channel_id")
MART_SALES_PERFORMANCE_KEYS = ("order_date", "product_id", "channel_id")
MART_SALES_PERFORMANCE_ATTRIBUTES = ("year", "quarter", "month", "month_name", "product_name", "category",
                                     "brand", "product_status", "channel_name", "supplier_id")
MART_CUSTOMER_PRODUCT_KEYS = ("order_date", "customer_id", "product_id")
MART_CUSTOMER_PRODUCT_ATTRIBUTES = ("customer_type", "customer_city", "district", "segment",
                                    "commercial_cluster", "product_name", "category", "brand")
OVERVIEW_KEYS = ("order_date", "customer_id", "product_id", "channel_id", "salesperson_id")
OVERVIEW_ATTRIBUTES = ("year", "quarter", "month", "month_name", "customer_type", "customer_city", "segment",
                       "commercial_cluster", "product_name", "category", "brand", "product_status",
                       "channel_name")


# Fact rows that one task aggregates: with their attributes they fill some 70 MB in each step of it.
ROWS_PER_PARTITION = 100_000


def grain_partitions(lines: DataFrame) -> int | None:
    """The number of partitions in which to aggregate the fact made of ``lines``, so that a task's
    memory doesn't grow with the table; None if Spark's own choice, at least one for each core, is
    as fine. Counts the rows, so give it a stored table."""
    wanted = ceil(lines.count() / ROWS_PER_PARTITION)
    return wanted if wanted > lines.sparkSession.sparkContext.defaultParallelism else None


def aggregate_grain(fact: DataFrame, keys: tuple[str, ...], attributes: tuple[str, ...] = (),
                    with_average: bool = True, partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """The sales measures of ``fact`` at a grain.

    Attributes constant within a grain are grouping columns too: that keeps
    every aggregate buffer fixed-width so Spark uses hash aggregation. The fact is dealt out
    by day and product (or customer) first, in ``partitions`` partitions if given: distinct
    orders then need no shuffle of their own, and neither do later groups by these columns.
    No product or customer is large within a day.

    With ``in_order`` it is dealt out by ranges of the keys instead, for a table that is written
    in their order: neither that nor a check of the keys then shuffles the rows again. A fact
    stored by date is also shuffled in runs of like rows, which take less room.
    """
    if in_order:
        dealt = fact.repartitionByRange(partitions, *keys) if partitions else fact.repartitionByRange(*keys)
    else:
        dealt_by = ("order_date", "product_id" if "product_id" in keys else "customer_id")
        dealt = fact.repartition(partitions, *dealt_by) if partitions else fact.repartition(*dealt_by)
    return dealt.groupBy(*keys, *attributes).agg(*sales_measures(with_average))


def mart_customer_sales(fact: DataFrame, partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """Daily sales per customer and channel."""
    return aggregate_grain(fact, MART_CUSTOMER_SALES_KEYS, partitions=partitions, in_order=in_order)


def mart_sales_performance(fact: DataFrame, partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """Daily sales per product and channel with calendar, product and channel attributes."""
    return aggregate_grain(fact, MART_SALES_PERFORMANCE_KEYS, MART_SALES_PERFORMANCE_ATTRIBUTES, partitions=partitions,
                           in_order=in_order)


def mart_customer_product_mix(fact: DataFrame, partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """Daily sales per customer and product with their attributes."""
    return aggregate_grain(fact, MART_CUSTOMER_PRODUCT_KEYS, MART_CUSTOMER_PRODUCT_ATTRIBUTES, partitions=partitions,
                           in_order=in_order)


def sales_overview(fact: DataFrame, partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """Analytics table at date × customer × product × channel × salesperson grain,
    the 'UNKNOWN' salesperson included; seven measures, no average."""
    return aggregate_grain(fact, OVERVIEW_KEYS, OVERVIEW_ATTRIBUTES, with_average=False, partitions=partitions,
                           in_order=in_order)
