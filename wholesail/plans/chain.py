"""The sales chain from raw feeds to the overview, built lazily from a table folder.

``SalesChain(spark, base_dir)`` reads the raw feeds under ``base_dir`` and
exposes each layer as a lazily built DataFrame. Nothing runs until a caller
acts on a result; each property builds its plan once per chain object, so a
query that needs both the fact and a mart shares one fact plan and Spark can
reuse its shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wholesail.plans import gold, silver
from wholesail.session import written
from wholesail.sources.tables import RawTables


class SalesChain:
    """With ``enforce`` false no gate raises anywhere in the chain, so checks,
    profiles and the audit can count what a gated run would stop on."""

    def __init__(self, spark: SparkSession, base_dir: str, enforce: bool = True):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.enforce = enforce

    # silver
    @cached_property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.raw.crm_customers, self.enforce)

    @cached_property
    def segments(self) -> DataFrame:
        return silver.clean_segments(self.raw.crm_segments, self.enforce)

    @cached_property
    def statuses(self) -> DataFrame:
        return silver.clean_statuses(self.raw.crm_statuses, self.enforce)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.raw.erp_orders, enforce=self.enforce)

    @cached_property
    def order_lines(self) -> DataFrame:
        return silver.clean_order_lines(self.raw.erp_order_lines, self.enforce)

    @cached_property
    def products(self) -> DataFrame:
        return silver.clean_products(self.raw.erp_products, self.enforce)

    @cached_property
    def salespersons(self) -> DataFrame:
        return silver.clean_salespersons(self.raw.erp_salespersons, self.enforce)

    @cached_property
    def suppliers(self) -> DataFrame:
        return silver.clean_suppliers(self.raw.erp_suppliers, self.enforce)

    @cached_property
    def channels(self) -> DataFrame:
        return silver.clean_channels(self.raw.ref_channels, self.enforce)

    @cached_property
    def calendar(self) -> DataFrame:
        return silver.clean_calendar(self.raw.ref_calendar, self.enforce)

    @cached_property
    def weather(self) -> DataFrame:
        return silver.clean_weather(self.raw.weather_daily, self.enforce)

    @cached_property
    def web_events(self) -> DataFrame:
        return silver.clean_web_events(self.raw.web_event_logs, self.enforce)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.clean_locations(self.raw.ref_locations, self.enforce)

    @cached_property
    def orders_standardized(self) -> DataFrame:
        """Typed order headers before exact-row deduplication. Integration picks one
        copy per order id anyway, and exact copies are identical, so it can skip
        the all-column shuffle of ``orders``."""
        return silver.clean_orders(self.raw.erp_orders, exact_distinct=False, enforce=self.enforce)

    @cached_property
    def orders_customers(self) -> DataFrame:
        return silver.integrate_orders_customers(self.orders_standardized, self.customers, self.segments,
                                                 self.statuses, self.enforce)

    # gold
    @cached_property
    def dim_calendar(self) -> DataFrame:
        return gold.dim_calendar(self.calendar, self.enforce)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.orders_customers, self.enforce)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.order_lines, self.enforce)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return gold.dim_channel(self.channels, self.enforce)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return gold.dim_supplier(self.suppliers, self.enforce)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return gold.dim_weather(self.weather, self.enforce)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_sales(self.order_lines, self.orders_customers, self.products, self.channels,
                               self.calendar, self.enforce)

    @cached_property
    def grain_partitions(self) -> int | None:
        return gold.grain_partitions(self.raw.erp_order_lines)

    @cached_property
    def mart_customer_sales(self) -> DataFrame:
        return gold.mart_customer_sales(self.fact, self.grain_partitions)

    @cached_property
    def mart_sales_performance(self) -> DataFrame:
        return gold.mart_sales_performance(self.fact, self.grain_partitions)

    @cached_property
    def mart_customer_product_mix(self) -> DataFrame:
        return gold.mart_customer_product_mix(self.fact, self.grain_partitions)

    @cached_property
    def overview(self) -> DataFrame:
        return gold.sales_overview(self.fact, self.grain_partitions)


class WrittenSalesChain(SalesChain):
    """The chain for jobs that read its large tables many times: each is written once, when first
    asked for, and read back, so that no later step builds it again."""

    @cached_property
    def orders(self) -> DataFrame:
        return written(super().orders)

    @cached_property
    def orders_standardized(self) -> DataFrame:
        return self.orders

    @cached_property
    def order_lines(self) -> DataFrame:
        return written(super().order_lines)

    @cached_property
    def web_events(self) -> DataFrame:
        return written(super().web_events)

    @cached_property
    def orders_customers(self) -> DataFrame:
        return written(super().orders_customers)

    @cached_property
    def fact(self) -> DataFrame:
        return written(super().fact)

    @cached_property
    def overview(self) -> DataFrame:
        return written(super().overview)
