"""The nightly refresh: the whole chain, layer by layer, stopping at the first failed gate.

Each step reads the tables the previous steps wrote (not their plans), so
lineage is cut at every layer and a lost executor only costs the running
step. Every table is written to a new directory, checked there, and only
then used by later steps, so a failed gate never
exposes bad data. After the last step every table is registered in the
catalog under a fixed name, its layer and its own name joined by ``_``.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.operators.aggregate import ADDITIVE_MEASURES
from wholesail.plans import contracts as C
from wholesail.plans import gold, quality, silver
from wholesail.plans.gates import GateError, fail_on_repeated_key
from wholesail.session import ensure_checkpoint_dir
from wholesail.sources.sinks import register_table, write_clustered
from wholesail.sources.tables import RawTables


def gate_rows(df: DataFrame, table: str, key=(), required=(), nonempty=True) -> int:
    """One fused aggregate over a written table: rows, NULLs in required columns
    and surplus key rows. Raises ``GateError`` on a breach."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]
    if key:
        aggs.append((F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in key])).alias("surplus"))
    r = df.agg(*aggs).first()
    if nonempty and r["rows"] == 0:
        raise GateError(f"{table}: empty output")
    for c in required:
        if r[f"null_{c}"]:
            raise GateError(f"{table}: {r[f'null_{c}']} NULL {c}")
    if key and r["surplus"]:
        raise GateError(f"{table}: {r['surplus']} rows repeat or lack key {', '.join(key)}")
    return r["rows"]


def reconcile(source: DataFrame, target: DataFrame, measures, name: str) -> None:
    cols = {m: F.col(m) for m in measures}
    failed = quality.reconcile_measures(name, source, target, cols).where(F.col("status") != "PASS").collect()
    if failed:
        raise GateError(f"{name}: totals differ for {', '.join(r.measure for r in failed)}")


class Refresh:
    """Runs the steps, writing under ``root`` and keeping a log of each table."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.root = root or os.path.join(ensure_checkpoint_dir(spark), "wholesail-refresh",
                                         uuid.uuid4().hex[:12])
        self.log: list[tuple] = []
        self.tables: dict[str, DataFrame] = {}

    def publish(self, layer: str, name: str, df: DataFrame, cluster_by=(), key=(), required=(),
                check=None, dealt=False) -> DataFrame:
        started = time.time()
        path = write_clustered(df, os.path.join(self.root, layer, name), cluster_by, dealt=dealt)
        written = self.spark.read.parquet(path)
        rows = gate_rows(written, f"{layer}.{name}", key, required)
        if check is not None:
            check(written)
        self.tables[name] = written
        self.log.append((len(self.log) + 1, layer, name, rows, path, "PASS", round(time.time() - started, 3)))
        return written

    def run(self) -> DataFrame:
        raw = self.raw
        t = self.tables
        for name in RAW_ORDER:
            raw.read(name)  # fails early when a landed feed is missing
            self.log.append((len(self.log) + 1, "raw", name, None, raw.path(name), "READ", 0.0))
        # silver
        self.publish("silver", "customers", silver.clean_customers(raw.crm_customers), required=C.CUSTOMERS.required)
        self.publish("silver", "segments", silver.clean_segments(raw.crm_segments), required=C.SEGMENTS.required)
        self.publish("silver", "statuses", silver.clean_statuses(raw.crm_statuses), required=C.STATUSES.required)
        self.publish("silver", "orders", silver.clean_orders(raw.erp_orders), C.ORDERS.cluster_by,
                     required=C.ORDERS.required)
        self.publish("silver", "order_lines", silver.clean_order_lines(raw.erp_order_lines),
                     C.ORDER_LINES.cluster_by, key=("line_id",), required=C.ORDER_LINES.required)
        self.publish("silver", "products", silver.clean_products(raw.erp_products), required=C.PRODUCTS.required)
        self.publish("silver", "salespersons", silver.clean_salespersons(raw.erp_salespersons),
                     required=C.SALESPERSONS.required)
        self.publish("silver", "suppliers", silver.clean_suppliers(raw.erp_suppliers), required=C.SUPPLIERS.required)
        self.publish("silver", "channels", silver.clean_channels(raw.ref_channels), key=("channel_id",),
                     required=C.CHANNELS.required)
        self.publish("silver", "calendar", silver.clean_calendar(raw.ref_calendar), required=C.CALENDAR.required)
        self.publish("silver", "weather", silver.clean_weather(raw.weather_daily), key=("weather_date",),
                     required=C.WEATHER.required)
        self.publish("silver", "web_events", silver.clean_web_events(raw.web_event_logs), C.WEB_EVENTS.cluster_by,
                     key=("event_id",), required=C.WEB_EVENTS.required)
        orders_customers = silver.integrate_orders_customers(t["orders"], t["customers"], t["segments"],
                                                             t["statuses"])
        self.publish("silver", "orders_customers", orders_customers, ("order_date", "customer_id"),
                     key=("order_id",), required=("order_id",))
        # gold
        self.publish("gold", "dim_calendar", gold.dim_calendar(t["calendar"]), key=("calendar_date",))
        self.publish("gold", "dim_customer", gold.dim_customer(t["orders_customers"]), key=("customer_id",))
        self.publish("gold", "dim_product", gold.dim_product(t["products"], t["order_lines"]), key=("product_id",))
        self.publish("gold", "dim_channel", gold.dim_channel(t["channels"]), key=("channel_id",))
        self.publish("gold", "dim_supplier", gold.dim_supplier(t["suppliers"]), key=("supplier_id",))
        self.publish("gold", "dim_weather", gold.dim_weather(t["weather"]), key=("weather_date", "city"))
        lines = t["order_lines"]
        expected = lines.where(F.col("product_id").isNotNull())

        def fact_check(fact):
            # One aggregate per side: equal line_count totals mean equal row counts,
            # so this also proves every line with a product reached the fact.
            recomputed = expected.select(*[v.alias(k) for k, v in quality.line_measures().items()])
            reconcile(recomputed, fact, ADDITIVE_MEASURES, "lines_vs_fact")

        fact = self.publish("gold", "fact_sales", gold.fact_sales(lines, t["orders_customers"], t["products"],
                                                                  t["channels"], t["calendar"]),
                            ("order_date", "product_id"), key=("line_id",),
                            required=("product_name", "channel_name", "year", "salesperson_id"), check=fact_check)
        partitions = gold.grain_partitions(fact)
        for name, build, keys, measures in (
            ("mart_customer_sales", gold.mart_customer_sales, gold.MART_CUSTOMER_SALES_KEYS,
             ("quantity_sold", "net_sales_amount", "gross_margin_amount")),
            ("mart_sales_performance", gold.mart_sales_performance, gold.MART_SALES_PERFORMANCE_KEYS,
             ("quantity_sold", "net_sales_amount", "gross_margin_amount", "line_count")),
            ("mart_customer_product_mix", gold.mart_customer_product_mix, gold.MART_CUSTOMER_PRODUCT_KEYS,
             ("quantity_sold", "net_sales_amount", "gross_margin_amount", "line_count")),
            ("sales_overview", gold.sales_overview, gold.OVERVIEW_KEYS, ADDITIVE_MEASURES),
        ):
            # Rows dealt out by their keys meet their like in one task: repeated keys are found while writing.
            mart = fail_on_repeated_key(build(fact, partitions, in_order=True), keys, f"gold {name}")
            self.publish("gold", name, mart, keys, required=keys, dealt=True,
                         check=lambda df, m=measures, n=name: reconcile(fact, df, m, f"fact_vs_{n}"))
        for _, layer, name, _, path, status, _ in self.log:
            if status == "PASS":
                register_table(self.spark, f"{layer}_{name}", path)
        return self.report()

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.log, "step int, layer string, table_name string, rows bigint, path string, status string, "
                      "seconds double")


RAW_ORDER = ("crm_customers", "crm_segments", "crm_statuses", "erp_orders", "erp_order_lines", "erp_products",
             "erp_salespersons", "erp_suppliers", "ref_channels", "ref_calendar", "weather_daily", "web_event_logs")


def nightly_sales_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the chain and return its log: one row per table read or written."""
    return Refresh(spark, base_dir, root).run()
