"""The cross-layer data quality audit over raw, silver and gold tables.

Settings follow the table contracts: raw feeds need their two landing
columns; silver tables need their required columns filled and are checked on
their key (a repeated key fails for order lines, locations, channels,
weather, web events and integrated orders, and warns elsewhere) and rules;
gold tables fail on a repeated key or a NULL, and the fact, marts and
overview are reconciled. Two monitors always pass: customers with several
statuses, and order lines without a product.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.plans import contracts as C
from wholesail.plans import gold, quality, rules
from wholesail.plans.chain import SalesChain
from wholesail.plans.quality import FAIL, WARN, TableAudit
from wholesail.sources.tables import RAW_FEEDS

MAY_BE_NULL = ("registered_on",)
# Silver tables whose repeated key fails the audit; others only warn.
FAILING_GRAIN = {"order_lines", "locations", "channels", "weather", "web_events"}
RAW_REQUIRED = ("ingestion_timestamp", "source_file")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def raw_audits(spark: SparkSession, base_dir: str) -> list[TableAudit]:
    out = []
    for name in RAW_FEEDS:
        path = os.path.join(base_dir, f"{name}.parquet")
        df = spark.read.parquet(path) if _exists(spark, path) else None
        out.append(TableAudit("raw", name, df, required_columns=RAW_REQUIRED))
    return out


def silver_audits(ch: SalesChain, now=None, unguarded: SalesChain | None = None) -> list[TableAudit]:
    unguarded = unguarded or SalesChain(ch.spark, ch.raw.base_dir, enforce=False)
    tables = {
        "customers": unguarded.customers, "segments": unguarded.segments, "statuses": unguarded.statuses,
        "orders": unguarded.orders, "order_lines": unguarded.order_lines, "products": unguarded.products,
        "salespersons": unguarded.salespersons, "suppliers": unguarded.suppliers,
        "channels": unguarded.channels, "calendar": unguarded.calendar, "weather": unguarded.weather,
        "web_events": unguarded.web_events, "locations": unguarded.locations,
    }
    clock = F.current_timestamp() if now is None else now
    table_rules = {
        "products": rules.product_rules(), "salespersons": rules.salesperson_rules(),
        "suppliers": rules.supplier_rules(clock), "calendar": rules.calendar_rules(),
        "weather": rules.weather_rules(), "web_events": rules.web_event_rules(),
        "locations": rules.location_rules(),
    }
    out = []
    for name, df in tables.items():
        contract = C.CONTRACTS[name]
        out.append(TableAudit(
            "silver", name, df, required_columns=contract.column_names,
            # Only a registration date may be NULL: the feed holds padded dates, which don't parse.
            not_null=tuple(dict.fromkeys((*contract.required, *(c for c in contract.audit_required if c not in MAY_BE_NULL)))),
            warn_not_null=tuple(c for c in contract.audit_required if c in MAY_BE_NULL), key=contract.key,
            key_severity=FAIL if name in FAILING_GRAIN else WARN,
            rules=table_rules.get(name, {}),
            # A location region outside the known list is reported, not fatal.
            rule_severity=WARN if name == "locations" else FAIL))
    out.append(TableAudit("silver", "orders_customers", unguarded.orders_customers,
                          not_null=("order_id", "customer_id", "order_date"), key=("order_id",)))
    return out


def gold_audits(ch: SalesChain) -> list[TableAudit]:
    dims = {
        "dim_calendar": (ch.dim_calendar, ("calendar_date",)),
        "dim_customer": (ch.dim_customer, ("customer_id",)),
        "dim_product": (ch.dim_product, ("product_id",)),
        "dim_channel": (ch.dim_channel, ("channel_id",)),
        "dim_supplier": (ch.dim_supplier, ("supplier_id",)),
        "dim_weather": (ch.dim_weather, ("weather_date", "city")),
    }
    out = [TableAudit("gold", name, df, not_null=key, key=key) for name, (df, key) in dims.items()]
    out.append(TableAudit("gold", "fact_sales", ch.fact, key=("line_id",),
                          not_null=("line_id", "order_id", "product_id", "customer_id", "channel_id", "order_date")))
    out.append(TableAudit("gold", "sales_overview", ch.overview, not_null=gold.OVERVIEW_KEYS,
                          key=gold.OVERVIEW_KEYS))
    for name in ("mart_customer_sales", "mart_sales_performance", "mart_customer_product_mix"):
        out.append(TableAudit("gold", name, getattr(ch, name)))
    return out


def gold_reconciliations(ch: SalesChain) -> list[DataFrame]:
    fact = ch.fact
    parts = [
        quality.status_rows("gold", "fact_sales", "rows:", quality.reconcile_row_counts(
            ch.order_lines, fact, ch.orders, ch.orders_customers), "check_name", "target_rows"),
        quality.status_rows("gold", "fact_sales", "orphans:", quality.check_fact_orphans(fact),
                            "check_name", "violations"),
        quality.reconciliation_rows("gold", "fact_sales",
                                    quality.reconcile_fact_measures(ch.order_lines, fact, ch.overview)),
    ]
    bad_totals = quality.check_order_totals(fact).agg(F.count(F.lit(1)).alias("n"))
    parts.append(bad_totals.select(
        F.lit("gold").alias("layer"), F.lit("fact_sales").alias("table_name"),
        F.lit("order_totals").alias("check_name"),
        F.when(F.col("n") == 0, "PASS").otherwise(FAIL).alias("status"), F.col("n").alias("observed"),
        F.lit("rows whose order total differs from the recomputed one").alias("details")))
    base = {m: F.col(m) for m in ("quantity_sold", "net_sales_amount", "gross_margin_amount")}
    with_lines = dict(base, line_count=F.col("line_count"))
    marts = {
        "mart_customer_sales": base,
        "mart_sales_performance": with_lines,
        "mart_customer_product_mix": with_lines,
    }
    for name, measures in marts.items():
        parts.append(quality.reconciliation_rows(
            "gold", name, quality.reconcile_measures(f"fact_vs_{name}", fact, getattr(ch, name), measures)))
    return parts


def monitors(ch: SalesChain) -> list[DataFrame]:
    repeated = ch.statuses.groupBy("customer_id").count().where(F.col("count") > 1).agg(
        F.count(F.lit(1)).alias("n"))
    no_product = ch.order_lines.agg(F.count_if(F.col("product_id").isNull()).alias("n"))
    return [
        quality.monitor_row("silver", "statuses", "monitor:repeated_customer_status", repeated,
                            "customers with several status rows; monitored only"),
        quality.monitor_row("silver", "order_lines", "monitor:null_product", no_product,
                            "lines without a product; left out of the fact"),
    ]


def missing_tables(spark: SparkSession, specs: list[TableAudit]) -> list[DataFrame]:
    """A failed readiness row for each table that could not be read; its other checks are skipped."""
    missing = [s for s in specs if s.df is None]
    if not missing:
        return []
    rows = [(s.layer, s.name, "table_ready", FAIL, None, "table missing; other checks skipped") for s in missing]
    return [spark.createDataFrame(rows, "layer string, table_name string, check_name string, status string, "
                                        "observed bigint, details string")]


def full_audit(spark: SparkSession, base_dir: str, now=None, chain: SalesChain | None = None,
               unguarded: SalesChain | None = None) -> DataFrame:
    """Every check over every layer as one DataFrame of check rows.

    The raw feeds are checked as landed; silver tables without their job gates
    (so a broken rule is counted, not raised); gold tables as the jobs build them.
    """
    ch = chain or SalesChain(spark, base_dir)
    raw = raw_audits(spark, base_dir)
    specs = raw + silver_audits(ch, now, unguarded) + gold_audits(ch)
    return quality.audit_report(specs, extra=gold_reconciliations(ch) + monitors(ch) + missing_tables(spark, raw))
