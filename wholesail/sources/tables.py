"""Access to the raw landed feeds and to curated table directories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw feeds of the wholesaler, one landed table each.
RAW_FEEDS = (
    "crm_customers",
    "crm_segments",
    "crm_statuses",
    "erp_orders",
    "erp_order_lines",
    "erp_products",
    "erp_salespersons",
    "erp_suppliers",
    "ref_channels",
    "ref_calendar",
    "ref_locations",
    "weather_daily",
    "web_event_logs",
)


# Domain folder of each feed in the landing zone.
FEED_DOMAINS = {
    "crm_customers": "crm", "crm_segments": "crm", "crm_statuses": "crm",
    "erp_orders": "erp", "erp_order_lines": "erp", "erp_products": "erp", "erp_salespersons": "erp",
    "erp_suppliers": "erp", "ref_channels": "reference", "ref_calendar": "reference", "ref_locations": "reference",
    "weather_daily": "weather_api", "web_event_logs": "web",
}


class RawTables:
    """Lazy readers for the raw feeds stored as ``<base_dir>/<name>.parquet``.

    Each call builds a new scan; Catalyst prunes its columns and pushes filters
    into it, so callers never pay for columns they do not use.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_FEEDS:
            return self.read(name)
        raise AttributeError(name)
