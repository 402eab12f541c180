"""Keep the published sales tables up to date from newly landed order files alone.

A ``SalesStore`` is a folder that holds the order feeds as landed, the best copy of every
order header and line, the sales fact, its marts and the overview. Apart from the landed
feeds, tables are split by month of the order date. A run reads only files that landed since
the last one, works out which orders they touch, rebuilds these orders and writes the months
they lie in anew; all other months keep their files. The result equals a rebuild from all
files ever landed.

Nothing that is published is overwritten. What a run writes becomes visible with its release:
one small table that lists the folder of every month of every table, written only after all
checks passed. A run that fails or is killed leaves the earlier release in place, and the
next run starts from that.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.operators.aggregate import ADDITIVE_MEASURES
from wholesail.operators.window import dedup_latest
from wholesail.plans import gold, quality, silver
from wholesail.plans.gates import GateError, fail_on_repeated_key
from wholesail.plans.refresh import gate_rows, reconcile
from wholesail.session import written
from wholesail.sources.sinks import register_parts
from wholesail.sources.tables import RawTables

# Part of the order lines whose order has not landed yet.
WAITING = "waiting"
MARTS = {
    "mart_customer_sales": (gold.mart_customer_sales, gold.MART_CUSTOMER_SALES_KEYS),
    "mart_sales_performance": (gold.mart_sales_performance, gold.MART_SALES_PERFORMANCE_KEYS),
    "mart_customer_product_mix": (gold.mart_customer_product_mix, gold.MART_CUSTOMER_PRODUCT_KEYS),
    "sales_overview": (gold.sales_overview, gold.OVERVIEW_KEYS),
}


def month(date: str = "order_date") -> Column:
    return F.date_format(date, "yyyy-MM")


def of_orders(df: DataFrame | None, orders: DataFrame, how: str = "left_semi") -> DataFrame | None:
    """Rows of ``orders`` in ``df``, or with ``how="left_anti"`` all others."""
    return None if df is None else df.join(orders, "order_id", how)


def union(*frames: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [f for f in frames if f is not None])


def at_once(step: Callable, over: Iterable) -> list:
    """``step`` for each item, as Spark jobs that run side by side."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(step, over))


class SalesStore:
    """The published tables under ``root``. ``prefix`` begins the names they are registered
    under. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "current_"):
        self.spark, self.root, self.prefix = spark, root.rstrip("/"), prefix
        self.number, self.parts = self._latest_release()

    def _latest_release(self) -> tuple[int, dict[str, dict[str, str]]]:
        """Number of the latest release and, by table and part, the folders it consists of."""
        try:
            releases = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/releases")
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return 0, {}
            raise
        number, parts = releases.select(F.max("release")).first()[0], {}
        for r in releases.where(F.col("release") == number).collect():
            parts.setdefault(r.table_name, {})[r.part] = r.path
        return number, parts

    def read(self, table: str, parts=None) -> DataFrame | None:
        """A published table, or only the named parts of it; None if there are none."""
        paths = [path for part, path in self.parts.get(table, {}).items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, table: str, df: DataFrame, part: Column, dealt: bool = False) -> dict[str, str]:
        """Write ``df`` into a new folder, split by ``part``. Returns the folder of each part.
        With ``dealt`` each task holds rows of few parts already."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        out = df.withColumn("part", part)
        (out if dealt else out.hint("rebalance", "part")).write.partitionBy("part").parquet(path)
        found = self.spark.read.schema(out.schema).parquet(path).select("part").distinct().collect()
        return {r.part: f"{path}/part={r.part}" for r in found}

    def new_rows(self, feed: DataFrame, table: str, landed_before: dt.date | None) -> DataFrame:
        """Rows of ``feed`` from files that no earlier run has landed.

        Files are dated by the day they landed, so only days from the last landed one on are
        read; of that day's files, the known ones are left out by name."""
        rows = feed if landed_before is None else feed.where(F.col("load_date") < F.lit(landed_before))
        if table not in self.parts:
            return rows
        known = self.read(table, [max(self.parts[table])])
        last = known.select(F.max("load_date")).first()[0]
        files = known.where(F.col("load_date") == F.lit(last)).select("source_file").distinct()
        return rows.where(F.col("load_date") >= F.lit(last)).join(files, "source_file", "left_anti").select(feed.columns)

    def orders_with_changes(self, table: str, lookup: DataFrame, key: str, fact_key: str) -> DataFrame | None:
        """Orders in the published fact whose attributes from ``lookup`` have changed since; None
        if no attribute did."""
        before = self.read(table)
        if before is None:
            return None
        keys = union(lookup.subtract(before), before.subtract(lookup)).select(F.col(key).alias(fact_key)).distinct()
        return None if keys.isEmpty() else self.read("fact_sales").join(keys, fact_key, "left_semi").select("order_id")

    def bring_up_to_date(self, base_dir: str, landed_before: dt.date | None = None, lines_may_wait: bool = False) -> bool:
        """Publish what landed under ``base_dir`` since the last run; false if nothing did.

        ``landed_before`` leaves files of that day and later for another run. An order line
        whose order hasn't landed stops the run, unless ``lines_may_wait``: it is then kept
        and enters the fact with its order."""
        raw = RawTables(self.spark, base_dir)
        feeds = {"raw_erp_orders": raw.erp_orders, "raw_erp_order_lines": raw.erp_order_lines}
        release = {table: dict(parts) for table, parts in self.parts.items()}
        run = f"{self.number + 1:06d}"
        new, anything_new = {}, False
        for table, feed in feeds.items():
            new[table] = feed.limit(0)
            rows = self.new_rows(feed, table, landed_before)
            if not rows.isEmpty():
                landed = self.write(table, rows, F.lit(run), dealt=True)
                release.setdefault(table, {}).update(landed)
                new[table], anything_new = self.spark.read.parquet(*landed.values()), True
        new_orders = silver.clean_orders(new["raw_erp_orders"], exact_distinct=False)
        new_lines = silver.clean_order_lines(new["raw_erp_order_lines"])

        sources = self._lookups(raw)
        lookups = dict(zip(sources, at_once(lambda x: written(x[0]), sources.values())))
        changes = at_once(lambda x: self.orders_with_changes(x[0], lookups[x[0]], *x[1][1:]), sources.items())
        if not anything_new and not any(changes):
            self.register()
            return False

        # A line sent again may name another order than before: both are touched.
        lines, headers = self.read("order_lines"), self.read("order_headers")
        moved = None if lines is None else lines.join(new_lines.select("line_id"), "line_id", "left_semi").select("order_id")
        touched = written(union(new_orders.select("order_id"), new_lines.select("order_id"), moved, *changes).distinct())

        # The orders themselves: their best header and the latest copy of each of their lines.
        months = set()
        if headers is not None:
            months |= {r[0] for r in of_orders(headers, touched).select(month()).distinct().collect()}
        headers = written(silver.unique_orders(union(of_orders(self.read("order_headers", months), touched), new_orders)))
        months |= {r[0] for r in headers.select(month()).distinct().collect()}
        stored = of_orders(self.read("order_lines", {*months, WAITING}), touched)
        lines = dedup_latest(union(None if stored is None else stored.drop("order_month"), new_lines), "line_id")
        lines = written(lines.join(headers.select("order_id", month().alias("order_month")), "order_id", "left")
                        .fillna(WAITING, "order_month"))

        ready = lines.where(F.col("order_month") != WAITING) if lines_may_wait else lines
        rebuilt = gold.fact_sales(ready, silver.with_customers(headers, lookups["crm_lookup"]), lookups["product_lookup"],
                                  lookups["channel_lookup"], lookups["calendar_lookup"])

        def publish(table: str, rows: DataFrame, part: Column, replaced=months) -> DataFrame:
            """Write the months of ``table`` anew: their untouched orders and ``rows``."""
            untouched = of_orders(self.read(table, replaced), touched, "left_anti")
            parts = self.write(table, union(rows, untouched), part)
            release[table] = {p: path for p, path in release.get(table, {}).items() if p not in replaced} | parts
            own = [path for p, path in parts.items() if p != WAITING]
            return self.spark.read.parquet(*own) if own else rows.limit(0)

        publish("order_headers", headers, month())
        expected = publish("order_lines", lines, F.col("order_month"), {*months, WAITING}).where("product_id IS NOT NULL")
        fact = publish("fact_sales", rebuilt, month())
        gate_rows(fact, "fact_sales", ("line_id",), ("product_name", "channel_name", "year", "salesperson_id"), nonempty=False)
        reconcile(expected.select(*[v.alias(k) for k, v in quality.line_measures().items()]), fact, ADDITIVE_MEASURES, "lines_vs_fact")

        partitions = gold.grain_partitions(fact)

        def publish_mart(table: str) -> None:
            build, keys = MARTS[table]
            # Dealt out by its keys, dates first: no other shuffle is needed to check and to split it.
            mart = fail_on_repeated_key(build(fact, partitions, in_order=True), keys, table)
            parts = self.write(table, mart, month(), dealt=True)
            release[table] = {p: path for p, path in release.get(table, {}).items() if p not in months} | parts
            if parts:
                mart = self.spark.read.parquet(*parts.values())
                gate_rows(mart, table, required=keys)
                reconcile(fact, mart, ADDITIVE_MEASURES, f"fact_vs_{table}")

        at_once(publish_mart, MARTS)
        release |= zip(lookups, at_once(lambda x: self.write(*x, F.lit("all")), lookups.items()))
        self._commit(release)
        return True

    def _lookups(self, raw: RawTables) -> dict[str, tuple[DataFrame, str, str]]:
        """What a fact row takes from other feeds than the orders, with its key there and in the fact."""
        crm = silver.crm_lookup(silver.clean_customers(raw.crm_customers), silver.clean_segments(raw.crm_segments),
                                silver.clean_statuses(raw.crm_statuses))
        products = silver.clean_products(raw.erp_products).select(
            "product_id", "product_name", "category", "brand", "product_status", "supplier_id")
        calendar = silver.clean_calendar(raw.ref_calendar).select("calendar_date", "year", "quarter", "month", "month_name")
        return {"crm_lookup": (crm, "customer_id", "customer_id"), "product_lookup": (products, "product_id", "product_id"),
                "channel_lookup": (silver.clean_channels(raw.ref_channels).select("channel_id", "channel_name"), "channel_id", "channel_id"),
                "calendar_lookup": (calendar, "calendar_date", "order_date")}

    def _commit(self, release: dict[str, dict[str, str]]) -> None:
        """Make ``release`` the published one: a single file, so readers see all of it or none."""
        number = self.number + 1
        rows = [(number, table, part, path) for table, parts in release.items() for part, path in parts.items()]
        listed = self.spark.createDataFrame(rows, "release int, table_name string, part string, path string")
        listed.coalesce(1).write.parquet(f"{self.root}/releases/{uuid.uuid4().hex}")
        self.number, self.parts = number, release
        self.register()

    def register(self) -> None:
        """Point the catalog's name of each table, ``prefix`` and table, at the latest release."""
        version = uuid.uuid5(uuid.NAMESPACE_URL, f"{self.root}/{self.number}").hex[:12]
        for table, parts in self.parts.items():
            if parts:
                register_parts(self.spark, self.prefix + table, version, self.read(table).schema, parts)
