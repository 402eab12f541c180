"""Runnable jobs: each takes a session and the folder holding the raw feeds.

Every job rebuilds what it needs from the raw feeds in ``base_dir`` through
``SalesChain`` and returns a lazy DataFrame; the caller decides whether to
collect, write or explain it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.operators.relational import active_on_date
from wholesail.plans import analytics, customers, dashboard, forecast, gold, history, horizon, insights, profile, quality, recommend, recovery, rules, silver
from wholesail.plans.audit import full_audit
from wholesail.plans.chain import SalesChain, WrittenSalesChain
from wholesail.plans.gates import GateError
from wholesail.plans.incremental import SalesStore
from wholesail.plans.quality import check_rules
from wholesail.plans.refresh import nightly_sales_refresh as run_refresh
from wholesail.session import ensure_checkpoint_dir, new_folder, written
from wholesail.sources.landing import route_landing_files as route
from wholesail.sources.sinks import table_detail as detail
from wholesail.sources.tables import FEED_DOMAINS, RAW_FEEDS, RawTables

# The history the feeds cover.
HISTORY = (date(2021, 1, 1), date(2026, 2, 28))


def _chain(spark: SparkSession, base_dir: str, enforce: bool = True) -> SalesChain:
    """A new chain per job, so that every job sees the files that are there when it is called."""
    return SalesChain(spark, base_dir, enforce)


def _report_chain(spark: SparkSession, base_dir: str) -> SalesChain:
    """The chain without gates, for checks and profiles that report rather than stop."""
    return _chain(spark, base_dir, enforce=False)


def _landed(df: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """``df``, cleaned from ``feed``; an empty feed stops the job."""
    if feed.isEmpty():
        raise GateError(f"silver {table}: no rows")
    return df


# silver
def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.customers, ch.raw.crm_customers, "customers")


def clean_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.segments, ch.raw.crm_segments, "segments")


def clean_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.statuses, ch.raw.crm_statuses, "statuses")


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.orders, ch.raw.erp_orders, "orders")


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.order_lines, ch.raw.erp_order_lines, "order_lines")


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.products, ch.raw.erp_products, "products")


def clean_salespersons(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.salespersons, ch.raw.erp_salespersons, "salespersons")


def clean_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.suppliers, ch.raw.erp_suppliers, "suppliers")


def clean_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.channels, ch.raw.ref_channels, "channels")


def clean_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.calendar, ch.raw.ref_calendar, "calendar")


def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.weather, ch.raw.weather_daily, "weather")


def clean_web_events(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.web_events, ch.raw.web_event_logs, "web_events")


def clean_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return _landed(ch.locations, ch.raw.ref_locations, "locations")


def integrate_orders_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).orders_customers


# gold
def dim_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_calendar


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_customer


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_product


def dim_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_channel


def dim_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_supplier


def dim_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).dim_weather


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).fact


def mart_customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).mart_customer_sales


def mart_sales_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).mart_sales_performance


def mart_customer_product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).mart_customer_product_mix


def sales_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return _chain(spark, base_dir).overview


def calendar_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """A calendar generated for the days between the first and last order date."""
    orders = _chain(spark, base_dir).orders
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    return days.select("calendar_date", *gold.calendar_attributes())


# analytics
def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sales_kpis(_chain(spark, base_dir).fact)


def kpi_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return analytics.kpi_consistency(ch.fact, {
        "mart_customer_sales": ch.mart_customer_sales,
        "mart_sales_performance": ch.mart_sales_performance,
        "mart_customer_product_mix": ch.mart_customer_product_mix,
    })


def top_customers_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_customers_net(_chain(spark, base_dir).fact)


def top_products_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_products_net(_chain(spark, base_dir).fact)


def top_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.top_combinations(_chain(spark, base_dir).fact)


def customer_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_breakdown(_chain(spark, base_dir).fact)


def product_channel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.product_channel_breakdown(_chain(spark, base_dir).fact)


def daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_sales(_chain(spark, base_dir).fact)


# dashboard
def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(_chain(spark, base_dir).overview)


def date_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.date_hierarchy(_chain(spark, base_dir).overview)


def monthly_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.monthly_sales_trend(_chain(spark, base_dir).overview)


def top_products_gross(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_products_gross(_chain(spark, base_dir).overview)


def sales_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.sales_by_channel(_chain(spark, base_dir).overview)


def product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.product_mix(_chain(spark, base_dir).overview)


def customer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.customer_mix(_chain(spark, base_dir).overview)


def top_customers_gross(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_customers_gross(_chain(spark, base_dir).overview)


def salesperson_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.salesperson_ranking(_chain(spark, base_dir).overview)


def salesperson_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.salesperson_by_year(_chain(spark, base_dir).overview)


def salesperson_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.salesperson_by_channel(_chain(spark, base_dir).overview)


def salesperson_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.salesperson_top_products(_chain(spark, base_dir).overview)


# quality
def _rule_counts(df: DataFrame, rules) -> DataFrame:
    return check_rules(df, rules)


def product_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per product rule, counted on the products before their gate."""
    return _rule_counts(_chain(spark, base_dir, enforce=False).products, rules.product_rules())


def salesperson_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_counts(_chain(spark, base_dir, enforce=False).salespersons, rules.salesperson_rules())


def supplier_rules(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Supplier rules with the run's clock (``now``; the session's current time when omitted)."""
    clock = F.current_timestamp() if now is None else now
    return _rule_counts(_report_chain(spark, base_dir).suppliers, rules.supplier_rules(clock))


def calendar_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_counts(_report_chain(spark, base_dir).calendar, rules.calendar_rules())


def location_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_counts(_report_chain(spark, base_dir).locations, rules.location_rules())


def weather_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_counts(_chain(spark, base_dir, enforce=False).weather, rules.weather_rules())


def web_event_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rule_counts(_chain(spark, base_dir, enforce=False).web_events, rules.web_event_rules())


def reconcile_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return quality.reconcile_row_counts(ch.order_lines, ch.fact, ch.orders, ch.orders_customers)


def check_fact_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_fact_orphans(_report_chain(spark, base_dir).fact)


def reconcile_fact_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return quality.reconcile_fact_measures(ch.order_lines, ch.fact, ch.overview)


def check_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_order_totals(_report_chain(spark, base_dir).fact)


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    report = WrittenSalesChain(spark, base_dir, enforce=False)
    return full_audit(spark, base_dir, chain=report, unguarded=report)


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_summary(data_quality_audit(spark, base_dir))


# profiling
def order_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.key_profile(_report_chain(spark, base_dir).orders, "order_id")


def duplicate_order_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.duplicate_key_groups(_report_chain(spark, base_dir).orders, "order_id")


def order_lines_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_profile(_report_chain(spark, base_dir).order_lines)


def order_customer_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return profile.key_coverage(ch.orders, ch.customers, "customer_id")


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return profile.customers_without_orders(ch.customers, ch.orders)


def order_join_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    base = silver.unique_orders(ch.orders_standardized)
    return profile.join_fanout(base, {"customers": ch.customers, "segments": ch.segments,
                                      "statuses": ch.statuses}, "customer_id")


def weather_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.weather_profile(_report_chain(spark, base_dir).weather)


def grain_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.grain_change_impact(_report_chain(spark, base_dir).fact,
                                       ["order_date", "customer_id", "product_id", "channel_id"], "salesperson_id")


def missing_product_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_key_impact(_report_chain(spark, base_dir).order_lines)


def missing_product_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return profile.missing_key_distribution(ch.order_lines, ch.orders_customers)


# missing-key recovery
def score_product_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    return recovery.score_candidates(ch.order_lines, ch.orders_customers, ch.products)


def recover_missing_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovery.recover_keys(score_product_candidates(spark, base_dir))


def recovery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _report_chain(spark, base_dir)
    recovered = recovery.recover_keys(recovery.score_candidates(ch.order_lines, ch.orders_customers, ch.products))
    return recovery.recovery_summary(recovered, ch.order_lines)


# demand forecasting
def daily_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.daily_product_demand(_chain(spark, base_dir).overview)


def _demand_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily demand panel written to the shared checkpoint folder.

    The panel is a layer boundary: every forecasting step reads it several
    times (date bounds, the zero-filled grid, sparsity, features), so it is
    materialised once instead of replaying the chain from the raw feeds.
    """
    ensure_checkpoint_dir(spark)
    return daily_product_demand(spark, base_dir).checkpoint(eager=True)


def demand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_summary(daily_product_demand(spark, base_dir))


def product_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.product_coverage(_demand_panel(spark, base_dir))


def global_daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.global_daily_demand(daily_product_demand(spark, base_dir))


def demand_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_seasonality(daily_product_demand(spark, base_dir))


def complete_demand_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.complete_series(_demand_panel(spark, base_dir))


def demand_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.demand_sparsity(complete_demand_series(spark, base_dir))


def _features(spark: SparkSession, base_dir: str, demand: DataFrame | None = None) -> DataFrame:
    """Training features, written to the checkpoint folder: the split reads
    their latest date and every model reads them again."""
    demand = _demand_panel(spark, base_dir) if demand is None else demand
    return forecast.training_features(forecast.complete_series(demand)).checkpoint(eager=True)


def training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.training_features(complete_demand_series(spark, base_dir))


def _split_with_features(spark: SparkSession, base_dir: str, demand: DataFrame | None = None) -> DataFrame:
    """Features with their split; the features are checkpointed, so model fitting
    and the split's date bound do not replay the whole chain."""
    return forecast.temporal_split(_features(spark, base_dir, demand))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return _split_with_features(spark, base_dir).select("order_date", "product_id", "split")


def baseline_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.baseline_forecast_errors(_split_with_features(spark, base_dir))


def _encoded(spark: SparkSession, base_dir: str, split: DataFrame | None = None,
             demand: DataFrame | None = None) -> DataFrame:
    demand = _demand_panel(spark, base_dir) if demand is None else demand
    split = _split_with_features(spark, base_dir, demand) if split is None else split
    rows = forecast.with_product_attributes(split, demand)
    return forecast.encode_features(rows).checkpoint(eager=True)


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _encoded(spark, base_dir)


def forecast_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_random_forest(_encoded(spark, base_dir))


def forecast_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_boosted_trees(_encoded(spark, base_dir))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    demand = _demand_panel(spark, base_dir)
    split = _split_with_features(spark, base_dir, demand)
    encoded = _encoded(spark, base_dir, split, demand)
    rf = forecast.forecast_random_forest(encoded).select(F.lit("random_forest").alias("model"), "*")
    models = rf.unionByName(forecast.forecast_boosted_trees(encoded))
    return forecast.model_leaderboard(forecast.baseline_forecast_errors(split), models)


def salesperson_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salespersons employed on each day of the history."""
    days = gold.build_calendar(spark, *HISTORY)
    return active_on_date(days, _chain(spark, base_dir).salespersons, "calendar_date", "salesperson_id", "hired_on", "left_on")


# customers, web visits and weather
def customer_recency_frequency_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.customer_recency_frequency_value(_chain(spark, base_dir).fact)


def web_funnel_by_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.web_funnel_by_session(_chain(spark, base_dir).web_events)


def sales_by_weekday_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return insights.sales_by_weekday_weather(ch.fact, ch.dim_weather)


def product_web_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return insights.product_web_interactions(ch.web_events, ch.products)


def order_web_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return insights.order_web_attribution(ch.fact, ch.web_events)


def regional_market_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return insights.regional_market_coverage(ch.fact, ch.customers, silver.clean_locations(ch.raw.ref_locations, enforce=False))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten new products per customer; the purchases are written first, as similarities and
    scores both read them."""
    fact = _chain(spark, base_dir).fact.select("customer_id", "product_id", "product_status").distinct()
    return written(recommend.recommend_products(written(fact)))


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = _chain(spark, base_dir)
    return written(history.customer_history(ch.customers, ch.segments, ch.statuses))


def segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.segment_customers(written(customer_recency_frequency_value(spark, base_dir)))


def predict_customer_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return written(customers.predict_customer_churn(_chain(spark, base_dir).fact))


def forecast_next_90_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return written(horizon.forecast_next_90_days(_chain(spark, base_dir).overview))


# orchestration and landing
def nightly_sales_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_refresh(spark, base_dir)


def incremental_sales_refresh(spark: SparkSession, base_dir: str, first_run_before: date = date(2026, 1, 1)) -> DataFrame:
    """The sales fact after an initial load of the files landed before a day and a catch-up with
    the rest, in a new store of published tables."""
    store = SalesStore(spark, new_folder(spark, "sales-store"))
    store.bring_up_to_date(base_dir, landed_before=first_run_before, lines_may_wait=True)
    store.bring_up_to_date(base_dir)
    return store.read("fact_sales")


def route_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route every file the raw feeds were landed from: its name, arrival time,
    accepted dataset and target path, or the rejected path and reason."""
    raw = RawTables(spark, base_dir)
    files = None
    for name in FEED_DOMAINS:
        part = raw.read(name).select("source_file", "ingestion_timestamp").distinct()
        files = part if files is None else files.unionByName(part)
    files = files.select(F.element_at(F.split("source_file", "/"), -1).alias("file_name"),
                         F.col("ingestion_timestamp").cast("timestamp").alias("arrived_at"), "source_file")
    return route(files, FEED_DOMAINS)


def monthly_channel_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales, net sales, margin and margin % by month and channel."""
    return dashboard.monthly_channel_margin(_chain(spark, base_dir).overview)


def demand_sparsity_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall sparsity of the panel: mean, min and max zero ratio and products at
    ≥ 0.5 and ≥ 0.7 zero days."""
    return forecast.sparsity_overview(demand_sparsity(spark, base_dir))


def training_feature_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share per feature column before rows without lag 365 are dropped."""
    series = complete_demand_series(spark, base_dir)
    sparse = forecast.demand_sparsity(series).where(F.col("active_ratio") >= forecast.MIN_ACTIVE_RATIO)
    dense = series.select("order_date", "product_id", "quantity_sold").join(
        sparse.select("product_id"), "product_id", "left_semi")
    feats = forecast.lag_features(dense, "product_id", "order_date", "quantity_sold", forecast.LAGS)
    feats = forecast.rolling_features(feats, "product_id", "order_date", "quantity_sold", forecast.ROLLS)
    return forecast.feature_null_rates(feats)


def table_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format, file count and bytes of each raw feed table."""
    raw = RawTables(spark, base_dir)
    out = None
    for name in RAW_FEEDS:
        part = detail(spark, raw.path(name)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
