"""Business rules of the cleaned tables, as violation predicates.

Each function returns ``{rule_name: predicate}`` where the predicate is true on
a row that breaks the rule. A NULL operand makes the predicate NULL, which
counts as passing unless the rule tests for NULL itself. The same predicates
gate the cleansing jobs and are counted by ``check_rules``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wholesail.plans.contracts import (
    ACTIVE_STATUSES,
    BROWSERS,
    DEVICES,
    EVENT_TYPES,
    REGIONS,
    TRAFFIC_SOURCES,
    WEATHER_CITY,
)


def product_rules() -> dict[str, Column]:
    return {
        "status_domain": ~F.col("product_status").isin(*ACTIVE_STATUSES),
        "price_positive": F.col("list_price") <= 0,
        "cost_positive": F.col("base_cost") <= 0,
        "weight_positive": F.col("weight_grams") <= 0,
        "price_covers_cost": F.col("list_price") < F.col("base_cost"),
        "end_after_launch": F.col("ended_on") < F.col("launched_on"),
    }


def salesperson_rules() -> dict[str, Column]:
    status = F.col("salesperson_status")
    return {
        "status_domain": ~status.isin(*ACTIVE_STATUSES),
        "adult": F.col("age") <= 18,
        "children_flag": ~F.col("has_children").isin(0, 1),
        "score_positive": F.col("performance_score") <= 0,
        "active_without_exit": (status == "Ativo") & F.col("left_on").isNotNull(),
        "inactive_with_exit": (status == "Inativo") & F.col("left_on").isNull(),
        "exit_after_hire": F.col("left_on") < F.col("hired_on"),
    }


def supplier_rules(now: dt.datetime | Column) -> dict[str, Column]:
    """``now`` is the run's clock, passed in so results are repeatable."""
    clock = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return {
        "status_domain": ~F.col("supplier_status").isin(*ACTIVE_STATUSES),
        "sync_not_future": F.col("synced_at") > clock,
    }


def calendar_rules() -> dict[str, Column]:
    d = F.col("calendar_date")
    return {
        "month_range": ~F.col("month").between(1, 12),
        "day_range": ~F.col("day").between(1, 31),
        "quarter_range": ~F.col("quarter").between(1, 4),
        "year_matches": F.col("year") != F.year(d),
        "month_matches": F.col("month") != F.month(d),
        "day_matches": F.col("day") != F.dayofmonth(d),
    }


def location_rules() -> dict[str, Column]:
    return {"region_domain": ~F.col("region").isin(*REGIONS)}


def weather_rules(city: str = WEATHER_CITY) -> dict[str, Column]:
    return {
        "rain_flag": ~F.col("did_rain").isin(0, 1),
        "humidity_range": ~F.col("avg_humidity").between(0, 100),
        "rain_nonnegative": F.col("precipitation_mm") < 0,
        "wind_nonnegative": F.col("wind_kmh") < 0,
        "min_le_mean": F.col("min_temperature") > F.col("avg_temperature"),
        "mean_le_max": F.col("avg_temperature") > F.col("max_temperature"),
        "expected_city": F.col("city") != F.lit(city),
    }


def web_event_rules() -> dict[str, Column]:
    is_search = F.col("event_type") == "search"
    has_term = F.col("search_term").isNotNull()
    return {
        "event_type_domain": ~F.col("event_type").isin(*EVENT_TYPES),
        "device_domain": ~F.col("device").isin(*DEVICES),
        "traffic_source_domain": ~F.col("traffic_source").isin(*TRAFFIC_SOURCES),
        "browser_domain": ~F.col("browser").isin(*BROWSERS),
        "search_term_iff_search": (is_search & ~has_term) | ((F.col("event_type") != "search") & has_term),
        "identity_present": F.col("customer_id").isNull() & F.col("visitor_id").isNull(),
        "id_positive": F.col("event_id") <= 0,
    }
