"""Hand-computed results of the questions across sales, web visits and weather."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from wholesail.plans import insights


def fact(spark, rows):
    return spark.createDataFrame([(c, o, d, Decimal(n)) for c, o, d, n in rows],
                                 "customer_id string, order_id string, order_date date, net_sales_amount decimal(18,4)")


def test_recency_frequency_value(spark):
    sales = fact(spark, [("a", "1", date(2024, 1, 1), 10), ("a", "1", date(2024, 1, 1), 5), ("a", "2", date(2024, 1, 4), 1),
                         ("b", "3", date(2024, 1, 10), 7)])
    got = {r.customer_id: tuple(r)[1:] for r in insights.customer_recency_frequency_value(sales).collect()}
    assert got == {"a": (date(2024, 1, 4), 6, 2, Decimal(16)), "b": (date(2024, 1, 10), 0, 1, Decimal(7))}


def test_web_funnel(spark):
    t = datetime(2024, 1, 1)
    events = spark.createDataFrame([
        (2, t, "s1", "purchase", "Email", "Mobile"), (1, t, "s1", "view", "Direto", "Desktop"),
        (3, t, "s2", "search", "Direto", "Desktop"), (4, t, "s3", "add_to_cart", "Email", "Mobile")],
        "event_id long, event_time timestamp, session_id string, event_type string, traffic_source string, device string")
    rows = insights.web_funnel_by_session(events).collect()
    assert {r.session_id: (r.furthest_step, r.traffic_source) for r in rows if r.level == "session"} == {
        "s1": ("purchase", "Direto"), "s2": (None, "Direto"), "s3": ("add_to_cart", "Email")}
    direct = next(r for r in rows if r.level == "source_device" and r.traffic_source == "Direto")
    assert (direct.session_count, direct.view_sessions, direct.purchase_sessions, direct.conversion_rate) == (2, 1, 1, 0.5)


def test_sales_by_weather(spark):
    sales = fact(spark, [("a", "1", date(2024, 1, 1), 10), ("a", "2", date(2024, 1, 8), 30)])  # two Mondays
    weather = spark.createDataFrame([(date(2024, 1, 1), True, -0.1), (date(2024, 1, 8), False, 14.9)],
                                    "weather_date date, did_rain boolean, avg_temperature double")
    rows = {(r.weekday, r.did_rain, r.temperature_from): r for r in insights.sales_by_weekday_weather(sales, weather).collect()}
    assert rows[1, 1, -5].weather_index == pytest.approx(0.5)
    assert rows[1, 0, 10].weather_index == pytest.approx(1.5)
    assert rows[2, None, None].weather_index is None and rows[2, None, None].day_count == 1


def test_product_web_interactions(spark):
    events = spark.createDataFrame([("p", "s1", "view"), ("p", "s1", "view"), ("p", "s1", "purchase"), ("p", "s2", "view"),
                                    ("q", None, "view"), (None, "s3", "search")],
                                   "product_id string, session_id string, event_type string")
    products = spark.createDataFrame([("p", "Pie"), ("r", "Rice")], "product_id string, product_name string")
    got = {r.product_id: tuple(r)[1:] for r in insights.product_web_interactions(events, products).collect()}
    assert got == {"p": ("Pie", 2, 0, 1, 1, 0.5), "q": (None, 0, 0, 0, 0, None), "r": ("Rice", 0, 0, 0, 0, None)}


def test_orders_get_the_latest_visit_before_them(spark):
    sales = fact(spark, [("a", "1", date(2024, 1, 5), 10), ("a", "1", date(2024, 1, 5), 2), ("a", "2", date(2024, 1, 1), 1), ("b", "3", date(2024, 1, 9), 7)])
    events = spark.createDataFrame([
        (1, datetime(2024, 1, 3, 23), "a", "s1", "Email", "Mobile"), (2, datetime(2024, 1, 5, 12), "a", "s2", "Direto", "Desktop"),
        (3, datetime(2024, 1, 5, 12), "a", "s3", "Social", "Tablet"), (4, datetime(2024, 1, 6), "a", "s4", "Email", "Mobile"),
        (5, datetime(2024, 1, 1), None, "s5", "Email", "Mobile")],
        "event_id long, event_time timestamp, customer_id string, session_id string, traffic_source string, device string")
    got = {r.order_id: tuple(r)[3:] for r in insights.order_web_attribution(sales, events).collect()}
    assert got == {"1": (Decimal(12), "s3", "Social", "Tablet", 0), "2": (Decimal(1), None, None, None, None), "3": (Decimal(7), None, None, None, None)}


def test_market_coverage(spark):
    locations = spark.createDataFrame([("L2", "X", "D", "Sul"), ("L1", "X", "D", "Norte"), ("L3", "Y", "D", None)],
                                      "location_id string, city string, district string, region string")
    customers = spark.createDataFrame([("a", "X", "D"), ("b", "X", "E"), ("c", "Y", "D")], "customer_id string, city string, district string")
    sales = fact(spark, [("a", "1", date(2024, 1, 5), 10), ("a", "2", date(2024, 1, 5), 2), ("b", "3", date(2024, 1, 1), 1)]).join(
        customers.withColumnRenamed("city", "customer_city"), "customer_id")
    got = {r.region: tuple(r)[1:] for r in insights.regional_market_coverage(sales, customers, locations).collect()}
    assert got == {"Norte": (1, 1, 1, 1, 2, Decimal(12)), "Sul": (1, 0, 0, 0, 0, Decimal(0)), None: (1, 0, 2, 1, 1, Decimal(1))}
