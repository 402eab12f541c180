"""Questions across sales, customers, web visits and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How far a web session got, by event type.
STEPS = {"view": 1, "add_to_cart": 2, "purchase": 3}


def customer_recency_frequency_value(fact: DataFrame) -> DataFrame:
    """Per customer the last order date, days from it to the latest date of the whole fact, the
    number of orders and their net value."""
    # Orders first: a customer with very many lines is combined before the shuffle.
    orders = fact.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("order_date"), F.sum("net_sales_amount").alias("net"))
    latest = fact.select(F.max("order_date")).scalar()
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.datediff(latest, F.max("order_date")).alias("days_since_last_order"),
        F.count("*").alias("order_count"), F.sum("net").cast("decimal(38,4)").alias("net_value"))


def web_funnel_by_session(events: DataFrame) -> DataFrame:
    """The furthest step of each web session, and conversion by the traffic source and device of
    the sessions' first events."""
    step = F.coalesce(*[F.when(F.col("event_type") == name, n) for name, n in STEPS.items()])
    first = F.min_by(F.struct("traffic_source", "device"), F.struct(F.col("event_time").isNull(), "event_time", "event_id"))
    furthest = F.coalesce(*[F.when(F.col("step") == n, name) for name, n in STEPS.items()])
    sessions = events.groupBy("session_id").agg(F.max(step).alias("step"), first.alias("first")).select(
        "session_id", "first.*", furthest.alias("furthest_step"),
        F.lit(1).cast("bigint").alias("session_count"),
        *[F.coalesce(F.col("step") >= n, F.lit(False)).cast("bigint").alias(c)
          for n, c in enumerate(("view_sessions", "cart_sessions", "purchase_sessions"), 1)])
    counts = ("session_count", "view_sessions", "cart_sessions", "purchase_sessions")
    sources = sessions.groupBy("traffic_source", "device").agg(*[F.sum(c).alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("session_id"), "traffic_source", "device",
        F.lit(None).cast("string").alias("furthest_step"), *counts)
    columns = ("session_id", "traffic_source", "device", "furthest_step", *counts,
               (F.col("purchase_sessions") / F.col("session_count")).alias("conversion_rate"))
    return (sessions.select(F.lit("session").alias("level"), *columns)
            .unionByName(sources.select(F.lit("source_device").alias("level"), *columns)))


def sales_by_weekday_weather(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily net sales by weekday, rain and temperature band (from a multiple of 5 up), as
    a share of that weekday's mean over all weather. Days without sales count as 0."""
    sales = fact.groupBy("order_date").agg(F.sum("net_sales_amount").alias("net"))
    span = sales.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("order_date"))
    readings = weather.select(F.col("weather_date").alias("order_date"), F.col("did_rain").cast("int").alias("did_rain"),
                              (F.floor(F.col("avg_temperature") / 5) * 5).cast("int").alias("temperature_from"))
    daily = (days.join(sales, "order_date", "left").join(readings, "order_date", "left")
             .select((F.weekday("order_date") + 1).alias("weekday"), "did_rain", "temperature_from",
                     F.coalesce("net", F.lit(0).cast("decimal(38,4)")).alias("net")))
    groups = daily.groupBy("weekday", "did_rain", "temperature_from").agg(
        F.count("*").alias("day_count"), F.sum("net").cast("decimal(38,4)").alias("net_sales_amount"))
    weekday = Window.partitionBy("weekday")
    usual = F.sum("net_sales_amount").over(weekday).cast("double") / F.sum("day_count").over(weekday)
    mean = F.col("net_sales_amount").cast("double") / F.col("day_count")
    return groups.select("*", mean.alias("mean_daily_net"), F.try_divide(mean, usual).alias("weather_index"))


def product_web_interactions(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product the sessions that viewed, carted and purchased it, and how many of those
    that viewed it also purchased it."""
    # One row per product and session, so that a much viewed product spreads over sessions.
    own = F.col("session_id").isNotNull()
    did = [F.max(F.coalesce(own & (F.col("event_type") == name), F.lit(False)).cast("int")).alias(name) for name in STEPS]
    sessions = events.where("product_id IS NOT NULL").groupBy("product_id", "session_id").agg(*did)
    both = F.coalesce(F.sum(F.col("view") * F.col("purchase")), F.lit(0)).alias("viewed_and_purchased")
    counts = sessions.groupBy("product_id").agg(
        F.sum("view").alias("view_sessions"), F.sum("add_to_cart").alias("cart_sessions"),
        F.sum("purchase").alias("purchase_sessions"), both)
    zero = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("view_sessions", "cart_sessions", "purchase_sessions", "viewed_and_purchased")]
    return (products.select("product_id", "product_name").join(counts, "product_id", "full").select("product_id", "product_name", *zero)
            .withColumn("view_to_purchase", F.try_divide(F.col("viewed_and_purchased").cast("double"), F.col("view_sessions"))))


def order_web_attribution(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with its customer's latest web event up to the order's day.

    An as-of join in which no event meets all orders: events shrink to the last one of each
    customer and day, and these are carried forward to the customer's order days. So a window
    holds a customer's days, not events, and very active customers stay small."""
    orders = fact.groupBy("order_id", "customer_id", "order_date").agg(F.sum("net_sales_amount").cast("decimal(38,4)").alias("net_sales_amount"))
    visit = F.struct("event_time", "event_id", "session_id", "traffic_source", "device")
    visits = (events.where("customer_id IS NOT NULL").groupBy("customer_id", F.to_date("event_time").alias("order_date"))
              .agg(F.max_by(visit, F.struct("event_time", "event_id")).alias("visit")))
    days = visits.unionByName(orders.select("customer_id", "order_date").distinct(), allowMissingColumns=True)
    days = days.groupBy("customer_id", "order_date").agg(F.max("visit").alias("visit"))
    latest = F.last("visit", ignorenulls=True).over(Window.partitionBy("customer_id").orderBy("order_date"))
    return orders.join(days.withColumn("visit", latest), ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "net_sales_amount", "visit.session_id", "visit.traffic_source", "visit.device",
        F.datediff("order_date", F.to_date("visit.event_time")).alias("days_since_visit"))


def regional_market_coverage(fact: DataFrame, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Per region its locations, those served, registered and buying customers, orders and net
    sales. Customers and sales belong to the location of their city and district, the one with
    the lowest id if several have it; what matches none has a row without a region."""
    places = locations.groupBy("city", "district").agg(F.min(F.struct("location_id", "region")).alias("place")).select("city", "district", "place.*")
    orders = (fact.groupBy(F.col("customer_city").alias("city"), "district", "customer_id", "order_id").agg(F.sum("net_sales_amount").alias("net"))
              .join(places, ["city", "district"], "left"))
    sales = orders.groupBy("region").agg(
        F.count_distinct("location_id").alias("locations_served"), F.count_distinct("customer_id").alias("buying_customers"),
        F.count_distinct("order_id").alias("order_count"), F.sum("net").alias("net_sales_amount"))
    registered = (customers.select("customer_id", "city", "district").distinct().join(places, ["city", "district"], "left")
                  .groupBy("region").agg(F.count_distinct("customer_id").alias("registered_customers")))
    listed = locations.groupBy("region").agg(F.count("*").alias("location_count"))
    stacked = listed.unionByName(registered, allowMissingColumns=True).unionByName(sales, allowMissingColumns=True)
    counts = ("location_count", "locations_served", "registered_customers", "buying_customers", "order_count")
    return stacked.groupBy("region").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
        F.coalesce(F.sum("net_sales_amount"), F.lit(0)).cast("decimal(38,4)").alias("net_sales_amount"))
