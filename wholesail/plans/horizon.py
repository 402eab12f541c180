"""Demand forecasts over a whole horizon, from what is known at its origin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.session import written

HORIZON = 90
# 52 weeks: the same weekday a year ago, and as many Mondays as Sundays.
YEAR = 364
# Units that pull a product's own weekday pattern towards that of all products.
PRIOR_UNITS = 200
# Days on either side that a day's season is averaged over.
SEASON_DAYS = 14
# Forecasts to choose from: the product's mean quantity per day, by weekday, season or both.
CANDIDATES = {"flat": "mean", "by_weekday": "mean * weekday_factor", "by_season": "mean * season_factor",
              "by_both": "mean * weekday_factor * season_factor"}


def days_from(origin: dt.date, first: int, last: int) -> Column:
    """True for dates between so many days after ``origin``, ends included."""
    return F.col("order_date").between(F.lit(origin + dt.timedelta(days=first)), F.lit(origin + dt.timedelta(days=last)))


def regular_products(daily: DataFrame, origin: dt.date) -> DataFrame:
    """Products sold on at least half of the sale dates up to ``origin``."""
    known = daily.where(F.col("order_date") <= F.lit(origin))
    dates = known.select(F.count_distinct("order_date")).scalar()
    return known.where("quantity > 0").groupBy("product_id").agg(F.count("*").alias("days")).where(F.col("days") * 2 >= dates).select("product_id")


def weekday_factors(daily: DataFrame, origin: dt.date) -> DataFrame:
    """Per product and weekday its sales relative to an average day of the last 52 weeks."""
    sold = daily.where(days_from(origin, 1 - YEAR, 0)).groupBy("product_id", F.weekday("order_date").alias("weekday")).agg(F.sum("quantity").alias("units"))
    overall = sold.groupBy("weekday").agg(F.sum("units").alias("all_units"))
    share = F.try_divide(F.col("all_units").cast("double"), F.sum("all_units").over(Window.partitionBy("every")))
    overall = overall.withColumn("every", F.lit(1)).select("weekday", share.alias("share"))  # seven rows
    grid = sold.groupBy("product_id").agg(F.sum("units").alias("total")).withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    factor = 7 * (F.coalesce("units", F.lit(0)) + PRIOR_UNITS * F.coalesce("share", F.lit(0.0))) / (F.col("total") + PRIOR_UNITS)
    return grid.join(sold, ["product_id", "weekday"], "left").join(overall, "weekday", "left").select("product_id", "weekday", factor.alias("weekday_factor"))


def season_factors(daily: DataFrame, origin: dt.date) -> DataFrame:
    """Per day of the horizon how total sales moved a year before, from the 90 days up to the
    same origin to the weeks around the same day. At least a half, at most double."""
    lastyear = origin - dt.timedelta(days=YEAR)
    totals = daily.where(days_from(lastyear, 1 - HORIZON, HORIZON + SEASON_DAYS) & (F.col("order_date") <= F.lit(origin))).groupBy("order_date").agg(F.sum("quantity").alias("units"))
    usual = totals.where(days_from(lastyear, 1 - HORIZON, 0)).select(F.sum("units") / HORIZON).scalar()
    near = F.sequence(F.date_add("order_date", YEAR - SEASON_DAYS), F.date_add("order_date", YEAR + SEASON_DAYS))
    around = totals.select(F.explode(near).alias("order_date"), "units").where(days_from(origin, 1, HORIZON))
    level = F.try_divide(F.sum("units") / (2 * SEASON_DAYS + 1), usual)
    return around.groupBy("order_date").agg(F.least(F.greatest(level, F.lit(0.5)), F.lit(2.0)).alias("season_factor"))


def candidates(daily: DataFrame, origin: dt.date) -> DataFrame:
    """All candidate forecasts for each regular product and day of the horizon after ``origin``,
    none of which reads a later sale."""
    products = regular_products(daily, origin)
    recent = daily.where(days_from(origin, 1 - HORIZON, 0)).groupBy("product_id").agg((F.sum("quantity") / HORIZON).alias("mean"))
    days = F.explode(F.sequence(F.lit(origin + dt.timedelta(days=1)), F.lit(origin + dt.timedelta(days=HORIZON))))
    grid = products.join(recent, "product_id", "left").fillna(0.0, "mean").withColumn("order_date", days).withColumn("weekday", F.weekday("order_date"))
    known = (grid.join(weekday_factors(daily, origin), ["product_id", "weekday"], "left").join(season_factors(daily, origin), "order_date", "left")
             .fillna(1.0, ["weekday_factor", "season_factor"]))
    return known.select("product_id", "order_date", *[F.greatest(F.expr(f), F.lit(0.0)).alias(name) for name, f in CANDIDATES.items()])


def with_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """What was sold on the forecast days, 0 where nothing was."""
    return forecasts.join(daily, ["product_id", "order_date"], "left").fillna(0, "quantity")


def best_candidate(daily: DataFrame, origin: dt.date) -> str:
    """The candidate that would have been closest over the 90 days up to ``origin``."""
    tried = with_actuals(candidates(daily, origin - dt.timedelta(days=HORIZON)), daily)
    errors = tried.agg(*[F.avg((F.col(name) - F.col("quantity")) ** 2).alias(name) for name in CANDIDATES]).first()
    return min(CANDIDATES, key=lambda name: errors[name] if errors[name] is not None else 0.0)


def forecast_next_90_days(overview: DataFrame) -> DataFrame:
    """Daily demand of each regularly sold product for the 90 days after the history, and for its
    last 90 days as seen from before them, next to what was sold then.

    For each of the two origins the kind of forecast is chosen that did best on the 90 days before
    it; sales after an origin change none of its forecasts."""
    daily = written(overview.groupBy("product_id", "order_date").agg(F.sum("quantity_sold").alias("quantity")))
    latest = daily.select(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    out = None
    for origin in (latest, latest - dt.timedelta(days=HORIZON)):
        rows = with_actuals(candidates(daily, origin), daily)
        actual = F.col("quantity") if origin < latest else F.lit(None).cast("bigint")
        rows = rows.select(F.lit(origin).alias("origin_date"), "order_date", "product_id", F.datediff("order_date", F.lit(origin)).alias("horizon_day"),
                           actual.alias("actual_quantity"), F.col(best_candidate(daily, origin)).alias("predicted_quantity"))
        out = rows if out is None else out.unionByName(rows)
    return out
