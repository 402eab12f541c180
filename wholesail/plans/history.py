"""Customer dimension with history: every version of a customer's CRM attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Attributes each CRM feed gives to a customer's state, in output order: output name -> column.
ATTRIBUTES = {
    "customers": {"customer_type": "customer_type", "customer_city": "city", "district": "district"},
    "segments": {"segment": "segment", "value_potential": "value_potential", "commercial_cluster": "commercial_cluster"},
    "statuses": {"customer_status": "customer_status"},
}


def latest_of_day(feed: DataFrame, name: str) -> DataFrame:
    """A customer's last row of each landing day, as one struct column called ``name``. Rows that
    landed together are settled by their attributes, the highest first."""
    attributes = [F.col(column).alias(out) for out, column in ATTRIBUTES[name].items()]
    latest = F.max(F.struct("ingestion_timestamp", "source_file", F.struct(*attributes).alias("state")))
    return feed.groupBy("customer_id", "load_date").agg(latest["state"].alias(name))


def customer_history(customers: DataFrame, segments: DataFrame, statuses: DataFrame) -> DataFrame:
    """One row per customer and version, with the dates it was in force.

    On every day with a row of the customer in any feed, the state is made of the latest row of
    each feed so far. Equal states in a row are one version, so versions have neither gaps nor
    overlaps, and later files change only the last one. Each window holds one customer's landing
    days, however many rows the feeds sent."""
    feeds = {"customers": customers, "segments": segments, "statuses": statuses}
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (latest_of_day(df, name) for name, df in feeds.items()))
    days = stacked.groupBy("customer_id", "load_date").agg(*[F.max(name).alias(name) for name in feeds])
    time = Window.partitionBy("customer_id").orderBy("load_date")

    def so_far(name: str) -> Column:
        return F.last(name, ignorenulls=True).over(time)

    states = days.select("customer_id", "load_date", F.struct(*[
        so_far(name)[attribute].alias(attribute) for name, attributes in ATTRIBUTES.items() for attribute in attributes]).alias("state"))
    versions = states.withColumn("before", F.lag("state").over(time)).where(~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead("load_date").over(time)
    return versions.select("customer_id", F.col("load_date").alias("effective_start_date"),
                           F.date_sub(following, 1).alias("effective_end_date"), following.isNull().alias("is_current"), "state.*")
