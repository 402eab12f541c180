"""Customer models on the sales fact: segments for targeting and the risk of churn."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.operators.window import lower_share
from wholesail.session import written

SHARES = {"recency_share": "days_since_last_order", "frequency_share": "order_count", "value_share": "net_value"}
SEGMENTS = 4
# Share of customers that must be nearest to their own segment's centre.
SETTLED = 0.99

# A customer has churned without an order in so many days after the cut-off.
CHURN_DAYS = 90
# Earlier cut-offs whose outcome is known at a cut-off; a model learns from all of them.
TRAINING_CUTOFFS = 4


def nearest(centres: list[tuple[float, ...]]) -> Column:
    """Number of the centre at the smallest distance from the shares; ties to the first."""
    distances = [F.struct(sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(SHARES, centre)).alias("distance"), F.lit(i).alias("i"))
                 for i, centre in enumerate(centres)]
    return F.array_min(F.array(*distances))["i"]


def segment_customers(values: DataFrame) -> DataFrame:
    """Four segments of customers with similar recency, frequency and value.

    ``values`` is the result of ``customer_recency_frequency_value``. Each figure becomes the
    share of customers with a lower one, so extreme customers don't form segments of their own.
    k-means starts the grouping; then centres are moved to the mean of their members until at
    least 99 % of the customers are nearest to their own centre. Fewer than five distinct
    customers each form a segment. Segments are numbered by mean value, highest first."""
    points = values
    for share, figure in SHARES.items():
        points = lower_share(points, figure, share)
    points = written(points.select("customer_id", *SHARES))
    distinct = points.select(*SHARES).distinct().limit(SEGMENTS + 1).collect()
    if not distinct:
        return points.select("customer_id", F.lit(None).cast("int").alias("segment"), *SHARES)
    if len(distinct) <= SEGMENTS:
        centres = [tuple(r) for r in distinct]
    else:
        vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(points)
        centres = [tuple(map(float, c)) for c in KMeans(k=SEGMENTS, seed=42, tol=1e-6, maxIter=100).fit(vectors).clusterCenters()]
    while True:
        # The mean of a segment's members is its centre; are they nearest to it?
        groups = points.withColumn("group", nearest(centres)).groupBy("group").agg(*[F.avg(c).alias(c) for c in SHARES]).orderBy("group").collect()
        means = list(centres)
        for g in groups:
            means[g.group] = tuple(g[c] for c in SHARES)
        settled = points.select(F.avg((nearest(centres) == nearest(means)).cast("int"))).first()[0]
        if settled >= SETTLED:
            break
        centres = means
    order = sorted(groups, key=lambda g: -g.value_share)
    number = F.element_at(F.create_map(*[F.lit(x) for i, g in enumerate(order, 1) for x in (g.group, i)]), nearest(centres))
    return points.select("customer_id", number.cast("int").alias("segment"), *SHARES)


CHURN_FEATURES = ("recency", "frequency", "recent_orders", "yearly_orders", "tenure", "mean_gap", "overdue", "net")


def churn_features(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with an order up to ``cutoff`` its buying habits as of that day, and whether
    it ordered nothing in the 90 days after. ``orders`` has one row per order."""
    before = F.col("order_date") <= cutoff

    def orders_since(days: int) -> Column:
        return F.log1p(F.count_if(before & (F.col("order_date") > F.date_sub(cutoff, days))))

    days = F.datediff(cutoff, F.max(F.when(before, F.col("order_date"))))
    tenure = F.datediff(cutoff, F.min("order_date"))
    gap = (tenure - days) / F.greatest(F.count_if(before) - 1, F.lit(1))
    after = (F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, CHURN_DAYS))
    return orders.groupBy("customer_id").agg(
        F.log1p(days).alias("recency"), F.log1p(F.count_if(before)).alias("frequency"), orders_since(CHURN_DAYS).alias("recent_orders"),
        orders_since(365).alias("yearly_orders"), F.log1p(tenure).alias("tenure"), F.log1p(gap).alias("mean_gap"),
        (F.log1p(days) - F.log1p(gap)).alias("overdue"),
        F.log1p(F.greatest(F.sum(F.when(before, F.col("net")).otherwise(0)).cast("double"), F.lit(0.0))).alias("net"),
        (F.count_if(after) == 0).alias("churned"),
        F.count_if(before).alias("orders_before"),
    ).where("orders_before > 0").drop("orders_before").select(cutoff.alias("cutoff_date"), "*")


def score_churn(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each customer's probability to order nothing in the 90 days after ``cutoff``.

    The model is a logistic regression that learns from earlier cut-offs, 90 days apart, whose
    90 days had all passed by ``cutoff``. Later orders play no part. Where the past shows only one
    outcome, or none, the score is the share of its last year that a customer has been silent."""
    known = orders.where(F.col("order_date") <= F.lit(cutoff))
    features = churn_features(known, F.lit(cutoff)).drop("churned")
    past = None
    for i in range(1, TRAINING_CUTOFFS + 1):
        rows = churn_features(known, F.lit(cutoff - dt.timedelta(days=CHURN_DAYS * i)))
        past = rows if past is None else past.unionByName(rows)
    past = written(past.withColumn("label", F.col("churned").cast("double")))
    if past.select("label").distinct().count() < 2:
        silent = F.least(F.expm1("recency") / 365, F.lit(1.0))
        return features.select("cutoff_date", "customer_id", silent.alias("churn_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(past)
    return model.transform(features).select("cutoff_date", "customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def predict_customer_churn(fact: DataFrame) -> DataFrame:
    """Scores as of the latest order date, and as of 90 days before, where it is known who churned."""
    orders = written(fact.groupBy("customer_id", "order_id", "order_date").agg(F.sum("net_sales_amount").alias("net")))
    latest = orders.select(F.max("order_date")).first()[0]
    if latest is None:
        return orders.select(F.col("order_date").alias("cutoff_date"), "customer_id", F.lit(0.0).alias("churn_probability"), F.lit(True).alias("churned"))
    earlier = latest - dt.timedelta(days=CHURN_DAYS)
    outcome = orders.groupBy("customer_id").agg((F.max("order_date") <= F.lit(earlier)).alias("churned"))
    return (score_churn(orders, latest).withColumn("churned", F.lit(None).cast("boolean"))
            .unionByName(score_churn(orders, earlier).join(outcome, "customer_id")))
