"""Recommendations, history, segments, churn and horizon forecasts on small made-up rows."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wholesail.operators.window import lower_share
from wholesail.plans import customers, recommend
from wholesail.plans.history import customer_history
from wholesail.plans.horizon import forecast_next_90_days


def test_recommendations(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 2)  # several blocks for the customer who bought all
    bought = {"ana": "pqrs", "rui": "pq", "eva": "p", "ivo": "x"}
    rows = [(c, p, "Inativo" if p == "s" else "Ativo") for c, ps in bought.items() for p in ps] + [("rui", "p", "Ativo")]
    fact = spark.createDataFrame(rows, "customer_id string, product_id string, product_status string")
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in recommend.recommend_products(fact).collect()}
    pq, pr, qr = 2 / math.sqrt(3 * 2), 1 / math.sqrt(3 * 1), 1 / math.sqrt(2 * 1)
    assert got == {("rui", 1): ("r", round(pr + qr, 9)), ("eva", 1): ("q", round(pq, 9)), ("eva", 2): ("r", round(pr, 9))}


def test_recommendations_leave_tasks_as_the_best_of_each_block(spark, monkeypatch):
    monkeypatch.setattr(recommend, "CUSTOMERS", 3)
    monkeypatch.setattr(recommend, "CANDIDATES", 4)
    bought = {f"c{i}": {f"p{j:02}" for j in range(15) if (i * 7 + j * j) % 5 < 2} for i in range(12)}
    fact = spark.createDataFrame([(c, p, "Ativo") for c, ps in bought.items() for p in ps], "customer_id string, product_id string, product_status string")
    sold = set().union(*bought.values())
    buyers = {p: {c for c in bought if p in bought[c]} for p in sold}
    want = {}
    for c, own in bought.items():
        scores = {p: round(sum(len(buyers[p] & buyers[q]) / math.sqrt(len(buyers[p]) * len(buyers[q])) for q in own), 9) for p in sold - own}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:2]
        want |= {(c, rank): (p, -score) for rank, (score, p) in enumerate(best, 1)}
    found = recommend.recommend_products(fact, most=2)
    assert {(r.customer_id, r.rank): (r.product_id, r.score) for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(similarity" not in plan  # scores of all customers and products are never rows of their own
    assert recommend.recommend_products(fact.withColumn("product_status", F.lit("Inativo"))).isEmpty()


def test_history_has_no_gaps_and_keeps_equal_states_together(spark):
    def feed(columns, *rows):
        day = [(c, date(2024, 1, d), datetime(2024, 1, d, 5), f"f{d}", *values) for c, d, *values in rows]
        return spark.createDataFrame(day, "customer_id string, load_date date, ingestion_timestamp timestamp, source_file string, " + columns)

    crm = feed("customer_type string, city string, district string", ("a", 1, "Hotel", "X", None), ("a", 3, "Hotel", "X", None),
               ("a", 5, "Hotel", "Y", "D"), ("a", 5, "Hotel", "Y", None))
    segments = feed("segment string, value_potential string, commercial_cluster string", ("a", 4, "S", "Alto", "A"), ("b", 2, "S", "Alto", "A"))
    statuses = feed("customer_status string", ("a", 4, "Ativo"))
    rows = customer_history(crm, segments, statuses).orderBy("customer_id", "effective_start_date").collect()
    assert [tuple(r) for r in rows] == [
        ("a", date(2024, 1, 1), date(2024, 1, 3), False, "Hotel", "X", None, None, None, None, None),
        ("a", date(2024, 1, 4), date(2024, 1, 4), False, "Hotel", "X", None, "S", "Alto", "A", "Ativo"),
        ("a", date(2024, 1, 5), None, True, "Hotel", "Y", "D", "S", "Alto", "A", "Ativo"),
        ("b", date(2024, 1, 2), None, True, None, None, None, "S", "Alto", "A", None)]


def test_lower_share_counts_strictly_lower_rows(spark):
    values = [3, 1, 1, None, 7, 3, 3, 9]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.id: r.share for r in lower_share(df, "v", "share").collect()}
    assert got == {i: sum(x is not None and v is not None and x < v for x in values) / len(values) for i, v in enumerate(values)}


def test_segments(spark):
    rows = [(str(i), i % 97, 1 + i * i % 40, Decimal(i * 7 % 1000)) for i in range(600)]
    schema = "customer_id string, days_since_last_order int, order_count long, net_value decimal(38,4)"
    got = customers.segment_customers(spark.createDataFrame(rows, schema)).toPandas()
    points, segment = got[list(customers.SHARES)].to_numpy(), got.segment.to_numpy()
    centres = [points[segment == i].mean(axis=0) for i in (1, 2, 3, 4)]
    distances = [((points - c) ** 2).sum(axis=1) for c in centres]
    own = [distances[s - 1][i] for i, s in enumerate(segment)]
    assert sum(a <= min(d[i] for d in distances) + 1e-12 for i, a in enumerate(own)) >= 0.99 * len(own)
    assert sorted(centres, key=lambda c: -c[2])[0] is centres[0]
    few = customers.segment_customers(spark.createDataFrame(rows[:1] * 3 + rows[50:51], schema)).collect()
    assert sorted(r.segment for r in few) == [1, 2, 2, 2]


def sales(spark, last):
    """Two years of a daily and a rare product; customers order every few days until they stop."""
    start, rows = date(2022, 1, 3), []
    for day in range(last):
        today = start + timedelta(days=day)
        for c in range(120):
            if c == 119 or day % (3 + c % 20) == 0 and day < 200 + c * 5:
                rows.append((f"c{c}", f"{day}-{c}", today, "daily" if c % 9 or day % 50 else "rare", 2 + today.weekday(), Decimal(5)))
    return spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, product_id string, quantity_sold int, net_sales_amount decimal(18,4)")


def test_later_sales_change_no_forecast_and_no_score(spark):
    """The same origin is first the latest day, then 90 days before it."""
    short, long = sales(spark, 700), sales(spark, 790)
    key = lambda df, date: {tuple(r)[:3]: tuple(r)[3] for r in df.where(F.col(date) == short.agg(F.max("order_date")).first()[0]).collect()}
    columns = ("origin_date", "order_date", "product_id", "predicted_quantity")
    a, b = (key(forecast_next_90_days(x).select(*columns), "origin_date") for x in (short, long))
    assert a == pytest.approx(b) and len(a) == 90 and min(a.values()) > 0
    columns = ("cutoff_date", "customer_id", F.lit(0), "churn_probability")
    a, b = (key(customers.predict_customer_churn(x).select(*columns), "cutoff_date") for x in (short, long))
    assert a == pytest.approx(b, abs=1e-6) and len(a) == 120
    scored = customers.predict_customer_churn(long).where("churned IS NOT NULL").groupBy("churned").agg(F.avg("churn_probability").alias("p")).collect()
    assert dict(scored)[True] > dict(scored)[False] + 0.3
