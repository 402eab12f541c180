"""Property tests: deduplication and aggregation invariants on generated rows."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wholesail.operators.window import dedup_latest, dedup_most_complete
from wholesail.plans import gold

ROW = st.tuples(
    st.sampled_from(["L1", "L2", "L3", "L4"]),
    st.integers(min_value=0, max_value=5),
    st.one_of(st.none(), st.sampled_from(["a", "b"])),
    st.integers(min_value=0, max_value=3),
)
SCHEMA = "line_id string, v int, note string, ingestion_timestamp timestamp, load_date date, source_file string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(k, v, n, dt.datetime(2024, 1, 1 + t), dt.date(2024, 1, 1 + t), f"f{t}") for k, v, n, t in rows]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_most_complete_is_idempotent_and_partition_independent(spark, rows):
    df = _frame(spark, rows)

    def pick(d):
        return dedup_most_complete(d, "line_id", ["note"], ["ingestion_timestamp", "source_file"])

    once = sorted(pick(df).collect())
    assert once == sorted(pick(df.repartition(3)).collect())
    assert once == sorted(pick(pick(df)).collect())
    assert len(once) == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=25))
def test_latest_keeps_one_row_per_key(spark, rows):
    df = _frame(spark, rows)
    out = dedup_latest(df, "line_id", break_ties=True)
    got = {r.line_id: r.ingestion_timestamp for r in out.collect()}
    latest = {}
    for k, _, _, t in rows:
        latest[k] = max(latest.get(k, t), t)
    assert got == {k: dt.datetime(2024, 1, 1 + t) for k, t in latest.items()}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["C1", "C2"]), st.sampled_from(["P1", "P2"]),
                          st.integers(min_value=1, max_value=9), st.integers(min_value=1, max_value=999)),
                min_size=1, max_size=20))
def test_totals_survive_every_grain(spark, rows):
    fact = spark.createDataFrame(
        [(f"L{i}", f"O{i % 4}", dt.date(2024, 1, 1 + i % 3), c, p, "CH1", "V1", q, Decimal(price) / 100,
          Decimal(price) / 100 * q, 1) for i, (c, p, q, price) in enumerate(rows)],
        "line_id string, order_id string, order_date date, customer_id string, product_id string, "
        "channel_id string, salesperson_id string, quantity_sold int, gross_sales_amount decimal(29,4), "
        "net_sales_amount decimal(29,4), line_count int")
    fact = fact.withColumns({"total_cost_amount": F.col("gross_sales_amount") * 0,
                             "gross_margin_amount": F.col("net_sales_amount"),
                             "order_total_amount": F.col("net_sales_amount")})
    total = fact.agg(F.sum("net_sales_amount"), F.sum("quantity_sold")).first()
    for keys in (gold.MART_CUSTOMER_SALES_KEYS, gold.MART_CUSTOMER_PRODUCT_KEYS, gold.OVERVIEW_KEYS):
        grain = gold.aggregate_grain(fact, keys)
        assert grain.agg(F.sum("net_sales_amount"), F.sum("quantity_sold")).first() == total
