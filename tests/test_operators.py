import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wholesail.operators.window import dedup_latest, rolling_features
from wholesail.plans import forecast, gold, quality, recovery, rules, silver


def test_rolling_mean_excludes_current_row(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([2, 4, 6, 8])], "k string, t int, q int")
    out = rolling_features(df, "k", "t", "q", [2]).orderBy("t").collect()
    assert [r.roll_2 for r in out] == [None, 2.0, 3.0, 5.0]


def test_rolling_and_lags_ignore_later_rows(spark):
    base = [("a", i, v) for i, v in enumerate([5, 1, 7, 3])]
    longer = base + [("a", 4, 100), ("a", 5, 0)]
    def feats(rows):
        df = spark.createDataFrame(rows, "k string, t int, q int")
        return {r.t: (r.roll_2, r.roll_3) for r in rolling_features(df, "k", "t", "q", [2, 3]).collect()}
    short, long = feats(base), feats(longer)
    assert all(short[t] == long[t] for t in short)


def test_dedup_latest_is_independent_of_partitioning(spark):
    rows = [("L1", 1, dt.datetime(2024, 1, 1)), ("L1", 2, dt.datetime(2024, 1, 2)), ("L2", 3, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "line_id string, v int, ingestion_timestamp timestamp").withColumns(
        {"load_date": F.lit(None).cast("date"), "source_file": F.lit("f")})
    a = sorted(dedup_latest(df, "line_id").select("line_id", "v").collect())
    b = sorted(dedup_latest(df.repartition(5), "line_id").select("line_id", "v").collect())
    assert a == b == [("L1", 2), ("L2", 3)]
    assert sorted(dedup_latest(dedup_latest(df, "line_id"), "line_id").select("line_id", "v").collect()) == a


def test_check_grain_counts_groups_and_surplus(spark):
    df = spark.createDataFrame([("k",), ("k",), ("k",), ("j",)], "id string")
    r = quality.check_grain(df, ["id"]).first()
    assert (r.duplicate_groups, r.surplus_rows, r.status) == (1, 2, "FAIL")


def test_reconcile_within_tolerance(spark):
    a = spark.createDataFrame([(Decimal("1.00"),)], "m decimal(18,4)")
    near = spark.createDataFrame([(Decimal("1.01"),)], "m decimal(18,4)")
    far = spark.createDataFrame([(Decimal("1.02"),)], "m decimal(18,4)")
    cols = {"m": F.col("m")}
    assert quality.reconcile_measures("x", a, near, cols).first().status == "PASS"
    assert quality.reconcile_measures("x", a, far, cols).first().status == "FAIL"


def test_adult_rule_null_passes(spark):
    df = spark.createDataFrame([(18,), (19,), (None,)], "age int").withColumns({
        c: F.lit(None).cast(t) for c, t in [("salesperson_status", "string"), ("has_children", "int"),
                                             ("performance_score", "decimal(18,4)"), ("left_on", "date"),
                                             ("hired_on", "date")]})
    counts = {r.rule_name: r.violations for r in quality.check_rules(df, rules.salesperson_rules()).collect()}
    assert counts["adult"] == 1


def _lines(spark, rows):
    schema = ("line_id string, order_id string, product_id string, quantity int, unit_list_price decimal(18,4), "
              "unit_sale_price decimal(18,4), unit_cost decimal(18,4)")
    return spark.createDataFrame(rows, schema)


def _orders(spark, rows):
    schema = ("order_id string, order_date date, customer_id string, channel_id string, salesperson_id string, "
              "customer_type string, customer_city string, district string, segment string, "
              "commercial_cluster string, customer_status string")
    return spark.createDataFrame(rows, schema)


def _dims(spark):
    products = spark.createDataFrame([("P1", "Name", "Cat", "Brand", "Ativo", "F1")],
                                     "product_id string, product_name string, category string, brand string, "
                                     "product_status string, supplier_id string")
    channels = spark.createDataFrame([("CH1", "Online")], "channel_id string, channel_name string")
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1), 2024, 1, 1, "Janeiro")],
                                     "calendar_date date, year int, quarter int, month int, month_name string")
    return products, channels, calendar


def test_fact_amounts_and_default_salesperson(spark):
    lines = _lines(spark, [("L1", "O1", "P1", 3, Decimal(10), Decimal(9), Decimal(6))])
    orders = _orders(spark, [("O1", dt.date(2024, 1, 1), "C1", "CH1", None, "T", "X", "D", "S", "A", "Ativo")])
    r = gold.fact_sales(lines, orders, *_dims(spark)).first()
    assert (r.gross_sales_amount, r.net_sales_amount, r.total_cost_amount, r.gross_margin_amount) == (
        Decimal("30.0000"), Decimal("27.0000"), Decimal("18.0000"), Decimal("9.0000"))
    assert r.salesperson_id == "UNKNOWN" and r.order_total_amount == Decimal("27.0000")


def test_line_without_header_fails_the_fact(spark):
    lines = _lines(spark, [("L1", "O9", "P1", 3, Decimal(10), Decimal(9), Decimal(6))])
    orders = _orders(spark, [("O1", dt.date(2024, 1, 1), "C1", "CH1", "V1", "T", "X", "D", "S", "A", "Ativo")])
    with pytest.raises(Exception, match="order line without order header"):
        gold.fact_sales(lines, orders, *_dims(spark)).collect()


def test_average_order_total_is_over_lines_and_ticket_over_orders(spark):
    lines = _lines(spark, [("L1", "A", "P1", 1, Decimal(10), Decimal(10), Decimal(1)),
                           ("L2", "A", "P1", 1, Decimal(20), Decimal(20), Decimal(1)),
                           ("L3", "B", "P1", 1, Decimal(60), Decimal(60), Decimal(1))])
    orders = _orders(spark, [(o, dt.date(2024, 1, 1), "C1", "CH1", "V1", "T", "X", "D", "S", "A", "Ativo")
                             for o in ("A", "B")])
    fact = gold.fact_sales(lines, orders, *_dims(spark))
    mart = gold.mart_customer_sales(fact).first()
    assert mart.order_count == 2 and mart.avg_order_total_amount == Decimal("40")
    from wholesail.plans.analytics import sales_kpis
    assert sales_kpis(fact).first().average_ticket == Decimal("45")


def test_older_fuller_order_copy_wins(spark):
    cols = ["order_id", "order_date", "customer_id", "channel_id", "salesperson_id", "delivery_city",
            "order_status", "delivery_days", "order_note", "source_system", "last_editor", "load_date",
            "ingestion_timestamp", "source_file"]
    old = ("O1", dt.date(2024, 1, 1), "C1", "CH1", None, "X", "Entregue", 1, "nota", "ERP", "ana",
           dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), "f1")
    new = old[:8] + (None,) + old[9:11] + (dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), "f2")
    df = spark.createDataFrame([old, new], ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["string", "date", "string", "string", "string", "string", "string", "int",
                                          "string", "string", "string", "date", "timestamp", "string"])))
    assert silver.unique_orders(df).first().order_note == "nota"


def test_repeated_customer_in_lookup_fails_integration(spark):
    cols = ("order_id string, order_date date, customer_id string, channel_id string, salesperson_id string, "
            "delivery_city string, order_status string, delivery_days int, order_note string, source_system string, "
            "last_editor string, load_date date, ingestion_timestamp timestamp, source_file string")
    orders = spark.createDataFrame([("O1", dt.date(2024, 1, 1), "C1", "CH1", None, "X", "E", 1, None, "S", "a",
                                     dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), "f")], cols)
    customers = spark.createDataFrame([("C1", "N", "T", "X", "D", "f1"), ("C1", "N", "T", "X", "D", "f2")],
                                      "customer_id string, customer_name string, customer_type string, city string, "
                                      "district string, source_file string")
    segments = spark.createDataFrame([("C1", "S", "Alto", "A")], "customer_id string, segment string, "
                                     "value_potential string, commercial_cluster string")
    statuses = spark.createDataFrame([("C1", "Ativo")], "customer_id string, customer_status string")
    with pytest.raises(Exception, match="repeated customer_id in customers"):
        silver.integrate_orders_customers(orders, customers, segments, statuses).collect()


def test_complete_series_fills_observed_dates_only(spark):
    d1, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    schema = ("order_date date, product_id string, quantity_sold bigint, net_sales_amount decimal(38,4), "
              "gross_sales_amount decimal(38,4), total_cost_amount decimal(38,4), gross_margin_amount decimal(38,4), "
              "line_count bigint, order_count bigint, customer_count bigint, channel_count bigint, "
              "salesperson_count bigint, net_per_unit decimal(38,6), product_name string, category string, "
              "brand string, product_status string")
    one = (Decimal(1), Decimal(1), Decimal(1), Decimal(0), 1, 1, 1, 1, 1, Decimal(1), "n", "c", "b", "Ativo")
    demand = spark.createDataFrame([(d1, "A", 1) + one, (d3, "A", 1) + one, (d1, "B", 1) + one], schema)
    out = {(r.order_date, r.product_id): r for r in forecast.complete_series(demand).collect()}
    assert len(out) == 4 and (dt.date(2024, 1, 2), "A") not in out
    assert out[(d3, "B")].quantity_sold == 0 and out[(d3, "B")].net_per_unit is None


def test_temporal_split_boundaries(spark):
    days = [dt.date(2024, 12, 31) - dt.timedelta(days=i) for i in range(200)]
    df = spark.createDataFrame([(d, "A") for d in days], "order_date date, product_id string")
    split = {r.order_date: r.split for r in forecast.temporal_split(df).collect()}
    assert split[dt.date(2024, 10, 3)] == "test" and split[dt.date(2024, 10, 2)] == "validation"
    assert split[dt.date(2024, 7, 5)] == "validation" and split[dt.date(2024, 7, 4)] == "train"


def test_recovery_statuses(spark):
    cands = spark.createDataFrame([
        ("L1", "P1", 170, "EXACT_PRICE_COST"), ("L2", "P1", 65, "PRICE + NAME"), ("L3", "P1", 40, "NO RELEVANT MATCH"),
        ("L4", "P1", 40, "NO RELEVANT MATCH"), ("L4", "P2", 40, "NO RELEVANT MATCH")],
        "line_id string, product_id string, score int, label string")
    got = {r.line_id: (r.status, r.best_product_id, r.tied_count) for r in recovery.recover_keys(cands).collect()}
    assert got == {"L1": ("HIGH CONFIDENCE", "P1", 1), "L2": ("MEDIUM CONFIDENCE", "P1", 1),
                   "L3": ("NO SAFE RECOVERY", "P1", 1), "L4": ("AMBIGUOUS", "P1", 2)}
