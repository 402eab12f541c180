from decimal import Decimal

from pyspark.sql import functions as F

from wholesail.functions.text import contains_term, normalize_text
from wholesail.plans import recovery


def _inputs(spark):
    # Made-up order lines, notes and products for the test.
    lines = spark.createDataFrame([
        ("L1", "O1", None, Decimal("9.99"), Decimal("5.00"), "Pizza Margherita 400g sem código"),
        ("L2", "O1", None, Decimal("1.00"), Decimal("0.50"), "marca Gelonorte"),
        ("L3", "O2", None, Decimal("7.00"), Decimal("3.00"), None),
        ("L4", "O2", None, Decimal("2.00"), Decimal("1.00"), "pizzas variadas"),
        ("L5", "O3", "P9", Decimal("9.99"), Decimal("5.00"), "pizza margherita 400g"),
        ("L6", "O3", None, Decimal("4.00"), Decimal("2.00"), "x"),
    ], "line_id string, order_id string, product_id string, unit_sale_price decimal(18,4), "
       "unit_cost decimal(18,4), line_note string")
    orders = spark.createDataFrame([("O1", "entregar cedo"), ("O2", "Caixa de Bom Frio"), ("O3", None)],
                                   "order_id string, order_note string")
    products = spark.createDataFrame([
        ("P1", "Pizza margherita 400g", "Pizzas", "Gelonorte", Decimal("9.99"), Decimal("5.00")),
        ("P2", "Pizza fiambre 400g", "Pizzas", "Bom Frio", Decimal("7.00"), Decimal("4.00")),
        ("P3", "Gelado de nata", "Sobremesas", "Nevada", Decimal("1.00"), Decimal("3.00")),
    ], "product_id string, product_name string, category string, brand string, list_price decimal(18,4), "
       "base_cost decimal(18,4)")
    return lines, orders, products


def _brute_force(lines, orders, products):
    """Every line × product pair scored directly, for comparison on tiny inputs."""
    ctx = recovery.lines_with_context(lines, orders)
    cat = recovery.catalogue(products)
    pairs = ctx.crossJoin(cat)
    price = F.coalesce(F.col("unit_sale_price") == F.col("list_price"), F.lit(False))
    cost = F.coalesce(F.col("unit_cost") == F.col("base_cost"), F.lit(False))
    name = contains_term(F.col("context"), F.col("name_norm"), 4)
    brand = contains_term(F.col("context"), F.col("brand_norm"), 3)
    category = contains_term(F.col("context"), F.col("category_norm"), 3)
    pts = lambda c, n: F.when(c, n).otherwise(0)
    score = (pts(price & cost, 100) + pts(price, 40) + pts(cost, 30) + pts(name, 25) + pts(brand, 10)
             + pts(category, 5))
    return {(r.line_id, r.product_id): r.score
            for r in pairs.select("line_id", "product_id", score.alias("score")).where("score > 0").collect()}


def test_candidates_match_brute_force(spark):
    lines, orders, products = _inputs(spark)
    got = {(r.line_id, r.product_id): r.score for r in recovery.score_candidates(lines, orders, products).collect()}
    assert got == _brute_force(lines, orders, products)
    assert got[("L1", "P1")] == 170 + 25  # price, cost and name; brand and category absent
    assert ("L5", "P1") not in got


def test_labels_and_summary(spark):
    lines, orders, products = _inputs(spark)
    cands = recovery.score_candidates(lines, orders, products)
    labels = {(r.line_id, r.product_id): r.label for r in cands.collect()}
    assert labels[("L1", "P1")] == "EXACT_PRICE_COST + NAME"
    assert labels[("L2", "P1")] == "BRAND ONLY"
    assert labels[("L3", "P2")] == "BRAND ONLY"  # price match and brand in the order note
    assert labels[("L4", "P1")] == "NO RELEVANT MATCH"  # category only: kept with 5 points
    summary = {(r.status, r.best_label): r.line_count
               for r in recovery.recovery_summary(recovery.recover_keys(cands), lines).collect()}
    assert summary[("NO CANDIDATE", None)] == 1


def test_no_cartesian_product_in_plan(spark):
    lines, orders, products = _inputs(spark)
    plan = recovery.score_candidates(lines, orders, products)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_normalized_terms_are_substrings(spark):
    df = spark.createDataFrame([("Pão-de-Ló",)], "s string")
    assert df.select(normalize_text("s")).first()[0] == "pão de ló"
