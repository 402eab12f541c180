"""Missing-key recovery: propose a product for order lines that lost theirs.

A report only; nothing is imputed. A (line, product) pair scores points for
price and cost evidence and for the product's name, brand or category
appearing in the line's context text:

    sale price = catalogue list price    40
    unit cost  = catalogue base cost     30
    both of the above, further          100
    normalised name (4+ chars) in text   25
    normalised brand (3+ chars) in text  10
    normalised category (3+) in text      5

Candidates are found without pairing every line with every product: a pair
can only score through a price match, a cost match or a term found in the
text, so candidates are the union of two equi-joins on price and on cost and
one equi-join of text positions to catalogue terms on their first three
characters (every term has at least three), verified against the whole term.
The catalogue side of each join is bounded by the catalogue size and is
broadcast by Catalyst's size check; the line side streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wholesail.functions.text import concat_fields, contains_term, normalize_text
from wholesail.operators.relational import classify
from wholesail.operators.window import best_with_ties

# Points per kind of evidence.
PRICE_POINTS = 40
COST_POINTS = 30
PRICE_AND_COST_POINTS = 100
NAME_POINTS = 25
BRAND_POINTS = 10
CATEGORY_POINTS = 5
# Shortest normalised name, brand and category that count as evidence.
NAME_MIN_LEN = 4
BRAND_MIN_LEN = 3
CATEGORY_MIN_LEN = 3
# Status thresholds for a sole best candidate.
HIGH_CONFIDENCE_SCORE = 100
MEDIUM_CONFIDENCE_SCORE = 65
GRAM = 3


def lines_with_context(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines without a product, with their context: the normalised line note and
    order note joined by a space."""
    missing = lines.where(F.col("product_id").isNull()).select(
        "line_id", "order_id", "unit_sale_price", "unit_cost", "line_note")
    notes = orders.select("order_id", "order_note")
    joined = missing.join(notes, on="order_id", how="left")
    context = F.trim(concat_fields([normalize_text("line_note"), normalize_text("order_note")], " "))
    return joined.select("line_id", "unit_sale_price", "unit_cost", context.alias("context"))


def catalogue(products: DataFrame) -> DataFrame:
    """Products with normalised name, brand and category."""
    return products.select(
        "product_id", "list_price", "base_cost",
        normalize_text("product_name").alias("name_norm"),
        normalize_text("brand").alias("brand_norm"),
        normalize_text("category").alias("category_norm"),
    )


def _terms(cat: DataFrame) -> DataFrame:
    """Distinct searchable terms with their first three characters."""
    names = cat.where(F.length("name_norm") >= NAME_MIN_LEN).select(F.col("name_norm").alias("term"))
    brands = cat.where(F.length("brand_norm") >= BRAND_MIN_LEN).select(F.col("brand_norm").alias("term"))
    cats = cat.where(F.length("category_norm") >= CATEGORY_MIN_LEN).select(F.col("category_norm").alias("term"))
    terms = names.unionByName(brands).unionByName(cats).distinct()
    return terms.select("term", F.substring("term", 1, GRAM).alias("gram"), F.length("term").alias("term_len"))


def text_hits(ctx: DataFrame, terms: DataFrame) -> DataFrame:
    """(line_id, term) for every term occurring in the line's context.

    Each context position emits its three-character gram; grams equi-join the
    terms' first three characters and the whole term is then compared at that
    position. Work is linear in the context length.
    """
    positions = ctx.where(F.length("context") >= GRAM).select(
        "line_id", "context", F.explode(F.sequence(F.lit(1), F.length("context") - (GRAM - 1))).alias("pos"))
    grams = positions.withColumn("gram", F.col("context").substr(F.col("pos"), F.lit(GRAM)))
    hits = grams.join(terms, on="gram", how="inner").where(
        F.col("context").substr(F.col("pos"), F.col("term_len")) == F.col("term"))
    return hits.select("line_id", "term").distinct()


def score_candidates(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every (line, product) pair with a positive score, with its score and label."""
    ctx = lines_with_context(lines, orders)
    cat = catalogue(products)
    by_price = ctx.join(cat.select("product_id", F.col("list_price").alias("unit_sale_price")),
                        on="unit_sale_price").select("line_id", "product_id")
    by_cost = ctx.join(cat.select("product_id", F.col("base_cost").alias("unit_cost")),
                       on="unit_cost").select("line_id", "product_id")
    hits = text_hits(ctx, _terms(cat))
    by_name = hits.join(cat.select("product_id", F.col("name_norm").alias("term")), "term")
    by_brand = hits.join(cat.select("product_id", F.col("brand_norm").alias("term")), "term")
    by_category = hits.join(cat.select("product_id", F.col("category_norm").alias("term")), "term")
    pairs = (by_price.unionByName(by_cost)
             .unionByName(by_name.select("line_id", "product_id"))
             .unionByName(by_brand.select("line_id", "product_id"))
             .unionByName(by_category.select("line_id", "product_id"))
             .distinct())
    scored = pairs.join(ctx, "line_id").join(cat, "product_id")
    price = F.coalesce(F.col("unit_sale_price") == F.col("list_price"), F.lit(False))
    cost = F.coalesce(F.col("unit_cost") == F.col("base_cost"), F.lit(False))
    both = price & cost
    name = contains_term(F.col("context"), F.col("name_norm"), NAME_MIN_LEN)
    brand = contains_term(F.col("context"), F.col("brand_norm"), BRAND_MIN_LEN)
    category = contains_term(F.col("context"), F.col("category_norm"), CATEGORY_MIN_LEN)

    def pts(flag, n):
        return F.when(flag, F.lit(n)).otherwise(F.lit(0))

    score = (pts(both, PRICE_AND_COST_POINTS) + pts(price, PRICE_POINTS) + pts(cost, COST_POINTS)
             + pts(name, NAME_POINTS) + pts(brand, BRAND_POINTS) + pts(category, CATEGORY_POINTS))
    label = classify([
        (both & name, "EXACT_PRICE_COST + NAME"),
        (both & brand, "EXACT_PRICE_COST + BRAND"),
        (both, "EXACT_PRICE_COST"),
        (price & name, "PRICE + NAME"),
        (cost & name, "COST + NAME"),
        (name, "NAME ONLY"),
        (brand, "BRAND ONLY"),
    ], "NO RELEVANT MATCH")
    out = scored.select("line_id", "product_id", score.cast("int").alias("score"), label.alias("label"))
    return out.where(F.col("score") > 0)


def recovery_status(best_score, tied_count):
    return classify([
        (tied_count > 1, "AMBIGUOUS"),
        (best_score >= HIGH_CONFIDENCE_SCORE, "HIGH CONFIDENCE"),
        (best_score >= MEDIUM_CONFIDENCE_SCORE, "MEDIUM CONFIDENCE"),
    ], "NO SAFE RECOVERY")


def recover_keys(candidates: DataFrame) -> DataFrame:
    """Best candidate per line (score descending, product id ascending), how many
    candidates share the best score, and a confidence status. Candidates per
    line are bounded by the catalogue size, so each window group stays small."""
    best = best_with_ties(candidates, "line_id", "score", "product_id")
    return best.select(
        "line_id", F.col("product_id").alias("best_product_id"), F.col("score").alias("best_score"),
        F.col("tied_count").cast("bigint").alias("tied_count"), F.col("label").alias("best_label"),
        recovery_status(F.col("score"), F.col("tied_count")).alias("status"))


def recovery_summary(recovered: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per (status, label), plus lines with no candidate at all."""
    counts = recovered.groupBy("status", "best_label").agg(F.count(F.lit(1)).alias("line_count"))
    missing = lines.where(F.col("product_id").isNull()).select("line_id")
    none = missing.join(recovered.select("line_id"), "line_id", "left_anti").agg(
        F.count(F.lit(1)).alias("line_count"))
    none = none.select(F.lit("NO CANDIDATE").alias("status"), F.lit(None).cast("string").alias("best_label"),
                       "line_count")
    return counts.unionByName(none)
