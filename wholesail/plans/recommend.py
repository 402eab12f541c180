"""Product recommendations from what customers with similar purchases buy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of a customer that are paired in one go.
BLOCK = 200
# Customers and candidates that a task scores against each other at once, on average.
CUSTOMERS = 4000
CANDIDATES = 1000


def product_similarity(purchases: DataFrame) -> DataFrame:
    """Cosine similarity of every two products that share a customer: the customers who bought
    both over the geometric mean of the customers who bought either. Each pair in both orders.

    ``purchases`` has one row per customer and product. A customer's products are cut into
    blocks and pairs of blocks spread over tasks, so that a customer who bought very much
    delays none; pairs are counted before they are shuffled."""
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("product_id"))
    blocks = (purchases.withColumn("block", F.floor((place - 1) / BLOCK)).groupBy("customer_id", "block")
              .agg(F.array_sort(F.collect_list("product_id")).alias("products")))
    others = blocks.withColumnsRenamed({"block": "other_block", "products": "other_products"})
    pairs = (blocks.join(others, "customer_id").where("block <= other_block")
             .repartition("customer_id", "block", "other_block")
             .select(F.explode("products").alias("product_id"), "other_products")
             .select("product_id", F.explode("other_products").alias("other_id")).where("product_id < other_id"))
    both = pairs.groupBy("product_id", "other_id").agg(F.count("*").alias("both"))
    buyers = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    similarity = (both.join(buyers, "product_id").join(buyers.toDF("other_id", "other_buyers"), "other_id")
                  .select("product_id", "other_id", (F.col("both") / F.sqrt(F.col("buyers") * F.col("other_buyers"))).alias("similarity")))
    return similarity.unionByName(similarity.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "similarity"))


def best_candidates(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function of some customers' purchases and the products similar to candidates. It finds
    each customer's ``most`` highest scores among the candidates never bought, as a product of two
    matrices. Being made here, it reaches workers whole, and they don't need this package."""
    def found(purchases: pd.DataFrame, similar: pd.DataFrame) -> pd.DataFrame:
        customers, who = np.unique(purchases["customer_id"].to_numpy(object), return_inverse=True)
        candidates, which = np.unique(similar["other_id"].to_numpy(object), return_inverse=True)
        products = pd.Index(similar["product_id"].unique())
        similarity = np.zeros((len(products), len(candidates)))
        similarity[products.get_indexer(similar["product_id"]), which] = similar["similarity"]
        bought = np.zeros((len(customers), len(products)))
        place = products.get_indexer(purchases["product_id"])
        bought[who[place >= 0], place[place >= 0]] = 1
        scores = np.round(bought @ similarity, 9)
        own = pd.Index(candidates).get_indexer(purchases["product_id"])
        scores[who[own >= 0], own[own >= 0]] = 0
        # Candidates are in order of their ids, which a stable sort keeps among equal scores.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        top = np.take_along_axis(scores, best, axis=1)
        row, rank = np.nonzero(top > 0)
        return pd.DataFrame({"customer_id": customers[row], "product_id": candidates[best[row, rank]], "score": top[row, rank]})
    return found


def recommend_products(fact: DataFrame, most: int = 10) -> DataFrame:
    """For each customer the ``most`` active products with the highest score among those never
    bought. The score adds up a product's similarity to everything the customer bought; ties go
    to the smaller product id.

    Groups of customers meet blocks of candidates, and only the best of each block leave a
    task: the scores of all customers for all products are never shuffled."""
    purchases = fact.select("customer_id", "product_id").where("customer_id IS NOT NULL").distinct()
    active = fact.where("product_status = 'Ativo'").select(F.col("product_id").alias("other_id")).distinct()
    similar = product_similarity(purchases).join(active, "other_id", "left_semi")
    groups = F.greatest(F.ceil(purchases.select(F.count_distinct("customer_id")).scalar() / CUSTOMERS), F.lit(1))
    blocks = F.greatest(F.ceil(active.select(F.count("*")).scalar() / CANDIDATES), F.lit(1))
    dealt = (purchases.withColumn("group", F.pmod(F.xxhash64("customer_id"), groups))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    offered = (similar.withColumn("block", F.pmod(F.xxhash64("other_id"), blocks))
               .withColumn("group", F.explode(F.sequence(F.lit(0), groups - 1))))
    scores = dealt.groupBy("group", "block").cogroup(offered.groupBy("group", "block")).applyInPandas(
        best_candidates(most), "customer_id string, product_id string, score double")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")
