"""Daily product demand: the panel, its profile, features, a temporal split,
naive baselines and MLlib tree models, all on Spark.

The panel's dates are the days with some sale, so lags and rolling means
count rows (sale days) while the split counts calendar days. Metrics are
one-step-ahead: validation rows use true lagged values.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wholesail.functions.dates import calendar_features
from wholesail.operators.window import lag_features, mark_first, rolling_features
from wholesail.plans.gates import fail_rows
from wholesail.session import written

SUMMED = ("quantity_sold", "gross_sales_amount", "net_sales_amount", "total_cost_amount", "gross_margin_amount",
          "line_count", "order_count")
PRODUCT_ATTRIBUTES = ("product_name", "category", "brand", "product_status")
LAGS = (1, 7, 30, 90, 365)
ROLLS = (7, 30, 90)
CALENDAR = ("year", "month", "day", "quarter", "week_of_year", "weekday", "is_weekend")
NUMERIC_FEATURES = tuple(f"lag_{n}" for n in LAGS) + tuple(f"roll_{n}" for n in ROLLS) + CALENDAR
CATEGORICAL_FEATURES = ("product_id", "category", "brand", "product_status")
MIN_ACTIVE_RATIO = 0.5
VALIDATION_DAYS = 90
TEST_DAYS = 90


def _per_unit(total: str) -> F.Column:
    return F.try_divide(F.col(total), F.col("quantity_sold").cast("decimal(20,0)")).cast("decimal(38,6)")


def daily_product_demand(overview: DataFrame) -> DataFrame:
    """Per date × product: the seven summed measures, product attributes, distinct
    customers, channels and salespersons, and per-unit values (NULL when no units).

    The overview comes dealt out by date and product. Distinct values are counted by their first
    row, in windows that keep it so; several ``count_distinct`` would shuffle each row four times."""
    keys = ("order_date", "product_id", *PRODUCT_ATTRIBUTES)
    counted = ("customer_id", "channel_id", "salesperson_id")
    marked = overview.select(*keys, *SUMMED, *counted)
    for c in counted:
        marked = mark_first(marked, (*keys, c), f"_first_{c}")
    agg = marked.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in SUMMED],
        *[F.count_if(F.col(f"_first_{c}") & F.col(c).isNotNull()).alias(c.replace("_id", "_count")) for c in counted])
    return agg.select(
        "order_date", "product_id", *SUMMED, *PRODUCT_ATTRIBUTES, "customer_count", "channel_count",
        "salesperson_count",
        _per_unit("net_sales_amount").alias("net_per_unit"),
        _per_unit("gross_sales_amount").alias("gross_per_unit"),
        _per_unit("total_cost_amount").alias("cost_per_unit"),
        _per_unit("gross_margin_amount").alias("margin_per_unit"),
    )


def demand_summary(demand: DataFrame) -> DataFrame:
    """One row describing the panel. A repeated (date, product) or a NULL key
    fails; the check shares the summary's single aggregate."""
    agg = demand.agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_date").alias("date_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity_sold").alias("total_quantity"),
        F.sum("net_sales_amount").alias("total_net"),
        F.avg(F.col("quantity_sold").cast("double")).alias("mean_quantity"),
        F.max("quantity_sold").cast("bigint").alias("max_quantity"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("order_date", "product_id").alias("_keys"),
    )
    agg = fail_rows(agg, {"repeated or NULL (order_date, product_id)": F.col("_rows") != F.col("_keys")},
                    "demand summary")
    return agg.drop("_rows", "_keys")


def product_coverage(demand: DataFrame) -> DataFrame:
    """Per product: sales span, active days, quantities and net, and coverage
    against all observed dates (a scalar subquery, not a join)."""
    observed = demand.select(F.count_distinct("order_date")).scalar()
    agg = demand.groupBy("product_id").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("quantity_sold").alias("total_quantity"),
        F.avg(F.col("quantity_sold").cast("double")).alias("mean_quantity"),
        F.max("quantity_sold").cast("bigint").alias("peak_quantity"),
        F.sum("net_sales_amount").alias("total_net"),
    )
    return agg.select(
        "*",
        F.try_divide(F.col("active_days").cast("double"), observed.cast("double")).alias("coverage_ratio"),
        (observed - F.col("active_days")).cast("bigint").alias("inactive_days"),
    )


def global_daily_demand(demand: DataFrame) -> DataFrame:
    """Quantity, net and the number of products sold per date."""
    return demand.groupBy("order_date").agg(
        F.sum("quantity_sold").alias("quantity_sold"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
        F.count(F.lit(1)).alias("active_products"))


def demand_seasonality(demand: DataFrame) -> DataFrame:
    """Per month × weekday (Sunday = 1): total and mean quantity, distinct dates and products."""
    d = demand.select(F.month("order_date").alias("month"), F.dayofweek("order_date").alias("weekday"),
                      "order_date", "product_id", "quantity_sold")
    return d.groupBy("month", "weekday").agg(
        F.sum("quantity_sold").alias("total_quantity"),
        F.avg(F.col("quantity_sold").cast("double")).alias("mean_quantity"),
        F.count_distinct("order_date").alias("date_count"),
        F.count_distinct("product_id").alias("product_count"))


FILLED = ("quantity_sold", "net_sales_amount", "gross_sales_amount", "total_cost_amount", "gross_margin_amount",
          "line_count", "order_count", "customer_count", "channel_count", "salesperson_count")
SERIES_COLUMNS = ("order_date", "product_id", "quantity_sold", "net_sales_amount", "gross_sales_amount",
                  "line_count", "order_count", "customer_count", "net_per_unit", "category", "brand")


def complete_series(demand: DataFrame, columns=SERIES_COLUMNS) -> DataFrame:
    """Zero-filled panel: every observed sale date for every product.

    Each product expands the day range between the first and last sale date
    (scalar subqueries), which an equi-join then narrows to the observed dates;
    the panel is bounded by days of history × products. Summed measures and
    distinct counts become 0 on filled rows; per-unit values stay NULL.
    """
    lo = demand.select(F.min("order_date")).scalar()
    hi = demand.select(F.max("order_date")).scalar()
    products = demand.select("product_id", *PRODUCT_ATTRIBUTES).distinct()
    dates = demand.select("order_date").distinct()
    grid = products.select("product_id", *PRODUCT_ATTRIBUTES,
                           F.explode(F.sequence(lo, hi)).alias("order_date"))
    grid = grid.join(dates, on="order_date", how="inner")
    values = demand.select("order_date", "product_id", *FILLED, "net_per_unit")
    out = grid.join(values, on=["order_date", "product_id"], how="left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(values.schema[c].dataType)) for c in FILLED})
    # Every product must have one row per observed date.
    n_dates = demand.select(F.count_distinct("order_date")).scalar()
    out = out.withColumn("_days", F.count("*").over(Window.partitionBy("product_id")))
    out = fail_rows(out, {"rows differ from dates × products": F.col("_days") != n_dates}, "demand series").drop("_days")
    return out.select(*columns)


def demand_sparsity(series: DataFrame) -> DataFrame:
    """Per product: panel days, active and zero days, their ratios, total and peak
    quantity, mean quantity over all days and over active days."""
    q = F.col("quantity_sold")
    agg = series.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(q > 0).alias("active_days"),
        F.sum(q).alias("total_quantity"),
        F.max(q).cast("bigint").alias("peak_quantity"),
        F.avg(q.cast("double")).alias("mean_quantity"),
        F.avg(F.when(q > 0, q.cast("double"))).alias("mean_active_quantity"),
    )
    total = F.col("total_days").cast("double")
    return agg.select(
        "product_id", "total_days", "active_days", (F.col("total_days") - F.col("active_days")).alias("zero_days"),
        F.try_divide(F.col("active_days").cast("double"), total).alias("active_ratio"),
        F.try_divide((F.col("total_days") - F.col("active_days")).cast("double"), total).alias("zero_ratio"),
        "total_quantity", "peak_quantity", "mean_quantity", "mean_active_quantity")


def sparsity_overview(sparsity: DataFrame) -> DataFrame:
    """Overall sparsity: mean, min and max zero ratio, products at ≥ 0.5 and ≥ 0.7."""
    return sparsity.agg(
        F.avg("zero_ratio").alias("mean_zero_ratio"), F.min("zero_ratio").alias("min_zero_ratio"),
        F.max("zero_ratio").alias("max_zero_ratio"),
        F.count_if(F.col("zero_ratio") >= 0.5).alias("products_zero_ge_50"),
        F.count_if(F.col("zero_ratio") >= 0.7).alias("products_zero_ge_70"))


FEATURE_COLUMNS = ("order_date", "product_id", "quantity_sold", *[f"lag_{n}" for n in LAGS],
                   *[f"roll_{n}" for n in ROLLS], *CALENDAR)


def training_features(series: DataFrame, min_active: float = MIN_ACTIVE_RATIO) -> DataFrame:
    """Features for products active on at least ``min_active`` of the panel days:
    lags and rolling means of quantity by rows, and calendar parts. Rows without
    lag 365 are dropped. One window partitioning by product serves every lag and
    rolling mean; a product's series is bounded by days of history."""
    sparsity = demand_sparsity(series).where(F.col("active_ratio") >= min_active).select("product_id")
    dense = series.select("order_date", "product_id", "quantity_sold").join(sparsity, "product_id", "left_semi")
    feats = lag_features(dense, "product_id", "order_date", "quantity_sold", LAGS)
    feats = rolling_features(feats, "product_id", "order_date", "quantity_sold", ROLLS)
    feats = calendar_features(feats, "order_date")
    return feats.where(F.col("lag_365").isNotNull()).select(*FEATURE_COLUMNS)


def feature_null_rates(features: DataFrame) -> DataFrame:
    """Share of NULLs per feature column."""
    from wholesail.plans.profile import null_profile
    return null_profile(features)


def temporal_split(features: DataFrame, val_days: int = VALIDATION_DAYS, test_days: int = TEST_DAYS) -> DataFrame:
    """Label rows test (last ``test_days`` days up to the latest date), validation
    (the ``val_days`` before) or train (earlier)."""
    latest = features.select(F.max("order_date")).scalar()
    test_start = F.date_sub(latest, test_days - 1)
    val_start = F.date_sub(latest, test_days + val_days - 1)
    split = (F.when(F.col("order_date") >= test_start, "test")
             .when(F.col("order_date") >= val_start, "validation").otherwise("train"))
    return features.withColumn("split", split)


BASELINES = {"lag_1": "lag_1", "rolling_mean_7": "roll_7", "rolling_mean_30": "roll_30",
             "rolling_mean_90": "roll_90"}


def forecast_errors(predictions: DataFrame, by: str = "model") -> DataFrame:
    """MAE and RMSE pooled over all products and dates, per model."""
    err = F.col("actual").cast("double") - F.col("prediction")
    return predictions.groupBy(by).agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(F.pow(err, 2))).alias("rmse"))


def baseline_predictions(split: DataFrame) -> DataFrame:
    """Validation rows with each naive baseline's prediction, clipped below at 0."""
    val = split.where(F.col("split") == "validation")
    preds = val.select("order_date", "product_id", F.col("quantity_sold").alias("actual"),
                       *[F.greatest(F.col(src).cast("double"), F.lit(0.0)).alias(name)
                         for name, src in BASELINES.items()])
    return preds.unpivot(["order_date", "product_id", "actual"], list(BASELINES), "model", "prediction")


def baseline_forecast_errors(split: DataFrame) -> DataFrame:
    """One-step-ahead MAE and RMSE of the four naive baselines on validation."""
    return forecast_errors(baseline_predictions(split))


def with_product_attributes(split: DataFrame, demand: DataFrame) -> DataFrame:
    """Attach category, brand and status, constant per product, for encoding."""
    attrs = demand.select("product_id", "category", "brand", "product_status").distinct()
    return split.join(attrs, "product_id", "left")


def encoder_pipeline() -> Pipeline:
    """Index and one-hot the categorical columns (an unseen value is all zeros)
    and assemble them with the numeric features into one vector."""
    stages = []
    for c in CATEGORICAL_FEATURES:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec"))
    stages.append(VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features",
        handleInvalid="keep"))
    return Pipeline(stages=stages)


def encode_features(rows: DataFrame) -> DataFrame:
    """Fit the encoder on the train split and encode every row."""
    prepared = rows.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES})
    model = encoder_pipeline().fit(prepared.where(F.col("split") == "train"))
    encoded = model.transform(prepared)
    return encoded.select("order_date", "product_id", "split", F.col("quantity_sold").cast("double").alias("label"),
                          "features")


def tree_inputs(encoded: DataFrame) -> tuple[DataFrame, int]:
    """``encoded`` with the one-hot slots of each category folded into one categorical
    feature, and the number of values of the largest one. It is written once, as every model
    reads it several times.

    A tree's work grows with the number of its features, so one slot per product makes it
    products × rows. Trees split on whole categories, which includes every split on a single
    slot. Value 0 stands for a category without a slot, whose slots are all zeros.
    """
    slots = encoded.schema["features"].metadata["ml_attr"]["attrs"].get("binary", [])
    sizes = {c: sum(s["name"].startswith(f"{c}_vec_") for s in slots) for c in CATEGORICAL_FEATURES}
    columns = [F.col("_values")[i].alias(f"{n}_input") for i, n in enumerate(NUMERIC_FEATURES)]
    start = len(NUMERIC_FEATURES) + 1
    for c, size in sizes.items():
        place = F.array_position(F.slice("_values", start, size), 1.0).cast("double")
        columns.append(place.alias(f"{c}_input", metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}))
        start += size
    keys = [c for c in encoded.columns if c != "features"]
    folded = encoded.select(*keys, vector_to_array("features").alias("_values")).select(*keys, *columns)
    assembler = VectorAssembler(inputCols=[f"{c}_input" for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES],
                                outputCol="features", handleInvalid="keep")
    return written(assembler.transform(folded).select(*keys, "features")), max(sizes.values()) + 1


def _fit_predict(estimator, inputs: DataFrame, values: int, name: str | None = None) -> DataFrame:
    train = inputs.where(F.col("split") == "train")
    val = inputs.where(F.col("split") == "validation")
    # Every value of a category needs its own bin.
    model = estimator.setMaxBins(max(estimator.getMaxBins(), values)).fit(train)
    pred = model.transform(val).select(
        "order_date", "product_id", F.col("label").cast("bigint").alias("actual"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))
    return pred if name is None else pred.select(F.lit(name).alias("model"), "*")


def forecast_random_forest(encoded: DataFrame, num_trees: int = 200, max_depth: int = 12,
                           min_instances: int = 5, seed: int = 42) -> DataFrame:
    """Random forest on the train split; validation predictions clipped at 0."""
    rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                               minInstancesPerNode=min_instances, seed=seed)
    return _fit_predict(rf, *tree_inputs(encoded))


# Boosted-tree presets: 300 rounds at rate 0.05 with 0.9 row and feature
# sampling; one grows depth 6, the other depth 5 (at most 32 leaves, the
# level-wise counterpart of a 31-leaf tree). MLlib gives its first tree full
# weight instead of shrinking it from a base score, so leaves hold at least
# 5 rows (depth 6, as for the forest) or 20 rows (depth 5, the usual minimum
# of a leaf-wise booster) to keep that first tree from memorising single days.
# Models are compared on MAE and daily demand has spikes, so the boosters
# minimise absolute error.
BOOSTED_LOSS = "absolute"
BOOSTED_PRESETS = {"gbt_depth_6": (6, 5), "gbt_depth_5": (5, 20)}


def forecast_boosted_trees(encoded: DataFrame, rounds: int = 300, rate: float = 0.05, sampling: float = 0.9,
                           seed: int = 42, presets: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Two gradient-boosted tree models; validation predictions clipped at 0. They are fitted
    side by side: a round is many short jobs, which leave executors idle in between."""
    inputs, values = tree_inputs(encoded)

    def fit(preset: tuple[str, tuple[int, int]]) -> DataFrame:
        name, (depth, min_leaf) = preset
        gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=rounds, stepSize=rate,
                           subsamplingRate=sampling, featureSubsetStrategy=str(sampling), maxDepth=depth,
                           minInstancesPerNode=min_leaf, lossType=BOOSTED_LOSS, seed=seed,
                           checkpointInterval=10)
        return _fit_predict(gbt, inputs, values, name)

    chosen = (presets or BOOSTED_PRESETS).items()
    with ThreadPool(len(chosen)) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(encoded.sparkSession)(fit), chosen))


def model_leaderboard(baselines: DataFrame, model_predictions: DataFrame) -> DataFrame:
    """Baselines and models by validation MAE; rank 1 is the lowest, ties by name."""
    from pyspark.sql import Window
    rows = (baselines.select("model", F.lit("baseline").alias("model_type"), "mae", "rmse")
            .unionByName(forecast_errors(model_predictions).select("model", F.lit("model").alias("model_type"),
                                                                   "mae", "rmse")))
    w = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("model").asc())
    return rows.withColumn("rank", F.row_number().over(w))
