"""Held-out accuracy of the demand models on the sf0.01 tables."""

from wholesail.plans import jobs


def test_models_beat_best_baseline_within_ten_percent(spark, sf001):
    board = {r.model: r for r in jobs.model_leaderboard(spark, sf001).collect()}
    baselines = [r.mae for r in board.values() if r.model_type == "baseline"]
    models = [r for r in board.values() if r.model_type == "model"]
    assert len(baselines) == 4 and len(models) == 3
    bound = 1.10 * min(baselines)
    assert all(m.mae < bound for m in models), {m.model: m.mae for m in models}
    assert sorted(r.rank for r in board.values()) == list(range(1, 8))


def test_unseen_category_encodes_as_zeros(spark):
    import datetime as dt

    from wholesail.plans import forecast

    cols = ["order_date", "product_id", "quantity_sold", "split", "category", "brand", "product_status",
            *forecast.NUMERIC_FEATURES]
    base = [1] * len(forecast.NUMERIC_FEATURES)
    rows = [(dt.date(2024, 1, 1), "P1", 3, "train", "Pizzas", "B1", "Ativo", *base),
            (dt.date(2024, 1, 2), "P2", 4, "train", "Peixe", "B1", "Ativo", *base),
            (dt.date(2024, 1, 3), "P9", 5, "validation", "Gelados", "B7", "Inativo", *base)]
    schema = ", ".join(f"{c} {t}" for c, t in zip(cols, ["date", "string", "int", "string", "string", "string",
                                                          "string"] + ["int"] * len(base)))
    encoded = {r.product_id: r.features.toArray() for r in forecast.encode_features(
        spark.createDataFrame(rows, schema)).collect()}
    width = len(forecast.NUMERIC_FEATURES)
    assert len(encoded["P1"]) == len(encoded["P9"])
    # Product, category, brand and status seen only in validation: every one-hot slot is zero.
    assert encoded["P9"][width:].sum() == 0
    assert encoded["P1"][width:].sum() == 4


def test_tree_models_read_one_feature_per_category(spark):
    import datetime as dt

    from wholesail.plans import forecast

    cols = ["order_date", "product_id", "quantity_sold", "split", "category", "brand", "product_status",
            *forecast.NUMERIC_FEATURES]
    numbers = list(range(len(forecast.NUMERIC_FEATURES)))
    rows = [(dt.date(2024, 1, 1), f"P{i:02}", i, "train", f"C{i % 3}", "B1", "Ativo", *numbers) for i in range(40)]
    rows.append((dt.date(2024, 1, 2), "P99", 5, "validation", "C1", "B7", "Ativo", *numbers))
    schema = "order_date date, product_id string, quantity_sold int, split string, category string, brand string, " \
             "product_status string, " + ", ".join(f"{c} int" for c in cols[7:])
    inputs, values = forecast.tree_inputs(forecast.encode_features(spark.createDataFrame(rows, schema)))
    found = {r.product_id: list(r.features.toArray()) for r in inputs.collect()}
    assert values == 41
    assert all(v[:len(numbers)] == numbers and len(v) == len(numbers) + 4 for v in found.values())
    # Each product keeps a value of its own; an unseen product or brand is 0.
    assert sorted(v[len(numbers)] for v in found.values()) == list(range(41))
    assert found["P99"][len(numbers)] == found["P99"][len(numbers) + 2] == 0
    assert found["P99"][len(numbers) + 1] == found["P01"][len(numbers) + 1] > 0
