"""Operators on embeddings against brute force."""

import numpy as np
import pytest

from wholesail.llm import embedding_dedup
from wholesail.llm.embedding_dedup import similar_vectors
from wholesail.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, rep long, keys int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    base = rng.normal(size=(12, 16))
    x = [b + rng.normal(size=16) * s for b in base for s in (0, 0, 0.05, 0.1, 0.3)]
    rows = [(i, [float(np.float32(c)) for c in v], i % 2 if i < 40 else 0, 0, 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf"), *[1.0] * 15], rows[0][1][:11], rows[0][1] * 2]
    return rows, [*rows, *((100 + i, v, 0, 0, 0) for i, v in enumerate(odd)), (200, rows[0][1], None, 0, 0)]


@pytest.mark.parametrize("large", [embedding_dedup.LARGE_BUCKET, 2])
def test_similar_vectors(spark, vectors, monkeypatch, large):
    monkeypatch.setattr(embedding_dedup, "LARGE_BUCKET", large)
    rows, everything = vectors
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(everything, SCHEMA)).collect()}
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(100, 107), 200)) and len(got) == len(everything)


def test_keys_find_links_and_part_strangers_at_any_size():
    rng = np.random.default_rng(12)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 2000, 64)))
    across = b - (a * b).sum(axis=1, keepdims=True) * a
    near = 0.93 * a + np.sqrt(1 - 0.93**2) * across / np.linalg.norm(across, axis=1, keepdims=True)
    for rows in (0, 10**4, 10**6):
        shape = embedding_dedup.key_shape(rows, 0.93)
        keys, near_keys = (embedding_dedup.bucket_keys(x, *shape) for x in (a, near))
        assert (keys == near_keys).any(axis=1).mean() > 0.97
        strangers = np.mean([(keys == np.roll(keys, i, axis=0)).mean() for i in range(1, 50)])
        assert strangers * rows < 2 * embedding_dedup.LARGE_BUCKET


def test_nearest_neighbours(spark, vectors):
    rows, everything = vectors
    x = np.array([r[1] for r in rows])
    rows_200 = [*range(len(rows)), 200]
    x = np.vstack([x, x[:1]])
    df = spark.createDataFrame(everything, SCHEMA)
    found = nearest_neighbours(df, df.vec_id % 20 == 0, k=5).collect()
    for q in (0, 20, 40, 200):
        scores = x @ x[rows_200.index(q)]
        order = [rows_200[i] for i in np.lexsort((rows_200, -scores)) if rows_200[i] != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order
    assert {r.query_id for r in found} == {0, 20, 40, 200}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(none).count() == nearest_neighbours(none, none.vec_id % 20 == 0).count() == 0
