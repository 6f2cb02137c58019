"""Recommendations against a search over all pairs of users and products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewprep.jobs import evaluation
from reviewprep.operators import recommend


def lists_by_full_search(train, depth, taste, seed):
    products = recommend.product_vectors(train, "user_id", "parent_asin", seed)
    users = recommend.user_vectors(train, products, "user_id", "parent_asin").collect()
    products, known = products.collect(), {tuple(r) for r in train.select("user_id", "parent_asin").collect()}

    def cosine(a, b):
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return np.dot(a, b) / size if size else 0.0

    out = {}
    for u in users:
        scores = [(-(np.log(p["n"]) + taste * cosine(u["vector"], p["vector"])), p["parent_asin"]) for p in products
                  if (u["user_id"], p["parent_asin"]) not in known]
        out[u["user_id"]] = [(item, pytest.approx(-s)) for s, item in sorted(scores)[:depth]]
    return out


@pytest.mark.parametrize("taste", [0.05, 1.0])
def test_lists_equal_a_full_search(spark, monkeypatch, taste):
    monkeypatch.setattr(recommend, "PRODUCTS_PER_BLOCK", 7)
    monkeypatch.setattr(recommend, "USERS_PER_GROUP", 10)
    rng = np.random.default_rng(1)
    pairs = sorted({(f"u{rng.integers(25)}", f"p{int(60 * rng.random() ** 3):02}") for _ in range(300)})
    pairs += [("all", item) for item in sorted({p for _, p in pairs})[:-3]]  # knows nearly every product
    train = spark.createDataFrame(pairs, "user_id string, parent_asin string")
    found = {}
    for r in recommend.recommend(train, 5, taste, 3).orderBy("user_id", "rank").collect():
        found.setdefault(r["user_id"], []).append((r["parent_asin"], r["score"]))
    assert found == lists_by_full_search(train, 5, taste, 3)
    assert len(found["all"]) == 3


def test_rows_without_keys_and_empty_tables(spark):
    train = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("b", "y"), ("b", "y")],
                                  "user_id string, parent_asin string")
    assert {(r[0], r[1], r[2]) for r in recommend.recommend(train).collect()} == {("a", 1, "y"), ("b", 1, "x")}
    assert recommend.recommend(train.limit(0)).count() == 0


def test_recall_is_at_least_that_of_the_popular_list(spark, sf001):
    split = evaluation._rating_split(spark, sf001)
    lists = recommend.recommend(split.filter("split = 'train'"))
    row = recommend.recall_of_lists(split, lists).first()
    assert row["users"] > 0 and row["recall"] >= row["popular_recall"]
    assert lists.groupBy("user_id", "parent_asin").count().filter(F.col("count") > 1).count() == 0
