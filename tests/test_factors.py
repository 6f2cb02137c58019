"""Factors solve the ridge regression of each user on the products they rated, with few ratings or many."""

import numpy as np

from reviewprep.operators.factors import fit_factors

RANK, REG = 8, 0.5
FAR = 3_000_000_000  # more than fits into 32 bits


def test_each_user_solves_their_regression(spark):
    rng = np.random.default_rng(1)
    # User u has u + 1 ratings, so some have fewer and some more ratings than there are dimensions.
    rated = [(FAR + u, int(i), float(rng.normal())) for u in range(20) for i in rng.permutation(30)[:u + 1]]
    ratings = spark.createDataFrame(rated, "user long, item long, r double")
    users, items = fit_factors(ratings, RANK, REG, max_iter=2, seed=3, blocks=3)
    vectors = {r["id"]: np.array(r["features"], float) for r in items.collect()}
    found = {r["id"]: np.array(r["features"], float) for r in users.collect()}
    assert found.keys() == {u for u, _, _ in rated} and vectors.keys() == {i for _, i, _ in rated}
    for user, vector in found.items():
        a = np.array([vectors[i] for u, i, _ in rated if u == user])
        r = np.array([x for u, _, x in rated if u == user])
        expected = np.linalg.solve(a.T @ a + REG * len(r) * np.eye(RANK), a.T @ r)
        assert np.allclose(vector, expected, atol=1e-5)
    assert max(np.abs(v).max() for v in found.values()) > 1e-3
    again, _ = fit_factors(ratings.repartition(5), RANK, REG, max_iter=2, seed=3, blocks=3)
    assert {r["id"]: tuple(r["features"]) for r in again.collect()} == {k: tuple(v) for k, v in found.items()}
