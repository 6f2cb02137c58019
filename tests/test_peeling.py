"""Frontier rounds remove the same keys in the same rounds as counting all degrees again."""

import random

import pytest

from reviewprep.operators import kcore as kc
from reviewprep.operators.peeling import Peeling

SCHEMA = "review_id long, user_id string, parent_asin string, category string"


def chain(length):
    """Users and items in a long row, each with two edges but for the first user, so a core of two unravels step by step."""
    return [(2 * i + j, f"u{i:04}", f"p{i + j:04}", "a") for i in range(length) for j in (0, 1)][1:]


def random_edges(seed, n):
    rng = random.Random(seed)
    return [(i, f"u{int(rng.paretovariate(0.7)) % 60}", f"p{int(rng.paretovariate(0.6)) % 50}", rng.choice("ab")) for i in range(n)]


@pytest.mark.parametrize("rows, k, groups, rounds", [
    (random_edges(1, 500), (4, 3), [], None), (random_edges(2, 500), (3, 4), ["category"], None),
    ([(*r[:3], None if r[3] == "a" else "b") for r in random_edges(4, 300)], (3, 3), ["category"], None),
    (random_edges(3, 400), (3, 3), [], 3), (chain(4) + [(100 + i, f"v{i // 3}", f"q{i % 3}", "a") for i in range(9)], (2, 2), [], None)])
def test_same_rounds_as_full_counts(spark, monkeypatch, rows, k, groups, rounds):
    edges = spark.createDataFrame(rows, SCHEMA)
    plain = kc.kcore(edges, *k, rounds, group_cols=groups)
    monkeypatch.setattr(kc, "FRONTIER_SHARE", 2)  # from the first round on
    peeled = kc.kcore(edges, *k, rounds, group_cols=groups, frontier_rows=1)
    assert peeled.rounds == plain.rounds and peeled.converged == plain.converged
    assert sorted(peeled.edges.collect()) == sorted(plain.edges.collect())


def test_late_rounds_read_few_edges(spark):
    edges = spark.createDataFrame(chain(300), SCHEMA)
    peeling = Peeling(edges, [["user_id"], ["parent_asin"]], (2, 2), parts=32)
    for _ in range(3):
        before = peeling.rows_read
        assert peeling.step(0) == (1, 1) and peeling.step(1)[0] >= 1
        assert peeling.rows_read - before < 599 / 4
    peeling.close()
