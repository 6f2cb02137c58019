"""Periodic runs against a search that tries every period over the whole text."""

import random

import numpy as np
import pytest

from reviewprep.llm import repeats
from reviewprep.llm.repeats import collapse_runs, find_runs, fragments, most_repeated, tiles, word_numbers, z_function


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def made_up_texts():
    """Words made up for the test: few different ones, so that repeats of all kinds occur by chance and on purpose."""
    rng = random.Random(4)
    texts = ["", " \n", "a", "a " * 5, "a " * 6, "x y " * 3 + "x", "x y " * 4, "a " * 300, ("a b " * 9 + "a c ") * 9]
    for size in (12, 60, 400, 1500):
        for letters in ("ab", "abc", "abcdefgh"):
            texts.append(" ".join(rng.choice(letters) for _ in range(size)))
            unit = [rng.choice(letters) + rng.choice(letters) for _ in range(rng.randint(1, size // 4))]
            head = [rng.choice(letters) for _ in range(rng.randint(0, size // 3))]
            texts.append("\t".join((head + unit * size)[:size] + ["end"]))
    return texts


def stitched(words):
    by_period = {}
    groups = {}
    for low, high, *tile in tiles(words):
        groups.setdefault((low, high), []).append(tile)
    for scale, group in groups.items():
        for _, q, a, z in fragments(*scale, group):
            by_period.setdefault(q, []).append((a, z))
    found = {}
    for q in sorted(by_period):
        parts = []
        for a, z in sorted(by_period[q]):
            if parts and a <= parts[-1][1]:
                parts[-1][1] = max(z, parts[-1][1])
            else:
                parts.append([a, z])
        for a, z in parts:
            if z - a + q >= max(6, 4 * q):
                found.setdefault((a, z - a + q), q)
    return sorted((start, q, length) for (start, length), q in found.items())


@pytest.mark.parametrize("shared, tile", [(32, 4096), (2, 8), (8, 64)])
def test_tiles_find_all_runs(monkeypatch, shared, tile):
    monkeypatch.setattr(repeats, "SHARED_PERIODS", shared)
    monkeypatch.setattr(repeats, "TILE_WORDS", tile)
    for text in made_up_texts():
        assert stitched(word_numbers(text.encode())) == all_runs(text.split()), text[:80]


def test_runs_of_documents(spark):
    texts = [None, *made_up_texts(), "a b " * 20, "a b " * 20]
    rows = [(None if i % 5 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, k1 string")
    found = find_runs(docs).withColumn("best", most_repeated("runs")).withColumn("left", collapse_runs("text", "runs"))
    found = found.collect()
    assert len(found) == len(rows) + 3
    for r in found:
        words = (r.text or "").split()
        runs = all_runs(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        best = min(runs, key=lambda x: (-x[2] / x[1], x[0], x[1]), default=None)
        assert (r.best and (r.best.start, r.best.period, r.best.length)) == best
        dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
        assert r.left == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_z_function():
    rng = np.random.default_rng(1)
    for _ in range(50):
        s = rng.integers(0, 2, 30).tolist()
        z = z_function(s)
        assert all(s[i:i + k] == s[:k] and (i + k == 30 or s[i + k] != s[k]) for i, k in enumerate(z) if i)
