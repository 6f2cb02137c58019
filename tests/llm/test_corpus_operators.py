"""Near duplicates, mixing, packing, searches and scoring against brute force. All rows are made up."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewprep.llm.components import connected_components
from reviewprep.llm.gated_model import GatedModel, Shape, Stream, initial
from reviewprep.llm.language_model import Plan, score_documents
from reviewprep.llm.mixing import MixPlan, chosen_ranges, mix_sources, sainte_lague, taken_texts, targets
from reviewprep.llm.packing import PackPlan, optimal_boundaries, pack
from reviewprep.llm.simhash import GolayCode, fingerprint, fuzzy_keys, near_duplicates, similar_links
from reviewprep.llm.vector_search import nearest_codes, nearest_vectors, usable_vectors

ODD = [(1, None, "b"), (2, "", "a"), (3, " \t", None), (4, "one two three four five " * 3000, "a"), (5, "same words here", "b"),
       (6, "Same WORDS here", None), (7, "x", "a"), (7, "x", "a")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return (spark.createDataFrame(ODD, "doc_id long, text string, source string")
            .withColumns({"mix": F.lit("m"), "code": F.lit("c"), "size": F.lit(1), "batch_id": F.lit(0)}))


def groups_by_search(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (299, 300)]
    got = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_golay_keys_meet_within_two_bits():
    rng, golay = np.random.default_rng(0), GolayCode()
    codes = rng.integers(-2 ** 63, 2 ** 63, 300, dtype=np.int64)
    for code, own in zip(codes, fuzzy_keys(codes, golay)):
        flips = np.array([(1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (20, 2))], dtype=np.uint64)
        assert all(np.intersect1d(own, k).size for k in fuzzy_keys((np.uint64(code.view("u8")) ^ flips).view("i8"), golay))


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_keep_every_group_also_in_crowded_keys(spark, max_bits):
    rng = np.random.default_rng(5)
    flips = np.array([sum(1 << int(b) for b in rng.choice(14, rng.integers(0, 7), replace=False)) for _ in range(900)])
    codes = np.unique(np.concatenate([flips << 45, flips[:50] ^ (1 << 60), (flips << 45)[:200] ^ np.int64(-2 ** 63), rng.integers(0, 2 ** 62, 50)])).astype(np.int64)
    close = np.bitwise_count((codes[:, None] ^ codes).view("u8")) <= max_bits
    want = groups_by_search(range(len(codes)), [(int(a), int(b)) for a, b in zip(*np.nonzero(close)) if a < b])
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "id long, code long")
    links = [(r["src"], r["dst"]) for r in similar_links(table, max_bits).collect()]
    assert groups_by_search(range(len(codes)), links) == want


def test_near_duplicates_of_odd_rows(odd_docs):
    got = near_duplicates(odd_docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter(
        {(1, 1): 1, (2, 1): 1, (3, 1): 1, (4, 4): 1, (5, 5): 1, (6, 5): 1, (7, 7): 2})
    assert {r["fingerprint"] for r in got if r["doc_id"] < 4} == {"0" * 16}
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_fingerprint_hashes_like_spark(spark):
    text = "Über ALLE berge"
    want = spark.range(1).select(F.xxhash64(F.lit("Über alle berge"))).first()[0]
    assert fingerprint(text) == want


def test_apportionment_gives_seats_by_highest_quotient():
    rng = random.Random(3)
    for _ in range(200):
        votes = [rng.choice([0, rng.random() * 50, rng.randint(1, 9)]) for _ in range(rng.randint(1, 7))]
        most, seats = [rng.randint(0, 30) for _ in votes], rng.randint(0, 80)
        quota = [0] * len(votes)
        for _ in range(seats):
            open_ = [(-v / (2 * q + 1), i) for i, (v, q, m) in enumerate(zip(votes, quota, most)) if v > 0 and q < m]
            if open_:
                quota[min(open_)[1]] += 1
        assert sainte_lague(votes, seats, most) == quota


def test_targets_share_the_excess_by_weight():
    assert targets([10, 100, 100], [3, 1, 2], 1.5) == pytest.approx([20, 295 / 3, 590 / 3])
    assert targets([0, 0], [3, 1], 1.5) == [0, 0]


def test_mix_meets_targets_and_texts_agree(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = mix_sources(docs, MixPlan(shard_tokens=5000))
    rows = mixed.select("doc_id", "source", "mix.*").collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in target.items())
    words = Counter()
    for r in taken_texts(mixed).select("doc_id", "text").collect():
        words[r["doc_id"]] += len(r["text"].encode().split())
    assert words == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})
    odd = mix_sources(odd_docs)
    assert sorted(odd.columns) == sorted(odd_docs.columns) and odd.count() == len(ODD)
    assert taken_texts(mix_sources(odd_docs.limit(0))).count() == 0


def test_a_tiny_source_leaves_the_texts_of_others_whole(spark):
    large = [(i, " ".join(f"w{i}x{k}" for k in range(400)), "large") for i in range(300)]
    docs = spark.createDataFrame([*large, (900, "only six words stand in here", "tiny")], "doc_id long, text string, source string")
    mixed = mix_sources(docs, MixPlan(share=0.75))
    rows = taken_texts(mixed).filter("source = 'large'").collect()
    whole = {i: text for i, text, _ in large}
    assert sum(r["text"] != whole[r["doc_id"]] for r in rows) <= 2
    taken = sum(len(r["text"].split()) for r in rows)
    assert abs(taken - mixed.filter("source = 'large'").first()["mix"]["target"]) <= 512


def test_a_small_source_gives_connected_words(spark):
    words = [f"w{k}" for k in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words), "a")], "doc_id long, text string, source string")
    text, = [r["text"] for r in taken_texts(mix_sources(docs, MixPlan(share=0.75))).collect()]
    assert len(text.split()) == 75 and text.count("\n") <= 1


def test_chosen_blocks_number_the_quota():
    for blocks, rest, phase in itertools.product(range(1, 9), range(9), range(9)):
        if rest < blocks and phase < blocks:
            assert sum(b - a for a, b in chosen_ranges(0, blocks * 10, 10, rest, blocks, phase)) == 10 * rest


def test_boundaries_leave_the_least_padding():
    rng = random.Random(1)
    for _ in range(200):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 9)))
        counts, k = [rng.randint(1, 9) for _ in lengths], rng.randint(1, 5)
        padding = lambda ends: sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, counts))
        best = min(padding([*c, lengths[-1]]) for r in range(min(k, len(lengths))) for c in itertools.combinations(lengths[:-1], r))
        got = optimal_boundaries(lengths, counts, k)
        assert padding(got) == best and len(got) <= k


def test_packing_keeps_every_word_within_the_budget(odd_docs):
    plan = PackPlan(max_length=100, budget=400, buckets=3)
    rows = pack(odd_docs, plan, with_text=True).collect()
    assert Counter((r["doc_id"], r["piece"]) for r in rows) == Counter(
        {**{(4, i): 1 for i in range(150)}, (5, 0): 1, (6, 0): 1, (7, 0): 2})
    text = " ".join(r["text"] for r in sorted((r for r in rows if r["doc_id"] == 4), key=lambda r: r["piece"]))
    assert text.split() == ODD[3][1].split()
    batches = defaultdict(list)
    for r in rows:
        assert len(r["text"].split()) == r["n_words"] <= r["padded_length"]
        batches[r["batch_id"]].append(r["padded_length"])
    assert all(sum(b) <= 400 and len(set(b)) == 1 for b in batches.values())
    assert pack(odd_docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 16)).round(3)
    x[50:90] = x[40]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [None] + [1.0] * 15), (1004, [])]
    return x, usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))


def test_nearest_vectors_recall_and_ties(vectors):
    x, table = vectors
    assert table.count() == len(x)
    got = defaultdict(list)
    for r in nearest_vectors(table, "id % 20 = 0", 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
        assert r["score"] == pytest.approx(float(x[r["query_id"]] @ x[r["vec_id"]]), abs=1e-12)
    hits = 0
    for q in range(0, 400, 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(400), -score))[:5].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 400, 20)) and hits >= 0.9 * 5 * len(got)
    assert nearest_vectors(table.limit(0), "id % 20 = 0").count() == 0


def test_nearest_codes_are_exact(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(-2 ** 63, 2 ** 63, 300, dtype=np.int64)
    codes[100:130] = codes[5]
    table = spark.createDataFrame([*((i, int(c)) for i, c in enumerate(codes)), (999, None)], "id long, code long")
    got = nearest_codes(table, "id % 20 = 0", 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 20):
        bits = np.bitwise_count((codes ^ codes[q]).view("u8")).astype(int)
        bits[q] = 99
        want += [(q, n + 1, int(i), int(bits[i])) for n, i in enumerate(np.lexsort((np.arange(300), bits))[:7])]
    assert [tuple(r) for r in got] == want
    assert nearest_codes(table.filter("id < 3"), "id = 0", 7).count() == 2


def test_gradients_match_differences():
    shape = Shape(words=8, per_class=4, rare=2, hidden=3, lanes=2, window=50)
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 10, n) for n in (5, 3, 0, 7, 1)]
    flat = initial(shape, np.ones(10)) + rng.normal(0, 0.3, len(initial(shape, np.ones(10))))
    model, stream = GatedModel(shape, flat), Stream.of(docs, shape)
    (at, inside), = stream.windows(shape, 2)
    tape = model._forward(stream.inputs[at], ~stream.first[at], np.zeros((3, at.shape[1]), np.float32))
    grad = np.zeros_like(model.flat)
    _, back = model._outputs(tape["after"].transpose(1, 0, 2).reshape(3, -1), stream.targets[at].ravel(), inside.ravel(), grad)
    model._backward(tape, back.reshape(3, *at.shape), stream.inputs[at], grad)
    for k in rng.choice(len(flat), 40, replace=False):
        step = 1e-2 * (np.arange(len(flat)) == k)
        slope = (GatedModel(shape, flat - step).scores(docs).sum() - GatedModel(shape, flat + step).scores(docs).sum()) / 2e-2
        assert slope == pytest.approx(grad[k], abs=2e-3)


def test_state_runs_on_over_windows():
    shape, rng = Shape(words=8, per_class=4, rare=2, hidden=3, lanes=3, window=4), np.random.default_rng(4)
    flat, docs = initial(shape, np.ones(10)), [rng.integers(0, 10, n) for n in (30, 2, 9, 1)]
    whole = GatedModel(Shape(words=8, per_class=4, rare=2, hidden=3, lanes=1, window=100), flat)
    assert GatedModel(shape, flat).scores(docs) == pytest.approx([whole.scores([d])[0] for d in docs], abs=1e-4)


def test_scores_of_documents(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total = np.log10(counts.total() + len(counts) + 1)
    for i, ws in words.items():
        assert rows[i]["base_score"] == pytest.approx(sum(np.log10(counts[w] + 1) - total for w in ws))
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(ws), sum(counts[w] > 0 for w in ws))
    held = [r for i, r in rows.items() if i % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_of_odd_rows(odd_docs):
    small = Plan(rounds=1)
    rows = score_documents(odd_docs, F.lit(True), small).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _, _ in ODD)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1}
    none = score_documents(odd_docs, F.lit(None).cast("boolean"), small).collect()
    assert {(r["train_tokens"], r["n_known"], r["base_score"]) for r in none} == {(0, 0, 0.0)}
    assert score_documents(odd_docs.limit(0), F.lit(True), small).count() == 0
