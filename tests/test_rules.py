"""Jobs without a SQL statement, checked against brute force, exact round trips or their laws."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from reviewprep.jobs import features, kcore, pipelines, reports, sampling, sources
from tests import brute


@pytest.fixture(scope="module")
def reviews_rows(sf001):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{sf001}/reviews.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _valid(r):
    return r is not None and not math.isnan(r)


def _std(xs):
    if len(xs) < 2:
        return None
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def test_user_and_item_stats(spark, sf001, reviews_rows):
    rows = [r for r in reviews_rows if r["user_id"] is not None and r["parent_asin"] is not None
            and _valid(r["rating"])]
    for job, key, prefix in ((features.user_stats, "user_id", "user"), (features.item_stats, "parent_asin", "item")):
        got = {r[key]: r for r in job(spark, sf001).collect()}
        groups = defaultdict(list)
        for r in rows:
            groups[r[key]].append(r)
        assert set(got) == set(groups)
        for k, rs in groups.items():
            g = got[k]
            ratings = [r["rating"] for r in rs]
            lens = [len(brute.clean_text(r["text"])) for r in rs]
            assert g[f"{prefix}_rating_count"] == len(rs)
            assert g[f"{prefix}_rating_mean"] == pytest.approx(sum(ratings) / len(rs), abs=6e-4)
            assert g[f"{prefix}_text_length_mean"] == pytest.approx(sum(lens) / len(lens), abs=6e-4)
            s = _std(ratings)
            assert (g[f"{prefix}_rating_std"] is None) == (s is None)
            if s is not None:
                assert g[f"{prefix}_rating_std"] == pytest.approx(s, abs=6e-4)
            assert g[f"{prefix}_rating_min"] <= g[f"{prefix}_rating_mean"] <= g[f"{prefix}_rating_max"]


def test_dataset_summary(spark, sf001, reviews_rows):
    s = reports.dataset_summary(spark, sf001).collect()
    assert len(s) == 1
    s = s[0]
    rows = reviews_rows
    assert s["total_interactions"] == len(rows)
    users = {r["user_id"] for r in rows if r["user_id"] is not None}
    items = {r["parent_asin"] for r in rows if r["parent_asin"] is not None}
    assert (s["unique_users"], s["unique_items"]) == (len(users), len(items))
    assert s["sparsity"] == pytest.approx(1 - len(rows) / (len(users) * len(items)))
    ratings = [r["rating"] for r in rows if _valid(r["rating"])]
    assert s["avg_rating"] == pytest.approx(sum(ratings) / len(ratings))
    hist = Counter(ratings)
    assert s["rating_histogram"] == "{" + ",".join(f'"{k}":{hist[k]}' for k in sorted(hist)) + "}"
    lens = [len(brute.clean_text(r["text"])) for r in rows]
    assert s["avg_text_length"] == pytest.approx(sum(lens) / len(lens))
    assert s["categories"] == sorted({r["category"] for r in rows})


def test_retention_report(spark, sf001, reviews_rows):
    got = reports.retention_report(spark, sf001).collect()
    rows = sorted(reviews_rows, key=lambda r: r["review_id"])
    seen, dedup = set(), []
    for r in rows:
        k = (r["user_id"], r["parent_asin"])
        if k not in seen:
            seen.add(k)
            dedup.append(r)
    missing = [r for r in dedup if r["user_id"] is not None and r["parent_asin"] is not None and _valid(r["rating"])]
    text = [r for r in missing if 10 <= len(brute.clean_text(r["text"])) <= 2000]
    rated = [r for r in text if 1.0 <= r["rating"] <= 5.0]
    _, rounds = brute.kcore_rounds([(r["review_id"], r["user_id"], r["parent_asin"]) for r in rated])
    want = [len(rows), len(dedup), len(missing), len(text), len(rated), *rounds]
    assert [r["rows"] for r in got] == want
    assert [r["stage"] for r in got][:5] == ["input", "dedup", "missing", "text_length", "rating"]
    assert got[0]["pct_of_previous"] is None and got[-1]["pct_of_input"] == pytest.approx(100 * want[-1] / want[0])


def test_kcore_fixpoint_is_idempotent_and_a_true_core(spark, sf001):
    from reviewprep.operators.kcore import kcore as run_kcore
    core = kcore.kcore_fixpoint(spark, sf001)
    again = run_kcore(core, 5, 5, None).edges
    assert sorted(r["review_id"] for r in again.collect()) == sorted(r["review_id"] for r in core.collect())
    rows = core.collect()
    assert all(v >= 5 for v in Counter(r["user_id"] for r in rows).values())
    assert all(v >= 5 for v in Counter(r["parent_asin"] for r in rows).values())


def test_ingest_review_json_matches_python(spark, sf001):
    lines = duckdb.sql(f"SELECT line_id, category, line FROM '{sf001}/review_json.parquet'").fetchall()
    got = {r["line_id"]: r.asDict() for r in sources.ingest_review_json(spark, sf001).collect()}
    want = {lid: (cat, brute.parse_line(line)) for lid, cat, line in lines}
    assert set(got) == {lid for lid, (_, p) in want.items() if p is not None}
    for lid, row in got.items():
        cat, parsed = want[lid]
        assert row["category"] == cat
        for f, v in parsed.items():
            g = row[f]
            if isinstance(v, float):
                assert g == pytest.approx(v), (lid, f)
            else:
                assert (list(g) if isinstance(g, list) else g) == v, (lid, f, g, v)


def test_sample_exact_laws(spark, sf001, reviews_rows):
    s1 = sampling.sample_exact(spark, sf001).collect()
    ids = [r["review_id"] for r in s1]
    assert len(ids) == len(set(ids)) == min(1000, len({r["review_id"] for r in reviews_rows}))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        s2 = sampling.sample_exact(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(ids) == sorted(r["review_id"] for r in s2)
    by_id = {r["review_id"]: r for r in reviews_rows}
    for r in s1:
        assert r["user_id"] == by_id[r["review_id"]]["user_id"] and r["text"] == by_id[r["review_id"]]["text"]


def test_balance_categories_caps_exactly(spark):
    from reviewprep.operators.sampling import balance_categories
    rows = [(i, "big" if i % 4 else "small") for i in range(5000)]
    df = spark.createDataFrame(rows, "review_id long, category string")
    out = balance_categories(df, 1000, seed=7).collect()
    c = Counter(r["category"] for r in out)
    assert c == {"big": 1000, "small": 1000}
    assert len({r["review_id"] for r in out}) == 2000
    out2 = balance_categories(df.repartition(5), 1000, seed=7).collect()
    assert sorted(r["review_id"] for r in out) == sorted(r["review_id"] for r in out2)
    other = balance_categories(df, 1000, seed=8).collect()
    assert sorted(r["review_id"] for r in out) != sorted(r["review_id"] for r in other)


def test_split_random_sizes_and_strata(spark, sf001, reviews_rows):
    from reviewprep.operators.sampling import random_split_sizes
    got = sampling.split_random(spark, sf001).collect()
    rating = {r["review_id"]: r["rating"] for r in reviews_rows if _valid(r["rating"])}
    assert {r["review_id"] for r in got} == set(rating)
    n = len(rating)
    sizes = Counter(r["split"] for r in got)
    train, valid, test = random_split_sizes(n)
    assert (sizes["train"], sizes["valid"], sizes["test"]) == (train, valid, test)
    per = defaultdict(Counter)
    for r in got:
        per[rating[r["review_id"]]][r["split"]] += 1
    for v, c in per.items():
        total = sum(c.values())
        assert abs(c["train"] - total * train / n) <= 1
        held = c["valid"] + c["test"]
        assert abs(c["test"] - held * test / (valid + test)) <= 1 + 1e-9
    assert random_split_sizes(100) == (80, 10, 10)


def test_approximate_reports_within_bounds(spark, sf001, reviews_rows):
    card = {r["category"]: r for r in reports.approx_category_cardinality(spark, sf001).collect()}
    groups = defaultdict(lambda: (set(), set()))
    for r in reviews_rows:
        for key in (r["category"], None):
            u, i = groups[key]
            if r["user_id"] is not None:
                u.add(r["user_id"])
            if r["parent_asin"] is not None:
                i.add(r["parent_asin"])
    for key, (u, i) in groups.items():
        assert abs(card[key]["approx_users"] - len(u)) <= 0.05 * len(u)
        assert abs(card[key]["approx_items"] - len(i)) <= 0.05 * len(i)
    q = {r["category"]: r for r in reports.approx_text_length_quantiles(spark, sf001).collect()}
    lens = defaultdict(list)
    for r in reviews_rows:
        if r["text"] is not None:
            lens[r["category"]].append(len(r["text"]))
    for cat, ls in lens.items():
        ls.sort()
        n = len(ls)
        assert q[cat]["texts"] == n
        for col, p in (("median_length", 0.5), ("p90_length", 0.9)):
            v = q[cat][col]
            lo = ls.index(v)
            hi = n - 1 - ls[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n, (cat, col)


def test_category_stats_error_rows(spark, sf001):
    out = {r["category"]: r for r in reports.category_stats(
        spark, sf001, categories=["Cookware", "No_Such_Category"], sample_size=500).collect()}
    assert out["Cookware"]["total_records"] == 500 and out["Cookware"]["has_error"] == 0
    bad = out["No_Such_Category"]
    assert (bad["total_records"], bad["unique_users"], bad["has_error"], bad["rating_histogram"]) == (0, 0, 1, "{}")
    assert bad["error_message"]


def test_preprocess_pipeline_columns(spark, sf001):
    df = pipelines.preprocess_reviews(spark, sf001)
    cols = df.columns
    for c in ("text_clean", "title_clean", "datetime", "year", "days_since_start", "caps_ratio",
              "user_rating_std", "item_word_count_std", "main_category", "user_id_encoded",
              "item_id_encoded", "category_encoded"):
        assert c in cols
    rows = df.select("user_id", "user_id_encoded").distinct().collect()
    codes = sorted(r[1] for r in rows)
    assert codes == list(range(len(codes)))
    assert [r[1] for r in sorted(rows)] == list(range(len(rows)))


def test_factor_model_beats_item_means_and_is_repeatable(spark, sf001):
    from reviewprep.jobs._common import default_kcore, reviews
    from reviewprep.operators import evaluation
    from reviewprep.operators.sampling import split_temporal

    core = default_kcore(spark, sf001).edges
    timed = core.join(reviews(spark, sf001).select("review_id", "timestamp").dropDuplicates(["review_id"]),
                      "review_id")
    split = split_temporal(timed).cache()
    first = evaluation.factorize_ratings(split, rank=128, seed=42)
    q = evaluation.item_mean_rmse(split, first.predictions).first()
    assert q["rows"] > 0 and q["model_rmse"] <= q["item_mean_rmse"]
    preds = {r[0]: r[1] for r in first.predictions.collect()}
    assert all(1.0 <= v <= 5.0 for v in preds.values())
    again = {r[0]: r[1] for r in evaluation.factorize_ratings(split, rank=128, seed=42).predictions.collect()}
    assert preds.keys() == again.keys()
    assert all(abs(preds[k] - again[k]) < 1e-6 for k in preds)
    assert first.user_factors.first()["features"].__len__() == 128


def test_kcore_keeps_only_its_final_edge_table(spark):
    import os
    from urllib.parse import urlparse

    from reviewprep.operators.kcore import kcore as run_kcore
    from reviewprep.session import work_root

    # A chain that loses one user and one item per round: u_i rates p_i and p_{i+1} three
    # times each, so the pruning runs several rounds before the graph is empty.
    rows, rid = [], 0
    for i in range(6):
        for p in (i, i + 1):
            for _ in range(3):
                rows.append((rid, f"u{i}", f"p{p}", 4.0))
                rid += 1
    edges = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double")
    root = urlparse(work_root(spark)).path

    def tables():
        return {d for d in os.listdir(root) if d.startswith("kcore_edges-")}

    before = tables()
    res = run_kcore(edges, 6, 4, None)
    after = tables() - before
    assert len(res.rounds) >= 2
    assert len(after) == 1
    assert res.edges.count() == res.rows
    # With a round callback every round's table stays readable.
    seen = []
    res2 = run_kcore(edges, 6, 4, None, on_round=lambda r, df: seen.append(df))
    assert [d.count() for d in seen][0] == len(rows)
    assert res2.rows == res.rows
