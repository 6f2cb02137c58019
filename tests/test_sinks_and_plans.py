"""Sinks rewrite idempotently, pipelines report what they skip, and plans stay JVM-side."""

import contextlib
import io
import os
import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewprep.jobs import _common as C
from reviewprep.jobs import cleaning as cleaning_jobs
from reviewprep.jobs import features as feature_jobs
from reviewprep.jobs import kcore as kcore_jobs
from reviewprep.jobs import quality as quality_jobs
from reviewprep.jobs import reports as report_jobs
from reviewprep.operators import cleaning, kcore
from reviewprep.plans import kcore_dataset, training_data
from reviewprep.sources import ingest, readers, sinks
from tests import brute


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_write_interactions_twice_equals_once(spark, sf0001):
    rv = C.reviews(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="reviewprep-write-"), "out")
    sinks.write_interactions(rv, path, ["Cookware", "Gadgets"])
    once = _rows(sinks.read_partitioned(spark, path, rv))
    sinks.write_interactions(rv, path, ["Cookware", "Gadgets"])
    assert _rows(sinks.read_partitioned(spark, path, rv)) == once
    sinks.write_interactions(rv, path, ["Paperbacks"])
    back = sinks.read_partitioned(spark, path, rv)
    assert set(r[0] for r in back.select("category").distinct().collect()) == {"Cookware", "Gadgets", "Paperbacks"}
    want = rv.filter(F.col("category").isin("Cookware", "Gadgets", "Paperbacks"))
    assert _rows(back) == _rows(want)


def test_json_ingest_rerun_lands_once_and_quarantines(spark, sf0001):
    lines = C.table(spark, sf0001, "review_json")
    base = tempfile.mkdtemp(prefix="reviewprep-ingest-")
    first = ingest.ingest_review_json(lines, f"{base}/rows", f"{base}/bad")
    n = first.read(spark).count()
    again = ingest.ingest_review_json(lines, f"{base}/rows", f"{base}/bad")
    assert again.read(spark).count() == n
    bad = spark.read.parquet(f"{base}/bad")
    assert bad.count() + n == lines.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert {r["check"] for r in first.validation.collect()} == {"columns", "rating_range", "empty_text", "duplicates"}


def test_load_categories_reports_failures(spark, sf0001):
    rv = C.reviews(spark, sf0001)
    res = readers.scan_categories(rv, ["Cookware", "Nope", "Gadgets"], sample_size_per_category=20)
    assert res.loaded == ["Cookware", "Gadgets"] and res.failed == ["Nope"]
    counts = Counter(r[0] for r in res.data.select("category").collect())
    assert counts == {"Cookware": 20, "Gadgets": 20}
    assert {r["category"]: r["loaded"] for r in res.report(spark).collect()} == {
        "Cookware": True, "Gadgets": True, "Nope": False}


def test_kcore_dataset_rejects_and_strict_mode(spark, sf0001):
    k = C.table(spark, sf0001, "kcore_splits")
    cat = C.table(spark, sf0001, "category_catalog")
    loose = kcore_dataset.build_kcore_dataset(k, cat, ["Cookware", "Bath_and_Body"], strict=False)
    assert loose.rejected == ["Bath_and_Body"] and loose.accepted == ["Cookware"]
    strict = kcore_dataset.build_kcore_dataset(k, cat, ["Cookware", "Gadgets", "Board_Games"], strict=True)
    bad_ts = {r[0] for r in k.filter(F.col("category").isin("Cookware", "Gadgets", "Board_Games"))
              .filter(F.expr("try_cast(trim(timestamp) AS BIGINT)").isNull()).select("category").distinct().collect()}
    assert set(strict.failed) == bad_ts
    present = {r[0] for r in k.filter(F.col("category").isin("Cookware", "Gadgets", "Board_Games"))
               .select("category").distinct().collect()}
    assert {r[0] for r in strict.data.select("category").distinct().collect()} == present - bad_ts
    capped = kcore_dataset.build_kcore_dataset(k, cat, ["Cookware"], max_samples=10, strict=False)
    assert capped.data.count() == 10
    d = {r["category"]: r for r in capped.density.collect()}
    assert d["Cookware"]["rows"] == 10 and d[None]["rows"] == 10


def test_training_data_needs_rows(spark, sf0001):
    rv = C.reviews(spark, sf0001).limit(0)
    k = C.table(spark, sf0001, "kcore_splits").limit(0)
    with pytest.raises(training_data.NoSourceRowsError):
        training_data.prepare_training_data(rv, k, tempfile.mkdtemp(prefix="reviewprep-td-"))


def test_training_data_caps_categories(spark, sf0001):
    rv = C.reviews(spark, sf0001)
    k = C.table(spark, sf0001, "kcore_splits")
    res = training_data.prepare_training_data(rv, k, tempfile.mkdtemp(prefix="reviewprep-td-"), max_per_category=50)
    counts = Counter(r[0] for r in res.data.select("category").collect())
    assert counts and max(counts.values()) <= 50
    idx = sorted(r[0] for r in res.data.select("user_idx").distinct().collect() if r[0] is not None)
    assert idx == list(range(len(idx)))
    assert {"key", "idx"} <= set(spark.read.parquet(res.paths["user"]).columns)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    cleaning_jobs.dedup_interactions, cleaning_jobs.filter_rating, kcore_jobs.kcore_filter,
    feature_jobs.user_features, feature_jobs.calendar_features, quality_jobs.validate_table,
    report_jobs.rating_distribution, report_jobs.degree_stats, feature_jobs.attach_item_metadata,
], ids=lambda j: j.__name__)
def test_non_text_plans_run_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan


def test_text_plan_sends_only_ampersand_texts_to_python(spark, sf0001):
    plan = _plan(feature_jobs.text_features(spark, sf0001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert "Contains" in plan or "contains" in plan


edge_lists = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=0, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, k_user=st.integers(1, 4), k_item=st.integers(1, 4))
def test_kcore_matches_brute_force(spark, edges, k_user, k_item):
    rows = [(i, f"u{u}", f"i{v}") for i, (u, v) in enumerate(edges)]
    df = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string")
    for cap in (10, None):
        got = sorted(r[0] for r in kcore.kcore(df, k_user, k_item, cap).edges.select("review_id").collect())
        want, _ = brute.kcore_rounds(rows, k_user, k_item, cap)
        assert got == sorted(e[0] for e in want)


def test_kcore_shuffled_anti_join_matches_brute_force(spark, sf0001):
    """With a zero byte bound the removed keys are never broadcast; the result must not change."""
    rows = [tuple(r) for r in C.reviews(spark, sf0001).select("review_id", "user_id", "parent_asin")
            .dropDuplicates(["review_id"]).collect()]
    df = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string")
    res = kcore.kcore(df, 2, 2, None, broadcast_bytes=0)
    assert res.converged
    plan = _plan(res.edges)
    assert "BroadcastHashJoin" not in plan
    want, _ = brute.kcore_rounds([r for r in rows if r[1] is not None and r[2] is not None], 2, 2, None)
    assert sorted(r[0] for r in res.edges.select("review_id").collect()) == sorted(e[0] for e in want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", None]),
                               st.one_of(st.none(), st.floats(0, 6), st.just(float("nan")))), max_size=30))
def test_dedup_and_missing_match_brute_force(spark, rows):
    data = [(i, u, p, r) for i, (u, p, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "review_id long, user_id string, parent_asin string, rating double")
    got = sorted(r[0] for r in cleaning.handle_missing(cleaning.dedup_interactions(df), fill_empty=()).collect())
    seen, want = set(), []
    for i, u, p, r in data:
        if (u, p) in seen:
            continue
        seen.add((u, p))
        if u is not None and p is not None and r is not None and r == r:
            want.append(i)
    assert got == want


def _quarantined(spark, path):
    return {r["line_id"]: r["reason"] for r in spark.read.parquet(path).collect()}


@pytest.mark.parametrize("broadcast_ids", [2_000_000, 0])
def test_json_quarantine_is_exactly_the_failed_lines(spark, sf0001, broadcast_ids):
    from tests import brute

    lines = C.table(spark, sf0001, "review_json")
    want = {r["line_id"] for r in lines.collect() if brute.parse_line(r["line"]) is None}
    base = tempfile.mkdtemp(prefix="reviewprep-ingest-")
    ingest.ingest_review_json(lines, f"{base}/rows", f"{base}/bad", broadcast_ids=broadcast_ids)
    got = _quarantined(spark, f"{base}/bad")
    assert set(got) == want
    assert all(got.values())


def test_json_quarantine_with_a_repeated_line_id(spark):
    # Made-up lines: id 2 is shared by a valid review and a broken line.
    rows = [(1, "A", '{"user_id": "u1", "parent_asin": "p1", "rating": 5}'),
            (2, "A", '{"user_id": "u2", "parent_asin": "p1", "rating": 4}'),
            (2, "A", '{"user_id": "u3", '),
            (3, "B", "[1, 2]"),
            (4, "B", "")]
    lines = spark.createDataFrame(rows, "line_id long, category string, line string")
    base = tempfile.mkdtemp(prefix="reviewprep-ingest-")
    res = ingest.ingest_review_json(lines, f"{base}/rows", f"{base}/bad")
    assert sorted(r["line_id"] for r in res.read(spark).collect()) == [1, 2]
    bad = spark.read.parquet(f"{base}/bad").collect()
    assert sorted((r["line_id"], r["reason"]) for r in bad) == [
        (2, "not valid JSON"), (3, "not a JSON object: ARRAY<BIGINT>"), (4, "empty line")]
