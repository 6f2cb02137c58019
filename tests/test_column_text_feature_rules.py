"""Column checks, the cleaned-text length filter and the feature table, each against a
plain-Python statement of its rule."""

import os
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from reviewprep.jobs import cleaning, features, quality
from tests import brute

REVIEW_RULE = ("user_id", "parent_asin", "rating", "title", "text", "timestamp")
META_RULE = ("parent_asin", "main_category", "title", "average_rating", "rating_number")
TABLES = ("reviews", "review_json", "item_meta", "kcore_splits", "category_catalog")


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_check_columns_follows_the_two_rules(spark, data_dir):
    want = set()
    for t in TABLES:
        names = set(pq.read_schema(os.path.join(data_dir, f"{t}.parquet")).names)
        rule = REVIEW_RULE if "rating" in names else META_RULE
        want |= {(t, c) for c in rule if c not in names}
    got = [tuple(r) for r in quality.check_columns(spark, data_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert {t for t, _ in got} == {"kcore_splits", "review_json", "category_catalog"}
    assert {c for t, c in got if t == "kcore_splits"} == {"title", "text"}


def test_preprocessing_stops_on_missing_columns(spark, sf001):
    from reviewprep.plans.preprocess import preprocess

    dense = spark.read.parquet(os.path.join(sf001, "kcore_splits.parquet"))
    with pytest.raises(ValueError, match="text"):
        preprocess(dense)


def test_filter_text_length_matches_python(spark, data_dir):
    rows = duckdb.sql(f"SELECT review_id, text, title FROM '{data_dir}/reviews.parquet'").fetchall()
    want = Counter()
    for rid, text, title in rows:
        t = brute.clean_text(text)
        if 10 <= len(t) <= 2000:
            want[(rid, t, brute.clean_text(title))] += 1
    got = Counter(tuple(r) for r in cleaning.filter_text_length(spark, data_dir).collect())
    assert got == want
    blank_ids = {rid for rid, text, _ in rows if brute.blank(text)}
    assert not blank_ids & {rid for rid, _, _ in got}


def test_engineer_features_rows_and_per_row_values(spark, sf001):
    reviews = duckdb.sql(
        f"SELECT review_id, user_id, parent_asin, rating, text FROM '{sf001}/reviews.parquet' "
        "WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
    ).fetchall()
    meta_rows = Counter(r[0] for r in duckdb.sql(f"SELECT parent_asin FROM '{sf001}/item_meta.parquet'").fetchall())
    out = features.engineer_features(spark, sf001)
    for c in ("year", "month", "day_of_week", "hour", "is_weekend", "days_since_start", "text_length",
              "word_count", "caps_ratio", "title_length", "user_rating_mean", "item_rating_count",
              "main_category", "average_rating", "rating_number"):
        assert c in out.columns, c
    got = out.select("review_id", "user_id", "rating", "text_length", "word_count",
                     "user_rating_count", "user_rating_mean").collect()
    # Metadata is joined as it is: a product listed m times gives m rows.
    assert len(got) == sum(max(1, meta_rows[p]) for _, _, p, _, _ in reviews)
    by_user = defaultdict(list)
    for _, u, _, rating, _ in reviews:
        by_user[u].append(rating)
    text_of = {rid: text for rid, _, _, _, text in reviews}
    for r in got:
        ratings = by_user[r["user_id"]]
        assert r["user_rating_count"] == len(ratings)
        # Three decimals, half to even on the scaled value.
        assert r["user_rating_mean"] == pytest.approx(round(sum(ratings) / len(ratings) * 1000) / 1000)
        clean = brute.clean_text(text_of[r["review_id"]])
        assert r["text_length"] == len(clean)
        assert r["word_count"] == brute.word_count(clean)
