"""Texts are joined once or not at all: keys are matched, numbered and chosen on narrow rows first."""

from pyspark.sql import functions as F

from reviewprep.jobs import features, sampling as sampling_jobs
from reviewprep.operators import keyfilter, sampling
from reviewprep.plans import append, training_data
from reviewprep.session import work_path, write_addressed_table, write_temp_table
from tests.plans import joins_with, shuffled_columns


def test_engineered_features_join_texts_once(spark, sf0001):
    assert joins_with(features.engineer_features(spark, sf0001), "text") == 1


def test_training_rows_join_texts_once(spark, sf0001):
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet")
    rows, users, items = training_data.index_keys(write_addressed_table(reviews, "rows"))
    assert joins_with(rows, "text") == 1 and joins_with(rows, "title") == 1
    plain = reviews.join(users, "user_id", "left").join(items, "parent_asin", "left").select(*rows.columns)
    assert rows.exceptAll(plain).isEmpty() and plain.exceptAll(rows).isEmpty()


def test_samples_shuffle_only_chosen_rows(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    found = sampling_jobs.sample_exact(spark, sf001)
    assert found.columns == reviews.columns and found.count() == found.select("review_id").distinct().count() == 1000
    # One exchange brings copies of the chosen rows together; the filter below it needs none.
    assert len(shuffled_columns(found)) == 1
    again = sampling.sample_by_key(reviews.repartition(5, "asin"), 1000)
    assert again.select("review_id").exceptAll(found.select("review_id")).isEmpty()


def test_samples_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (2, "c")], "review_id long, text string")
    for n, size in ((0, 3), (None, 3), (2, 2), (3, 3), (9, 3)):
        found = [r.review_id for r in sampling.sample_by_key(rows, n).collect()]
        assert len(found) == len(set(found)) == size
    assert sampling.sample_by_key(rows.limit(0), 5).isEmpty()


def test_key_filter_is_exact_on_every_way(spark):
    rows = spark.range(20_000).select(F.col("id").alias("a"), F.concat(F.lit("k"), F.col("id") % 7000).alias("b"))
    rows = rows.unionByName(spark.createDataFrame([(None, "k1"), (3, None)], "a long, b string"))
    keys = write_temp_table(rows.filter("a % 40 = 0 or a is null"), "keys")
    want = sorted(r.a for r in rows.filter("a % 40 = 0").collect())
    for limits in ((10_000, 10_000), (0, 10_000), (0, 0)):  # broadcast, Bloom filter, plain join
        found = keyfilter.rows_with_keys(rows, keys, ["a", "b"], *limits)
        assert sorted(r.a for r in found.collect()) == want
    passed = keyfilter.possible_rows(rows, keys, ["a", "b"], keys.count()).count()
    assert len(want) <= passed < len(want) + 20_000 // 10


def test_appending_shuffles_no_stored_rows(spark, monkeypatch):
    seen = []

    def watched(rows, keys, cols):
        seen.append(shuffled_columns(keyfilter.rows_with_keys(rows, keys, cols)))
        return keyfilter.rows_with_keys(rows, keys, cols)

    monkeypatch.setattr(append, "rows_with_keys", watched)
    schema = "user_id string, parent_asin string, rating double, timestamp long"
    store = append.create_store(spark.createDataFrame([("u", "p", 1.0, 1), ("v", "q", 2.0, 1)], schema), work_path(spark, "store"))
    new = spark.createDataFrame([(1, "u", "p", 3.0, 2), (2, "u", "r", 3.0, 2)], "line_id long, " + schema)
    assert [tuple(r) for r in append.append_reviews(new, store).collect()] == [(2, "u", "r", 3.0, 2, 0, 2)]
    assert len(seen) == 5 and not any(seen)
