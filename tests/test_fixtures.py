"""Small tables built by the tests for the edge cases of each rule."""

import math

import pytest
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.operators import cleaning, features, kcore, quality, sampling
from reviewprep.operators.ranking import dense_index, global_rank
from reviewprep.plans import preprocess
from reviewprep.sources import conform

F1 = [("kim", "lamp", 2, "Flickers after midnight.", 1_420_070_400), ("kim", "rug", 5, "Soft, hides crumbs.", 1_420_156_800)]
F1_SCHEMA = "user_id string, parent_asin string, rating bigint, text string, timestamp bigint"


def test_config_requires_both_thresholds():
    cfg = PrepConfig.from_mapping({"name": "x", "preprocessing": {"min_interactions_per_user": 3,
                                                                  "min_interactions_per_item": 2}})
    assert (cfg.min_user_interactions, cfg.min_item_interactions) == (3, 2)
    nested = PrepConfig.from_mapping({"preprocessing": {"filtering": {"min_interactions_per_user": 4,
                                                                      "min_interactions_per_item": 4,
                                                                      "min_rating": 2.0}}})
    assert nested.min_rating == 2.0
    with pytest.raises(ValueError):
        PrepConfig.from_mapping({"preprocessing": {"min_interactions_per_user": 5}})


def test_validator_variants(spark):
    base = spark.createDataFrame(F1, F1_SCHEMA)
    assert quality.missing_columns(base.columns) == ["title"]
    assert quality.missing_columns(["user_id", "rating"]) == ["parent_asin", "title", "text", "timestamp"]
    assert quality.missing_columns([]) == list(quality.META_COLUMNS)
    bad = spark.createDataFrame([("u1", "i1", 6.0, "x", 1), ("u2", "i2", 0.0, "y", 1), ("u3", "i3", 3.0, "z", 1)],
                                "user_id string, parent_asin string, rating double, text string, timestamp long")
    r = quality.validate_table(bad.withColumn("category", F.lit("c")).withColumn("title", F.lit("t"))).collect()
    got = {x["check"]: x for x in r}
    assert got["rating_range"]["violations"] == 2 and not got["rating_range"]["passed"]
    empty = spark.createDataFrame([("Bad",), ("",), ("ok text",)], "text string").withColumn("category", F.lit("c"))
    e = quality.check_empty_text(empty).first()
    assert e["empty_texts"] == 1 and e["passed"] is False
    ten = spark.createDataFrame([("",)] + [("x",)] * 9, "text string").withColumn("category", F.lit("c"))
    assert quality.check_empty_text(ten).first()["passed"] is True
    dup = spark.createDataFrame(F1 + [F1[0]], F1_SCHEMA).withColumn("category", F.lit("c"))
    assert quality.check_duplicates(dup).first()["duplicates"] == 1
    nulls = spark.createDataFrame([(None, "i"), (None, "i"), (None, None)], "user_id string, parent_asin string")
    assert quality.check_duplicates(nulls.withColumn("category", F.lit("c"))).first()["duplicates"] == 1
    with pytest.raises(ValueError, match="title"):
        quality.require_columns(base, quality.REVIEW_COLUMNS)


def test_degree_filters_fixture(spark):
    # Three readers share two books. A fourth reads one of these and a book that nobody else reads: that book goes
    # first, and then the fourth reader.
    core = [(who, book, 4) for who in ("ada", "ben", "cleo") for book in ("atlas", "novel")]
    rows = [*core, ("dan", "novel", 2), ("dan", "diary", 1)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "review_id long, user_id string, parent_asin string, rating long")
    out = kcore.kcore(df, 2, 2).edges.collect()
    assert sorted((r.user_id, r.parent_asin) for r in out) == sorted(r[:2] for r in core)
    rated = cleaning.filter_rating(df, 2.0, 5.0)
    assert kcore.kcore(rated, 1, 1).edges.count() == 7


def test_kcore_round_cap_on_a_long_chain(spark):
    # A path u0-i0-u1-i1-... where each end unravels one step per round.
    edges = []
    n = 30
    for j in range(n):
        edges.append((f"u{j}", f"i{j}"))
        if j + 1 < n:
            edges.append((f"u{j + 1}", f"i{j}"))
    df = spark.createDataFrame([(i, u, it) for i, (u, it) in enumerate(edges)],
                               "review_id long, user_id string, parent_asin string")
    capped = kcore.kcore(df, 2, 2, max_rounds=10)
    assert len(capped.rounds) == 10 and not capped.converged and capped.edges.count() > 0
    full = kcore.kcore(df, 2, 2, max_rounds=None)
    assert full.converged and full.edges.count() == 0


def test_first_row_wins_even_when_bad(spark):
    df = spark.createDataFrame([(1, "u", "i", None, "first"), (2, "u", "i", 5.0, "later good"),
                                (3, None, "i", 4.0, "a"), (4, None, "i", 3.0, "b")],
                               "review_id long, user_id string, parent_asin string, rating double, text string")
    d = cleaning.dedup_interactions(df)
    assert sorted(r.review_id for r in d.collect()) == [1, 3]
    assert cleaning.handle_missing(d).count() == 0


def test_missing_values_and_nan(spark):
    df = spark.createDataFrame([(1, "u", "i", float("nan"), None, None), (2, "u", "i", 4.0, None, " "),
                                (3, "u", None, 4.0, "t", "x")],
                               "review_id long, user_id string, parent_asin string, rating double, title string, text string")
    out = cleaning.handle_missing(df).collect()
    assert [(r.review_id, r.title, r.text) for r in out] == [(2, "", " ")]
    r = spark.createDataFrame([(1, float("nan")), (2, 3.5), (3, 0.0), (4, 6.0), (5, None), (6, 1.0)],
                              "review_id long, rating double")
    assert sorted(x.review_id for x in cleaning.filter_rating(r).collect()) == [2, 6]


def test_features_fixture(spark):
    rows = [("u1", "i1", 5, "Great product", 1609459200), ("u1", "i2", 4, "Good item", 1609545600),
            ("u2", "i1", 3, "Average", 1609632000)]
    df = spark.createDataFrame(rows, F1_SCHEMA)
    t = features.text_features(features.temporal_features(df, unit="s")).orderBy("timestamp").collect()
    assert [r.text_length for r in t] == [13, 9, 7]
    assert [r.word_count for r in t] == [2, 2, 1]
    assert [r.caps_ratio for r in t] == pytest.approx([1 / 13, 1 / 9, 1 / 7])
    assert [r.day_of_week for r in t] == [4, 5, 6]
    assert [r.is_weekend for r in t] == [0, 1, 1]
    assert [r.days_since_start for r in t] == [0, 1, 2]
    u = {r.user_id: r for r in features.user_stats(df, with_text=False).collect()}
    assert (u["u1"].user_rating_count, u["u1"].user_rating_mean, u["u1"].user_rating_std) == (2, 4.5, 0.707)
    assert u["u2"].user_rating_std is None
    i = {r.parent_asin: r for r in features.item_stats(df, with_text=False).collect()}
    assert (i["i1"].item_rating_mean, i["i1"].item_rating_std) == (4.0, 1.414)


def test_time_units_and_whole_days(spark):
    df = spark.createDataFrame([(1, 1609541999000), (2, 1609545600000), (3, None), (4, 0), (5, 1609459200)],
                               "review_id long, timestamp long")
    out = {r.review_id: r for r in features.days_since_start(
        features.calendar_features(df), "timestamp").collect()}
    assert out[3].year is None and out[3].is_weekend == 0 and out[3].days_since_start is None
    assert out[4].year == 1970 and out[4].day_of_week == 3 and out[4].days_since_start == 0
    assert out[5].year == 1970 and out[5].month == 1
    late = spark.createDataFrame([(1, 1609542000), (2, 1609549200)], "review_id long, timestamp long")
    d = {r.review_id: r.days_since_start for r in features.days_since_start(late, unit="s").collect()}
    assert d == {1: 0, 2: 0}
    huge = spark.createDataFrame([(1, 10**17)], "review_id long, timestamp long")
    assert features.epoch_to_datetime(huge, unit="s").first().datetime is None


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 0.0005 * 2 * 1.0), ("b", 1.0), ("b", 2.0)],
                               "user_id string, rating double")
    from reviewprep.functions.numeric import round_even
    vals = spark.createDataFrame([(0.0125,), (0.0135,), (2.5e-3,), (-0.0005,)], "x double").select(
        round_even(F.col("x")).alias("r")).collect()
    assert [v.r for v in vals] == [round(0.0125 * 1000) / 1000, round(0.0135 * 1000) / 1000,
                                   round(2.5e-3 * 1000) / 1000, round(-0.0005 * 1000) / 1000]
    assert df.count() == 4


def test_dense_ids_follow_code_point_order(spark):
    df = spark.createDataFrame([(k,) for k in ["u2", "u10", "u1", "u10", None, "U9", "é"]], "user_id string")
    idx = {r.user_id: r.idx for r in dense_index(df.repartition(3), "user_id").collect()}
    assert idx == {"U9": 0, "u1": 1, "u10": 2, "u2": 3, "é": 4}
    items = spark.createDataFrame([(f"i{j}",) for j in range(15)], "parent_asin string")
    codes = {r.parent_asin: r.idx for r in dense_index(items, "parent_asin").collect()}
    assert codes["i2"] == 7


def test_global_rank_is_dense_under_any_partitioning(spark):
    df = spark.createDataFrame([(i * 7 % 1001,) for i in range(1001)], "k long")
    for parts in (1, 4, 16):
        ranks = [r["rank"] for r in global_rank(df, ["k"], num_partitions=parts).orderBy("k").collect()]
        assert ranks == list(range(1001))


def test_split_sizes_on_a_hundred_rows(spark):
    df = spark.createDataFrame([(i, float(i % 5 + 1), 1609459200000 + (i * 37 % 100) * 3600_000)
                                for i in range(100)], "review_id long, rating double, timestamp long")
    t = sampling.split_temporal(df).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in t} == {"train": 80, "valid": 10, "test": 10}
    r = sampling.split_random(df).groupBy("split").count().collect()
    assert {x.split: x["count"] for x in r} == {"train": 80, "valid": 10, "test": 10}
    assert sampling.temporal_cuts(10, 0.7, 0.1) == (7, 7)


def test_temporal_split_orders_nulls_last_and_breaks_ties(spark):
    rows = [(5, 100), (4, 100), (3, None), (2, 50), (1, None)] + [(10 + i, 200 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "review_id long, timestamp long")
    got = {r.review_id: r.split for r in sampling.split_temporal(df).collect()}
    assert got[2] == "train" and got[4] == "train" and got[5] == "train"
    assert got[1] == "valid" and got[3] == "test"


def test_exact_sample_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(2500)], "review_id long")
    assert sampling.sample_exact(df, 777).count() == 777
    assert sampling.sample_exact(df, 0).count() == 2500
    assert sampling.sample_exact(df, None).count() == 2500
    assert sampling.sample_exact(df, 5000).count() == 2500


def test_verified_flag_parsing(spark):
    df = spark.createDataFrame([(1, "True"), (2, " false "), (3, None), (4, "yes"), (5, "TRUE")],
                               "review_id long, verified_purchase string")
    got = {r.review_id: r.verified_purchase for r in conform.coerce_verified(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_numeric_text_parsing_and_strict_mode(spark):
    df = spark.createDataFrame([("4", "1609459200000"), (" 4.0 ", " 12 "), ("", ""), ("n/a", "12.5"), (None, None)],
                               "rating string, timestamp string")
    got = [(r.rating, r.timestamp) for r in conform.coerce_numeric(df).collect()]
    assert got == [(4.0, 1609459200000), (4.0, 12), (None, None), (None, None), (None, None)]
    with pytest.raises(conform.UnparseableValueError, match="rating"):
        conform.coerce_numeric(df, strict=True)
    with pytest.raises(ValueError):
        conform.coerce_numeric(spark.createDataFrame([("1",)], "timestamp string"))


def test_pipeline_without_title_runs(spark):
    # Four readers review all of five pens, but one pair is missing; three more readers review one pen each.
    pairs = [(who, f"pen{n}") for who in ("ada", "ben", "cleo", "dan") for n in range(5) if (who, n) != ("ben", 4)]
    pairs += [("eve", "pen0"), ("fay", "pen9"), ("gus", "pen4")]
    rows = [(i, who, pen, 5.0 - i % 3, f"Writes {i} pages before it runs dry.", 1_500_000_000_000 + i * 3_600_000)
            for i, (who, pen) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double, "
                                     "text string, timestamp long")
    res = preprocess.preprocess(df, None, PrepConfig(min_user_interactions=3, min_item_interactions=3))
    out = res.data.collect()
    assert len(out) == 19
    assert "title_clean" not in res.data.columns
    items = {r.parent_asin: r.item_id_encoded for r in out}
    assert items == {f"pen{n}": n for n in range(5)}
    summary = res.summary().first()
    assert summary.sparsity == pytest.approx(0.05)
    assert [s for s, _ in res.stages][:5] == ["input", "dedup", "missing", "text_length", "rating"]
    none = preprocess.preprocess(df, None, PrepConfig())
    assert none.data.count() == 0
    assert none.summary().first().sparsity is None
    with pytest.raises(ValueError, match="text"):
        preprocess.preprocess(df.drop("text"), None)


def test_metadata_repeats_multiply_rows(spark):
    r = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, None)], "review_id long, parent_asin string")
    m = spark.createDataFrame([("p1", "A", 4.0, 10), ("p1", "a", 4.5, 12), ("p9", None, 3.0, 1)],
                              "parent_asin string, main_category string, average_rating double, rating_number long")
    out = features.attach_item_metadata(r, m).collect()
    assert len(out) == 4
    assert sorted((x.review_id, x.main_category) for x in out if x.review_id != 1) == [(2, None), (3, None)]
    coded, labels = preprocess.encode_category(m)
    assert {x.label: x.category_encoded for x in labels.collect()} == {"A": 0, "Unknown": 1, "a": 2}
    assert not math.isnan(coded.count())
