"""Feature jobs: statistics, metadata, time and text features."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.functions import text as T
from reviewprep.jobs._common import (CFG, EPOCH_MS_SQL, STAT_COLUMNS, VALID_RATING_SQL, complete, reviews,
                                     round3, table, unique_reviews)
from reviewprep.operators import cleaning, features, sampling
from reviewprep.session import spread_rows


def _text_measures(df):
    clean = T.clean_text_from_config(F.col("text"), CFG)
    return spread_rows(df).withColumn("_clean", clean).withColumns({
        "text_length": T.code_points(F.col("_clean")), "word_count": T.word_count(F.col("_clean"))}).drop("_clean")


def user_stats(spark, data_dir):
    """Per-user rating, cleaned-length and word-count statistics over complete rows."""
    rows = _text_measures(complete(reviews(spark, data_dir), "user_id", "parent_asin", "rating", "text"))
    return features.user_stats(rows)


def item_stats(spark, data_dir):
    """Per-product rating, cleaned-length and word-count statistics over complete rows."""
    rows = _text_measures(complete(reviews(spark, data_dir), "user_id", "parent_asin", "rating", "text"))
    return features.item_stats(rows)


def user_features(spark, data_dir):
    """Each complete row with its user's rating statistics."""
    rows = complete(reviews(spark, data_dir), "review_id", "user_id", "parent_asin", "rating")
    out = features.user_features(rows, with_text=False)
    return out.select("review_id", "user_id", *[f"user_rating_{s}" for s in STAT_COLUMNS])


def _attached_stats_sql(key: str, prefix: str) -> str:
    return f"""WITH rows AS (SELECT review_id, user_id, parent_asin, rating FROM reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND {VALID_RATING_SQL}),
stats AS (SELECT {key}, count(rating) AS {prefix}_rating_count, {round3('avg(rating)')} AS {prefix}_rating_mean,
  {round3('stddev_samp(rating)')} AS {prefix}_rating_std, {round3('min(rating)')} AS {prefix}_rating_min,
  {round3('max(rating)')} AS {prefix}_rating_max FROM rows GROUP BY {key})
SELECT review_id, {key}, {prefix}_rating_count, {prefix}_rating_mean, {prefix}_rating_std,
  {prefix}_rating_min, {prefix}_rating_max FROM rows JOIN stats USING ({key})"""


USER_STATS_PER_ROW_SQL = _attached_stats_sql("user_id", "user")


def item_features(spark, data_dir):
    """Each complete row with its product's rating statistics."""
    rows = complete(reviews(spark, data_dir), "review_id", "user_id", "parent_asin", "rating")
    out = features.item_features(rows, with_text=False)
    return out.select("review_id", "parent_asin", *[f"item_rating_{s}" for s in STAT_COLUMNS])


ITEM_STATS_PER_ROW_SQL = _attached_stats_sql("parent_asin", "item")


def attach_item_metadata(spark, data_dir):
    """Review rows left-joined to every matching product record."""
    r = reviews(spark, data_dir).select("review_id", "parent_asin")
    out = features.attach_item_metadata(r, table(spark, data_dir, "item_meta"))
    return out.select("review_id", "parent_asin", "main_category", "average_rating", "rating_number")


REVIEWS_WITH_METADATA_SQL = """SELECT r.review_id, r.parent_asin, m.main_category, m.average_rating,
  m.rating_number FROM reviews r LEFT JOIN item_meta m ON r.parent_asin = m.parent_asin"""


def epoch_to_datetime(spark, data_dir):
    """Event time in epoch milliseconds as a UTC timestamp."""
    r = reviews(spark, data_dir).select("review_id", "timestamp")
    return features.epoch_to_datetime(r, "timestamp", CFG.time_unit)


EVENT_DATETIME_SQL = f"""SELECT review_id, "timestamp", epoch_ms({EPOCH_MS_SQL}) AS datetime FROM reviews"""


def calendar_features(spark, data_dir):
    """UTC year, month, weekday (Monday 0), hour and weekend flag."""
    r = reviews(spark, data_dir).select("review_id", "timestamp")
    return features.calendar_features(r, "timestamp", CFG.time_unit).drop("timestamp")


CALENDAR_SQL = f"""WITH t AS (SELECT review_id, epoch_ms({EPOCH_MS_SQL}) AS dt FROM reviews)
SELECT review_id, CAST(year(dt) AS INT) AS year, CAST(month(dt) AS INT) AS month,
  CAST(isodow(dt) - 1 AS INT) AS day_of_week, CAST(hour(dt) AS INT) AS hour,
  CAST(CASE WHEN isodow(dt) >= 6 THEN 1 ELSE 0 END AS INT) AS is_weekend FROM t"""


def days_since_start(spark, data_dir):
    """Whole days since the earliest event time of the table."""
    r = reviews(spark, data_dir).select("review_id", "timestamp")
    return features.days_since_start(r, "timestamp", CFG.time_unit).select("review_id", "days_since_start")


DAYS_SINCE_START_SQL = f"""WITH t AS (SELECT review_id, {EPOCH_MS_SQL} AS ms FROM reviews)
SELECT review_id, CAST(floor((ms - min(ms) OVER ()) / 86400000) AS BIGINT) AS days_since_start FROM t"""


def text_features(spark, data_dir):
    """Cleaned length and word count; raw '!' and '?' counts and capital share."""
    r = spread_rows(reviews(spark, data_dir).select("review_id", "text"))
    return features.text_features(r, "text", CFG).select(
        "review_id", "text_length", "word_count", "exclamation_count", "question_count", "caps_ratio")


def title_features(spark, data_dir):
    """Cleaned title with its length and word count."""
    r = spread_rows(reviews(spark, data_dir).select("review_id", "title"))
    return features.title_features(r, "title", CFG).select(
        "review_id", "title_clean", "title_length", "title_word_count")


def train_only_user_stats(spark, data_dir):
    """User rating statistics from the temporal train split only, attached to every row."""
    rows = complete(unique_reviews(reviews(spark, data_dir), "review_id", "user_id", "parent_asin", "rating",
                                   "timestamp"), "review_id", "user_id", "parent_asin", "rating", "timestamp")
    split = sampling.split_temporal(rows, CFG.train_ratio, CFG.val_ratio, "timestamp", CFG.time_unit)
    out = features.train_only_stats(split, "split", "user_id", "train")
    return out.select("review_id", "user_id", "split", "train_rating_count", "train_rating_mean",
                      "train_rating_std")


TEMPORAL_SPLIT_CTE = f"""ranked AS (
  SELECT *, row_number() OVER (ORDER BY {EPOCH_MS_SQL} ASC NULLS LAST, review_id) - 1 AS pos,
    count(*) OVER () AS n FROM base),
split AS (SELECT *, CASE WHEN pos < floor(n * 0.8::DOUBLE) THEN 'train'
  WHEN pos < floor(n * (0.8::DOUBLE + 0.1::DOUBLE)) THEN 'valid' ELSE 'test' END AS split FROM ranked)"""

TRAIN_ONLY_USER_STATS_SQL = f"""WITH base AS (
  SELECT DISTINCT ON (review_id) review_id, user_id, parent_asin, rating, "timestamp" FROM reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND {VALID_RATING_SQL}),
{TEMPORAL_SPLIT_CTE},
stats AS (SELECT user_id, count(rating) AS train_rating_count, {round3('avg(rating)')} AS train_rating_mean,
  {round3('stddev_samp(rating)')} AS train_rating_std FROM split WHERE split = 'train' GROUP BY user_id)
SELECT review_id, user_id, split, train_rating_count, train_rating_mean, train_rating_std
FROM split LEFT JOIN stats USING (user_id)"""


def engineer_features(spark, data_dir):
    """All feature columns on the complete review rows, with product metadata."""
    r = cleaning.handle_missing(reviews(spark, data_dir))
    return features.engineer_features(r, table(spark, data_dir, "item_meta"), CFG)
