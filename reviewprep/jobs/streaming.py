"""Streaming jobs over the reviews table, run until all present rows have arrived."""

from __future__ import annotations

from reviewprep.jobs._common import reviews
from reviewprep.session import work_path
from reviewprep.streaming import reviews as rs


def _source(data_dir: str, name: str) -> str:
    # A glob lets the file source read a table stored as a single file as well as a folder.
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _paths(spark, name):
    return rs.StreamPaths(work_path(spark, f"{name}-out"), work_path(spark, f"{name}-checkpoint"))


def stream_ingest_reviews(spark, data_dir):
    """Arriving reviews landed once per review_id, partitioned by category."""
    schema = reviews(spark, data_dir).schema
    return rs.stream_ingest_reviews(spark, _source(data_dir, "reviews"), schema, _paths(spark, "ingest"))


DISTINCT_REVIEWS_SQL = """SELECT DISTINCT ON (review_id) * FROM reviews"""


def stream_validation_counts(spark, data_dir):
    """Running per-category quality counts with the empty-text alarm."""
    schema = reviews(spark, data_dir).schema
    return rs.stream_validation_counts(spark, _source(data_dir, "reviews"), schema, _paths(spark, "validation"))


RUNNING_QUALITY_SQL = r"""SELECT category, count(*) AS rows,
  count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND (rating < 1 OR rating > 5)) AS invalid_ratings,
  count(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]*')) AS empty_texts,
  count(*) - count(DISTINCT (user_id, parent_asin)) AS duplicates,
  count(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]*')) / count(*)
    > 0.1::DOUBLE AS empty_text_alarm
FROM reviews GROUP BY category"""


def stream_daily_counts(spark, data_dir):
    """Per category and UTC event day: distinct reviews, rated ones and their rating sum."""
    schema = reviews(spark, data_dir).schema
    return rs.stream_daily_counts(spark, _source(data_dir, "reviews"), schema, _paths(spark, "daily"))


DAILY_COUNTS_SQL = """WITH r AS (SELECT DISTINCT ON (review_id) category, "timestamp", rating FROM reviews
  WHERE "timestamp" BETWEEN -62135596800000 AND 253402300799999)
SELECT category, CAST(epoch_ms("timestamp") AS DATE) AS event_day, count(*) AS reviews,
  count(*) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 1 AND 5) AS rated,
  sum(rating) FILTER (WHERE NOT isnan(rating) AND rating BETWEEN 1 AND 5) AS rating_sum
FROM r GROUP BY ALL"""
