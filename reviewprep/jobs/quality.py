"""Data-quality jobs."""

from __future__ import annotations

from reviewprep.jobs._common import TABLES, VALID_RATING_SQL, reviews, table
from reviewprep.operators import quality

BLANK_TEXT_SQL = r"(text IS NULL OR regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]*'))"
INVALID_RATING_SQL = f"({VALID_RATING_SQL} AND (rating < 1 OR rating > 5))"


def check_columns(spark, data_dir):
    """Required columns each table lacks, by the review or the metadata rule."""
    return quality.check_columns(spark, {t: table(spark, data_dir, t) for t in TABLES})


def check_rating_range(spark, data_dir):
    """Ratings outside 1 to 5 per category."""
    return quality.check_rating_range(reviews(spark, data_dir))


RATING_RANGE_CHECK_SQL = f"""SELECT category, count(*) AS rows, count(*) FILTER (WHERE {INVALID_RATING_SQL}) AS invalid_ratings,
  count(*) FILTER (WHERE {INVALID_RATING_SQL}) = 0 AS passed FROM reviews GROUP BY category"""


def check_empty_text(spark, data_dir):
    """Share of null or blank texts per category, failing above 10%."""
    return quality.check_empty_text(reviews(spark, data_dir)).select(
        "category", "rows", "empty_texts", "empty_share", "passed")


EMPTY_TEXT_CHECK_SQL = f"""SELECT category, count(*) AS rows, count(*) FILTER (WHERE {BLANK_TEXT_SQL}) AS empty_texts,
  count(*) FILTER (WHERE {BLANK_TEXT_SQL}) / count(*) AS empty_share,
  NOT (count(*) FILTER (WHERE {BLANK_TEXT_SQL}) / count(*) > 0.1::DOUBLE) AS passed
FROM reviews GROUP BY category"""


def check_duplicates(spark, data_dir):
    """Rows beyond the first of each user-product pair per category."""
    return quality.check_duplicates(reviews(spark, data_dir))


DUPLICATE_CHECK_SQL = """SELECT category, count(*) AS rows, count(*) - count(DISTINCT (user_id, parent_asin)) AS duplicates,
  count(*) - count(DISTINCT (user_id, parent_asin)) = 0 AS passed FROM reviews GROUP BY category"""


def validate_table(spark, data_dir):
    """All four checks per category with violations, verdict and message."""
    return quality.validate_table(reviews(spark, data_dir))


VALIDATION_REPORT_SQL = f"""WITH q AS (SELECT category, count(*) AS rows,
  count(*) FILTER (WHERE {INVALID_RATING_SQL}) AS invalid_ratings,
  count(*) FILTER (WHERE {BLANK_TEXT_SQL}) AS empty_texts,
  count(*) - count(DISTINCT (user_id, parent_asin)) AS duplicates FROM reviews GROUP BY category)
SELECT category, 'columns' AS "check", 0::BIGINT AS violations, true AS passed, NULL::VARCHAR AS message FROM q
UNION ALL SELECT category, 'rating_range', invalid_ratings, invalid_ratings = 0,
  CASE WHEN invalid_ratings > 0 THEN printf('%d ratings outside 1 to 5', invalid_ratings) END FROM q
UNION ALL SELECT category, 'empty_text', empty_texts, NOT (empty_texts / rows > 0.1::DOUBLE),
  CASE WHEN empty_texts / rows > 0.1::DOUBLE THEN printf('%.1f%% of texts are empty', empty_texts * 100.0 / rows) END FROM q
UNION ALL SELECT category, 'duplicates', duplicates, duplicates = 0,
  CASE WHEN duplicates > 0 THEN printf('%d repeated user-product pairs', duplicates) END FROM q"""
