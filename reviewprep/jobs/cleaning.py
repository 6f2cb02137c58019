"""Row-cleaning and filter jobs."""

from __future__ import annotations

from reviewprep.jobs._common import CFG, VALID_RATING_SQL, FIRST_ROWS_SQL, reviews
from reviewprep.operators import cleaning, kcore as kc
from reviewprep.session import spread_rows


def dedup_interactions(spark, data_dir):
    """First delivered row (smallest review_id) of each user-product pair."""
    r = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin", "rating", "timestamp")
    return cleaning.dedup_interactions(r)


FIRST_ROW_PER_PAIR_SQL = f"""WITH {FIRST_ROWS_SQL.strip()}
SELECT review_id, user_id, parent_asin, rating, "timestamp" FROM first_rows"""


def handle_missing(spark, data_dir):
    """Rows with user, product and rating; null text and title become ''."""
    r = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin", "rating", "title", "text")
    return cleaning.handle_missing(r)


COMPLETE_ROWS_SQL = f"""SELECT review_id, user_id, parent_asin, rating, coalesce(title, '') AS title,
  coalesce(text, '') AS text
FROM reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND {VALID_RATING_SQL}"""


def filter_rating(spark, data_dir):
    """Rows whose rating lies in [1, 5]."""
    r = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin", "rating")
    return cleaning.filter_rating(r, CFG.min_rating, CFG.max_rating)


RATING_IN_RANGE_SQL = f"""SELECT review_id, user_id, parent_asin, rating FROM reviews
WHERE {VALID_RATING_SQL} AND rating BETWEEN 1.0 AND 5.0"""


def filter_text_length(spark, data_dir):
    """Cleaned text and title of rows whose cleaned text has 10 to 2000 code points."""
    r = spread_rows(reviews(spark, data_dir).select("review_id", "text", "title"))
    out = cleaning.filter_text_length(r, CFG.min_text_length, CFG.max_text_length, CFG)
    return out.select("review_id", "text_clean", "title_clean")


def filter_active_users(spark, data_dir):
    """Rows of users with at least 5 rows."""
    r = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin")
    return kc.filter_active_users(r, CFG.min_user_interactions).select("review_id", "user_id", "parent_asin")


ACTIVE_USER_ROWS_SQL = """SELECT review_id, user_id, parent_asin FROM reviews
WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 5)"""


def filter_popular_items(spark, data_dir):
    """Rows of products with at least 5 rows."""
    r = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin")
    return kc.filter_popular_items(r, CFG.min_item_interactions).select("review_id", "user_id", "parent_asin")


POPULAR_ITEM_ROWS_SQL = """SELECT review_id, user_id, parent_asin FROM reviews
WHERE parent_asin IN (SELECT parent_asin FROM reviews WHERE parent_asin IS NOT NULL
                      GROUP BY parent_asin HAVING count(*) >= 5)"""
