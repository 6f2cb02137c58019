"""k-core jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.jobs._common import CFG, STAT_COLUMNS, default_kcore, kcore_edges, kcore_rounds_sql, reviews, round3
from reviewprep.operators import features, kcore as kc


def kcore_filter(spark, data_dir):
    """Default 5/5 k-core with at most ten rounds."""
    return default_kcore(spark, data_dir).edges.select("review_id", "user_id", "parent_asin", "rating")


CAPPED_KCORE_SQL = kcore_rounds_sql(10) + "\nSELECT review_id, user_id, parent_asin, rating FROM k10"


def kcore_fixpoint(spark, data_dir):
    """The true 5/5 k-core: pruning repeats until nothing changes."""
    res = kc.kcore(kcore_edges(reviews(spark, data_dir)), CFG.min_user_interactions,
                   CFG.min_item_interactions, max_rounds=None)
    return res.edges.select("review_id", "user_id", "parent_asin", "rating")


# Sixty unrolled rounds; the tests check that the result no longer changes by then.
TRUE_KCORE_SQL = kcore_rounds_sql(60) + "\nSELECT review_id, user_id, parent_asin, rating FROM k60"


def kcore_by_category(spark, data_dir):
    """The capped 5/5 k-core run independently inside each category."""
    edges = kcore_edges(reviews(spark, data_dir), extra=("category",))
    res = kc.kcore(edges, CFG.min_user_interactions, CFG.min_item_interactions, CFG.kcore_max_rounds,
                   group_cols=["category"])
    return res.edges.select("review_id", "category", "user_id", "parent_asin")


CATEGORY_KCORE_SQL = kcore_rounds_sql(10, "category") + "\nSELECT review_id, category, user_id, parent_asin FROM k10"


def active_user_rating_profile(spark, data_dir):
    """Rating count, mean, std, min and max of the users surviving the default k-core."""
    stats = features.group_stats(default_kcore(spark, data_dir).edges, "user_id", "user", with_text=False)
    return stats.select("user_id", *[F.col(f"user_rating_{s}").alias(f"rating_{s}") for s in STAT_COLUMNS])


ACTIVE_USER_PROFILE_SQL = kcore_rounds_sql(10) + f"""
SELECT user_id, count(rating) AS rating_count, {round3('avg(rating)')} AS rating_mean,
  {round3('stddev_samp(rating)')} AS rating_std, {round3('min(rating)')} AS rating_min,
  {round3('max(rating)')} AS rating_max
FROM k10 GROUP BY user_id"""
