"""Sampling and split jobs."""

from __future__ import annotations

from reviewprep.jobs._common import CFG, EPOCH_MS_SQL, reviews, unique_reviews
from reviewprep.operators import sampling

SAMPLE_SIZE = 1000


def sample_exact(spark, data_dir):
    """Exactly 1000 distinct reviews, reproducible from seed 42."""
    return sampling.sample_by_key(reviews(spark, data_dir), SAMPLE_SIZE, CFG.seed)


def balance_categories(spark, data_dir):
    """Each category capped at 100,000 distinct reviews."""
    rows = unique_reviews(reviews(spark, data_dir), "review_id", "category", "user_id", "parent_asin", "rating")
    return sampling.balance_categories(rows, CFG.max_per_category, CFG.seed)


def split_temporal(spark, data_dir):
    """80/10/10 split in global event-time order."""
    rows = unique_reviews(reviews(spark, data_dir), "review_id", "timestamp")
    return sampling.split_temporal(rows, CFG.train_ratio, CFG.val_ratio, "timestamp", CFG.time_unit).select(
        "review_id", "split")


TEMPORAL_SPLIT_SQL = f"""WITH base AS (SELECT DISTINCT review_id, "timestamp" FROM reviews),
ranked AS (SELECT review_id, row_number() OVER (ORDER BY {EPOCH_MS_SQL} ASC NULLS LAST, review_id) - 1 AS pos,
  count(*) OVER () AS n FROM base)
SELECT review_id, CASE WHEN pos < floor(n * 0.8::DOUBLE) THEN 'train'
  WHEN pos < floor(n * (0.8::DOUBLE + 0.1::DOUBLE)) THEN 'valid' ELSE 'test' END AS split FROM ranked"""


def split_random(spark, data_dir):
    """Rating-stratified random 80/10/10 split with exact sizes, seed 42."""
    rows = unique_reviews(reviews(spark, data_dir), "review_id", "rating")
    return sampling.split_random(rows, CFG.train_ratio, CFG.val_ratio, CFG.seed).select("review_id", "split")
