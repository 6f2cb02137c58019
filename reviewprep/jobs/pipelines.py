"""End-to-end pipeline jobs."""

from __future__ import annotations

from dataclasses import replace

from reviewprep.jobs._common import CFG, reviews, table
from reviewprep.jobs.sources import _double_text, _int_text
from reviewprep.operators.catalog import product_catalog
from reviewprep.plans import append, explore, kcore_dataset, model_splits, preprocess, training_data
from reviewprep.session import spread_rows, work_path
from reviewprep.sources import ingest, sinks


def preprocess_reviews(spark, data_dir):
    """Model-ready rows from raw reviews and product metadata."""
    return preprocess.preprocess(reviews(spark, data_dir), table(spark, data_dir, "item_meta"),
                                 replace(CFG, kcore_max_rounds=None)).data


def append_new_reviews(spark, data_dir):
    """Landed JSON reviews appended to the stored interactions of full reviews; returns the appended rows."""
    store = append.create_store(reviews(spark, data_dir), work_path(spark, "interaction_store"))
    base = work_path(spark, "arrivals")
    arrivals = ingest.ingest_review_json(spread_rows(table(spark, data_dir, "review_json")),
                                         f"{base}/reviews", f"{base}/quarantine")
    return append.append_reviews(arrivals.read(spark), store)


def prepare_training_data(spark, data_dir):
    """Capped, indexed interactions from full reviews and dense sets, written and read back."""
    res = training_data.prepare_training_data(reviews(spark, data_dir), table(spark, data_dir, "kcore_splits"),
                                              work_path(spark, "training_data"), CFG.max_per_category, CFG.seed)
    return res.data


# Exact when no category holds more rows than the cap.
UNCAPPED_TRAINING_ROWS_SQL = f"""WITH rows AS (
  SELECT category, user_id, parent_asin, CASE WHEN NOT isnan(rating) THEN rating END AS rating, "timestamp", title, text,
    coalesce(verified_purchase, false) AS verified_purchase FROM reviews
  WHERE category NOT IN (SELECT DISTINCT category FROM kcore_splits)
  UNION ALL
  SELECT category, user_id, parent_asin, {_double_text('rating')}, {_int_text('"timestamp"')}, '', '', false
  FROM kcore_splits),
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT DISTINCT user_id FROM rows WHERE user_id IS NOT NULL)),
items AS (SELECT parent_asin, row_number() OVER (ORDER BY parent_asin) - 1 AS item_idx
  FROM (SELECT DISTINCT parent_asin FROM rows WHERE parent_asin IS NOT NULL))
SELECT r.*, u.user_idx, i.item_idx FROM rows r LEFT JOIN users u ON r.user_id = u.user_id
LEFT JOIN items i ON r.parent_asin = i.parent_asin"""


def build_kcore_dataset(spark, data_dir):
    """Typed dense sets of the default categories, written combined and read back."""
    res = kcore_dataset.build_kcore_dataset(table(spark, data_dir, "kcore_splits"),
                                            table(spark, data_dir, "category_catalog"),
                                            max_samples=CFG.kcore_max_samples, strict=False, seed=CFG.seed,
                                            output_dir=work_path(spark, "kcore_dataset"))
    return spark.read.parquet(res.path).select(*kcore_dataset.OUTPUT_COLUMNS)


# Exact when no default category holds more rows than the cap.
DEFAULT_DENSE_SETS_SQL = f"""SELECT category, user_id, parent_asin, rating, {_int_text('"timestamp"')} AS "timestamp"
FROM kcore_splits WHERE split IN ('train', 'valid', 'test')
  AND category IN (SELECT category FROM category_catalog WHERE default_kcore AND has_kcore)"""


def explore_categories(spark, data_dir):
    """Per-category profile of the raw reviews, also saved as CSV."""
    res = explore.explore_categories(reviews(spark, data_dir), table(spark, data_dir, "category_catalog"),
                                     work_path(spark, "explore"))
    return res.profile


CATEGORY_PROFILE_SQL = """WITH h AS (SELECT category, rating, count(*) AS n FROM reviews
  WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY ALL),
hist AS (SELECT category, '{' || string_agg('"' || CAST(rating AS VARCHAR) || '":' || n, ',' ORDER BY rating) || '}'
  AS rating_histogram FROM h GROUP BY category)
SELECT category, count(*) AS num_reviews, count(DISTINCT user_id) AS num_unique_users,
  count(DISTINCT parent_asin) AS num_unique_items, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating,
  coalesce(any_value(rating_histogram), '{}') AS rating_histogram,
  avg(length(text)) AS text_length_mean, median(length(text))::DOUBLE AS text_length_median,
  stddev_samp(length(text)) AS text_length_std
FROM reviews LEFT JOIN hist USING (category) GROUP BY category"""


def build_product_catalog(spark, data_dir):
    """One record per product from its metadata scrapes and reviews, written and read back."""
    found = product_catalog(spread_rows(table(spark, data_dir, "item_meta")), reviews(spark, data_dir), CFG)
    return spark.read.parquet(sinks.write_table(found, work_path(spark, "product_catalog")))


def build_model_splits(spark, data_dir):
    """Train, validation and test rows whose numbers and statistics come from train rows only."""
    return model_splits.build_model_splits(reviews(spark, data_dir), work_path(spark, "model_splits"), CFG).data
