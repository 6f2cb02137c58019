"""Baseline recommender jobs on the temporal split."""

from __future__ import annotations

from reviewprep.jobs._common import CFG, FIRST_ROWS_SQL, VALID_RATING_SQL, complete, kcore_edges, reviews
from reviewprep.jobs.features import TEMPORAL_SPLIT_CTE
from reviewprep.operators import cleaning, evaluation, kcore, recommend, sampling
from reviewprep.session import work_path, write_temp_table
from reviewprep.sources import sinks


def popularity_baseline_eval(spark, data_dir):
    """Recall@K and NDCG@K of the most-popular products on the temporal test split."""
    first = cleaning.dedup_interactions(reviews(spark, data_dir).select(
        "review_id", "user_id", "parent_asin", "rating", "timestamp"))
    rows = complete(first, "review_id", "user_id", "parent_asin", "rating", "timestamp")
    split = sampling.split_temporal(rows, CFG.train_ratio, CFG.val_ratio, "timestamp", CFG.time_unit)
    return evaluation.popularity_eval(split, CFG.eval_cutoffs)


def _rating_split(spark, data_dir):
    """The default k-core with its temporal split, stored once for all that read it."""
    core = kcore.kcore(kcore_edges(reviews(spark, data_dir), extra=("timestamp",)), CFG.min_user_interactions,
                       CFG.min_item_interactions, CFG.kcore_max_rounds).edges
    return write_temp_table(
        sampling.split_temporal(core, CFG.train_ratio, CFG.val_ratio, "timestamp", CFG.time_unit), "rating-split")


def factorize_ratings(spark, data_dir):
    """Validation-rating predictions of a biased 128-factor model fitted on train rows."""
    split = _rating_split(spark, data_dir)
    model = evaluation.factorize_ratings(split, rank=128, seed=CFG.seed)
    base = work_path(spark, "factors")
    sinks.write_table(model.user_factors, f"{base}/user_factors")
    sinks.write_table(model.item_factors, f"{base}/item_factors")
    return model.predictions


def recommend_products(spark, data_dir):
    """For each user the hundred best products they have not reviewed, learned from train rows.

    The lists are written as a table, and beside them their recall on test rows next to that of one list of
    the most popular products."""
    split = _rating_split(spark, data_dir)
    base = work_path(spark, "recommendations")
    found = recommend.recommend(split.filter("split = 'train'"), seed=CFG.seed)
    lists = spark.read.schema(found.schema).parquet(sinks.write_table(found, f"{base}/lists"))
    sinks.write_table(recommend.recall_of_lists(split, lists), f"{base}/recall")
    return lists


POPULARITY_METRICS_SQL = f"""WITH {FIRST_ROWS_SQL.strip()},
base AS (SELECT * FROM first_rows WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND {VALID_RATING_SQL}),
{TEMPORAL_SPLIT_CTE},
top AS (SELECT parent_asin, row_number() OVER (ORDER BY count(*) DESC, parent_asin) AS position
  FROM split WHERE split = 'train' GROUP BY parent_asin QUALIFY position <= 100),
rel AS (SELECT DISTINCT user_id, parent_asin FROM split WHERE split = 'test'),
ks AS (SELECT unnest([1, 5, 10, 20, 50, 100]) AS k),
per AS (SELECT user_id, k, count(*) AS n_rel, count(*) FILTER (WHERE position <= k) AS hits,
  coalesce(sum(1 / log2(position + 1)) FILTER (WHERE position <= k), 0) AS dcg
  FROM rel LEFT JOIN top USING (parent_asin) CROSS JOIN ks GROUP BY user_id, k),
scored AS (SELECT k, hits / n_rel AS recall,
  dcg / (SELECT sum(1 / log2(p + 1)) FROM range(1, least(k, n_rel) + 1) t(p)) AS ndcg FROM per)
SELECT CAST(ks.k AS INT) AS k, count(recall) AS users, avg(recall) AS recall_at_k, avg(ndcg) AS ndcg_at_k
FROM ks LEFT JOIN scored USING (k) GROUP BY ks.k"""
