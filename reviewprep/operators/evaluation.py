"""Recommender baselines on the prepared interactions.

Both work on the temporal split. The popularity list is at most max(K) products, so it is a
broadcast of proven size; all per-user work is a grouped aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.operators.factors import fit_factors
from reviewprep.operators.joins import join_per_key
from reviewprep.operators.ranking import dense_index
from reviewprep.session import materialize

DEFAULT_CUTOFFS = (1, 5, 10, 20, 50, 100)


def popularity_ranking(train: DataFrame, depth: int, item_col: str = "parent_asin") -> DataFrame:
    """The ``depth`` most frequent train products, position 1 first, ties by product key."""
    counts = train.groupBy(item_col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc(item_col)).limit(depth)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("_n"), F.asc(item_col)))).drop("_n")


def _ideal_dcg(m: int) -> float:
    return sum(1.0 / math.log2(p + 1) for p in range(1, m + 1))


def popularity_eval(split: DataFrame, cutoffs: Sequence[int] = DEFAULT_CUTOFFS,
                    user_col: str = "user_id", item_col: str = "parent_asin",
                    split_col: str = "split") -> DataFrame:
    """Recall@K and NDCG@K of one most-popular list, averaged over users with a test row."""
    cutoffs = sorted(set(int(k) for k in cutoffs))
    depth = max(cutoffs)
    top = popularity_ranking(split.filter(F.col(split_col) == "train"), depth, item_col)
    relevant = split.filter(F.col(split_col) == "test").select(user_col, item_col).distinct()
    hits = relevant.join(F.broadcast(top), item_col, "left")
    p = F.col("position")
    aggs = [F.count(F.lit(1)).alias("_rel")]
    for k in cutoffs:
        aggs.append(F.count_if(p <= k).alias(f"_h{k}"))
        aggs.append(F.sum(F.when(p <= k, F.lit(1.0) / F.log2(p + 1)).otherwise(0.0)).alias(f"_d{k}"))
    per_user = hits.groupBy(user_col).agg(*aggs)
    ideal = F.array(*[F.lit(_ideal_dcg(m)) for m in range(1, depth + 1)])
    cols = []
    for k in cutoffs:
        m = F.least(F.lit(k), F.col("_rel"))
        cols.append(F.struct(F.lit(k).alias("k"), (F.col(f"_h{k}") / F.col("_rel")).alias("recall"),
                             (F.col(f"_d{k}") / F.element_at(ideal, m.cast("int"))).alias("ndcg")))
    exploded = per_user.select(F.inline(F.array(*cols)))
    out = exploded.groupBy("k").agg(F.count(F.lit(1)).alias("users"), F.avg("recall").alias("recall_at_k"),
                                    F.avg("ndcg").alias("ndcg_at_k"))
    ks = split.sparkSession.createDataFrame([(k,) for k in cutoffs], "k int")
    return ks.join(out, "k", "left").select(
        "k", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "recall_at_k", "ndcg_at_k")


@dataclass
class FactorModel:
    global_mean: float
    user_factors: DataFrame
    item_factors: DataFrame
    predictions: DataFrame


def factorize_ratings(split: DataFrame, rank: int = 128, reg: float = 0.5, bias_reg: float = 5.0,
                      max_iter: int = 10, seed: int = 42, user_col: str = "user_id",
                      item_col: str = "parent_asin", split_col: str = "split") -> FactorModel:
    """Biased matrix factorisation: global mean, regularised user and item biases, and factors of
    dimension ``rank`` fitted to the remaining residuals by alternating least squares.

    Learns from train rows only and predicts valid rows whose user and product both occur in
    train, clipped to [1, 5].
    """
    train = split.filter(F.col(split_col) == "train")
    mu = float(train.agg(F.avg("rating")).first()[0])

    def per_key(rows: DataFrame, key: str, bias: str, idx: str, rest: Column) -> DataFrame:
        """One row per key: its code, its bias and its number of rows."""
        biases = rows.groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + F.lit(bias_reg))).alias(bias))
        return materialize(dense_index(rows, key, idx, rows_col="_n").join(biases, key))

    items = per_key(train, item_col, "item_bias", "_i", F.col("rating") - F.lit(mu))
    with_item = join_per_key(train, items, item_col, "_n")
    users = per_key(with_item, user_col, "user_bias", "_u", F.col("rating") - F.lit(mu) - F.col("item_bias"))
    resid = join_per_key(with_item, users, user_col, "_n").select(
        F.col("_u").alias("user"), F.col("_i").alias("item"),
        (F.col("rating") - F.lit(mu) - F.col("user_bias") - F.col("item_bias")).alias("r"))
    user_vectors, item_vectors = fit_factors(resid, rank, reg, max_iter, seed)
    valid = join_per_key(split.filter(F.col(split_col) == "valid"), items, item_col, "_n")
    valid = join_per_key(valid, users, user_col, "_n").filter("_u is not null and _i is not null")
    scored = (valid.select("review_id", "_u", "_i", (F.lit(mu) + F.col("user_bias") + F.col("item_bias")).alias("_base"))
              .join(user_vectors.select(F.col("id").alias("_u"), F.col("features").alias("_p")), "_u")
              .join(item_vectors.select(F.col("id").alias("_i"), F.col("features").alias("_q")), "_i"))
    product = F.aggregate(F.zip_with("_p", "_q", lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, x: total + x)
    preds = scored.select("review_id", F.least(F.greatest(F.col("_base") + product, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
    uf = (user_vectors.withColumnRenamed("id", "_u").join(users, "_u")
          .select(user_col, "user_bias", "features"))
    itf = (item_vectors.withColumnRenamed("id", "_i").join(items, "_i")
           .select(item_col, "item_bias", "features"))
    return FactorModel(mu, uf, itf, preds)


def item_mean_rmse(split: DataFrame, predictions: DataFrame, item_col: str = "parent_asin",
                   split_col: str = "split") -> DataFrame:
    """RMSE of ``predictions`` and of each product's mean train rating on the same valid rows."""
    means = split.filter(F.col(split_col) == "train").groupBy(item_col).agg(F.avg("rating").alias("_m"))
    rows = (split.filter(F.col(split_col) == "valid").join(predictions, "review_id")
            .join(means, item_col))
    return rows.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("model_rmse"),
                    F.sqrt(F.avg((F.col("_m") - F.col("rating")) ** 2)).alias("item_mean_rmse"),
                    F.count(F.lit(1)).alias("rows"))
