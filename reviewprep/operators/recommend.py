"""The best unseen products for every user: popularity, moved by taste.

The score of a product is the natural logarithm of its number of interactions plus ``taste`` times the cosine of
two vectors. A product's vector sums one random sign pattern for each of its users, so products with shared
users point the same way; a user's vector sums those of the products they know. All vectors hold
integers, so sums don't depend on the order of rows and reruns give the same scores.

A cosine lies between -1 and 1. So a product whose popularity is more than twice ``taste`` below that of a user's
last place can't enter the list, and the search reads only the part of the popularity ranking above that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.operators.evaluation import popularity_ranking
from reviewprep.operators.joins import join_per_key
from reviewprep.operators.ranking import global_rank
from reviewprep.session import write_temp_table

DIMENSIONS = 64
LENGTH = 1000
PRODUCTS_PER_BLOCK, USERS_PER_GROUP = 1024, 8192
USERS_AT_ONCE = 1024


def _direction(sums: str) -> Column:
    """The vector in column ``sums`` scaled to about ``LENGTH`` and rounded; a zero vector stays."""
    norm = F.sqrt(F.aggregate(sums, F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return F.transform(sums, lambda x: F.when(norm > 0, F.round(x * LENGTH / norm)).otherwise(0).cast("int"))


def product_vectors(train: DataFrame, user_col: str, item_col: str, seed: int) -> DataFrame:
    """(item, n, vector) for each product of ``train``."""
    rows = train.select(item_col, F.xxhash64(F.lit(seed), user_col).alias("_signs"))
    ones = [F.sum(F.getbit("_signs", F.lit(k)).cast("long")) for k in range(DIMENSIONS)]
    n = F.count(F.lit(1))
    sums = rows.groupBy(item_col).agg(n.alias("n"), F.array(*[2 * s - n for s in ones]).alias("_sums"))
    return sums.select(item_col, "n", _direction("_sums").alias("vector"))


def user_vectors(train: DataFrame, products: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """(user, known, vector) for each user of ``train``; ``known`` counts their rows."""
    rows = join_per_key(train.select(user_col, item_col), products.select(item_col, "n", "vector"), item_col, "n")
    sums = F.array(*[F.sum(F.col("vector")[k].cast("long")) for k in range(DIMENSIONS)])
    return (rows.groupBy(user_col).agg(F.count(F.lit(1)).alias("known"), sums.alias("_sums"))
            .select(user_col, "known", _direction("_sums").alias("vector")))


def products_in_reach(sizes: np.ndarray, products: np.ndarray, depth: np.ndarray, taste: float) -> np.ndarray:
    """How many of the most popular products can be among the ``depth`` best of a user.

    ``products`` counts the products for each number of interactions in ``sizes``, largest first.
    """
    ranked = np.cumsum(products)
    last = sizes[np.minimum(np.searchsorted(ranked, depth), len(sizes) - 1)]
    least = last * np.exp(-2 * taste) * (1 - 1e-9)
    return ranked[np.searchsorted(-sizes, -least, side="right") - 1]


def recommend(train: DataFrame, depth: int = 100, taste: float = 0.5, seed: int = 42, user_col: str = "user_id",
              item_col: str = "parent_asin") -> DataFrame:
    """(user, rank, item, score): for each user of ``train`` the ``depth`` best products without a row of theirs.

    Ties go to the smaller product key. Rows without user or product are left out. A user who knows ``k``
    products is searched for ``depth + k``, so that enough remain once the known ones are taken out by a join;
    no task holds all users, all products or the whole history of a user.
    """
    spark = train.sparkSession
    train = write_temp_table(train.select(user_col, item_col).dropna(), "train-pairs")
    products = write_temp_table(global_rank(product_vectors(train, user_col, item_col, seed),
                                            [F.desc("n"), F.asc(item_col)], "position"), "product-vectors")
    # n different sizes need at least n * (n + 1) / 2 rows, so this table is small for any number of products.
    sizes = products.groupBy("n").agg(F.count(F.lit(1)).alias("products")).orderBy(F.desc("n")).toPandas()
    sizes, many = sizes["n"].to_numpy(), sizes["products"].to_numpy()

    @F.pandas_udf("long")
    def last_block(wanted: pd.Series) -> pd.Series:
        return pd.Series((products_in_reach(sizes, many, wanted.to_numpy(), taste) - 1) // PRODUCTS_PER_BLOCK)

    users = user_vectors(train, products, user_col, item_col).withColumn("wanted", F.col("known") + depth)
    users = write_temp_table(users.withColumn("last", last_block("wanted")), "user-vectors")
    furthest = users.agg(F.count(F.lit(1)).alias("users"), F.max("last").alias("last")).first()
    groups = -(-furthest["users"] // USERS_PER_GROUP) or 1
    asking = users.select(F.col(user_col).alias("user"), "wanted", "vector",
                          F.pmod(F.xxhash64(user_col), F.lit(groups)).alias("group"),
                          F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))
    block = F.floor(F.col("position") / PRODUCTS_PER_BLOCK)
    offered = products.select(F.col(item_col).alias("item"), "n", "vector", block.alias("block")).filter(
        F.col("block") <= F.lit(furthest["last"])).withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def best_of_block(asking: pa.Table, offered: pa.Table) -> pa.Table:
        offered, found = offered.sort_by("item"), []
        theirs, theirs_norm = _matrix(offered)
        popularity = np.log(offered["n"].to_numpy())
        for start in range(0, len(asking) if len(offered) else 0, USERS_AT_ONCE):
            part = asking.slice(start, USERS_AT_ONCE)
            own, own_norm = _matrix(part)
            score = popularity + taste * (own @ theirs.T) / (own_norm[:, None] * theirs_norm)
            order = np.argsort(-score, axis=1, kind="stable")
            row, place = np.nonzero(np.arange(len(offered)) < part["wanted"].to_numpy()[:, None])
            chosen = order[row, place]
            found.append(pa.table({"user": part["user"].take(pa.array(row)), "item": offered["item"].take(pa.array(chosen)),
                                   "score": score[row, chosen]}))
        return pa.concat_tables(found) if found else pa.table(
            {"user": asking["user"].slice(0, 0), "item": offered["item"].slice(0, 0), "score": pa.array([], pa.float64())})

    kinds = {f.name: f.dataType.simpleString() for f in train.schema.fields}
    found = asking.groupBy("block", "group").cogroup(offered.groupBy("block", "group")).applyInArrow(
        best_of_block, f"user {kinds[user_col]}, item {kinds[item_col]}, score double")
    known = train.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item")))
    return (found.join(known, ["user", "item"], "left_anti").withColumn("rank", place).filter(F.col("rank") <= depth)
            .select(F.col("user").alias(user_col), "rank", F.col("item").alias(item_col), "score"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``rows`` and their norms (1 for a zero vector). Doubles hold the products of such integers exactly."""
    flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(len(rows), DIMENSIONS)
    norm = np.sqrt((vectors * vectors).sum(axis=1))
    return vectors, np.where(norm > 0, norm, 1)


def recall_of_lists(split: DataFrame, lists: DataFrame, depth: int = 100, user_col: str = "user_id",
                    item_col: str = "parent_asin", split_col: str = "split") -> DataFrame:
    """One row: ``users`` with train and test rows, the mean share of their test products that their own list holds
    (``recall``), and the share that one list of the most frequent train products holds (``popular_recall``)."""
    train = split.filter(F.col(split_col) == "train")
    popular = popularity_ranking(train, depth, item_col).select(item_col, F.lit(1).alias("_popular"))
    tests = split.filter(F.col(split_col) == "test").select(user_col, item_col).distinct()
    tests = tests.join(train.select(user_col), user_col, "left_semi")
    hits = (tests.join(lists.select(user_col, item_col, F.lit(1).alias("_own")), [user_col, item_col], "left")
            .join(F.broadcast(popular), item_col, "left"))
    per_user = hits.groupBy(user_col).agg((F.count("_own") / F.count(F.lit(1))).alias("own"),
                                          (F.count("_popular") / F.count(F.lit(1))).alias("popular"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("own").alias("recall"),
                        F.avg("popular").alias("popular_recall"))
