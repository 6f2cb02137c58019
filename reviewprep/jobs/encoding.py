"""Dense-id jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.jobs._common import default_kcore, kcore_rounds_sql, reviews, table
from reviewprep.operators.joins import join_per_key
from reviewprep.operators.ranking import decode_index, dense_index
from reviewprep.plans import preprocess
from reviewprep.session import work_path
from reviewprep.sources import sinks


def id_mappings(spark, data_dir):
    """User and product dictionaries (key, idx), written as two tables and read back."""
    r = reviews(spark, data_dir).select("user_id", "parent_asin")
    users = dense_index(r, "user_id", "idx").withColumnRenamed("user_id", "key")
    items = dense_index(r, "parent_asin", "idx").withColumnRenamed("parent_asin", "key")
    paths = sinks.write_id_mappings(users, items, work_path(spark, "id_mappings"))
    back_u = spark.read.parquet(paths["user"]).select(F.lit("user").alias("kind"), "key", "idx")
    back_i = spark.read.parquet(paths["item"]).select(F.lit("item").alias("kind"), "key", "idx")
    return back_u.unionByName(back_i)


KEY_DICTIONARIES_SQL = """
SELECT 'user' AS kind, user_id AS key, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'item', parent_asin, row_number() OVER (ORDER BY parent_asin) - 1
FROM (SELECT DISTINCT parent_asin FROM reviews WHERE parent_asin IS NOT NULL)"""


def encode_ids(spark, data_dir):
    """Dense user and product codes on the default k-core rows."""
    coded, _, _ = preprocess.encode_ids(default_kcore(spark, data_dir).edges)
    return coded.select("review_id", "user_id", "parent_asin", "user_id_encoded", "item_id_encoded")


KCORE_CODES_SQL = kcore_rounds_sql(10) + """
SELECT review_id, user_id, parent_asin,
  dense_rank() OVER (ORDER BY user_id) - 1 AS user_id_encoded,
  dense_rank() OVER (ORDER BY parent_asin) - 1 AS item_id_encoded
FROM k10"""


def encode_category(spark, data_dir):
    """Dense codes of store category labels, null coded as 'Unknown'."""
    meta = table(spark, data_dir, "item_meta").select("main_category")
    label = F.coalesce(F.col("main_category"), F.lit("Unknown"))
    counts = meta.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    codes = dense_index(counts, "label", "category_encoded")
    return counts.join(codes, "label").select("label", "category_encoded", "rows")


CATEGORY_CODES_SQL = """SELECT label, row_number() OVER (ORDER BY label) - 1 AS category_encoded, rows
FROM (SELECT coalesce(main_category, 'Unknown') AS label, count(*) AS rows FROM item_meta GROUP BY 1)"""


def apply_id_mappings(spark, data_dir):
    """Dense indexes from full reviews looked up for the ready-made interaction rows."""
    r = reviews(spark, data_dir).select("user_id", "parent_asin")
    users = dense_index(r, "user_id", "user_idx", rows_col="_rows")
    items = dense_index(r, "parent_asin", "item_idx", rows_col="_rows")
    k = table(spark, data_dir, "kcore_splits").select("user_id", "parent_asin", "category", "split")
    # Review counts stand in for the row counts of the looked-up table when picking hot keys.
    out = join_per_key(join_per_key(k, users, "user_id", "_rows"), items, "parent_asin", "_rows")
    return out.select("user_id", "parent_asin", "category", "split", "user_idx", "item_idx")


DENSE_ROWS_INDEXED_SQL = """WITH users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)),
items AS (
  SELECT parent_asin, row_number() OVER (ORDER BY parent_asin) - 1 AS item_idx
  FROM (SELECT DISTINCT parent_asin FROM reviews WHERE parent_asin IS NOT NULL))
SELECT k.user_id, k.parent_asin, k.category, k.split, u.user_idx, i.item_idx
FROM kcore_splits k LEFT JOIN users u ON k.user_id = u.user_id LEFT JOIN items i ON k.parent_asin = i.parent_asin"""


def decode_ids(spark, data_dir):
    """Dense codes of the ready-made interaction rows decoded back to keys.

    The user and product dictionaries are built from full reviews and saved as two tables;
    the ready-made rows are encoded through them and then decoded through the saved tables,
    as model output (codes) is turned back into user and product keys. A decoded key equals
    the row's own key when the key is in the dictionary and is null when it is not.
    """
    r = reviews(spark, data_dir).select("user_id", "parent_asin")
    users = dense_index(r, "user_id", "idx").withColumnRenamed("user_id", "key")
    items = dense_index(r, "parent_asin", "idx").withColumnRenamed("parent_asin", "key")
    paths = sinks.write_id_mappings(users, items, work_path(spark, "id_mappings"))
    user_map = spark.read.parquet(paths["user"])
    item_map = spark.read.parquet(paths["item"])
    rows = table(spark, data_dir, "kcore_splits").select("user_id", "parent_asin", "category", "split")
    coded = (rows.join(user_map.select(F.col("key").alias("user_id"), F.col("idx").alias("user_idx")),
                       "user_id", "left")
             .join(item_map.select(F.col("key").alias("parent_asin"), F.col("idx").alias("item_idx")),
                   "parent_asin", "left")
             .select("category", "split", "user_idx", "item_idx"))
    decoded = decode_index(coded, user_map, "user_idx", "user_id")
    decoded = decode_index(decoded, item_map, "item_idx", "parent_asin")
    return decoded.select("category", "split", "user_idx", "item_idx", "user_id", "parent_asin")


DECODED_CODES_SQL = """WITH users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL)),
items AS (
  SELECT parent_asin, row_number() OVER (ORDER BY parent_asin) - 1 AS item_idx
  FROM (SELECT DISTINCT parent_asin FROM reviews WHERE parent_asin IS NOT NULL))
SELECT k.category, k.split, u.user_idx, i.item_idx, u.user_id, i.parent_asin
FROM kcore_splits k LEFT JOIN users u ON k.user_id = u.user_id LEFT JOIN items i ON k.parent_asin = i.parent_asin"""
