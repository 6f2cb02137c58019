"""Combine full reviews and ready-made dense sets into one capped, indexed interaction table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.numeric import parse_double, parse_long
from reviewprep.operators.ranking import attach_dense_index
from reviewprep.operators.reports import (category_counts, dataset_summary, degree_stats,
                                          rating_distribution)
from reviewprep.operators.sampling import sample_per_group
from reviewprep.session import ROW, is_outside, small_values, write_addressed_table
from reviewprep.sources.conform import coerce_verified
from reviewprep.sources.sinks import read_partitioned, write_id_mappings, write_interactions, write_table

OUTPUT_COLUMNS = ("category", "user_id", "parent_asin", "rating", "timestamp", "title", "text",
                  "verified_purchase", "user_idx", "item_idx")


class NoSourceRowsError(RuntimeError):
    pass


@dataclass
class TrainingData:
    data: DataFrame
    user_map: DataFrame
    item_map: DataFrame
    summary: DataFrame
    category_rows: DataFrame
    rating_counts: DataFrame
    degrees: DataFrame
    paths: dict


def combine_sources(reviews: DataFrame, kcore: DataFrame) -> DataFrame:
    """Full-review rows of categories without a dense set, plus every dense-set row, typed alike."""
    dense = small_values(kcore, "category")
    full = reviews.filter(is_outside(F.col("category"), dense))
    left = full.select(
        "category", "user_id", "parent_asin", parse_double(F.col("rating"), reviews.schema["rating"].dataType).alias("rating"),
        parse_long(F.col("timestamp"), reviews.schema["timestamp"].dataType).alias("timestamp"),
        "title", "text", "verified_purchase", F.col("review_id").cast("bigint"),
        F.lit(None).cast("string").alias("split"))
    left = coerce_verified(left)
    right = kcore.select(
        "category", "user_id", "parent_asin", parse_double(F.col("rating")).alias("rating"),
        parse_long(F.col("timestamp")).alias("timestamp"), F.lit("").alias("title"),
        F.lit("").alias("text"), F.lit(False).alias("verified_purchase"),
        F.lit(None).cast("bigint").alias("review_id"), F.col("split"))
    return left.unionByName(right)


def index_keys(stored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Number the users and products of an addressed table; returns (rows, user codes, item codes).

    The codes are joined to the keys alone. Titles and texts take part only in the join that brings both codes back.
    """
    keys, user_map = attach_dense_index(stored.select(ROW, "user_id", "parent_asin"), "user_id", "user_idx")
    keys, item_map = attach_dense_index(keys, "parent_asin", "item_idx")
    return stored.join(keys.select(ROW, "user_idx", "item_idx"), ROW).select(*OUTPUT_COLUMNS), user_map, item_map


def prepare_training_data(reviews: DataFrame, kcore: DataFrame, output_dir: str,
                          max_per_category: int | None = 100_000, seed: int = 42) -> TrainingData:
    """Cap each category, index users and items densely, and write rows, mappings and stats."""
    rows = combine_sources(reviews, kcore)
    if rows.isEmpty():
        raise NoSourceRowsError("no source rows: neither reviews nor dense sets hold data")
    identity = ["review_id", "split", "user_id", "parent_asin", "rating", "timestamp", "title", "text",
                "verified_purchase"]
    capped = write_addressed_table(sample_per_group(rows, max_per_category, ["category"], identity, seed),
                                   "capped_interactions")
    out, user_map, item_map = index_keys(capped)
    base = output_dir.rstrip("/")
    paths = {"interactions": write_interactions(out, f"{base}/interactions")}
    paths.update(write_id_mappings(user_map.withColumnRenamed("user_id", "key").withColumnRenamed("user_idx", "idx"),
                                   item_map.withColumnRenamed("parent_asin", "key").withColumnRenamed("item_idx", "idx"),
                                   f"{base}/mappings"))
    spark = reviews.sparkSession
    data = read_partitioned(spark, paths["interactions"], out)
    reports = {"summary": dataset_summary(capped.drop("text")), "category_counts": category_counts(capped),
               "rating_distribution": rating_distribution(capped), "degree_stats": degree_stats(capped)}
    for name, report in reports.items():
        paths[name] = write_table(report, f"{base}/reports/{name}")
    return TrainingData(data, user_map, item_map, *[spark.read.parquet(paths[name]) for name in reports], paths)
