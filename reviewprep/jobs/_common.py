"""Shared readers and row preparations of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewprep.config import PrepConfig
from reviewprep.operators import cleaning, kcore as kc
from reviewprep.sources import readers

CFG = PrepConfig()
REVIEW_COLUMNS = ("review_id", "user_id", "parent_asin", "asin", "category", "rating", "title", "text",
                  "images", "timestamp", "helpful_vote", "verified_purchase", "ingested_at")
STAT_COLUMNS = ("count", "mean", "std", "min", "max")
TABLES = ("reviews", "review_json", "item_meta", "kcore_splits", "category_catalog")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, "reviews")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return readers.read_table(spark, data_dir, name)


def unique_reviews(df: DataFrame, *cols: str) -> DataFrame:
    """One row per review_id: re-sent copies are identical, so any copy will do."""
    d = df.select(*cols) if cols else df
    return d.dropDuplicates(["review_id"])


def complete(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with a user, a product and a non-NaN rating."""
    return cleaning.handle_missing(df.select(*cols), fill_empty=())


def kcore_edges(df: DataFrame, extra=()) -> DataFrame:
    """First row per pair, complete rows only, ratings within range: the k-core input."""
    d = cleaning.dedup_interactions(df.select("review_id", "user_id", "parent_asin", "rating", *extra))
    d = cleaning.handle_missing(d, fill_empty=())
    return cleaning.filter_rating(d, CFG.min_rating, CFG.max_rating)


def default_kcore(spark: SparkSession, data_dir: str) -> kc.KCoreResult:
    return kc.kcore(kcore_edges(reviews(spark, data_dir)), CFG.min_user_interactions,
                    CFG.min_item_interactions, CFG.kcore_max_rounds)


# SQL fragments shared by the DuckDB statements that state each job's result.
VALID_RATING_SQL = "rating IS NOT NULL AND NOT isnan(rating)"
FIRST_ROWS_SQL = """
first_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY review_id) AS _rn
    FROM reviews) WHERE _rn = 1)"""
EPOCH_MS_SQL = ("CASE WHEN \"timestamp\" BETWEEN -62135596800000 AND 253402300799999 "
                "THEN \"timestamp\" END")
ROUND3 = "round_even(({x}) * 1000, 0) / 1000"


def round3(x: str) -> str:
    return ROUND3.format(x=x)


def kcore_rounds_sql(rounds: int, partition: str = "") -> str:
    """CTEs ``k0`` .. ``k{rounds}``: the k-core input, then each unrolled round.

    Rounds past the fixpoint change nothing, so ``k10`` equals the capped loop's result.
    """
    by = f"{partition}, " if partition else ""
    parts = [FIRST_ROWS_SQL.strip(),
             f"k0 AS (SELECT * FROM first_rows WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL "
             f"AND {VALID_RATING_SQL} AND rating BETWEEN 1.0 AND 5.0)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"u{i} AS (SELECT k{i-1}.* FROM k{i-1} JOIN (SELECT {by}user_id FROM k{i-1} "
            f"GROUP BY ALL HAVING count(*) >= 5) g USING ({by}user_id))")
        parts.append(
            f"k{i} AS (SELECT u{i}.* FROM u{i} JOIN (SELECT {by}parent_asin FROM u{i} "
            f"GROUP BY ALL HAVING count(*) >= 5) g USING ({by}parent_asin))")
    return "WITH " + ",\n".join(parts)
