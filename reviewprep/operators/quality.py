"""Data-quality checks: required columns, rating range, empty text and duplicate pairs.

All value checks of a table are one aggregation, grouped by category when asked; the report is
unpivoted to one row per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import is_blank

REVIEW_COLUMNS = ("user_id", "parent_asin", "rating", "title", "text", "timestamp")
META_COLUMNS = ("parent_asin", "main_category", "title", "average_rating", "rating_number")
EMPTY_TEXT_LIMIT = 0.10


def required_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """A table with a ``rating`` column follows the review rule, any other the metadata rule."""
    return REVIEW_COLUMNS if "rating" in columns else META_COLUMNS


def missing_columns(columns: Sequence[str], required: Sequence[str] | None = None) -> list[str]:
    req = required_columns(columns) if required is None else required
    return [c for c in req if c not in set(columns)]


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the columns ``df`` lacks."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def check_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, missing_column); schemas only, no data is read."""
    rows = [(name, c) for name, df in tables.items() for c in missing_columns(df.columns)]
    return spark.createDataFrame(rows, "table string, missing_column string")


def _invalid_rating(c) -> F.Column:
    r = nan_to_null(c)
    return r.isNotNull() & ((r < 1.0) | (r > 5.0))


def quality_counts(df: DataFrame, group_cols: Sequence[str] = ("category",)) -> DataFrame:
    """rows, invalid_ratings, empty_texts and duplicates (rows minus distinct pairs, null equal
    to null) per group, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if "rating" in df.columns:
        aggs.append(F.count_if(_invalid_rating(F.col("rating"))).alias("invalid_ratings"))
    if "text" in df.columns:
        aggs.append(F.count_if(is_blank(F.col("text"))).alias("empty_texts"))
    has_pair = "user_id" in df.columns and "parent_asin" in df.columns
    if has_pair:
        aggs.append(F.count_distinct(F.struct("user_id", "parent_asin")).alias("_pairs"))
    out = df.groupBy(*group_cols).agg(*aggs)
    if has_pair:
        out = out.withColumn("duplicates", F.col("rows") - F.col("_pairs")).drop("_pairs")
    return out


def check_rating_range(df: DataFrame, group_cols: Sequence[str] = ("category",)) -> DataFrame:
    q = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_invalid_rating(F.col("rating"))).alias("invalid_ratings"))
    return q.withColumn("passed", F.col("invalid_ratings") == 0)


def check_empty_text(df: DataFrame, group_cols: Sequence[str] = ("category",),
                     limit: float = EMPTY_TEXT_LIMIT) -> DataFrame:
    q = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_blank(F.col("text"))).alias("empty_texts"))
    share = F.col("empty_texts") / F.col("rows")
    return q.withColumn("empty_share", share).withColumn("passed", ~(share > F.lit(limit)))


def check_duplicates(df: DataFrame, group_cols: Sequence[str] = ("category",)) -> DataFrame:
    q = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("user_id", "parent_asin")).alias("_pairs"))
    return (q.withColumn("duplicates", F.col("rows") - F.col("_pairs")).drop("_pairs")
            .withColumn("passed", F.col("duplicates") == 0))


def validate_table(df: DataFrame, group_cols: Sequence[str] = ("category",),
                   limit: float = EMPTY_TEXT_LIMIT) -> DataFrame:
    """Four checks per group, one row each: (check, violations, passed, message)."""
    missing = missing_columns(df.columns, REVIEW_COLUMNS)
    q = quality_counts(df, group_cols)
    for c in ("invalid_ratings", "empty_texts", "duplicates"):
        if c not in q.columns:
            q = q.withColumn(c, F.lit(0).cast("bigint"))
    checks = F.array(
        F.struct(F.lit("columns").alias("check"), F.lit(len(missing)).cast("bigint").alias("violations"),
                 F.lit(not missing).alias("passed"),
                 F.lit(f"missing columns: {', '.join(missing)}" if missing else None).cast("string").alias("message")),
        F.struct(F.lit("rating_range").alias("check"), F.col("invalid_ratings").alias("violations"),
                 (F.col("invalid_ratings") == 0).alias("passed"),
                 F.when(F.col("invalid_ratings") > 0, F.format_string(
                     "%d ratings outside 1 to 5", F.col("invalid_ratings"))).alias("message")),
        F.struct(F.lit("empty_text").alias("check"), F.col("empty_texts").alias("violations"),
                 (~(F.col("empty_texts") / F.col("rows") > F.lit(limit))).alias("passed"),
                 F.when(F.col("empty_texts") / F.col("rows") > F.lit(limit), F.format_string(
                     "%.1f%% of texts are empty", F.col("empty_texts") * 100.0 / F.col("rows"))).alias("message")),
        F.struct(F.lit("duplicates").alias("check"), F.col("duplicates").alias("violations"),
                 (F.col("duplicates") == 0).alias("passed"),
                 F.when(F.col("duplicates") > 0, F.format_string(
                     "%d repeated user-product pairs", F.col("duplicates"))).alias("message")),
    )
    return q.select(*group_cols, F.inline(checks))


def is_valid(report: DataFrame, group_cols: Sequence[str] = ("category",)) -> DataFrame:
    """Per group: valid when every check passed."""
    return report.groupBy(*group_cols).agg(F.bool_and("passed").alias("valid"))
