"""Row cleaning: deduplication, missing values, rating and text-length filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import clean_text, code_points

PAIR = ("user_id", "parent_asin")


def dedup_interactions(
    df: DataFrame, keys: Sequence[str] = PAIR, order_col: str = "review_id"
) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of each key pair; null keys form groups.

    The first row wins even when a later row of the pair is better: dedup runs before the
    missing-value and text filters. Narrow numeric inputs are reduced with a hash aggregate
    (map-side combine, no sort); wide rows use a per-pair ``row_number``, which Spark turns
    into a partial per-group limit ahead of the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    fixed_width = all(
        df.schema[c].dataType.typeName() in ("long", "integer", "double", "float", "boolean",
                                             "short", "byte", "date", "timestamp")
        for c in others
    )
    if fixed_width:
        firsts = df.groupBy(*keys).agg(
            F.min(order_col).alias(order_col),
            *[F.min_by(c, order_col).alias(c) for c in others],
        )
        return firsts.select(*df.columns)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def handle_missing(
    df: DataFrame,
    required: Sequence[str] = ("user_id", "parent_asin", "rating"),
    fill_empty: Sequence[str] = ("text", "title"),
) -> DataFrame:
    """Drop rows with a null (or NaN rating) required field; fill null text columns with ''."""
    out = df
    if "rating" in df.columns:
        out = out.withColumn("rating", nan_to_null(F.col("rating")))
    cond = F.lit(True)
    for c in required:
        if c in out.columns:
            cond = cond & F.col(c).isNotNull()
    out = out.filter(cond)
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in fill_empty if c in out.columns}
    return out.withColumns(fills) if fills else out


def filter_rating(df: DataFrame, min_rating: float = 1.0, max_rating: float = 5.0,
                  rating_col: str = "rating") -> DataFrame:
    """Keep ``min_rating <= rating <= max_rating``; null and NaN ratings are dropped.

    Spark orders NaN above every number, so the plain range test already rejects NaN and
    stays a comparison that Parquet scans can use to skip row groups.
    """
    return df.filter(F.col(rating_col).cast("double").between(float(min_rating), float(max_rating)))


def add_clean_text(df: DataFrame, cfg=None, text_col: str = "text",
                   title_col: str = "title") -> DataFrame:
    """Add ``text_clean`` and, when a title exists, ``title_clean`` (cleaned once, reused)."""
    return df.withColumns(clean_text_columns(df, cfg, text_col, title_col))


def clean_text_columns(df: DataFrame, cfg=None, text_col: str = "text", title_col: str = "title") -> dict[str, Column]:
    """The columns that ``add_clean_text`` adds."""
    from reviewprep.config import PrepConfig
    from reviewprep.functions.text import clean_text_from_config

    cfg = cfg or PrepConfig()
    cols = {"text_clean": clean_text_from_config(F.col(text_col), cfg)}
    if title_col in df.columns:
        cols["title_clean"] = clean_text_from_config(F.col(title_col), cfg)
    return cols


def filter_text_length(df: DataFrame, min_length: int = 10, max_length: int = 2000,
                       cfg=None) -> DataFrame:
    """Clean text and title, then keep rows whose cleaned text has ``min..max`` code points."""
    if "text_clean" in df.columns:
        out = df
    else:
        # As generated columns they are computed once; a filter on plain ones is pushed below the
        # projection, which runs the cleaning chain twice.
        cleaned = clean_text_columns(df, cfg)
        out = df.select("*", F.inline(F.array(F.struct(*[value.alias(c) for c, value in cleaned.items()]))))
    return out.filter(code_points(F.col("text_clean")).between(min_length, max_length))


__all__ = [
    "dedup_interactions", "handle_missing", "filter_rating", "add_clean_text",
    "filter_text_length", "clean_text",
]
