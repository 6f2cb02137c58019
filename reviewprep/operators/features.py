"""Feature columns: time, text, title, per-user and per-item statistics, product metadata.

Group statistics are computed with ``groupBy().agg`` (partial aggregation; a product holding a
third of all rows is still combined map-side) and joined back with ``join_per_key``, which
broadcasts the entries of hot keys and spreads their rows; never with a window, which would
put every row of a popular product into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.functions.numeric import round_even
from reviewprep.functions.text import clean_text_from_config, code_points, word_count
from reviewprep.functions.time import calendar_columns, epoch_ms
from reviewprep.operators.joins import join_per_key
from reviewprep.session import ROW, write_addressed_table

META_COLUMNS = ("main_category", "average_rating", "rating_number")


def epoch_to_datetime(df: DataFrame, time_col: str = "timestamp", unit: str = "ms",
                      out: str = "datetime") -> DataFrame:
    """Add ``datetime``: the UTC instant of the epoch value; null when invalid or out of range."""
    return df.withColumn(out, F.timestamp_millis(epoch_ms(F.col(time_col), unit)))


def calendar_features(df: DataFrame, time_col: str = "timestamp", unit: str = "ms") -> DataFrame:
    """Add year, month, day_of_week (Monday 0), hour and is_weekend, all in UTC."""
    return df.withColumns(calendar_columns(epoch_ms(F.col(time_col), unit)))


def days_since_start(df: DataFrame, time_col: str = "timestamp", unit: str = "ms",
                     out: str = "days_since_start") -> DataFrame:
    """Whole 24-hour periods since the table's earliest valid event time.

    The earliest time is one scalar, computed by a global aggregate and used as a literal.
    """
    ms = epoch_ms(F.col(time_col), unit)
    start = df.agg(F.min(ms)).first()[0]
    if start is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    return df.withColumn(out, F.floor((ms - F.lit(int(start))) / F.lit(86_400_000)).cast("bigint"))


def temporal_features(df: DataFrame, time_col: str = "timestamp", unit: str = "ms") -> DataFrame:
    """datetime, calendar columns and days_since_start; unchanged when there is no time column."""
    if time_col not in df.columns:
        return df
    out = epoch_to_datetime(df, time_col, unit)
    out = calendar_features(out, time_col, unit)
    return days_since_start(out, time_col, unit)


def text_features(df: DataFrame, text_col: str = "text", cfg: PrepConfig | None = None) -> DataFrame:
    """Cleaned length and word count; raw '!' and '?' counts and the share of ASCII capitals."""
    cfg = cfg or PrepConfig()
    out = df if "text_clean" in df.columns else df.withColumn(
        "text_clean", clean_text_from_config(F.col(text_col), cfg))
    raw = F.col(text_col)
    return out.withColumns({
        "text_length": code_points(F.col("text_clean")),
        "word_count": word_count(F.col("text_clean")),
        "exclamation_count": F.regexp_count(raw, F.lit("!")),
        "question_count": F.regexp_count(raw, F.lit(r"\?")),
        "caps_ratio": F.regexp_count(raw, F.lit("[A-Z]")).cast("double")
        / F.greatest(F.length(raw), F.lit(1)),
    })


def title_features(df: DataFrame, title_col: str = "title", cfg: PrepConfig | None = None) -> DataFrame:
    """title_clean, title_length and title_word_count, when the table has a title."""
    if title_col not in df.columns:
        return df
    cfg = cfg or PrepConfig()
    out = df if "title_clean" in df.columns else df.withColumn(
        "title_clean", clean_text_from_config(F.col(title_col), cfg))
    return out.withColumns({
        "title_length": code_points(F.col("title_clean")),
        "title_word_count": word_count(F.col("title_clean")),
    })


def group_stats(df: DataFrame, key: str, prefix: str, with_text: bool = True,
                rows_col: str | None = None) -> DataFrame:
    """Per-key rating count, mean, sample std, min, max (and text-length and word-count mean
    and std when present), rounded to 3 decimals half to even; ``rows_col`` adds the row count."""
    r = F.col("rating")
    aggs = [F.count(F.lit(1)).alias(rows_col)] if rows_col else []
    aggs += [
        F.count(r).alias(f"{prefix}_rating_count"),
        round_even(F.avg(r)).alias(f"{prefix}_rating_mean"),
        round_even(F.stddev_samp(r)).alias(f"{prefix}_rating_std"),
        round_even(F.min(r)).alias(f"{prefix}_rating_min"),
        round_even(F.max(r)).alias(f"{prefix}_rating_max"),
    ]
    if with_text:
        for c in ("text_length", "word_count"):
            if c in df.columns:
                aggs += [round_even(F.avg(c)).alias(f"{prefix}_{c}_mean"),
                         round_even(F.stddev_samp(c)).alias(f"{prefix}_{c}_std")]
    return df.groupBy(key).agg(*aggs)


def user_stats(df: DataFrame, user_col: str = "user_id", with_text: bool = True) -> DataFrame:
    return group_stats(df, user_col, "user", with_text)


def item_stats(df: DataFrame, item_col: str = "parent_asin", with_text: bool = True) -> DataFrame:
    return group_stats(df, item_col, "item", with_text)


def attach_stats(df: DataFrame, stats_of: DataFrame, key: str, prefix: str, with_text: bool = True) -> DataFrame:
    """Attach per-key statistics of ``stats_of`` to every row of ``df`` with that key; hot
    keys are split off so no task receives all rows of one key."""
    stats = group_stats(stats_of, key, prefix, with_text, rows_col="_rows")
    return join_per_key(df, stats, key, "_rows")


def user_features(df: DataFrame, user_col: str = "user_id", with_text: bool = True) -> DataFrame:
    """Attach each user's statistics (own row included) to every row of that user."""
    return attach_stats(df, df, user_col, "user", with_text)


def item_features(df: DataFrame, item_col: str = "parent_asin", with_text: bool = True) -> DataFrame:
    return attach_stats(df, df, item_col, "item", with_text)


def attach_item_metadata(df: DataFrame, meta: DataFrame, item_col: str = "parent_asin",
                         columns=META_COLUMNS) -> DataFrame:
    """Left-join product metadata. It is not deduplicated: m matching records give m rows."""
    cols = [c for c in columns if c in meta.columns]
    right = meta.select(item_col, *cols)
    return df.join(right, item_col, "left")


def engineer_features(df: DataFrame, meta: DataFrame | None = None,
                      cfg: PrepConfig | None = None) -> DataFrame:
    """Time, text, title, user, item and metadata features, in that column order.

    Statistics cover the whole input, each row's own label included; use
    ``train_only_user_stats`` for statistics that do not leak labels into evaluation rows.
    """
    cfg = cfg or PrepConfig()
    out = temporal_features(df, "timestamp", cfg.time_unit)
    out = text_features(out, "text", cfg)
    out = title_features(out, "title", cfg)
    # Texts are cleaned once and stored. All joins by user or product run on narrow rows, which then join the texts once.
    out = write_addressed_table(out, "row_features")
    measures = out.select(ROW, "user_id", "parent_asin", "rating", "text_length", "word_count")
    keyed = attach_stats(measures, measures, "user_id", "user")
    keyed = attach_stats(keyed, measures, "parent_asin", "item")
    if meta is not None:
        keyed = attach_item_metadata(keyed, meta)
    first = [c for c in df.columns]
    texts = [c for c in out.columns if c not in first and c != ROW]
    rest = [c for c in keyed.columns if c not in measures.columns]
    return out.join(keyed.select(ROW, *rest), ROW).select(*first, *texts, *rest)


def train_only_stats(df: DataFrame, split_col: str = "split", key: str = "user_id",
                     prefix: str = "train") -> DataFrame:
    """Per-key rating statistics from train rows only, attached to every row (null without any)."""
    r = F.col("rating")
    stats = (df.filter(F.col(split_col) == "train").groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(r).alias(f"{prefix}_rating_count"),
        round_even(F.avg(r)).alias(f"{prefix}_rating_mean"),
        round_even(F.stddev_samp(r)).alias(f"{prefix}_rating_std")))
    return join_per_key(df, stats, key, "_rows")
