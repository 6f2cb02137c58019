"""Raw reviews to model-ready rows: validate, deduplicate, clean, k-core, features, encode."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import clean_text_from_config, code_points, word_count
from reviewprep.operators.cleaning import PAIR, add_clean_text, dedup_interactions, filter_rating, handle_missing
from reviewprep.operators.features import (attach_item_metadata, group_stats, temporal_features, text_features,
                                           title_features)
from reviewprep.operators.joins import join_per_key
from reviewprep.operators.kcore import KCoreResult, kcore
from reviewprep.operators.quality import require_columns
from reviewprep.operators.ranking import attach_dense_index, dense_index
from reviewprep.operators.reports import dataset_summary, stage_report
from reviewprep.session import materialize, spread_rows, write_temp_table

PIPELINE_REQUIRED = ("user_id", "parent_asin", "rating", "text", "timestamp")
BROADCAST_LABELS = 1_000_000


@dataclass
class PreprocessResult:
    data: DataFrame
    user_map: DataFrame
    item_map: DataFrame
    category_map: DataFrame | None
    kcore: KCoreResult
    stages: list[tuple[str, int]] = field(default_factory=list)

    def retention(self, spark) -> DataFrame:
        return stage_report(spark, self.stages)

    def summary(self, cfg: PrepConfig | None = None) -> DataFrame:
        return dataset_summary(self.data, cfg)


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def measure_stage(reviews: DataFrame, cfg: PrepConfig, order_col: str = "review_id"):
    """Dedup, missing values and the cleaned-text length filter on narrow rows, materialised once; returns
    (rows with the length and word count of their cleaned text, stage counts).

    Texts are measured while they are scanned, so none is shuffled or stored; ``first_texts`` fetches those of the
    rows that stay. Stage row counts are observed while the table is written, so they cost no extra pass.
    """
    narrow = [order_col, *PAIR, *[c for c in ("rating", "timestamp") if c in reviews.columns]]
    inp, o_in = _observed(spread_rows(reviews.select(*narrow, "text")), "input")
    # A null text counts as an empty one.
    clean = clean_text_from_config(F.coalesce(F.col("text"), F.lit("")), cfg)
    measured = inp.select(*narrow, clean.alias("text_clean")).select(
        *narrow, code_points("text_clean").alias("text_length"), word_count("text_clean").alias("word_count"))
    d, o_dedup = _observed(dedup_interactions(measured, order_col=order_col), "dedup")
    d, o_missing = _observed(handle_missing(d), "missing")
    d = write_temp_table(d, "measured_reviews").filter(
        F.col("text_length").between(cfg.min_text_length, cfg.max_text_length))
    stages = [("input", o_in.get["rows"]), ("dedup", o_dedup.get["rows"]),
              ("missing", o_missing.get["rows"]), ("text_length", d.count())]
    return d, stages


def first_texts(reviews: DataFrame, order_col: str = "review_id") -> DataFrame:
    """The whole first row of each pair. Joined by pair with rows that ``measure_stage`` kept, it is shuffled once."""
    return handle_missing(dedup_interactions(reviews.dropna(subset=list(PAIR)), order_col=order_col))


def retention_by_group(reviews: DataFrame, group_col: str, cfg: PrepConfig, order_col: str = "review_id") -> DataFrame:
    """Rows of each group after every stage and k-core round, with percentages of the group's input and
    previous stage. Pairs, users and products count across groups; a null group is one of its own.

    The stages are flags of the deduplicated rows, so one pass counts them all and no text is shuffled.
    """
    length = code_points(clean_text_from_config("text", cfg))
    judged = spread_rows(reviews).select(order_col, *PAIR, group_col, "rating", length.between(
        cfg.min_text_length, cfg.max_text_length).alias("long_enough"))
    first = write_temp_table(dedup_interactions(judged, order_col=order_col), "first_rows")
    complete = F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull() & nan_to_null(F.col("rating")).isNotNull()
    usable = complete & F.col("long_enough")
    in_range = usable & F.col("rating").between(cfg.min_rating, cfg.max_rating)
    counts = [reviews.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(1).alias("step"), F.lit("input").alias("stage"), group_col, "rows")]
    flags = first.groupBy(group_col).agg(F.count(F.lit(1)).alias("dedup"), F.count_if(complete).alias("missing"),
                                         F.count_if(usable).alias("text_length"), F.count_if(in_range).alias("rating"))
    stages = ["dedup", "missing", "text_length", "rating"]
    counts.append(flags.select(group_col, F.inline(F.array(*[F.struct(
        F.lit(i).alias("step"), F.lit(s).alias("stage"), F.col(s).alias("rows")) for i, s in enumerate(stages, 2)]))))

    def count_round(number: int, edges: DataFrame) -> None:
        if number:
            stages.append(f"kcore_round_{number}")
            counts.append(materialize(edges.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(len(stages) + 1).alias("step"), F.lit(stages[-1]).alias("stage"), group_col, "rows")))

    kcore(first.filter(in_range).select(order_col, *PAIR, group_col), cfg.min_user_interactions,
          cfg.min_item_interactions, cfg.kcore_max_rounds, on_round=count_round)
    # Groups without rows at a stage get a zero for it.
    every = F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.lit(0).cast("long").alias("rows"))
                               for i, s in enumerate(["input", *stages], 1)]))
    counts.append(reviews.select(group_col).distinct().select(group_col, every))
    total = reduce(DataFrame.unionByName, counts).groupBy("step", "stage", group_col).agg(F.sum("rows").alias("rows"))
    w = Window.partitionBy(group_col).orderBy("step")
    before = F.lag("rows").over(w)
    return total.select("step", "stage", group_col, "rows",
                        (100.0 * F.col("rows") / F.first("rows").over(w)).alias("pct_of_input"),
                        F.when(before > 0, 100.0 * F.col("rows") / before).alias("pct_of_previous"))


def encode_ids(df: DataFrame, user_col: str = "user_id", item_col: str = "parent_asin",
               user_out: str = "user_id_encoded", item_out: str = "item_id_encoded"):
    """Dense codes in key order for users and items; returns (rows, user_map, item_map)."""
    out, user_map = attach_dense_index(df, user_col, user_out)
    out, item_map = attach_dense_index(out, item_col, item_out)
    return out, user_map, item_map


def encode_category(df: DataFrame, col: str = "main_category", out: str = "category_encoded",
                    unknown: str = "Unknown"):
    """Dense codes for store categories, null as 'Unknown'; returns (rows, label table)."""
    label = F.coalesce(F.col(col), F.lit(unknown))
    labels = dense_index(df.select(label.alias("label")), "label", out)
    right = labels.withColumnRenamed("label", "_label")
    if labels.count() <= BROADCAST_LABELS:
        right = F.broadcast(right)
    coded = df.withColumn("_label", label).join(right, "_label", "left").drop("_label")
    return coded, labels


def preprocess(reviews: DataFrame, meta: DataFrame | None = None, cfg: PrepConfig | None = None,
               order_col: str = "review_id") -> PreprocessResult:
    """The full pipeline (no split). Raises ``ValueError`` when required columns are missing."""
    # Without a round limit the rows that stay are a true core.
    cfg = cfg or PrepConfig(kcore_max_rounds=None)
    require_columns(reviews, PIPELINE_REQUIRED)
    measures, stages = measure_stage(reviews, cfg, order_col)
    edges = filter_rating(measures.select(order_col, "user_id", "parent_asin", "rating"),
                          cfg.min_rating, cfg.max_rating)
    core = kcore(edges, cfg.min_user_interactions, cfg.min_item_interactions, cfg.kcore_max_rounds)
    stages.append(("rating", core.input_rows))
    stages += [(f"kcore_round_{r.round}", r.rows_after_items) for r in core.rounds]
    # All joins by user or product run on these narrow rows; the texts are joined once, at the end.
    # After deduplication a pair names one row.
    kept = write_temp_table(measures.drop(order_col).join(core.edges.select(*PAIR), list(PAIR), "left_semi"), "kcore_measures")
    rows = temporal_features(kept, "timestamp", cfg.time_unit)
    time_columns = [c for c in rows.columns if c not in kept.columns]
    rows, user_map = _attach_stats_and_code(rows, kept, "user_id", "user", "user_id_encoded")
    rows, item_map = _attach_stats_and_code(rows, kept, "parent_asin", "item", "item_id_encoded")
    if meta is not None:
        rows = attach_item_metadata(rows, meta)
    rows = write_temp_table(rows.drop("rating", "timestamp", "text_length", "word_count"), "row_features")
    category_map = None
    if "main_category" in rows.columns:
        rows, category_map = encode_category(rows)
    texts = add_clean_text(first_texts(reviews, order_col).join(rows, list(PAIR)), cfg)
    clean = [c for c in ("text_clean", "title_clean") if c in texts.columns]
    data = title_features(text_features(texts, "text", cfg), "title", cfg)
    first = [*reviews.columns, *clean, *time_columns, *[c for c in data.columns if c not in texts.columns]]
    codes = [c for c in ("user_id_encoded", "item_id_encoded", "category_encoded") if c in rows.columns]
    data = data.select(*first, *[c for c in rows.columns if c not in first and c not in codes], *codes)
    return PreprocessResult(data, user_map, item_map, category_map, core, stages)


def _attach_stats_and_code(rows: DataFrame, kept: DataFrame, key: str, prefix: str, code: str):
    """Join each key's statistics and dense code onto ``rows`` at once; returns (rows, key -> code table)."""
    codes = dense_index(kept, key, code)
    per_key = group_stats(kept, key, prefix, rows_col="_rows").join(codes, key)
    return join_per_key(rows, per_key, key, "_rows"), codes
