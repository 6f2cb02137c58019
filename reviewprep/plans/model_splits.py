"""Raw reviews to model-ready train, validation and test tables that leak nothing into training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.functions.numeric import round_even
from reviewprep.operators.cleaning import PAIR, add_clean_text, filter_rating
from reviewprep.operators.joins import join_per_key
from reviewprep.operators.kcore import kcore
from reviewprep.operators.ranking import dense_index
from reviewprep.operators.sampling import split_temporal
from reviewprep.plans.preprocess import first_texts, measure_stage
from reviewprep.session import materialize, write_temp_table
from reviewprep.sources.sinks import read_partitioned, write_id_mappings, write_partitioned

OUTPUT_COLUMNS = ("review_id", "split", "user_idx", "item_idx", "rating", "text_clean", "user_rating_count",
                  "user_rating_mean", "item_rating_count", "item_rating_mean")


@dataclass
class ModelSplits:
    """``data`` holds all splits; ``rows`` counts the rows of each."""

    data: DataFrame
    rows: DataFrame
    paths: dict[str, str]


def _train_keys(split: DataFrame, key: str, prefix: str) -> DataFrame:
    """Number, rating count and mean rating of each ``key`` that occurs in train rows."""
    train = split.filter(F.col("split") == "train")
    stats = train.groupBy(key).agg(F.count("rating").alias(f"{prefix}_rating_count"),
                                   round_even(F.avg("rating")).alias(f"{prefix}_rating_mean"))
    return materialize(dense_index(train, key, f"{prefix}_idx", rows_col="_rows").join(stats, key))


def build_model_splits(reviews: DataFrame, output_dir: str, cfg: PrepConfig | None = None) -> ModelSplits:
    """Clean, keep the k-core, split by time, and write the rows with numbers and statistics.

    Users and products are numbered, and their ratings summed up, from train rows only; those first
    seen later get nulls. Everything is joined on narrow rows, and the text is added last.
    """
    cfg = cfg or PrepConfig()
    measured, _ = measure_stage(reviews, cfg)
    narrow = filter_rating(measured.select("review_id", "user_id", "parent_asin", "rating", "timestamp"),
                           cfg.min_rating, cfg.max_rating)
    core = kcore(narrow, cfg.min_user_interactions, cfg.min_item_interactions, cfg.kcore_max_rounds).edges
    split = write_temp_table(split_temporal(core, cfg.train_ratio, cfg.val_ratio, "timestamp", cfg.time_unit), "model-split")
    users, items = _train_keys(split, "user_id", "user"), _train_keys(split, "parent_asin", "item")
    coded = join_per_key(join_per_key(split, users, "user_id", "_rows"), items, "parent_asin", "_rows")
    texts = first_texts(reviews.select("review_id", *PAIR, "text")).drop("review_id")
    out = add_clean_text(texts.join(coded, list(PAIR)), cfg).select(*OUTPUT_COLUMNS)
    base = output_dir.rstrip("/")
    paths = {"splits": write_partitioned(out, f"{base}/splits", "split")}
    paths |= write_id_mappings(users.selectExpr("user_id as key", "user_idx as idx"),
                               items.selectExpr("parent_asin as key", "item_idx as idx"), f"{base}/mappings")
    data = read_partitioned(reviews.sparkSession, paths["splits"], out)
    return ModelSplits(data, data.groupBy("split").agg(F.count(F.lit(1)).alias("rows")), paths)
