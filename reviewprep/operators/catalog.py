"""One record per product from repeated metadata scrapes and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.config import PrepConfig
from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import clean_text_from_config

UNKNOWN_CATEGORY = "Unknown"


def product_catalog(meta: DataFrame, reviews: DataFrame, cfg: PrepConfig | None = None) -> DataFrame:
    """Category, shown rating, cleaned text and review figures of every product in either table.

    A product scraped several times takes all values from one scrape: the one with the most ratings,
    then the highest average, then the smallest text and category, so row order does not matter.
    Reviews sent twice (equal ``review_id``) count once. Both tables are reduced to one row per
    product before they are joined.
    """
    text = clean_text_from_config(F.concat_ws(" ", "title", "features", "description"), cfg or PrepConfig())
    scrapes = meta.filter("parent_asin is not null").select(
        "parent_asin", F.coalesce("main_category", F.lit(UNKNOWN_CATEGORY)).alias("main_category"),
        nan_to_null(F.col("average_rating")).alias("average_rating"),
        F.col("rating_number").cast("bigint").alias("rating_number"), text.alias("item_text"))
    # The smallest struct is the best scrape: nulls last, then numbers falling (~n falls as n grows).
    best = F.min(F.struct(
        F.isnull("rating_number").alias("unrated"), F.bitwise_not("rating_number").alias("fewest"),
        F.isnull("average_rating").alias("unscored"), (-F.col("average_rating")).alias("lowest"), "item_text", "main_category", "average_rating", "rating_number"))
    products = scrapes.groupBy("parent_asin").agg(best.alias("best")).select(
        "parent_asin", *[f"best.{c}" for c in ("main_category", "average_rating", "rating_number", "item_text")])
    rated = (reviews.select("review_id", "parent_asin", "rating").dropDuplicates(["review_id"])
             .filter("parent_asin is not null").groupBy("parent_asin")
             .agg(F.count(F.lit(1)).alias("review_count"), F.avg(nan_to_null(F.col("rating"))).alias("review_rating_mean")))
    return products.join(rated, "parent_asin", "full").select(
        "parent_asin", F.coalesce("main_category", F.lit(UNKNOWN_CATEGORY)).alias("main_category"), "average_rating",
        "rating_number", F.coalesce("item_text", F.lit("")).alias("item_text"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"), "review_rating_mean")
