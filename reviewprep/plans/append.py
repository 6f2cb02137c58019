"""Adding newly arrived reviews to stored interactions without renumbering known users and products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.operators.cleaning import PAIR, dedup_interactions, handle_missing
from reviewprep.operators.keyfilter import rows_with_keys
from reviewprep.operators.ranking import dense_index
from reviewprep.session import write_temp_table
from reviewprep.sources import sinks

STORED = (*PAIR, "rating", "timestamp")


@dataclass(frozen=True)
class InteractionStore:
    """Folders of the stored interactions and of the user and product numbers (key, idx)."""

    interactions: str
    users: str
    items: str


def create_store(reviews: DataFrame, path: str) -> InteractionStore:
    """Store all rows of ``reviews``, with users and products numbered in code-point order."""
    keys = {c: dense_index(reviews, c).withColumnRenamed(c, "key") for c in PAIR}
    numbers = sinks.write_id_mappings(keys["user_id"], keys["parent_asin"], path)
    rows = sinks.write_table(reviews.select(*STORED), f"{path.rstrip('/')}/interactions")
    return InteractionStore(rows, numbers["user"], numbers["item"])


def append_reviews(arrivals: DataFrame, store: InteractionStore) -> DataFrame:
    """Append what is new in ``arrivals`` to ``store``; returns the appended rows with their numbers.

    Of each pair the arrival with the smallest ``line_id`` counts. It is left out if it lacks a user, a
    product or a rating, or if the store knows the pair. New users and products continue after the
    highest number. The store is reduced to the arriving pairs and keys while it is scanned, so a delivery
    doesn't shuffle what is stored. Numbers are stored before interactions, and both only add what the store does not
    hold yet, so a run that was stopped can be repeated.
    """
    spark = arrivals.sparkSession
    first = dedup_interactions(arrivals.select("line_id", *STORED), order_col="line_id")
    first = write_temp_table(handle_missing(first, fill_empty=()), "arrived_interactions")
    known = rows_with_keys(spark.read.parquet(store.interactions).select(*PAIR), first, PAIR)
    new = write_temp_table(first.join(known, list(PAIR), "left_anti"), "new_interactions")
    users = _extend_numbers(new, "user_id", store.users).withColumnsRenamed({"key": "user_id", "idx": "user_idx"})
    items = _extend_numbers(new, "parent_asin", store.items).withColumnsRenamed({"key": "parent_asin", "idx": "item_idx"})
    new.select(*STORED).write.mode("append").parquet(store.interactions)
    return new.join(users, "user_id").join(items, "parent_asin").select("line_id", *STORED, "user_idx", "item_idx")


def _extend_numbers(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Number the values of ``key`` that the table at ``path`` lacks, add them to it and return the numbers of all values."""
    spark = rows.sparkSession
    numbers = spark.read.parquet(path)
    wanted = write_temp_table(rows.select(F.col(key).alias("key")).distinct(), "arrived_keys")
    unknown = wanted.join(rows_with_keys(numbers, wanted, ["key"]), "key", "left_anti")
    following = numbers.agg(F.coalesce(F.max("idx") + 1, F.lit(0))).first()[0]
    added = dense_index(unknown, "key").select("key", (F.col("idx") + F.lit(following)).alias("idx"))
    added.write.mode("append").parquet(path)
    return rows_with_keys(spark.read.parquet(path), wanted, ["key"])
