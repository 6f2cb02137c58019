"""Continuous landing and running counts of arriving reviews.

Every query keeps its progress in a checkpoint folder, so a stopped job restarts where it left
off: the Parquet file sink commits each micro-batch exactly once through its metadata log, and
the complete-mode count tables are rewritten whole by each batch (a replayed batch rewrites the
same result). Deduplication state is keyed by review_id and kept without expiry, because a copy
may arrive at any later time; the RocksDB state store keeps that state on local disk of the
executors and in the checkpoint, not in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.text import is_blank
from reviewprep.functions.time import epoch_ms, event_day

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session already names a provider."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_review_stream(spark: SparkSession, source: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder or glob) in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


@dataclass
class StreamPaths:
    output: str
    checkpoint: str


def stream_ingest_reviews(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every review_id once, partitioned by category; returns the landed table.

    Nothing but re-sent copies is dropped: null keys, bad ratings, blank text and late rows
    all land.
    """
    use_disk_state(spark)
    rows = read_review_stream(spark, source, schema, max_files_per_trigger).dropDuplicates(["review_id"])
    _run(rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", paths.checkpoint).option("path", paths.output)
         .partitionBy("category"))
    return spark.read.schema(schema).parquet(paths.output).select(*schema.fieldNames())


def _overwrite_table(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _complete_counts(stream: DataFrame, output: str, checkpoint: str) -> None:
    _run(stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_table(output)))


def stream_validation_counts(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                             max_files_per_trigger: int | None = None, limit: float = 0.10) -> DataFrame:
    """Running per-category quality counts; returns the current result table.

    Two queries share the source: one counts rows, invalid ratings and empty texts; the other
    keeps the distinct (category, user, product) pairs seen so far (null equal to null) and
    counts them. duplicates = rows - pairs.
    """
    use_disk_state(spark)
    base = f"{paths.output.rstrip('/')}"
    ck = f"{paths.checkpoint.rstrip('/')}"
    rating = nan_to_null(F.col("rating"))
    counts = read_review_stream(spark, source, schema, max_files_per_trigger).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rating.isNotNull() & ((rating < 1.0) | (rating > 5.0))).alias("invalid_ratings"),
        F.count_if(is_blank(F.col("text"))).alias("empty_texts"))
    _complete_counts(counts, f"{base}/counts", f"{ck}/counts")
    pairs = (read_review_stream(spark, source, schema, max_files_per_trigger)
             .select("category", "user_id", "parent_asin")
             .dropDuplicates(["category", "user_id", "parent_asin"])
             .groupBy("category").agg(F.count(F.lit(1)).alias("pairs")))
    _complete_counts(pairs, f"{base}/pairs", f"{ck}/pairs")
    c = spark.read.parquet(f"{base}/counts")
    p = spark.read.parquet(f"{base}/pairs")
    return c.join(p, "category", "left").select(
        "category", "rows", "invalid_ratings", "empty_texts",
        (F.col("rows") - F.coalesce(F.col("pairs"), F.lit(0))).alias("duplicates"),
        (F.col("empty_texts") / F.col("rows") > F.lit(limit)).alias("empty_text_alarm"))


def stream_daily_counts(spark: SparkSession, source: str, schema: StructType, paths: StreamPaths,
                        max_files_per_trigger: int | None = None, unit: str = "ms") -> DataFrame:
    """Reviews, rated reviews and rating sums per (category, UTC event day).

    Late rows count in their event day: the per-day state is small (categories times days),
    so it is kept without a watermark. Re-sent copies count once.
    """
    use_disk_state(spark)
    ms = epoch_ms(F.col("timestamp"), unit)
    rating = nan_to_null(F.col("rating"))
    rated = rating.between(1.0, 5.0)
    daily = (read_review_stream(spark, source, schema, max_files_per_trigger)
             .dropDuplicates(["review_id"])
             .filter(ms.isNotNull())
             .groupBy("category", event_day(ms).alias("event_day"))
             .agg(F.count(F.lit(1)).alias("reviews"),
                  F.count_if(rated).alias("rated"),
                  F.sum(F.when(rated, rating)).alias("rating_sum")))
    _complete_counts(daily, paths.output, paths.checkpoint)
    return spark.read.parquet(paths.output).select("category", "event_day", "reviews", "rated", "rating_sum")
