"""Parquet and CSV writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_col: str = "category",
                      compression: str = "snappy") -> str:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions written.

    Rows of a partition are brought together first, and large partitions split again, so each gets
    few files of a good size instead of one from every task.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", compression).partitionBy(partition_col).parquet(path))
    return path


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> str:
    """Write Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a partitioned table back with the schema and column order of ``like``
    (so partition values are never re-typed by inference)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_interactions(df: DataFrame, path: str, categories: Sequence[str] | None = None,
                       category_col: str = "category") -> str:
    """Snappy Parquet, one folder per category; only the categories written are replaced."""
    rows = df if categories is None else df.filter(F.col(category_col).isin(list(categories)))
    return write_partitioned(rows, path, category_col)


def write_id_mappings(user_map: DataFrame, item_map: DataFrame, path: str) -> dict[str, str]:
    """Two tables (key, idx); decoding is a join on idx, encoding a join on key."""
    out = {"user": f"{path.rstrip('/')}/user_mapping", "item": f"{path.rstrip('/')}/item_mapping"}
    write_table(user_map, out["user"])
    write_table(item_map, out["item"])
    return out


def write_summary_csv(df: DataFrame, path: str) -> str:
    """One CSV file with a header. Only for small reports (one row per category): the rows are
    gathered into a single output partition."""
    flat = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() in ("struct", "map", "array") else F.col(f.name)
                       for f in df.schema.fields])
    flat.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path
