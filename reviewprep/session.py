"""Session helpers: where durable intermediate tables go, and how lineage is cut."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When none is configured, a local-mode session gets a scratch folder and any other session
    raises.

    Intermediate tables and lineage cuts must survive executor loss, so they live in the
    cluster's shared checkpoint folder, never on a machine-local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # One machine is the whole cluster here, so its disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewprep-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (for example on HDFS or S3)"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one intermediate or output table."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    The result keeps the physical partitioning of ``df``, which ``global_rank`` relies on.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def write_temp_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    For wide intermediate rows (review text): Parquet is compressed and columnar, so later
    readers prune columns, which a serialized checkpoint cannot do.
    """
    return write_scratch_table(df, name)[0]


ROW = "_row"


def write_addressed_table(df: DataFrame, name: str) -> DataFrame:
    """``write_temp_table`` with the address of each row in ``ROW``: the number of its file and its place there.

    The address is stored, so narrow parts of the table can be joined and brought back to the rest of
    their rows, which needs no key of its own.
    """
    return write_temp_table(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def write_scratch_table(df: DataFrame, name: str, partition_col: str | None = None) -> tuple[DataFrame, str]:
    """``write_temp_table`` that also returns the new folder, for callers that remove it later. With
    ``partition_col`` each of its values gets a folder, which later filters on it can leave out."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_col)
    # The schema is known, so the read skips sampling file footers.
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_scratch_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_scratch_table`` made in this run and nothing reads any more."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def small_values(df: DataFrame, col: str, limit: int = 100_000) -> list:
    """The distinct values of a dimension-like column (categories, labels), collected.

    Raises when there are more than ``limit``; callers use the list as a filter, which Spark
    pushes into the scan and uses to prune partitions.
    """
    rows = df.select(col).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} distinct values in {col}")
    return [r[0] for r in rows]


def is_outside(c: Column, values: list) -> Column:
    """Whether ``c`` is none of ``values``. A null is outside, unlike with ``NOT IN``."""
    return F.coalesce(~c.isin([v for v in values if v is not None]), F.lit(True))


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before CPU-heavy per-row work.

    A table stored as few large row groups scans as few tasks; text cleaning or JSON parsing on
    it would then use a handful of cores. Large inputs already have at least as many splits as
    cores and are returned unchanged, so no shuffle is added at scale. Call it on a scanned
    table (before any shuffle): counting the partitions of an adaptive shuffle would run it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
