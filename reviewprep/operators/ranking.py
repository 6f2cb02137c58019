"""Global ordering without a single-task window.

``global_rank`` numbers every row of a total order: range-partition on the sort key, sort
within partitions, record each row's position inside its partition, materialise (range
bounds are sampled, so positions and partition sizes must come from one computation), then add
the running total of the preceding partitions' sizes (one row per partition, broadcast).

``rank_segments`` answers the cheaper question "which of a few position ranges is this row
in" without ordering every row: a histogram of a coarse order-preserving bucket locates each
cut, and only the rows of the buckets holding a cut are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.operators.joins import join_per_key
from reviewprep.session import materialize, shuffle_partitions

POSITION_MASK = (1 << 33) - 1
LOCAL_RANK_LIMIT = 5_000_000
BROADCAST_ROWS = 1_000_000


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def global_rank(df: DataFrame, order: Sequence, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ``order``, which must be total."""
    order = [_as_sort(c) for c in order]
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_MASK)))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_pos")).alias(rank_col))


def dense_index(keys: DataFrame, key_col: str, idx_col: str = "idx", rows_col: str | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key_col`` 0, 1, 2, ... in code-point order;
    ``rows_col`` adds each key's row count."""
    present = keys.select(key_col).filter(F.col(key_col).isNotNull())
    distinct = present.groupBy(key_col).agg(F.count(F.lit(1)).alias(rows_col)) if rows_col else present.distinct()
    return global_rank(distinct, [F.col(key_col).asc()], idx_col)


def attach_dense_index(df: DataFrame, key_col: str, idx_col: str) -> tuple[DataFrame, DataFrame]:
    """Add the dense code of ``key_col`` to every row (null for a null key); returns (rows,
    key -> code table). The codes are joined back with hot keys split off."""
    indexed = dense_index(df, key_col, idx_col, rows_col="_rows")
    return join_per_key(df, indexed, key_col, "_rows"), indexed.drop("_rows")


def hash_bucket(h: Column, bits: int = 12) -> Column:
    """An order-preserving coarse bucket of a 64-bit signed hash (its top ``bits`` bits)."""
    return F.shiftright(h, 64 - bits)


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """A join on ``keys`` in which null is a group like any other; the keys stand once in the result."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [left[k].eqNullSafe(named[f"_right_{k}"]) for k in keys]
    return left.join(named, same, how).drop(*[f"_right_{k}" for k in keys])


def rank_segments(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence,
    cuts: DataFrame,
    cut_cols: Sequence[str],
    segment_col: str = "segment",
) -> DataFrame:
    """Add ``segment_col``: how many of the row's group cuts its 0-based position reaches.

    ``order`` must be a total order within each group and ``bucket`` must be non-decreasing
    along it. ``cuts`` holds one row per group with the cut positions in ``cut_cols`` (it is
    built from driver-side quotas, one row per group, and broadcast); a group absent from
    ``cuts`` gets segment 0. Positions [0, c1) are segment 0, [c1, c2)
    segment 1, and so on.
    """
    g = list(group_cols)
    order = [_as_sort(c) for c in order]
    cut_cols = list(cut_cols)
    keep = [*df.columns, segment_col]
    if not g:
        df = df.withColumn("_g", F.lit(0))
        cuts = cuts.withColumn("_g", F.lit(0))
        g = ["_g"]
    d = df.withColumn("_b", bucket)
    hist = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*g).orderBy("_b")
    hist = hist.withColumn("_before", F.sum("_n").over(w) - F.col("_n"))
    hist = _join_groups(hist, F.broadcast(cuts.select(*g, *cut_cols)), g, "left")
    base = sum((F.when(F.col("_before") >= F.col(c), 1).otherwise(0) for c in cut_cols), F.lit(0))
    inside = F.lit(False)
    for c in cut_cols:
        inside = inside | ((F.col("_before") < F.col(c)) & (F.col(c) < F.col("_before") + F.col("_n")))
    hist = materialize(hist.select(*g, "_b", "_n", "_before", *cut_cols, base.alias("_base"),
                                   F.coalesce(inside, F.lit(False)).alias("_inside")))
    stats = hist.agg(F.count(F.lit(1)).alias("rows"),
                     F.max(F.when(F.col("_inside"), F.col("_n"))).alias("biggest")).first()
    small = int(stats["rows"]) <= BROADCAST_ROWS
    info = F.broadcast(hist.drop("_n")) if small else hist.drop("_n")
    d2 = _join_groups(d, info, [*g, "_b"])
    fast = d2.filter(~F.col("_inside")).withColumn(segment_col, F.col("_base"))
    slow = d2.filter(F.col("_inside"))
    biggest = int(stats["biggest"] or 0)
    if biggest <= LOCAL_RANK_LIMIT:
        rn = F.row_number().over(Window.partitionBy(*g, "_b").orderBy(*order)) - 1
        slow = slow.withColumn("_pos", F.col("_before") + rn)
    else:
        ranked = global_rank(slow, [*(F.col(c).asc() for c in g), F.col("_b").asc(), *order], "_grank")
        starts = ranked.groupBy(*g, "_b").agg(F.min("_grank").alias("_start"))
        slow = _join_groups(ranked, starts, [*g, "_b"]).withColumn(
            "_pos", F.col("_before") + F.col("_grank") - F.col("_start")).drop("_grank", "_start")
    seg = sum((F.when(F.col("_pos") >= F.col(c), 1).otherwise(0) for c in cut_cols), F.lit(0))
    slow = slow.withColumn(segment_col, seg)
    return fast.select(*keep).unionByName(slow.select(*keep))


def counts_by_group(df: DataFrame, group_cols: Sequence[str], limit: int = 1_000_000) -> list:
    """Row counts per group, collected. Groups are few by construction; more than ``limit`` raises."""
    rows = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} groups in {list(group_cols)}")
    return rows


def cuts_frame(spark, group_cols: Sequence[str], group_types: Mapping[str, str],
               rows: list[tuple], cut_cols: Sequence[str]) -> DataFrame:
    """A small DataFrame of per-group cut positions built from driver-side quotas."""
    fields = [f"`{c}` {group_types[c]}" for c in group_cols] + [f"`{c}` bigint" for c in cut_cols]
    return spark.createDataFrame(rows, ", ".join(fields))


def decode_index(df: DataFrame, mapping: DataFrame, idx_col: str, key_out: str,
                 map_key: str = "key", map_idx: str = "idx") -> DataFrame:
    """Add ``key_out``: the key whose dense code is ``idx_col``, null for a null or unknown code.

    ``mapping`` is a saved (key, idx) dictionary with one row per code. A plain left join is
    enough here: both sides are scans, so each gets its own exchange and adaptive execution
    splits a code that holds a large share of the rows.
    """
    right = mapping.select(F.col(map_idx).alias("_code"), F.col(map_key).alias(key_out))
    return df.join(right, df[idx_col] == right["_code"], "left").drop("_code")
