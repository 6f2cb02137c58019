"""Exact, reproducible sampling and train/validation/test splits.

Row choice depends only on a seed and the rows themselves: each row's order key is a 64-bit
hash of the seed and the row's identity, so reruns, repartitioning and file order give the
same rows. Exact sizes come from ``rank_segments``: no global sort and no single-task window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.numeric import nan_to_null
from reviewprep.functions.time import epoch_ms
from reviewprep.operators.keyfilter import rows_with_keys
from reviewprep.operators.ranking import counts_by_group, cuts_frame, hash_bucket, rank_segments
from reviewprep.session import write_temp_table

SPLITS = ("train", "valid", "test")


def seeded_hash(seed: int, identity: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])


def sample_per_group(
    df: DataFrame,
    n: int | None,
    group_cols: Sequence[str] = (),
    identity: Sequence[str] = ("review_id",),
    seed: int = 42,
) -> DataFrame:
    """Keep exactly ``min(n, rows)`` rows of each group; ``n`` of None or 0 keeps everything.

    ``identity`` columns name a row (a unique id, or all columns when rows have none; equal
    rows are interchangeable, so the kept multiset is still fixed).
    """
    if not n:
        return df
    g = list(group_cols)
    identity = list(identity)
    h = seeded_hash(seed, identity)
    counts = counts_by_group(df, g) if g else [df.agg(F.count(F.lit(1)).alias("_n")).first()]
    rows = [tuple(r[c] for c in g) + (int(n),) for r in counts if int(r["_n"]) > n]
    if not rows:
        return df
    types = {c: df.schema[c].dataType.simpleString() for c in g}
    cuts = cuts_frame(df.sparkSession, g, types, rows, ["_cut"])
    ordered = df.withColumn("_h", h)
    seg = rank_segments(ordered, g, hash_bucket(F.col("_h")), ["_h", *identity], cuts, ["_cut"],
                        "_seg")
    return seg.filter(F.col("_seg") == 0).drop("_h", "_seg")


def sample_exact(df: DataFrame, n: int | None, seed: int = 42,
                 identity: Sequence[str] = ("review_id",)) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, reproducible from ``seed``."""
    return sample_per_group(df, n, (), identity, seed)


def sample_by_key(df: DataFrame, n: int | None, seed: int = 42, key: str = "review_id") -> DataFrame:
    """One row for each of exactly ``min(n, keys)`` different values of ``key``, with all columns; ``n`` of None or 0
    keeps every key. Rows that share a key must be equal.

    Keys are chosen before anything else is read, so only chosen rows are ever shuffled.
    """
    if not n:
        return df.dropDuplicates([key])
    chosen = write_temp_table(sample_exact(df.select(key).distinct(), n, seed, [key]), "chosen_keys")
    named = rows_with_keys(df, chosen.filter(F.col(key).isNotNull()), [key])
    if not chosen.filter(F.col(key).isNull()).isEmpty():
        named = named.unionByName(df.filter(F.col(key).isNull()))
    return named.dropDuplicates([key])


def balance_categories(df: DataFrame, n: int | None = 100_000, seed: int = 42,
                       category_col: str = "category",
                       identity: Sequence[str] = ("review_id",)) -> DataFrame:
    """Cap each category at ``n`` rows; categories with at most ``n`` rows stay whole."""
    return sample_per_group(df, n, [category_col], identity, seed)


def temporal_cuts(n: int, train_ratio: float, val_ratio: float) -> tuple[int, int]:
    """Cut positions in binary double arithmetic: floor(n*train), floor(n*(train+val))."""
    return int(math.floor(n * train_ratio)), int(math.floor(n * (train_ratio + val_ratio)))


def _label(seg: Column) -> Column:
    return F.when(seg == 0, "train").when(seg == 1, "valid").otherwise("test")


def split_temporal(
    df: DataFrame,
    train_ratio: float = 0.8,
    val_ratio: float = 0.1,
    time_col: str = "timestamp",
    unit: str = "ms",
    id_col: str = "review_id",
    split_col: str = "split",
) -> DataFrame:
    """Label every row by its position in global event-time order (nulls last, ties by id).

    The first floor(n*train) rows are 'train', up to floor(n*(train+val)) 'valid', the rest
    'test'. Only rows of the (at most two) days holding a cut are ranked individually.
    """
    spark = df.sparkSession
    n = df.count()
    c1, c2 = temporal_cuts(n, train_ratio, val_ratio)
    t = epoch_ms(F.col(time_col), unit)
    d = df.withColumn("_t", t)
    day = F.coalesce(F.floor(F.col("_t") / F.lit(86_400_000)), F.lit(2**62)).cast("bigint")
    cuts = cuts_frame(spark, [], {}, [(c1, c2)], ["_c1", "_c2"])
    seg = rank_segments(d, [], day, [F.col("_t").asc_nulls_last(), F.col(id_col).asc()], cuts,
                        ["_c1", "_c2"], "_seg")
    return seg.withColumn(split_col, _label(F.col("_seg"))).drop("_t", "_seg")


def largest_remainder(counts: dict, total: int, quota: int) -> dict:
    """Share ``quota`` over strata in proportion to ``counts``: floors, then the largest
    remainders get one more, ties by stratum value ascending."""
    if total == 0:
        return {k: 0 for k in counts}
    alloc = {k: (v * quota) // total for k, v in counts.items()}
    left = quota - sum(alloc.values())
    order = sorted(counts, key=lambda k: (-((counts[k] * quota) % total), k))
    for k in order[:left]:
        alloc[k] += 1
    return alloc


def random_split_sizes(n: int, train_ratio: float = 0.8, val_ratio: float = 0.1):
    """(train, valid, test) sizes: held-out sizes rounded up, in binary doubles."""
    r = (1 - train_ratio) - val_ratio
    held = int(math.ceil(n * (val_ratio + r)))
    test = int(math.ceil(held * (r / (val_ratio + r)))) if held and (val_ratio + r) else 0
    return n - held, held - test, test


def split_random(
    df: DataFrame,
    train_ratio: float = 0.8,
    val_ratio: float = 0.1,
    seed: int = 42,
    strata_col: str = "rating",
    id_col: str = "review_id",
    split_col: str = "split",
) -> DataFrame:
    """Stratified random split with exact sizes; rows with a missing stratum value are dropped.

    Train is drawn first (each stratum's share within one row of proportional), then the
    held-out rows are split into validation and test the same way.
    """
    spark = df.sparkSession
    d = df.withColumn(strata_col, nan_to_null(F.col(strata_col))).filter(F.col(strata_col).isNotNull())
    counts = {r[strata_col]: int(r["_n"]) for r in counts_by_group(d, [strata_col], 100_000)}
    n = sum(counts.values())
    train, valid, test = random_split_sizes(n, train_ratio, val_ratio)
    train_s = largest_remainder(counts, n, train)
    held_s = {k: counts[k] - train_s[k] for k in counts}
    test_s = largest_remainder(held_s, valid + test, test)
    rows = [(k, train_s[k], train_s[k] + held_s[k] - test_s[k]) for k in counts]
    if not rows:
        return d.withColumn(split_col, F.lit(None).cast("string"))
    cuts = cuts_frame(spark, [strata_col], {strata_col: "double"}, rows, ["_c1", "_c2"])
    h = seeded_hash(seed, [id_col])
    ordered = d.withColumn("_h", h)
    seg = rank_segments(ordered, [strata_col], hash_bucket(F.col("_h")), ["_h", id_col], cuts,
                        ["_c1", "_c2"], "_seg")
    return seg.withColumn(split_col, _label(F.col("_seg"))).drop("_h", "_seg")


def split_frames(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three parts of a labelled table as separate filters."""
    return tuple(df.filter(F.col(split_col) == s).drop(split_col) for s in SPLITS)
