"""Matrix factorisation by alternating least squares, for users and items that mostly have few ratings.

One half of the factors is held while the other is solved: each user's, or item's, vector is a ridge regression
of its ratings on the vectors at their other end. With fewer ratings than dimensions the regression is solved in its
dual form, one unknown a rating instead of one a dimension, which gives the same vector for a small part of the work.

Users and items are dealt into blocks. A vector goes once to each block that has a rating for it, and a block holds a
bounded number of ratings on average, so memory doesn't grow with the table. This module is pickled by value, so executors
need not have ``reviewprep`` installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.session import remove_scratch_table, write_scratch_table, write_temp_table

LEAST_BLOCKS, RATINGS_PER_BLOCK = 10, 3_000_000
STORED_ROUNDS = 5
DRAWN_AT_ONCE = 1024
VALUES_AT_ONCE = 1 << 21
# Vectors travel as bytes, which Spark copies whole; arrays would be converted number by number.
SOLVED = "id long, features binary, blocks array<long>"


def start_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """A random direction for each of the ascending ``ids``, the same wherever it is drawn."""
    out = np.empty((len(ids), rank), np.float32)
    groups, first = np.unique(ids // DRAWN_AT_ONCE, return_index=True)
    for group, a, b in zip(groups, first, [*first[1:], len(ids)]):
        drawn = np.random.default_rng([seed, group]).standard_normal((DRAWN_AT_ONCE, rank))[ids[a:b] % DRAWN_AT_ONCE]
        out[a:b] = drawn / np.linalg.norm(drawn, axis=1, keepdims=True)
    return out


def solve_vectors(first: np.ndarray, n: np.ndarray, place: np.ndarray, r: np.ndarray, vectors: np.ndarray,
                  reg: float) -> np.ndarray:
    """One ridge regression for each run of ``n`` ratings ``r`` from ``first`` on, on the ``vectors`` at ``place``.

    The penalty grows with the number of ratings."""
    rank = vectors.shape[1]
    out = np.empty((len(n), rank), np.float32)
    for size in np.unique(n[n <= rank]):
        same = np.flatnonzero(n == size)
        for some in np.array_split(same, -(-len(same) * size * rank // VALUES_AT_ONCE)):
            rows = first[some, None] + np.arange(size)
            a = vectors[place[rows]].astype(np.float64)
            weights = np.linalg.solve(a @ a.transpose(0, 2, 1) + reg * size * np.eye(size), r[rows][:, :, None])
            out[some] = (weights.transpose(0, 2, 1) @ a)[:, 0]
    step = VALUES_AT_ONCE // rank
    for k in np.flatnonzero(n > rank):
        squares, sums = reg * n[k] * np.eye(rank), np.zeros(rank)
        for at in range(first[k], first[k] + n[k], step):
            rows = slice(at, min(at + step, first[k] + n[k]))
            a = vectors[place[rows]].astype(np.float64)
            squares += a.T @ a
            sums += a.T @ r[rows]
        out[k] = np.linalg.solve(squares, sums)
    return out


def _half(ratings: DataFrame, own: str, other: str, sent: DataFrame | None, blocks: int, rank: int, reg: float,
          seed: int) -> DataFrame:
    """The vectors of all ``own`` ids, each with the blocks of its ``other`` ids. ``sent`` holds the vectors of those;
    without it they are random."""
    random = sent is None

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rated, ids, vectors = [], [np.empty(0, np.int64)], [np.empty((0, rank), np.float32)]
        for batch in batches:
            is_vector = pc.is_valid(batch["features"])
            rated.append(batch.filter(pc.invert(is_vector)).select(["own", "other", "r"]))
            found = batch.filter(is_vector)
            if found.num_rows:
                ids.append(found["other"].to_numpy())
                vectors.append(np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, rank))
        if not rated:
            return
        own_ids, other_ids, r = [np.concatenate([b[c].to_numpy(zero_copy_only=False) for b in rated])
                                 for c in ("own", "other", "r")]
        # In a fixed order sums don't depend on how rows arrive.
        order = np.lexsort((r, other_ids, own_ids))
        own_ids, other_ids, r = own_ids[order], other_ids[order], r[order]
        if random:
            known = np.unique(other_ids)
            place, table = np.searchsorted(known, other_ids), start_vectors(known, rank, seed)
        else:
            known, table = np.concatenate(ids), np.concatenate(vectors)
            vectors.clear()
            order = np.argsort(known)
            place = order[np.searchsorted(known, other_ids, sorter=order)]
        solved, first, n = np.unique(own_ids, return_index=True, return_counts=True)
        target = np.unique(np.repeat(np.arange(len(n)), n) * blocks + other_ids % blocks)
        ends = np.searchsorted(target, np.arange(len(n) + 1) * blocks)
        out = solve_vectors(first, n, place, r, table, reg)
        features = pa.FixedSizeBinaryArray.from_buffers(pa.binary(rank * 4), len(n), [None, pa.py_buffer(out)])
        targets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(target % blocks))
        whole = pa.table([pa.array(solved), features.cast(pa.binary()), targets], ["id", "features", "blocks"])
        yield from whole.to_batches(max_chunksize=8192)

    rows = ratings.select(F.col(own).alias("own"), F.col(other).alias("other"), "r",
                          F.lit(None).cast("binary").alias("features"))
    if not random:
        rows = rows.unionByName(sent.select(F.explode("blocks").alias("own"), F.col("id").alias("other"),
                                            F.lit(None).cast("double").alias("r"), "features"))
    return rows.repartitionById(blocks, F.pmod("own", F.lit(blocks)).cast("int")).mapInArrow(solve, SOLVED)


def _as_arrays(vectors: DataFrame) -> DataFrame:
    """(id, features) with the vectors as arrays of floats."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(v, np.float32) for v in batch["features"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(found, pa.list_(pa.float32()))], ["id", "features"])

    return vectors.select("id", "features").mapInArrow(read, "id long, features array<float>")


def fit_factors(ratings: DataFrame, rank: int, reg: float, max_iter: int, seed: int,
                blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(user factors, item factors), each (id, features), fitted to ``ratings`` (user, item, r) with dense ids.

    Every round solves all items, then all users.
    """
    spark = ratings.sparkSession
    ratings, ratings_path = write_scratch_table(ratings.select(
        F.col("user").cast("long"), F.col("item").cast("long"), F.col("r").cast("double")), "residuals")
    blocks = blocks or max(LEAST_BLOCKS, -(-ratings.count() // RATINGS_PER_BLOCK))
    users, items, old = None, None, None
    for number in range(1, max_iter + 1):
        items = _half(ratings, "item", "user", users, blocks, rank, reg, seed)
        if number % STORED_ROUNDS == 0 or number == max_iter:
            # Shuffle files of the rounds before can go, and the last items are read twice.
            items, path = write_scratch_table(items, "item-vectors")
            if old:
                remove_scratch_table(spark, old)
            old = path
        users = _half(ratings, "user", "item", items, blocks, rank, reg, seed)
    users = write_temp_table(_as_arrays(users), "user-vectors")
    items = write_temp_table(_as_arrays(items), "item-vectors")
    for path in (ratings_path, old):
        remove_scratch_table(spark, path)
    return users, items


cloudpickle.register_pickle_by_value(sys.modules[__name__])
