"""Nearest vectors by learned binary codes, and exact nearest neighbours among the codes themselves.

Vectors are rotated so that the signs of their coordinates keep as much of their directions as possible
(iterative quantisation). The signs form a 64-bit code, searched by multi-index hashing. For the nearest
vectors, every code within a Hamming radius is retrieved and ranked again by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.multi_index import BITS, MultiIndex, search_blocks
from reviewprep.session import write_temp_table


@dataclass(frozen=True)
class BinaryEncoder:
    """``radius``: bits within which the wanted share of true neighbours lay in the fitting sample."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) without vectors that are null, empty, zero or hold a null or non-finite component."""
    v = F.col(vector_col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector"))


def fit_encoder(vectors: DataFrame, sample: int = 20_000, neighbours: int = 20, recall: float = 0.98,
                steps: int = 30, seed: int = 42) -> BinaryEncoder | None:
    """Learn the rotation and the radius on about ``sample`` vectors chosen by a hash of their id.

    The radius holds ``recall`` of the sample's true neighbours of 500 sample vectors. Neighbours in the
    whole table are nearer than those in a sample, so the share found there is at least as high. None
    for an empty table. All vectors need the same length.
    """
    n = vectors.count()
    cut = int(2 ** 32 * min(1.0, sample / max(n, 1)))
    rows = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(2 ** 32)) < cut).orderBy("id").toPandas()
    if not len(rows):
        return None
    x = np.stack(rows["vector"])
    rng = np.random.default_rng(seed)
    mean = x.mean(axis=0)
    centred = x - mean
    rotation = np.linalg.qr(rng.normal(size=(max(x.shape[1], BITS), max(x.shape[1], BITS))))[0][:x.shape[1], :BITS]
    for _ in range(steps):
        u, _, w = np.linalg.svd(centred.T @ np.sign(centred @ rotation), full_matrices=False)
        rotation = u @ w
    encoder = BinaryEncoder(mean, rotation, BITS)
    codes, chosen = encoder.encode(x), rng.permutation(len(x))[:500]
    near = x[chosen] @ x.T
    near[np.arange(len(chosen)), chosen] = -np.inf
    k = min(neighbours, len(x) - 1)
    if k < 1:
        return encoder
    true = np.argpartition(-near, k - 1, axis=1)[:, :k]
    bits = np.bitwise_count(codes[chosen][:, None] ^ codes[true])
    return BinaryEncoder(mean, rotation, int(np.quantile(bits, recall, method="higher")))


def encode_vectors(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    """``vectors`` (id, vector) with their ``code``, as a signed long."""

    @F.pandas_udf("long")
    def code(v: pd.Series) -> pd.Series:
        return pd.Series(encoder.encode(np.stack(v)).view("<i8") if len(v) else [], dtype="int64")

    return vectors.withColumn("code", code("vector"))


def _best(found: DataFrame, k: int, order: list) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, encoder: BinaryEncoder | None = None) -> DataFrame:
    """query_id, rank, vec_id, score: for each query the ``k`` vectors with the largest inner product
    among those within the encoder's Hamming radius.

    ``vectors`` comes from ``usable_vectors``; ``is_query`` is a condition on ``id``. A query is no
    neighbour of itself, but equal vectors with other ids are. Ties go to the smaller id. If the radius
    holds fewer than ``k`` vectors of a block, the block's nearest codes fill up, so no query gets less
    than there is.
    """
    encoder = encoder or fit_encoder(vectors, neighbours=k)
    schema = "query_id long, vec_id long, score double"
    if encoder is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    coded = write_temp_table(encode_vectors(vectors, encoder), "vector-codes")

    def search(index: dict, queries: dict) -> Iterator[pa.Table]:
        tables, codes = MultiIndex(index["code"].view("u8")), queries["code"].view("u8")
        for q, code, vector in zip(queries["id"], codes, queries["vector"]):
            rows = tables.within(code, encoder.radius)
            if len(rows) <= k:
                rows = tables.nearest(code, k + 1)[0]
            rows = rows[index["id"][rows] != q]
            # Row sums, not a matrix product: equal vectors get equal scores wherever they stand.
            score = (index["vector"][rows] * vector).sum(axis=1)
            best = np.lexsort((index["id"][rows], -score))[:k]
            yield pa.table({"query_id": np.full(len(best), q), "vec_id": index["id"][rows][best], "score": score[best]})

    found = search_blocks(coded, coded.filter(is_query), ["code", "vector"], schema, search)
    return _best(found, k, [F.desc("score"), F.asc("vec_id")]).select("query_id", "rank", "vec_id", "score")


def nearest_codes(codes: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, bits: for each query exactly the ``k`` codes with the fewest differing bits.

    ``codes`` holds id and code (long); rows with a null in either take no part. ``is_query`` is a
    condition on ``id``. A query is no neighbour of itself; ties go to the smaller id; with fewer than
    ``k`` other codes all are returned.
    """
    def search(index: dict, queries: dict) -> Iterator[pa.Table]:
        tables = MultiIndex(index["code"].view("u8"))
        at = np.searchsorted(index["id"], queries["id"])
        own = np.append(index["id"], -1)[at] == queries["id"]
        for q, code, row, here in zip(queries["id"], queries["code"].view("u8"), at, own):
            rows, bits = tables.nearest(code, k, int(row) if here else -1)
            best = np.lexsort((index["id"][rows], bits))[:k]
            yield pa.table({"query_id": np.full(len(best), q), "vec_id": index["id"][rows][best],
                            "bits": bits[best].astype(np.int32)})

    codes = codes.select("id", "code").filter("id is not null and code is not null")
    found = search_blocks(codes, codes.filter(is_query), ["code"], "query_id long, vec_id long, bits int", search)
    return _best(found, k, ["bits", "vec_id"]).select("query_id", "rank", "vec_id", "bits")
