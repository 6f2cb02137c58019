"""Reducing a large table to the rows whose keys occur in a small one, without shuffling the large table.

A key table within a proven size is broadcast whole. A larger one is condensed to a Bloom filter first: each key sets
two bits in one 64-bit word, the words are broadcast, and rows are tested while the large table is scanned. Only rows
that pass, about one in fifty of those without a match, reach the shuffle join that decides exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 1_000_000
# A filter has a word for every four keys, so this many keys make a table of 8 million rows of 16 bytes.
FILTER_KEYS = 32_000_000
KEYS_PER_WORD = 4


def _bits(df: DataFrame, cols: Sequence[str], words: int) -> DataFrame:
    """Add ``_word``, where a key's bits lie, and ``_mask``, the bits."""
    names = [F.col(c).cast("string") for c in cols]
    df = df.withColumn("_word", F.pmod(F.xxhash64(*names), F.lit(words))).withColumn("_mask", F.xxhash64(F.lit(1), *names))
    return df.withColumn("_mask", F.expr("shiftleft(1L, cast(_mask & 63 as int)) | "
                                         "shiftleft(1L, cast(shiftright(_mask, 6) & 63 as int))"))


def possible_rows(rows: DataFrame, keys: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """``rows`` without most of those whose ``cols`` don't occur in ``keys``, which holds about ``n`` keys."""
    words = max(1, n // KEYS_PER_WORD)
    table = _bits(keys, cols, words).groupBy("_word").agg(F.bit_or("_mask").alias("_set"))
    tested = _bits(rows, cols, words).join(F.broadcast(table), "_word")
    return tested.filter(F.col("_set").bitwiseAND(F.col("_mask")) == F.col("_mask")).select(*rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, cols: Sequence[str], broadcast_keys: int = BROADCAST_KEYS,
                   filter_keys: int = FILTER_KEYS) -> DataFrame:
    """The ``rows`` whose ``cols`` occur in ``keys``, a stored table that is cheap to count. Null keys match nothing."""
    cols, keys = list(cols), keys.select(*cols)
    n = keys.count()
    if n <= broadcast_keys:
        return rows.join(F.broadcast(keys), cols, "left_semi").select(*rows.columns)
    if n <= filter_keys:
        rows = possible_rows(rows, keys, cols, n)
    return rows.join(keys, cols, "left_semi").select(*rows.columns)
