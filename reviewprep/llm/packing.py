"""Packing texts into token-budget batches within optimal length buckets.

All sequences of a batch are padded to the upper length of their bucket. Dynamic programming over the
histogram of all lengths places the bucket boundaries where total padding is least.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.mixing import WORDS, word_count
from reviewprep.llm.tables import table_of

BATCHES_PER_GROUP = 32


@dataclass(frozen=True)
class PackPlan:
    """Longer texts are cut into pieces of ``max_length`` words; a batch holds ``budget`` words with padding."""

    max_length: int = 2048
    budget: int = 16_384
    buckets: int = 16
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.max_length <= self.budget or self.buckets < 1:
            raise ValueError("max_length must be positive and fit the budget, and buckets be at least 1")


def optimal_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend. The last bucket ends at the longest length. With f(j) the least padding of the
    first j lengths, f'(j) = min over i of f(i) + L[j] * (C[j] - C[i]) - (S[j] - S[i]), where C counts
    the sequences and S their words. For growing L[j] the best i is found on a lower hull of lines, so
    every added bucket takes linear time.
    """
    n = len(lengths)
    if not n:
        return []
    count, words = [0], [0]
    for length, c in zip(lengths, counts):
        count.append(count[-1] + c)
        words.append(words[-1] + length * c)
    cost = [0] + [lengths[j - 1] * count[j] - words[j] for j in range(1, n + 1)]
    cuts = [[0] * (n + 1)]
    for _ in range(1, min(buckets, n)):
        hull: list[tuple[int, int, int]] = []  # slope, intercept, i
        new, cut, at = [0] * (n + 1), [0] * (n + 1), 0
        for j in range(1, n + 1):
            line = (-count[j - 1], cost[j - 1] + words[j - 1], j - 1)
            while len(hull) > 1 and _hidden(hull[-2], hull[-1], line):
                hull.pop()
            hull.append(line)
            at, x = min(at, len(hull) - 1), lengths[j - 1]
            while at + 1 < len(hull) and hull[at + 1][0] * x + hull[at + 1][1] <= hull[at][0] * x + hull[at][1]:
                at += 1
            slope, intercept, cut[j] = hull[at]
            new[j] = slope * x + intercept + x * count[j] - words[j]
        cost = new
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j:
            out.append(lengths[j - 1])
            j = cut[j]
    return out[::-1]


def _hidden(a: tuple, b: tuple, c: tuple) -> bool:
    """Whether line b is nowhere below both a and c; slopes fall from a to c."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def cut_words(text: str | None, limit: int) -> list[str] | None:
    """Pieces of ``limit`` words each, with the blanks between their words; None for no text."""
    if text is None:
        return None
    at = [w.span() for w in re.finditer(WORDS, text)]
    return [text[at[i][0]:at[min(i + limit, len(at)) - 1][1]] for i in range(0, len(at), limit)]


def pack(docs: DataFrame, plan: PackPlan = PackPlan(), with_text: bool = False) -> DataFrame:
    """One row for each sequence: doc_id, piece, first_word, n_words, padded_length, batch_id.

    ``with_text`` adds the sequence's own text. Every word of every text is in exactly one sequence;
    texts without words (null, empty, blank) give none. Rows that repeat a doc_id are packed one by one.
    A batch holds sequences of one bucket, at most ``budget`` words with padding. ``docs`` needs doc_id
    and text; other columns are neither read nor kept. The histogram has at most ``max_length`` rows.
    """
    limit = plan.max_length
    sized = docs.select("doc_id", "text", word_count("text").alias("size")).filter("size > 0")
    if with_text:
        @F.pandas_udf("array<string>")
        def pieces_of(texts: pd.Series) -> pd.Series:
            return pd.Series([cut_words(t, limit) for t in texts], dtype=object)

        long = pieces_of(F.when(F.col("size") > limit, F.col("text")))
        cut = F.posexplode(F.coalesce(long, F.array("text"))).alias("piece", "text")
        pieces = sized.select("doc_id", "size", cut)
    else:
        pieces = sized.select("doc_id", "size", F.explode(F.sequence(
            F.lit(0), F.floor((F.col("size") - 1) / limit).cast("int"))).alias("piece"))
    pieces = pieces.withColumn("first_word", F.col("piece").cast("long") * limit).withColumn(
        "n_words", F.least(F.col("size") - F.col("first_word"), F.lit(limit)).cast("long"))

    # Whole texts give size // limit full pieces and a rest, so lengths are counted without the pieces.
    lengths = docs.select(word_count("text").alias("size")).filter("size > 0").select(F.explode(F.array(
        F.struct(F.lit(limit).cast("long").alias("len"), F.floor(F.col("size") / limit).alias("n")),
        F.struct((F.col("size") % limit).alias("len"), F.lit(1).cast("long").alias("n")))).alias("p")).select("p.*")
    histogram = sorted((r["len"], r["n"]) for r in lengths.filter("len > 0 and n > 0").groupBy("len")
                       .agg(F.sum("n").alias("n")).collect())
    bounds = optimal_boundaries([x for x, _ in histogram], [n for _, n in histogram], plan.buckets)
    rows, low = [], 0
    for high in bounds:
        each = plan.budget // high
        total = sum(n for x, n in histogram if low < x <= high)
        rows.append((low, high, each, -(-total // (each * BATCHES_PER_GROUP))))
        low = high
    table = table_of(docs.sparkSession, rows, low=pa.int64(), padded_length=pa.int64(), per_batch=pa.int64(), groups=pa.int64())
    placed = pieces.join(F.broadcast(table), (F.col("n_words") > F.col("low")) & (F.col("n_words") <= F.col("padded_length")))
    placed = placed.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece", F.lit(plan.seed)), F.col("groups")))
    line = F.row_number().over(Window.partitionBy("padded_length", "grp").orderBy(
        F.xxhash64("doc_id", "piece", F.lit(plan.seed + 1)), "doc_id", "piece"))
    batch = F.concat_ws("-", "padded_length", "grp", F.floor((line - 1) / F.col("per_batch")))
    return placed.select("doc_id", "piece", "first_word", "n_words", "padded_length", batch.alias("batch_id"),
                         *(["text"] if with_text else []))
