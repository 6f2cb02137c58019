"""Periodic runs of words: passages in which the same words come again and again.

A run with period q is a longest stretch in which words q apart are equal, at least four periods and six words
long; q is its smallest period. All runs of a text are found in time that grows little faster than the text:

* Periods are searched by octave, from P up to 2 P. A run of such a period covers one of the boundaries set every
  3 P words with room to spare, so only boundaries are examined.
* Each text is cut into overlapping tiles for each octave (the shortest periods share theirs), and each tile is
  solved without the others: at a boundary, two Z-functions tell for every period how far the words repeat to
  the right and to the left.
* What a tile finds ends at its edges. The fragments are shuffled by text and period and joined where they touch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reviewprep.llm.tables import small_side
from reviewprep.session import write_temp_table

REPEATS = 4
SHORTEST_RUN = 6
SHARED_PERIODS = 32  # periods below this one share their tiles
TILE_WORDS = 4096
TEXTS_TOGETHER = 256
TILES_TOGETHER = 64
RUNS = "array<struct<start: long, length: long, period: long>>"


def word_numbers(text: bytes) -> np.ndarray:
    """A number for each word, equal for equal words of the text. Words stand between ASCII white space."""
    numbers, words = defaultdict(count().__next__), text.split()
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """(lowest period, period limit, first boundary position, position after the last, words around them)."""
    low, high = 1, SHARED_PERIODS
    while REPEATS * low <= len(words) >= SHORTEST_RUN:
        half, spacing = high // 2, 3 * high // 2
        core = spacing * max(8, TILE_WORDS // spacing)
        for start in range(0, len(words), core):
            around = words[max(0, start - 3 * half):start + core + 5 * half]
            yield low, high, start, min(start + core, len(words)), around
        low, high = high, 2 * high


def z_function(s: list[int]) -> list[int]:
    """For each position, how many items from there on equal those from the start on."""
    n, left, right = len(s), 0, 0
    z = [n] + [0] * (n - 1)
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def fragments(low: int, high: int, group: Sequence[tuple[int, int, np.ndarray]]) -> list[tuple[int, int, int, int]]:
    """(tile, period, first, end) for each stretch of a tile in which each word equals the one a period later.

    The tiles of ``group`` (first position, position after the last, words around them) lie side by side in one
    array, with a margin between them, so that short texts cost little each.
    """
    half = high // 2
    pad = 3 * half
    parts, offset, size = [], [], 0
    for start, _, around in group:
        parts += [np.full(pad - min(start, pad), -1, np.int32), around, np.full(5 * half, -2, np.int32)]
        offset.append(size + pad - start)  # from a position in the text to one in the array
        size += sum(map(len, parts[-3:]))
    w, offset = np.concatenate(parts), np.array(offset)
    starts, stops = np.array([(start, stop) for start, stop, _ in group]).T
    found: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
    p = low
    while p < high:
        first = -(-starts // (3 * p)) * 3 * p
        each = np.maximum(-(-(stops - first) // (3 * p)), 0)
        tile = np.repeat(np.arange(len(group)), each)
        at = (first + offset)[tile] + 3 * p * (np.arange(len(tile)) - (np.cumsum(each) - each)[tile])
        near = np.nonzero(w[at[:, None] + np.arange(p, 2 * p)] == w[at][:, None])
        b, q = at[near[0]], near[1] + p
        # A run goes on for one and a half periods on one side at least.
        on = np.zeros(len(b), dtype=bool)
        for sign in (1, -1):
            rows = np.arange(len(b))
            for o in (1, min(2, p + 1), p // 2, p, p + p // 2 - 1):
                rows = rows[w[b[rows] + sign * o] == w[b[rows] + sign * o + q[rows]]]
            on[rows] = True
        where, b, q = tile[near[0][on]], b[on], q[on]
        cuts = np.flatnonzero(np.diff(b, prepend=-1))
        for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(b)]):
            position, own_tile = int(b[i]), int(where[i])
            right = z_function(w[position:position + 5 * p].tolist())
            back = w[position - 3 * p:position + 2 * p][::-1].tolist()
            left = z_function(back[2 * p:] + [-3] + back)[3 * p + 1:]
            in_text = position - int(offset[own_tile])
            for period in q[i:j].tolist():
                l, r = left[2 * p - period], right[period]
                shorter = (period // f for f in prime_factors(period))
                if l + r < 3 * p or any(right[d] >= r + period - d and left[2 * p - d] >= l for d in shorter):
                    continue
                own = found[own_tile, period]
                if own and own[-1][1] >= in_text - l:
                    own[-1][1] = in_text + r
                else:
                    own.append([in_text - l, in_text + r])
        p *= 2
    return [(t, period, a, z) for (t, period), own in found.items() for a, z in own]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into tiles and solve those of one scale together; only the fragments leave the task."""
    names = ["k1", "k2", "period", "first", "end"]
    for batch in batches:
        for i in range(0, len(batch), TEXTS_TOGETHER):
            groups, rows = defaultdict(list), []
            for k1, k2, text in zip(*(c.to_pylist() for c in batch.slice(i, TEXTS_TOGETHER).columns)):
                for low, high, *tile in tiles(word_numbers(text)):
                    groups[low, high].append((k1, k2, tile))
            for scale, members in groups.items():
                for j in range(0, len(members), TILES_TOGETHER):
                    some = members[j:j + TILES_TOGETHER]
                    rows += [(*some[t][:2], *f) for t, *f in fragments(*scale, [m[2] for m in some])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) plus ``runs``: start, length and period of each run, in words, by start and period.

    A text that is null, empty or without runs has an empty list. Rows may repeat and ids may be null: texts are
    told apart by two hashes over id and text. An existing column ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    keys = [F.xxhash64("text"), F.xxhash64(F.lit(1), F.col("doc_id").cast("string"), "text")]
    texts = docs.filter("text is not null").select(
        keys[0].alias("k1"), keys[1].alias("k2"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_solve, "k1 long, k2 long, period long, first long, end long").distinct()

    line = Window.partitionBy("k1", "k2", "period").orderBy("first", "end")
    apart = F.col("first") > F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    parts = parts.withColumn("part", F.sum("apart").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("k1", "k2", "period", "part").agg(F.min("first").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    whole = whole.withColumn("length", length).filter(
        F.col("length") >= F.greatest(F.lit(SHORTEST_RUN), REPEATS * F.col("period")))
    # A stretch also repeats at multiples of its period; only the smallest one counts.
    runs = whole.groupBy("k1", "k2", "start", "length").agg(F.min("period").alias("period"))
    runs = runs.groupBy("k1", "k2").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("r"))
    runs = runs.select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.transform(
        "r", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))
    runs = small_side(write_temp_table(runs, "runs"), rows=100_000)
    joined = docs.join(runs, (keys[0] == F.col("_k1")) & (keys[1] == F.col("_k2")), "left")
    return joined.select(*[docs[c] for c in docs.columns], F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))


def most_repeated(runs: Column) -> Column:
    """The run with the most repeats; among equals the first, then the one with the shortest period. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        # length / period compared as whole numbers; runs come in order, so an equal one doesn't win.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


@F.pandas_udf(StringType())
def collapse_runs(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The text with only the first period of each run, its words joined by single blanks; a null text is empty."""
    out = []
    for text, own in zip(texts, runs):
        words = (text or "").encode().split()
        if len(own):
            keep = np.ones(len(words), dtype=bool)
            for run in own:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        out.append(b" ".join(words).decode())
    return pd.Series(out, dtype=object)
