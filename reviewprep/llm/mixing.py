"""Mixing text sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source's documents form shards; within a shard they stand in a seeded order and their words are
cut into blocks of equal length. Sainte-Laguë first gives every source an integer number of words for
its target, then every shard of the source a share of the blocks that hold as many. A shard with a quota
of q of its m blocks takes all blocks q // m times and the other q % m in one run from a seeded start,
past the end on from the beginning. So documents stay whole except where a run starts or ends, and the
words taken from a document follow from its position alone.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewprep.llm.tables import table_of

WORDS = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 2


@dataclass(frozen=True)
class MixPlan:
    """``share``: tokens of the mix for each token there is. ``weights`` repeat over the sources in
    code-point order, null last. No document is taken more than twice. Blocks have ``largest_block`` words,
    in a source of fewer than 64 such blocks a 64th of its own words."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    largest_block: int = 512
    shard_tokens: int = 250_000
    seed: int = 42


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII whitespace; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float) -> list[float]:
    """Each source's tokens in the mix: by weight, but at most ``MAX_PASSES`` times its size. What a
    source can't take is shared again among the others by weight."""
    caps = [MAX_PASSES * n for n in sizes]
    out, left, free = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > caps[i]]
        if not full:
            return [unit * weights[i] if i in free else t for i, t in enumerate(out)]
        for i in full:
            out[i] = float(caps[i])
            left -= caps[i]
            free.remove(i)
    return out


def sainte_lague(votes: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Integer quotas that sum to ``seats`` (or to all of ``most``, if that is less): each seat goes to
    the highest quotient votes / (2 * quota + 1) of a party below its limit in ``most``. Ties go to the
    earlier party."""
    votes, most = np.asarray(votes, dtype=float), np.asarray(most, dtype=np.int64)
    seats = min(int(seats), int(most[votes > 0].sum()))
    if seats <= 0:
        return [0] * len(votes)
    # The quotas for any common divisor are a stage of the highest-quotient order, so start at one.
    low, high = 0.0, 2.0 * (seats + len(votes)) / votes[votes > 0].min()
    for _ in range(100):
        rate = (low + high) / 2
        low, high = (rate, high) if _quotas(votes, rate, most).sum() <= seats else (low, rate)
    quota = _quotas(votes, low, most)
    heap = [(-v / (2 * q + 1), i) for i, (v, q, m) in enumerate(zip(votes, quota, most)) if v > 0 and q < m]
    heapq.heapify(heap)
    for _ in range(seats - int(quota.sum())):
        _, i = heapq.heappop(heap)
        quota[i] += 1
        if quota[i] < most[i]:
            heapq.heappush(heap, (-votes[i] / (2 * quota[i] + 1), i))
    return quota.tolist()


def _quotas(votes: np.ndarray, rate: float, most: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.maximum(votes * rate - 0.5, 0)), most).astype(np.int64)


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """``docs`` (with doc_id, text, source) plus a struct column ``mix``: what the mix takes of each row.

    Fields: ``size`` in words, ``source_size``, ``target`` of the row's source, ``taken`` words (repeats
    counted), and the position and block choice that ``taken_text`` needs. Rows with a null source form
    a source of their own. Null and empty texts have size 0 and give nothing. Repeated rows count one by
    one. An existing column ``mix`` is replaced. Sources are few enough to list on the driver; a source
    of any size is split into shards of about ``shard_tokens`` words.
    """
    spark, rows = docs.sparkSession, docs.drop("mix")
    sized = rows.select("source", word_count("text").alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources = sorted(((r["source"], int(r["n"])) for r in sources), key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [n for _, n in sources]
    want = targets(sizes, [plan.weights[i % len(plan.weights)] for i in range(len(sizes))], plan.share)
    quotas = sainte_lague(want, round(sum(want)), [MAX_PASSES * n for n in sizes])
    # A small source needs small blocks to come close to its target; those of the others don't depend on it.
    table = table_of(
        spark, [(s, n, t, q, -(-n // plan.shard_tokens) or 1, max(1, min(plan.largest_block, n // 64)))
                for (s, n), t, q in zip(sources, want, quotas)],
        _source=pa.string(), _source_size=pa.int64(), _target=pa.float64(), _quota=pa.int64(), _shards=pa.int64(),
        _block=pa.int64())

    def placed(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(table), df["source"].eqNullSafe(F.col("_source")))
        return joined.withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(plan.seed)), F.col("_shards")))

    def share_out(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("_shard")
        blocks, words = -(-shards["_n"] // shards["_block"]), shards["_n"].sum()
        seats = round(shards["_quota"].iloc[0] * blocks.sum() / words) if words else 0
        return shards.assign(_quota=sainte_lague(shards["_n"], seats, MAX_PASSES * blocks))

    shards = placed(rows.select("doc_id", "source", word_count("text").alias("_size")))
    shards = (shards.groupBy(F.coalesce("_source", F.lit("")).alias("_name"), F.isnull("_source").alias("_none"), "_shard")
              .agg(F.sum("_size").alias("_n"), F.first("_quota").alias("_quota"), F.first("_block").alias("_block")))
    # One row for each shard, so even the largest source is a short table here.
    shards = shards.groupBy("_name", "_none").applyInPandas(share_out, shards.schema)
    before = Window.partitionBy("_name", "_none", "_shard").orderBy(
        F.xxhash64("doc_id", F.lit(plan.seed + 1)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_name", "_none", "_shard")
    lined = placed(rows.withColumn("_size", word_count("text"))).drop("_quota", "_block").withColumns(
        {"_name": F.coalesce("_source", F.lit("")), "_none": F.isnull("_source")})
    lined = lined.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    lined = lined.join(shards, ["_name", "_none", "_shard"])
    m = F.greatest(F.ceil(F.col("_n") / F.col("_block")), F.lit(1)).cast("long")
    lined = lined.withColumns({"_blocks": m, "_rest": F.col("_quota") % m, "_passes": F.floor(F.col("_quota") / m)})
    phase = F.pmod(F.xxhash64("_name", "_shard", F.lit(plan.seed)), F.col("_blocks"))
    lined = lined.withColumn("_phase", phase)

    def chosen(position: Column) -> Column:
        """Words in chosen blocks among the first ``position`` words of the shard."""
        block, first, stop = F.col("_block"), F.col("_phase"), F.col("_phase") + F.col("_rest")
        run = F.greatest(F.least(position, stop * block) - first * block, F.lit(0))
        return run + F.least(position, F.greatest(stop - F.col("_blocks"), F.lit(0)) * block)

    end = F.col("_start") + F.col("_size")
    taken = F.col("_passes") * F.col("_size") + chosen(end) - chosen(F.col("_start"))
    fields = {"size": "_size", "source_size": "_source_size", "target": "_target", "taken": taken.cast("long"),
              "start": "_start", "passes": "_passes", "rest": "_rest", "blocks": "_blocks", "phase": "_phase",
              "block": "_block"}
    mix = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    return lined.select(*rows.columns, mix.alias("mix"))


def chosen_ranges(start: int, size: int, block: int, rest: int, blocks: int, phase: int) -> list[tuple[int, int]]:
    """The word ranges of a document that lie in the run of ``rest`` chosen blocks from block ``phase`` on."""
    stop = phase + rest
    runs = [(0, (stop - blocks) * block), (phase * block, stop * block)]
    inside = [(max(a - start, 0), min(b - start, size)) for a, b in runs]
    return [(a, b) for a, b in inside if a < b]


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: ``mixed`` without ``mix``, one row for each pass over a document.

    A full pass keeps the text as it is. A pass over chosen blocks keeps their words with the blanks
    between them, and a line break where blocks are left out. Documents of which nothing is taken go.
    """
    @F.pandas_udf("array<string>")
    def passes(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.Series]:
        for texts, mix in batches:
            out = []
            for text, m in zip(texts, mix.itertuples(index=False)):
                rows = [text] * m.passes if m.size else []
                ranges = chosen_ranges(m.start, m.size, m.block, m.rest, m.blocks, m.phase) if m.size else []
                if ranges:
                    at = [w.span() for w in re.finditer(WORDS, text)]
                    rows.append("\n".join(text[at[a][0]:at[b - 1][1]] for a, b in ranges))
                out.append(rows)
            yield pd.Series(out, dtype=object)

    kept = [F.col("_text").alias("text") if c == "text" else F.col(c) for c in mixed.columns if c != "mix"]
    return mixed.withColumn("_text", F.explode(passes("text", "mix"))).select(*kept)
