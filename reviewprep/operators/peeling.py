"""Late rounds of k-core pruning, which read only the edges next to removed keys.

Once a round removes few edges, counting all degrees again costs far more than the round is worth. From then on
degrees are kept, and each removal lowers only those of the neighbours it touches; the touched keys that fall below
their threshold are the next frontier. The edges lie in two copies, one by user and one by item, each in
folders by a hash of its key, so a small frontier reads a few folders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reviewprep.session import remove_scratch_table, shuffle_partitions, write_scratch_table

BROADCAST_KEYS = 1_000_000


def match_keys(rows: DataFrame, keys: DataFrame, cols: Sequence[str], how: str, small: bool | None = None) -> DataFrame:
    """A semi or anti join with a stored key table, in which null is a key like any other. The keys are
    broadcast if they are ``small``, by default up to a bounded number."""
    keys = keys.select(*[F.col(c).alias(f"_key_{c}") for c in cols])
    if small is None:
        small = keys.count() <= BROADCAST_KEYS
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in cols]
    return rows.join(F.broadcast(keys) if small else keys, same, how)


@dataclass
class _Side:
    keys: list[str]
    least: int
    edges: DataFrame
    degrees: DataFrame
    removed: DataFrame | None = None
    lost: DataFrame | None = None  # edges lost by each touched key, and whether the last step touched it


class Peeling:
    """The rounds of one graph; ``step(0)`` removes users and ``step(1)`` items that have too few edges left."""

    def __init__(self, edges: DataFrame, keys: Sequence[list[str]], least: Sequence[int], parts: int | None = None):
        self.spark, self.whole, self.paths = edges.sparkSession, edges, []
        self.parts = parts or shuffle_partitions(self.spark)
        columns = list(dict.fromkeys([*keys[0], *keys[1]]))
        self.sides = []
        for own, k in zip(keys, least):
            laid = edges.select(*columns, self._part(own).alias("_part")).repartition(self.parts, "_part")
            degrees = self._store(edges.groupBy(*own).agg(F.count(F.lit(1)).alias("_deg")))
            self.sides.append(_Side(own, k, self._store(laid, "_part"), degrees))
        self.rows_read = 0

    def _part(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")

    def _store(self, df: DataFrame, by: str | None = None) -> DataFrame:
        table, path = write_scratch_table(df, "peeling", by)
        self.paths.append(path)
        return table

    def _frontier(self, side: _Side) -> DataFrame:
        if side.lost is None:
            return side.degrees.filter(F.col("_deg") < side.least).select(*side.keys)
        touched = side.lost.filter("_fresh").select(*[F.col(c).alias(f"_lost_{c}") for c in side.keys], "_n")
        same = [F.col(c).eqNullSafe(F.col(f"_lost_{c}")) for c in side.keys]
        small = F.broadcast(touched) if touched.count() <= BROADCAST_KEYS else touched
        left = F.col("_deg") - F.col("_n")  # a key without any edge left needs no removal
        return side.degrees.join(small, same).filter((left > 0) & (left < side.least)).select(*side.keys)

    def step(self, which: int) -> tuple[int, int]:
        """Remove the keys of one side that have too few edges; returns how many keys and edges went."""
        side, other = self.sides[which], self.sides[1 - which]
        frontier = self._store(self._frontier(side).withColumn("_part", self._part(side.keys)))
        parts = [r[0] for r in frontier.select("_part").distinct().collect()]
        fresh = other.lost.withColumn("_fresh", F.lit(False)) if other.lost is not None else None
        if not parts:
            other.lost = fresh if fresh is not None else self._store(self._losses(side.edges.limit(0), other))
            return 0, 0
        read = Observation("edges_read")
        near = side.edges.filter(F.col("_part").isin(parts)).observe(read, F.count(F.lit(1)).alias("rows"))
        gone = match_keys(near, frontier, side.keys, "left_semi")
        if other.removed is not None:
            gone = match_keys(gone, other.removed, other.keys, "left_anti")
        gone = self._store(gone.drop("_part"))
        self.rows_read += read.get["rows"]
        side.removed = frontier if side.removed is None else self._store(side.removed.unionByName(frontier))
        losses = self._losses(gone, other)
        if fresh is not None:
            losses = losses.unionByName(fresh).groupBy(*other.keys).agg(F.sum("_n").alias("_n"), F.max("_fresh").alias("_fresh"))
        other.lost = self._store(losses)
        return frontier.count(), gone.count()

    def _losses(self, gone: DataFrame, side: _Side) -> DataFrame:
        return gone.groupBy(*side.keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_fresh", F.lit(True))

    def edges_left(self) -> DataFrame:
        """The edges, with all their columns, that no step has removed."""
        left = self.whole
        for side in self.sides:
            if side.removed is not None:
                left = match_keys(left, side.removed, side.keys, "left_anti")
        return left

    def close(self) -> None:
        """Delete the tables that this object wrote."""
        for path in self.paths:
            remove_scratch_table(self.spark, path)
