"""Multi-index hashing of binary codes, and the split of a search into blocks.

A code of 64 bits is cut into four substrings, each with its own index. If two codes differ in at most
r bits, some substring differs in at most r // 4 bits (pigeonhole), so probing all values that close to
the query's substrings retrieves every code within r bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, PARTS, WIDTH = 64, 4, 16
FLIPS = np.argsort(np.bitwise_count(np.arange(1 << WIDTH, dtype=np.uint32)), kind="stable")
FLIPS_UP_TO = np.cumsum(np.bincount(np.bitwise_count(np.arange(1 << WIDTH, dtype=np.uint32)), minlength=WIDTH + 1))
INDEX_ROWS, QUERY_ROWS = 16_384, 4_096


class MultiIndex:
    """One index for each 16-bit substring of ``codes`` (uint64)."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = [(codes >> np.uint64(WIDTH * p) & np.uint64(0xFFFF)).astype(np.int64) for p in range(PARTS)]
        self.rows = [np.argsort(p, kind="stable") for p in parts]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(p, minlength=1 << WIDTH))]) for p in parts]

    def probe(self, code: np.uint64, part: int, least: int, most: int) -> np.ndarray:
        """Rows whose substring ``part`` differs from that of ``code`` in ``least`` to ``most`` bits."""
        flips = FLIPS[FLIPS_UP_TO[least - 1] if least else 0:FLIPS_UP_TO[most]]
        values = (int(code) >> WIDTH * part & 0xFFFF) ^ flips
        starts = self.starts[part]
        first, n = starts[values], starts[values + 1] - starts[values]
        first, n = first[n > 0], n[n > 0]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return self.rows[part][np.repeat(first, n) + inside]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """All rows at most ``radius`` bits from ``code``, ascending."""
        found = np.zeros(len(self.codes), dtype=bool)
        for part in range(PARTS):
            found[self.probe(code, part, 0, min(radius // PARTS, WIDTH))] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]

    def nearest(self, code: np.uint64, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(rows, distances) of all codes at most as far as the ``k``-th nearest, row ``skip`` left out.

        The search radius grows one substring at a time. After radius r in the first p substrings and
        r - 1 in the others, every code closer than 4 * r + p bits is verified; the search ends once the
        k-th distance lies below that.
        """
        distance = np.full(len(self.codes), BITS + 1)
        for radius in range(WIDTH + 1):
            for part in range(PARTS):
                rows = self.probe(code, part, radius, radius)
                distance[rows] = np.bitwise_count(self.codes[rows] ^ code)
                if skip >= 0:
                    distance[skip] = BITS + 1
                sure = PARTS * radius + part + 1
                if np.count_nonzero(distance < sure) >= k:
                    kth = np.partition(distance, k - 1)[k - 1]
                    rows = np.flatnonzero(distance <= kth)
                    return rows, distance[rows]
        rows = np.flatnonzero(distance <= BITS)
        return rows, distance[rows]


def search_blocks(index: DataFrame, queries: DataFrame, columns: list[str], schema: str,
                  search: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], Iterator[pa.Table]]) -> DataFrame:
    """Runs ``search(index block, query block)`` for every pair of blocks.

    Both tables hold ``id`` and ``columns``. Blocks have about ``INDEX_ROWS`` and ``QUERY_ROWS`` rows, by a
    hash of the id, so equal or crowded values spread evenly and a task's memory is bounded.
    """
    n_index = max(1, -(-index.count() // INDEX_ROWS))
    n_query = max(1, -(-queries.count() // QUERY_ROWS))
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.select("id", *columns, block(n_index, 1).alias("a"), every(n_query).alias("b"))
    right = queries.select("id", *columns, every(n_index).alias("a"), block(n_query, 2).alias("b"))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        tables = list(search(_arrays(a, columns), _arrays(b, columns))) if a.num_rows and b.num_rows else []
        return pa.concat_tables(tables) if tables else pa.table({f.name: pa.array([], f.type) for f in out})

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(run, schema)


def _arrays(table: pa.Table, columns: list[str]) -> dict[str, np.ndarray]:
    """Columns as numpy arrays, rows in order of id; lists of equal length become a matrix."""
    table = table.sort_by("id")
    out = {}
    for c in ("id", *columns):
        values = table.column(c).combine_chunks()
        if pa.types.is_list(values.type):
            out[c] = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        else:
            out[c] = values.to_numpy(zero_copy_only=False)
    return out
