"""A Merkle manifest of a table, and a check of received rows against it.

Every row is a leaf. The leaves of each group form a binary tree in key order, and the roots of all groups form a
tree of their own, whose root names the whole table. On each level two neighbours become the digest of their
joined digests; a last node without a neighbour is digested alone.

The tree is persistent: a changed leaf doesn't rewrite it but makes a new version, which copies only the leaf's
ancestors and shares every other node. Trees are cut into aligned blocks of ``1 << BLOCK_LEVELS`` nodes. Block
roots are the nodes of the next tier, so each tier is a thousandth of the one below and no task holds more than a
block of it. On the way back down each block learns the siblings above it; with them the task of a block carries
its new versions on through the upper tiers up to their roots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.tables import small_side
from reviewprep.operators.ranking import global_rank
from reviewprep.session import write_temp_table

BLOCK_LEVELS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, pos long, n long, digest string"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, ``:`` and the value, or ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def join_digests(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def levels_of(nodes: list[str], total: int, block_levels: int) -> list[list[str]]:
    """The levels of one block, from its nodes to its root; ``total`` nodes make up the whole tier of its tree."""
    levels = [nodes]
    for _ in range(min(block_levels, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([join_digests(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[str]:
    """For each level the sibling met on the way up from node ``i``, after ``<`` or ``>`` for its side, or nothing."""
    found = []
    for level in levels[:-1]:
        other = i ^ 1
        found.append(("<" if other < i else ">") + level[other] if other < len(level) else "")
        i >>= 1
    return found


def copied_ancestors(digest: str, path: Sequence[str]) -> list[str]:
    """The new digests from the parent of a changed node up to the root."""
    copies = []
    for other in path:
        digest = join_digests(other[1:], digest) if other[:1] == "<" else join_digests(digest, other[1:])
        copies.append(digest)
    return copies


def _sorted(block: pa.Table) -> pa.Table:
    return block.sort_by("pos")


def _blocks(nodes: DataFrame, block_levels: int):
    return nodes.groupBy("tree", F.shiftright("pos", block_levels).alias("block"))


def next_tier(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The roots of all blocks, as nodes."""
    def root(key: tuple, block: pa.Table) -> pa.Table:
        total = block["n"][0].as_py()
        digest = levels_of(_sorted(block)["digest"].to_pylist(), total, block_levels)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "n": [(total - 1 >> block_levels) + 1],
                         "digest": [digest]})

    return write_temp_table(_blocks(nodes, block_levels).applyInArrow(root, NODE), "merkle-tier")


def tiers_up(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes`` and all tiers above, up to one node for each tree."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tiers.append(next_tier(tiers[-1], block_levels))
    return tiers


def paths_down(tiers: list[DataFrame], paths: DataFrame, block_levels: int) -> DataFrame:
    """Carry ``paths`` (tree, pos, path, subroot) of the last tier down to the nodes of the first one."""
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, upper = _sorted(block), above["path"][0].as_py()
        levels = levels_of(block["digest"].to_pylist(), block["n"][0].as_py(), block_levels)
        found = [siblings(levels, i) + upper for i in range(len(block))]
        return pa.table({"tree": block["tree"], "pos": block["pos"], "path": pa.array(found, pa.list_(pa.string())),
                         "subroot": pa.array([above["subroot"][0].as_py()] * len(block), pa.string())})

    for nodes in reversed(tiers[:-1]):
        paths = _blocks(nodes, block_levels).cogroup(paths.groupBy("tree", "pos")).applyInArrow(
            extend, "tree long, pos long, path array<string>, subroot string")
    return paths


def verify_rows(rows: DataFrame, received: Mapping[str, str] | None = None, columns: Sequence[str] = DOCUMENT_COLUMNS,
                group: str = "lang", key: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``rows`` and, for each row, whether what was received still belongs to it.

    ``received`` names, for columns that may have changed on the way, the column with the received value. Returns
    for each row ``key``, ``leaf``, ``subroot`` of its group, ``root``, ``path`` (siblings from the leaf to the root:
    side and digest, empty where there is none), ``copies`` (the ancestors that the received row's version
    copies; null if the row is unchanged, as it shares all nodes), ``received_root`` and ``verified``.

    Nulls are values of their own, also as group and key, and come first. Rows with one key are ordered by
    their digests. An empty table gives an empty result. Other columns of ``rows`` are ignored.
    """
    now = {c: F.col((received or {}).get(c, c)) for c in columns}
    same = F.lit(True)
    for c in received or {}:
        same &= F.col(c).eqNullSafe(now[c])
    leaves = write_temp_table(rows.select(
        F.col(group).alias("grp"), F.col(key).alias("key"), row_digest([F.col(c) for c in columns]).alias("digest"),
        F.when(~same, row_digest(list(now.values()))).alias("changed")), "merkle-leaves")
    ranked = global_rank(leaves, [F.asc_nulls_first(c) for c in ("grp", "key", "digest", "changed")])
    groups = ranked.groupBy("grp").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("n"))
    groups = write_temp_table(groups, "merkle-groups")
    known = small_side(groups.withColumnRenamed("grp", "_grp"))
    placed = ranked.join(known, F.col("grp").eqNullSafe(F.col("_grp"))).withColumn("pos", F.col("rank") - F.col("tree"))

    tiers = tiers_up(placed.select("tree", "pos", "n", "digest"), block_levels)
    roots = global_rank(tiers[-1].select("tree", "digest"), ["tree"], "pos")
    roots = roots.withColumnRenamed("tree", "grp_tree").withColumns(
        {"tree": F.lit(0).cast("long"), "n": F.lit(groups.count()).cast("long")})
    top = tiers_up(roots.select("tree", "pos", "n", "digest"), block_levels)
    last = top[-1].select("tree", "pos", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    above = paths_down(top, last, block_levels).select("pos", "path").join(roots, "pos").select(
        F.col("grp_tree").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"))
    above = write_temp_table(paths_down(tiers[1:], above, block_levels) if len(tiers) > 1 else above, "merkle-paths")

    kind = rows.schema[key].dataType.simpleString()

    def verify(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, subroot = _sorted(block), upper["subroot"][0].as_py()
        digests, upper_path = block["digest"].to_pylist(), upper["path"][0].as_py()
        levels = levels_of(digests, block["n"][0].as_py(), block_levels)
        # Unchanged rows share one version, whose root follows from the block's own nodes.
        root = copied_ancestors(levels[-1][0], upper_path)[-1:] or levels[-1]
        paths = [siblings(levels, i) + upper_path for i in range(len(digests))]
        changed = block["changed"].to_pylist()
        copies = [None if c is None else copied_ancestors(c, p) for c, p in zip(changed, paths)]
        versions = [root[0] if c is None else (new[-1] if new else c) for c, new in zip(changed, copies)]
        n = len(digests)
        return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": pa.array([subroot] * n, pa.string()),
                         "root": pa.array(root * n, pa.string()), "path": pa.array(paths, pa.list_(pa.string())),
                         "copies": pa.array(copies, pa.list_(pa.string())),
                         "received_root": pa.array(versions, pa.string())})

    blocks = _blocks(placed.select("tree", "pos", "n", "digest", "key", "changed"), block_levels)
    found = blocks.cogroup(above.groupBy("tree", "pos")).applyInArrow(
        verify, f"key {kind}, leaf string, subroot string, root string, path array<string>, copies array<string>, "
                "received_root string")
    return found.withColumn("verified", F.col("received_root") == F.col("root")).withColumnRenamed("key", key)


def proof_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), "").cast("binary"), 256)
