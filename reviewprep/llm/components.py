"""Connected components of a graph of any size, by randomised contraction.

In each step every vertex joins the neighbour (or itself) with the smallest hash under that step's
seed. Edges are rewritten between the vertices joined, and loops and repeats vanish. The number of
vertices with edges left falls by a constant factor in expectation, whatever the graph's shape, so
long chains take a logarithmic number of steps too. All tables stay distributed; each step's are
stored in the shared checkpoint folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.session import write_temp_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (src, dst: long).

    ``component`` is the smallest vertex that can be reached. Repeated edges, loops and both
    directions are allowed; edges with a null end are skipped. No edges give no rows.
    """
    edges = write_temp_table(edges.filter("src <> dst").select("src", "dst").distinct(), "links")
    steps = []
    while edges.count():
        both = edges.union(edges.select("dst", "src"))
        rank = F.struct(F.xxhash64("dst", F.lit(len(steps))), "dst")
        own = F.struct(F.xxhash64("src", F.lit(len(steps))), "src")
        # The key is part of the hash order, so equal hashes still give one choice.
        joined = (both.groupBy("src").agg(F.min(rank).alias("best"))
                  .select(F.col("src").alias("vertex"), F.least(_plain(own), _plain("best"))["id"].alias("head")))
        joined = write_temp_table(joined, "heads")
        steps.append(joined)
        heads = [joined.select(F.col("vertex").alias(c), F.col("head").alias(f"{c}_head")) for c in ("src", "dst")]
        edges = write_temp_table(
            edges.join(heads[0], "src").join(heads[1], "dst").filter("src_head <> dst_head")
            .select(F.least("src_head", "dst_head").alias("src"), F.greatest("src_head", "dst_head").alias("dst"))
            .distinct(), "links")
    if not steps:
        return edges.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    members = steps[0]
    for later in steps[1:]:
        after = later.select(F.col("vertex").alias("head"), F.col("head").alias("next"))
        members = members.join(after, "head", "left").select("vertex", F.coalesce("next", "head").alias("head"))
    members = write_temp_table(members, "members")
    # Stored before it is joined, so that a component with very many members can be split.
    names = write_temp_table(members.groupBy("head").agg(F.min("vertex").alias("component")), "names")
    return members.join(names, "head").select("vertex", "component")


def _plain(pair):
    """The pair with fields named alike, so that two of them compare."""
    pair = F.col(pair) if isinstance(pair, str) else pair
    return pair.cast("struct<hash: bigint, id: bigint>")
