"""Iterated degree pruning (k-core) of the user-item interaction graph.

The loop runs on a narrow edge table. Each step aggregates degrees (partial aggregation, only
``(key, count)`` pairs are shuffled), writes the keys that fall below the threshold to the
checkpoint folder, and removes their edges with an anti-join. When the removed-key table is
small (its row count and key bytes are observed, so the size is proven) the anti-join is a broadcast and the
edges are not shuffled at all; otherwise it is a shuffle join. The surviving edges are
written to the checkpoint folder once per round (and after any shuffled anti-join), so every
round starts from a plan without lineage: plan size stays constant however many rounds run,
and a lost executor costs one round, not the loop. The stop rule needs no extra pass: a step removed
rows exactly when it found a key below its threshold.

The edge table is written as Parquet rather than as an RDD checkpoint: one job per write
instead of a compute job plus a copy job, and compressed, dictionary-encoded key columns
instead of uncompressed serialized rows, which matters when the edge table is terabytes. The
removed-key tables are small aggregates and keep the cheaper checkpoint. Once a round's table
is written, nothing reads the one before it, so the loop deletes it: scratch storage stays at
about two edge tables however many rounds run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewprep.operators.joins import join_per_key
from reviewprep.operators.peeling import Peeling, match_keys
from reviewprep.session import materialize, remove_scratch_table, write_scratch_table

DEFAULT_BROADCAST_KEYS = 2_000_000
# Upper bound on the summed key bytes of a broadcast removed-key table; each executor holds it.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Rounds that remove less than this share of a table of at least this many rows go on from a frontier.
FRONTIER_SHARE = 0.05
FRONTIER_ROWS = 50_000_000


@dataclass
class KCoreRound:
    round: int
    rows_after_users: int
    rows_after_items: int
    users_removed: int
    items_removed: int


@dataclass
class KCoreResult:
    edges: DataFrame
    input_rows: int
    rounds: list[KCoreRound] = field(default_factory=list)
    converged: bool = False

    @property
    def rows(self) -> int:
        return self.rounds[-1].rows_after_items if self.rounds else self.input_rows

    def report(self, spark) -> DataFrame:
        """One row per round: rows after the user step and after the item step."""
        rows = [("input", 0, self.input_rows, 0, 0)]
        for r in self.rounds:
            rows.append(("round", r.round, r.rows_after_items, r.users_removed, r.items_removed))
        return spark.createDataFrame(
            rows, "stage string, round int, rows long, users_removed long, items_removed long")


def _prune_step(edges: DataFrame, keys: list[str], k: int, broadcast_keys: int,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES):
    """Remove edges whose key has fewer than ``k`` edges.

    Returns (edges, keys removed, rows removed, shuffled). The removed keys are written to
    the checkpoint folder, and their count, row total and key bytes are observed during that
    write, so the step costs one aggregation pass; the removed keys are broadcast only when
    both their count and their bytes are under the bounds. The returned edges are lazy: a broadcast anti-join
    that the next pass evaluates on the fly, or a shuffle join that the caller materialises.
    """
    deg = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("_deg"))
    obs = Observation("removed_keys")
    key_bytes = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys), F.lit(0))
    bad = materialize(deg.filter(F.col("_deg") < k).observe(
        obs, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_deg"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(key_bytes), F.lit(0)).alias("bytes")))
    n_bad, rows_removed, n_bytes = int(obs.get["n"]), int(obs.get["rows"]), int(obs.get["bytes"])
    if n_bad == 0:
        return edges, 0, 0, False
    small = n_bad <= broadcast_keys and n_bytes <= broadcast_bytes
    return match_keys(edges, bad, keys, "left_anti", small), n_bad, rows_removed, not small


def kcore(
    edges: DataFrame,
    min_user: int = 5,
    min_item: int = 5,
    max_rounds: int | None = 10,
    user_col: str = "user_id",
    item_col: str = "parent_asin",
    group_cols: Sequence[str] = (),
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    on_round: Callable[[int, DataFrame], None] | None = None,
    frontier_rows: int = FRONTIER_ROWS,
) -> KCoreResult:
    """Alternate user and item pruning until a round removes nothing or ``max_rounds`` ran.

    Item degrees are counted after the same round's user removal. With ``group_cols`` the
    pruning runs independently inside each group (degrees only see rows of the same group);
    a group that stopped changing stays at its fixpoint, so one shared loop gives each group
    exactly its own result. Rows with a null user or item never survive. ``max_rounds=None``
    iterates to the true k-core. ``on_round(r, edges)`` is called with the input (``r = 0``)
    and with the edges left after each round; reading them costs one scan.

    Once a round removes few edges of a table of ``frontier_rows`` or more, later rounds read only the
    edges next to removed keys (see ``peeling``). Smaller tables are counted again faster than laid out for that.
    """
    group_cols = list(group_cols)
    spark = edges.sparkSession
    # Folders this call wrote whose tables only the loop reads. With a callback, the caller may
    # keep a round's table, so nothing is deleted.
    scratch: list[str] = []

    def write(df: DataFrame) -> DataFrame:
        table, path = write_scratch_table(df, "kcore_edges")
        if on_round is None:
            for old in scratch:
                remove_scratch_table(spark, old)
            scratch[:] = [path]
        return table

    obs = Observation("kcore_input")
    cur = write(edges.filter(F.col(user_col).isNotNull() & F.col(item_col).isNotNull())
                .observe(obs, F.count(F.lit(1)).alias("rows")))
    n = int(obs.get["rows"])
    result = KCoreResult(edges=cur, input_rows=n)
    if on_round:
        on_round(0, cur)
    r = 0
    while max_rounds is None or r < max_rounds:
        r += 1
        after_users, nu, ru, shuffled = _prune_step(
            cur, group_cols + [user_col], min_user, broadcast_keys, broadcast_bytes)
        if shuffled:
            # Kept until the round's own table is written, which reads it.
            after_users, path = write_scratch_table(after_users, "kcore_edges")
            scratch.append(path)
        before, n = n, n - ru
        rows_after_users = n
        after_items, ni, ri, _ = _prune_step(
            after_users, group_cols + [item_col], min_item, broadcast_keys, broadcast_bytes)
        n -= ri
        if nu or ni:
            cur = write(after_items)
        result.rounds.append(KCoreRound(r, rows_after_users, n, nu, ni))
        if on_round:
            on_round(r, cur)
        if nu == 0 and ni == 0:
            result.converged = True
            break
        if n >= frontier_rows and before - n < FRONTIER_SHARE * before:
            _peel(result, cur, [group_cols + [user_col], group_cols + [item_col]], (min_user, min_item), max_rounds, on_round)
            return result
    result.edges = cur
    return result


def _peel(result: KCoreResult, edges: DataFrame, keys: Sequence[list[str]], least: Sequence[int], max_rounds: int | None,
          on_round: Callable[[int, DataFrame], None] | None) -> None:
    """Carry on the rounds of ``result`` from a frontier; ``edges`` are those its last round left."""
    peeling, n = Peeling(edges, keys, least), result.rows
    while not result.converged and (max_rounds is None or len(result.rounds) < max_rounds):
        users, user_rows = peeling.step(0)
        items, item_rows = peeling.step(1)
        n -= user_rows + item_rows
        result.rounds.append(KCoreRound(len(result.rounds) + 1, n + item_rows, n, users, items))
        result.converged = not users and not items
        if on_round:
            on_round(len(result.rounds), peeling.edges_left())
    result.edges = write_scratch_table(peeling.edges_left(), "kcore_edges")[0]
    if on_round is None:
        peeling.close()


def filter_by_degree(df: DataFrame, key: str, k: int) -> DataFrame:
    """Keep rows whose ``key`` has at least ``k`` rows (rows, not distinct partners); null keys drop.
    Rows of keys that hold a large share of the table stay spread over many tasks."""
    present = df.filter(F.col(key).isNotNull())
    kept = (present.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k)
            .withColumn("_kept", F.lit(True)))
    return join_per_key(present, kept, key, "_n").filter("_kept").drop("_kept")


def filter_active_users(df: DataFrame, k: int = 5, user_col: str = "user_id") -> DataFrame:
    return filter_by_degree(df, user_col, k)


def filter_popular_items(df: DataFrame, k: int = 5, item_col: str = "parent_asin") -> DataFrame:
    return filter_by_degree(df, item_col, k)
