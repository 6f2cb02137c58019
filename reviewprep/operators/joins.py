"""Left joins of per-key tables back onto rows, safe when one key holds a large share of rows.

A per-key table (statistics, codes) joined back with a plain shuffle join sends all rows of a
key to one task: a product holding a third of all reviews would make one task read a third
of the data. Adaptive execution cannot split that partition when the per-key side is an
aggregate over its own exchange, so the split is made explicit here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from reviewprep.session import materialize, shuffle_partitions

# Keys holding at least 1/HOT_KEYS of all rows are hot, so there are at most HOT_KEYS of them.
HOT_KEYS = 1024


def _hashable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (MapType, ArrayType, StructType))]


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, rows_col: str,
                 hot_keys: int | None = None, salts: int | None = None) -> DataFrame:
    """``rows.join(per_key, key, "left")`` without ``rows_col``, with hot keys split off.

    ``per_key`` holds one row per key and ``rows_col`` counts the rows of that key. Keys with
    at least ``1/hot_keys`` of all counted rows are hot; there are at most ``hot_keys`` of
    them, so their entries are broadcast (a proven size bound), and their rows, like rows
    with a null key, are spread over ``salts`` shuffle partitions by a hash of the row so no
    task receives a hot key whole. Other keys take an ordinary shuffle join. The per-key
    table is checkpointed once, which also yields the row total that sets the threshold.
    """
    spark = rows.sparkSession
    hot_keys = hot_keys or max(HOT_KEYS, shuffle_partitions(spark))
    salts = salts or shuffle_partitions(spark)
    obs = Observation("per_key_rows")
    # The salt of the per-key side is stored, not a literal: a literal join key would be folded
    # into a filter, leaving the bare key to decide the shuffle partition.
    table = materialize(per_key.withColumn("_salt", F.lit(0).cast("long")).observe(
        obs, F.coalesce(F.sum(rows_col), F.lit(0)).alias("rows")))
    threshold = max(1, -(-int(obs.get["rows"]) // hot_keys))
    values = [c for c in table.columns if c not in (key, rows_col, "_salt")]
    hot = table.filter(F.col(rows_col) >= threshold).select(
        F.col(key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{i}") for i, c in enumerate(values)])
    cold = table.filter(F.col(rows_col) < threshold).drop(rows_col)
    d = rows.join(F.broadcast(hot), rows[key] == F.col("_hot_key"), "left")
    spread = F.col("_hot_key").isNotNull() | F.col(key).isNull()
    salt = 1 + F.pmod(F.xxhash64(*[F.col(c) for c in _hashable(rows)]), F.lit(salts))
    d = d.withColumn("_salt", F.when(spread, salt).otherwise(F.lit(0)).cast("long"))
    out = d.join(cold, [key, "_salt"], "left")
    is_hot = F.col("_hot_key").isNotNull()
    return out.select(*rows.columns, *[F.when(is_hot, F.col(f"_hot_{i}")).otherwise(F.col(c)).alias(c)
                                       for i, c in enumerate(values)])
