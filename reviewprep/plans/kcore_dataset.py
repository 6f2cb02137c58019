"""Assemble ready-made dense interaction sets for chosen categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.functions.numeric import parse_long
from reviewprep.operators.reports import density_stats
from reviewprep.operators.sampling import sample_per_group
from reviewprep.sources.conform import union_splits
from reviewprep.sources.readers import configured_categories
from reviewprep.sources.sinks import write_partitioned, write_table

OUTPUT_COLUMNS = ("category", "user_id", "parent_asin", "rating", "timestamp")


@dataclass
class KCoreDataset:
    data: DataFrame
    density: DataFrame
    accepted: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)
    path: str | None = None


def build_kcore_dataset(kcore: DataFrame, catalog: DataFrame, categories: Sequence[str] | None = None,
                        max_samples: int | None = 200_000, strict: bool = True, seed: int = 42,
                        output_dir: str | None = None, combine: bool = True) -> KCoreDataset:
    """Typed dense sets of the requested categories with per-category density statistics.

    A category not marked ``has_kcore`` is rejected. With ``strict`` a category holding a
    timestamp that is null, empty or not an integer fails and is skipped; otherwise such
    values become null. Each category is capped at ``max_samples`` rows by exact sampling.
    """
    wanted = list(categories) if categories is not None else configured_categories(catalog, "default_kcore")
    allowed = set(configured_categories(catalog, "has_kcore"))
    accepted = [c for c in wanted if c in allowed]
    rejected = [c for c in wanted if c not in allowed]
    rows = union_splits(kcore).filter(F.col("category").isin(accepted))
    ts = parse_long(F.col("timestamp"))
    typed = rows.withColumn("_ts", ts)
    failed: list[str] = []
    if strict and accepted:
        failed = sorted(r[0] for r in typed.filter(F.col("_ts").isNull()).select("category").distinct().collect())
        typed = typed.filter(~F.col("category").isin(failed)) if failed else typed
    typed = typed.withColumn("timestamp", F.col("_ts")).drop("_ts")
    identity = ["user_id", "parent_asin", "rating", "timestamp", "split"]
    capped = sample_per_group(typed, max_samples, ["category"], identity, seed).select(*OUTPUT_COLUMNS)
    path = None
    if output_dir:
        path = (write_table(capped, f"{output_dir.rstrip('/')}/combined_kcore") if combine
                else write_partitioned(capped, f"{output_dir.rstrip('/')}/per_category", "category"))
    return KCoreDataset(capped, density_stats(capped), [c for c in accepted if c not in failed],
                        rejected, failed, path)
