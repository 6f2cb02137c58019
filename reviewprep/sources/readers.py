"""Scans of landed review tables.

Categories are a column, not a file per category: a filter on ``category`` prunes partitions
of a ``partitionBy("category")`` table and is pushed into Parquet row groups otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.operators.sampling import sample_per_group
from reviewprep.session import is_outside, small_values


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_category(reviews: DataFrame, category: str, sample_size: int | None = None,
                  seed: int = 42, identity: Sequence[str] = ("review_id",)) -> DataFrame:
    """One category's rows (exact name match), whole or an exact reproducible sample."""
    rows = reviews.filter(F.col("category") == F.lit(category))
    return sample_per_group(rows, sample_size, (), identity, seed)


@dataclass
class LoadResult:
    data: DataFrame
    loaded: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [(c, True) for c in self.loaded] + [(c, False) for c in self.failed]
        return spark.createDataFrame(rows, "category string, loaded boolean")


def configured_categories(catalog: DataFrame, flag: str = "configured") -> list[str]:
    """Catalogue categories with ``flag`` true, ascending (the catalogue is a small dimension)."""
    return [r[0] for r in catalog.filter(F.col(flag)).select("category").orderBy("category").collect()]


def scan_categories(reviews: DataFrame, categories: Sequence[str],
                    sample_size_per_category: int | None = None, seed: int = 42,
                    identity: Sequence[str] = ("review_id",)) -> LoadResult:
    """Rows of the requested categories, each optionally capped by exact sampling.

    A requested category without rows is reported as failed and contributes nothing.
    """
    wanted = list(dict.fromkeys(categories))
    rows = reviews.filter(F.col("category").isin(wanted))
    present = {r[0] for r in rows.select("category").distinct().collect()}
    loaded = [c for c in wanted if c in present]
    failed = [c for c in wanted if c not in present]
    data = sample_per_group(rows, sample_size_per_category, ["category"], identity, seed)
    return LoadResult(data, loaded, failed)


def list_categories(reviews: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Distinct categories holding data, ascending; the configured list when there are none."""
    present = reviews.select("category").filter(F.col("category").isNotNull()).distinct()
    if catalog is not None and present.isEmpty():
        return catalog.filter(F.col("configured")).select("category").distinct().orderBy("category")
    return present.orderBy("category")


def scan_directory(reviews: DataFrame, kcore: DataFrame,
                   columns: Sequence[str] = ("user_id", "parent_asin")) -> DataFrame:
    """Rows per category from a ready-made dense set where one exists, else from full reviews.

    Adds ``source`` ('kcore' or 'reviews'); ``review_id`` is null for dense-set rows. The set of
    dense categories is a distinct over a category column, joined as a broadcast anti-join.
    """
    dense = small_values(kcore, "category")
    full = reviews.filter(is_outside(F.col("category"), dense))
    left = full.select("category", F.lit("reviews").alias("source"), *columns,
                       F.col("review_id").cast("bigint"))
    right = kcore.select("category", F.lit("kcore").alias("source"), *columns,
                         F.lit(None).cast("bigint").alias("review_id"))
    return left.unionByName(right)


CATEGORY_FILE = r"([^/]+)_(?:reviews|5core)\.parquet(?:/[^/]*)?$"
CATEGORY_FILE_COLUMNS = ("category", "source", "user_id", "parent_asin", "rating", "timestamp", "title", "text",
                         "verified_purchase")


def file_path() -> Column:
    """The path of each row's file. Spark gives it as a URI, in which a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def load_category_files(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """One typed table from a folder of Parquet tables named ``{category}_reviews.parquet`` or
    ``{category}_5core.parquet``, whose columns may differ.

    The category is the name without its ending; ``source`` tells the ending. A category with both
    takes its rows from the dense set only. Numbers that do not parse are null, absent texts are '',
    and an absent or null verified flag is false. ``report_path`` gets the rows loaded per category.
    Raises ``FileNotFoundError`` if the folder holds no such table.
    """
    from reviewprep.sources.conform import coerce_numeric, coerce_verified, conform_columns

    found = {}
    for source in ("reviews", "5core"):
        try:
            rows = spark.read.option("mergeSchema", True).parquet(f"{folder.rstrip('/')}/*_{source}.parquet")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        name = F.regexp_extract(file_path(), CATEGORY_FILE, 1)
        rows = rows.withColumns({"category": name, "source": F.lit(source)})
        found[source] = coerce_verified(coerce_numeric(conform_columns(rows))).select(*CATEGORY_FILE_COLUMNS)
    if not found:
        raise FileNotFoundError(f"no category tables in {folder}")
    if len(found) == 2:
        dense = small_values(found["5core"], "category")
        rows = found["reviews"].filter(is_outside(F.col("category"), dense)).unionByName(found["5core"])
    else:
        rows = next(iter(found.values()))
    if report_path:
        rows.groupBy("category", "source").agg(F.count(F.lit(1)).alias("rows")).write.parquet(report_path)
    return rows


FILE_LAYOUT_PATTERN = r"([^/]+)_(reviews|5core)\.parquet"


def read_category_files(spark: SparkSession, data_dir: str, combined_label: str = "combined") -> DataFrame:
    """Rows of a folder holding one file per category and layout: ``{category}_reviews.parquet``
    (full reviews) and ``{category}_5core.parquet`` (a ready-made dense set).

    The category comes from the file name, read from each row's ``_metadata.file_path``; a
    category column already in the data is kept. A category with a dense-set file takes its
    rows from it only. Both layouts are read separately and appended by column name, text
    columns absent from dense sets becoming ''. The dense-set file of all categories,
    ``combined_5core.parquet``, is labelled ``combined_label``.
    """
    from reviewprep.sources.conform import coerce_numeric, conform_columns

    base = data_dir.rstrip("/")

    def read(layout: str) -> DataFrame | None:
        try:
            df = spark.read.parquet(f"{base}/*_{layout}.parquet")
        except AnalysisException:
            return None
        label = F.regexp_extract(file_path(), FILE_LAYOUT_PATTERN + "$", 1)
        label = F.when(label == "combined", F.lit(combined_label)).otherwise(label)
        if "category" in df.columns:
            label = F.coalesce(F.col("category"), label)
        # Typed before the layouts are appended: dense sets deliver numbers as text.
        return coerce_numeric(df.withColumn("category", label))

    full, dense = read("reviews"), read("5core")
    if dense is None and full is None:
        return spark.createDataFrame([], "category string")
    if dense is None:
        return full
    dense = conform_columns(dense)
    if full is None:
        return dense
    dense_cats = small_values(dense, "category")
    return full.filter(is_outside(F.col("category"), dense_cats)).unionByName(dense, allowMissingColumns=True)
