"""Source, sink and conforming jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.jobs._common import CFG, REVIEW_COLUMNS, reviews, table
from reviewprep.session import is_outside, small_values, spread_rows, work_path
from reviewprep.sources import conform, ingest, readers, sinks

REVIEW_SELECT = ", ".join(f'"{c}"' for c in REVIEW_COLUMNS)
INT_TEXT_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
DOUBLE_TEXT_SQL = ("CASE WHEN NOT isnan(TRY_CAST(trim({c}) AS DOUBLE)) "
                   "THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _int_text(c: str) -> str:
    return INT_TEXT_SQL.format(c=c)


def _double_text(c: str) -> str:
    return DOUBLE_TEXT_SQL.format(c=c)


def scan_category(spark, data_dir, category=None, sample_size=None):
    """One category's reviews (the first category in name order unless one is given)."""
    rv = reviews(spark, data_dir)
    if category is None:
        first = readers.list_categories(rv).first()
        category = first[0] if first else ""
    return readers.scan_category(rv, category, sample_size, CFG.seed).select(*REVIEW_COLUMNS)


FIRST_CATEGORY_ROWS_SQL = f"""SELECT {REVIEW_SELECT} FROM reviews
WHERE category = (SELECT min(category) FROM reviews)"""


def load_categories(spark, data_dir, categories=None, sample_size_per_category=None):
    """Reviews of the configured categories; those without rows are reported as failed."""
    rv = reviews(spark, data_dir)
    catalog = table(spark, data_dir, "category_catalog")
    wanted = list(categories) if categories is not None else readers.configured_categories(catalog)
    return readers.scan_categories(rv, wanted, sample_size_per_category, CFG.seed).data.select(*REVIEW_COLUMNS)


CONFIGURED_CATEGORY_ROWS_SQL = f"""SELECT {REVIEW_SELECT} FROM reviews
WHERE category IN (SELECT category FROM category_catalog WHERE configured)"""


def scan_directory(spark, data_dir):
    """Rows per category from the dense set where one exists, else from full reviews."""
    return readers.scan_directory(reviews(spark, data_dir), table(spark, data_dir, "kcore_splits"))


SOURCE_ROWS_SQL = """SELECT category, 'reviews' AS source, user_id, parent_asin, review_id FROM reviews
WHERE category NOT IN (SELECT DISTINCT category FROM kcore_splits)
UNION ALL SELECT category, 'kcore', user_id, parent_asin, NULL::BIGINT FROM kcore_splits"""


def list_categories(spark, data_dir):
    """Categories holding review data, ascending."""
    return readers.list_categories(reviews(spark, data_dir), table(spark, data_dir, "category_catalog"))


CATEGORY_LIST_SQL = """SELECT DISTINCT category FROM reviews WHERE category IS NOT NULL"""


def write_interactions(spark, data_dir, categories=None):
    """Reviews written as Snappy Parquet partitioned by category, then read back."""
    rv = reviews(spark, data_dir).select(*REVIEW_COLUMNS)
    path = sinks.write_interactions(rv, work_path(spark, "interactions"), categories)
    return sinks.read_partitioned(spark, path, rv)


ALL_REVIEWS_SQL = f"SELECT {REVIEW_SELECT} FROM reviews"


def conform_columns(spark, data_dir):
    """Dense-set rows with empty text and title and a false verified flag."""
    return conform.conform_columns(table(spark, data_dir, "kcore_splits"))


CONFORMED_DENSE_ROWS_SQL = """SELECT user_id, parent_asin, rating, "timestamp", category, split,
  '' AS text, '' AS title, false AS verified_purchase FROM kcore_splits"""


def coerce_numeric(spark, data_dir):
    """Dense-set rating and timestamp text parsed to numbers; bad values null."""
    k = table(spark, data_dir, "kcore_splits")
    return conform.coerce_numeric(k, strict=False).select(
        "user_id", "parent_asin", "rating", "timestamp", "category", "split")


PARSED_DENSE_ROWS_SQL = f"""SELECT user_id, parent_asin, {_double_text('rating')} AS rating,
  {_int_text('"timestamp"')} AS "timestamp", category, split FROM kcore_splits"""


def coerce_verified(spark, data_dir):
    """The verified flag as a non-null boolean."""
    r = reviews(spark, data_dir).select("review_id", "verified_purchase")
    return conform.coerce_verified(r)


VERIFIED_FLAGS_SQL = "SELECT review_id, coalesce(verified_purchase, false) AS verified_purchase FROM reviews"


def union_splits(spark, data_dir, category=None):
    """The train, valid and test parts of one category (first in name order unless given)."""
    k = table(spark, data_dir, "kcore_splits")
    if category is None:
        first = k.select("category").distinct().orderBy("category").first()
        category = first[0] if first else ""
    return conform.union_splits(k, category)


FIRST_DENSE_CATEGORY_SQL = """SELECT * FROM kcore_splits
WHERE category = (SELECT min(category) FROM kcore_splits) AND split IN ('train', 'valid', 'test')"""


def union_categories(spark, data_dir):
    """Full reviews of categories without a dense set, appended by name to typed dense rows."""
    rv = reviews(spark, data_dir).select(*REVIEW_COLUMNS)
    k = table(spark, data_dir, "kcore_splits")
    full = rv.filter(is_outside(F.col("category"), small_values(k, "category")))
    out = conform.union_categories(full, conform.coerce_numeric(k))
    return out.select(*REVIEW_COLUMNS, "split")


APPENDED_SOURCES_SQL = f"""SELECT {REVIEW_SELECT}, NULL::VARCHAR AS split FROM reviews
WHERE category NOT IN (SELECT DISTINCT category FROM kcore_splits)
UNION ALL
SELECT NULL::BIGINT, user_id, parent_asin, NULL, category, {_double_text('rating')}, NULL, NULL, NULL,
  {_int_text('"timestamp"')}, NULL, NULL, NULL, split FROM kcore_splits"""


def ingest_review_json(spark, data_dir):
    """Typed reviews parsed from raw JSON lines, landed by category and read back."""
    lines = spread_rows(table(spark, data_dir, "review_json"))
    base = work_path(spark, "review_json_ingest")
    res = ingest.ingest_review_json(lines, f"{base}/reviews", f"{base}/quarantine")
    return res.read(spark).select(*ingest.REVIEW_JSON_COLUMNS)


def ingest_item_metadata(spark, data_dir):
    """Product metadata landed unchanged as Parquet and read back."""
    meta = table(spark, data_dir, "item_meta")
    path, _ = ingest.ingest_item_metadata(meta, work_path(spark, "item_meta"))
    return spark.read.parquet(path).select(*meta.columns)


ALL_METADATA_SQL = "SELECT * FROM item_meta"
