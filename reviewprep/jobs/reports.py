"""Statistics and report jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewprep.functions.numeric import nan_to_null
from reviewprep.jobs._common import CFG, VALID_RATING_SQL, kcore_edges, kcore_rounds_sql, reviews, table
from reviewprep.jobs.sources import APPENDED_SOURCES_SQL
from reviewprep.operators import cleaning, kcore as kc, reports, sampling
from reviewprep.plans import preprocess, training_data
from reviewprep.session import materialize, spread_rows, work_path
from reviewprep.sources import readers, sinks


def dataset_summary(spark, data_dir):
    """One-row summary of the reviews table."""
    return reports.dataset_summary(spread_rows(reviews(spark, data_dir)), CFG)


def category_stats(spark, data_dir, categories=None, sample_size=None):
    """Statistics of a 10,000-row sample of each requested category, with error rows."""
    rv = reviews(spark, data_dir)
    catalog = table(spark, data_dir, "category_catalog")
    wanted = list(categories) if categories is not None else readers.configured_categories(catalog)[:5]
    n = sample_size or CFG.stats_sample_size
    d = readers.scan_categories(rv, wanted, n, CFG.seed).data
    stats = d.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("parent_asin").alias("unique_items"),
        F.avg(nan_to_null(F.col("rating"))).alias("avg_rating"),
        F.avg(F.length("text")).cast("double").alias("avg_text_length"))
    hist = reports.rating_histogram(d, ["category"])
    req = spark.createDataFrame([(c,) for c in wanted], "category string")
    out = req.join(F.broadcast(stats), "category", "left").join(F.broadcast(hist), "category", "left")
    err = F.col("total_records").isNull()
    return out.select(
        "category",
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce("unique_items", F.lit(0)).cast("bigint").alias("unique_items"),
        "avg_rating",
        F.coalesce("rating_histogram", F.lit("{}")).alias("rating_histogram"),
        "avg_text_length",
        F.when(err, 1).otherwise(0).cast("int").alias("has_error"),
        F.when(err, F.concat(F.lit("no review data for category "), F.col("category"))).alias("error_message"))


def density_stats(spark, data_dir):
    """Density of the ready-made sets per category and overall."""
    return reports.density_stats(table(spark, data_dir, "kcore_splits"))


DENSITY_SQL = """SELECT CASE WHEN grouping(category) = 0 THEN category END AS category, count(*) AS rows,
  count(DISTINCT user_id) AS users, count(DISTINCT parent_asin) AS items,
  1 - count(*) / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT parent_asin)) AS sparsity,
  count(*) / count(DISTINCT user_id)::DOUBLE AS avg_user_interactions,
  count(*) / count(DISTINCT parent_asin)::DOUBLE AS avg_item_interactions
FROM kcore_splits GROUP BY ROLLUP (category)"""


def rating_distribution(spark, data_dir):
    """Rows and share per rating value, per category and overall."""
    return reports.rating_distribution(reviews(spark, data_dir))


RATING_SHARES_SQL = f"""WITH totals AS (SELECT category, count(*) AS total FROM reviews GROUP BY category),
grand AS (SELECT count(*) AS total FROM reviews),
per_cat AS (SELECT category, rating, count(*) AS rows FROM reviews WHERE {VALID_RATING_SQL} GROUP BY ALL),
overall AS (SELECT rating, count(*) AS rows FROM reviews WHERE {VALID_RATING_SQL} GROUP BY ALL)
SELECT p.category, p.rating, p.rows, p.rows / t.total AS share FROM per_cat p JOIN totals t USING (category)
UNION ALL
SELECT NULL, o.rating, o.rows, o.rows / g.total FROM overall o, grand g"""


def category_counts(spark, data_dir):
    """Rows per category, largest first."""
    return reports.category_counts(reviews(spark, data_dir))


CATEGORY_SIZES_SQL = """SELECT category, count(*) AS rows,
  CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INT) AS position FROM reviews GROUP BY category"""


def degree_stats(spark, data_dir):
    """Mean, min, max and std of rows per user and per product."""
    return reports.degree_stats(reviews(spark, data_dir))


DEGREE_SQL = """WITH u AS (SELECT count(*) AS d FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id),
i AS (SELECT count(*) AS d FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT 'user' AS entity, avg(d) AS avg_interactions, min(d) AS min_interactions, max(d) AS max_interactions,
  stddev_samp(d) AS std_interactions FROM u
UNION ALL SELECT 'item', avg(d), min(d), max(d), stddev_samp(d) FROM i"""


def retention_report(spark, data_dir):
    """Rows after each preprocessing stage and each k-core round."""
    rv = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin", "rating", "text")
    measured, stages = preprocess.measure_stage(rv, CFG)
    edges = cleaning.filter_rating(measured.select("review_id", "user_id", "parent_asin", "rating"),
                                   CFG.min_rating, CFG.max_rating)
    core = kc.kcore(edges, CFG.min_user_interactions, CFG.min_item_interactions, CFG.kcore_max_rounds)
    stages.append(("rating", core.input_rows))
    stages += [(f"kcore_round_{r.round}", r.rows_after_items) for r in core.rounds]
    return reports.stage_report(spark, stages)


def stage_retention_by_category(spark, data_dir):
    """Rows of each category left after every stage and k-core round of one run over all categories."""
    rv = reviews(spark, data_dir).select("review_id", "user_id", "parent_asin", "category", "rating", "text")
    return preprocess.retention_by_group(rv, "category", CFG)


def metadata_coverage(spark, data_dir):
    """Reviewed products with metadata, and with repeated metadata, per category."""
    return reports.metadata_coverage(reviews(spark, data_dir), table(spark, data_dir, "item_meta"))


METADATA_COVERAGE_SQL = """WITH reviewed AS (SELECT DISTINCT category, parent_asin FROM reviews WHERE parent_asin IS NOT NULL),
m AS (SELECT parent_asin, count(*) AS n FROM item_meta GROUP BY parent_asin),
c AS (SELECT category, count(*) AS reviewed_items, count(*) FILTER (WHERE n >= 1) AS with_metadata,
  count(*) FILTER (WHERE n >= 2) AS with_repeated_metadata FROM reviewed LEFT JOIN m USING (parent_asin) GROUP BY category)
SELECT p.category, coalesce(reviewed_items, 0) AS reviewed_items, coalesce(with_metadata, 0) AS with_metadata,
  coalesce(with_repeated_metadata, 0) AS with_repeated_metadata,
  CASE WHEN reviewed_items > 0 THEN with_metadata / reviewed_items::DOUBLE END AS coverage
FROM (SELECT DISTINCT category FROM reviews) p LEFT JOIN c USING (category)"""


def text_filter_report(spark, data_dir):
    """Per category: rows the cleaned-length filter keeps and why it drops the rest."""
    return reports.text_filter_report(spread_rows(reviews(spark, data_dir).select("category", "text")), CFG)


def approx_category_cardinality(spark, data_dir):
    """HyperLogLog distinct users and products per category and overall."""
    return reports.approx_cardinality(reviews(spark, data_dir))


def approx_text_length_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of raw text length per category."""
    return reports.approx_length_quantiles(reviews(spark, data_dir))


def category_kcore_report(spark, data_dir):
    """Per category and round of the per-category 5/5 k-core (round 0 is its input): rows,
    users and products left, rows the round removed, and whether the round changed nothing.

    A category whose last round is not stable was still shrinking when the round cap stopped
    the loop. Each round's statistics are read from that round's checkpointed edges.
    """
    edges = kcore_edges(reviews(spark, data_dir), extra=("category",))
    per_round, roster = [], []

    def record(r, cur):
        if not roster:
            roster.append(materialize(cur.select("category").distinct()))
        per_round.append(materialize(
            reports.group_graph_stats(cur, roster[0]).withColumn("round", F.lit(r))))

    kc.kcore(edges, CFG.min_user_interactions, CFG.min_item_interactions, CFG.kcore_max_rounds,
             group_cols=["category"], on_round=record)
    stats = per_round[0]
    for d in per_round[1:]:
        stats = stats.unionByName(d)
    return reports.round_changes(stats).select(
        "category", "round", "rows", "users", "products", "rows_removed", "stable")


def _category_kcore_report_sql(rounds: int) -> str:
    stats = "\nUNION ALL ".join(
        f"SELECT c.category, {i} AS round, count(k.category) AS rows, count(DISTINCT k.user_id) AS users, "
        f"count(DISTINCT k.parent_asin) AS products FROM cats c LEFT JOIN k{i} k USING (category) GROUP BY c.category"
        for i in range(rounds + 1))
    return kcore_rounds_sql(rounds, "category") + f""",
cats AS (SELECT DISTINCT category FROM k0),
stats AS ({stats}),
totals AS (SELECT round, sum(rows) AS total FROM stats GROUP BY round),
last AS (SELECT coalesce(min(t.round), {rounds}) AS r FROM totals t JOIN totals p ON p.round = t.round - 1
         WHERE t.total = p.total),
changes AS (SELECT *, coalesce(lag(rows) OVER (PARTITION BY category ORDER BY round) - rows, 0) AS rows_removed
            FROM stats)
SELECT category, CAST(round AS INT) AS round, rows, users, products, rows_removed,
  round > 0 AND rows_removed = 0 AS stable
FROM changes, last WHERE round <= last.r"""


CATEGORY_KCORE_ROUNDS_SQL = _category_kcore_report_sql(10)


def split_leakage_report(spark, data_dir):
    """Cold-start share of the evaluation splits of the default k-core: per split scheme
    (temporal, random), split and entity, the users or products that never occur in train,
    and the rows they carry."""
    edges = kc.kcore(kcore_edges(reviews(spark, data_dir), extra=("timestamp",)), CFG.min_user_interactions,
                     CFG.min_item_interactions, CFG.kcore_max_rounds).edges
    temporal = sampling.split_temporal(edges, CFG.train_ratio, CFG.val_ratio, "timestamp", CFG.time_unit)
    rand = sampling.split_random(edges, CFG.train_ratio, CFG.val_ratio, CFG.seed)
    return reports.cold_start_report(temporal, "temporal").unionByName(
        reports.cold_start_report(rand, "random"))


def duplicate_edit_report(spark, data_dir):
    """Per category: user-product pairs delivered more than once, and how often a later row
    carries a different rating than the pair's first row, to judge the first-row rule."""
    rows = reviews(spark, data_dir).select("review_id", "category", "user_id", "parent_asin", "rating")
    return reports.duplicate_edit_report(rows)


DUPLICATE_EDITS_SQL = """WITH r AS (SELECT review_id, category, user_id, parent_asin, rating,
  first_value(rating) OVER (PARTITION BY category, user_id, parent_asin ORDER BY review_id) AS first_rating,
  count(*) OVER (PARTITION BY category, user_id, parent_asin) AS n FROM reviews),
p AS (SELECT category, user_id, parent_asin, any_value(n) AS n,
  count(*) FILTER (WHERE rating IS DISTINCT FROM first_rating) AS changed FROM r GROUP BY ALL)
SELECT category, sum(n) AS rows, count(*) AS pairs, count(*) FILTER (WHERE n > 1) AS repeated_pairs,
  sum(n - 1) AS later_rows, count(*) FILTER (WHERE changed > 0) AS pairs_rating_changed,
  sum(changed) AS later_rows_rating_changed,
  CASE WHEN count(*) FILTER (WHERE n > 1) > 0
    THEN (count(*) FILTER (WHERE changed > 0)) / (count(*) FILTER (WHERE n > 1))::DOUBLE END AS changed_pair_share,
  CASE WHEN sum(n - 1) > 0 THEN sum(changed) / sum(n - 1)::DOUBLE END AS changed_row_share
FROM p GROUP BY category"""


def training_data_report(spark, data_dir):
    """Statistics of the combined, uncapped training data, written to storage and read back."""
    rows = training_data.combine_sources(reviews(spark, data_dir), table(spark, data_dir, "kcore_splits"))
    report = reports.interaction_report(rows.select("category", "user_id", "parent_asin", "rating"))
    return spark.read.parquet(sinks.write_table(report, work_path(spark, "training_data_report")))


TRAINING_DATA_FIGURES_SQL = f"""WITH r AS (SELECT category, user_id, parent_asin, CASE WHEN NOT isnan(rating) THEN rating END AS rating
  FROM ({APPENDED_SOURCES_SQL})),
d AS (SELECT count(*)::DOUBLE AS n, count(DISTINCT user_id)::DOUBLE AS u, count(DISTINCT parent_asin)::DOUBLE AS i,
  avg(rating) AS mean FROM r),
degrees AS (SELECT 'user' AS section, count(*) AS k FROM r WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'item', count(*) FROM r WHERE parent_asin IS NOT NULL GROUP BY parent_asin)
SELECT 'dataset' AS section, 'total_interactions' AS name, n AS value FROM d
UNION ALL SELECT 'dataset', 'unique_users', u FROM d
UNION ALL SELECT 'dataset', 'unique_items', i FROM d
UNION ALL SELECT 'dataset', 'sparsity', CASE WHEN u * i > 0 THEN 1 - n / (u * i) END FROM d
UNION ALL SELECT 'dataset', 'avg_rating', mean FROM d
UNION ALL SELECT 'category', category, count(*) FROM r GROUP BY category
UNION ALL SELECT 'rating', rating::VARCHAR, count(*) FROM r WHERE rating IS NOT NULL GROUP BY rating
UNION ALL SELECT 'rating_pct', rating::VARCHAR, 100 * count(*) / any_value(n) FROM r, d WHERE rating IS NOT NULL GROUP BY rating
UNION ALL SELECT section, 'avg_interactions', avg(k) FROM degrees GROUP BY section
UNION ALL SELECT section, 'min_interactions', min(k) FROM degrees GROUP BY section
UNION ALL SELECT section, 'max_interactions', max(k) FROM degrees GROUP BY section
UNION ALL SELECT section, 'std_interactions', stddev_samp(k) FROM degrees GROUP BY section"""


def dense_set_report(spark, data_dir):
    """Which ready-made dense sets load, why others do not, and how dense they are; saved and read back."""
    report = reports.dense_set_report(table(spark, data_dir, "kcore_splits"), table(spark, data_dir, "category_catalog"))
    return spark.read.parquet(sinks.write_table(report, work_path(spark, "dense_set_report")))


DENSE_SET_STATUS_SQL = r"""WITH k AS (SELECT category, count(*) AS rows, count(DISTINCT user_id) AS users,
  count(DISTINCT parent_asin) AS items,
  count(*) FILTER (WHERE "timestamp" IS NULL OR NOT regexp_full_match("timestamp", '\s*[+-]?[0-9]+\s*')) AS bad_timestamps
  FROM kcore_splits WHERE split IN ('train', 'valid', 'test') GROUP BY category),
n AS (SELECT category FROM category_catalog UNION SELECT category FROM kcore_splits),
s AS (SELECT n.category, coalesce(c.has_kcore, false) AS offered, coalesce(rows, 0) AS rows, coalesce(users, 0) AS users,
  coalesce(items, 0) AS items, coalesce(bad_timestamps, 0) AS bad_timestamps
  FROM n LEFT JOIN category_catalog c USING (category) LEFT JOIN k ON n.category = k.category)
SELECT category, CASE WHEN NOT offered THEN 'rejected' WHEN rows = 0 OR bad_timestamps > 0 THEN 'failed' ELSE 'loaded' END AS status,
  CASE WHEN NOT offered THEN 'the catalog offers no dense set' WHEN rows = 0 THEN 'no rows'
    WHEN bad_timestamps > 0 THEN bad_timestamps || ' timestamps are no whole numbers' END AS message,
  CASE WHEN offered THEN rows END AS rows, CASE WHEN offered THEN bad_timestamps END AS bad_timestamps,
  CASE WHEN offered THEN users END AS users, CASE WHEN offered THEN items END AS items,
  CASE WHEN offered AND rows > 0 THEN 1 - rows / (users::DOUBLE * items) END AS sparsity,
  CASE WHEN offered AND rows > 0 THEN rows / users::DOUBLE END AS avg_user_interactions,
  CASE WHEN offered AND rows > 0 THEN rows / items::DOUBLE END AS avg_item_interactions
FROM s"""
