"""Each job whose result SQL can state matches its DuckDB statement at sf0.01."""

import pytest

from reviewprep.jobs import (cleaning, encoding, evaluation, features, kcore, pipelines, quality, reports, sampling,
                             sources, streaming, text)
from tests.compare import assert_matches_sql

CASES = [
    (cleaning.dedup_interactions, cleaning.FIRST_ROW_PER_PAIR_SQL),
    (cleaning.handle_missing, cleaning.COMPLETE_ROWS_SQL),
    (cleaning.filter_rating, cleaning.RATING_IN_RANGE_SQL),
    (cleaning.filter_active_users, cleaning.ACTIVE_USER_ROWS_SQL),
    (cleaning.filter_popular_items, cleaning.POPULAR_ITEM_ROWS_SQL),
    (kcore.kcore_filter, kcore.CAPPED_KCORE_SQL),
    (kcore.kcore_fixpoint, kcore.TRUE_KCORE_SQL),
    (kcore.kcore_by_category, kcore.CATEGORY_KCORE_SQL),
    (kcore.active_user_rating_profile, kcore.ACTIVE_USER_PROFILE_SQL),
    (features.user_features, features.USER_STATS_PER_ROW_SQL),
    (features.item_features, features.ITEM_STATS_PER_ROW_SQL),
    (features.attach_item_metadata, features.REVIEWS_WITH_METADATA_SQL),
    (features.epoch_to_datetime, features.EVENT_DATETIME_SQL),
    (features.calendar_features, features.CALENDAR_SQL),
    (features.days_since_start, features.DAYS_SINCE_START_SQL),
    (features.train_only_user_stats, features.TRAIN_ONLY_USER_STATS_SQL),
    (encoding.id_mappings, encoding.KEY_DICTIONARIES_SQL),
    (encoding.encode_ids, encoding.KCORE_CODES_SQL),
    (encoding.encode_category, encoding.CATEGORY_CODES_SQL),
    (encoding.apply_id_mappings, encoding.DENSE_ROWS_INDEXED_SQL),
    (encoding.decode_ids, encoding.DECODED_CODES_SQL),
    (sampling.split_temporal, sampling.TEMPORAL_SPLIT_SQL),
    (quality.check_rating_range, quality.RATING_RANGE_CHECK_SQL),
    (quality.check_empty_text, quality.EMPTY_TEXT_CHECK_SQL),
    (quality.check_duplicates, quality.DUPLICATE_CHECK_SQL),
    (quality.validate_table, quality.VALIDATION_REPORT_SQL),
    (reports.density_stats, reports.DENSITY_SQL),
    (reports.rating_distribution, reports.RATING_SHARES_SQL),
    (reports.category_counts, reports.CATEGORY_SIZES_SQL),
    (reports.degree_stats, reports.DEGREE_SQL),
    (reports.metadata_coverage, reports.METADATA_COVERAGE_SQL),
    (reports.category_kcore_report, reports.CATEGORY_KCORE_ROUNDS_SQL),
    (reports.duplicate_edit_report, reports.DUPLICATE_EDITS_SQL),
    (reports.training_data_report, reports.TRAINING_DATA_FIGURES_SQL),
    (reports.dense_set_report, reports.DENSE_SET_STATUS_SQL),
    (sources.scan_category, sources.FIRST_CATEGORY_ROWS_SQL),
    (sources.load_categories, sources.CONFIGURED_CATEGORY_ROWS_SQL),
    (sources.scan_directory, sources.SOURCE_ROWS_SQL),
    (sources.list_categories, sources.CATEGORY_LIST_SQL),
    (sources.write_interactions, sources.ALL_REVIEWS_SQL),
    (sources.conform_columns, sources.CONFORMED_DENSE_ROWS_SQL),
    (sources.coerce_numeric, sources.PARSED_DENSE_ROWS_SQL),
    (sources.coerce_verified, sources.VERIFIED_FLAGS_SQL),
    (sources.union_splits, sources.FIRST_DENSE_CATEGORY_SQL),
    (sources.union_categories, sources.APPENDED_SOURCES_SQL),
    (sources.ingest_item_metadata, sources.ALL_METADATA_SQL),
    (text.strip_urls, text.URLS_REMOVED_SQL),
    (text.strip_special, text.SYMBOLS_REPLACED_SQL),
    (pipelines.prepare_training_data, pipelines.UNCAPPED_TRAINING_ROWS_SQL),
    (pipelines.build_kcore_dataset, pipelines.DEFAULT_DENSE_SETS_SQL),
    (pipelines.explore_categories, pipelines.CATEGORY_PROFILE_SQL),
    (evaluation.popularity_baseline_eval, evaluation.POPULARITY_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


STREAM_CASES = [
    (streaming.stream_ingest_reviews, streaming.DISTINCT_REVIEWS_SQL),
    (streaming.stream_validation_counts, streaming.RUNNING_QUALITY_SQL),
    (streaming.stream_daily_counts, streaming.DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
