"""Streaming jobs survive a stop and restart without loss or double counting."""

import os
import tempfile
import time

import duckdb
import pyarrow.parquet as pq
import pytest

from reviewprep.jobs import streaming
from reviewprep.streaming import reviews as rs
from tests.compare import assert_matches_sql


def _write_part(table, folder, i):
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
    time.sleep(1.1)  # the file source orders files by modification time


@pytest.mark.parametrize("runner,sql", [
    (rs.stream_ingest_reviews, streaming.DISTINCT_REVIEWS_SQL),
    (rs.stream_validation_counts, streaming.RUNNING_QUALITY_SQL),
    (rs.stream_daily_counts, streaming.DAILY_COUNTS_SQL),
], ids=["ingest", "validation", "daily"])
def test_restart_gives_the_batch_result(spark, sf0001, runner, sql):
    table = pq.read_table(os.path.join(sf0001, "reviews.parquet"))
    src = tempfile.mkdtemp(prefix="reviewprep-stream-src-")
    out = tempfile.mkdtemp(prefix="reviewprep-stream-out-")
    paths = rs.StreamPaths(os.path.join(out, "table"), os.path.join(out, "checkpoint"))
    schema = spark.read.parquet(os.path.join(sf0001, "reviews.parquet")).schema
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(2):
        _write_part(table.slice(cuts[i], cuts[i + 1] - cuts[i]), src, i)
    runner(spark, src, schema, paths, max_files_per_trigger=1)
    for i in range(2, 4):
        _write_part(table.slice(cuts[i], cuts[i + 1] - cuts[i]), src, i)
    result = runner(spark, src, schema, paths, max_files_per_trigger=1)
    again = runner(spark, src, schema, paths, max_files_per_trigger=1)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert_matches_sql(result, sql, sf0001)
    assert duckdb.sql(f"SELECT count(*) FROM '{src}/*.parquet'").fetchall()[0][0] == n
