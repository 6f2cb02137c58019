"""Null groups, number texts and JSON lines that a lenient reading would lose or let in. All rows are made up."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewprep.functions.numeric import parse_double
from reviewprep.operators.sampling import sample_per_group
from reviewprep.sources.ingest import ingest_review_json
from reviewprep.sources.readers import read_category_files, scan_directory


def test_a_cap_keeps_rows_without_category(spark):
    rows = spark.range(60).select("id", F.when(F.col("id") < 50, F.lit("A")).alias("category"))
    kept = sample_per_group(rows, 20, ["category"], ["id"], 1).groupBy("category").count().collect()
    assert {r["category"]: r["count"] for r in kept} == {"A": 20, None: 10}


def test_full_reviews_stay_beside_dense_rows_without_category(spark):
    full = spark.createDataFrame([("A", "u", "p", 1), (None, "u", "p", 2), ("B", "u", "p", 3)],
                                 "category string, user_id string, parent_asin string, review_id long")
    dense = spark.createDataFrame([("B", "u", "p"), (None, "u", "p")], "category string, user_id string, parent_asin string")
    got = sorted((r["source"], r["category"] or "") for r in scan_directory(full, dense).collect())
    assert got == [("kcore", ""), ("kcore", "B"), ("reviews", ""), ("reviews", "A")]


def test_only_decimal_texts_are_numbers(spark):
    texts = ["4", " 4.5 ", "-.5", "1e2", "4d", "4f", "0x1p3", "Infinity", "NaN", "", "five", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(parse_double(F.col("t"))).collect()] == [4.0, 4.5, -0.5, 100.0] + [None] * 8


def test_json_lines_are_one_complete_object(spark, tmp_path):
    lines = ['{"rating":5}', '{"rating":5} trailing', '{"rating":5}{"rating":4}', '{"rating":5},{"rating":4}',
             '{"rating":3,"rating":4}', '{"rating":5}] x', '{"a":1},"b":{"c":2}', "[]", ""]
    df = spark.createDataFrame([(i, "007", t) for i, t in enumerate(lines)], "line_id long, category string, line string")
    done = ingest_review_json(df, f"{tmp_path}/landed", f"{tmp_path}/bad")
    assert {(r["line_id"], r["category"]) for r in done.read(spark).collect()} == {(0, "007"), (4, "007")}
    assert {r["line_id"] for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == {1, 2, 3, 5, 6, 7, 8}


def test_category_files_with_dirty_numbers(spark, tmp_path):
    reviews = {"user_id": ["u"], "parent_asin": ["p"], "rating": [4.0], "timestamp": [1]}
    pq.write_table(pa.table(reviews), tmp_path / "Pens_reviews.parquet")
    pq.write_table(pa.table(reviews | {"rating": ["n/a"], "timestamp": ["2"]}), tmp_path / "Ink_5core.parquet")
    got = {(r["category"], r["rating"], r["timestamp"]) for r in read_category_files(spark, str(tmp_path)).collect()}
    assert got == {("Pens", 4.0, 1), ("Ink", None, 2)}
