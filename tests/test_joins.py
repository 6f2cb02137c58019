"""The hot-key split join returns exactly what a plain left join returns."""

import contextlib
import io
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewprep.operators.joins import join_per_key


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hot_key_join_equals_plain_left_join(spark):
    # One product holds a third of the rows; some rows have no product; one key has no entry.
    rows = spark.range(3000).select(
        F.col("id").alias("review_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
         .when(F.col("id") % 17 == 0, F.lit(None).cast("string"))
         .otherwise((F.col("id") % 200).cast("string")).alias("parent_asin"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"))
    stats = (rows.filter(F.col("parent_asin").isNotNull() & (F.col("parent_asin") != "7"))
             .groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_rows"), F.avg("rating").alias("mean"),
                                         F.stddev_samp("rating").alias("std")))
    got = join_per_key(rows, stats, "parent_asin", "_rows", hot_keys=16, salts=8)
    want = rows.join(stats.drop("_rows"), "parent_asin", "left")
    assert got.columns == ["review_id", "parent_asin", "rating", "mean", "std"]
    assert _rows(got) == _rows(want.select(*got.columns))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan
    assert re.search(r"Join \[parent_asin#\d+, _salt#\d+L?\]", plan)


def test_decode_index_round_trips_and_nulls_unknown_codes(spark):
    from reviewprep.operators.ranking import decode_index, dense_index

    keys = spark.createDataFrame([("U2",), ("U10",), ("U2",), (None,), ("a",)], "user_id string")
    mapping = dense_index(keys, "user_id", "idx").withColumnRenamed("user_id", "key")
    assert sorted(tuple(r) for r in mapping.collect()) == [("U10", 0), ("U2", 1), ("a", 2)]
    # A repeated code, a null code and a code with no dictionary entry.
    coded = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 7), (5, 0)], "row int, user_idx long")
    out = decode_index(coded, mapping, "user_idx", "user_id")
    assert out.columns == ["row", "user_idx", "user_id"]
    got = {r["row"]: r["user_id"] for r in out.collect()}
    assert got == {1: "U2", 2: "U2", 3: None, 4: None, 5: "U10"}
