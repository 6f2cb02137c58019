"""Preprocessing joins users, products and metadata on narrow rows, and the texts once."""

import re

from reviewprep.jobs import pipelines


def test_texts_take_part_in_one_join(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pipelines.preprocess_reviews(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One join adds the texts; the other two number the store categories and add their codes.
    assert len(re.findall(r"\bJoin \w+", plan)) == 3
