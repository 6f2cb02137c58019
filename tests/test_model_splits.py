"""Numbers and statistics of the model splits come from train rows only."""

import pandas as pd
import pytest

from reviewprep.jobs import pipelines, reports


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_splits_know_only_their_train_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = pipelines.build_model_splits(spark, data_dir).toPandas()
    stages = {r["stage"]: r["rows"] for r in reports.retention_report(spark, data_dir).collect()}
    assert len(found) == min(stages.values()) and found["review_id"].is_unique
    raw = spark.read.parquet(f"{data_dir}/reviews.parquet").select(
        "review_id", "user_id", "parent_asin", "timestamp").dropDuplicates(["review_id"]).toPandas()
    rows = found.merge(raw, on="review_id").sort_values(["timestamp", "review_id"], na_position="last")
    n = len(rows)
    cuts = int(n * 0.8), int(n * (0.8 + 0.1))
    assert list(rows["split"]) == ["train"] * cuts[0] + ["valid"] * (cuts[1] - cuts[0]) + ["test"] * (n - cuts[1])
    train = rows[rows["split"] == "train"]
    for key, prefix in (("user_id", "user"), ("parent_asin", "item")):
        number = {k: i for i, k in enumerate(sorted(set(train[key]), key=lambda k: k.encode()))}
        stats = train.groupby(key)["rating"].agg(["count", "mean"])
        for got, want in ((f"{prefix}_idx", rows[key].map(number)), (f"{prefix}_rating_count", rows[key].map(stats["count"])),
                          (f"{prefix}_rating_mean", rows[key].map(stats["mean"].round(3)))):
            pd.testing.assert_series_equal(rows[got].astype(float), want.astype(float), check_names=False, atol=1e-9)
