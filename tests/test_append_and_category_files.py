"""Appended reviews keep known numbers, category files load by name, and retention adds up over categories."""

import os
import tempfile

import pytest

from reviewprep.jobs import reports
from reviewprep.plans import append
from reviewprep.sources import readers

PAIR_ROWS = "user_id string, parent_asin string, rating double, timestamp long"


def test_append_numbers_new_keys_after_known_ones_and_repeats_add_nothing(spark):
    base = tempfile.mkdtemp(prefix="reviewprep-append-")
    known = spark.createDataFrame([("u2", "p1", 4.0, 1), ("u1", "p3", None, 2), (None, "p1", 3.0, 3)], PAIR_ROWS)
    store = append.create_store(known, base)
    arrivals = spark.createDataFrame([
        (1, "u2", "p1", 5.0, 9),             # known pair
        (2, "u0", "p2", None, 9), (3, "u0", "p2", 5.0, 9),  # the first of the pair counts, and it has no rating
        (4, "u9", "p1", 2.0, 9), (5, "u3", "p0", float("nan"), 9), (6, "u1", "p9", 1.0, None),
        (7, None, "p1", 1.0, 9), (8, "u1", "p3", 1.0, 9), (9, "u5", "p1", 3.0, 9),
    ], "line_id long, " + PAIR_ROWS)
    added = sorted(tuple(r) for r in append.append_reviews(arrivals, store).collect())
    assert added == [(4, "u9", "p1", 2.0, 9, 3, 0), (6, "u1", "p9", 1.0, None, 0, 2), (9, "u5", "p1", 3.0, 9, 2, 0)]
    assert append.append_reviews(arrivals, store).count() == 0
    assert sorted(tuple(r) for r in spark.read.parquet(store.users).collect()) == [("u1", 0), ("u2", 1), ("u5", 2), ("u9", 3)]
    assert spark.read.parquet(store.interactions).count() == 6


def test_category_files_load_by_name_and_dense_sets_win(spark):
    base = tempfile.mkdtemp(prefix="reviewprep-files-")
    odd = "Küche & Bad+50%20 [neu]"
    full = spark.createDataFrame([("u", "p", 4.0, 5, None, "fine", None)],
                                 "user_id string, parent_asin string, rating double, timestamp long, title string, "
                                 "text string, verified_purchase boolean")
    dense = spark.createDataFrame([("v", "q", " 3.0 ", "n/a")],
                                  "user_id string, parent_asin string, rating string, timestamp string")
    full.write.parquet(os.path.join(base, f"{odd}_reviews.parquet"))
    full.write.parquet(os.path.join(base, "Both_reviews.parquet"))
    dense.write.parquet(os.path.join(base, "Both_5core.parquet"))
    report = os.path.join(base, "report")
    got = sorted(tuple(r) for r in readers.load_category_files(spark, base, report).collect())
    assert got == [("Both", "5core", "v", "q", 3.0, None, "", "", False),
                   (odd, "reviews", "u", "p", 4.0, 5, None, "fine", False)]
    assert {(r["category"], r["rows"]) for r in spark.read.parquet(report).collect()} == {("Both", 1), (odd, 1)}
    with pytest.raises(FileNotFoundError):
        readers.load_category_files(spark, tempfile.mkdtemp(prefix="reviewprep-files-"))


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_retention_by_category_adds_up_to_the_whole(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    whole = {(r["step"], r["stage"]): r["rows"] for r in reports.retention_report(spark, data_dir).collect()}
    rows = reports.stage_retention_by_category(spark, data_dir).collect()
    added = {}
    for r in rows:
        added[r["step"], r["stage"]] = added.get((r["step"], r["stage"]), 0) + r["rows"]
    assert added == whole
    by_category = {}
    for r in sorted(rows, key=lambda r: r["step"]):
        before = by_category.setdefault(r["category"], [])
        assert r["step"] == len(before) + 1 and (not before or r["rows"] <= before[-1])
        assert r["pct_of_previous"] == (100 * r["rows"] / before[-1] if before and before[-1] else None)
        before.append(r["rows"])
        assert r["pct_of_input"] == 100 * r["rows"] / before[0]
