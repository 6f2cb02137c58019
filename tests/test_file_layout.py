"""Reading a folder of per-category files named by layout."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from reviewprep.sources.readers import read_category_files


def test_dense_files_replace_full_reviews(spark):
    folder = tempfile.mkdtemp(prefix="reviewprep-layout-")
    full = pa.table({"user_id": ["u1", "u2"], "parent_asin": ["p1", "p2"], "rating": [5.0, 4.0],
                     "text": ["good", "fine"], "title": ["t", "t"]})
    dense = pa.table({"user_id": ["u3"], "parent_asin": ["p3"], "rating": ["5.0"], "timestamp": ["1"]})
    pq.write_table(full, os.path.join(folder, "A_reviews.parquet"))
    pq.write_table(dense, os.path.join(folder, "A_5core.parquet"))
    pq.write_table(full, os.path.join(folder, "B_reviews.parquet"))
    pq.write_table(dense, os.path.join(folder, "combined_5core.parquet"))
    rows = read_category_files(spark, folder).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r["category"], []).append(r)
    assert sorted(by_cat) == ["A", "B", "combined"]
    assert [r["user_id"] for r in by_cat["A"]] == ["u3"]
    assert sorted(r["user_id"] for r in by_cat["B"]) == ["u1", "u2"]
    assert by_cat["A"][0]["text"] == "" and by_cat["A"][0]["verified_purchase"] is False
