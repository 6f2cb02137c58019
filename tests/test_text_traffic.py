"""Preprocessing shuffles each text once and stores no copy of the texts on the way."""

import os
from urllib.parse import urlparse

from reviewprep.jobs import pipelines
from reviewprep.session import work_root
from tests.plans import shuffled_columns


def test_texts_move_once_and_are_not_stored(spark, sf0001):
    root = urlparse(work_root(spark)).path
    before = set(os.listdir(root))
    moved = shuffled_columns(pipelines.preprocess_reviews(spark, sf0001))
    assert sum("text" in columns for columns in moved) == 1
    assert not any("text_clean" in columns for columns in moved)
    tables = [d for d in set(os.listdir(root)) - before if os.path.exists(f"{root}/{d}/_SUCCESS")]
    assert tables
    assert not any({"text", "text_clean"} & set(spark.read.parquet(f"{root}/{d}").columns) for d in tables)
