"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding ``reviews.parquet``, ``item_meta.parquet``,
``kcore_splits.parquet``, ``review_json.parquet`` and ``category_catalog.parquet``, and returns
its result as a DataFrame. Jobs that write tables put them in a fresh folder below
``spark.checkpoint.dir`` and return what they read back. Where a job's result can be stated in
SQL, the module holds that statement beside the job as a ``*_SQL`` constant (DuckDB dialect,
tables as views under their names); the tests compare the two.
"""
