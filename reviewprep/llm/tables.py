"""Choosing between a broadcast and a shuffle for tables whose size is known only at run time."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def table_of(spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType) -> DataFrame:
    """A small table of known rows. It is handed over as Arrow data, which starts no Python processes."""
    columns = list(zip(*rows)) or [()] * len(types)
    return spark.createDataFrame(pa.table({c: pa.array(v, t) for (c, t), v in zip(types.items(), columns)}))


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcasting if it holds at most ``rows`` rows, else as it is.

    Meant for narrow tables that are already stored: counting them reads no data.
    """
    return F.broadcast(table) if table.count() <= rows else table
