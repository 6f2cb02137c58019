"""Conforming tables of different layouts before they are appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reviewprep.functions.numeric import parse_double, parse_long

SPLIT_PARTS = ("train", "valid", "test")


def conform_columns(df: DataFrame) -> DataFrame:
    """Add absent ``text`` and ``title`` as '' and ``verified_purchase`` as false; never overwrite."""
    add = {}
    if "text" not in df.columns:
        add["text"] = F.lit("")
    if "title" not in df.columns:
        add["title"] = F.lit("")
    if "verified_purchase" not in df.columns:
        add["verified_purchase"] = F.lit(False)
    return df.withColumns(add) if add else df


class UnparseableValueError(ValueError):
    pass


def coerce_numeric(df: DataFrame, strict: bool = False,
                   columns: Sequence[tuple[str, str]] = (("rating", "double"), ("timestamp", "bigint"))) -> DataFrame:
    """Parse ``rating`` to DOUBLE and ``timestamp`` to BIGINT (blanks trimmed). Unparseable text
    gives null, or with ``strict`` raises naming the column (one counting pass per column)."""
    if "rating" not in df.columns and any(c == "rating" for c, _ in columns):
        raise ValueError("table has no rating column")
    out = df
    for c, kind in columns:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        parsed = parse_double(F.col(c), dtype) if kind == "double" else parse_long(F.col(c), dtype)
        if strict:
            bad = df.filter(F.col(c).isNotNull() & parsed.isNull()).limit(1).count()
            if bad:
                raise UnparseableValueError(f"column {c} holds a value that is not a valid {kind}")
        out = out.withColumn(c, parsed)
    return out


def coerce_verified(df: DataFrame, col: str = "verified_purchase") -> DataFrame:
    """Non-null boolean: null is false; text 'true'/'false' (any case, trimmed), else false."""
    if col not in df.columns:
        return df.withColumn(col, F.lit(False))
    c = F.col(col)
    if isinstance(df.schema[col].dataType, BooleanType):
        return df.withColumn(col, F.coalesce(c, F.lit(False)))
    return df.withColumn(col, F.lower(F.trim(c.cast("string"))) == F.lit("true")).fillna(False, [col])


def union_splits(kcore: DataFrame, category: str | None = None, split_col: str = "split") -> DataFrame:
    """The train, valid and test parts appended, repeats kept; absent parts add nothing."""
    rows = kcore if category is None else kcore.filter(F.col("category") == F.lit(category))
    return rows.filter(F.col(split_col).isin(*SPLIT_PARTS))


def union_categories(*tables: DataFrame) -> DataFrame:
    """Append tables by column name; a column absent from one side is null in its rows."""
    if not tables:
        raise ValueError("nothing to append")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
