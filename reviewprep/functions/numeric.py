"""Numeric parsing and rounding shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def nan_to_null(c: Column) -> Column:
    """Missing means null: NaN becomes null (NaN compares greater than 5 in Spark)."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_double(c: Column, dtype=None) -> Column:
    """Text or number to DOUBLE: surrounding blanks ignored; unparseable, empty and NaN give null."""
    if dtype is not None and isinstance(dtype, NumericType):
        return nan_to_null(c)
    text = F.trim(c.cast("string"))
    # A cast alone would also read 4d, 0x1p3 and Infinity.
    return nan_to_null(F.when(text.rlike(DECIMAL), _try_cast(text, "double")))


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def parse_long(c: Column, dtype=None) -> Column:
    """Text or number to BIGINT: must be an integer after trimming, otherwise null."""
    if dtype is not None and isinstance(dtype, NumericType):
        return c.try_cast("bigint")
    return _try_cast(F.trim(c.cast("string")), "bigint")


def round_even(c: Column, digits: int = 3) -> Column:
    """Round half to even at ``digits`` decimals by scaling, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def is_string(dtype) -> bool:
    return isinstance(dtype, StringType)
