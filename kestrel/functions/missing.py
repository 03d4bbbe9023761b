"""Missing values: NULL everywhere, and NaN in floating-point columns.

NaN is normalised to NULL before any aggregate or comparison, because in
Spark one NaN poisons ``avg``, is counted by ``count`` and sorts above every
number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where the cell is NULL or, for a float column, NaN."""
    col = F.col(name)
    if is_float_type(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if is_float_type(dtype):
        return F.when(~F.isnan(col), col)
    return col


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float column."""
    return df.select(*[nan_to_null(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True where any of the columns (default all) is missing."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    return reduce(lambda a, b: a | b, [is_missing(c, fields[c]) for c in names])


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in table order; booleans, dates and text are not numeric."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def finite(col: Column) -> Column:
    """The value where it is a finite number, else NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
