"""Comma-separated exports of the source tables.

`load_csv_typed` loads an export by column position under the table's declared
schema, the way a bulk loader does: every field is read as text first, then the
blank-field policy is applied and each column is cast to its declared type with
`try_cast`, so a field that does not parse becomes NULL instead of failing the load.
Every row is kept and text is never cut or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schemas import SOURCE_SCHEMAS

# Marks "no NULL spelling" for the CSV reader: with it, an unquoted empty field reads
# as NULL while a quoted empty field ("") stays the empty string.
_NO_NULL_TOKEN = "\u0001"

_NUMERIC = (T.LongType, T.IntegerType, T.DecimalType, T.DoubleType)


def _blank_value(dtype: T.DataType, blanks: str):
    """What an empty field becomes under the blank policy, before the type cast."""
    if blanks == "null" or isinstance(dtype, (T.DateType, T.TimestampType)):
        return None
    if isinstance(dtype, _NUMERIC) or isinstance(dtype, T.BooleanType):
        return "0"
    return ""


def load_csv_typed(
    spark: SparkSession,
    path: str,
    table: str,
    blanks: str = "zero",
    multiline: bool = True,
) -> DataFrame:
    """Load a CSV export of `table` by position under its declared schema.

    One header row is skipped and its names ignored. `blanks="zero"` turns an empty
    field into 0 in number and boolean columns and '' in text columns; empty dates
    are NULL. `blanks="null"` makes every empty field NULL. A quoted empty field is
    the empty string. `multiline` allows line breaks inside quoted fields (each file
    is then read by one task, so large exports should be split into many files).
    """
    if blanks not in ("zero", "null"):
        raise ValueError("blanks must be 'zero' or 'null'")
    schema = SOURCE_SCHEMAS[table]
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(text)
        .options(header=True, quote='"', escape='"', multiLine=multiline, nullValue=_NO_NULL_TOKEN, mode="PERMISSIVE")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        fill = _blank_value(f.dataType, blanks)
        if fill is not None:
            c = F.coalesce(c, F.lit(fill))
        if not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def load_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read an export for exploration: header names, inferred column types, blanks as
    NULL. Inference reads the data an extra time; use `load_csv_typed` in production."""
    return spark.read.options(
        header=True, inferSchema=True, quote='"', escape='"', multiLine=multiline
    ).csv(path)
