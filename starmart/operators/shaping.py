"""Final shaping of report rows: defaults for missing values and declared schemas.

Defaults are applied last, after ranks and subtotals have seen the real
NULLs, so a NULL label and a '' label stay separate groups even though both
are shown as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_type(df: DataFrame, column: str) -> T.DataType:
    """Integer type of an id column: long for a stored star, int for one built from staging."""
    t = df.schema[column].dataType
    return t if isinstance(t, (T.IntegerType, T.LongType)) else T.LongType()
