"""Running a small Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


def map_rows(df: DataFrame, make: Callable[[], Callable], schema: str,
             many: bool = False) -> DataFrame:
    """Applies a function to every row; it returns a tuple of `schema`.

    `make` runs once per task and returns that function, so it is the place
    to load tables.  With `many` the function returns a list of tuples.
    Python objects exist for `ROWS_AT_ONCE` rows at a time only, so memory
    stays bounded however many rows a task has.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [function(*row) for row in zip(*(c.to_pylist() for c in part.columns))]
                if many:
                    rows = [row for several in rows for row in several]
                columns = zip(*rows) if rows else [[] for _ in arrow]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def column_ddl(df: DataFrame, name: str) -> str:
    """One column's name and type as `map_rows` reads them, whatever its fields are called."""
    return StructType([df.schema[name]]).toDDL()


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the operators read, as doc_id and text; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_key(text: Column) -> Column:
    """A key for a whole text, for work that is shared by its copies."""
    return F.unhex(F.sha2(text, 256))
