"""CSV export files to the all-text staging table.

Each export file has a header naming the 50 staging columns and one record
per sale line.  Fields map by position onto an explicit 50-column text
schema (never inferred).  The dialect: fields are quoted with '"' when they
hold a comma, quote, line break, edge space or are empty; inner quotes are
doubled; an unquoted empty field is NULL and a quoted empty field is ''.
A record without exactly 50 fields fails the whole load.

A quoted line break makes a file unsplittable, so by default each file is
read by one task (`multiLine`); exports are bounded in size, and many files
load in parallel.  For large exports known to hold no line break inside a
field, `multi_line=False` lets Spark split each file across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas

# A null marker that never occurs in data, so only an unquoted empty field is NULL.
_NO_NULL_TEXT = "\u0000\u0001null\u0001\u0000"

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NO_NULL_TEXT,
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_exports(spark: SparkSession, paths: str | list[str],
                     multi_line: bool = True) -> DataFrame:
    """Reads export files (a folder or a list of files) as staging rows, in header order."""
    return (spark.read.schema(schemas.STAGING_SCHEMA).options(**CSV_OPTIONS)
            .option("multiLine", str(multi_line).lower()).csv(paths))


def with_file_name(rows: DataFrame) -> DataFrame:
    """Rows just read from files, with the name of the file that each came from in `file`."""
    # Spark gives the name as in a URL, where a plus sign stands for itself
    name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return rows.select("*", F.url_decode(name).alias("file"))


def stream_csv_exports(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                       multi_line: bool = True):
    """The export files landing in `folder` as a stream of staging rows.

    The file source lists the folder each trigger and records every file it
    has taken in its checkpoint, so a committed file is never read again.  A
    micro-batch takes all files that have landed, or `files_per_batch`.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (spark.readStream.schema(schemas.STAGING_SCHEMA).options(**CSV_OPTIONS, **limit)
            .option("multiLine", str(multi_line).lower()).csv(folder))
