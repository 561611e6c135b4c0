"""Relational database tables as a source and a sink, through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    fetch_size: int = 10_000) -> DataFrame:
    """Reads a whole table, split into `num_partitions` parallel range scans.

    With a numeric `partition_column`, Spark issues one query per stride of
    [lower_bound, upper_bound); the first and last strides are open-ended, so
    no row is lost or read twice whatever the bounds.  Without one, one task
    reads the table.
    """
    reader = spark.read.option("fetchsize", fetch_size)
    if partition_column is None:
        return reader.jdbc(url, table, properties=properties)
    return reader.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                       upperBound=upper_bound, numPartitions=num_partitions,
                       properties=properties)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replaces `table` with the DataFrame's rows (drop and recreate, batched inserts)."""
    out = df if num_partitions is None else df.coalesce(num_partitions)
    (out.write.mode("overwrite").option("batchsize", batch_size)
     .option("truncate", "false").jdbc(url, table, properties=properties))
