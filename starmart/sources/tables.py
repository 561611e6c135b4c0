"""Reading stored tables: one Parquet folder or file per table, or a versioned folder of tables."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.sources.versions import present_version

#: Rows that one task sorts or groups in memory, where their number is known beforehand.
TASK_ROWS = 250_000


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root` (the '<name>.parquet' layout)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one stored table; Parquet supplies the schema, column pruning and pushdown.

    In a versioned folder it is the present version's table.
    """
    folders = present_version(spark, root).tables.get(name)
    return spark.read.parquet(*(f"{root.rstrip('/')}/{f}" for f in folders) if folders
                              else [table_path(root, name)])


def read_staging(spark: SparkSession, root: str, name: str = "mock_data") -> DataFrame:
    """Reads a staging table, checked to hold the 50 text columns in export order."""
    df = read_table(spark, root, name)
    return df.select(*schemas.STAGING_COLUMNS).to(schemas.STAGING_SCHEMA)


def read_star(spark: SparkSession, root: str,
              names: list[str] | None = None) -> dict[str, DataFrame]:
    """Reads the stored star tables the report job needs, by name."""
    return {n: read_table(spark, root, n) for n in (names or schemas.STAR_READ_TABLES)}


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir`.

    On a cluster this must name shared storage, so a cluster session without
    it is an error.  Only a local-mode session without one gets a private
    temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Computes `df` once into the checkpoint folder and returns it with its lineage cut.

    Used for an aggregate that several later steps read (a mart's per-key
    rows feed its ranks and subtotals): without it each step would scan and
    aggregate the fact table again.  The files are reliable storage, so a
    lost executor does not force the aggregate to be recomputed.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions_for(rows: int, spark: SparkSession, task_rows: int = TASK_ROWS) -> int:
    """Partitions for `rows` rows, so that a task's memory does not grow with the data.

    Spark sizes partitions by their bytes, which says little where rows are
    small or multiply in the next step.  A number given to `repartition` stays.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / task_rows))
