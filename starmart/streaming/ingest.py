"""Streaming ingest and running totals, each restartable from its checkpoint.

All three jobs keep their progress in a checkpoint folder: the file source
records which files it has committed, the state store keeps running
aggregates, and the sinks are idempotent per micro-batch.  Stopping a job
and starting it again with the same checkpoint resumes after the last
committed batch, so no record is lost or counted twice.  No watermark is
set: nothing is dropped as late, whatever its sale date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.money import amount_count, exact_sum
from starmart.plans import star
from starmart.sources.csv import stream_csv_exports
from starmart.sources.sinks import publish_batch, replace_table, stage_batch


def finish(query: StreamingQuery) -> None:
    """Waits for a stream to end, and raises its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint, the same after every restart."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def _append(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Appends a stream to the Parquet table at `path`, which may hold other rows already.

    Files are named by the stream's id and the micro-batch, so a batch that
    is replayed after a failure is not stored twice.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        name = f"{stream_id(spark, checkpoint)}-{number}"
        stage_batch(batch, path, name)
        publish_batch(spark, path, name)

    finish(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def ingest_csv_exports(spark: SparkSession, watch_folder: str, staging_path: str,
                       checkpoint: str, files_per_batch: int | None = None) -> None:
    """Appends the records of every new export file in `watch_folder` to the staging table.

    Processes what has landed and stops (an `availableNow` trigger); run it
    again, on a schedule or after new files arrive, to continue.  Each record
    lands once, beside the rows that the table holds already.
    Files must appear complete (written elsewhere, then renamed in), as the
    file source reads a file as soon as it is listed.
    """
    _append(stream_csv_exports(spark, watch_folder, files_per_batch), staging_path, checkpoint)


def staging_stream(spark: SparkSession, folder: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Staging rows (Parquet files of the 50 text columns) arriving in `folder`, as a stream."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schemas.STAGING_SCHEMA).options(**limit).parquet(folder)


def ingest_facts(rows: DataFrame, fact_path: str, checkpoint: str) -> None:
    """Parses streamed staging rows into fact rows and appends them to the fact table."""
    _append(star.build_table(star.typed_sales(rows), "fact_sales"), fact_path, checkpoint)


def monthly_totals(typed: DataFrame) -> DataFrame:
    """Sales count, units and exact revenue per (year, month) of sale; (0, 0) for no date.

    The grouping key is the calendar month, so the running state holds one
    row per month whatever the volume.
    """
    d = F.col("sale_date")
    return typed.groupBy(
        F.coalesce(F.year(d), F.lit(0)).alias("sale_year"),
        F.coalesce(F.month(d), F.lit(0)).alias("sale_month"),
    ).agg(F.count(F.lit(1)).alias("orders_count"),
          F.sum("sale_quantity").alias("units"),
          exact_sum("sale_total_price").alias("revenue"),
          amount_count("sale_total_price").alias("amounts"))


def shape_monthly_totals(totals: DataFrame) -> DataFrame:
    """Final columns of the monthly totals: NULL sums as 0, revenue as a double."""
    return totals.select(
        F.col("sale_year").cast("int"), F.col("sale_month").cast("int"),
        F.col("orders_count").cast("long"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"))


def maintain_monthly_totals(rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keeps the monthly totals of a stream of staging rows up to date in `out_path`.

    Running totals live in the state store (complete mode); each micro-batch
    replaces the small totals table atomically, which makes a replayed batch
    harmless.
    """
    totals = monthly_totals(star.typed_sales(rows))

    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_table(shape_monthly_totals(batch), out_path, ["sale_year", "sale_month"])

    finish(totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
