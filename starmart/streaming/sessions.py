"""User sessions from a stream of shop events, however late the events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum
from starmart.sources.tables import read_table
from starmart.sources.versions import Update
from starmart.streaming.ingest import finish, stream_id

#: Events less than this many minutes apart are in one session.
GAP_MINUTES = 30
#: Batches whose pieces of sessions are kept apart before they are joined and stored anew.
MOST_BATCHES = 50


def maintain_sessions(events: DataFrame, root: str, checkpoint: str) -> None:
    """Takes a stream of events into the sessions under `root`, then stops; run it again for more.

    Each micro-batch adds its new events and the pieces of sessions that they
    make, in one update named after the batch, so a batch that is replayed
    after a failure changes nothing.  `read_sessions` joins the pieces.  An
    event that was delivered before, equal in all columns, is not counted again.
    """
    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        load = f"{stream_id(spark, checkpoint)}-{number}"
        with Update(spark, root) as update:
            if load in update.before.loads:
                return
            new = batch.distinct()
            if "events" in update.tables:
                new = _unseen(new, update.read("events"))
            update.append("pieces", session_pieces(update.append("events", new)))
            if len(update.tables["pieces"]) > MOST_BATCHES:
                update.replace("pieces", join_pieces(update.read("pieces")))
            update.publish(load)

    finish(events.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())


def _unseen(events: DataFrame, seen: DataFrame) -> DataFrame:
    """The events that are not among those seen, compared in all columns.

    Only stored events from the batch's own span of time are read: Parquet
    skips the files and row groups of other times.
    """
    first, last = events.agg(F.min("ts"), F.max("ts")).first()
    first, last = (F.lit(t and str(t)).cast("timestamp_ntz") for t in (first, last))
    near = seen.where(F.col("ts").between(first, last) | F.col("ts").isNull())
    same = [events[c].eqNullSafe(near[c]) for c in events.columns]
    return events.join(near, same, "left_anti")


def session_pieces(events: DataFrame) -> DataFrame:
    """(user_id, first, last, events, purchases, amount) for each user and half hour with events.

    Events of one half hour are never further apart than the gap, so each
    piece lies within one session.  A user has a bounded number of pieces a
    day, however many events.  Events without a user or time are in none.
    """
    since = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ts)")
    slot = since - F.pmod(since, F.lit(GAP_MINUTES * 60_000_000))
    bought = F.col("event_type") == "purchase"
    return (events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", slot.alias("slot"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"),
                 F.count_if(bought).alias("purchases"),
                 exact_sum(F.when(bought, F.col("value"))).alias("amount")).drop("slot"))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole sessions from pieces: those that overlap or are less than the gap apart are joined."""
    in_order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.expr(f"reached IS NULL OR first >= reached + INTERVAL {GAP_MINUTES} MINUTES")
    return (pieces.withColumn("reached", reached)
            .withColumn("session", F.sum(apart.cast("long")).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 *(F.sum(c).cast(pieces.schema[c].dataType).alias(c)
                   for c in ("events", "purchases", "amount"))).drop("session"))


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions under `root`, as of the last batch taken in."""
    return join_pieces(read_table(spark, root, "pieces")).select(
        "user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
        "events", "purchases", F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
        .alias("purchase_value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the sessions once all events have arrived
# ---------------------------------------------------------------------------
EVENT_SESSIONS_SQL = f"""
WITH seen AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL {GAP_MINUTES} MINUTES, true) AS starts
  FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(CAST(sum(TRY_CAST(value AS DECIMAL(28,4))) FILTER (WHERE event_type = 'purchase')
                AS DOUBLE), 0.0) AS purchase_value
FROM numbered GROUP BY user_id, session"""
