"""The refresh pipelines: CSV files to staging, staging to star (job 1), star to marts (job 2).

Every pipeline writes its tables as one update of a versioned folder
(`sources.versions`) and publishes them together at its end: readers see all
tables as they were before or all as they are after, and a pipeline that
fails or is stopped changes nothing and can be run again.  Each returns an
audit of the tables it wrote, read back from storage.

Beside the tables that readers use, the folder keeps what new files are
merged into without reading earlier ones again:

- the survivorship candidates of every entity dimension: per key and
  attribute the (missing-id flag, id, value) triple that won.  The winner of
  old and new candidates is the winner over all rows, as survivorship is a `min`;
- the fact's sums and counts per key, from which the marts are made.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.parsing import parse_int
from starmart.functions.survivorship import survivor_candidate
from starmart.plans import marts as mart_plans
from starmart.plans import star as star_plans
from starmart.plans.audits import row_count_audit, table_revenues
from starmart.sources import sinks
from starmart.sources.csv import read_csv_exports, with_file_name
from starmart.sources.tables import materialize, read_star, read_table
from starmart.sources.versions import Update, hadoop_path, remove_replaced

STAR_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers",
               "dim_dates", "fact_sales"]
ALL_TABLES = ["mock_data", *STAR_TABLES, *schemas.MART_SCHEMAS]

#: Ids that every executor can hold.
BROADCAST_IDS = 1_000_000


def _survivors(table: str) -> str:
    return f"survivors_{table}"


def _totals(key: str) -> str:
    return f"totals_{key}"


def _read_back(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return row_count_audit({n: read_table(spark, root, n) for n in names})


def load_staging(spark: SparkSession, csv_paths: str | list[str], out_root: str) -> DataFrame:
    """Loads CSV export files into `mock_data` under `out_root`, replacing it.

    A record with the wrong number of fields fails the load, and the old
    staging table stays.
    """
    with Update(spark, out_root) as update:
        update.replace("mock_data", read_csv_exports(spark, csv_paths))
        update.publish()
    return _read_back(spark, out_root, ["mock_data"])


def append_staging(batch: DataFrame, staging_path: str) -> None:
    """Appends one delivery of staging rows to the staging table at `staging_path`.

    Rows are kept as delivered (no deduplication or conversion) in the 50
    text columns; earlier deliveries' files are never rewritten, so a
    re-delivered file simply adds its rows again.
    """
    sinks.append_table(batch.to(schemas.STAGING_SCHEMA), staging_path)


def _survivor_state(typed: DataFrame, entity: str) -> DataFrame:
    """Per key, the winning candidate triple of every attribute of one entity."""
    spec = star_plans.ENTITY_SPECS[entity]
    return typed.groupBy(spec.key).agg(*[
        F.min(survivor_candidate(a, "source_sale_id")).alias(a) for a in spec.attributes])


def _merged_survivors(states: DataFrame, spec: star_plans.EntitySpec) -> DataFrame:
    """One row per key from several rows of winning candidates."""
    return states.groupBy(spec.key).agg(*[F.min(a).alias(a) for a in spec.attributes])


def _dimension_from_state(state: DataFrame, entity: str) -> DataFrame:
    spec = star_plans.ENTITY_SPECS[entity]
    return state.select(spec.key, *[F.col(a).getField("v").alias(a) for a in spec.attributes]) \
        .to(schemas.STAR_SCHEMAS[spec.table])


def _store_and_write_star(update: Update, staging: DataFrame, merge: bool = False) -> None:
    """As `_write_star`, for staging rows that are not stored yet: they are computed once."""
    path = sinks.work_folder(update.spark, "staging")
    staging.write.parquet(path)
    _write_star(update, update.spark.read.parquet(path), merge)
    fs, used_up = hadoop_path(update.spark, path)
    fs.delete(used_up, True)


def _write_star(update: Update, staging: DataFrame, merge: bool = False) -> DataFrame:
    """Writes the star tables of stored staging rows, or merges them into the star that is there.

    Returns the new facts.  Each table reads and parses only the columns it
    needs, and few are needed twice, so the parsed rows are not stored.
    """
    typed = star_plans.typed_sales(staging)
    for entity, spec in star_plans.ENTITY_SPECS.items():
        state = _survivor_state(typed, entity)
        if merge:
            state = _merged_survivors(update.read(_survivors(spec.table)).unionByName(state), spec)
        state = update.replace(_survivors(spec.table), state)
        update.replace(spec.table, _dimension_from_state(state, entity), [spec.key])
    dates = star_plans.build_table(typed, "dim_dates")
    if merge:
        dates = update.read("dim_dates").unionByName(dates).distinct()
    update.replace("dim_dates", dates, ["date_id"])
    facts = star_plans.build_table(typed, "fact_sales")
    return update.append("fact_sales", facts) if merge else update.replace("fact_sales", facts)


def _write_marts(update: Update, star: dict[str, DataFrame],
                 totals: dict[str, DataFrame] | None = None) -> None:
    """Writes the six marts of a star, each in its declared schema, sorted by its key."""
    for name, df in mart_plans.build_marts(star, totals).items():
        update.replace(name, df, schemas.MART_SORT_KEYS[name])


def _write_totals(update: Update, facts: DataFrame, merge: bool = False) -> dict[str, DataFrame]:
    """Writes the totals per key of `facts`, or adds them to those that are there."""
    written = {}
    for key in mart_plans.TOTAL_KEYS:
        totals = mart_plans.fact_totals(facts, key)
        if merge:
            totals = mart_plans.add_totals(update.read(_totals(key)), totals, key)
        written[key] = update.replace(_totals(key), totals)
    return written


def star_refresh(staging: DataFrame, out_root: str) -> DataFrame:
    """Job 1: rebuilds the seven star tables from staging under `out_root`; returns row counts."""
    spark = staging.sparkSession
    with Update(spark, out_root) as update:
        _store_and_write_star(update, staging)
        update.publish()
    return _read_back(spark, out_root, STAR_TABLES)


def mart_refresh(spark: SparkSession, star_root: str, out_root: str) -> DataFrame:
    """Job 2: rebuilds the six marts from the star under `star_root`, into `out_root`."""
    with Update(spark, out_root) as update:
        _write_marts(update, read_star(spark, star_root))
        update.publish()
    return _read_back(spark, out_root, list(schemas.MART_SCHEMAS))


def deliver_marts(spark: SparkSession, mart_root: str,
                  transport_factory: Callable[[], object]) -> DataFrame:
    """Sends the six marts stored under `mart_root` to the report store.

    Returns a receipt for each insert: (table_name, token, rows, answer).
    """
    return reduce(DataFrame.unionByName, (
        sinks.deliver_table(read_table(spark, mart_root, name), name, key, transport_factory)
        .select(F.lit(name).alias("table_name"), "*")
        for name, key in schemas.MART_SORT_KEYS.items()))


def full_refresh(spark: SparkSession, csv_paths: str | list[str], out_root: str) -> DataFrame:
    """CSV load, job 1 and job 2 in order, each after the previous one succeeded; row counts.

    All 14 tables are published together.  `load_exports` then takes in new files.
    """
    with Update(spark, out_root) as update:
        update.replace("mock_data", with_file_name(read_csv_exports(spark, csv_paths)), parts="file")
        _rebuild(update)
        update.publish()
    return _read_back(spark, out_root, ALL_TABLES)


def refresh_from(staging: DataFrame, out_root: str) -> DataFrame:
    """Stores staging rows that are at hand already, and rebuilds star and marts; row counts."""
    with Update(staging.sparkSession, out_root) as update:
        update.replace("mock_data", staging)
        _rebuild(update)
        update.publish()
    return _read_back(staging.sparkSession, out_root, ALL_TABLES)


def load_exports(spark: SparkSession, csv_paths: str | list[str], root: str,
                 load: str) -> DataFrame:
    """Takes newly arrived export files through staging, star and marts under `root`.

    Leaves what `full_refresh` over all files would leave, but reads only the
    new files and one row per key of what is stored: their records and facts
    are added as files of their own, dimensions are merged by survivorship,
    and the marts are made from totals to which those of the new facts are
    added.  All tables change at once.  `load` names the delivery; one that
    was taken in before is not taken in again.

    Returns, per table, the row counts before and after, and the revenue in it.
    """
    with Update(spark, root) as update:
        before = {n: update.read(n) for n in ALL_TABLES}
        if load not in update.before.loads:
            staging = update.append("mock_data", with_file_name(read_csv_exports(spark, csv_paths)),
                                    parts="file")
            facts = _write_star(update, staging, merge=True)
            totals = _write_totals(update, facts, merge=True)
            _write_marts(update, {n: update.read(n) for n in STAR_TABLES}, totals)
            update.publish(load)
    return _load_audit(spark, root, before)


def _rebuild(update: Update) -> None:
    """Writes the star and the marts of the staging table that the update holds."""
    facts = _write_star(update, update.read("mock_data"))
    totals = _write_totals(update, facts)
    _write_marts(update, {n: update.read(n) for n in STAR_TABLES}, totals)


def reload_export(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Replaces an export file that was loaded before by its corrected version under `root`.

    Leaves what `full_refresh` over the files as they now stand would leave.
    Only this file is read again, and only its records are replaced in
    staging.  Star and marts are then made from the stored staging table,
    since a dimension value that the file alone supplied gives way to the
    next one.  Returns the audit of `load_exports`.
    """
    with Update(spark, root) as update:
        before = {n: update.read(n) for n in ALL_TABLES}
        update.drop_part("mock_data", "file", csv_path.rsplit("/", 1)[-1])
        update.append("mock_data", with_file_name(read_csv_exports(spark, csv_path)), parts="file")
        _rebuild(update)
        update.publish()
    return _load_audit(spark, root, before)


def erase_customers(requests: DataFrame, root: str) -> list[str]:
    """Erases customers (customer_id) from staging, star and marts under `root`.

    Their staging rows lose the customer's id and attributes and keep all
    else, so every total stays.  Star and marts become what they would be if
    made anew from these rows.  All tables change at once, and replaced tables
    that this process wrote are removed.  Returns the folders that still hold
    erased data because earlier processes wrote them, for their owner to delete.
    """
    spark = requests.sparkSession
    erased = materialize(requests.select(F.col("customer_id").alias("erased_id")).dropna().distinct())
    if erased.count() <= BROADCAST_IDS:  # so that the wide staging rows are not shuffled
        erased = F.broadcast(erased)
    personal = ["sale_customer_id", *star_plans.ENTITY_SPECS["customer"].attributes]
    with Update(spark, root) as update:
        staging = _without(update.read_parts("mock_data", "file"), erased,
                           parse_int("sale_customer_id"), personal)
        update.replace("mock_data", staging.select(*schemas.STAGING_COLUMNS, "file"), parts="file")
        if {*map(_totals, mart_plans.TOTAL_KEYS)} <= {*update.tables}:
            _erase_from_star(update, erased)
        else:
            _rebuild(update)
        update.publish()
    return remove_replaced(spark, root)


def _without(rows: DataFrame, erased: DataFrame, customer_id: Column,
             personal: list[str]) -> DataFrame:
    """The same rows and columns, with NULL for what is personal where the customer is erased."""
    return rows.join(erased, customer_id == F.col("erased_id"), "left").select(*(
        F.when(F.col("erased_id").isNull(), F.col(c)).alias(c) if c in personal else c
        for c in rows.columns))


def _erase_from_star(update: Update, erased: DataFrame) -> None:
    """Erases customers from the star, and writes its tables and the marts anew.

    Staging is not read again for this.  The stored candidates and totals of
    products, stores and so on tell nothing of customers, so they still hold.
    """
    def nameless(name: str, *columns: str) -> DataFrame:
        return _without(update.read(name), erased, F.col("customer_id"), ["customer_id", *columns])

    for entity, spec in star_plans.ENTITY_SPECS.items():
        name = _survivors(spec.table)
        if entity == "customer":  # their sales leave a row without an id and without values
            update.replace(name, _merged_survivors(nameless(name, *spec.attributes), spec))
        update.replace(spec.table, _dimension_from_state(update.read(name), entity), [spec.key])
    update.replace("dim_dates", update.read("dim_dates"), ["date_id"])
    update.replace("fact_sales", nameless("fact_sales"))
    name = _totals("customer_id")
    update.replace(name, mart_plans.sum_totals(nameless(name), "customer_id"))
    _write_marts(update, {n: update.read(n) for n in STAR_TABLES},
                 {key: update.read(_totals(key)) for key in mart_plans.TOTAL_KEYS})


def _load_audit(spark: SparkSession, root: str, before: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_before, rows_after, total_revenue) of all tables."""
    after = {n: read_table(spark, root, n) for n in ALL_TABLES}
    return (row_count_audit(before).withColumnRenamed("row_count", "rows_before")
            .join(row_count_audit(after).withColumnRenamed("row_count", "rows_after"), "table_name")
            .join(table_revenues(after), "table_name"))


def merge_into_star(batch: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Merges a new batch of staging rows into the star under `root`; returns its row counts.

    Dimensions are upserted: the stored candidates and the batch's
    candidates meet in one `min` per key and attribute, so new keys are
    inserted and an attribute changes only where the batch holds the
    survivor.  Dates are unioned.  Facts are appended as new files; earlier
    fact files are never rewritten.  A batch id that was merged before is
    not merged again.
    """
    spark = batch.sparkSession
    with Update(spark, root) as update:
        if batch_id not in update.before.loads:
            _store_and_write_star(update, batch, merge=True)
            update.publish(batch_id)
    return _read_back(spark, root, STAR_TABLES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the refresh audits.
# ---------------------------------------------------------------------------
def _counts_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
        for name, sql in tables.items())


PIPELINE_SQL = {
    "star_refresh": _counts_sql({t: star_plans.STAR_SQL[t] for t in STAR_TABLES}),
    "mart_refresh": _counts_sql(mart_plans.MART_SQL),
    "report_table_refresh": mart_plans.STORE_SALES_SQL,
}
