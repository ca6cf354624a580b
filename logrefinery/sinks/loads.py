"""A landing table whose loads can be repeated: every load owns the partitions of its ``load_id``.

The table is partitioned by ``load_id``, ``date``, ``hour`` and ``minute``.  A load
that runs again, after a crash or because its source changed, replaces its own
rows and no others, whatever minutes they fall in.  Rows whose write fails are
saved as JSON records in a table beside it, one partition per load and date,
until ``recover_failed_writes`` has landed them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logrefinery import config
from logrefinery.plans.workspace import fresh_dir, path_exists, remove_fresh_dir
from logrefinery.sinks import parquet as P
from logrefinery.sinks import tables as TB

LOAD = "load_id"
KEYS = (LOAD, *P.MINUTE_KEYS)

# Text column of rows that were landed from saved records; NULL in all others.
RECOVERED = "recovered"


class FailedWrites(RuntimeError):
    """Some dates could not be written; their rows are saved and all others have landed."""

    def __init__(self, table: str, failures: dict[str, str]):
        super().__init__(f"{table}: rows of {', '.join(sorted(failures))} were saved, not landed: {failures}")
        self.dates = sorted(failures)


def create_landing(spark: SparkSession, table: str, rows: DataFrame, location: str, codec: str = config.DEFAULT_CODEC) -> None:
    """Create the landing table for rows like these unless it exists."""
    data = StructType([f for f in rows.schema.fields if f.name not in KEYS])
    ddl = TB.schema_ddl(data) + "".join(f", `{k}` STRING" for k in KEYS)
    TB.create_table_if_absent(spark, table, ddl, location, ", ".join(KEYS), options={"compression": codec})


def literal(value: str | None) -> str:
    """A text as it stands in SQL."""
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_partitions(
    spark: SparkSession, table: str, rows: DataFrame, fixed: dict[str, str] | None, arranged: bool = False
) -> None:
    """Write ``rows`` to a partitioned table in place of what it holds there.

    ``fixed`` names leading partition keys and their values: everything below
    them is replaced, also partitions without a new row.  If it is empty, the
    partitions that get rows are replaced; if it is ``None``, the rows are
    added, which is the fastest.  New columns widen the table.  Each partition is
    written by one task, a very large one by several, unless the rows are
    ``arranged`` in tasks as they should stand in files.
    """
    add, fixed = fixed is None, fixed or {}
    TB.add_missing_columns(spark, table, rows)
    spark.catalog.refreshTable(table)
    keys = TB.partition_keys(spark, table)
    known = set(rows.columns)
    aligned = rows.select(*[
        (F.col(f"`{f.name}`") if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spark.table(table).schema.fields if f.name not in fixed
    ])
    spec = ", ".join(f"`{k}` = {literal(fixed[k])}" if k in fixed else f"`{k}`" for k in keys)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting, "static")
    spark.conf.set(setting, "static" if fixed else "dynamic")
    try:
        open_keys = [k for k in keys if k not in fixed]
        with P.many_writers(spark, apart=arranged or bool(open_keys)):
            clustered = P.cluster_by_keys(aligned, open_keys) if open_keys and not arranged else aligned
            spark.sql(f"INSERT {'INTO' if add else 'OVERWRITE'} TABLE {TB.quoted(table)} PARTITION ({spec}) SELECT * FROM {{rows}}", rows=clustered)
    finally:
        spark.conf.set(setting, before)
    spark.catalog.refreshTable(table)


def clear_partitions(spark: SparkSession, table: str, fixed: dict[str, str]) -> None:
    """Leave no row below these partition values."""
    nothing = StructType([f for f in spark.table(table).schema.fields if f.name not in fixed])
    replace_partitions(spark, table, spark.createDataFrame([], nothing), fixed)


def has_load(spark: SparkSession, table: str, load: str) -> bool:
    """Whether there are files of a load, also of one that stopped before the catalog knew its partitions."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {TB.quoted(table)}").where("col_name = 'Location'").first().data_type
    return path_exists(spark, f"{location}/{LOAD}={load}")


def failed_table(table: str) -> str:
    """Name of the table that keeps the rows of failed writes of ``table``."""
    return f"{table}_failed"


def _saved(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Load and date of the saved rows."""
    if not TB.table_exists(spark, failed_table(table)):
        return []
    return [tuple(r) for r in spark.table(failed_table(table)).select(LOAD, "date").distinct().collect()]


def _save(spark: SparkSession, table: str, rows: DataFrame) -> None:
    saved = failed_table(table)
    if not TB.table_exists(spark, saved):
        data = ", ".join(f"`{c}` STRING" for c in rows.columns if c not in (LOAD, "date"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {TB.quoted(saved)} ({data}, `{LOAD}` STRING, `date` STRING) "
            f"USING json OPTIONS ('ignoreNullFields' 'false') PARTITIONED BY ({LOAD}, date)"
        )
    replace_partitions(spark, saved, rows, {})


Writer = Callable[[SparkSession, str, DataFrame, dict[str, str] | None], None]


def land_loads(spark: SparkSession, table: str, rows: DataFrame, loads: list[str], write: Writer = replace_partitions) -> None:
    """Land rows of the named ``loads`` (column ``load_id``), each in place of its earlier rows.

    Loads that are new are written together, repeated ones each on its own.
    When a write fails, its rows are copied to a folder per date, so that they
    are made once only, and the dates are written one by one.  Rows of dates that
    still fail are saved as JSON records, the others land, and ``FailedWrites``
    is raised at the end.  Rows saved by an earlier run of a load are dropped
    once the load has landed again.
    """
    again = [load for load in loads if has_load(spark, table, load)]
    parts = [({LOAD: load}, rows.where(F.col(LOAD) == load)) for load in again]
    if len(again) < len(loads):
        parts.append((None, rows.where(~F.col(LOAD).isin(again)) if again else rows))
    outdated = [key for key in _saved(spark, table) if key[0] in loads]
    failures = {}
    for fixed, part in parts:
        try:
            write(spark, table, part, fixed)
        except Exception:
            copy = fresh_dir(spark, "by-date")
            part.hint("rebalance", "date").write.partitionBy("date").parquet(copy)
            dated = spark.read.schema(part.schema).parquet(copy)
            for (date,) in dated.select("date").distinct().collect():
                of_date = dated.where(F.col("date") == date)
                try:
                    write(spark, table, of_date, {**fixed, "date": date} if fixed else {})
                except Exception as error:
                    _save(spark, table, of_date)
                    failures[date] = str(error).split("\n")[0]
            remove_fresh_dir(spark, copy)
    for load, date in outdated:
        if date not in failures:
            clear_partitions(spark, failed_table(table), {LOAD: load, "date": date})
    if failures:
        raise FailedWrites(table, failures)


def recover_failed_writes(spark: SparkSession, table: str, write: Writer = replace_partitions) -> list[str]:
    """Land the saved rows of failed writes, marked in the column ``recovered``; returns their dates.

    Each load and date is written in place of what the table holds there, and
    its saved rows are dropped only afterwards.  So a recovery that broke off
    can run again, and one without saved rows changes nothing.
    """
    done = set()
    for load, date in sorted(_saved(spark, table)):
        fixed = {LOAD: load, "date": date}
        rows = spark.table(failed_table(table)).where((F.col(LOAD) == load) & (F.col("date") == date))
        write(spark, table, rows.withColumn(RECOVERED, F.lit("true")), fixed)
        clear_partitions(spark, failed_table(table), fixed)
        done.add(date)
    return sorted(done)
