"""Catalog tables of the refine workflow: landing, staging, counted and structured.

Tables are Parquet data-source tables at explicit locations, so nothing lands
in a machine-local warehouse folder.  Replacing a table is an
``INSERT OVERWRITE`` in static mode (every partition goes, including days absent
from the new result); refreshing chosen days uses dynamic mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STAGING_DDL = "log_text STRING"
COUNTED_DDL = "log_text STRING, adet BIGINT, tarih STRING"
STRUCTURED_DDL = (
    "customerid STRING, atr_duration DOUBLE, atr_entertime TIMESTAMP_NTZ, atr_exittime TIMESTAMP_NTZ, "
    "atr_viewclass STRING, atr_viewid STRING, atr_viewlabel STRING, atr_viewdisplayname STRING, "
    "clientcreationdate TIMESTAMP_NTZ, cs_duration DOUBLE, cs_sessionid STRING, cs_startdatetime STRING, "
    "cs_stopdatetime STRING, eventid STRING, eventname STRING, eventdisplayname STRING, dp_platform STRING, "
    "dp_appversionname STRING, atr_classname STRING, atr_label STRING, atr_componentid STRING, "
    "message_str STRING, enter_time STRING, exit_time STRING, duration DOUBLE, enter_time_hour INT, "
    "cs_start_hour INT, tarih_str STRING, tarih STRING"
)


def quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str,
    partition_by: str | None = None,
    options: dict | None = None,
) -> bool:
    """Create a Parquet table unless it exists; returns whether it existed.  Existing rows are untouched."""
    existed = table_exists(spark, name)
    if not existed:
        part = f" PARTITIONED BY ({partition_by})" if partition_by else ""
        opts = ""
        if options:
            opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns_ddl}) USING parquet{opts}{part} LOCATION '{location}'"
        )
    return existed


def partition_keys(spark: SparkSession, name: str) -> list[str]:
    """The columns that a table is partitioned by, in order."""
    described = [r.col_name for r in spark.sql(f"DESCRIBE TABLE {quoted(name)}").collect()]
    return described[described.index("# col_name") + 1 :] if "# col_name" in described else []


def schema_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _aligned(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` in the table's column order (``insertInto`` is positional); absent columns are NULL."""
    target = spark.table(name).schema
    have = set(df.columns)
    return df.select(
        *[(F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target]
    )


def _insert_overwrite(spark: SparkSession, name: str, df: DataFrame, mode: str) -> None:
    # insertInto takes the overwrite mode from the session, not from writer options, so it is
    # set explicitly for this statement and restored afterwards.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        _aligned(spark, name, df).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(name)


def overwrite_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace the whole table with ``df`` in one statement (static overwrite of every partition)."""
    _insert_overwrite(spark, name, df, "static")


def overwrite_partitions(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace only the partitions that ``df`` holds rows for (dynamic overwrite)."""
    _insert_overwrite(spark, name, df, "dynamic")


def add_missing_columns(spark: SparkSession, name: str, df: DataFrame) -> list[str]:
    """Widen the table with the columns of ``df`` it lacks (as nullable columns); returns them."""
    have = {c.lower() for c in spark.table(name).columns}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in new)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def append_widening(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append ``df`` by column name, first adding any new columns to the table."""
    add_missing_columns(spark, name, df)
    spark.catalog.refreshTable(name)
    _aligned(spark, name, df).write.insertInto(name)
    spark.catalog.refreshTable(name)
