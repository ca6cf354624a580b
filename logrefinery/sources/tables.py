"""Readers for the raw source tables of a deployment.

A folder holds one Parquet dataset per source: ``screen_log_lines`` (one row
per line of the daily file drop), ``drop_files`` (the listing of that drop) and
``atm_messages`` (records of the terminal message topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCREEN_LOG_LINES = "screen_log_lines"
DROP_FILES = "drop_files"
ATM_MESSAGES = "atm_messages"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread a scan over the cluster's cores when it yields fewer partitions than cores.

    A source stored as a few large row groups would otherwise parse its JSON on
    a few cores; a large source already has many splits and is left as is.
    Hash partitioning on the record key avoids the sort that a round-robin
    repartition does before shuffling.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def screen_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_source(spark, folder, SCREEN_LOG_LINES), "path", "line_no")


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, DROP_FILES)


def atm_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_source(spark, folder, ATM_MESSAGES), "kafka_partition", "kafka_offset")
