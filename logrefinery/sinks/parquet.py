"""Parquet and JSON sinks of the landing layout.

Every writer appends files with job-unique names (Spark's commit protocol) and
never rewrites existing files unless the caller asks for an overwrite.

Before a partitioned write the rows are rebalanced on the partition keys, down to
the hour, into ``spark.sql.shuffle.partitions`` tasks, so each minute (or day) is
written by one task as one file instead of one small file per input task and key.
A share larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, such as a
very busy hour, is split over several writers.  Minute writers keep small shares
apart (``many_writers``): merged into few tasks, thousands of minute folders
would be committed one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.plans.workspace import glob_exists

MINUTE_KEYS = config.PARTITION_KEYS


def check_codec(codec: str) -> str:
    """Validate a Parquet codec before anything is written."""
    c = (codec or config.DEFAULT_CODEC).lower()
    if c not in config.PARQUET_CODECS:
        raise ValueError(f"unsupported parquet codec {codec!r}; use one of {', '.join(config.PARQUET_CODECS)}")
    return c


def cluster_by_keys(df: DataFrame, keys) -> DataFrame:
    """Bring rows of equal ``keys`` together for a partitioned write; very large shares are split.

    The minutes of an hour stay together: a task makes the folders above its
    files anew, so minutes dealt one by one would cost nearly as many hour folders.
    """
    spark = df.sparkSession
    keys = [k for k in keys if k != MINUTE_KEYS[-1]] or list(keys)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.hint("rebalance", n, *keys)


@contextmanager
def many_writers(spark: SparkSession, apart: bool = True) -> Iterator[None]:
    """Writes started within keep their small shuffle partitions apart instead of merging them into few tasks.

    Rows are only rebalanced under adaptive execution, which a stream turns off
    for its micro-batches; without it every task writes a file for each minute.
    Without ``apart``, for rows that all go to one folder, small shares are merged.
    """
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false" if apart else "true", "spark.sql.adaptive.enabled": "true"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def write_minute_partitioned(
    df: DataFrame, path: str, codec: str = config.DEFAULT_CODEC, keys=MINUTE_KEYS
) -> None:
    """Append under ``date=/hour=/minute=``; the keys live in directory names, not in the files."""
    c = check_codec(codec)
    with many_writers(df.sparkSession):
        cluster_by_keys(df, keys).write.mode("append").option("compression", c).partitionBy(*keys).parquet(path)


def write_flat(df: DataFrame, path: str, codec: str = config.DEFAULT_CODEC, drop=MINUTE_KEYS) -> None:
    """Append Parquet files directly under ``path`` without partition directories or key columns."""
    c = check_codec(codec)
    df.drop(*drop).write.mode("append").option("compression", c).parquet(path)


def write_day_partitioned(df: DataFrame, path: str, key: str = "tarih", mode: str = "overwrite") -> None:
    """One ``tarih=`` directory per day; AQE's rebalance clusters a day's rows and splits a large day
    over several writers (few keys, so its coalescing costs nothing here).

    An empty day and a missing one share a directory; the column ``<key>_is_empty`` tells them apart.
    """
    marked = df.withColumn(f"{key}_is_empty", F.coalesce(F.col(key) == "", F.lit(False)))
    marked.hint("rebalance", key).write.mode(mode).partitionBy(key).parquet(path)


def read_day_partitioned(spark: SparkSession, path: str, key: str = "tarih") -> DataFrame:
    """What ``write_day_partitioned`` wrote, with empty and missing days as they were."""
    back = read_partitioned_text(spark, path, keys=(key,))
    return back.withColumn(key, F.when(F.col(f"{key}_is_empty"), F.lit("")).otherwise(F.col(key))).drop(f"{key}_is_empty")


def write_sized(df: DataFrame, path: str, max_rows: int = config.MAX_ROWS_PER_FILE, mode: str = "overwrite") -> None:
    """Bound rows per output file with ``maxRecordsPerFile`` (no counting pass needed)."""
    df.write.mode(mode).option("maxRecordsPerFile", int(max_rows)).parquet(path)


def _folders(spark: SparkSession, path: str, keys) -> str:
    """The folders just above those of the last key, or ``path`` itself if there are none.

    Spark lists the folders below a single path level by level, with a job for each one that
    has many others in it, here every hour.  Many paths given together take one job for all.
    """
    above = "/".join([path.rstrip("/"), *(f"{k}=*" for k in keys[:-1])])
    return above if glob_exists(spark, above) else path


def read_partitioned_text(spark: SparkSession, path: str, keys=MINUTE_KEYS, merge_schema: bool = False) -> DataFrame:
    """Read a partitioned landing folder with partition keys kept as text (``hour=00`` stays ``00``).

    ``merge_schema`` unions the columns of files written with different key
    sets (it reads every footer, so it is off unless batches differ).
    """
    inference = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(inference)
    spark.conf.set(inference, "false")
    try:
        reader = spark.read.option("mergeSchema", "true" if merge_schema else "false").option("basePath", path)
        found = reader.parquet(_folders(spark, path, keys))
    finally:
        spark.conf.set(inference, before)
    return found.select(*[f"`{c}`" for c in found.columns if c not in keys], *keys)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, rows`` of every Parquet file under ``path``."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))


def file_codecs(spark: SparkSession, path: str, keys=()) -> list[str]:
    """Compression codecs found in the column chunks of the Parquet files under ``path``.

    Reads only footers, through Parquet metadata.  ``keys`` names the partition
    keys of the folder, if it has any, so that its many folders are listed fast.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", "true"
    ).load(_folders(spark, path, keys)).select("path")

    def codecs(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for b in batches:
            out = set()
            for uri in b["path"]:
                fs, p = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(p) as fh:
                    meta = pq.ParquetFile(fh).metadata
                    for i in range(meta.num_row_groups):
                        rg = meta.row_group(i)
                        for j in range(rg.num_columns):
                            out.add(rg.column(j).compression.lower())
            yield pd.DataFrame({"codec": sorted(out)})

    found = files.mapInPandas(codecs, "codec string").distinct()
    return sorted(r.codec for r in found.collect())


def write_dead_letter(rejects: DataFrame, path: str) -> None:
    """Append rejected inputs as JSON records ``source, position, raw, reason``."""
    rejects.select("source", "position", "raw", "reason").write.mode("append").option("ignoreNullFields", "false").json(path)
