"""Shared helpers: source tables, materialised intermediates, and work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logrefinery.plans.workspace import fresh_dir

# Texts handed to a worker function at once; keeps Python copies of long texts few.
ROWS_AT_ONCE = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The rows survive lost executors and are computed only once, however often
    they are read.  The folder is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame, added: str, start: Callable[[], Callable[[list], dict]], text: str = "text", as_list: bool = True
) -> DataFrame:
    """Replace the column ``text`` by columns computed from each whole text.

    ``start`` runs once per task and returns a function from a list of texts
    (null stays ``None``) to one list or array per column of the DDL ``added``.
    With ``as_list=False`` it is given the texts of a whole batch as an Arrow array.
    All other columns of ``df`` pass through unchanged.
    """
    kept = [f for f in df.schema.fields if f.name != text]
    new = StructType.fromDDL(added)
    schema = StructType(kept + new.fields)
    arrow = to_arrow_schema(schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            step = ROWS_AT_ONCE if as_list else max(1, batch.num_rows)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                texts = part.column(text)
                made = compute(texts.to_pylist() if as_list else texts)
                columns = [part.column(f.name) for f in kept]
                for f in new.fields:
                    values = made[f.name]
                    columns.append(values if isinstance(values, pa.Array) else pa.array(values, arrow.field(f.name).type))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(work, schema)


def kept_spans(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)
