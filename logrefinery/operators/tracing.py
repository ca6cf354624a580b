"""Where delivered log lines end up: in the structured table, or at which step they drop out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrefinery.operators import refine as R


def trace_line_losses(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files``, its ``lines`` and how many of them ended in each way.

    ``invalid`` lines are not one JSON object, ``no_customer`` lines name none,
    ``untracked`` ones hold another event, ``repeated`` ones lost to another
    copy of their event, ``absorbed`` session stops are covered by a screen
    view, and the rest are ``structured``.  Of lines with equal text the one
    with the least path, then number, wins.  ``lines`` has one row per line.
    """
    top = R.with_top_fields(lines.select("path", "line_no", "log_text"))
    known, tracked = F.col("customerid").isNotNull(), R.tracked_condition()
    counts = top.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_object")).alias("invalid"),
        F.count_if(F.col("is_object") & ~known).alias("no_customer"),
        F.count_if(known & ~F.coalesce(tracked, F.lit(False))).alias("untracked"),
    )
    # Path and number come first among the columns that decide between equal texts.
    winners = R.with_view_match(R.extract_fields(R.dedup_first_received(top.where(tracked))))
    ends = winners.groupBy("path").agg(
        F.count_if("suppressed").alias("absorbed"), F.count_if(~F.col("suppressed")).alias("structured")
    )
    found = files.select("path").distinct().join(counts, "path", "left").join(ends, "path", "left").na.fill(0)
    repeated = F.expr("lines - invalid - no_customer - untracked - absorbed - structured").alias("repeated")
    return found.select("path", "lines", "invalid", "no_customer", "untracked", repeated, "absorbed", "structured")
