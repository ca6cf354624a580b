"""Campaign reports on structured screen events: which push message led to a confirmed action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.functions.times import ntz_to_millis


def known_customer(customer: str = "customerid") -> Column:
    """A customer id that is more than spaces."""
    return F.col(customer).isNotNull() & (F.trim(customer) != "")


def push_confirm_attribution(events: DataFrame, component: str = "btn_confirm", hours: int = 24) -> DataFrame:
    """``message_str, taps, confirmations, customers``: confirmed actions credited to the push message tapped last.

    A click on ``component`` is credited to the customer's latest tap at or
    before it and at most ``hours`` earlier, of several taps at one moment to
    the one with the least event id (NULL last); without such a tap, to none.
    ``customers`` counts those with a credited click.

    Time is cut into spans of ``hours``.  A tap also stands in the span after its
    own, so each click finds its tap within its span, and the events of a very
    busy customer spread over as many tasks as there are spans.
    """
    name, at = F.col("eventdisplayname"), ntz_to_millis("clientcreationdate")
    width = hours * 3_600_000
    is_tap = name == config.PUSH_TAPPED
    is_click = (name == config.BUTTON_CLICK) & (F.col("atr_componentid") == component)
    used = events.where(F.col("clientcreationdate").isNotNull() & known_customer() & (is_tap | is_click))
    rows = used.select(
        "customerid", "eventid", "message_str", is_tap.alias("is_tap"), at.alias("at"), F.floor(at / width).alias("own"),
        F.explode(F.when(is_tap, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("later"),
    ).withColumn("span", F.col("own") + F.col("later"))
    # Taps come before clicks of the same moment, the tap that counts as the last of them.
    order = [F.asc("at"), F.desc("is_tap"), F.desc_nulls_first("eventid"), F.desc_nulls_first("message_str")]
    so_far = Window.partitionBy("customerid", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tap = F.last(F.when(F.col("is_tap"), F.struct("at", "message_str")), ignorenulls=True).over(so_far)
    found = rows.withColumn("tap", tap).where(~F.col("is_tap") | (F.col("later") == 0))
    found = found.where(F.col("is_tap") | (F.col("at") - F.col("tap.at") <= width))
    credited = F.when(~F.col("is_tap"), F.col("customerid"))
    return found.groupBy(F.when(F.col("is_tap"), F.col("message_str")).otherwise(F.col("tap.message_str")).alias("message_str")).agg(
        F.count_if("is_tap").alias("taps"), F.count(credited).alias("confirmations"), F.count_distinct(credited).alias("customers")
    )


def weekly_customer_retention(events: DataFrame) -> DataFrame:
    """``cohort_week, weeks_after, cohort_size, active, retention`` of customers by the week they were first active.

    Weeks start on Monday.  Rows without a real day (``yyyy-MM-dd``) or a known customer are left out.
    """
    day = F.when(F.col("tarih").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("tarih").try_cast("date"))
    active = events.where(known_customer()).select("customerid", F.date_trunc("week", day).cast("date").alias("week"))
    weeks = active.where("week IS NOT NULL").groupBy("customerid").agg(F.collect_set("week").alias("weeks"))
    each = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    counts = each.groupBy("cohort_week", after).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_after", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )
