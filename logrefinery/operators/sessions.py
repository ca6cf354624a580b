"""Session reports: how far sessions get along a list of screens, and how many are open at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrefinery import config
from logrefinery.functions.times import millis_to_timestamp, ntz_to_millis, text_to_timestamp

_HOUR = 3_600_000


def session_funnel(events: DataFrame, screens: Sequence[str] = ("scr_login", "scr_accounts", "scr_transfer")) -> DataFrame:
    """``tarih, step, view_id, sessions, share``: sessions of a day that reach each screen of a list, in order.

    ``events`` are structured screen events.  A session reaches a step if it
    views the screens up to it at strictly rising times; other views may lie
    between.  Reaching each screen as early as possible decides that, so every
    step needs one least time per session, which tasks reduce before any
    shuffle, however many views a session has.
    """
    session = ["tarih", "customerid", "cs_sessionid"]
    used = events.where(F.col("eventdisplayname") == config.VIEW_STOP).dropna(subset=[*session, "atr_viewid", "atr_entertime"])
    views = used.select(*session, "atr_viewid", ntz_to_millis("atr_entertime").alias("at"))
    views = views.checkpoint()  # read once for each step
    reached = views.groupBy(*session).agg(F.min(F.when(F.col("atr_viewid") == screens[0], F.col("at"))).alias("_1"))
    for step, screen in enumerate(screens[1:], 2):
        after = views.where(F.col("atr_viewid") == screen).join(reached.select(*session, f"_{step - 1}"), session)
        after = after.where(F.col("at") > F.col(f"_{step - 1}")).groupBy(*session).agg(F.min("at").alias(f"_{step}"))
        reached = reached.join(after, session, "left")
    days = reached.groupBy("tarih").agg(*[F.count(f"_{step}").alias(f"_{step}") for step in range(1, len(screens) + 1)])
    steps = [
        F.struct(F.lit(step).alias("step"), F.lit(screen).alias("view_id"), F.col(f"_{step}").alias("sessions"))
        for step, screen in enumerate(screens, 1)
    ]
    share = F.when(F.col("_1") > 0, F.col("sessions") / F.col("_1")).alias("share")
    return days.select("tarih", "_1", F.inline(F.array(*steps))).select("tarih", "step", "view_id", "sessions", share)


def peak_open_sessions(events: DataFrame) -> DataFrame:
    """``hour, sessions, peak, peak_at``: per UTC hour, sessions open in it and the most open at one moment.

    ``events`` are deduplicated typed events.  A session, named by customer and
    session id, is open from its least start to its greatest stop, the stop
    not included; one without both, or that ends no later than it starts, is
    left out.  Openings and closings are summed per millisecond, then per hour.
    Only the sums per hour are read in one sequence, so that each hour knows
    how many sessions were open before it; within hours, tasks work side by side.
    """
    named = events.where(F.col("cs_sessionid").isNotNull())
    spans = named.groupBy("customerid", "cs_sessionid").agg(
        F.min(ntz_to_millis(text_to_timestamp("cs_startdatetime"))).alias("start"),
        F.max(ntz_to_millis(text_to_timestamp("cs_stopdatetime"))).alias("stop"),
    ).where("start < stop")
    moves = F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("stop").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))
    hour = F.floor(F.col("at") / _HOUR).alias("hour")
    moments = spans.select(moves).groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    moments = moments.select(hour, "at", "opened", "closed").checkpoint()  # read twice
    order = Window.orderBy("hour")
    hours = moments.groupBy("hour").agg(F.sum(F.col("opened") - F.col("closed")).alias("net"))
    hours = hours.select("hour", F.sum("net").over(order).alias("left"), F.lead("hour").over(order).alias("next"), "net")
    # The state at the start of an hour counts even if nothing changes there.
    starts = hours.select("hour", (F.col("hour") * _HOUR).alias("at"), (F.col("left") - F.col("net")).alias("opened"), F.lit(0).alias("closed"))
    first = F.col("at") == F.col("hour") * _HOUR
    states = moments.unionByName(starts).groupBy("hour", "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    is_open = F.sum(F.col("opened") - F.col("closed")).over(Window.partitionBy("hour").orderBy("at"))
    busy = states.withColumn("open", is_open).groupBy("hour").agg(
        F.sum(F.col("opened") - F.when(first, F.col("closed")).otherwise(0)).alias("sessions"),
        F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("top"),
    ).select("hour", "sessions", (-F.col("top.less")).alias("peak"), F.col("top.at").alias("peak_at"))
    # Hours without any change lie between two with changes.
    still = hours.where("left > 0 AND next > hour + 1").select("left", F.explode(F.expr("sequence(hour + 1, next - 1)")).alias("hour"))
    still = still.select("hour", F.col("left").alias("sessions"), F.col("left").alias("peak"), (F.col("hour") * _HOUR).alias("peak_at"))
    return busy.where("sessions > 0").unionByName(still).select(
        millis_to_timestamp(F.col("hour") * _HOUR).alias("hour"), "sessions", "peak", millis_to_timestamp("peak_at").alias("peak_at")
    )
