"""How long chats keep writing to a bot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframe.functions.time import utc_date


def chat_retention(msgs: DataFrame) -> DataFrame:
    """For each bot and week in which chats first wrote to it (``cohort_week``, a
    Monday), how many of them are ``active`` in that week and every later one up
    to the bot's last. ``msgs``: ``bot``, ``chat_id``, ``ts``, none of them null.

    Messages shrink to one row for each chat and week before anything else, so a
    chat's share of the log does not matter.
    """
    day = utc_date("ts")
    weeks = msgs.select("bot", "chat_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    started = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("bot", "chat_id")))
    seen = started.groupBy("bot", "cohort_week", "week").agg(F.count("*").alias("active"))
    cohorts = seen.where("week = cohort_week").select("bot", "cohort_week", F.col("active").alias("chats"))
    last = seen.groupBy("bot").agg(F.max("week").alias("last"))
    later = F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days"))).alias("week")
    grid = cohorts.join(last, "bot").select("bot", "cohort_week", "chats", later)
    active = F.coalesce("active", F.lit(0))
    return grid.join(seen, ["bot", "cohort_week", "week"], "left").select(
        "bot",
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "chats",
        active.cast("long").alias("active"),
        (active / F.col("chats")).alias("retention"),
    )
