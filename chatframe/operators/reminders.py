"""Reminder queries for every chat at once: lookups, listings, counts,
statistics, search and digest splitting.

A per-chat argument of the bot (one ``chat_id``) becomes a grouping key or
a table of requests, so one job answers all chats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatframe.functions.time import time_bucket
from chatframe.functions.text import fixed_point, has_non_ws, like_pattern
from chatframe.operators.ordinals import bucketed_ordinal, global_ordinal
from chatframe.operators.text_index import matching_rows

LISTING_COLUMNS = ["chat_id", "n", "id", "created_at", "completed", "text"]


def newest_first() -> list:
    """Listing order: newest first, ties by id descending."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def lookup_reminders(rem: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows whose ``id`` appears in ``ids`` (column ``id``), once each."""
    return rem.join(ids.select("id"), "id", "left_semi")


def reminders_exist(rem: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct requested ``id`` with ``present``."""
    wanted = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    stored = rem.select("id").withColumn("_hit", F.lit(True))
    return wanted.join(stored, "id", "left").select(
        "id", F.coalesce(F.col("_hit"), F.lit(False)).alias("present")
    )


def page_reminders(rem: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows ranked by ``id`` ascending; ranks ``offset+1 .. offset+limit``.

    A limit of 0 means no limit. With a limit, only ``offset + limit`` rows
    leave each partition (a distributed top-k).
    """
    if limit > 0:
        top = rem.orderBy("id").limit(offset + limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("id")).cast("long"))
        return ranked.filter(F.col("rank") > offset)
    ranked = global_ordinal(rem, [F.col("id").asc()], name="rank")
    return ranked.filter(F.col("rank") > offset)


def count_reminders(rem: DataFrame) -> DataFrame:
    return rem.agg(F.count("*").alias("reminders"))


def list_reminders(
    rem: DataFrame, completed: bool | None = None, limit: int = 0
) -> DataFrame:
    """Each chat's reminders newest first (ties by id descending), numbered
    ``n`` from 1, optionally only one status, at most ``limit`` per chat
    (0: all).

    With a limit Spark keeps a per-partition top-k before the shuffle, so a
    hot chat sends only ``limit`` rows per task. Without one, rows are
    numbered per chat and hour and offset by small per-chat prefix sums.
    """
    rows = rem if completed is None else rem.filter(F.col("completed") == F.lit(completed))
    if limit > 0:
        w = Window.partitionBy("chat_id").orderBy(*newest_first())
        return rows.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= limit)
    return bucketed_ordinal(
        rows, ["chat_id"], time_bucket("created_at", "hour"), newest_first(), name="n"
    )


def active_reminders(rem: DataFrame, limit: int = 0) -> DataFrame:
    """The bot's default listing: open reminders only."""
    return list_reminders(rem, completed=False, limit=limit)


def completed_reminders(rem: DataFrame, limit: int = 0) -> DataFrame:
    return list_reminders(rem, completed=True, limit=limit)


def recent_reminders(
    rem: DataFrame, as_of: dt.datetime, days: int = 7, limit: int = 0
) -> DataFrame:
    """Reminders created at or after ``as_of - days`` (no upper bound)."""
    since = as_of - dt.timedelta(days=days)
    return list_reminders(rem.filter(F.col("created_at") >= F.lit(since)), None, limit)


def count_by_chat(rem: DataFrame, chats: DataFrame, completed: bool | None = None) -> DataFrame:
    """Reminders per chat, 0 for chats in ``chats`` that store none.

    One aggregation over the union of both inputs (no join), so the
    per-chat partial counts combine on the map side even for a hot chat.
    """
    rows = rem if completed is None else rem.filter(F.col("completed") == F.lit(completed))
    stored = rows.select("chat_id", F.lit(1).alias("_one"))
    talking = chats.select("chat_id", F.lit(0).alias("_one"))
    return (
        stored.unionByName(talking)
        .groupBy("chat_id")
        .agg(F.sum("_one").cast("long").alias("reminders"))
    )


def reminder_stats(rem: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """Per chat: ``total``, ``completed``, ``active``, ``completion_rate``
    (completed / total * 100, 0.0 when empty) and ``rate_text`` (one
    decimal). Chats in ``chats`` without reminders get zeros."""
    rows = rem.select("chat_id", "completed")
    if chats is not None:
        rows = rows.unionByName(
            chats.select("chat_id", F.lit(None).cast("boolean").alias("completed"))
        )
    agg = rows.groupBy("chat_id").agg(
        F.count("completed").alias("total"),
        F.count_if(F.col("completed")).alias("completed"),
        F.count_if(~F.col("completed")).alias("active"),
    )
    rate = F.coalesce(F.try_divide(F.col("completed"), F.col("total")) * 100.0, F.lit(0.0))
    return agg.withColumn("completion_rate", rate.cast("double")).withColumn(
        "rate_text", fixed_point("completion_rate", 1)
    )


def search_reminders(rem: DataFrame, requests: DataFrame, limit: int = 10) -> DataFrame:
    """Answer search requests (``update_id, chat_id, term``).

    A reminder of the requester's chat matches when its text is like
    ``'%' + term + '%'`` ignoring case, so ``%`` and ``_`` in a term are
    wildcards. Matches are numbered newest first; ``limit`` per request
    (0: all). Each distinct (chat, pattern) is looked up and ranked once and
    its top rows are shared by every request that asked for it.
    """
    req = requests.select("update_id", "chat_id", like_pattern("term").alias("pattern"))
    hits = matching_rows(rem.select("chat_id", "id", "created_at", "text"), req)
    w = Window.partitionBy("chat_id", "pattern").orderBy(*newest_first())
    numbered = hits.withColumn("n", F.row_number().over(w))
    if limit > 0:
        numbered = numbered.filter(F.col("n") <= limit)
    return req.join(numbered, ["chat_id", "pattern"]).drop("pattern")


def split_digests(texts: DataFrame, key: str = "id", width: int = 4000) -> DataFrame:
    """Cut texts longer than ``width`` code points into at most two parts.

    Part 1 holds the first ``width`` code points; part 2 all the rest, only
    when the rest holds a character that is not white space.
    """
    rest = F.substring("text", width + 1, 1 << 30)
    first = F.struct(F.lit(1).alias("part"), F.substring("text", 1, width).alias("text"))
    second = F.when(
        (F.length("text") > width) & has_non_ws(rest),
        F.struct(F.lit(2).alias("part"), rest.alias("text")),
    )
    parts = F.filter(F.array(first, second), lambda p: p.isNotNull())
    return texts.select(key, F.inline(parts))
