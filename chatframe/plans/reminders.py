"""Reminder query jobs: every chat and every request at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.operators import reminders as R
from chatframe.plans.common import reminders, stage
from chatframe.plans.messages import reminder_messages, validated_commands
from chatframe.sources.records import export_records
from chatframe.sources.tables import read_reminders as scan_reminders

PAGE_OFFSET, PAGE_LIMIT = 200, 50
LIST_LIMIT = 20
SEARCH_LIMIT = 10
RECENT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RECENT_DAYS = 7


def read_reminders(spark: SparkSession, root: str) -> DataFrame:
    return scan_reminders(spark, root)


def count_reminders(spark: SparkSession, root: str) -> DataFrame:
    return R.count_reminders(reminders(spark, root))


def page_reminders(spark: SparkSession, root: str) -> DataFrame:
    page = R.page_reminders(reminders(spark, root), PAGE_OFFSET, PAGE_LIMIT)
    return page.select("rank", "id", "chat_id", "created_at", "completed", "text")


def list_reminders(spark: SparkSession, root: str) -> DataFrame:
    return R.list_reminders(reminders(spark, root), None, LIST_LIMIT).select(*R.LISTING_COLUMNS)


def active_reminders(spark: SparkSession, root: str) -> DataFrame:
    return R.active_reminders(reminders(spark, root)).select(*R.LISTING_COLUMNS)


def completed_reminders(spark: SparkSession, root: str) -> DataFrame:
    return R.completed_reminders(reminders(spark, root)).select(*R.LISTING_COLUMNS)


def recent_reminders(spark: SparkSession, root: str) -> DataFrame:
    rows = R.recent_reminders(reminders(spark, root), RECENT_AS_OF, RECENT_DAYS)
    return rows.select(*R.LISTING_COLUMNS)


def count_by_chat(spark: SparkSession, root: str) -> DataFrame:
    chats = reminder_messages(spark, root).select("chat_id")
    return R.count_by_chat(reminders(spark, root), chats)


def stats_requests(spark: SparkSession, root: str) -> DataFrame:
    v = validated_commands(spark, root)
    return v.filter(F.col("command") == "reminderstats").select("chat_id")


def reminder_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.reminder_stats(reminders(spark, root), stats_requests(spark, root)).select(
        "chat_id", "total", "completed", "active", "completion_rate", "rate_text"
    )


def id_requests(spark: SparkSession, root: str) -> DataFrame:
    """Ids named by accepted complete and delete commands."""
    v = validated_commands(spark, root)
    ok = (F.col("status") == "ok") & F.col("command").isin("remindercomplete", "reminderdelete")
    return v.filter(ok).select(F.col("reminder_id").alias("id"))


def lookup_reminders(spark: SparkSession, root: str) -> DataFrame:
    return R.lookup_reminders(reminders(spark, root), id_requests(spark, root))


def reminders_exist(spark: SparkSession, root: str) -> DataFrame:
    return R.reminders_exist(reminders(spark, root), id_requests(spark, root))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    v = validated_commands(spark, root)
    ok = (F.col("status") == "ok") & (F.col("command") == "remindersearch")
    return v.filter(ok).select("update_id", "ts", "chat_id", F.col("arg_text").alias("term"))


def search_reminders(spark: SparkSession, root: str) -> DataFrame:
    requests = stage(search_requests(spark, root), spark, "search_reminders", root, "requests")
    hits = R.search_reminders(reminders(spark, root), requests, SEARCH_LIMIT)
    return hits.select("update_id", "chat_id", "n", "id", "text")


def split_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each reminder text split as a long reply would be."""
    return R.split_digests(reminders(spark, root).select("id", "text"))


def export_reminders(spark: SparkSession, root: str) -> DataFrame:
    return export_records(reminders(spark, root))


# SQL over the stored tables (views named like the tables) stating what
# some of these jobs return; tests run it in DuckDB and compare.
READ_REMINDERS_SQL = """
SELECT id, created_at, updated_at, chat_id, user_id, text, completed, completed_at FROM reminders
"""
COUNT_REMINDERS_SQL = "SELECT count(*)::BIGINT AS reminders FROM reminders"
PAGE_REMINDERS_SQL = """
SELECT rank, id, chat_id, created_at, completed, text
FROM (SELECT row_number() OVER (ORDER BY id)::BIGINT AS rank, * FROM reminders)
WHERE rank > 200 AND rank <= 250
"""
LIST_REMINDERS_SQL = """
SELECT chat_id, n, id, created_at, completed, text
FROM (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, id DESC)::INTEGER AS n
      FROM reminders)
WHERE n <= 20
"""
ACTIVE_REMINDERS_SQL = """
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, id DESC)::INTEGER AS n,
       id, created_at, completed, text
FROM reminders WHERE NOT completed
"""
COMPLETED_REMINDERS_SQL = """
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, id DESC)::INTEGER AS n,
       id, created_at, completed, text
FROM reminders WHERE completed
"""
RECENT_REMINDERS_SQL = """
SELECT chat_id,
       row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, id DESC)::INTEGER AS n,
       id, created_at, completed, text
FROM reminders WHERE created_at >= TIMESTAMPTZ '2025-12-25 00:00:00+00'
"""
SPLIT_DIGESTS_SQL = r"""
SELECT id, 1::INTEGER AS part, substring(text, 1, 4000) AS text FROM reminders
UNION ALL
SELECT id, 2::INTEGER AS part, substring(text, 4001) AS text FROM reminders
WHERE length(text) > 4000
  AND regexp_matches(substring(text, 4001),
        '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
"""
