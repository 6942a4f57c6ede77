"""Message jobs: decode the webhook log, filter, parse, route and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.functions.time import floor_to, utc_date
from chatframe.operators import messages as M
from chatframe.operators import retention
from chatframe.sources.tables import read_table
from chatframe.sources.updates import MESSAGE_COLUMNS
from chatframe.sources.updates import decode_updates as decode_raw

BOT_NAME = "tallymate_bot"


def decoded_messages(spark: SparkSession, root: str, bot: str | None = None) -> DataFrame:
    """One typed row per update, optionally only those sent to ``bot``.

    The bot filter runs before the redelivery collapse (a redelivery always
    repeats its bot), so it reaches the Parquet scan.
    """
    raw = read_table(spark, root, "updates")
    if bot is not None:
        raw = raw.filter(F.col("bot") == bot)
    return decode_raw(raw).select(*MESSAGE_COLUMNS)


def decode_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every update once, typed, with a status instead of failures."""
    return decoded_messages(spark, root)


def reminder_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.valid_messages(decoded_messages(spark, root, "reminder"))


def expense_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.private_messages(decoded_messages(spark, root, "expense"))


def valid_messages(spark: SparkSession, root: str) -> DataFrame:
    return reminder_messages(spark, root).select("update_id", "ts", "chat_id", "chat_type", "text")


def private_messages(spark: SparkSession, root: str) -> DataFrame:
    return expense_messages(spark, root).select("update_id", "ts", "chat_id", "text")


def addressed_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = decoded_messages(spark, root, "expense")
    return M.addressed_messages(msgs, BOT_NAME).select(
        "update_id", "ts", "chat_id", "chat_type", "text"
    )


def reminder_commands(spark: SparkSession, root: str) -> DataFrame:
    return M.extract_commands(reminder_messages(spark, root))


def extract_commands(spark: SparkSession, root: str) -> DataFrame:
    return reminder_commands(spark, root).select("update_id", "ts", "chat_id", "command", "args")


def expense_commands(spark: SparkSession, root: str) -> DataFrame:
    return M.tokenize_commands(expense_messages(spark, root))


def tokenize_commands(spark: SparkSession, root: str) -> DataFrame:
    return expense_commands(spark, root).select("update_id", "ts", "chat_id", "command", "args")


def extract_options(spark: SparkSession, root: str) -> DataFrame:
    cmds = expense_commands(spark, root).filter(F.col("command") == "log-finance")
    return M.extract_options(cmds).select("update_id", "chat_id", "date", "account_type")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "command_catalog")


def routed_reminder_commands(spark: SparkSession, root: str) -> DataFrame:
    cmds = reminder_commands(spark, root).withColumn("dialect", F.lit("reminder"))
    return M.route_commands(cmds, catalog(spark, root))


def routed_expense_messages(spark: SparkSession, root: str) -> DataFrame:
    rows = M.expense_dialect_rows(expense_messages(spark, root))
    return M.route_commands(rows, catalog(spark, root))


ROUTE_COLUMNS = [
    "update_id",
    "dialect",
    "chat_id",
    "command",
    "route",
    "needs_session",
    "timeout_minutes",
]


def route_commands(spark: SparkSession, root: str) -> DataFrame:
    reminder = routed_reminder_commands(spark, root).select(*ROUTE_COLUMNS)
    expense = routed_expense_messages(spark, root).select(*ROUTE_COLUMNS)
    return reminder.unionByName(expense)


def validated_commands(spark: SparkSession, root: str) -> DataFrame:
    """Known reminder commands with their argument checks."""
    known = routed_reminder_commands(spark, root).filter(F.col("route") == "known")
    return M.validate_commands(known)


VALIDATED_COLUMNS = [
    "update_id",
    "ts",
    "chat_id",
    "command",
    "status",
    "reminder_id",
    "arg_text",
    "list_mode",
]


def validate_commands(spark: SparkSession, root: str) -> DataFrame:
    return validated_commands(spark, root).select(*VALIDATED_COLUMNS)


def command_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every known reminder command, once per update, bad arguments included."""
    known = routed_reminder_commands(spark, root).filter(F.col("route") == "known")
    return known.select("update_id", "ts", "chat_id", "command", "args")


def daily_command_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audited commands per UTC day and command: uses and distinct chats."""
    audit = command_audit(spark, root)
    return audit.groupBy(utc_date("ts").alias("day"), "command").agg(
        F.count("*").alias("uses"), F.countDistinct("chat_id").alias("chats")
    )


def daily_active_chats_approx(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct chats per UTC day and bot.

    Uses a mergeable HLL sketch (partial sketches per partition, merged per
    group), so the shuffle carries one small sketch per group and task. With
    ``lg_k`` 16 the relative standard error is about 0.4%, and below a few
    thousand chats the sketch keeps exact coupons, so small counts are exact.
    """
    msgs = decoded_messages(spark, root).filter(
        (F.col("status") == "ok") & F.col("chat_id").isNotNull()
    )
    return msgs.groupBy(utc_date("ts").alias("day"), "bot").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("chat_id", lg_k))
        .cast("double")
        .alias("chats_estimate")
    )


LATENESS_SECONDS = 3600


def chat_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per bot and starting week, the share of chats still writing in each later week."""
    msgs = decoded_messages(spark, root).filter((F.col("status") == "ok") & F.col("chat_id").isNotNull() & F.col("ts").isNotNull())
    return retention.chat_retention(msgs)


def late_updates(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose first delivery came more than an hour after the event:
    the ones a stream with one hour of allowed lateness leaves out. One row
    per update with its bot, event time, first arrival and lateness."""
    msgs = decoded_messages(spark, root).filter((F.col("status") == "ok") & F.col("ts").isNotNull())
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")
    return msgs.select(
        "update_id", "bot", "ts", "received_at", (lateness / 1_000_000).alias("lateness_seconds")
    ).filter(F.col("lateness_seconds") > LATENESS_SECONDS)


def redelivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per bot: distinct updates, how many were delivered more than once,
    the extra copies, and the longest time from an update's first delivery
    to its last (seconds; null when nothing was redelivered). Tells how long
    a stream must remember update ids to drop every redelivery."""
    raw = read_table(spark, root, "updates")
    per_update = raw.groupBy("bot", "update_id").agg(
        F.count("*").alias("_n"),
        ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 1_000_000).alias("_gap"),
    )
    again = F.col("_n") > 1
    return per_update.groupBy("bot").agg(
        F.count("*").alias("updates"),
        F.count_if(again).alias("redelivered"),
        F.sum(F.col("_n") - 1).cast("long").alias("extra_copies"),
        F.max(F.when(again, F.col("_gap"))).alias("max_gap_seconds"),
    )


def chat_activity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per bot and UTC hour of the event time: decodable messages, distinct
    chats, and the messages of the busiest chat in that hour, to watch how
    much of the traffic one chat carries over time. Counts are exact: chats
    are counted after a per-(bot, hour, chat) aggregation that combines on
    the map side."""
    msgs = decoded_messages(spark, root).filter(
        (F.col("status") == "ok") & F.col("chat_id").isNotNull() & F.col("ts").isNotNull()
    )
    per_chat = msgs.groupBy("bot", floor_to("ts", "hour").alias("hour"), "chat_id").agg(
        F.count("*").alias("_n")
    )
    return per_chat.groupBy("bot", "hour").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count("*").alias("chats"),
        F.max("_n").alias("top_chat_messages"),
    )
