"""Stateless message filters, command parsers and routing.

All functions are row-local (plus one broadcast join to the tiny command
catalog), so the same code serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatframe.functions.text import WS, is_blank, parse_integer, split_ws, strip_ws
from chatframe.operators.common import checked_broadcast

# Reminder-dialect command grammar on stripped text: a slash, word characters
# (letters, decimal digits, underscore), then optionally white space and one
# line of arguments running to the end.
COMMAND_PATTERN = rf"(?U)\A/([\p{{L}}\p{{Nd}}_]+)(?:{WS}+([^\n]+))?\z"

# Reminder commands that need an argument, and those whose argument is an id.
NEEDS_ARGUMENT = ["reminderadd", "remindersearch", "remindercomplete", "reminderdelete", "echo"]
NEEDS_ID = ["remindercomplete", "reminderdelete"]
TAKES_TEXT = ["reminderadd", "remindersearch"]


def valid_messages(msgs: DataFrame) -> DataFrame:
    """Messages the reminder bot handles: non-empty text from a non-zero chat.

    White-space-only text is kept; chat type does not matter.
    """
    return msgs.filter(
        (F.col("text") != "") & F.col("chat_id").isNotNull() & (F.col("chat_id") != 0)
    )


def private_messages(msgs: DataFrame, strict: bool = False) -> DataFrame:
    """Non-empty messages from private chats.

    The chat type is read from the chat object; ``strict=True`` reads the
    message-level ``type`` instead, which drops updates that carry the type
    only under ``chat``.
    """
    chat_type = F.col("message_type") if strict else F.col("chat_type")
    return msgs.filter((F.col("text") != "") & (chat_type == "private"))


def addressed_messages(msgs: DataFrame, bot_name: str) -> DataFrame:
    """Private messages, plus group messages with a mention of ``@bot_name``.

    A mention entity's slice of the text (offset and length in code points,
    null counting as 0) must equal ``@bot_name`` ignoring case.
    """
    handle = ("@" + bot_name).lower()
    mentioned = F.exists(
        "entities",
        lambda e: (e["type"] == "mention")
        & (
            F.lower(
                F.substring(
                    F.col("text"),
                    F.coalesce(e["offset"], F.lit(0)) + 1,
                    F.greatest(F.coalesce(e["length"], F.lit(0)), F.lit(0)),
                )
            )
            == F.lit(handle)
        ),
    )
    group = F.col("chat_type").isin("group", "supergroup") & F.coalesce(mentioned, F.lit(False))
    return msgs.filter((F.col("text") != "") & ((F.col("chat_type") == "private") | group))


def with_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace costly columns that later filters and columns use: they come out of a
    generator, so Spark doesn't repeat their expressions in each place."""
    new = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(new)))


def extract_commands(msgs: DataFrame) -> DataFrame:
    """Reminder dialect: lower-cased ``command`` and one ``args`` string.

    Both are null for plain text. ``args`` is '' when the command has none.
    """
    stripped = strip_ws("text")
    is_command = stripped.startswith("/") & stripped.rlike(COMMAND_PATTERN)
    return with_once(
        msgs,
        {
            "command": F.when(is_command, F.lower(F.regexp_extract(stripped, COMMAND_PATTERN, 1))),
            "args": F.when(is_command, F.regexp_extract(stripped, COMMAND_PATTERN, 2)),
        },
    )


def tokenize_commands(msgs: DataFrame) -> DataFrame:
    """Expense dialect: texts starting with '/' split on white space.

    ``command`` is the first token without its slash, case kept; ``args``
    are the remaining tokens.
    """
    tokens = split_ws("text")
    return (
        msgs.filter(F.col("text").startswith("/"))
        .withColumn("_tokens", tokens)
        .withColumns(
            {
                "command": F.substring(F.col("_tokens")[0], 2, 1 << 30),
                "args": F.slice("_tokens", 2, F.size("_tokens") - 1),
            }
        )
        .drop("_tokens")
    )


def _last_option(args: str, prefix: str):
    hits = F.filter(args, lambda t: t.startswith(prefix))
    last = F.try_element_at(hits, F.lit(-1))
    return F.substring(last, len(prefix) + 1, 1 << 30)


def extract_options(cmds: DataFrame) -> DataFrame:
    """``date=`` and ``account=`` options of tokenized commands.

    The last token with the prefix wins; the value may hold further '='.
    """
    return cmds.withColumns(
        {"date": _last_option("args", "date="), "account_type": _last_option("args", "account=")}
    )


def expense_dialect_rows(msgs: DataFrame) -> DataFrame:
    """Expense messages with ``command`` and ``args`` (both null for text
    not starting with '/'), in one projection so the input is read once."""
    slash = F.col("text").startswith("/")
    return (
        msgs.withColumn("_tokens", F.when(slash, split_ws("text")))
        .withColumns(
            {
                "command": F.when(slash, F.substring(F.col("_tokens")[0], 2, 1 << 30)),
                "args": F.when(slash, F.slice("_tokens", 2, F.size("_tokens") - 1)),
                "dialect": F.lit("expense"),
            }
        )
        .drop("_tokens")
    )


def route_commands(cmds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label rows ``known``, ``unknown`` or ``plain`` against the catalog.

    ``cmds`` needs ``dialect`` and ``command`` (null for plain text). Adds
    ``route``, ``command_key``, ``needs_session`` and ``timeout_minutes``
    (false and 0 unless known). The catalog is joined by broadcast when it
    is small, which it is by design (one row per command).
    """
    cat = catalog.select(
        "dialect",
        "command",
        F.col("command_key").alias("_key"),
        F.col("needs_session").alias("_needs"),
        F.col("timeout_minutes").alias("_timeout"),
    ).dropDuplicates(["dialect", "command"])
    cat = checked_broadcast(cat, max_rows=100_000).withColumn("_hit", F.lit(True))
    joined = cmds.join(cat, on=["dialect", "command"], how="left")
    route = (
        F.when(F.col("command").isNull(), F.lit("plain"))
        .when(F.col("_hit"), F.lit("known"))
        .otherwise(F.lit("unknown"))
    )
    return joined.withColumns(
        {
            "route": route,
            "command_key": F.col("_key"),
            "needs_session": F.coalesce(F.col("_needs"), F.lit(False)),
            "timeout_minutes": F.coalesce(F.col("_timeout"), F.lit(0)),
        }
    ).drop("_key", "_needs", "_timeout", "_hit")


def validate_commands(known: DataFrame, strict: bool = False) -> DataFrame:
    """Check arguments of known reminder commands.

    Adds ``status`` (``ok``, ``missing_argument``, ``invalid_id`` or
    ``out_of_range``), ``reminder_id``, ``arg_text`` and ``list_mode``.
    The list mode follows the command's usage text ('completed' and 'done'
    list finished items); ``strict=True`` keeps the bot's literal behaviour,
    where those words list everything.
    """
    cmd = F.col("command")
    stripped = strip_ws("args")
    well_formed, value = parse_integer(stripped)
    missing = cmd.isin(NEEDS_ARGUMENT) & is_blank(F.coalesce(F.col("args"), F.lit("")))
    needs_id = cmd.isin(NEEDS_ID)
    status = (
        F.when(missing, F.lit("missing_argument"))
        .when(needs_id & ~well_formed, F.lit("invalid_id"))
        .when(needs_id & value.isNull(), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    mode = F.lower(stripped)
    finished = F.lit("all") if strict else F.lit("completed")
    list_mode = F.when(
        cmd == "reminderlist",
        F.when(mode == "all", F.lit("all"))
        .when(mode.isin("completed", "done"), finished)
        .otherwise(F.lit("active")),
    )
    return (
        with_once(known, {"status": status})
        .withColumns(
            {
                "reminder_id": F.when(needs_id & (F.col("status") == "ok"), value),
                "arg_text": F.when(cmd.isin(TAKES_TEXT), stripped),
                "list_mode": list_mode,
            }
        )
    )
