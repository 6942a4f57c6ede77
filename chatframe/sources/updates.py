"""Decode raw webhook deliveries into typed message rows.

The payload is parsed once, with a declared schema, before redeliveries are
collapsed; a bad payload becomes a ``corrupt`` row instead of a failed job. Only
the fields the bots read are declared; the parser skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTITY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("offset", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
    ]
)
ENTITIES = T.ArrayType(ENTITY)

MESSAGE = T.StructType(
    [
        T.StructField("date", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "chat",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("type", T.StringType())]),
        ),
        T.StructField("entities", ENTITIES),
    ]
)

PAYLOAD = T.StructType([T.StructField("message", MESSAGE)])

MESSAGE_COLUMNS = [
    "update_id",
    "received_at",
    "bot",
    "ts",
    "chat_id",
    "chat_type",
    "message_type",
    "text",
    "entities",
    "status",
]


def collapse_redeliveries(raw: DataFrame) -> DataFrame:
    """One row per ``update_id`` with its earliest ``received_at``; copies
    repeat ``bot`` and ``payload``."""
    return raw.groupBy("update_id", "bot", "payload").agg(F.min("received_at").alias("received_at"))


def is_json(column: str) -> Column:
    """Whether a text is one JSON value and nothing else. The parser stops
    after the first value, so the text is read as the first of two list items."""
    listed = F.concat(F.lit("["), column, F.lit(", 0]"))
    return F.coalesce(F.try_parse_json(listed).isNotNull() & (F.json_array_length(listed) == 2), F.lit(False))


def parse_payloads(rows: DataFrame) -> DataFrame:
    """Parse ``payload`` into the message columns and a ``status``.

    ``corrupt``: the payload is not valid JSON from its first to its last
    character; ``no_message``: valid JSON without a message object (edits,
    callbacks); else ``ok``. Absent fields are null, and so are
    those of another type, except that ``text`` takes any scalar as text.

    Each payload is read as the first item of a list of two objects. Where both
    come out, the payload was one object and nothing else; only the others go
    through the slower ``is_json``. The parser runs in a generator, so filters on
    its fields do not repeat it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), "payload", F.lit(", {}]")), T.ArrayType(PAYLOAD), strict)
    j = rows.select("update_id", "received_at", "bot", "payload", F.inline(F.array(F.struct(items.alias("items")))))
    whole = F.coalesce(F.size("items") == 2, F.lit(False))
    m = F.when(whole, F.get("items", F.lit(0))["message"])
    ok = m.isNotNull()
    return j.select(
        "update_id",
        "received_at",
        "bot",
        F.when(ok, F.timestamp_seconds(m["date"])).alias("ts"),
        F.when(ok, m["chat"]["id"]).alias("chat_id"),
        F.when(ok, m["chat"]["type"]).alias("chat_type"),
        F.when(ok, m["type"]).alias("message_type"),
        F.when(ok, F.coalesce(m["text"], F.lit(""))).otherwise(F.lit("")).alias("text"),
        F.when(ok, m["entities"]).alias("entities"),
        F.when(ok, "ok").when(whole | is_json("payload"), "no_message").otherwise("corrupt").alias("status"),
    )


def decode_updates(raw: DataFrame) -> DataFrame:
    """Raw deliveries (``update_id, received_at, bot, payload``) to one typed
    message row per update, with its earliest ``received_at``.

    A redelivery repeats ``bot`` and ``payload``, so copies agree in every
    parsed column. Grouping by those columns lets Spark filter the rows
    before it collapses them, and the payload itself is never shuffled.
    """
    same = [c for c in MESSAGE_COLUMNS if c != "received_at"]
    return parse_payloads(raw).groupBy(*same).agg(F.min("received_at").alias("received_at")).select(*MESSAGE_COLUMNS)


def corrupt_payloads(raw: DataFrame) -> DataFrame:
    """Deliveries whose payload is not JSON, kept aside by ``update_id``. The check
    runs in a generator, so only rows that earlier filters and joins leave take it."""
    checked = raw.select("*", F.inline(F.array(F.struct(is_json("payload").alias("whole")))))
    bad = checked.filter(~F.col("whole"))
    return collapse_redeliveries(bad).select("update_id", "received_at", "bot", "payload")
