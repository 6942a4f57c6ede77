"""Declared schemas of the stored tables and scans that never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, I, TS = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


UPDATES = _struct(("update_id", L), ("received_at", TS), ("bot", S), ("payload", S))

REMINDERS = _struct(
    ("id", L),
    ("created_at", TS),
    ("updated_at", TS),
    ("chat_id", L),
    ("user_id", L),
    ("text", S),
    ("completed", B),
    ("completed_at", TS),
)
REMINDER_COLUMNS = [f.name for f in REMINDERS.fields]

REMINDER_CHANGES = _struct(
    ("change_id", L),
    ("changed_at", TS),
    ("action", S),
    ("reminder_id", L),
    ("chat_id", L),
    ("field", S),
    ("value", S),
)

REMINDER_BACKUPS = _struct(("line_no", L), ("record", S))

COMMAND_CATALOG = _struct(
    ("dialect", S), ("command", S), ("command_key", S), ("needs_session", B), ("timeout_minutes", I)
)

MATRIX_CHOICES = _struct(("matrix_id", L), ("choice_id", S), ("name", S), ("position", I))
MATRIX_CRITERIA = _struct(("matrix_id", L), ("criterion_id", S), ("name", S), ("position", I))
MATRIX_CELLS = _struct(
    ("matrix_id", L), ("choice_id", S), ("criterion_id", S), ("grade", I), ("notes", S)
)
MATRIX_ACTIONS = _struct(
    ("matrix_id", L),
    ("seq", L),
    ("action", S),
    ("choice_id", S),
    ("criterion_id", S),
    ("direction", S),
    ("value", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "updates": UPDATES,
    "reminders": REMINDERS,
    "reminder_changes": REMINDER_CHANGES,
    "reminder_backups": REMINDER_BACKUPS,
    "command_catalog": COMMAND_CATALOG,
    "matrix_choices": MATRIX_CHOICES,
    "matrix_criteria": MATRIX_CRITERIA,
    "matrix_cells": MATRIX_CELLS,
    "matrix_actions": MATRIX_ACTIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_reminders(spark: SparkSession, root: str) -> DataFrame:
    """The reminder store, typed as declared; rows come back unchanged."""
    return read_table(spark, root, "reminders")
