"""Versions of reminders against a loop over both logs."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from chatframe.operators import changes as C
from chatframe.sources.tables import REMINDERS

COLUMNS = ["created_at", "updated_at", "chat_id", "user_id", "text", "completed", "completed_at"]


def utc(v):
    return v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v


def at(minute):
    return dt.datetime(2026, 1, 1, 12, minute)


def test_undated_commands_count(spark):
    rem = spark.createDataFrame([(1, at(0), at(0), 7, None, "t", False, None)], REMINDERS)
    rows = [(1, None, 7, "reminderadd", None, "a"), (2, at(1), 7, "reminderadd", None, "b"), (3, at(2), 8, "reminderdelete", 1, None),
            (4, at(3), 7, "reminderdelete", 1, None), (5, at(4), 8, "reminderdelete", 1, None)]
    cmds = spark.createDataFrame(rows, "update_id long, ts timestamp, chat_id long, command string, reminder_id long, arg_text string")
    adds = cmds.filter(F.col("command") == "reminderadd")
    assert sorted((r.id, r.text) for r in C.insert_reminders(rem, adds, 1).collect()) == [(1, "t"), (2, "a"), (3, "b")]
    assert sorted((r.update_id, r.total) for r in C.running_totals(rem, cmds, 1).collect()) == [(1, 2), (2, 3)]
    parts = C.replay_parts(rem, cmds, 1)
    asked = spark.createDataFrame([(9, None, 7), (10, at(9), 7)], "update_id long, ts timestamp, chat_id long")
    assert sorted((r.update_id, r.total) for r in C.stats_at_message(rem, parts, asked).collect()) == [(9, 2), (10, 2)]
    outcomes, _ = C.delete_owned(rem, cmds.filter(F.col("command") == "reminderdelete"))
    assert [r.outcome for r in outcomes.orderBy("update_id").collect()] == ["not_owner", "deleted", "not_found"]
