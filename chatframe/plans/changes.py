"""Reminder change jobs: each computes the next table, stores it as a new
snapshot with its id high-water mark, and returns what the job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.operators import changes as C
from chatframe.operators import history as H
from chatframe.operators import reminders as R
from chatframe.plans.common import NEXT_BATCH, high_water_mark, job_target, reminders, stage, stager, write_side
from chatframe.plans.messages import validated_commands
from chatframe.sources.records import import_records, restorable, restore_records
from chatframe.sources.snapshots import write_snapshot
from chatframe.sources.tables import read_table

REPLAYED = ["reminderadd", "remindercomplete", "reminderdelete"]


def _store(spark: SparkSession, job: str, root: str, table: DataFrame, mark: int) -> DataFrame:
    return write_snapshot(table, job_target(spark, job, root), NEXT_BATCH, mark)


def accepted_commands(spark: SparkSession, root: str, commands: list[str]) -> DataFrame:
    v = validated_commands(spark, root)
    return v.filter((F.col("status") == "ok") & F.col("command").isin(commands)).select(
        "update_id", "ts", "chat_id", "command", "reminder_id", "arg_text"
    )


def changes(spark: SparkSession, root: str, action: str | None = None) -> DataFrame:
    ch = read_table(spark, root, "reminder_changes")
    return ch if action is None else ch.filter(F.col("action") == action)


def write_reminder_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store the reminder table as snapshot 1 and return it read back."""
    rem = reminders(spark, root)
    return _store(spark, "write_reminder_snapshot", root, rem, high_water_mark(rem))


def insert_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    mark = high_water_mark(rem)
    adds = accepted_commands(spark, root, ["reminderadd"])
    out = C.insert_reminders(rem, adds, mark)
    return _store(spark, "insert_reminders", root, out, mark)


def update_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    out = C.update_reminders(rem, changes(spark, root, "update"))
    return _store(spark, "update_reminders", root, out, high_water_mark(rem))


def complete_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    out = C.complete_reminders(rem, accepted_commands(spark, root, ["remindercomplete"]))
    return _store(spark, "complete_reminders", root, out, high_water_mark(rem))


def reopen_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    out = C.reopen_reminders(rem, changes(spark, root, "reopen"))
    return _store(spark, "reopen_reminders", root, out, high_water_mark(rem))


def delete_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    out = C.delete_reminders(rem, changes(spark, root, "delete"))
    return _store(spark, "delete_reminders", root, out, high_water_mark(rem))


def delete_owned(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    requests = stage(
        accepted_commands(spark, root, ["reminderdelete"]), spark, "delete_owned", root, "requests"
    )
    outcomes, nxt = C.delete_owned(rem, requests)
    _store(spark, "delete_owned", root, nxt, high_water_mark(rem))
    return outcomes.select("update_id", "chat_id", "reminder_id", "outcome")


def purge_chats(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    counts, nxt = C.purge_chats(rem, changes(spark, root, "purge"))
    _store(spark, "purge_chats", root, nxt, high_water_mark(rem))
    return counts



def replay_reminders(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    mark = high_water_mark(rem)
    cmds = stage(accepted_commands(spark, root, REPLAYED), spark, "replay_reminders", root, "commands")
    parts = C.replay_parts(rem, cmds, mark, stager(spark, "replay_reminders", root))
    out = C.replay_reminders(rem, cmds, mark, parts)
    adds = cmds.filter(F.col("command") == "reminderadd").count()
    return _store(spark, "replay_reminders", root, out, mark + adds)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    cmds = stage(accepted_commands(spark, root, REPLAYED), spark, "running_totals", root, "commands")
    mark = high_water_mark(rem)
    return C.running_totals(rem, cmds, mark, C.replay_parts(rem, cmds, mark, stager(spark, "running_totals", root)))


def reminder_stats_at_message(spark: SparkSession, root: str) -> DataFrame:
    """The chat's reminder counts at every statistics command, as they stood then."""
    rem = reminders(spark, root)
    validated = stage(validated_commands(spark, root), spark, "reminder_stats_at_message", root, "validated")
    cmds = validated.filter((F.col("status") == "ok") & F.col("command").isin(REPLAYED))
    parts = C.replay_parts(rem, cmds, high_water_mark(rem), stager(spark, "reminder_stats_at_message", root))
    return C.stats_at_message(rem, parts, validated.filter(F.col("command") == "reminderstats"))


def reminder_stats_after_replay(spark: SparkSession, root: str) -> DataFrame:
    table = replay_reminders(spark, root)
    return R.reminder_stats(table).select(
        "chat_id", "total", "completed", "active", "completion_rate", "rate_text"
    )


def _merged_history(spark: SparkSession, root: str, job: str) -> DataFrame:
    """All versions, stored once; the last ones become the job's next snapshot."""
    rem = reminders(spark, root)
    mark, store = high_water_mark(rem), stager(spark, job, root)
    cmds = store(accepted_commands(spark, root, REPLAYED), "commands")
    adds = cmds.filter(F.col("command") == "reminderadd")
    versions = store(H.reminder_versions(rem, store(C.new_rows(adds, mark), "born"), cmds, changes(spark, root)), "versions")
    _store(spark, job, root, H.latest_versions(versions), mark + adds.count())
    return versions


def reminder_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every reminder under the bot's commands and the
    repository's change calls together."""
    return _merged_history(spark, root, "reminder_history").select(*H.HISTORY_COLUMNS)


def completion_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long the reminders of each month stay open."""
    return H.completion_curve(_merged_history(spark, root, "completion_curve"))


def apply_reminder_changes(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    out = C.apply_changes(rem, changes(spark, root))
    return _store(spark, "apply_reminder_changes", root, out, high_water_mark(rem))


def imported_records(spark: SparkSession, root: str) -> DataFrame:
    return import_records(read_table(spark, root, "reminder_backups"))


def import_reminder_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed backup lines; rejected lines are quarantined with their raw record."""
    rows = imported_records(spark, root)
    target = job_target(spark, "import_reminder_records", root)
    write_side(rows.filter(F.col("status") == "rejected").select("line_no", "record"), f"{target}/rejected")
    return rows.drop("record")


def restore_reminder_backups(spark: SparkSession, root: str) -> DataFrame:
    rem = reminders(spark, root)
    imported = imported_records(spark, root)
    target = job_target(spark, "restore_reminder_backups", root)

    refused = imported.join(restorable(imported).select("line_no"), "line_no", "left_anti")
    write_side(refused.select("line_no", "status", "record"), f"{target}/quarantine")
    merged = restore_records(rem, imported)
    mark = max(high_water_mark(rem), high_water_mark(merged))
    return write_snapshot(merged, target, NEXT_BATCH, mark)


# SQL over the stored tables stating what some of these jobs return.
DELETE_REMINDERS_SQL = """
SELECT * FROM reminders
WHERE id NOT IN (SELECT reminder_id FROM reminder_changes
                 WHERE action = 'delete' AND reminder_id IS NOT NULL)
"""
REOPEN_REMINDERS_SQL = """
WITH r AS (SELECT reminder_id AS id, max(changed_at) AS at
           FROM reminder_changes WHERE action = 'reopen' GROUP BY 1)
SELECT m.id, m.created_at,
       CASE WHEN r.id IS NOT NULL AND (m.completed OR m.completed_at IS NOT NULL)
            THEN r.at ELSE m.updated_at END AS updated_at,
       m.chat_id, m.user_id, m.text,
       CASE WHEN r.id IS NOT NULL THEN false ELSE m.completed END AS completed,
       CASE WHEN r.id IS NOT NULL THEN NULL ELSE m.completed_at END AS completed_at
FROM reminders m LEFT JOIN r ON r.id = m.id
"""
PURGE_CHATS_SQL = """
WITH p AS (SELECT DISTINCT chat_id FROM reminder_changes
           WHERE action = 'purge' AND chat_id IS NOT NULL)
SELECT p.chat_id, count(r.id)::BIGINT AS deleted
FROM p LEFT JOIN reminders r ON r.chat_id = p.chat_id
GROUP BY p.chat_id
"""
