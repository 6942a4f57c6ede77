"""Stored outputs, exact amounts, broken payloads and sessions without a chat."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatframe.functions.text import fixed_point
from chatframe.operators import changes as C
from chatframe.sources.runs import read_runs, write_run
from chatframe.sources.snapshots import read_high_water_mark, read_snapshot, write_snapshot
from chatframe.sources.tables import REMINDERS
from chatframe.sources.updates import decode_updates

T0 = dt.datetime(2026, 1, 1, 12, 0)


def test_an_empty_run_replaces_the_one_before(spark, tmp_path):
    path = str(tmp_path / "out")
    first = write_run(spark.range(3), path, 1)
    write_run(spark.range(5), path, 2)
    second = write_run(spark.range(0), path, 1)
    assert (first.count(), second.count()) == (3, 0)
    assert read_runs(spark, path, first.schema).count() == 5
    assert read_runs(spark, path, first.schema, before=2).count() == 0


def test_deleting_every_reminder_keeps_the_mark(spark, tmp_path):
    target = str(tmp_path / "snapshots")
    row = (7, T0, T0, 1, None, "Buy milk", False, None)
    write_snapshot(spark.createDataFrame([row], REMINDERS), target, 1)
    write_snapshot(spark.createDataFrame([], REMINDERS), target, 1, 7)
    assert read_snapshot(spark, target, 1).count() == 0
    assert read_high_water_mark(spark, target, 1) == 7


@pytest.mark.parametrize("value", [2.0**53, 1.5e17, 1e22, 1e38, 1e40, -1.2345e100, 1e300, 1.7976931348623157e308, 12.345])
def test_amounts_are_exact_at_every_size(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(fixed_point("x", 2)).first()[0] == f"{value:.2f}"


def test_invalid_json_is_corrupt_and_copies_collapse(spark):
    good = '{"message": {"date": 1767268800, "text": "hi", "chat": {"id": 5, "type": "private"}}}'
    # Made up for this test: payloads damaged in transit.
    rows = [(1, good), (1, good), (2, good + " and more"), (3, good.replace('"', "'")), (4, good[:-3]), (5, '{"edited_message": {}}')]
    raw = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=k), "expense", p) for k, (i, p) in enumerate(rows)],
        "update_id long, received_at timestamp, bot string, payload string",
    )
    got = {r.update_id: r for r in decode_updates(raw).collect()}
    assert {i: r.status for i, r in got.items()} == {1: "ok", 2: "corrupt", 3: "corrupt", 4: "corrupt", 5: "no_message"}
    assert got[1].text == "hi" and got[1].received_at == T0


def test_statistics_follow_the_commands_before_them(spark):
    stored = [(1, T0, T0, 9, None, "a", False, None), (2, T0, T0, 9, None, "b", True, None)]
    rem = spark.createDataFrame(stored, REMINDERS)
    steps = [
        ("reminderstats", None), ("reminderadd", None), ("reminderstats", None), ("remindercomplete", 1), ("remindercomplete", 1),
        ("reminderstats", None), ("reminderdelete", 1), ("reminderdelete", 3), ("reminderstats", None),
    ]
    cmds = spark.createDataFrame(
        [(k, T0 + dt.timedelta(minutes=20 * k), 9, c, i, "new") for k, (c, i) in enumerate(steps)],
        "update_id long, ts timestamp, chat_id long, command string, reminder_id long, arg_text string",
    )
    parts = C.replay_parts(rem, cmds.filter(F.col("command") != "reminderstats"), 2)
    got = C.stats_at_message(rem, parts, cmds.filter(F.col("command") == "reminderstats")).orderBy("ts").collect()
    assert [(r.total, r.completed, r.active, r.rate_text) for r in got] == [
        (2, 1, 1, "50.0"), (3, 1, 2, "33.3"), (3, 2, 1, "66.7"), (1, 1, 0, "100.0")
    ]
