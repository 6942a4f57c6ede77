"""Hand-worked cases for the text, number, session, reminder and matrix rules,
on small rows built here (the chats, texts and times are made up)."""

import datetime as dt

import pytest

from chatframe.functions.text import fixed_point, iso_timestamp
from chatframe.operators import changes as C
from chatframe.operators import matrix as D
from chatframe.operators import messages as M
from chatframe.operators import reminders as R

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def at(h=0, m=0, s=0):
    return T0 + dt.timedelta(hours=h, minutes=m, seconds=s)


def texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "update_id long, text string")


def test_command_grammar(spark):
    cases = {
        "/ReminderAdd  Buy milk": ("reminderadd", "Buy milk"),
        "  /ping  ": ("ping", ""),
        "/echo\na": ("echo", "a"),
        "/echo a\nb": (None, None),
        "/log-finance": (None, None),
        "/help@bot": (None, None),
        "/": (None, None),
        "hello": (None, None),
        "\x1c/ping\x1f": ("ping", ""),
        "/Réminder٣ x": ("réminder٣", "x"),
        "/echo\r\nx": ("echo", "x"),
    }
    got = M.extract_commands(texts(spark, list(cases))).orderBy("update_id").collect()
    assert [(r["command"], r["args"]) for r in got] == list(cases.values())


def test_tokenize_and_options(spark):
    df = texts(spark, ["/log-finance date=2024-01-15 account=cash", "/log-finance date=a date=b=c",
                       "/log-finance Date=x account=", " /help", "/Help@bot  a\tb"])
    toks = M.extract_options(M.tokenize_commands(df)).orderBy("update_id").collect()
    assert [(r["command"], r["args"]) for r in toks] == [
        ("log-finance", ["date=2024-01-15", "account=cash"]),
        ("log-finance", ["date=a", "date=b=c"]),
        ("log-finance", ["Date=x", "account="]),
        ("Help@bot", ["a", "b"]),
    ]
    assert [(r["date"], r["account_type"]) for r in toks][:3] == [
        ("2024-01-15", "cash"), ("b=c", None), (None, "")
    ]


def test_fixed_point_matches_python(spark):
    values = [2.675, 0.125, 1e23, 1e22, 0.005, 33.33333333333333, 12345678901234567890123.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(fixed_point("x", 2)).collect()]
    assert got == ["%.2f" % v for v in values]


@pytest.fixture()
def small_reminders(spark):
    rows = [
        (1, at(1), at(1), 1, None, "Buy milk", False, None),
        (2, at(2), at(2), 1, None, "MILK 50%", True, at(3)),
        (3, at(4), at(4), 1, None, "Call bank", False, None),
        (4, at(5), at(5), 2, None, "milk", False, None),
    ]
    schema = ("id long, created_at timestamp, updated_at timestamp, chat_id long, user_id long, "
              "text string, completed boolean, completed_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_stats_and_listing(spark, small_reminders):
    chats = spark.createDataFrame([(1,), (9,)], "chat_id long")
    stats = {r["chat_id"]: r for r in R.reminder_stats(small_reminders, chats).collect()}
    assert (stats[1]["total"], stats[1]["completed"], stats[1]["active"], stats[1]["rate_text"]) == (3, 1, 2, "33.3")
    assert (stats[9]["total"], stats[9]["completion_rate"], stats[9]["rate_text"]) == (0, 0.0, "0.0")
    active = R.active_reminders(small_reminders).filter("chat_id = 1").orderBy("n").collect()
    assert [r["id"] for r in active] == [3, 1]
    listed = R.list_reminders(small_reminders).filter("chat_id = 1").orderBy("n").collect()
    assert [r["id"] for r in listed] == [3, 2, 1]


@pytest.mark.parametrize("term,ids", [("milk", [2, 1]), ("m_lk", [2, 1]), ("%", [3, 2, 1]),
                                      ("50\\%", [2]), ("x\\", [])])
def test_search_patterns(spark, small_reminders, term, ids):
    req = spark.createDataFrame([(10, 1, term)], "update_id long, chat_id long, term string")
    got = R.search_reminders(small_reminders, req).orderBy("n").collect()
    assert [r["id"] for r in got] == ids


def test_delete_outcomes_and_add(spark, small_reminders):
    req = spark.createDataFrame(
        [(20, at(6), 2, 1), (21, at(7), 2, 99), (22, at(8), 2, 4), (23, at(9), 2, 4)],
        "update_id long, ts timestamp, chat_id long, reminder_id long",
    )
    outcomes, nxt = C.delete_owned(small_reminders, req)
    assert [r["outcome"] for r in outcomes.orderBy("update_id").collect()] == [
        "not_owner", "not_found", "deleted", "not_found"]
    assert sorted(r["id"] for r in nxt.collect()) == [1, 2, 3]
    cmds = spark.createDataFrame(
        [(30, at(10), 2, "reminderdelete", 4, None), (31, at(11), 2, "reminderadd", None, "new")],
        "update_id long, ts timestamp, chat_id long, command string, reminder_id long, arg_text string",
    )
    totals = C.running_totals(small_reminders, cmds, 4).collect()
    assert [(r["id"], r["total"]) for r in totals] == [(5, 1)]


def test_iso_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, 120, tzinfo=UTC),)], "t timestamp")
    assert df.select(iso_timestamp("t")).first()[0] == "2025-01-01T00:00:00.000120+00:00"


def test_split_digests(spark):
    df = spark.createDataFrame([(1, "a" * 4000), (2, "b" * 9000), (3, "c" * 4000 + "  \n"), (4, "")],
                               "id long, text string")
    got = sorted((r["id"], r["part"], len(r["text"])) for r in R.split_digests(df).collect())
    assert got == [(1, 1, 4000), (2, 1, 4000), (2, 2, 5000), (3, 1, 4000), (4, 1, 0)]


def test_matrix_scores(spark):
    choices = spark.createDataFrame([(1, "A", "A", 0), (1, "B", "B", 1), (1, "C", "C", 2)],
                                    "matrix_id long, choice_id string, name string, position int")
    criteria = spark.createDataFrame([(1, "p", "Price", 0), (1, "r", "Range", 1), (1, "f", "Performance", 2)],
                                     "matrix_id long, criterion_id string, name string, position int")
    cells = spark.createDataFrame(
        [(1, "A", "p", 7, ""), (1, "A", "r", 8, None), (1, "A", "f", 5, "ok"), (1, "B", "p", 10, ""),
         (1, "B", "r", 10, ""), (1, "C", "p", 9, ""), (1, "C", "r", 9, ""), (1, "C", "f", 9, "")],
        "matrix_id long, choice_id string, criterion_id string, grade int, notes string",
    )
    ranked = D.rank_choices(D.score_choices(choices, criteria, cells)).orderBy("place").collect()
    assert [(r["choice_id"], r["total"], r["average"], r["place"]) for r in ranked] == [
        ("C", 27, 9.0, 1), ("A", 20, 6.67, 2), ("B", 20, 6.67, 3)]
    grid = D.dense_grid(choices, criteria, cells).filter("choice_id = 'B' and criterion_id = 'f'").first()
    assert (grid["score_grade"], grid["edit_grade"], grid["edit_notes"]) == (0, 5, "")
    moves = spark.createDataFrame([(1, 1, "move_choice", "up", "1"), (1, 2, "move_choice", "up", "0")],
                                  "matrix_id long, seq long, action string, direction string, value string")
    moved = {r["choice_id"]: r["position"] for r in D.move_choices(choices, moves).collect()}
    assert moved == {"B": 0, "A": 1, "C": 2}


def test_rounding_41_over_40(spark):
    choices = spark.createDataFrame([(1, "A", "A", 0)], "matrix_id long, choice_id string, name string, position int")
    criteria = spark.createDataFrame([(1, str(i), f"k{i}", i) for i in range(40)],
                                     "matrix_id long, criterion_id string, name string, position int")
    cells = spark.createDataFrame([(1, "A", "0", 2, None)] + [(1, "A", str(i), 1, None) for i in range(1, 40)],
                                  "matrix_id long, choice_id string, criterion_id string, grade int, notes string")
    assert D.score_choices(choices, criteria, cells).first()["average"] == 1.02


def test_utc_text_ignores_session_zone(spark):
    # An instant inside a daylight-saving fall-back hour of the session zone.
    t = dt.datetime(2025, 11, 2, 4, 25, 24, 686774, tzinfo=UTC)
    df = spark.createDataFrame([(t,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        got = df.select(iso_timestamp("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2025-11-02T04:25:24.686774+00:00"


def test_snapshot_keeps_high_water_mark(spark, small_reminders, tmp_path):
    from chatframe.sources.snapshots import read_high_water_mark, read_snapshot, write_snapshot

    target = str(tmp_path / "snapshots")
    kept = small_reminders.filter("id != 4")
    assert write_snapshot(kept, target, 1, high_water_mark=4).count() == 3
    assert write_snapshot(kept, target, 1, high_water_mark=4).count() == 3
    assert read_high_water_mark(spark, target, 1) == 4
    write_snapshot(small_reminders, target, 2)
    assert read_snapshot(spark, target, 1).count() == 3 and read_high_water_mark(spark, target, 2) == 4


def test_change_log_follows_ownership_moves(spark, small_reminders):
    changes = spark.createDataFrame(
        [
            (1, at(10), "update", 1, None, "chat_id", "2"),  # row 1 moves to chat 2
            (2, at(11), "purge", None, 1, None, None),  # chat 1 loses rows 2 and 3, not row 1
            (3, at(12), "update", 1, None, "text", "Buy oat milk"),
            (4, at(13), "purge", None, 2, None, None),  # chat 2 loses rows 1 and 4
            (5, at(14), "update", 4, None, "text", "too late"),
        ],
        "change_id long, changed_at timestamp, action string, reminder_id long, chat_id long, "
        "field string, value string",
    )
    assert C.apply_changes(small_reminders, changes).count() == 0
    partial = changes.filter("change_id <= 3")
    rows = {r["id"]: r for r in C.apply_changes(small_reminders, partial).collect()}
    assert set(rows) == {1, 4}
    assert rows[1]["chat_id"] == 2 and rows[1]["text"] == "Buy oat milk"
    assert rows[1]["updated_at"].replace(tzinfo=UTC) == at(12)


@pytest.mark.parametrize(
    "text,value",
    [("7", 7), ("08", 8), ("3.7", 3), ("5e1", 5), ("abc", None), ("", None), (" 9", 9),
     ("　-4", -4), ("﻿6", 6), ("\x1c7", None), ("99999999999", None)],
)
def test_grade_text(spark, text, value):
    from chatframe.functions.text import leading_int
    from chatframe.operators.matrix_replay import leading_int as fold_leading_int

    got = spark.createDataFrame([(text,)], "v string").select(leading_int("v").alias("g")).first()["g"]
    assert got == value and fold_leading_int(text) == value
