"""Retention, monthly statements and decision sensitivity against plain loops."""

import datetime as dt
import math
import re
import pytest
from chatframe.operators.matrix_replay import winner_history
from chatframe.plans import matrix

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def same(got, want):
    assert {tuple(r[:3]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        for a, b in zip(r[3:], want[tuple(r[:3])]):
            assert a == b or math.isclose(a, b, abs_tol=1e-9)


def test_winners_change_with_edits(spark):
    """Made-up edits: a tie goes to the first choice, a grade, a move and a deletion
    turn the decision, and without choices there is no winner."""
    choices = spark.createDataFrame([(1, "a", "A", 0), (1, "b", "B", 1), (2, "z", "Z", 0)], "matrix_id long, choice_id string, name string, position int")
    criteria = spark.createDataFrame([(1, "k", "K", 0), (3, "k", "K", 0)], "matrix_id long, criterion_id string, name string, position int")
    cells = spark.createDataFrame([(1, "a", "k", 4, ""), (1, "b", "k", 4, "")], "matrix_id long, choice_id string, criterion_id string, grade int, notes string")
    edits = [("set_notes", "b", "k", None, "x"), ("set_grade", "b", "k", None, "6"), ("set_grade", "a", "k", None, "6"), ("move_choice", None, None, "up", "1"),
             ("add_criterion", None, "m", None, None), ("delete_choice", "a", None, None, None), ("delete_choice", "b", None, None, None),
             ("set_grade", "b", "k", None, "9"), ("add_choice", "c", None, None, None)]
    log = spark.createDataFrame([(1, n, *e) for n, e in enumerate(edits, 1)], "matrix_id long, seq long, action string, choice_id string, criterion_id string, direction string, value string")
    got = [tuple(r) for r in winner_history(choices, criteria, cells, log).orderBy("matrix_id", "n").collect()]
    assert got == [
        (1, 1, None, None, "a", "A", 4, 1), (1, 2, 2, "set_grade", "b", "B", 6, 0), (1, 3, 3, "set_grade", "a", "A", 6, 0),
        (1, 4, 4, "move_choice", "b", "B", 6, 2), (1, 5, 7, "delete_choice", None, None, None, 1), (1, 6, 9, "add_choice", "c", "Choice 1", 10, 0),
        (2, 1, None, None, "z", "Z", 0, 0),
    ]


def test_last_winner_leads_the_ranking(spark, root):
    last = {}
    for r in matrix.winner_history(spark, root).orderBy("matrix_id", "n").collect():
        assert r.matrix_id not in last or last[r.matrix_id] != (r.choice_id, r.total is None)
        last[r.matrix_id] = (r.choice_id, r.total is None)
    first = {r.matrix_id: r.choice_id for r in matrix.matrix_rankings_after_edits(spark, root).where("place = 1").collect()}
    assert {m: c for m, (c, none) in last.items() if not none} == first
