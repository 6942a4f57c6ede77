"""Replay each matrix's browser edit log in order.

Adds, moves and deletes interleave with grade and notes edits, and each
depends on the lists as earlier actions left them, so the log is folded in
sequence. Spark hash-partitions the rows by ``matrix_id`` (one shuffle) and
sorts each partition by (matrix, kind, seq); a pandas function streams
through the Arrow batches and folds one matrix at a time, holding only that
matrix's state. Matrices without actions never leave the JVM.
"""

from __future__ import annotations

import sys
import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframe.functions.text import BROWSER_WS
from chatframe.operators.matrix import CELL_KEY, DEFAULT_GRADE

# The pandas functions below run on executors; ship them with their module
# code so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One long-form row type for every input: kind is 'choice', 'criterion',
# 'cell' or 'action'.
STATE_SCHEMA = (
    "matrix_id long, kind string, seq long, action string, choice_id string, "
    "criterion_id string, name string, grade int, notes string, direction string, value string"
)
OUT_SCHEMA = (
    "matrix_id long, kind string, position int, choice_id string, criterion_id string, "
    "name string, grade int, notes string"
)

_LEADING_INT = re.compile("[" + BROWSER_WS + "]*([+-]?[0-9]+)")
_INT32 = (-(2**31), 2**31 - 1)


def leading_int(value) -> int | None:
    """Integer read from the start of browser input, like ``parseInt``."""
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    m = _LEADING_INT.match(value)
    if not m:
        return None
    n = int(m.group(1))
    return n if _INT32[0] <= n <= _INT32[1] else None


def _position(value) -> int | None:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    text = value.strip()
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


KIND_ORDER = {"choice": 0, "criterion": 1, "cell": 2, "action": 3}


class _Matrix:
    """Lists and cells of one matrix while its edit log is folded."""

    def __init__(self, mid: int) -> None:
        self.mid = mid
        self.choices: list[tuple] = []
        self.criteria: list[tuple] = []
        self.cells: dict[tuple, list] = {}

    def edit(self, seq, act, c, k, d, v) -> None:
        self.apply(act, c, k, d, v)

    def apply(self, act, c, k, d, v) -> None:
        if act == "set_grade":
            self.cells.setdefault((c, k), [None, None])[0] = leading_int(v)
        elif act == "set_notes":
            self.cells.setdefault((c, k), [None, None])[1] = v
        elif act == "add_choice":
            self.choices.append((c, f"Choice {len(self.choices) + 1}"))
            for kid, _ in self.criteria:
                self.cells[(c, kid)] = [DEFAULT_GRADE, ""]
        elif act == "add_criterion":
            self.criteria.append((k, f"Criteria {len(self.criteria) + 1}"))
            for cid, _ in self.choices:
                self.cells[(cid, k)] = [DEFAULT_GRADE, ""]
        elif act == "move_choice":
            p, lst = _position(v), self.choices
            if p is None:
                return
            if d == "up" and 1 <= p < len(lst):
                lst[p - 1], lst[p] = lst[p], lst[p - 1]
            elif d == "down" and 0 <= p < len(lst) - 1:
                lst[p], lst[p + 1] = lst[p + 1], lst[p]
        elif act == "delete_choice":
            for kid, _ in self.criteria:
                self.cells.pop((c, kid), None)
            self.choices = [e for e in self.choices if e[0] != c]
        elif act == "delete_criterion":
            for cid, _ in self.choices:
                self.cells.pop((cid, k), None)
            self.criteria = [e for e in self.criteria if e[0] != k]

    def rows(self) -> list[tuple]:
        out = [(self.mid, "choice", i, c, None, n, None, None) for i, (c, n) in enumerate(self.choices)]
        out += [(self.mid, "criterion", i, None, k, n, None, None) for i, (k, n) in enumerate(self.criteria)]
        out += [(self.mid, "cell", None, c, k, None, g, n) for (c, k), (g, n) in self.cells.items()]
        return out


class _Decision(_Matrix):
    """A matrix that notes whenever an edit changes its winner."""

    def __init__(self, mid: int) -> None:
        super().__init__(mid)
        self.totals: dict = {}
        self.runs: list[list] = []

    def total(self, c) -> int:
        return sum(self.cells.get((c, k), (0,))[0] or 0 for k, _ in self.criteria)

    def note(self, seq, act) -> None:
        """Continue the winner's run, or begin the next one with this edit."""
        best = max(self.choices, key=lambda e: self.totals[e[0]], default=None)
        won = (None, None, None) if best is None else (*best, self.totals[best[0]])
        if self.runs and (best is None) == (self.runs[-1][6] is None) and won[0] == self.runs[-1][4]:
            self.runs[-1][7] += 1
        else:
            self.runs.append([self.mid, len(self.runs) + 1, seq, act, *won, 0])

    def open(self) -> None:
        if not self.runs:
            self.totals = {c: self.total(c) for c, _ in self.choices}
            self.note(None, None)

    def edit(self, seq, act, c, k, d, v) -> None:
        self.open()
        self.apply(act, c, k, d, v)
        if act in ("add_criterion", "delete_criterion"):
            self.totals = {c: self.total(c) for c, _ in self.choices}
        elif act in ("set_grade", "add_choice"):
            self.totals[c] = self.total(c)
        self.note(seq, act)

    def rows(self) -> list[tuple]:
        self.open()
        return [tuple(r) for r in self.runs]


OUT_COLUMNS = ["matrix_id", "kind", "position", "choice_id", "criterion_id", "name", "grade", "notes"]


def _out_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=OUT_COLUMNS)
    frame["position"] = frame["position"].astype("Int32")
    frame["grade"] = frame["grade"].astype("Int32")
    return frame


WINNER_SCHEMA = "matrix_id long, n int, seq long, action string, choice_id string, name string, total long, edits long"


def _winner_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["matrix_id", "n", "seq", "action", "choice_id", "name", "total", "edits"])
    return frame.astype({"seq": "Int64", "total": "Int64"})


def fold_winners(batches):
    """Each matrix's winners, from the same rows as ``fold_partitions``."""
    return fold_partitions(batches, _Decision, _winner_frame)


def fold_partitions(batches, matrix=_Matrix, frame=_out_frame):
    """Fold matrices whose rows arrive sorted by (matrix, kind, seq): first
    the lists and cells, then the actions in order. One matrix's state is
    held at a time, and results leave as soon as its rows end."""
    current = None
    for rows in batches:
        out = []
        cols = rows[["matrix_id", "kind", "choice_id", "criterion_id", "name", "grade", "notes",
                     "seq", "action", "direction", "value"]]
        for mid, kind, c, k, name, g, notes, seq, act, d, v in cols.itertuples(index=False, name=None):
            if current is None or current.mid != mid:
                if current is not None:
                    out.extend(current.rows())
                current = matrix(int(mid))
            c, k, v, notes = _none(c), _none(k), _none(v), _none(notes)
            if kind == "choice":
                current.choices.append((c, name))
            elif kind == "criterion":
                current.criteria.append((k, name))
            elif kind == "cell":
                current.cells[(c, k)] = [None if pd.isna(g) else int(g), notes]
            else:
                current.edit(seq, act, c, k, d, v)
        if out:
            yield frame(out)
    if current is not None:
        yield frame(current.rows())


def _long_form(
    choices: DataFrame, criteria: DataFrame, cells: DataFrame, actions: DataFrame
) -> DataFrame:
    null = {
        "seq": F.lit(None).cast("long"),
        "action": F.lit(None).cast("string"),
        "choice_id": F.lit(None).cast("string"),
        "criterion_id": F.lit(None).cast("string"),
        "name": F.lit(None).cast("string"),
        "grade": F.lit(None).cast("int"),
        "notes": F.lit(None).cast("string"),
        "direction": F.lit(None).cast("string"),
        "value": F.lit(None).cast("string"),
    }
    order = ["matrix_id", "kind", *null.keys()]

    def shape(df: DataFrame, kind: str, given: dict) -> DataFrame:
        cols = {**null, **given}
        return df.select(
            "matrix_id", F.lit(kind).alias("kind"), *[cols[c].alias(c) for c in order[2:]]
        )

    return (
        shape(choices, "choice", {"seq": F.col("position").cast("long"), "choice_id": F.col("choice_id"), "name": F.col("name")})
        .unionByName(shape(criteria, "criterion", {"seq": F.col("position").cast("long"), "criterion_id": F.col("criterion_id"), "name": F.col("name")}))
        .unionByName(shape(cells, "cell", {"choice_id": F.col("choice_id"), "criterion_id": F.col("criterion_id"), "grade": F.col("grade"), "notes": F.col("notes")}))
        .unionByName(
            shape(
                actions,
                "action",
                {
                    "seq": F.col("seq"),
                    "action": F.col("action"),
                    "choice_id": F.col("choice_id"),
                    "criterion_id": F.col("criterion_id"),
                    "direction": F.col("direction"),
                    "value": F.col("value"),
                },
            )
        )
    )


def _in_order(choices: DataFrame, criteria: DataFrame, cells: DataFrame, actions: DataFrame) -> DataFrame:
    """Every matrix's rows together: its lists, its cells, then its edits."""
    kind_order = F.when(F.col("kind") == "choice", 0).when(F.col("kind") == "criterion", 1)
    kind_order = kind_order.when(F.col("kind") == "cell", 2).otherwise(3)
    rows = _long_form(choices, criteria, cells, actions)
    return rows.repartition("matrix_id").sortWithinPartitions("matrix_id", kind_order, "seq")


def winner_history(choices: DataFrame, criteria: DataFrame, cells: DataFrame, actions: DataFrame) -> DataFrame:
    """How each matrix's winner changed over its edits: one row for each run of
    states with one winner, with the edit (``seq``, ``action``) that began it, the
    winner's ``total`` then, and the number of further ``edits`` it outlasted.

    The first row of a matrix is its stored state. The highest total wins, among
    equals the choice listed first; a matrix without choices has no winner.
    """
    known = choices.select("matrix_id").unionByName(actions.select("matrix_id")).distinct()
    criteria, cells = (df.join(known, "matrix_id", "left_semi") for df in (criteria, cells))
    return _in_order(choices, criteria, cells, actions).mapInPandas(fold_winners, WINNER_SCHEMA)


def replay_edits(
    choices: DataFrame, criteria: DataFrame, cells: DataFrame, actions: DataFrame
) -> DataFrame:
    """Final state of every matrix after its edit log, in long form
    (``kind`` = choice, criterion or cell; positions renumbered from 0).
    Matrices without actions pass through unchanged, without Python."""
    edited = actions.select("matrix_id").distinct()

    def part(df: DataFrame, semi: bool) -> DataFrame:
        return df.join(edited, "matrix_id", "left_semi" if semi else "left_anti")

    folded = _in_order(part(choices, True), part(criteria, True), part(cells, True), actions).mapInPandas(fold_partitions, OUT_SCHEMA)
    untouched = (
        part(choices, False).select(
            "matrix_id", F.lit("choice").alias("kind"), "position", "choice_id",
            F.lit(None).cast("string").alias("criterion_id"), "name",
            F.lit(None).cast("int").alias("grade"), F.lit(None).cast("string").alias("notes"),
        )
        .unionByName(
            part(criteria, False).select(
                "matrix_id", F.lit("criterion").alias("kind"), "position",
                F.lit(None).cast("string").alias("choice_id"), "criterion_id", "name",
                F.lit(None).cast("int").alias("grade"), F.lit(None).cast("string").alias("notes"),
            )
        )
        .unionByName(
            part(cells, False).select(
                "matrix_id", F.lit("cell").alias("kind"), F.lit(None).cast("int").alias("position"),
                "choice_id", "criterion_id", F.lit(None).cast("string").alias("name"), "grade", "notes",
            )
        )
    )
    return folded.unionByName(untouched)


def split_state(state: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(choices, criteria, cells) from the long-form replay result."""
    kind = F.col("kind")
    choices = state.filter(kind == "choice").select("matrix_id", "choice_id", "name", "position")
    criteria = state.filter(kind == "criterion").select("matrix_id", "criterion_id", "name", "position")
    cells = state.filter(kind == "cell").select(*CELL_KEY, "grade", "notes")
    return choices, criteria, cells
