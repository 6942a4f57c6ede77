"""Spark jobs against the SQL that states their result, run in DuckDB over
the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pytest

from chatframe.plans import changes, matrix, reminders

TABLES = ["reminders", "reminder_changes", "matrix_choices", "matrix_criteria", "matrix_cells", "matrix_actions"]

CASES = {
    "read_reminders": (reminders.READ_REMINDERS_SQL, reminders.read_reminders),
    "count_reminders": (reminders.COUNT_REMINDERS_SQL, reminders.count_reminders),
    "page_reminders": (reminders.PAGE_REMINDERS_SQL, reminders.page_reminders),
    "list_reminders": (reminders.LIST_REMINDERS_SQL, reminders.list_reminders),
    "active_reminders": (reminders.ACTIVE_REMINDERS_SQL, reminders.active_reminders),
    "completed_reminders": (reminders.COMPLETED_REMINDERS_SQL, reminders.completed_reminders),
    "recent_reminders": (reminders.RECENT_REMINDERS_SQL, reminders.recent_reminders),
    "split_digests": (reminders.SPLIT_DIGESTS_SQL, reminders.split_digests),
    "delete_reminders": (changes.DELETE_REMINDERS_SQL, changes.delete_reminders),
    "reopen_reminders": (changes.REOPEN_REMINDERS_SQL, changes.reopen_reminders),
    "purge_chats": (changes.PURGE_CHATS_SQL, changes.purge_chats),
    "dense_grid": (matrix.DENSE_GRID_SQL, matrix.dense_grid),
    "rank_choices": (matrix.RANK_CHOICES_SQL, matrix.rank_choices),
    "upsert_cells": (matrix.UPSERT_CELLS_SQL, matrix.upsert_cells),
    "add_choices": (matrix.ADD_CHOICES_SQL, matrix.add_choices),
    "add_criteria": (matrix.ADD_CRITERIA_SQL, matrix.add_criteria),
    "delete_choices": (matrix.DELETE_CHOICES_SQL, matrix.delete_choices),
    "delete_criteria": (matrix.DELETE_CRITERIA_SQL, matrix.delete_criteria),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, sub):
    root = f"{data_dir}/{sub}"
    sql, job = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    got_df = job(spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
