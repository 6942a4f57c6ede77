"""Decision-matrix jobs over every stored matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.operators import matrix as D
from chatframe.operators.matrix_replay import replay_edits, split_state
from chatframe.operators.matrix_replay import winner_history as winners
from chatframe.plans.common import job_target, write_side
from chatframe.sources.tables import read_table

RANK_COLUMNS = ["matrix_id", "place", "choice_id", "name", "total", "average", "medal"]


def _tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "matrix_choices"),
        read_table(spark, root, "matrix_criteria"),
        read_table(spark, root, "matrix_cells"),
    )


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrix_actions")


def dense_grid(spark: SparkSession, root: str) -> DataFrame:
    return D.dense_grid(*_tables(spark, root))


def score_choices(spark: SparkSession, root: str) -> DataFrame:
    return D.score_choices(*_tables(spark, root))


def rank_choices(spark: SparkSession, root: str) -> DataFrame:
    return D.rank_choices(score_choices(spark, root)).select(*RANK_COLUMNS)


def pivot_by_choice(spark: SparkSession, root: str) -> DataFrame:
    choices, criteria, cells = _tables(spark, root)
    ranked = D.rank_choices(D.score_choices(choices, criteria, cells))
    return D.pivot_by_choice(ranked, criteria).select(
        "matrix_id", "place", "choice_id", "name", "grades", "total", "average"
    )


def pivot_by_criterion(spark: SparkSession, root: str) -> DataFrame:
    return D.pivot_by_criterion(*_tables(spark, root))


def notes_by_choice(spark: SparkSession, root: str) -> DataFrame:
    return D.notes_by_choice(*_tables(spark, root))


def notes_by_criterion(spark: SparkSession, root: str) -> DataFrame:
    return D.notes_by_criterion(*_tables(spark, root))


def upsert_cells(spark: SparkSession, root: str) -> DataFrame:
    _, _, cells = _tables(spark, root)
    out = D.upsert_cells(cells, actions(spark, root))
    target = job_target(spark, "upsert_cells", root)
    write_side(out, f"{target}/cells")
    return out


def add_choices(spark: SparkSession, root: str) -> DataFrame:
    choices, criteria, _ = _tables(spark, root)
    out, cells = D.add_choices(choices, criteria, actions(spark, root))
    write_side(cells, f"{job_target(spark, 'add_choices', root)}/default_cells")
    return out


def add_criteria(spark: SparkSession, root: str) -> DataFrame:
    choices, criteria, _ = _tables(spark, root)
    out, cells = D.add_criteria(choices, criteria, actions(spark, root))
    write_side(cells, f"{job_target(spark, 'add_criteria', root)}/default_cells")
    return out


def move_choices(spark: SparkSession, root: str) -> DataFrame:
    choices, _, _ = _tables(spark, root)
    return D.move_choices(choices, actions(spark, root))


def delete_choices(spark: SparkSession, root: str) -> DataFrame:
    out, cells = D.delete_choices(*_tables(spark, root), actions(spark, root))
    write_side(cells, f"{job_target(spark, 'delete_choices', root)}/cells")
    return out


def delete_criteria(spark: SparkSession, root: str) -> DataFrame:
    out, cells = D.delete_criteria(*_tables(spark, root), actions(spark, root))
    write_side(cells, f"{job_target(spark, 'delete_criteria', root)}/cells")
    return out


def replayed_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final choices, criteria and cells after every matrix's edit log,
    written once and read back (the fold runs once per job)."""
    state = replay_edits(*_tables(spark, root), actions(spark, root))
    return split_state(write_side(state, f"{job_target(spark, 'matrix_edit_replay', root)}/state"))


def matrix_edit_replay(spark: SparkSession, root: str) -> DataFrame:
    _, _, cells = replayed_state(spark, root)
    return cells


def winner_history(spark: SparkSession, root: str) -> DataFrame:
    """Which edits turned each matrix's decision."""
    return winners(*_tables(spark, root), actions(spark, root))


def decision_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Which criteria decide each matrix's winner after its last edit."""
    choices, criteria, cells = replayed_state(spark, root)
    return D.decision_sensitivity(choices, criteria, cells)


def matrix_rankings_after_edits(spark: SparkSession, root: str) -> DataFrame:
    choices, criteria, cells = replayed_state(spark, root)
    return D.rank_choices(D.score_choices(choices, criteria, cells)).select(*RANK_COLUMNS)


# SQL over the stored tables stating what some of these jobs return.
DENSE_GRID_SQL = """
SELECT ch.matrix_id, ch.position AS choice_position, cr.position AS criterion_position,
       ch.choice_id, cr.criterion_id,
       coalesce(c.grade, 0) AS score_grade,
       CASE WHEN c.matrix_id IS NULL THEN 5 ELSE c.grade END AS edit_grade,
       CASE WHEN c.matrix_id IS NULL THEN '' ELSE c.notes END AS edit_notes
FROM matrix_choices ch
JOIN matrix_criteria cr ON cr.matrix_id = ch.matrix_id
LEFT JOIN matrix_cells c
  ON c.matrix_id = ch.matrix_id AND c.choice_id = ch.choice_id AND c.criterion_id = cr.criterion_id
"""
# Medals: gold, silver and bronze for places 1 to 3, a chart for the rest.
RANK_CHOICES_SQL = """
WITH n AS (SELECT matrix_id, count(*) AS n FROM matrix_criteria GROUP BY 1),
t AS (
  SELECT ch.matrix_id, ch.position, ch.choice_id, ch.name,
         coalesce(sum(coalesce(c.grade, 0)), 0)::BIGINT AS total
  FROM matrix_choices ch
  LEFT JOIN matrix_criteria cr ON cr.matrix_id = ch.matrix_id
  LEFT JOIN matrix_cells c
    ON c.matrix_id = ch.matrix_id AND c.choice_id = ch.choice_id AND c.criterion_id = cr.criterion_id
  GROUP BY ch.matrix_id, ch.position, ch.choice_id, ch.name),
r AS (
  SELECT t.*, n.n,
         row_number() OVER (PARTITION BY t.matrix_id ORDER BY total DESC, position)::INTEGER AS place
  FROM t LEFT JOIN n ON n.matrix_id = t.matrix_id)
SELECT matrix_id, place, choice_id, name, total,
       CASE WHEN n > 0 THEN floor(total::DOUBLE / n * 100 + 0.5) / 100 END AS average,
       CASE place WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE '📊' END AS medal
FROM r
"""
UPSERT_CELLS_SQL = r"""
WITH e AS (
  SELECT matrix_id, choice_id, criterion_id,
         arg_max({'v': value}, seq) FILTER (WHERE action = 'set_grade') AS g,
         arg_max({'v': value}, seq) FILTER (WHERE action = 'set_notes') AS nt
  FROM matrix_actions WHERE action IN ('set_grade', 'set_notes')
  GROUP BY matrix_id, choice_id, criterion_id)
SELECT coalesce(c.matrix_id, e.matrix_id) AS matrix_id,
       coalesce(c.choice_id, e.choice_id) AS choice_id,
       coalesce(c.criterion_id, e.criterion_id) AS criterion_id,
       CASE WHEN e.g IS NOT NULL THEN TRY_CAST(regexp_extract(e.g.v,
              '^[\t\n\x0b\x0c\r \x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]*([+-]?[0-9]+)', 1)
              AS INTEGER)
            ELSE c.grade END AS grade,
       CASE WHEN e.nt IS NOT NULL THEN e.nt.v ELSE c.notes END AS notes
FROM matrix_cells c
FULL OUTER JOIN e
  ON e.matrix_id = c.matrix_id AND e.choice_id = c.choice_id AND e.criterion_id = c.criterion_id
"""
ADD_CHOICES_SQL = """
WITH c0 AS (SELECT matrix_id, count(*) AS c FROM matrix_choices GROUP BY 1),
a AS (SELECT matrix_id, choice_id, row_number() OVER (PARTITION BY matrix_id ORDER BY seq) AS k
      FROM matrix_actions WHERE action = 'add_choice')
SELECT matrix_id, position, choice_id, name FROM matrix_choices
UNION ALL
SELECT a.matrix_id, (coalesce(c0.c, 0) + k - 1)::INTEGER, a.choice_id,
       'Choice ' || (coalesce(c0.c, 0) + k)
FROM a LEFT JOIN c0 ON c0.matrix_id = a.matrix_id
"""
ADD_CRITERIA_SQL = """
WITH c0 AS (SELECT matrix_id, count(*) AS c FROM matrix_criteria GROUP BY 1),
a AS (SELECT matrix_id, criterion_id, row_number() OVER (PARTITION BY matrix_id ORDER BY seq) AS k
      FROM matrix_actions WHERE action = 'add_criterion')
SELECT matrix_id, position, criterion_id, name FROM matrix_criteria
UNION ALL
SELECT a.matrix_id, (coalesce(c0.c, 0) + k - 1)::INTEGER, a.criterion_id,
       'Criteria ' || (coalesce(c0.c, 0) + k)
FROM a LEFT JOIN c0 ON c0.matrix_id = a.matrix_id
"""
DELETE_CHOICES_SQL = """
SELECT matrix_id, (row_number() OVER (PARTITION BY matrix_id ORDER BY position) - 1)::INTEGER AS position,
       choice_id, name
FROM matrix_choices ch
WHERE NOT EXISTS (SELECT 1 FROM matrix_actions a WHERE a.action = 'delete_choice'
                  AND a.matrix_id = ch.matrix_id AND a.choice_id = ch.choice_id)
"""
DELETE_CRITERIA_SQL = """
SELECT matrix_id, (row_number() OVER (PARTITION BY matrix_id ORDER BY position) - 1)::INTEGER AS position,
       criterion_id, name
FROM matrix_criteria cr
WHERE NOT EXISTS (SELECT 1 FROM matrix_actions a WHERE a.action = 'delete_criterion'
                  AND a.matrix_id = cr.matrix_id AND a.criterion_id = cr.criterion_id)
"""
