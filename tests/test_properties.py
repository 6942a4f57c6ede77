"""Laws the jobs must keep on the stored tables."""

import pytest
from pyspark.sql import functions as F

from chatframe.operators import changes as C
from chatframe.plans import changes, matrix, messages, reminders
from chatframe.plans.common import high_water_mark
from chatframe.sources.tables import read_reminders


def test_active_plus_completed_is_total(spark, sf001):
    stats = reminders.reminder_stats(spark, sf001)
    assert stats.filter(F.col("active") + F.col("completed") != F.col("total")).count() == 0


def test_replay_in_two_halves_equals_whole(spark, sf001):
    rem = read_reminders(spark, sf001)
    cmds = changes.accepted_commands(spark, sf001, changes.REPLAYED).cache()
    mark = high_water_mark(rem)
    whole = C.replay_reminders(rem, cmds, mark)
    cut = cmds.approxQuantile("update_id", [0.5], 0.0)[0]
    middle = cmds.filter(F.col("update_id") == int(cut)).select("ts").first()["ts"]
    first = cmds.filter(F.col("ts") < F.lit(middle))
    second = cmds.filter(F.col("ts") >= F.lit(middle))
    half = C.replay_reminders(rem, first, mark)
    adds = first.filter(F.col("command") == "reminderadd").count()
    both = C.replay_reminders(half, second, mark + adds)
    assert whole.exceptAll(both).count() == 0 and both.exceptAll(whole).count() == 0


def test_pivots_hold_the_same_cells(spark, sf001):
    by_criterion = matrix.pivot_by_criterion(spark, sf001)
    grid = matrix.dense_grid(spark, sf001)
    cells = by_criterion.select("matrix_id", "position", F.posexplode("grades").alias("choice_position", "g"))
    from_grid = grid.select(
        "matrix_id", F.col("criterion_position").alias("position"), "choice_position", F.col("score_grade").alias("g")
    )
    assert cells.exceptAll(from_grid).count() == 0 and from_grid.exceptAll(cells).count() == 0


@pytest.mark.parametrize(
    "job",
    [messages.validate_commands, reminders.search_reminders, reminders.active_reminders,
     changes.running_totals, matrix.rank_choices],
)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, few), key=str) == sorted(map(tuple, many), key=str)


def test_strict_list_mode(spark):
    rows = [(1, "reminderlist", "done"), (2, "reminderlist", "all"), (3, "reminderlist", "x")]
    df = spark.createDataFrame(rows, "update_id long, command string, args string")
    from chatframe.operators.messages import validate_commands

    intended = [r["list_mode"] for r in validate_commands(df).orderBy("update_id").collect()]
    literal = [r["list_mode"] for r in validate_commands(df, strict=True).orderBy("update_id").collect()]
    assert intended == ["completed", "all", "active"] and literal == ["all", "all", "active"]
