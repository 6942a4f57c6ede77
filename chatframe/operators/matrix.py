"""Decision matrices: many matrices at once, keyed by ``matrix_id``.

Every join, group and window includes ``matrix_id``; the choices-by-criteria
product is an equi-join on it (never a global cross join), and it is the
dense grid the scores are defined over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframe.functions.text import leading_int

# Medals for places 1, 2 and 3, and the mark for every later place.
GOLD, SILVER, BRONZE, CHART = "\U0001F947", "\U0001F948", "\U0001F949", "\U0001F4CA"

DEFAULT_GRADE = 5
CELL_KEY = ["matrix_id", "choice_id", "criterion_id"]


def dense_grid(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per matrix, listed choice and listed criterion.

    ``score_grade``: the cell's grade, 0 when the cell or its grade is
    missing. ``edit_grade`` / ``edit_notes``: what the editor shows, 5 and
    '' for an absent cell. Cells of unlisted choices or criteria are ignored.
    """
    ch = choices.select(
        "matrix_id", "choice_id", F.col("position").alias("choice_position")
    )
    cr = criteria.select(
        "matrix_id", "criterion_id", F.col("position").alias("criterion_position")
    )
    cl = cells.select(
        F.col("matrix_id").alias("_m"),
        F.col("choice_id").alias("_c"),
        F.col("criterion_id").alias("_k"),
        "grade",
        "notes",
        F.lit(True).alias("_cell"),
    )
    grid = ch.join(cr, "matrix_id")
    # Ids compare null-safely: an entry added without an id still owns the
    # cells the editor created for it.
    on = (
        (grid["matrix_id"] == cl["_m"])
        & grid["choice_id"].eqNullSafe(cl["_c"])
        & grid["criterion_id"].eqNullSafe(cl["_k"])
    )
    grid = grid.join(cl, on, "left")
    present = F.col("_cell").isNotNull()
    return grid.select(
        "matrix_id",
        "choice_position",
        "criterion_position",
        "choice_id",
        "criterion_id",
        F.coalesce(F.col("grade"), F.lit(0)).alias("score_grade"),
        F.when(present, F.col("grade")).otherwise(F.lit(DEFAULT_GRADE)).alias("edit_grade"),
        F.when(present, F.col("notes")).otherwise(F.lit("")).alias("edit_notes"),
    )


def score_choices(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """Per listed choice: ``total``, ``average`` (half-up to two decimals in
    binary floating point, null without criteria) and ``grades`` (criterion
    name to grade; for repeated names the later criterion wins)."""
    grid = dense_grid(choices, criteria, cells)
    names = criteria.select(
        "matrix_id", F.col("position").alias("criterion_position"), F.col("name").alias("_cname")
    )
    per_name = (
        grid.join(names, ["matrix_id", "criterion_position"])
        .groupBy("matrix_id", "choice_position", "_cname")
        .agg(F.max_by("score_grade", "criterion_position").alias("_g"))
    )
    maps = per_name.groupBy("matrix_id", "choice_position").agg(
        F.map_from_entries(F.collect_list(F.struct("_cname", "_g"))).alias("grades")
    )
    totals = grid.groupBy("matrix_id", "choice_position").agg(
        F.sum("score_grade").cast("long").alias("total")
    )
    n = criteria.groupBy("matrix_id").agg(F.count("*").alias("_n"))
    base = choices.select(
        "matrix_id", F.col("position").alias("choice_position"), "choice_id", "name"
    )
    scored = (
        base.join(totals, ["matrix_id", "choice_position"], "left")
        .join(maps, ["matrix_id", "choice_position"], "left")
        .join(n, "matrix_id", "left")
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    n_col = F.coalesce(F.col("_n"), F.lit(0))
    average = F.when(
        n_col > 0, F.floor(total.cast("double") / n_col * 100.0 + 0.5).cast("double") / 100.0
    )
    return scored.select(
        "matrix_id",
        F.col("choice_position").alias("position"),
        "choice_id",
        "name",
        total.alias("total"),
        average.alias("average"),
        F.coalesce(F.col("grades"), F.create_map().cast("map<string,int>")).alias("grades"),
    )


def medal(place: Column) -> Column:
    return (
        F.when(place == 1, F.lit(GOLD))
        .when(place == 2, F.lit(SILVER))
        .when(place == 3, F.lit(BRONZE))
        .otherwise(F.lit(CHART))
    )


def rank_choices(scores: DataFrame) -> DataFrame:
    """``place`` by total descending, ties in list order, plus the medal."""
    w = Window.partitionBy("matrix_id").orderBy(F.col("total").desc(), F.col("position").asc())
    ranked = scores.withColumn("place", F.row_number().over(w))
    return ranked.withColumn("medal", medal(F.col("place")))


def pivot_by_choice(ranked: DataFrame, criteria: DataFrame) -> DataFrame:
    """Normal view: per choice (by place) the grades across criteria in
    position order, read from the choice's name-to-grade map."""
    names = criteria.groupBy("matrix_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "name"))), lambda s: s["name"]
        ).alias("_names")
    )
    joined = ranked.join(names, "matrix_id", "left")
    grades = F.transform(
        F.coalesce(F.col("_names"), F.array().cast("array<string>")),
        lambda nm: F.element_at(F.col("grades"), nm),
    )
    return joined.withColumn("grades", grades).drop("_names")


def pivot_by_criterion(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """Pivot view: per criterion, the score grades of the listed choices in
    choice position order (no totals)."""
    grid = dense_grid(choices, criteria, cells)
    rows = grid.groupBy("matrix_id", "criterion_position").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("choice_position", "score_grade"))),
            lambda s: s["score_grade"],
        ).alias("grades")
    )
    base = criteria.select(
        "matrix_id", F.col("position").alias("criterion_position"), "criterion_id", "name"
    )
    return base.join(rows, ["matrix_id", "criterion_position"], "left").select(
        "matrix_id",
        F.col("criterion_position").alias("position"),
        "criterion_id",
        "name",
        F.coalesce(F.col("grades"), F.array().cast("array<int>")).alias("grades"),
    )


def _notes(
    choices: DataFrame, criteria: DataFrame, cells: DataFrame, by_choice: bool
) -> DataFrame:
    grid = dense_grid(choices, criteria, cells).filter(
        F.col("edit_notes").isNotNull() & (F.col("edit_notes") != "")
    )
    if by_choice:
        own, other, other_tbl, label = "choice_position", "criterion_position", criteria, "criterion"
        base_tbl, base_id = choices, "choice_id"
    else:
        own, other, other_tbl, label = "criterion_position", "choice_position", choices, "choice"
        base_tbl, base_id = criteria, "criterion_id"
    names = other_tbl.select("matrix_id", F.col("position").alias(other), F.col("name").alias("_other"))
    entries = grid.join(names, ["matrix_id", other]).groupBy("matrix_id", own).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(other, "_other", "edit_notes"))),
            lambda s: F.struct(s["_other"].alias(label), s["edit_notes"].alias("notes")),
        ).alias("notes")
    )
    base = base_tbl.select("matrix_id", F.col("position").alias(own), base_id, "name")
    empty = F.array().cast(f"array<struct<{label}:string,notes:string>>")
    return base.join(entries, ["matrix_id", own], "left").select(
        "matrix_id",
        F.col(own).alias("position"),
        base_id,
        "name",
        F.coalesce(F.col("notes"), empty).alias("notes"),
    )


def notes_by_choice(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """Each choice's non-empty notes as (criterion name, notes) in criterion order."""
    return _notes(choices, criteria, cells, by_choice=True)


def notes_by_criterion(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """Each criterion's non-empty notes as (choice name, notes) in choice order."""
    return _notes(choices, criteria, cells, by_choice=False)


def upsert_cells(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``set_grade`` / ``set_notes`` edits (``matrix_id, seq, action,
    choice_id, criterion_id, value``): per cell and field the highest seq
    wins; the other field is kept, or null for a cell the edit creates."""
    e = edits.filter(F.col("action").isin("set_grade", "set_notes"))
    is_grade = F.col("action") == "set_grade"
    latest = e.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct(leading_int("value").alias("v")), F.when(is_grade, F.col("seq"))).alias("_g"),
        F.max_by(F.struct(F.col("value").alias("v")), F.when(~is_grade, F.col("seq"))).alias("_n"),
    )
    merged = cells.select(*CELL_KEY, "grade", "notes").join(latest, CELL_KEY, "full_outer")
    return merged.select(
        *CELL_KEY,
        F.when(F.col("_g").isNotNull(), F.col("_g.v")).otherwise(F.col("grade")).alias("grade"),
        F.when(F.col("_n").isNotNull(), F.col("_n.v")).otherwise(F.col("notes")).alias("notes"),
    )


def _add_entries(
    listed: DataFrame, adds: DataFrame, id_col: str, label: str
) -> tuple[DataFrame, DataFrame]:
    counts = listed.groupBy("matrix_id").agg(F.count("*").alias("_c0"))
    w = Window.partitionBy("matrix_id").orderBy("seq")
    new = (
        adds.withColumn("_k", F.row_number().over(w))
        .join(counts, "matrix_id", "left")
        .withColumn("position", (F.coalesce(F.col("_c0"), F.lit(0)) + F.col("_k") - 1).cast("int"))
        .select(
            "matrix_id",
            "position",
            id_col,
            F.concat(F.lit(label + " "), (F.col("position") + 1).cast("string")).alias("name"),
        )
    )
    return listed.select("matrix_id", "position", id_col, "name").unionByName(new), new


def add_choices(
    choices: DataFrame, criteria: DataFrame, adds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append choices (``add_choice`` actions in seq order), named
    ``Choice <count + 1>``. Returns the choices and the default cells
    (grade 5, notes '') of each new choice with every listed criterion."""
    out, new = _add_entries(choices, adds.filter(F.col("action") == "add_choice"), "choice_id", "Choice")
    cells = new.select("matrix_id", "choice_id").join(
        criteria.select("matrix_id", "criterion_id"), "matrix_id"
    )
    return out, cells.select(
        *CELL_KEY, F.lit(DEFAULT_GRADE).alias("grade"), F.lit("").alias("notes")
    )


def add_criteria(
    choices: DataFrame, criteria: DataFrame, adds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append criteria named ``Criteria <count + 1>``, with default cells
    for every listed choice."""
    out, new = _add_entries(
        criteria, adds.filter(F.col("action") == "add_criterion"), "criterion_id", "Criteria"
    )
    cells = new.select("matrix_id", "criterion_id").join(
        choices.select("matrix_id", "choice_id"), "matrix_id"
    )
    return out, cells.select(
        *CELL_KEY, F.lit(DEFAULT_GRADE).alias("grade"), F.lit("").alias("notes")
    )


def move_choices(choices: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``move_choice`` actions per matrix in seq order.

    'up' swaps a position with the one before, 'down' with the one after;
    out-of-range or unreadable positions do nothing. The swaps are folded
    by the streaming per-matrix fold, which holds only one matrix's choice
    list at a time however long its move log is.
    """
    from chatframe.operators.matrix_replay import replay_edits, split_state

    m = moves.filter(F.col("action") == "move_choice").select(
        "matrix_id", "seq", "action",
        F.lit(None).cast("string").alias("choice_id"), F.lit(None).cast("string").alias("criterion_id"),
        "direction", "value",
    )
    spark = choices.sparkSession
    no_criteria = spark.createDataFrame([], "matrix_id long, criterion_id string, name string, position int")
    no_cells = spark.createDataFrame(
        [], "matrix_id long, choice_id string, criterion_id string, grade int, notes string"
    )
    moved, _, _ = split_state(replay_edits(choices, no_criteria, no_cells, m))
    return moved.select("matrix_id", "position", "choice_id", "name")


def _delete_entries(
    listed: DataFrame, partners: DataFrame, cells: DataFrame, deletes: DataFrame,
    id_col: str, partner_col: str,
) -> tuple[DataFrame, DataFrame]:
    gone = deletes.select("matrix_id", id_col).filter(F.col(id_col).isNotNull()).distinct()
    kept = listed.join(gone, ["matrix_id", id_col], "left_anti")
    w = Window.partitionBy("matrix_id").orderBy("position")
    renumbered = kept.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    hit = cells.join(gone, ["matrix_id", id_col], "left_semi")
    doomed = hit.join(partners.select("matrix_id", partner_col).distinct(), ["matrix_id", partner_col], "left_semi")
    left = cells.join(doomed.select(*CELL_KEY), CELL_KEY, "left_anti")
    return renumbered.select("matrix_id", "position", id_col, "name"), left


def delete_choices(
    choices: DataFrame, criteria: DataFrame, cells: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove named choices, renumber the rest from 0, and drop their cells
    with listed criteria (orphan cells stay)."""
    d = deletes.filter(F.col("action") == "delete_choice")
    return _delete_entries(choices, criteria, cells, d, "choice_id", "criterion_id")


def delete_criteria(
    choices: DataFrame, criteria: DataFrame, cells: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove named criteria, renumber the rest, and drop their cells with
    listed choices."""
    d = deletes.filter(F.col("action") == "delete_criterion")
    return _delete_entries(criteria, choices, cells, d, "criterion_id", "choice_id")


def decision_sensitivity(choices: DataFrame, criteria: DataFrame, cells: DataFrame) -> DataFrame:
    """For each criterion, the winning choice with and without it, and whether
    they differ. Winners have the highest total, then the lowest position.

    A choice's total without a criterion is its total less that one grade, so
    nothing is scored again; only the two best choices of each case are kept.
    """
    grid = dense_grid(choices, criteria, cells).select("matrix_id", "criterion_position", "choice_position", "score_grade")
    of_choice = Window.partitionBy("matrix_id", "choice_position")
    totals = grid.withColumn("_all", F.sum("score_grade").over(of_choice)).withColumn("_less", F.col("_all") - F.col("score_grade"))

    def winner(total: str, position: str, lead: str) -> DataFrame:
        best = Window.partitionBy("matrix_id", "criterion_position").orderBy(F.col(total).desc(), "choice_position")
        top = totals.withColumn("_place", F.row_number().over(best)).where("_place <= 2")
        first, second = (F.max(F.when(F.col("_place") == k, F.col(total))) for k in (1, 2))
        return top.groupBy("matrix_id", "criterion_position").agg(
            F.max(F.when(F.col("_place") == 1, F.col("choice_position"))).alias(position), (first - second).cast("long").alias(lead)
        )

    keys = ["matrix_id", "criterion_position"]
    named = criteria.select("matrix_id", F.col("position").alias("criterion_position"), "criterion_id", "name")
    return (
        named.join(winner("_all", "winner_position", "lead"), keys)
        .join(winner("_less", "winner_without", "lead_without"), keys)
        .withColumn("changes", F.col("winner_position") != F.col("winner_without"))
        .select(*keys, "criterion_id", "name", "winner_position", "lead", "winner_without", "lead_without", "changes")
    )
