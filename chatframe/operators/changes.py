"""Reminder table changes: each function takes a snapshot and a table of
changes and returns the next snapshot.

Sequential semantics ("each call sees the table as earlier calls left it")
are expressed with order keys instead of loops: a command log is ordered by
``(ts, update_id)``, the repository change log by ``(changed_at,
change_id)``. Per-row questions (was it deleted before this call? who owned
it then? did this call change a value?) become joins on the row id plus
comparisons of those keys, and aggregates that combine on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatframe.functions.time import floor_to, time_bucket
from chatframe.functions.text import fixed_point, parse_integer
from chatframe.operators.common import checked_broadcast
from chatframe.operators.ordinals import bucketed_ordinal
from chatframe.sources.records import ISO_DATETIME
from chatframe.sources.tables import REMINDER_COLUMNS

SMALL_TABLE_ROWS = 2_000_000

# Fields an update call may set, and those where a null value sets null.
PATCHABLE = ["text", "completed", "completed_at", "chat_id", "user_id", "created_at"]


def _cmd_order() -> Column:
    return F.struct(F.col("ts").alias("t"), F.col("update_id").alias("u"))


def _change_order() -> Column:
    return F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("u"))


def new_rows(adds: DataFrame, high_water_mark: int) -> DataFrame:
    """Rows for accepted add commands (``update_id, ts, chat_id,
    arg_text``): the k-th add in ``(ts, update_id)`` order gets id
    ``high_water_mark + k``; ids are global, not per chat."""
    numbered = bucketed_ordinal(
        adds,
        [],
        time_bucket("ts", "minute"),
        [F.col("ts").asc(), F.col("update_id").asc()],
        name="_k",
        descending_buckets=False,
        number_type="long",
    )
    return numbered.select(
        (F.lit(high_water_mark) + F.col("_k")).cast("long").alias("id"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.col("chat_id"),
        F.lit(None).cast("long").alias("user_id"),
        F.col("arg_text").alias("text"),
        F.lit(False).alias("completed"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.col("update_id"),
        F.col("ts"),
    )


def insert_reminders(rem: DataFrame, adds: DataFrame, high_water_mark: int) -> DataFrame:
    """``rem`` plus one new row per add (see ``new_rows``)."""
    return rem.select(*REMINDER_COLUMNS).unionByName(
        new_rows(adds, high_water_mark).select(*REMINDER_COLUMNS)
    )


def typed_patches(updates: DataFrame) -> DataFrame:
    """Update calls with their value converted for the named field.

    Adds ``applies`` and typed slots ``p_text``, ``p_long``, ``p_bool``,
    ``p_ts``. A patch applies when the field is one of the patchable
    columns (exact name) and the value converts: text as is; chat_id and
    user_id integer text; completed 'true' or 'false' in any case; times
    ISO-8601 with an offset. A null value sets null for user_id and
    completed_at and does not apply elsewhere.
    """
    v = F.col("value")
    well_formed, as_long = parse_integer(v)
    lowered = F.lower(v)
    as_bool = F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    as_ts = F.when(v.rlike(ISO_DATETIME), v.try_cast("timestamp"))
    field = F.col("field")
    applies = (
        F.when(field == "text", v.isNotNull())
        .when(field == "chat_id", as_long.isNotNull())
        .when(field == "user_id", v.isNull() | as_long.isNotNull())
        .when(field == "completed", as_bool.isNotNull())
        .when(field == "completed_at", v.isNull() | as_ts.isNotNull())
        .when(field == "created_at", as_ts.isNotNull())
        .otherwise(F.lit(False))
    )
    return updates.withColumns(
        {
            "applies": F.coalesce(applies, F.lit(False)),
            "p_text": F.when(field == "text", v),
            "p_long": F.when(field.isin("chat_id", "user_id"), as_long),
            "p_bool": F.when(field == "completed", as_bool),
            "p_ts": F.when(field.isin("completed_at", "created_at"), as_ts),
        }
    )


def update_reminders(rem: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply update calls (``change_id, changed_at, reminder_id, field,
    value``). Per id and field the applying patch latest by ``(changed_at,
    change_id)`` wins; ``updated_at`` becomes the latest ``changed_at``
    among winners that change a value (null-safe), else stays."""
    p = typed_patches(updates).filter("applies").withColumn("_o", _change_order())
    winners = p.groupBy(F.col("reminder_id").alias("id"), "field").agg(
        F.max_by(
            F.struct("changed_at", "p_text", "p_long", "p_bool", "p_ts"), F.col("_o")
        ).alias("w")
    )
    per_id = winners.groupBy("id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("w"))).alias(f"w_{f}") for f in PATCHABLE]
    )
    joined = rem.join(per_id, "id", "left")
    slot = {
        "text": "p_text",
        "chat_id": "p_long",
        "user_id": "p_long",
        "completed": "p_bool",
        "completed_at": "p_ts",
        "created_at": "p_ts",
    }
    out = {}
    stamps = []
    for f in PATCHABLE:
        w = F.col(f"w_{f}")
        new = F.when(w.isNotNull(), w[slot[f]]).otherwise(F.col(f))
        changed = w.isNotNull() & ~w[slot[f]].eqNullSafe(F.col(f))
        stamps.append(F.when(changed, w["changed_at"]))
        out[f] = new
    out["updated_at"] = F.coalesce(F.greatest(*stamps), F.col("updated_at"))
    return joined.withColumns(out).select(*REMINDER_COLUMNS)


def complete_reminders(rem: DataFrame, requests: DataFrame, strict: bool = False) -> DataFrame:
    """Apply complete commands (``update_id, ts, chat_id, reminder_id``).

    A request applies when the id is stored and belongs to the requesting
    chat; the latest applying ``ts`` becomes ``completed_at`` and
    ``updated_at``. ``strict=True`` skips the ownership check.
    """
    owners = rem.select("id", F.col("chat_id").alias("_owner"))
    req = requests.select(F.col("reminder_id").alias("id"), "ts", "chat_id")
    applying = req.join(owners, "id")
    if not strict:
        applying = applying.filter(F.col("chat_id") == F.col("_owner"))
    last = applying.groupBy("id").agg(F.max("ts").alias("_done"))
    joined = rem.join(last, "id", "left")
    done = F.col("_done").isNotNull()
    return joined.withColumns(
        {
            "completed": F.when(done, F.lit(True)).otherwise(F.col("completed")),
            "completed_at": F.when(done, F.col("_done")).otherwise(F.col("completed_at")),
            "updated_at": F.when(done, F.col("_done")).otherwise(F.col("updated_at")),
        }
    ).select(*REMINDER_COLUMNS)


def reopen_reminders(rem: DataFrame, reopens: DataFrame) -> DataFrame:
    """Clear ``completed`` and ``completed_at`` of rows named by reopen calls
    (``reminder_id, changed_at``); ``updated_at`` moves to the latest call
    only when this changed a value."""
    latest = reopens.groupBy(F.col("reminder_id").alias("id")).agg(
        F.max("changed_at").alias("_at")
    )
    joined = rem.join(latest, "id", "left")
    hit = F.col("_at").isNotNull()
    changed = hit & (F.col("completed") | F.col("completed_at").isNotNull())
    return joined.withColumns(
        {
            "updated_at": F.when(changed, F.col("_at")).otherwise(F.col("updated_at")),
            "completed": F.when(hit, F.lit(False)).otherwise(F.col("completed")),
            "completed_at": F.when(hit, F.lit(None)).otherwise(F.col("completed_at")),
        }
    ).select(*REMINDER_COLUMNS)


def delete_reminders(rem: DataFrame, ids: DataFrame) -> DataFrame:
    """Hard delete by id (``reminder_id``); repeats and unknown ids are no-ops."""
    gone = ids.select(F.col("reminder_id").alias("id")).filter(F.col("id").isNotNull())
    return rem.join(gone, "id", "left_anti")


def delete_outcomes(rem: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer delete commands (``update_id, ts, chat_id, reminder_id``).

    In ``(ts, update_id)`` order: ``not_found`` when the id is not stored, or not
    any more because its owner deleted it before; ``not_owner`` when another chat
    owns it; else ``deleted``.
    """
    owners = rem.select(F.col("id").alias("reminder_id"), F.col("chat_id").alias("_owner"))
    req = requests.withColumn("_o", _cmd_order()).join(owners, "reminder_id", "left")
    owned = F.col("_owner").isNotNull() & (F.col("_owner") == F.col("chat_id"))
    firsts = (
        req.filter(owned).groupBy("reminder_id").agg(F.min("_o").alias("_first"))
    )
    out = req.join(firsts, "reminder_id", "left")
    outcome = (
        F.when(F.col("_owner").isNull() | (F.col("_o") > F.col("_first")), F.lit("not_found"))
        .when(F.col("_owner") != F.col("chat_id"), F.lit("not_owner"))
        .otherwise(F.lit("deleted"))
    )
    return out.withColumn("outcome", outcome).drop("_o", "_owner", "_first")


def delete_owned(rem: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of delete commands and the next table without the deleted rows."""
    outcomes = delete_outcomes(rem, requests)
    deleted = outcomes.filter(F.col("outcome") == "deleted").select(
        F.col("reminder_id").alias("id")
    )
    return outcomes, rem.join(deleted, "id", "left_anti")


def purge_chats(rem: DataFrame, purges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows lost per purged chat (``chat_id``), and the table without them.

    The purged-chat set is broadcast when its size is bounded, so a hot chat
    never funnels the reminder table into one task.
    """
    chats = purges.select("chat_id").filter(F.col("chat_id").isNotNull()).distinct()
    chats_b = checked_broadcast(chats, SMALL_TABLE_ROWS)
    lost = rem.select("chat_id", F.lit(1).alias("_one")).join(chats_b, "chat_id", "left_semi")
    counts = (
        lost.unionByName(chats.select("chat_id", F.lit(0).alias("_one")))
        .groupBy("chat_id")
        .agg(F.sum("_one").cast("long").alias("deleted"))
    )
    return counts, rem.join(chats_b, "chat_id", "left_anti")


# ---------------------------------------------------------------------------
# Command replay: add, complete and delete commands in message order.


def replay_parts(
    rem: DataFrame, cmds: DataFrame, high_water_mark: int, store: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> dict[str, DataFrame]:
    """Pieces of a command replay, shared by the next table, the totals and the
    outcomes. ``store`` may write a named piece and return it read back, so that
    jobs which use several of them compute each once.

    ``cmds``: accepted commands (``update_id, ts, chat_id, command,
    reminder_id, arg_text``) for reminderadd, remindercomplete and
    reminderdelete. A complete or delete command acts on a row only when the
    row exists at that moment (stored, or added by an earlier add, and not
    yet deleted) and belongs to the requesting chat.
    """
    adds = cmds.filter(F.col("command") == "reminderadd")
    born = store(new_rows(adds, high_water_mark), "born")
    rows = rem.select(*REMINDER_COLUMNS).withColumn("_born", F.lit(None).cast("struct<t:timestamp,u:bigint>"))
    rows = rows.unionByName(born.withColumn("_born", _cmd_order()).select(*REMINDER_COLUMNS, "_born"))

    acts = cmds.filter(F.col("command").isin("remindercomplete", "reminderdelete")).select(
        F.col("reminder_id").alias("id"),
        F.col("chat_id").alias("_req_chat"),
        "command",
        "ts",
        _cmd_order().alias("_o"),
    )
    owners = rows.select("id", F.col("chat_id").alias("_owner"), "_born")
    effective = acts.join(owners, "id").filter(
        (F.col("_req_chat") == F.col("_owner"))
        & (F.col("_born").isNull() | (F.col("_o") > F.col("_born")))
    )
    first_delete = store(
        effective.filter(F.col("command") == "reminderdelete")
        .groupBy("id")
        .agg(F.min("_o").alias("_deleted"), F.first("_owner").alias("chat_id")),
        "deletes",
    )
    completions = store(
        effective.filter(F.col("command") == "remindercomplete")
        .join(first_delete.select("id", "_deleted"), "id", "left")
        .filter(F.col("_deleted").isNull() | (F.col("_o") < F.col("_deleted")))
        .groupBy("id")
        .agg(F.max("_o").alias("_last"), F.min("_o").alias("_first")),
        "completions",
    )
    return {"rows": rows, "born": born, "deletes": first_delete, "completions": completions}


def replay_outcomes(parts: dict[str, DataFrame], cmds: DataFrame) -> DataFrame:
    """Per complete or delete command: ``applied``, ``not_found`` (no such
    row at that moment) or ``not_owner``, with the target row's text."""
    acts = cmds.filter(F.col("command").isin("remindercomplete", "reminderdelete")).select(
        "update_id", "chat_id", "command", "reminder_id", _cmd_order().alias("_o")
    )
    rows = parts["rows"].select(
        F.col("id").alias("reminder_id"), F.col("chat_id").alias("_owner"), "_born",
        F.col("text").alias("target_text"),
    )
    gone = parts["deletes"].select(F.col("id").alias("reminder_id"), "_deleted")
    joined = acts.join(rows, "reminder_id", "left").join(gone, "reminder_id", "left")
    missing = (
        F.col("_owner").isNull()
        | (F.col("_born").isNotNull() & (F.col("_o") < F.col("_born")))
        | (F.col("_deleted").isNotNull() & (F.col("_deleted") < F.col("_o")))
    )
    outcome = (
        F.when(missing, F.lit("not_found"))
        .when(F.col("_owner") != F.col("chat_id"), F.lit("not_owner"))
        .otherwise(F.lit("applied"))
    )
    return joined.select(
        "update_id", "chat_id", "command", "reminder_id", outcome.alias("outcome"),
        F.when(~missing, F.col("target_text")).alias("target_text"),
    )


def replay_reminders(
    rem: DataFrame, cmds: DataFrame, high_water_mark: int, parts: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The table after applying the command log one command at a time."""
    parts = parts or replay_parts(rem, cmds, high_water_mark)
    # One small table of per-row effects, so the table is joined only once.
    effects = parts["deletes"].select("id", "_deleted").join(parts["completions"], "id", "full_outer")
    joined = parts["rows"].join(effects, "id", "left").filter(F.col("_deleted").isNull())
    done = F.col("_last").isNotNull()
    return joined.withColumns(
        {
            "completed": F.when(done, F.lit(True)).otherwise(F.col("completed")),
            "completed_at": F.when(done, F.col("_last.t")).otherwise(F.col("completed_at")),
            "updated_at": F.when(done, F.col("_last.t")).otherwise(F.col("updated_at")),
        }
    ).select(*REMINDER_COLUMNS)


def stats_at_message(rem: DataFrame, parts: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """For each request (``update_id, ts, chat_id``), the chat's reminder
    counts after all commands before it: stored rows plus a running sum of
    what adds, completions and deletes changed."""
    effects = parts["deletes"].select("id", "_deleted").join(parts["completions"], "id", "full_outer")
    touched = effects.join(parts["rows"].select("id", "chat_id", F.col("completed").alias("_was")), "id")
    finished = F.col("_first").isNotNull() & ~F.col("_was")

    def event(df: DataFrame, order: Column, rows: Column, done: Column, update_id: Column) -> DataFrame:
        return df.select(
            "chat_id", update_id.cast("long").alias("update_id"), order["t"].alias("_t"), order["u"].alias("_u"),
            rows.cast("long").alias("_rows"), done.cast("long").alias("_done"),
        )

    none, one, zero = F.lit(None), F.lit(1), F.lit(0)
    events = (
        event(parts["born"], _cmd_order(), one, zero, none)
        .unionByName(event(touched.filter(finished), F.col("_first"), zero, one, none))
        .unionByName(
            event(
                touched.filter(F.col("_deleted").isNotNull()), F.col("_deleted"), -one,
                F.when(F.col("_was") | F.col("_first").isNotNull(), -1).otherwise(0), none,
            )
        )
        .unionByName(event(requests, _cmd_order(), zero, zero, F.col("update_id")))
    )
    order, hour = [F.col("_t"), F.col("_u")], time_bucket("_t", "hour")
    summed = bucketed_running_sums(events, ["chat_id"], hour, order, {"_rows": "_row_sum", "_done": "_done_sum"})
    base = rem.groupBy("chat_id").agg(F.count("*").alias("_base"), F.count_if("completed").alias("_base_done"))
    total = F.coalesce("_base", F.lit(0)) + F.col("_row_sum")
    done = F.coalesce("_base_done", F.lit(0)) + F.col("_done_sum")
    rate = F.coalesce(F.try_divide("completed", "total") * 100.0, F.lit(0.0)).cast("double")
    return (
        summed.filter(F.col("update_id").isNotNull())
        .join(base, "chat_id", "left")
        .select("update_id", F.col("_t").alias("ts"), "chat_id", total.cast("long").alias("total"), done.cast("long").alias("completed"))
        .withColumn("active", F.col("total") - F.col("completed"))
        .withColumn("completion_rate", rate)
        .withColumn("rate_text", fixed_point("completion_rate", 1))
    )


def running_totals(
    rem: DataFrame, cmds: DataFrame, high_water_mark: int, parts: dict[str, DataFrame] | None = None
) -> DataFrame:
    """For each add, the chat's row count right after it: stored rows, plus
    earlier adds, minus earlier owned deletes, plus one.

    The running sum is taken per chat and hour and offset by per-chat
    prefix sums, so a hot chat's log is spread over many tasks.
    """
    parts = parts or replay_parts(rem, cmds, high_water_mark)
    born = parts["born"].select(
        "update_id", "chat_id", "id", F.col("ts").alias("_t"), F.col("update_id").alias("_u"),
        F.lit(1).alias("_delta"),
    )
    gone = parts["deletes"].select(
        F.lit(None).cast("long").alias("update_id"),
        "chat_id",
        F.lit(None).cast("long").alias("id"),
        F.col("_deleted.t").alias("_t"),
        F.col("_deleted.u").alias("_u"),
        F.lit(-1).alias("_delta"),
    )
    events = born.unionByName(gone)
    base = rem.groupBy("chat_id").agg(F.count("*").alias("_base"))
    summed = bucketed_running_sum(
        events, ["chat_id"], time_bucket("_t", "hour"), [F.col("_t"), F.col("_u")], "_delta", "_run"
    )
    adds = summed.filter(F.col("update_id").isNotNull()).join(base, "chat_id", "left")
    return adds.select(
        "update_id",
        "chat_id",
        "id",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_run")).cast("long").alias("total"),
    )


def bucketed_running_sum(
    df: DataFrame, group: list[str], bucket: Column, order: list[Column], value: str, name: str
) -> DataFrame:
    """Running sum of ``value`` per ``group`` along ``order`` (inclusive)."""
    return bucketed_running_sums(df, group, bucket, order, {value: name})


def bucketed_running_sums(df: DataFrame, group: list[str], bucket: Column, order: list[Column], names: dict[str, str]) -> DataFrame:
    """Running sums per ``group`` along ``order`` (inclusive); ``names`` maps
    each summed column to the name of its running sum.

    Sums per (group, bucket), prefix-sums those per group, and adds the
    running sum within each bucket; ``bucket`` must ascend with ``order``.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*group, "_bucket").agg(*[F.sum(value).alias(f"_sum_{value}") for value in names])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group, "_bucket", *[F.coalesce(F.sum(f"_sum_{value}").over(earlier), F.lit(0)).alias(f"_before_{value}") for value in names]
    )
    within = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.withColumns({f"_in_{value}": F.sum(value).over(within) for value in names})
        .join(offsets, [*group, "_bucket"])
        .withColumns({name: F.col(f"_before_{value}") + F.col(f"_in_{value}") for value, name in names.items()})
        .drop("_bucket", *[f"{p}_{value}" for value in names for p in ("_before", "_in")])
    )


# ---------------------------------------------------------------------------
# Repository change log: update, reopen, delete and purge calls in order.


def apply_changes(rem: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the whole change log in ``(changed_at, change_id)`` order.

    A row leaves the table at its first delete, or at the first purge of
    the chat that owns it at that moment (updates of ``chat_id`` move a row
    between chats). Updates and reopens act only before that. ``updated_at``
    is the time of the last call that changed a value, compared with the
    value just before that call.
    """
    ch = changes.withColumn("_o", _change_order())
    present = rem.select("id", "chat_id")

    upd = (
        typed_patches(ch.filter(F.col("action") == "update"))
        .filter("applies")
        .withColumnRenamed("reminder_id", "id")
        .join(present.select("id"), "id", "left_semi")
    )
    deletes = ch.filter(F.col("action") == "delete").select(F.col("reminder_id").alias("id"), "_o")
    purges = ch.filter((F.col("action") == "purge") & F.col("chat_id").isNotNull()).select(
        "chat_id", "_o"
    )

    # Removal order of each row: first delete, or first purge of its owner.
    first_delete = deletes.groupBy("id").agg(F.min("_o").alias("_rm"))
    moves = upd.filter(F.col("field") == "chat_id").select(
        "id", F.col("_o").alias("_start"), F.col("p_long").alias("chat_id")
    )
    moves = moves.withColumn(
        "_end", F.lead("_start").over(Window.partitionBy("id").orderBy("_start"))
    )
    first_move = moves.groupBy("id").agg(F.min("_start").alias("_end"))
    first_purge = purges.groupBy("chat_id").agg(F.min("_o").alias("_p"))
    initial = (
        present.join(checked_broadcast(first_purge, SMALL_TABLE_ROWS), "chat_id", "left")
        .join(first_move, "id", "left")
        .select(
            "id",
            F.when(
                F.col("_p").isNotNull() & (F.col("_end").isNull() | (F.col("_p") < F.col("_end"))),
                F.col("_p"),
            ).alias("_rm"),
        )
    )
    # Later ownership segments: the next purge of the new chat after the move.
    marks = moves.select("chat_id", F.col("_start").alias("_o"), "id", "_end", F.lit(False).alias("_purge"))
    marks = marks.unionByName(
        purges.select(
            "chat_id",
            "_o",
            F.lit(None).cast("long").alias("id"),
            F.lit(None).cast(moves.schema["_end"].dataType).alias("_end"),
            F.lit(True).alias("_purge"),
        )
    )
    # Next purge after each move, per chat: within (chat, hour) windows plus a
    # suffix minimum over per-hour summaries, so no chat is sorted in one task.
    purge_o = F.when(F.col("_purge"), F.col("_o"))
    marks = marks.withColumn("_hour", floor_to(F.col("_o.t"), "hour"))
    inner = Window.partitionBy("chat_id", "_hour").orderBy(F.col("_o").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    marks = marks.withColumn("_local", F.min(purge_o).over(inner))
    hours = marks.groupBy("chat_id", "_hour").agg(F.min(purge_o).alias("_hmin"))
    hours = hours.withColumn(
        "_after",
        F.min("_hmin").over(
            Window.partitionBy("chat_id").orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    marks = marks.join(hours.select("chat_id", "_hour", "_after"), ["chat_id", "_hour"])
    marks = marks.withColumn("_next", F.least("_local", "_after"))
    moved = marks.filter(~F.col("_purge")).select(
        "id",
        F.when(
            F.col("_next").isNotNull() & (F.col("_end").isNull() | (F.col("_next") < F.col("_end"))),
            F.col("_next"),
        ).alias("_rm"),
    )
    removal = (
        first_delete.unionByName(initial)
        .unionByName(moved)
        .filter(F.col("_rm").isNotNull())
        .groupBy("id")
        .agg(F.min("_rm").alias("_rm"))
    )

    # Updates and reopens that happen while the row is present.
    reopens = ch.filter(F.col("action") == "reopen").select(F.col("reminder_id").alias("id"), "_o", "changed_at")
    events = upd.select("id", "_o", "changed_at", "field", "p_text", "p_long", "p_bool", "p_ts").unionByName(
        reopens.withColumns(
            {
                "field": F.lit("reopen"),
                "p_text": F.lit(None).cast("string"),
                "p_long": F.lit(None).cast("long"),
                "p_bool": F.lit(None).cast("boolean"),
                "p_ts": F.lit(None).cast("timestamp"),
            }
        )
    )
    events = (
        events.join(rem, "id")
        .join(removal, "id", "left")
        .filter(F.col("_rm").isNull() | (F.col("_o") < F.col("_rm")))
    )
    field = F.col("field")
    events = events.withColumns(
        {
            "_grp": F.when(field.isin("completed", "completed_at", "reopen"), F.lit("status")).otherwise(field),
            "_val": F.struct(
                F.col("p_text").alias("s"), F.col("p_long").alias("l"), F.col("p_ts").alias("t")
            ),
            "_orig": F.when(field == "text", F.struct(F.col("text").alias("s"), F.lit(None).cast("long").alias("l"), F.lit(None).cast("timestamp").alias("t")))
            .when(field.isin("chat_id", "user_id"), F.struct(F.lit(None).cast("string").alias("s"), F.when(field == "chat_id", F.col("chat_id")).otherwise(F.col("user_id")).alias("l"), F.lit(None).cast("timestamp").alias("t")))
            .when(field == "created_at", F.struct(F.lit(None).cast("string").alias("s"), F.lit(None).cast("long").alias("l"), F.col("created_at").alias("t"))),
            "_sets_c": field.isin("completed", "reopen"),
            "_c": F.when(field == "reopen", F.lit(False)).otherwise(F.col("p_bool")),
            "_sets_ca": field.isin("completed_at", "reopen"),
            "_ca": F.when(field == "reopen", F.lit(None).cast("timestamp")).otherwise(F.col("p_ts")),
        }
    )
    w = Window.partitionBy("id", "_grp").orderBy("_o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_val = F.coalesce(F.lag("_val").over(w), F.col("_orig"))
    prev_c = F.coalesce(
        F.last(F.when(F.col("_sets_c"), F.struct(F.col("_c").alias("v"))), ignorenulls=True).over(before),
        F.struct(F.col("completed").alias("v")),
    )["v"]
    prev_ca = F.coalesce(
        F.last(F.when(F.col("_sets_ca"), F.struct(F.col("_ca").alias("v"))), ignorenulls=True).over(before),
        F.struct(F.col("completed_at").alias("v")),
    )["v"]
    changed = (
        F.when(F.col("_grp") != "status", ~F.col("_val").eqNullSafe(prev_val))
        .otherwise(
            (F.col("_sets_c") & ~F.col("_c").eqNullSafe(prev_c))
            | (F.col("_sets_ca") & ~F.col("_ca").eqNullSafe(prev_ca))
        )
    )
    events = events.withColumn("_changed", changed)

    def last_of(cond: Column, value: Column) -> Column:
        return F.max_by(F.when(cond, F.struct(value.alias("v"))), F.when(cond, F.col("_o")))

    finals = events.groupBy("id").agg(
        last_of(field == "text", F.col("p_text")).alias("f_text"),
        last_of(field == "chat_id", F.col("p_long")).alias("f_chat_id"),
        last_of(field == "user_id", F.col("p_long")).alias("f_user_id"),
        last_of(field == "created_at", F.col("p_ts")).alias("f_created_at"),
        last_of(F.col("_sets_c"), F.col("_c")).alias("f_completed"),
        last_of(F.col("_sets_ca"), F.col("_ca")).alias("f_completed_at"),
        F.max(F.when(F.col("_changed"), F.col("_o"))).alias("f_stamp"),
    )
    # One small table of per-row effects, so the table is joined only once.
    effects = removal.join(finals, "id", "full_outer")
    alive = rem.join(effects, "id", "left").filter(F.col("_rm").isNull())

    def pick(name: str) -> Column:
        f = F.col(f"f_{name}")
        return F.when(f.isNotNull(), f["v"]).otherwise(F.col(name))

    return alive.withColumns(
        {
            "text": pick("text"),
            "chat_id": pick("chat_id"),
            "user_id": pick("user_id"),
            "created_at": pick("created_at"),
            "completed": pick("completed"),
            "completed_at": pick("completed_at"),
            "updated_at": F.coalesce(F.col("f_stamp.t"), F.col("updated_at")),
        }
    ).select(*REMINDER_COLUMNS)
