"""Expense sessions on the update stream, with per-chat state carried
between micro-batches.

Per micro-batch: decode new expense updates (each id once), list late ones
aside, route the private messages and add them to the pending buffer,
release the rows behind the watermark in event order, fold them starting
from each chat's carried session, and emit transactions and ledger lines.
Sessions whose sweep time lies behind the watermark are evicted from the
carried state: no message still to come can reach them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatframe.operators import expenses as E
from chatframe.operators import messages as M
from chatframe.operators import sessions as S
from chatframe.sources.runs import current_runs, read_runs
from chatframe.sources.updates import parse_payloads
from chatframe.streaming.batches import read_batches, seen_ids, write_batch
from chatframe.streaming.late import LATE_SCHEMA, MARK_SCHEMA, late_rows, on_time
from chatframe.streaming.messages import fresh_updates

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("needs_session", T.BooleanType()),
        T.StructField("timeout_minutes", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("account_type", T.StringType()),
    ]
)
CARRY_SCHEMA = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("expires_us", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("account_type", T.StringType()),
    ]
)
TXN_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("account_type", T.StringType()),
    ]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("update_id", T.LongType())])


def routed_rows(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Private expense messages with route and command options."""
    msgs = M.private_messages(decoded)
    rows = M.expense_dialect_rows(msgs)
    routed = M.route_commands(rows, catalog)
    opts = M.extract_options(routed.withColumn("args", F.coalesce("args", F.array().cast("array<string>"))))
    return opts.select(*PENDING_SCHEMA.fieldNames())


def _only(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    return read_runs(spark, path, schema, [batch_id])


class SessionStream:
    """Folders and state of one session stream below ``target``."""

    def __init__(self, target: str, catalog: DataFrame, lateness: dt.timedelta):
        self.target = target
        self.catalog = catalog
        self.lateness = lateness
        self.cut = S.cut_for(catalog)

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def previous(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return (
                spark.createDataFrame([], PENDING_SCHEMA),
                spark.createDataFrame([], CARRY_SCHEMA),
                None,
            )
        prev = batch_id - 1
        pending = _only(spark, self.path("pending"), PENDING_SCHEMA, prev)
        carry = _only(spark, self.path("carry"), CARRY_SCHEMA, prev)
        mark = _only(spark, self.path("marks"), MARK_SCHEMA, prev).first()
        return pending, carry, mark["max_received_us"]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending, carry, max_received = self.previous(spark, batch_id)
        mine = batch.filter(F.col("bot") == "expense")
        fresh = fresh_updates(mine, seen_ids(spark, self.path("seen"), mine, batch_id))
        decoded = parse_payloads(fresh).cache()
        arrived = decoded.agg(F.max(F.unix_micros("received_at"))).first()[0]
        known_times = [t for t in (max_received, arrived) if t is not None]
        max_received = max(known_times) if known_times else None
        write_batch(late_rows(decoded, self.lateness), self.path("late"), batch_id)
        write_batch(decoded.select("update_id"), self.path("seen"), batch_id, by_id_range=True)
        buffer = pending.unionByName(routed_rows(on_time(decoded, self.lateness), self.catalog))
        if max_received is None:
            watermark = None
            ready, waiting = buffer.limit(0), buffer
        else:
            # Watermark in microseconds: no timestamp round trip through Python.
            watermark = max_received - int(self.lateness.total_seconds() * 1_000_000)
            ready = buffer.filter(F.unix_micros("ts") < F.lit(watermark))
            waiting = buffer.filter(F.unix_micros("ts") >= F.lit(watermark))
        txns, new_carry = self.fold(ready, carry, watermark)
        write_batch(txns, self.path("transactions"), batch_id)
        write_batch(E.ledger_lines(txns).select(*LEDGER_SCHEMA.fieldNames()), self.path("ledger"), batch_id)
        write_batch(waiting, self.path("pending"), batch_id)
        write_batch(new_carry, self.path("carry"), batch_id)
        marks = spark.createDataFrame([(max_received, 0)], MARK_SCHEMA)
        write_batch(marks.coalesce(1), self.path("marks"), batch_id)
        decoded.unpersist()

    def fold(self, ready: DataFrame, carry: DataFrame, watermark) -> tuple[DataFrame, DataFrame]:
        """Transactions of the released rows and the state carried onward."""
        folded = S.fold_sessions(ready, self.cut, carry.select("chat_id", "session_id", "expires_us")).cache()
        labels = folded.filter(F.col("kind") == "label").select("update_id", "session_id", "outcome")
        labelled = ready.join(labels, "update_id")
        options = carry.select("session_id", "date", "account_type").unionByName(
            labelled.filter(F.col("outcome") == "opened").select(
                F.col("update_id").alias("session_id"), "date", "account_type"
            )
        )
        txn = labelled.filter(F.col("outcome") == "transaction").drop("date", "account_type")
        opts = options.select(
            "session_id", F.col("date").alias("_sdate"), F.col("account_type").alias("_sacct")
        )
        parsed = E.extract_transactions(txn.join(opts, "session_id", "left"), F.col("_sdate"), F.col("_sacct"))
        txns = parsed.select(*TXN_SCHEMA.fieldNames())

        ends = S.end_states(folded)
        held = ends.filter(F.col("session_id").isNotNull()).join(options, "session_id", "left")
        untouched = carry.join(ends.select("chat_id"), "chat_id", "left_anti")
        new_carry = untouched.unionByName(held.select(*CARRY_SCHEMA.fieldNames()))
        if watermark is not None:
            sweep_us = (F.floor(F.col("expires_us") / S.MICROS_PER_MINUTE) + 1) * S.MICROS_PER_MINUTE
            new_carry = new_carry.filter(sweep_us > F.lit(watermark))
        return txns, new_carry

    def last_batch(self, spark: SparkSession) -> int | None:
        return max(current_runs(spark, self.path("marks")), default=None)

    def drain(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Transactions of every batch plus those of the rows still buffered
        at the end of input (processed as if the watermark had passed)."""
        last = self.last_batch(spark)
        done = read_batches(spark, self.path("transactions"), TXN_SCHEMA)
        if last is None:
            return done, done.limit(0)
        pending, carry, _ = self.previous(spark, last + 1)
        rest, _ = self.fold(pending, carry, None)
        return done, rest

    def late(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("late"), LATE_SCHEMA)
