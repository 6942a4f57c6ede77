"""Jobs over stored tables: each takes ``(spark, root)``, where ``root`` holds
``<table>.parquet``, and returns one row for each document unless it says
otherwise."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatframe.llm import agenda, decontaminate, importance, interpolation, licenses, near_duplicates, neighbours, personal_data, prefix_counts, quality, token_store, toxicity
from chatframe.session import shared_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _remainder(of: int) -> Column:
    """A stable fold number for each document, from the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % of


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every text under a bigram model trained on six
    sevenths of the documents; the fold tuned on takes another seventh."""
    fold = _remainder(7)
    role = F.when(fold == 2, interpolation.SCORING).when(fold == 3, interpolation.TUNING).otherwise(interpolation.TRAINING)
    scored = interpolation.interpolated_scores(_read(spark, root, "documents"), role)
    return scored.select(
        "doc_id",
        (F.col("role") == interpolation.SCORING).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the newest policy's verdict."""
    ledger = quality.quality_ledger(_read(spark, root, "documents"))
    failed = ~quality.passes("v1")
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        quality.passes("v2").alias("kept"),
        "fail_bits",
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text by a tagger trained on four fifths of the labels."""
    documents, fold = _read(spark, root, "documents"), _remainder(5)
    tagger = toxicity.train_tagger(documents, _read(spark, root, "labels").where(fold != 0).select("doc_id", "toxic"))
    return toxicity.toxic_spans(documents, tagger).select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "spans",
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """One row for each license notice found in the texts."""
    return licenses.license_notices(_read(spark, root, "documents"))


def stored_token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all texts into a token store and read it back: position, size
    and checksum of each document's ids."""
    path = f"{shared_dir(spark)}/token-ids/{uuid.uuid4().hex}"
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(_read(spark, root, "documents"), path, file, end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every text."""
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text([k.name for k in personal_data.KINDS]).alias("spans"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token count of every text, and whether it exceeds 512 tokens."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = prefix_counts.prefix_counts(_read(spark, root, "documents"), file)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text into SentencePiece ids and decode them again."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = agenda.encode_and_decode(_read(spark, root, "documents"), file)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each benchmark item found in a document."""
    return decontaminate.benchmark_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class, links and copies of every document."""
    return near_duplicates.near_duplicates(_read(spark, root, "documents"))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight against the benchmark's wording, and its rank
    among the quarter of the longer documents that is drawn."""
    drawn = importance.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text as its nearest neighbours among two thirds of the
    labelled documents see it."""
    documents, fold = _read(spark, root, "documents"), _remainder(3)
    labels = _read(spark, root, "labels").where(fold != 1).select("doc_id", F.col("quality").alias("label"))
    return neighbours.neighbour_scores(documents, neighbours.fit_neighbours(documents, labels)).select(
        "doc_id",
        (fold == 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "nearest",
    )
