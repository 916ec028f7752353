"""Queries that run each corpus operator on a full table with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmill.llm import chat
from castmill.llm.corpus import read_table
from castmill.llm.decontamination import flag_contaminated
from castmill.llm.html_templates import extract_main_text
from castmill.llm.language import fit_profiles
from castmill.llm.near_duplicates import group_near_duplicates
from castmill.llm.packing import pack_documents
from castmill.llm.pii import fit_span_model
from castmill.llm.pii_candidates import KINDS
from castmill.llm.pii_examples import generate_synthetic_texts
from castmill.llm.quality import score_quality
from castmill.llm.sharding import assign_shards
from castmill.llm.tokens import get_vocabulary_path
from castmill.llm.toxicity import fit_toxicity


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), get_vocabulary_path()
    )
    return with_checksum(pieces).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    language = fit_profiles(documents.filter(~held_out)).identify(F.col("text"))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base statistics and quality result for its language and source."""
    return score_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""
    model = fit_span_model(generate_synthetic_texts(spark))
    documents = read_table(spark, folder, "documents")
    return compute_span_digests(
        documents.select("doc_id", model.spans(F.col("text")).alias("spans"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation in the training format, with its loss mask."""
    return chat.format_conversations(
        _build_turn_records(read_table(spark, folder, "conversations"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    documents = read_table(spark, folder, "documents")
    return flag_contaminated(documents, read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum and position in eight shards balanced by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, shards=8).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "source"),
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of the token ids, to packed pieces."""
    return pieces.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def compute_span_digests(spans_df: DataFrame) -> DataFrame:
    """Return counts and a SHA-256 of each row's strict matches, plus all ``spans`` as a string."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span.kind), span.start, label
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct)).label, ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return spans_df.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def compute_conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and compute digests of the round-trip result.

    ``turns_df`` must have the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(_build_turn_records(turns_df)).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_target_text(formatted, F.col("loss_mask")).alias("learned"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _build_turn_records(turns_df: DataFrame) -> DataFrame:
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return turns_df.select(
        "conv_id", F.col("turn").alias("position"), record.alias("record")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
