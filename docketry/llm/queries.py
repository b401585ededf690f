"""Jobs that run each operator on a data directory with production parameters."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from docketry.llm.chat import format_conversations
from docketry.llm.decontamination import flag_contaminated
from docketry.llm.embedding_dedup import find_near_duplicate_vectors
from docketry.llm.importance import sample_by_importance, fit_importance_model
from docketry.llm.jaccard_join import find_near_duplicate_groups
from docketry.llm.language_id import identify_language, train_language_model
from docketry.llm.line_dedup import remove_chunks, repeated_chunks
from docketry.llm.mixing import round_robin_weights, plan_mix
from docketry.llm.packing import pack_documents
from docketry.llm.pii import PII_KINDS, detect_pii
from docketry.llm.prefix_trie import build_prefix_trie, compute_end_node_digests
from docketry.llm.quality import score_quality, train_quality_model
from docketry.llm.substring_dedup import remove_repeated_substrings
from docketry.sources.tables import table_path

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Flag rows in the third of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matching item and position."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and count the lines removed."""
    documents = _read_texts(spark, data_dir)
    return remove_chunks(
        documents, repeated_chunks(documents), count_as="n_lines_removed"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate substrings, and hash the remainder."""
    result = remove_repeated_substrings(_read_texts(spark, data_dir))
    n_removed = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return result.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with a valid turn order and report the repairs applied."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII spans, plus all PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return detect_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out()))
    predictions = identify_language(documents.select("doc_id", "text"), model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(
        documents, train_quality_model(documents, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out(), "score", predicted)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), get_tokenizer_path(tokenizer_dir), EOS_TOKEN_ID
    )
    document_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*document_cols, "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus size, with at most two copies of each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(
        documents, round_robin_weights(5, 2, 1), share=1.5, max_copies=2
    ).drop("doc")


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the conversation ids that end at it."""
    trie = build_prefix_trie(turns, conversations)
    nodes = trie.nodes.join(compute_end_node_digests(trie.ends), "node", "left")
    return nodes.fillna(sha256().hexdigest(), "ends_sha256").drop(
        "node", "parent", "n_words"
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and draw a 10% importance sample."""
    documents = _read_texts(spark, data_dir)
    target = read_corpus_table(spark, data_dir, "benchmark")
    model = fit_importance_model(documents, target, max_order=1, n_buckets=10_000)
    return sample_by_importance(
        documents, model, share=0.1, min_words=20, seed=2024
    ).drop("doc")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
