"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, whatever their names. Texts are never truncated, and
empty input produces empty output. Where order matters, ids sort ascending with nulls last.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from docketry.llm.corpus import select_keyed_texts, anti_join_documents
from docketry.llm.decontamination import drop_contaminated
from docketry.llm.jaccard_join import drop_near_duplicates
from docketry.llm.language_id import is_identified, train_language_model
from docketry.llm.line_dedup import remove_repeated_chunks
from docketry.llm.packing import pack_documents
from docketry.llm.queries import EOS_TOKEN_ID, read_corpus_table, get_tokenizer_path
from docketry.llm.scratch import Scratch, holding
from docketry.workspace import materialize

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at a few megabytes, unless the session sets its own limit.

    The operators process small slices anyway, and each batch is held off-heap twice: once in the
    JVM and once in the Python worker.
    """
    return holding(spark, _ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts with no known language or no letters.

    Null and empty texts are therefore dropped. Rows with a null ``lang`` are excluded from training
    but still classified. Duplicate rows are either all kept or all dropped.
    """
    with limit_arrow_batch_size(spark):
        rejected = select_keyed_texts(docs).filter(
            ~is_identified(spark, train_language_model(docs))
        )
        return anti_join_documents(
            docs, materialize(rejected.select("doc"), "unidentified")
        )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated chunks of lines, drop documents left empty, and recompute ``n_chars``.

    Texts that were already null or empty are kept. Duplicate rows are treated as one document and
    all receive the same result.
    """
    deduplicated = remove_repeated_chunks(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Two documents match if their current texts are similar, or if their source texts were similar
    before line deduplication. Rows whose text is null or has no words are always kept. For other
    duplicate rows, at most one copy is kept.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(
            docs, uncut=read_corpus_table(spark, sf_dir, "documents")
        )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    with limit_arrow_batch_size(spark):
        return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their segments, packed into training sequences.

    A null or empty text is packed as a single EOS token, and each duplicate row is packed
    separately. Earlier stages have filled the executor heaps, so tokenizer memory is kept low.
    """
    low_memory_options = {"bytes_per_encoding": 1 << 20, "remembered_words": 150_000}
    segments = pack_documents(
        docs, get_tokenizer_path(), EOS_TOKEN_ID, **low_memory_options
    )
    with limit_arrow_batch_size(spark):
        return materialize(segments, "packing")


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage.

    Each intermediate result is deleted once the next is written. The final stage materializes its
    own output.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in filter_stages:
            previous_docs, docs = docs, scratch.write(stage(spark, docs, sf_dir), name)
            scratch.discard(previous_docs)
        return final_stage(spark, docs, sf_dir)
