"""Pack tokenised documents into training sequences by Harmonic bin packing (Lee and Lee, 1985).

A piece with length in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. The algorithm is online and needs only one open
sequence per class, so each task packs its own partition and no tokens are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from docketry.llm.arrays import with_memory_release, iter_slices
from docketry.llm.tokens import ID_BYTES, MAX_CACHED_WORDS, TextEncoder, pack_token_ids

_INTEGER_COLUMNS = ("sequence_id", "offset", "length", "doc_id", "doc_tokens", "start")
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)
_SEQUENCE_BITS = 36


class DocumentPiece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview | bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[DocumentPiece, DocumentPiece]:
        """Split into a copy of the first ``length`` tokens and a zero-copy view of the rest."""
        doc_id, doc_tokens, start, ids = self
        head = DocumentPiece(doc_id, doc_tokens, start, bytes(ids[: length * ID_BYTES]))
        return head, DocumentPiece(
            doc_id, doc_tokens, start + length, memoryview(ids)[length * ID_BYTES :]
        )


class HarmonicPacker:
    """Tracks one task's open sequences. Methods yield the rows of each sequence they complete."""

    def __init__(self, capacity: int, max_padding: float, first_id: int = 0) -> None:
        self._capacity = capacity
        self._least_fill = (1 - max_padding) * capacity
        self._open: dict[int, list[DocumentPiece]] = defaultdict(list)
        self._sequence_ids = count(first_id)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Add a document, splitting off a full slot if its size class needs too much padding."""
        remainder = DocumentPiece(doc_id, len(ids) // ID_BYTES, 0, ids)
        while length := remainder.length:
            pieces_per_sequence = self._capacity // length
            if (
                not pieces_per_sequence
                or pieces_per_sequence * length < self._least_fill
            ):
                length = self._capacity // (pieces_per_sequence + 1)
            piece, remainder = remainder.cut(length)
            size_class = self._capacity // length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield from self._close(self._open.pop(size_class))

    def finish(self) -> Iterator[tuple]:
        """Flush open sequences, repacking them into full ones and then power-of-two lengths."""
        pending = [
            piece for _, pieces in sorted(self._open.items()) for piece in pieces
        ]
        self._open.clear()
        n_remaining = sum(piece.length for piece in pending)
        while n_remaining:
            free_space = (
                self._capacity
                if n_remaining >= self._capacity
                else 1 << n_remaining.bit_length() - 1
            )
            n_remaining -= free_space
            pieces = []
            while free_space:
                piece, remainder = pending.pop().cut(free_space)
                pieces.append(piece)
                free_space -= piece.length
                if remainder.length:
                    pending.append(remainder)
            yield from self._close(pieces)

    def _close(self, pieces: list[DocumentPiece]) -> Iterator[tuple]:
        sequence_id, offset = next(self._sequence_ids), 0
        for piece in pieces:
            yield sequence_id, offset, piece.length, *piece
            offset += piece.length


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    bytes_per_encoding: int = 4 << 20,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position and token ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    null or empty text encodes to ``end_id`` alone. A piece holds ``length`` tokens from ``start``
    in the document, and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` contains
    little-endian uint32 values. All rows are packed, including duplicates and rows with a null id;
    other columns are ignored. Long texts span multiple sequences, and empty input produces none.

    ``max_padding`` is the fraction of a sequence that may be padding before documents are split to
    fit their size class. At 1, only documents longer than ``capacity`` and those left over at the
    end of a task are split.

    Sequence ids are unique but not consecutive. Rows are sorted within each partition, so task
    retries are deterministic. ``tokenizer_file`` only needs to exist on the driver. Lowering
    ``bytes_per_encoding`` and ``remembered_words`` reduces worker memory use at the cost of speed,
    without affecting the output.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = pack_token_ids([end_id])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        packer = HarmonicPacker(capacity, max_padding, first_id)
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(
                tokenizer_broadcast.value, remembered_words
            )
            for rows in iter_slices(batch["text"], bytes_per_encoding):
                encoded = zip(
                    batch["doc_id"][rows].to_pylist(),
                    encoder.encode(batch["text"][rows]),
                )
                yield _to_record_batch(
                    row
                    for doc_id, ids in encoded
                    for row in packer.add(doc_id, ids + eos_bytes)
                )
        yield _to_record_batch(packer.finish())

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(
        with_memory_release(pack_partition), from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and token ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded = rpad("ids", capacity * ID_BYTES, lit(pack_token_ids([pad_id])))
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return sequences.withColumn("ids", ids)


def _to_record_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(rows), pa.struct(_PIECE_SCHEMA))
    )
