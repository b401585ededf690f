"""Find the fingerprints that occur more than once in a corpus.

Most shingles and substrings in a corpus are unique and cannot be part of a match. This prefilter
finds the rest while shuffling only a few bytes per fingerprint. It may return false positives
(unique fingerprints), but never false negatives.

Fingerprint records (``marks``) are packed into binary bundles, one per batch and bucket. With very
many buckets each bundle would hold only a record or two, so the buckets are then arranged in a
square grid and shuffled in two stages. A batch sends one bundle per grid row to a relay bucket,
which merges the bundles of many batches and forwards the records within that row.

As the corpus grows, a text's recurring fingerprints spread over more and more buckets. Their
partial counts are therefore bundled too, with a bounded fan-out per bucket, and are only expanded
into rows once they have been summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil, isqrt, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftrightunsigned

from docketry.llm.arrays import (
    pack_records,
    run_start_mask,
    release_memory,
    with_memory_release,
    iter_slices,
    unpack_records,
)
from docketry.llm.corpus import get_parallelism
from docketry.llm.scratch import Scratch

FINGERPRINTS_PER_BUCKET = 1 << 20
MAX_DIRECT_BUCKETS = 1 << 14
MAX_COUNT_BUNDLES = 256
_BYTES_PER_COMBINE = 4 << 20

# Bundle kinds: records not yet compared, records known to recur, per-text fingerprint totals
# (tallies), and partial counts of recurring fingerprints.
_OPEN, _KNOWN, _TALLIES, _COUNTS = range(4)
_BUNDLE_SCHEMA = "bucket long, kind byte, marks binary"
_TALLY_DTYPE = np.dtype([("owner", "i8"), ("n", "i8"), ("id", "i8"), ("digest", "i8")])
_COUNT_DTYPE = np.dtype([("owner", "i8"), ("n", "i8")])

Fingerprints = tuple[np.ndarray, np.ndarray, Mapping[str, np.ndarray]]
FingerprintFn = Callable[[pa.Array], Fingerprints]


class FingerprintCounts(NamedTuple):
    """Total and recurring fingerprint counts per text.

    ``sizes`` has one row per ``doc``, with its ``owner``, ``n_rows`` and fingerprints per row (``size``).
    ``shared`` has one row per ``owner`` with recurring fingerprints, and their count ``n_shared``.
    """

    sizes: DataFrame
    shared: DataFrame


def owner() -> Column:
    """Return a 48-bit hash of a ``doc``'s text. Texts with colliding hashes share their results."""
    return shiftrightunsigned("doc.digest", 16).alias("owner")


def recurring(
    texts: DataFrame,
    fingerprint_fn: FingerprintFn,
    n_fingerprints: float,
    **fields: str,
) -> DataFrame:
    """Return the ``owner`` and fields of each occurrence of a fingerprint that recurs in ``texts``.

    ``fingerprint_fn`` maps a batch of texts to their 64-bit fingerprints, the source row index of
    each, and any extra fields. ``fields`` maps the extra field names to numpy dtypes.
    ``n_fingerprints`` is the estimated total, used to choose the number of buckets.

    To avoid skew from hot keys, a batch or relay sends at most two records per fingerprint to that
    fingerprint's bucket. The rest are already known to recur and can go to any bucket.
    """
    grid = _BucketGrid.of(texts, n_fingerprints, fields)

    def find_recurring(bucket: pa.Table) -> pa.Table:
        records = _find_recurring_fingerprints(bucket, grid.layout)
        release_memory()
        values = {name: records[name].astype("i8") for name in fields}
        return pa.table({"owner": _get_owner_ids(records)} | values)

    schema = ", ".join(f"{name} long" for name in ("owner", *fields))
    return grid.buckets(texts, fingerprint_fn).applyInArrow(find_recurring, schema)


def count_fingerprints(
    texts: DataFrame,
    fingerprint_fn: FingerprintFn,
    n_fingerprints: float,
    scratch: Scratch,
) -> FingerprintCounts:
    """Count each text's total and ``recurring`` fingerprints in a single pass over the texts."""
    grid = _BucketGrid.of(texts, n_fingerprints, {})

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        owners, counts = _count_recurring_by_owner(bucket, grid.layout)
        tallies = _unpack_bundles(bucket, _TALLIES, _TALLY_DTYPE)
        sizes = pa.table({name: tallies[name].copy() for name in _TALLY_DTYPE.names})
        shared = pa.table({"owner": owners, "n": counts})
        return pa.concat_tables([sizes, shared], promote_options="default")

    schema = ", ".join(f"{name} long" for name in _TALLY_DTYPE.names)
    totals = (
        grid.by_owner(grid.buckets(texts, fingerprint_fn, with_tallies=True))
        .applyInArrow(aggregate_bucket, schema)
        .groupBy("owner", "id", "digest")
        .agg(F.sum("n").alias("n"), count("*").alias("n_rows"))
    )
    totals = scratch.write(totals, "mark-counts")
    size_exprs = "struct(id, digest) AS doc", "owner", "n_rows", "n DIV n_rows AS size"
    return FingerprintCounts(
        totals.filter("id IS NOT NULL").selectExpr(*size_exprs),
        totals.filter("id IS NULL").selectExpr("owner", "n AS n_shared"),
    )


@dataclass(frozen=True)
class _BucketGrid:
    """Shuffle buckets in rows of ``width``, with record dtype ``layout``. Width 1 needs no relay."""

    n_buckets: int
    width: int
    layout: np.dtype

    @classmethod
    def of(
        cls, texts: DataFrame, n_fingerprints: float, fields: Mapping[str, str]
    ) -> _BucketGrid:
        """Create a grid sized for about ``n_fingerprints`` records with the given extra fields."""
        n_buckets = max(
            get_parallelism(texts), int(n_fingerprints // FINGERPRINTS_PER_BUCKET)
        )
        width = 1 if n_buckets <= MAX_DIRECT_BUCKETS else isqrt(n_buckets)
        column_field = [("column", np.min_scalar_type(width))] if width > 1 else []
        layout = np.dtype(
            [("check", "u4"), ("owner", "V6"), *fields.items(), *column_field]
        )
        return cls(n_buckets, width, layout)

    def buckets(
        self,
        texts: DataFrame,
        fingerprint_fn: FingerprintFn,
        with_tallies: bool = False,
    ) -> GroupedData:
        """Fingerprint the texts and group the bundled records by destination bucket."""

        def emit_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_slices(batch["text"], _BYTES_PER_COMBINE):
                    yield from self._sent(batch[rows], fingerprint_fn, with_tallies)

        keyed_texts = texts.select("doc.*", owner(), "text")
        grouped = keyed_texts.mapInArrow(
            with_memory_release(emit_bundles), _BUNDLE_SCHEMA
        ).groupBy("bucket")
        if self.width == 1:
            return grouped
        return grouped.applyInArrow(
            lambda bundles: self._relayed(bundles), _BUNDLE_SCHEMA
        ).groupBy("bucket")

    def by_owner(self, buckets: GroupedData) -> GroupedData:
        """Count recurring fingerprints and repartition the counts so each owner is in one bucket.

        Each hop replaces one digit of the bucket id with the corresponding digit of the owner and
        sums the partial counts that are colocated so far. Tallies stay in their current bucket.
        """
        n_hops = max(1, ceil(log(self.n_buckets, MAX_COUNT_BUNDLES)))
        base = next(
            n for n in range(1, self.n_buckets + 1) if n**n_hops >= self.n_buckets
        )
        for hop in range(n_hops):
            buckets = self._hop(buckets, base, base**hop)
        return buckets

    def _hop(self, buckets: GroupedData, base: int, stride: int) -> GroupedData:
        def forward_counts(bundles: pa.Table) -> pa.Table:
            bucket_id = bundles["bucket"][0].as_py()
            owners, counts = _count_recurring_by_owner(bundles, self.layout)
            targets = (
                bucket_id
                + (owners // stride % base - bucket_id // stride % base) * stride
            )
            order = np.argsort(targets)
            count_bundles = _pack_bundles(
                _COUNTS, targets[order], np.column_stack([owners, counts])[order]
            )
            forwarded = pa.Table.from_batches([count_bundles])
            passthrough = bundles.filter(bundles["kind"].to_numpy() == _TALLIES)
            return pa.concat_tables([forwarded, passthrough.cast(forwarded.schema)])

        return buckets.applyInArrow(forward_counts, _BUNDLE_SCHEMA).groupBy("bucket")

    def _sent(
        self, batch: pa.RecordBatch, fingerprint_fn: FingerprintFn, with_tallies: bool
    ) -> Iterator[pa.RecordBatch]:
        parts = [
            self._records(batch[rows], fingerprint_fn)
            for rows in iter_slices(batch["text"])
        ]
        fingerprints, records, sizes = map(np.concatenate, zip(*parts))
        fingerprints, records, known_duplicates = _split_first_two_per_key(
            fingerprints, records
        )
        salt_bucket = batch["owner"][0].as_py() % self.n_buckets
        relay_buckets = (
            self._homes(fingerprints) // self.width * self.width
            + salt_bucket % self.width
        )
        yield _pack_bundles(_OPEN, relay_buckets, records)
        yield _pack_bundles(_KNOWN, salt_bucket, known_duplicates)
        if with_tallies:
            columns = batch["owner"], sizes, batch["id"], batch["digest"]
            yield _pack_bundles(_TALLIES, salt_bucket, np.column_stack(columns))

    def _relayed(self, bundles: pa.Table) -> pa.Table:
        bucket_id = bundles["bucket"][0].as_py()
        records = _unpack_bundles(bundles, _OPEN, self.layout)
        keys = records["column"].astype(np.uint64) << 32 | records["check"]
        keys, records, known_duplicates = _split_first_two_per_key(keys, records)
        open_bundles = _pack_bundles(
            _OPEN, bucket_id - bucket_id % self.width + (keys >> 32), records
        )
        forwarded = pa.Table.from_batches(
            [open_bundles, _pack_bundles(_KNOWN, bucket_id, known_duplicates)]
        )
        passthrough = bundles.filter(bundles["kind"].to_numpy() != _OPEN)
        return pa.concat_tables([forwarded, passthrough.cast(forwarded.schema)])

    def _homes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> 32) * self.n_buckets >> 32

    def _records(
        self, batch: pa.RecordBatch, fingerprint_fn: FingerprintFn
    ) -> tuple[np.ndarray, ...]:
        """Return a batch's fingerprints, their packed records and the fingerprint count per text.

        A record stores only the low 32 bits of its fingerprint. The high bits select the bucket.
        """
        fingerprints, row_indices, fields = fingerprint_fn(batch["text"])
        records = np.empty(len(fingerprints), self.layout)
        records["check"] = fingerprints
        owners = batch["owner"].to_numpy().astype("<i8").view("V8").astype("V6")
        records["owner"] = owners.take(row_indices)
        if self.width > 1:
            records["column"] = self._homes(fingerprints) % self.width
        for name, values in fields.items():
            records[name] = values
        sizes = np.bincount(row_indices, minlength=len(batch))
        return fingerprints, records.view(f"V{self.layout.itemsize}"), sizes


def _split_first_two_per_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted keys capped at two occurrences each, their records, and the excess records."""
    order = np.argsort(keys)
    keys, records = keys[order], records.take(order)
    is_excess = np.zeros(len(keys), bool)
    is_excess[2:] = keys[2:] == keys[:-2]
    return keys[~is_excess], records.compress(~is_excess), records.compress(is_excess)


def _pack_bundles(
    kind: int, bucket_ids: np.ndarray | int, records: np.ndarray
) -> pa.RecordBatch:
    keys, payloads = pack_records(np.broadcast_to(bucket_ids, len(records)), records)
    kinds = np.full(len(keys), kind, np.int8)
    return pa.record_batch({"bucket": keys, "kind": kinds, "marks": payloads})


def _unpack_bundles(bundles: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    return unpack_records(
        bundles["marks"].filter(bundles["kind"].to_numpy() == kind), dtype
    )


def _find_recurring_fingerprints(bucket: pa.Table, dtype: np.dtype) -> np.ndarray:
    known_duplicates, candidates = (
        _unpack_bundles(bucket, kind, dtype) for kind in (_KNOWN, _OPEN)
    )
    sort_keys = candidates["check"].astype(np.uint64) << 32 | np.arange(
        len(candidates), dtype=np.uint64
    )
    sort_keys.sort()
    is_run_start = run_start_mask(sort_keys >> 32)
    duplicate_indices = sort_keys[~(is_run_start & np.roll(is_run_start, -1))].astype(
        np.uint32
    )
    return np.concatenate([known_duplicates, candidates.take(duplicate_indices)])


def _count_recurring_by_owner(
    bucket: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Count a bucket's recurring fingerprints per owner, including forwarded partial counts."""
    local_owners, local_counts = np.unique(
        _get_owner_ids(_find_recurring_fingerprints(bucket, dtype)), return_counts=True
    )
    partial_counts = _unpack_bundles(bucket, _COUNTS, _COUNT_DTYPE)
    owners, owner_indices = np.unique(
        np.concatenate([local_owners, partial_counts["owner"]]), return_inverse=True
    )
    counts = np.zeros(len(owners), np.int64)
    np.add.at(
        counts, owner_indices, np.concatenate([local_counts, partial_counts["n"]])
    )
    release_memory()
    return owners, counts


def _get_owner_ids(marks: np.ndarray) -> np.ndarray:
    return marks["owner"].astype("V8").view("<i8")
