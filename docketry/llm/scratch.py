"""Temporary tables for full document texts, deleted as soon as an operator no longer needs them."""

from __future__ import annotations

from docketry import scratch
from docketry.scratch import holding

__all__ = ["Scratch", "holding"]

# A single value can be several megabytes, so check page sizes frequently and keep row groups small
# enough to be read in full and distributed across tasks.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


class Scratch(scratch.Scratch):
    """Scratch tables with Parquet options tuned for very large values."""

    parquet_options = _PARQUET_OPTIONS
