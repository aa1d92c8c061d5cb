"""Bottom-k MinHash sketches of file content. Near-duplicate files share most of their sketch values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

SKETCH_SIZE = 128

_SHINGLE_BYTES = 8

# Hashing produces 64 bits per input byte, so process large files in chunks to limit memory use.
_CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def byte_sketch(content: str) -> Column:
    """Return the ``SKETCH_SIZE`` smallest hashes of the eight-byte shingles in a binary value.

    Each distinct shingle counts once regardless of position or frequency, so padding does not skew the sketch.
    """
    return arrow_udf(sketch_contents, "ARRAY<BIGINT>")(expr(content))


def sketch_contents(contents: pa.Array) -> pa.Array:
    """Compute sketches for a batch of files."""
    return pa.array(
        [
            _compute_sketch((content.as_py() or b"").ljust(_SHINGLE_BYTES))
            for content in contents
        ],
        pa.list_(pa.int64()),
    )


def _compute_sketch(content: bytes) -> np.ndarray:
    shingles = np.ndarray(
        len(content) - _SHINGLE_BYTES + 1, "<u8", content, strides=(1,)
    )
    min_hashes = np.empty(0, np.int64)
    for start in range(0, len(shingles), _CHUNK_BYTES):
        hashes = shingles[start : start + _CHUNK_BYTES]
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ hashes >> 31) * multiplier
        min_hashes = np.union1d(min_hashes, hashes.view(np.int64))[:SKETCH_SIZE].copy()
    return min_hashes
