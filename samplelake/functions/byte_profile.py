"""Statistics of a file's byte histogram."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Tab, line feed, carriage return and the printable ASCII characters.
PRINTABLE_BYTES = [9, 10, 13, *range(32, 127)]

_PROFILE_SCHEMA = "n_distinct INT, entropy DOUBLE, printable_share DOUBLE, zero_share DOUBLE, high_share DOUBLE"

# np.bincount upcasts each byte to 64 bits, so process large files in chunks to limit memory use.
_CHUNK_BYTES = 1 << 20


def byte_profile(content: str) -> Column:
    """Return a struct of byte statistics computed over an entire non-empty binary value.

    The struct contains the number of distinct byte values, their entropy in bits, and the fractions of bytes
    that are printable, zero, and 128 or above.
    """
    return arrow_udf(profile_contents, _PROFILE_SCHEMA)(expr(content))


def profile_contents(contents: pa.Array) -> pa.Array:
    """Compute byte statistics for a batch of files."""
    counts = np.zeros((len(contents), 256))
    for histogram, content in zip(counts, contents.to_pylist()):
        data = np.frombuffer(content or b"", np.uint8)
        for start in range(0, len(data), _CHUNK_BYTES):
            histogram += np.bincount(data[start : start + _CHUNK_BYTES], minlength=256)
    sizes = np.maximum(counts.sum(axis=1), 1)
    self_information = np.log2(sizes[:, None] / np.maximum(counts, 1))
    fields = {
        "n_distinct": np.count_nonzero(counts, axis=1).astype(np.int32),
        "entropy": (counts * self_information).sum(axis=1) / sizes,
        "printable_share": counts[:, PRINTABLE_BYTES].sum(axis=1) / sizes,
        "zero_share": counts[:, 0] / sizes,
        "high_share": counts[:, 128:].sum(axis=1) / sizes,
    }
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
