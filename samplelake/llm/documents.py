"""Shared DataFrame helpers for tokenization, document keys, bounded sampling and connected components."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from samplelake.operators.graph import connected_components
from samplelake.operators.sifting import MAX_WORDS
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize, materialize_with_metric

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = re.compile(rb"\s")


def iter_word_blocks(text: bytes, block_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Yield the ASCII-lowercased words of a text in blocks, to limit memory use on long texts."""
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + block_bytes)
        end = space_match.end() if space_match else len(text)
        yield text[start:end].lower().split()
        start = end


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Return ``doc_id`` and ``variant``, a content hash that distinguishes texts with a duplicate or null id."""
    return [
        doc_id.cast("long").alias("doc_id"),
        xxhash64(text_bytes(text)).alias("variant"),
    ]


def with_document_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add the document key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *document_key(col(id_column), col(text_column)), struct("*").alias("row")
    )


def join_on_document_key(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the document key, using null-safe equality for the id."""
    keys = keys.selectExpr("doc_id AS listed_id", "variant AS listed_variant")
    return df.join(keys, expr("doc_id <=> listed_id AND variant = listed_variant"), how)


def split_by_ids(
    df: DataFrame, ids: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc_id`` is definitely not in ``ids`` and candidates that need an exact join.

    Rows are filtered map-side using a broadcast bitmap of at most ``max_words`` 64-bit words. Adjacent ids share
    a word. If the bitmap is more than half full, it would prune too few rows to justify the second scan, so all
    rows are returned as candidates.
    """
    word_idx = f"pmod(xxhash64(shiftright(doc_id, 6)), {max_words})"
    bit_idx = "int(coalesce(doc_id, 0) & 63)"
    bitmap = ids.groupBy(expr(f"{word_idx} AS word_no")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_idx})) AS word")
    )
    bitmap, n_set_bits = materialize_with_metric(
        bitmap, "coalesce(sum(bit_count(word)), 0)"
    )
    if n_set_bits > 32 * max_words:
        return df.limit(0), df
    is_set = expr(f"{word_idx} = word_no AND getbit(word, {bit_idx}) = 1")
    return df.join(broadcast(bitmap), is_set, "left_anti"), df.join(
        broadcast(bitmap), is_set, "left_semi"
    )


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int, key: str) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` out of ``n_rows`` rows by hashing a unique ``key``."""
    sampled = df.filter(hash_uniform(col(key)) * n_rows <= 1.25 * max_rows + 16)
    return sampled.orderBy(hash_uniform(col(key)), key).limit(max_rows).toArrow()


def hash_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to each ``node``: the minimum ``first_id`` reachable through the edges (``a``, ``b``)."""
    labelled = materialize(nodes.join(connected_components(edges), "node", "left"))
    connected = labelled.filter("component IS NOT NULL")
    component_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    isolated = labelled.filter("component IS NULL").withColumn(
        "component_id", col("first_id")
    )
    return skew_join(connected, component_ids, ["component"], "node").unionByName(
        isolated
    )
