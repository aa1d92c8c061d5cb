"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Fingerprints are computed map-side and deduplicated before the search, so a group of exact duplicates adds only one
point to the vantage-point trees, regardless of its size.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from samplelake.llm.documents import (
    document_key,
    with_document_key,
    assign_component_ids,
    join_on_document_key,
    split_by_ids,
    text_bytes,
    iter_word_blocks,
)
from samplelake.llm.vantage_trees import find_close_pairs
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize, materialize_with_metric

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including duplicates.
    Shingles are ASCII-lowercased words joined by spaces. A text with fewer than ``shingle_words`` words is treated
    as a single shingle. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text_bytes(text))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in iter_word_blocks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + block
        shingles = list(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
        bit_counts = bit_counts + _count_set_bits(shingles)
        n_shingles = n_shingles + len(shingles)
    if words and not n_shingles:
        bit_counts = _count_set_bits([b" ".join(words)])
        n_shingles = 1
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _count_set_bits(shingles: list[bytes]) -> np.ndarray:
    """For each bit position, count the shingle hashes that have that bit set."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )
    return (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The search is exact. Texts with
    no words are duplicates of each other. Duplicate rows are preserved. Rows with a null id are clustered normally,
    and ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    clusters = _assign_clusters(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the lowest-id row, with all its columns.

    Null ids sort last. Ties between rows with the same id are broken deterministically by row content.
    """
    clusters = materialize(
        _assign_clusters(docs, shingle_words, max_distance, id_column, text_column)
    )
    representatives = (
        clusters.filter("doc_id <=> component_id")
        .groupBy(coalesce("component", "fingerprint").alias("class"), "doc_id")
        .agg(expr("min(variant) AS variant"), expr("count(*) > 1 AS is_tied"))
    )
    representatives, n_tied = materialize_with_metric(
        representatives.drop("class"), "count_if(is_tied)"
    )
    duplicate_ids = clusters.filter("NOT (doc_id <=> component_id)").select("doc_id")
    tied_ids = representatives.filter("is_tied").select("doc_id")
    unaffected, candidates = split_by_ids(
        with_document_key(docs, id_column, text_column), duplicate_ids.union(tied_ids)
    )
    deduplicated = join_on_document_key(candidates, representatives, "left_semi")
    if n_tied:
        row_number_expr = "row_number() OVER (PARTITION BY doc_id, variant ORDER BY xxhash64(string(row)))"
        deduplicated = deduplicated.withColumn("place", expr(row_number_expr)).filter(
            "place = 1"
        )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")


def _assign_clusters(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    key = document_key(col(id_column), col(text_column))
    fingerprinted = materialize(
        docs.select(*key, fingerprint(text_column, shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_close_pairs(distinct_fingerprints, max_distance, spanning=True)
    clusters = assign_component_ids(
        distinct_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    return skew_join(
        fingerprinted,
        clusters.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "doc_id, variant",
    )
