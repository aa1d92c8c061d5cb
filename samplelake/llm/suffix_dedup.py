"""Remove passages duplicated from earlier documents, using a depth-limited radix sort of all suffixes.

Two suffixes start with the same window if and only if they are still in the same group after sorting to the window
length, so no bytes beyond that depth are compared (unlike Lee et al., "Deduplicating training data makes language
models better", 2022, who sort whole suffixes). The sort starts at the most significant digit and prunes groups that
no longer span multiple documents.

1. The first digit is the window's *anchor*, the minimum hash of its short substrings (Schleimer et al.,
   "Winnowing", 2003). Equal windows have equal anchors, and adjacent suffixes usually share an anchor, so this pass
   shuffles one narrow row per *run* of about 16 suffixes, and no text.
2. Bytes are fetched for runs whose bucket spans multiple documents. Hot anchor buckets are split by a second digit,
   a hash of the whole window.
3. Each task sorts its buckets by the raw window bytes, five or more per pass.

Hashes are only used for bucketing. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    octet_length,
    struct,
    when,
)

from samplelake.llm.arrays import (
    chunks,
    unflatten_bytes,
    expand_counts,
    flatten_bytes,
    flatten_lists,
    isin_sorted,
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
)
from samplelake.llm.documents import text_bytes
from samplelake.session import session_settings
from samplelake.sources.scratch import materialize
from samplelake.sources.tasks import blocks

# Buckets with more runs than this are hot. Only the largest hot buckets are split; the rest are sorted unsplit.
HOT_RUNS = 2048
_MAX_HOT_ANCHORS = 1 << 18

# Maximum number of suffixes per run, and approximate maximum number of runs a task sorts at a time.
_MAX_RUN_SUFFIXES = 64
BLOCK_RUNS = 16_384

# Number of suffixes per chunk when computing anchors, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15

# Runs that share an anchor within one slice of a task's input are pre-aggregated above this count.
_LOCAL_HOT_RUNS = 16

# Clean up each pass's shuffle files as soon as its result is written. Overlapping runs compress well with Zstandard.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_SPANS_SCHEMA = "doc_id BIGINT, variant INT, start BIGINT, end BIGINT"


def find_repeats(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    hot_runs: int = HOT_RUNS,
    block_runs: int = BLOCK_RUNS,
) -> DataFrame:
    """Return each row's ``doc_id``, text size ``n_bytes``, duplicate ``spans`` and remaining ``kept`` bytes.

    A byte is a duplicate if it lies in a window of ``length`` UTF-8 bytes that also occurs in a document with a lower
    id. Windows are matched against the original input and never cross documents. Spans are maximal, sorted, half-open
    ranges from ``start`` to ``end``. A span boundary may split a character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and each gets its
    own result. Rows with a null id are excluded from matching and keep all their bytes. Other columns are ignored.
    """
    annotated = _with_spans(
        docs.select(id_column, text_column),
        length,
        id_column,
        text_column,
        hot_runs,
        block_runs,
    )
    text = text_bytes(col("row")[text_column])
    return annotated.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(_remove_spans(text, whole_characters=False), text).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's text, preserving all columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. Documents whose entire text is
    removed are dropped. Null and empty texts are left unchanged.
    """
    text = col("row")[text_column]
    annotated = _with_spans(docs, length, id_column, text_column, HOT_RUNS, BLOCK_RUNS)
    deduplicated = annotated.withColumn(
        "rest", _remove_spans(text_bytes(text), whole_characters=True).cast("string")
    )
    updated_row = col("row").withField(f"`{text_column}`", coalesce("rest", text))
    return (
        deduplicated.filter("rest IS NULL OR rest <> ''")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame,
    length: int,
    id_column: str,
    text_column: str,
    hot_runs: int,
    block_runs: int,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``doc_id`` and duplicate ``spans`` (null if there are none)."""
    if length < 1:
        raise ValueError("length must be positive")
    text = text_bytes(text_column)
    key = [col(id_column).cast("long").alias("doc_id"), F.hash(text).alias("variant")]
    texts = docs.select(*key, text.alias("text")).filter("doc_id IS NOT NULL")
    with session_settings(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        shared_runs = materialize(
            _find_shared_runs(texts.drop("variant"), length, hot_runs)
        )
        fetch = partial(
            _fetch_runs, length, _collect_hot_anchors(shared_runs), block_runs
        )
        schema = f"{_SPANS_SCHEMA}, origin BIGINT, bucket INT, bytes BINARY"
        runs = materialize(
            texts.join(shared_runs.drop("hot"), "doc_id").mapInArrow(fetch, schema)
        )
        partial_spans = (
            runs.filter("end IS NULL")
            .drop("end", "origin")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id")
            .mapInArrow(partial(_sort_buckets, length, block_runs), _SPANS_SCHEMA)
            .unionByName(
                runs.filter("end IS NOT NULL").drop("bucket", "bytes"),
                allowMissingColumns=True,
            )
        )
        spans = materialize(_merge_spans(partial_spans))
    return docs.select(*key, struct("*").alias("row")).join(
        spans, ["doc_id", "variant"], "left"
    )


def _find_shared_runs(texts: DataFrame, length: int, hot_runs: int) -> DataFrame:
    """First pass: return each id's ``hot`` buckets and the ``starts`` of its runs in multi-document buckets."""
    return (
        texts.mapInArrow(
            partial(_list_runs, length),
            "doc_id BIGINT, start BIGINT, anchor BIGINT, weight BIGINT",
        )
        .selectExpr("*", "sum(weight) OVER (PARTITION BY anchor) AS total")
        .filter("total > 1")
        .groupBy("doc_id")
        .agg(
            expr("collect_set(int(start)) AS starts"),
            expr(
                f"collect_set(struct(total, anchor)) FILTER (WHERE total > {hot_runs}) AS hot"
            ),
        )
    )


def _collect_hot_anchors(shared_runs: DataFrame) -> np.ndarray:
    top_anchors = (
        shared_runs.selectExpr("inline(hot)")
        .distinct()
        .orderBy(desc("total"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(top_anchors.toArrow()["anchor"].to_numpy())


def _merge_spans(partial_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into maximal ``spans``.

    A span with an ``origin`` is included only if a confirmed duplicate span starts at that offset.
    """
    is_duplicate = "bool_or(origin IS NULL) OVER (PARTITION BY doc_id, variant, coalesce(origin, start))"
    window_prefix = "PARTITION BY doc_id, variant ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        partial_spans.repartition("doc_id", "variant")
        .withColumn("is_repeat", expr(is_duplicate))
        .filter("is_repeat")
        .selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS follows_gap"
        )
        .selectExpr(
            "*", f"count_if(follows_gap) OVER ({window_prefix} CURRENT ROW) AS span"
        )
        .groupBy("doc_id", "variant", "span")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
        .groupBy("doc_id", "variant")
        .agg(expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )


def _remove_spans(text: Column, whole_characters: bool) -> Column:
    """Return the bytes outside ``spans``, or null if there are no spans. Texts without spans are not sent to Python."""

    def strip_spans(data: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        parts = (
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans)
        return pa.array(
            [
                (
                    strip_spans(doc.as_py(), doc_spans.as_py())
                    if doc_spans.is_valid
                    else None
                )
                for doc, doc_spans in rows
            ],
            texts.type,
        )

    return strip_spans_udf.asNondeterministic()(
        when(col("spans").isNotNull(), text), "spans"
    )


def _list_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of all texts, with weights that sum to more than 1 for anchors shared by multiple documents.

    For a locally hot anchor, the first run is weighted with the full count. The remaining runs are salted and
    weighted to exceed the threshold on their own.
    """
    for batch in slice_text_batches(batches):
        rows, starts, _, anchors = _split_into_runs(
            *flatten_bytes(batch["text"]), length
        )
        order = np.argsort(anchors, kind="stable")
        weights = np.zeros(len(rows), np.int64)
        weights[order[run_starts(anchors[order], rows[order])]] = 1
        group_starts = run_starts(anchors[order])
        counts = np.diff(group_starts, append=len(rows))
        group_starts = group_starts[counts > _LOCAL_HOT_RUNS]
        counts = counts[counts > _LOCAL_HOT_RUNS]
        group_idx, offset_in_group = expand_counts(counts - 1)
        salted_idx = order[group_starts[group_idx] + 1 + offset_in_group]
        weights[order[group_starts]], weights[salted_idx] = counts, 2
        anchors[salted_idx] ^= salted_idx
        ids = batch["doc_id"].take(rows)
        yield pa.record_batch(
            {"doc_id": ids, "start": starts, "anchor": anchors, "weight": weights}
        )


def _split_into_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group suffixes with a full window into runs. Return each run's row index, offset in the text, size and anchor."""
    words = _words(data)
    n_windows = max(0, len(data) - length + 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        chunk_anchors = _compute_anchors(
            words[chunk_start:], min(_CHUNK_SIZE, n_windows - chunk_start), length
        )
        text_starts = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(chunk_anchors)]
                    )
                )
            ]
            - chunk_start
        )
        boundaries = np.sort(np.concatenate([run_starts(chunk_anchors), text_starts]))
        starts.append(boundaries + chunk_start)
        anchors.append(chunk_anchors[boundaries])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(offsets, starts, "right") - 1
    # Merge runs across chunks so that their start offsets depend only on their own text.
    boundaries = run_starts(rows, anchors)
    rows = rows[boundaries]
    starts = starts[boundaries]
    anchors = anchors[boundaries]
    ends = np.minimum(np.append(starts, n_windows)[1:], offsets[rows + 1] - length + 1)
    run_idx, split_idx = expand_counts(
        -(-np.maximum(ends - starts, 0) // _MAX_RUN_SUFFIXES)
    )
    starts = starts[run_idx] + split_idx * _MAX_RUN_SUFFIXES
    return (
        rows[run_idx],
        starts - offsets[rows[run_idx]],
        np.minimum(ends[run_idx] - starts, _MAX_RUN_SUFFIXES),
        anchors[run_idx],
    )


def _compute_anchors(words: np.ndarray, n_windows: int, length: int) -> np.ndarray:
    """Return 48-bit anchors for the first ``n_windows`` windows. The sliding minimum doubles its width each step."""
    gram_size = max(1, length * 2 // 5)
    n_grams = length - gram_size + 1
    min_hashes = _hash_windows(words, slice(n_windows + n_grams - 1), gram_size)
    width = 1
    while width < n_grams:
        step = min(width, n_grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes & (2**48 - 1)


def _words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def _hash_windows(
    words: np.ndarray, positions: np.ndarray | slice, n_bytes: int
) -> np.ndarray:
    """Hash the ``n_bytes`` bytes at each position. The multiplier is 2**64 divided by the golden ratio."""
    hashes = np.uint64(1)
    for offset in range(0, n_bytes, 8):
        word = words[offset:][positions] & np.uint64(
            256 ** min(8, n_bytes - offset) - 1
        )
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _location_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> dict:
    return {
        "doc_id": batch["doc_id"].take(rows),
        "variant": batch["variant"].take(rows),
        "start": starts,
    }


def _fetch_runs(
    length: int, hot: np.ndarray, block_runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shared runs with their ``bytes``. Recomputing sizes and anchors is cheaper than shuffling them."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, sizes, anchors = _split_into_runs(data, offsets, length)
        positions, (shared_rows, shared_starts) = offsets[rows] + starts, flatten_lists(
            batch["starts"]
        )
        is_shared = np.isin(
            positions, offsets[shared_rows] + shared_starts, kind="table"
        )
        is_hot = isin_sorted(anchors, hot)

        def fetch_block(block: np.ndarray) -> pa.RecordBatch:
            content = {
                "bucket": anchors[block],
                "bytes": _gather_bytes(
                    data, positions[block], sizes[block] + length - 1
                ),
            }
            return pa.record_batch(
                _location_columns(batch, rows[block], starts[block]) | content
            )

        for block in chunks(np.flatnonzero(is_shared & ~is_hot), block_runs):
            yield _combine_duplicate_runs(fetch_block(block))
        for block in chunks(np.flatnonzero(is_shared & is_hot), block_runs):
            runs = _combine_duplicate_runs(fetch_block(block))
            yield runs.filter(runs["end"].is_valid())
            for unresolved_runs in chunks(
                runs.filter(runs["end"].is_null()), block_runs // 16
            ):
                yield _combine_duplicate_runs(
                    _explode_suffixes(unresolved_runs, length), are_single=True
                )


def _gather_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(sizes)
    return unflatten_bytes(
        data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets
    )


def _explode_suffixes(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Explode runs into one run per suffix, bucketed by the hash of the whole window."""
    data, offsets = flatten_bytes(runs["bytes"])
    run_idx, offset_in_run = expand_counts(np.diff(offsets) - length + 1)
    starts = runs["start"].to_numpy()[run_idx] + offset_in_run
    positions = offsets[run_idx] + offset_in_run
    windows = _gather_bytes(data, positions, np.full(len(run_idx), length))
    buckets = _hash_windows(_words(data), positions, length)
    return pa.record_batch(
        _location_columns(runs, run_idx, starts) | {"bucket": buckets, "bytes": windows}
    )


def _combine_duplicate_runs(
    runs: pa.RecordBatch, are_single: bool = False
) -> pa.RecordBatch:
    """Combine duplicate runs before the shuffle. Resolved runs get an ``end`` instead of a bucket and bytes.

    A run is resolved, and skips the sort, if it also occurs in an earlier document, or if it is a single window that
    also occurs at ``origin`` in the same document. In the latter case it inherits that window's duplicate status.
    """
    codes, canonical_idx = _factorize_runs(runs)
    ids, variants, starts = (
        runs[name].to_numpy() for name in ("doc_id", "variant", "start")
    )
    first_idx = canonical_idx[codes]
    sizes = pc.binary_length(runs["bytes"]).to_numpy()
    is_intra_doc_duplicate = (
        are_single
        & (ids == ids[first_idx])
        & (variants == variants[first_idx])
        & (first_idx != np.arange(len(ids)))
    )
    is_resolved = (ids > ids[first_idx]) | is_intra_doc_duplicate
    return (
        runs.drop_columns(["bucket", "bytes"])
        .append_column("end", pa.array(starts + sizes, mask=~is_resolved))
        .append_column(
            "origin", pa.array(starts[first_idx], mask=~is_intra_doc_duplicate)
        )
        .append_column(
            "bucket",
            pa.array(runs["bucket"].to_numpy().astype(np.int32), mask=is_resolved),
        )
        .append_column("bytes", pc.if_else(is_resolved, None, runs["bytes"]))
    )


def _factorize_runs(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode runs by content. Return each run's code and the index of the lowest-id run for each code."""
    codes = runs["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort([runs["doc_id"].to_numpy(), codes])
    return codes, order[run_starts(codes[order])]


def _sort_buckets(
    length: int, block_runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in the input runs, which must be sorted by bucket and document.

    If a bucket continues into the next block, only its distinct runs are carried over, so duplicates add no memory.
    """
    carryover = []
    for block in blocks(batches, block_runs):
        runs = pa.concat_batches([*carryover, *block.to_batches()])
        codes, canonical_idx = _factorize_runs(runs)
        distinct_runs = runs.take(canonical_idx)
        yield _find_repeated_spans(runs, codes, distinct_runs, length)
        carryover = [
            distinct_runs.filter(pc.equal(distinct_runs["bucket"], runs["bucket"][-1]))
        ]


def _find_repeated_spans(
    runs: pa.RecordBatch, codes: np.ndarray, distinct_runs: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Sort the suffixes of the distinct runs and return the spans whose windows occur in an earlier document."""
    data, offsets = flatten_bytes(distinct_runs["bytes"])
    sizes = np.diff(offsets) - length + 1
    run_idx, offset_in_run = expand_counts(sizes)
    _, buckets = np.unique(distinct_runs["bucket"].to_numpy(), return_inverse=True)
    min_doc_ids = earliest_owners(
        data,
        offsets[run_idx] + offset_in_run,
        buckets[run_idx],
        distinct_runs["doc_id"].to_numpy()[run_idx],
        length,
    )

    run_idx, offset_in_run = expand_counts(sizes[codes])
    is_duplicate = (
        min_doc_ids[lengths_to_offsets(sizes)[codes][run_idx] + offset_in_run]
        < runs["doc_id"].to_numpy()[run_idx]
    )
    boundaries = np.append(run_starts(run_idx, is_duplicate), len(run_idx))
    first_idx = boundaries[:-1][is_duplicate[boundaries[:-1]]]
    last_idx = boundaries[1:][is_duplicate[boundaries[:-1]]] - 1
    starts = runs["start"].to_numpy()[run_idx[first_idx]]
    return pa.record_batch(
        _location_columns(runs, run_idx[first_idx], starts + offset_in_run[first_idx])
        | {"end": starts + offset_in_run[last_idx] + length}
    )


def earliest_owners(
    data: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """For each suffix of ``data``, return the lowest document id in its bucket with the same ``depth``-byte prefix.

    This implements the radix sort. Each pass sorts suffixes by group and next digit, where a digit is as many bytes
    as fit in 64 bits alongside the group number. Only groups that span multiple documents continue to the next pass.
    """
    words, min_doc_ids = _words(data), doc_ids.copy()
    active = np.arange(len(suffixes))
    keys = buckets.astype(np.uint64)
    sorted_depth = 0
    while len(active):
        order = np.argsort(keys)
        active = active[order]
        group_starts = run_starts(keys[order])
        groups = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(active))
        )
        group_min_ids = np.minimum.reduceat(doc_ids[active], group_starts)
        if sorted_depth == depth:
            min_doc_ids[active] = group_min_ids[groups]
            break
        is_shared = (
            group_min_ids < np.maximum.reduceat(doc_ids[active], group_starts)
        )[groups]
        active = active[is_shared]
        width = min((64 - len(group_starts).bit_length()) // 8, depth - sorted_depth)
        digits = words[suffixes[active] + sorted_depth].byteswap() >> (64 - 8 * width)
        keys = groups[is_shared].astype(np.uint64) << (8 * width) | digits
        sorted_depth = sorted_depth + width
    return min_doc_ids
