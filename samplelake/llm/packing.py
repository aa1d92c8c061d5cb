"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a fixed number of windows open, places each document in the window with the tightest fit, and emits
the fullest window when none fits (Csirik and Johnson, "Bounded space on-line bin packing: best is better than first",
2001). Texts are tokenized and packed within their input partition. Only the windows still open at the end of a task
are shuffled: they are repacked in groups of bounded size, level by level, until one group remains.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from samplelake.llm.arrays import slice_text_batches
from samplelake.llm.documents import text_bytes
from samplelake.llm.tokens import ID_TYPE, Encoder
from samplelake.session import session_settings
from samplelake.sources.scratch import materialize_with_metric

# Number of packers whose open windows are merged by one task.
FAN_IN = 16

# A sequence id stores the packer id in its high bits and a per-packer counter in this many low bits.
_COUNTER_BITS = 32

# Half the bytes in token ids are zeros, which the default codec compresses poorly.
_COMPACT_IDS = {"spark.sql.parquet.compression.codec": "zstd"}

_BATCH_PIECES = 2048
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)
_PIECES_SCHEMA = ", ".join(
    [*(f"{name} BIGINT" for name in _NUMERIC_COLUMNS), "ids BINARY", "is_open BOOLEAN"]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


class Window(NamedTuple):
    """A sequence and its remaining token capacity (``room``). Open windows still need to be repacked."""

    room: int
    pieces: list[Piece]
    is_open: bool = False


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    separator_id: int = 0,
    n_open: int = 64,
    max_padding: int | None = 4,
    special_strings_are_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A document is encoded as its token ids followed by ``separator_id``, and each token belongs to exactly one piece.
    Null text is treated as empty and produces only a separator. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored. Which pieces share a sequence depends on input partitioning; the
    result is materialized, so it does not change when an executor is lost.

    Args:
        vocabulary: The tokenizer JSON, see ``tokens.read_vocabulary``.
        n_open: Number of windows each task keeps open.
        max_padding: A window with more free space than this is filled with the start of the next document before it
            is emitted, so at most one sequence can exceed it. If None, only documents longer than ``capacity`` are
            split.
        special_strings_are_text: Encode special token strings as ordinary text instead of as special tokens.

    Returns:
        ``doc_id``, ``doc_tokens``, the piece's ``start`` and ``length`` in the document, its ``sequence_id`` and
        ``offset`` in the sequence, and its ``ids`` as little-endian uint32 values. Sequence ids are not consecutive.
    """
    if min(capacity, n_open, fan_in - 1) < 1:
        raise ValueError("capacity and n_open must be positive, and fan_in at least 2")
    pack = partial(best_fit, capacity=capacity, n_open=n_open, max_padding=max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            encoder = Encoder(vocabulary, special_strings_are_text)
            documents = _tokenize_documents(
                chain([first_batch], batches), encoder, separator_id
            )
            yield from _to_piece_batches(
                pack(documents), TaskContext.get().partitionId()
            )

    text = text_bytes(make_valid_utf8(text_column))
    texts = docs.select(col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    packed = texts.mapInArrow(pack_partition, _PIECES_SCHEMA)
    min_packer_id = 0
    finished = []
    packer_id = f"shiftright(sequence_id, {_COUNTER_BITS})"
    while True:
        with session_settings(docs.sparkSession, _COMPACT_IDS):
            packed, max_packer_id = materialize_with_metric(
                packed, f"if(bool_or(is_open), max({packer_id}), NULL)"
            )
        finished.append(packed.filter("NOT is_open").drop("is_open"))
        if max_packer_id is None:
            return reduce(DataFrame.union, finished)
        merge_group_id = expr(
            f"({packer_id} - {min_packer_id}) div {fan_in} + {max_packer_id + 1}"
        )
        merge = partial(
            _repack_open_windows, pack, max_packer_id - min_packer_id < fan_in
        )
        groups = (
            packed.filter("is_open")
            .withColumn("merger", merge_group_id)
            .groupBy("merger")
        )
        packed = groups.applyInArrow(lambda leftovers: merge(leftovers), _PIECES_SCHEMA)
        min_packer_id = max_packer_id + 1


def padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id``, with ``n_tokens``, ``offsets``, ``doc_ids`` and ``ids``.

    ``ids`` is padded to ``capacity``, unless the number of tokens is a power of two.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    pad_length = f"if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens)"
    return (
        pieces.groupBy("sequence_id")
        .agg(expr("sum(length) AS n_tokens"), expr(f"{parts} AS parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
            f"unhex(array_join(transform(parts.ids, ids -> hex(ids)), '') || repeat('{pad_hex}', int({pad_length}))) AS ids",
        )
    )


def best_fit(
    pieces: Iterable[Piece], capacity: int, n_open: int, max_padding: int | None
) -> Iterator[Window]:
    """Pack pieces by best fit in input order. Windows still underfilled at the end are yielded last, marked open."""
    windows, by_free_space = [], itemgetter(0)
    for piece in pieces:
        while length := len(piece.ids):
            best_index = bisect_left(windows, length, key=by_free_space)
            if best_index < len(windows):
                free_space, window_pieces = windows.pop(best_index)
            elif len(windows) < n_open or length >= capacity:
                free_space, window_pieces = capacity, []
            else:
                free_space, window_pieces = windows.pop(0)
                if max_padding is None or free_space <= max_padding:
                    yield Window(free_space, window_pieces)
                    continue
            window_pieces.append(piece._replace(ids=piece.ids[:free_space]))
            piece = piece._replace(
                start=piece.start + free_space, ids=piece.ids[free_space:]
            )
            if free_space > length:
                insort(windows, (free_space - length, window_pieces), key=by_free_space)
            else:
                yield Window(0, window_pieces)
    for free_space, window_pieces in windows:
        yield Window(free_space, window_pieces, is_open=free_space > (max_padding or 0))


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, separator_id: int
) -> Iterator[Piece]:
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        boundaries = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), boundaries, boundaries[1:]
        ):
            yield Piece(doc_id, end - start, 0, ids[start:end].copy())


def _repack_open_windows(pack: partial, is_last: bool, leftovers: pa.Table) -> pa.Table:
    """Repack pieces from open windows, longest first. The final merge combines and closes any that remain open."""
    sorted_pieces = leftovers.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    columns = (sorted_pieces[name].to_pylist() for name in Piece._fields)
    windows = list(
        pack(
            Piece(*metadata, np.frombuffer(ids, ID_TYPE))
            for *metadata, ids in zip(*columns)
        )
    )
    if is_last:
        repacked = pack(
            (piece for window in windows if window.is_open for piece in window.pieces),
            n_open=1,
        )
        windows = [window for window in windows if not window.is_open] + [
            Window(free_space, pieces) for free_space, pieces, _ in repacked
        ]
    return pa.Table.from_batches(
        _to_piece_batches(windows, leftovers["merger"][0].as_py()), _PIECES_ARROW_SCHEMA
    )


def _to_piece_batches(
    windows: Iterable[Window], packer_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, window in enumerate(windows, packer_id << _COUNTER_BITS):
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes(), window.is_open
                offset += len(ids)

    rows = iter_rows()
    while batch := list(islice(rows, _BATCH_PIECES)):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_PIECES_ARROW_SCHEMA)
