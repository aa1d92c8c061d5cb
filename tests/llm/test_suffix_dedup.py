import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from samplelake.llm import queries, suffix_dedup
from samplelake.llm.arrays import flatten_bytes
from tests.helpers import rows_of
from tests.llm.corpora import query_table, document, odd_documents


def reference_repeated_spans(documents, length):
    """Yield (doc_id, byte length, duplicate spans, retained segments) for each document."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_id_by_window |= {
            text[n : n + length]: doc_id for n in range(len(text) - length + 1)
        }
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if doc_id is not None and min_id_by_window[text[n : n + length]] < doc_id:
                duplicate_mask[n : n + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, [
            text[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        ]


def assert_matches_brute_force(actual, documents, length):
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual.collect()
    ]
    assert Counter(actual) == Counter(
        (*row, b"".join(parts))
        for *row, parts in reference_repeated_spans(documents, length)
    )


def test_sample_documents_match_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            sum(b - a for a, b in spans),
            len(spans),
            hashlib.sha256(b"".join(parts)).hexdigest(),
        )
        for doc_id, size, spans, parts in reference_repeated_spans(
            query_table(sample_data, "documents", "FROM documents"), 50
        )
    ]
    assert rows_of(queries.repeated_passages(spark, sample_data)) == sorted(expected)


def test_edge_cases_match_brute_force_with_split_buckets_and_small_blocks(
    like_a_cluster, odd_docs
):
    assert_matches_brute_force(
        suffix_dedup.find_repeats(odd_docs, hot_runs=20, block_runs=33),
        odd_documents(),
        50,
    )


@pytest.mark.parametrize("length", [1, 13])
def test_repetitive_binary_alphabet_texts_match_brute_force(make_table, length):
    rng = random.Random(3)
    rows = [
        document(n, "".join(rng.choices("a\0", k=rng.randint(0, 90))))
        for n in range(120)
    ]
    repeats_df = suffix_dedup.find_repeats(
        make_table("documents", rows), length, hot_runs=100, block_runs=50
    )
    assert_matches_brute_force(repeats_df, rows, length)


def test_window_repeated_across_documents_is_sorted_once_per_block():
    row = {"variant": 0, "text": b"abc" * 500, "starts": list(range(1_500))}
    batch = pa.RecordBatch.from_pylist([{"doc_id": n, **row} for n in range(20)])
    anchors = np.unique(
        suffix_dedup._split_into_runs(*flatten_bytes(batch["text"]), 50)[3]
    )
    runs = pa.Table.from_batches(
        suffix_dedup._fetch_runs(50, anchors, suffix_dedup.BLOCK_RUNS, [batch])
    )
    assert len(runs["bytes"].drop_null()) == 3


def test_run_boundaries_are_independent_of_preceding_texts():
    text = random.Random(4).randbytes(100_000)
    results = []
    for preceding_text in (b"", b"x" * 777):
        rows, starts, sizes, _ = suffix_dedup._split_into_runs(
            *flatten_bytes(pa.array([preceding_text, text])), 50
        )
        results.append((starts[rows == 1].tolist(), sizes[rows == 1].tolist()))
    assert results[0] == results[1]


def test_repeat_detection_boundary_conditions(make_table):
    text = "".join(map(chr, range(33, 127)))
    texts = [
        text[:50] * 2,
        text[:49],
        text[:25],
        text[25:50],
        f" {text[:50]} ",
        text[:60],
        text[10:60],
    ]
    repeats_df = suffix_dedup.find_repeats(
        make_table("documents", list(map(document, range(7), texts)))
    )
    expected = [texts[0], texts[1], texts[2], texts[3], "  ", text[50:60], ""]
    assert rows_of(repeats_df, "doc_id", "kept") == [
        (n, retained.encode()) for n, retained in enumerate(expected)
    ]


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(make_table):
    rows = [
        *odd_documents(),
        document(700, "é" + "-" * 60 + "é"),
        document(701, "x©" + "-" * 60 + "èx"),
    ]
    docs_df = make_table("documents", rows)
    expected = []
    for (_, text, *_), (doc_id, _, spans, parts) in zip(
        rows, reference_repeated_spans(rows, 50)
    ):
        if (
            retained := "".join(part.decode(errors="ignore") for part in parts)
        ) or not spans:
            expected.append((doc_id, retained if spans else text))
    cleaned_df = suffix_dedup.remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns and (701, "xx") in expected
    assert Counter(rows_of(cleaned_df, "doc_id", "text")) == Counter(expected)


def test_empty_corpus_returns_no_rows(spark, make_corpus):
    assert queries.repeated_passages(spark, make_corpus()).collect() == []
