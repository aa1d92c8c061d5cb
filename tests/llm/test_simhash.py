import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from samplelake.llm import queries, simhash, vantage_trees
from tests.brute_force import connected_components
from tests.helpers import in_order, rows_of
from tests.llm.corpora import query_table, odd_documents


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * hash_bits[bit::64].count("1") > len(shingles)] for bit in range(64)
        ),
        2,
    )


def reference_duplicate_classes(documents):
    """Return (doc_id, fingerprint, minimum doc_id in the cluster, cluster label) for each document."""
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in documents
    ]
    values = {value for _, value in fingerprints}
    labels = connected_components(
        values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    )
    min_ids = {
        labels[value]: doc_id
        for doc_id, value in in_order(fingerprints)[::-1]
        if doc_id is not None
    }
    return [
        (doc_id, value, min_ids.get(labels[value]), labels[value])
        for doc_id, value in fingerprints
    ]


def test_sample_documents_match_brute_force(spark, sample_data):
    expected = reference_duplicate_classes(
        query_table(sample_data, "documents", "FROM documents")
    )
    expected = sorted(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id, _ in expected
    )
    assert rows_of(queries.simhash_classes(spark, sample_data)) == expected


def test_edge_cases_match_brute_force(like_a_cluster, odd_docs):
    actual = [
        (id, value % 2**64, min_id)
        for id, value, min_id in rows_of(simhash.cluster_near_duplicates(odd_docs))
    ]
    assert Counter(actual) == Counter(
        row[:3] for row in reference_duplicate_classes(odd_documents())
    )


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    representatives = {
        label: (min_id,)
        for *_, min_id, label in reference_duplicate_classes(odd_documents())
    }
    assert deduped_df.columns == odd_docs.columns
    assert rows_of(deduped_df, "doc_id") == in_order(representatives.values())


@pytest.mark.parametrize("max_distance", [3, 6])
def test_finds_each_close_pair_exactly_once_across_shards(spark, max_distance):
    """Cover a long chain, a dense cluster of fingerprints sharing their high bits, and isolated pairs."""
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(1_200)]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for value in values
    ]
    for _ in range(600):
        values.append(values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    points = np.unique(
        np.array(values + [values[0] ^ n for n in range(400)], np.uint64)
    ).view(np.int64)
    a, b = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )

    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], "fingerprint BIGINT"
    )
    pairs = rows_of(
        vantage_trees.find_close_pairs(fingerprints_df, max_distance, shard_rows=300)
    )
    assert sorted(map(sorted, pairs)) == sorted(
        [x, y] for x, y in zip(points[a].tolist(), points[b].tolist()) if x < y
    )


def test_empty_corpus_returns_no_rows(spark, make_corpus):
    assert queries.simhash_classes(spark, make_corpus()).collect() == []
