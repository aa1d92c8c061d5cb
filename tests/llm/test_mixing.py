import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from samplelake.llm import mixing, queries
from tests.helpers import rows_of
from tests.llm.corpora import query_table, document, odd_documents


def reference_targets(sizes, weights, volume, cap):
    targets, budget = dict.fromkeys(sizes, 0), volume * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source for source in uncapped if targets[source] > cap * sizes[source]
            }
        ):
            break
        targets |= {source: cap * sizes[source] for source in over_cap}
        budget, uncapped = budget - sum(map(targets.get, over_cap)), uncapped - over_cap
    return targets


def test_sample_sources_reach_target_sizes(spark, sample_data):
    documents = query_table(
        sample_data, "documents", "SELECT doc_id, source, text FROM documents"
    )
    rows = {row.doc_id: row for row in queries.source_mix(spark, sample_data).collect()}
    by_source = defaultdict(list)
    for doc_id, source, text in documents:
        assert rows[doc_id].size == len(text.encode().split())
        by_source[source].append(rows[doc_id])
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = reference_targets(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5, 2
    )
    for source, group in by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in group
        )

        # Optimality conditions: the size constraint holds, and all uncapped rates share the same exponential tilt.
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=2e-3
        )
        tilts = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(
    like_a_cluster, odd_docs
):
    weights = {"hot": 1, "Z": 50, None: 0.3, "é": 0, "wordless": 2, "absent": 9}
    sizes = Counter()
    for _, text, _, source, _ in odd_documents():
        sizes[source] += len((text or "").encode().split())
    plan = mixing.plan_mix(odd_docs, weights, 0.5, 3).collect()
    assert len(plan) == len(odd_documents())
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes, weights, 0.5, 3)
    )
    assert not any(
        row.copies for row in plan if not row.size or row.source in ("é", "a")
    )

    mixed_df = mixing.mix_documents(odd_docs.repartition(5), weights, 0.5, 3)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(rows_of(mixed_df, "doc_id")) == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_mean_copy_count_matches_sampling_rate(make_table):
    rng = random.Random(6)
    docs_df = make_table(
        "documents", [document(n, "w " * rng.choice([2, 10])) for n in range(4_000)]
    )
    plan_df = mixing.plan_mix(docs_df, {"one": 1}, volume=0.4)
    for _, rate, copies in rows_of(plan_df.groupBy("size").avg("rate", "copies")):
        assert copies == pytest.approx(rate, abs=0.03)


def test_weights_cycle_in_code_point_order_with_null_last(odd_docs):
    expected = {"Z": 3, "a": 1, "hot": 2, "one": 3, "wordless": 1, "é": 2, None: 3}
    assert dict(rows_of(mixing.cycled_weights(odd_docs, (3, 1, 2)))) == expected


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_handles_corpus_without_words(spark, make_corpus, rows):
    assert rows_of(queries.source_mix(spark, make_corpus(documents=rows))) == [
        (1, 0, 0, 0, 0, 0, 0)
    ] * len(rows)
