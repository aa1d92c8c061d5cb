"""Test that indexed similarity searches exactly match brute-force pairwise comparison."""

import random
from collections import defaultdict

import pytest

from samplelake.operators import similarity
from samplelake.operators.skew import TILE_ROWS
from tests import brute_force, odd_rows
from tests.helpers import rows_of, sample, sha256


def generate_candidate_hashes(rng):
    """Generate near-duplicates of one hash, exact duplicates, and unrelated hashes sharing only a 7-gram with them."""
    fine, coarse = ("".join(rng.choices(brute_force.ALPHABET, k=n)) for n in (50, 25))
    near_duplicates = [
        f"96:{fine[:offset]}+{fine[offset + 1 :]}:{coarse}"
        for offset in range(0, 50, 2)
    ]
    unrelated = [
        f"96:{''.join(rng.choices(brute_force.ALPHABET, k=30))}{fine[20:27]}:"
        for _ in range(8)
    ]
    return (
        near_duplicates
        + near_duplicates[:1] * 12
        + unrelated
        + [digest[:5] + digest[6:] for digest in unrelated]
    )


@pytest.fixture(params=["whole", "tiled"])
def tile_rows(request):
    if request.param == "whole":
        return TILE_ROWS
    request.getfixturevalue("like_a_cluster")
    return 6


@pytest.fixture(scope="module")
def catalog():
    """Map each sample ID to its timestamp and fuzzy hash. Timestamps have ties and are independent of ID order."""
    rng = random.Random(6)
    hashes = odd_rows.generate_related_hashes(rng, 250) + generate_candidate_hashes(rng)
    return {
        id: (rng.randrange(40), digest)
        for id, digest in zip(rng.sample(range(1_000), len(hashes)), hashes)
    }


@pytest.fixture(scope="module")
def scores(catalog):
    return brute_force.compute_similarity_scores(
        {id: digest for id, (_, digest) in catalog.items()}
    )


@pytest.fixture
def usable(catalog):
    return {
        id: added
        for id, (added, digest) in catalog.items()
        if brute_force.parse_fuzzy_hash(digest)
    }


@pytest.fixture
def samples(make_archive, catalog):
    rows = [
        sample(id, added=added, ssdeep=digest)
        for id, (added, digest) in catalog.items()
    ]
    return make_archive(samples=rows).read("samples")


def test_similar_pairs(samples, scores, tile_rows):
    expected = sorted((*pair, score) for pair, score in scores.items())
    assert rows_of(similarity.similar_pairs(samples, tile_rows)) == expected


def test_cluster_families(samples, scores, usable, tile_rows):
    family_by_id = brute_force.connected_components(
        usable, [pair for pair, score in scores.items() if score >= 70]
    )
    timestamps = defaultdict(list)
    for id, family in family_by_id.items():
        timestamps[family].append(usable[id])
    expected = sorted(
        (id, family, len(timestamps[family]), min(timestamps[family]))
        for id, family in family_by_id.items()
    )
    assert (
        rows_of(similarity.cluster_families(samples, tile_rows=tile_rows)) == expected
    )


def test_build_lineage(samples, scores, usable, tile_rows):
    expected = {}
    for id in sorted(usable, key=lambda id: (usable[id], id)):
        parent_scores = {
            other_id: scores.get((min(id, other_id), max(id, other_id)), 0)
            for other_id in expected
        }
        if any(parent_scores.values()):
            parent = max(parent_scores, key=parent_scores.get)
            *_, root, depth = expected[parent]
            expected[id] = (id, parent, parent_scores[parent], root, depth + 1)
        else:
            expected[id] = (id, None, None, id, 0)
    assert rows_of(similarity.build_lineage(samples, tile_rows)) == sorted(
        expected.values()
    )


def test_best_matches_of_unknown_submissions(make_archive, tile_rows):
    rng = random.Random(8)
    original = rng.randbytes(2_000)
    insertions = {
        offset: rng.randbytes(rng.choice([1, 300, 1_500]))
        for offset in range(0, 2_000, 70)
    }
    variants = [
        original[:offset] + inserted + original[offset:]
        for offset, inserted in insertions.items()
    ]
    stored = {
        sha256(content): content
        for content in [*variants[::2], bytes(9), bytes(10), b""]
    }
    stored |= {"a copy": variants[0], "unreadable": None}
    submitted = [*variants, *variants[:4], bytes(11), b"alone", b"", None]
    submissions = [(seq, content, None, 0) for seq, content in enumerate(submitted)]
    archive = make_archive(
        blobs=list(stored.items()), submissions=submissions + submissions[:3]
    )

    def compute_parsed_hash(content):
        return brute_force.parse_fuzzy_hash(brute_force.fuzzy_hash(content))

    hashes = {
        name: compute_parsed_hash(content)
        for name, content in sorted(stored.items())
        if content
    }
    expected = []
    for content in {
        content for content in submitted if content and sha256(content) not in stored
    }:
        query_hash = compute_parsed_hash(content)
        match_scores = {
            name: score
            for name, blob_hash in hashes.items()
            if (score := brute_force.score(query_hash, blob_hash))
        }
        best_match = max(match_scores, key=match_scores.get, default=None)
        expected.append(
            (
                sha256(content),
                best_match,
                match_scores.get(best_match, 0),
                len(match_scores),
            )
        )
    matches = similarity.match_submissions(
        archive.read("submissions"), archive.read("blobs"), tile_rows
    )
    assert rows_of(matches) == sorted(expected)
