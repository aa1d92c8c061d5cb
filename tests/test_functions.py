import json
import random
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from samplelake.functions import fuzzy
from samplelake.functions.digests import hash_in_key, object_key
from samplelake.functions.filetypes import file_type
from samplelake.functions.text import ascii_json_string, ascii_lower, host_of
from samplelake.queries import contents
from tests import brute_force, odd_rows
from tests.helpers import run_query, rows_of, sha256

# Random bytes, repeated patterns and trailing zeros together cover every chunk boundary rule.
FILES = st.lists(
    st.one_of(
        st.binary(max_size=400),
        st.builds(bytes.__mul__, st.binary(max_size=9), st.integers(0, 200)),
    ),
    max_size=4,
).flatmap(lambda parts: st.sampled_from([b"".join(parts), b"".join(parts) + bytes(7)]))
SIGNATURES = st.text("abc+", max_size=40)


def apply(spark, function, values, arrow_type=pa.string()):
    df = spark.createDataFrame(
        pa.table({"n": range(len(values)), "value": pa.array(values, arrow_type)})
    )
    return [
        result
        for _, result in rows_of(df.select("n", function("value").alias("result")))
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | FILES, max_size=6))
def test_batch_fuzzy_hashes_match_brute_force(files):
    hashes = fuzzy.hash_contents(pa.array(files, pa.binary())).to_pylist()
    assert hashes == [brute_force.fuzzy_hash(content) for content in files]


def test_hashes_and_score_match_published_ssdeep_example(spark):
    texts = [
        f"Also called fuzzy hashes, {name} can match inputs that have homologies."
        for name in ("Ctph", "CTPH")
    ]
    hashes = apply(
        spark, fuzzy.fuzzy_hash, [text.encode() for text in texts], pa.binary()
    )
    assert hashes == [
        "3:AXGBicFlgVNhBGcL6wCrFQEv:AXGHsNhxLsr2C",
        "3:AXGBicFlIHBGcL6wCrFQEv:AXGH6xLsr2C",
    ]
    first, second = (repr(text.split(":")[1]) for text in hashes)
    assert (
        spark.range(1).select(fuzzy.signature_score("3", first, second)).first()[0]
        == 22
    )


def test_fuzzy_hash_covers_entire_large_file():
    content = random.Random(1).randbytes(300_000)
    files = [b"before", content, content[:-1] + b"!", b""]
    hashes = fuzzy.hash_contents(pa.array(files)).to_pylist()
    assert hashes[1] == brute_force.fuzzy_hash(content) != hashes[2]
    assert hashes[3] == "3::"


def test_fuzzy_hash_is_independent_of_stride_size(monkeypatch):
    monkeypatch.setattr(fuzzy, "_STRIDE", 40)
    rng = random.Random(2)
    files = [rng.randbytes(size) for size in (41, 80, 190, 3_000)] + [
        bytes(500),
        rng.randbytes(45) * 120,
    ]
    files += [content + bytes(9) for content in files]
    assert fuzzy.hash_contents(pa.array(files)).to_pylist() == list(
        map(brute_force.fuzzy_hash, files)
    )


def test_hashing_40_mb_file_uses_bounded_memory():
    files = pa.array([b"a", random.Random(3).randbytes(40_000_000), None])
    tracemalloc.start()
    hashes = fuzzy.hash_contents(files).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 10_000_000
        and hashes[1].startswith("786432:")
        and hashes[::2] == ["3:E:E", None]
    )


def test_sample_blob_fuzzy_hashes_match_brute_force(spark, sample_data):
    expected = [
        (digest, brute_force.fuzzy_hash(content))
        for digest, content in run_query(sample_data, "FROM blobs")
    ]
    assert rows_of(contents.fuzzy_hash_blobs(spark, sample_data)) == sorted(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SIGNATURES, SIGNATURES, SIGNATURES), min_size=1, max_size=5))
def test_similarities_match_reference_edit_distance(parts):
    pairs = [((a + shared)[:64], (shared + b)[:64]) for a, shared, b in parts] + [
        ("ab" * 32, "ba" * 32)
    ]
    first, second = (pa.array(["skipped", *side]).slice(1) for side in zip(*pairs))
    expected = [brute_force.score((300, a, "one"), (300, b, "other")) for a, b in pairs]
    assert fuzzy.similarities(first, second).to_pylist() == expected


def test_file_type_matches_brute_force_on_edge_cases_and_random_bytes(spark):
    rng = random.Random(2)
    boundary_bytes = (
        b"\x00A\x7f\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xed\xef\xf0\xf4\xf5"
    )
    values = [
        None,
        *odd_rows.CONTENTS,
        *(
            bytes(rng.choices(boundary_bytes, k=rng.randint(1, 4)))
            for _ in range(5_000)
        ),
    ]
    assert apply(spark, file_type, values, pa.binary()) == [
        brute_force.file_type(value) for value in values
    ]


def test_host_extraction_matches_brute_force(spark):
    values = [None, *odd_rows.SOURCES]
    assert apply(spark, host_of, values) == [
        brute_force.extract_host(value) for value in values
    ]


def test_ascii_lower_changes_only_ascii_characters(spark):
    assert apply(spark, ascii_lower, ["AbÉ\u212aİ", "é", "", None]) == [
        "abÉ\u212aİ",
        "é",
        "",
        None,
    ]


def test_ascii_json_string_matches_json_dumps(spark):
    values = ["", "plain /", 'q"\\', "é😀\u2028", "".join(map(chr, range(130)))]
    assert apply(spark, ascii_json_string, values) == [
        json.dumps(value) for value in values
    ]


def test_hash_round_trips_through_object_key(spark):
    digest = sha256(b"abc")
    assert apply(spark, object_key, [digest]) == [f"ba7/816/bf8/{digest}"]
    valid_keys = [
        f"ba7/816/bf8/{digest}",
        digest,
        digest.upper(),
        f"x/\u00a0 {digest}\t\n\u3000",
    ]
    invalid_keys = [
        digest[1:],
        digest + "0",
        "g" + digest[1:],
        digest + "/",
        digest + ".tmp",
        digest + "\u200b",
        "",
    ]
    assert apply(spark, hash_in_key, valid_keys + invalid_keys) == [digest] * len(
        valid_keys
    ) + [None] * len(invalid_keys)
