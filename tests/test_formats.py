import random

from samplelake.functions import signature_match
from samplelake.operators.formats import describe_formats
from samplelake.plans import enrichment
from samplelake.queries import contents
from tests import brute_force, odd_rows
from tests.helpers import run_query, rows_of, sample, sha256


def test_format_detection_uses_longest_signature_and_falls_back_to_rules(
    spark, make_archive
):
    expected = {
        None: None,
        b"": "empty",
        b"\x81\x02": "data",
        b"plain": "ASCII",
        b"caf\xe9": "ISO-8859",
        b"\xef\xbb\xbf\n<HTML>": "HTML",
        b"#!/bin/sh\n": "POSIX",
        b"Rar!\x1a\x07\x00": "RAR",
        b"Rar!\x1a\x07": "ASCII",
        b"PK\x03\x04".ljust(40, b"\0"): "Zip",
        b"PK\x03\x04".ljust(30, b"\0") + b"META-INF/": "Java",
        bytes(32_769) + b"CD001": "ISO",
        b"the ftype column is text": "ASCII",
        b"a text that happens to mention" + b"META-INF/": "ASCII",
        b"BM".ljust(14, b"\0") + b"\x28\0\0\0": "PC",
        b"FWS\x0a\x20\0\0\0": "Macromedia",
        b"\xca\xfe\xba\xbe\0\0\0\x03": "Mach-O",
        b"\xca\xfe\xba\xbe\0\0\0\x34": "compiled",
        bytes(99) + b"koly".ljust(512, b"\0"): "Apple",
        odd_rows.make_pe_executable(b"\x0b\x02"): "PE32+",
    }
    folder = make_archive(
        blobs=[(f"{n:02}", content) for n, content in enumerate(expected)]
    ).folder.uri
    formats = rows_of(contents.describe_file_formats(spark, folder), "sha256", "format")
    assert [name for _, name in formats] == list(expected.values())


def test_matching_thousands_of_signatures_equals_brute_force(
    spark, make_archive, tmp_path
):
    rng = random.Random(12)
    extra = {
        (
            rng.randrange(12),
            bytes(rng.choices(b"\x90\x91\x92\x93", k=rng.randint(5, 9))),
        )
        for _ in range(4_000)
    }
    lines = [
        f"{position},{magic.hex()},made-up format {n}"
        for n, (position, magic) in enumerate(sorted(extra))
    ]
    (tmp_path / "extra.csv").write_text(
        "\n".join(["position,magic,description", *lines])
    )
    signatures = [
        (position, magic, f"made-up format {n}")
        for n, (position, magic) in enumerate(sorted(extra))
    ]
    files = {
        str(n): bytes(rng.choices(b"\x90\x91\x92\x93", k=rng.randint(1, 24)))
        for n in range(200)
    }

    def find_best_match(content):
        matches = [
            (len(magic), text)
            for position, magic, text in signatures
            if content.startswith(magic, position)
        ]
        return max(matches, default=(0, "data"))[1]

    folder = make_archive(blobs=list(files.items())).folder.uri
    formats_df = contents.describe_file_formats(
        spark, folder, str(tmp_path / "extra.csv")
    )
    assert dict(rows_of(formats_df, "sha256", "description")) == {
        name: find_best_match(data) for name, data in files.items()
    }


def test_specimen_descriptions_match_brute_force(spark, sample_data):
    def matches_pattern(pattern, content):
        start = pattern["position"] + len(content) * (pattern["position"] < 0)
        offsets = range(
            max(start, 0), min(start + (pattern["slack"] or 0), len(content)) + 1
        )
        return pattern["magic"] in content and any(
            content.startswith(pattern["magic"], offset) for offset in offsets
        )

    signatures = [
        (sum(len(pattern["magic"]) for pattern in patterns), description, patterns)
        for _, description, patterns in run_query(
            sample_data, f"FROM '{sample_data}/signatures.parquet'"
        )
        if patterns
        and all(
            pattern["position"] is not None and pattern["magic"] for pattern in patterns
        )
    ]
    actual = dict(
        rows_of(
            contents.describe_specimens(spark, sample_data), "sha256", "description"
        )
    )
    expected = {
        digest: max(
            (
                sig[:2]
                for sig in signatures
                if all(matches_pattern(p, content) for p in sig[2])
            ),
            default=None,
        )
        for digest, content in run_query(
            sample_data,
            f"FROM '{sample_data}/specimens.parquet' WHERE content IS NOT NULL",
        )
    }
    assert any(expected.values()) and all(
        actual[digest] == match[1] for digest, match in expected.items() if match
    )


def test_all_signatures_are_used_above_in_memory_limit(spark, make_archive):
    test = (
        "struct(n % 3 AS position, unhex(lpad(hex(n), 8, '0')) AS magic, 0L AS slack)"
    )
    signatures = (
        spark.range(500_001)
        .toDF("n")
        .selectExpr("'made-up ' || n AS description", f"array({test}) AS tests")
    )
    numbers = [0, 250_000, 500_000, 500_001]
    blobs = make_archive(
        blobs=[(str(n), b"\x81" * (n % 3) + n.to_bytes(4)) for n in numbers]
    ).read("blobs")
    descriptions = rows_of(describe_formats(blobs, signatures), "sha256", "description")
    assert [text for _, text in descriptions] == [
        "made-up 0",
        "made-up 250000",
        "made-up 500000",
        "data",
    ]


def test_join_based_matching_equals_in_memory_matching(
    spark, like_a_cluster, make_archive, monkeypatch
):
    rng = random.Random(15)

    def make_random_bytes(min_length, max_length):
        return bytes(rng.choices(b"\0\x90\xff", k=rng.randint(min_length, max_length)))

    def make_random_pattern():
        position = rng.choice([*range(-12, 12), -(2**63), 2**63 - 1])
        return (
            position,
            make_random_bytes(1, 5),
            rng.choice([None, 0, 0, -1, 3, 2**63 - 1]),
        )

    rows = [
        (n, f"made-up {n}", [make_random_pattern() for _ in range(rng.randrange(4))])
        for n in range(400)
    ]
    archive = make_archive(
        blobs=[
            ("unread", None),
            *((str(n), make_random_bytes(0, 16)) for n in range(200)),
        ]
    )
    blobs = archive.read("blobs")
    signatures = spark.createDataFrame(rows, archive.read("signatures").schema)
    in_memory_rows = rows_of(describe_formats(blobs, signatures))
    monkeypatch.setattr(signature_match, "MAX_SIGNATURES", 0)
    assert rows_of(describe_formats(blobs, signatures)) == in_memory_rows
    assert len({description for _, _, description in in_memory_rows}) > 30


def test_retype_catalog_uses_signatures_when_enabled(make_archive):
    rar = b"Rar!\x1a\x07\x00"
    archive = make_archive(
        blobs=[(sha256(rar), rar)], samples=[sample(1, rar, ftype="-")]
    )
    assert rows_of(enrichment.retype_catalog(archive).rows) == [(1, "-", "data", True)]
    assert rows_of(enrichment.retype_catalog(archive, by_signatures=True).rows) == [
        (1, "data", "RAR", True)
    ]


def test_grouping_covers_exactly_the_files_of_unknown_type(spark, odd_data):
    expected = [
        (digest,)
        for digest, content in run_query(odd_data, "FROM blobs")
        if brute_force.file_type(content) == "data"
    ]
    assert rows_of(contents.group_unknown_formats(spark, odd_data), "sha256") == sorted(
        expected
    )


def test_shared_prefix_defines_format_unless_files_are_near_duplicates(
    spark, make_archive
):
    rng = random.Random(13)
    noise = b"\x99" + rng.randbytes(500)
    groups = {
        "C0FFEE01": [b"\xc0\xff\xee\x01" + rng.randbytes(300) for _ in range(5)],
        "C0FF77AA": [b"\xc0\xff\x77\xaa" + rng.randbytes(300) for _ in range(40)],
        "D0" * 300
        + "0102": [b"\xd0" * 300 + b"\1\2" + rng.randbytes(99) for _ in range(5)],
        "D0" * 300
        + "0304": [b"\xd0" * 300 + b"\3\4" + rng.randbytes(99) for _ in range(5)],
        "random-like": [noise + bytes([n]) for n in range(4)],
        "sparse": [b"\x80" + bytes(99)],
        "wide text": ["wide text".encode("utf-16-le")],
    }
    blobs = [
        (f"{name}{n:02}", data)
        for name, files in groups.items()
        for n, data in enumerate(files)
    ]
    grouped_df = contents.group_unknown_formats(
        spark, make_archive(blobs=blobs).folder.uri
    )
    assert rows_of(grouped_df, "sha256", "format_group", "n_files") == sorted(
        (name, name[:-2], len(groups[name[:-2]])) for name, _ in blobs
    )


def test_padding_and_trailers_do_not_mask_formats_or_near_duplicates(
    spark, make_archive
):
    rng = random.Random(14)
    # The files and their formats are synthetic.
    trailer = rng.randbytes(400)
    noise = b"\x99" + rng.randbytes(500)
    groups = {
        "C0FFEE01": [
            (b"\xc0\xff\xee\x01" + rng.randbytes(40)).ljust(4_096, b"\0")
            for _ in range(5)
        ],
        "C1FF77AA": [
            b"\xc1\xff\x77\xaa" + rng.randbytes(300) + trailer for _ in range(40)
        ],
        "sparse": [
            noise[:250] + bytes([n] * n) + noise[251:] + bytes(999) for n in range(6)
        ],
    }
    blobs = [
        (f"{name}{n:02}", data)
        for name, files in groups.items()
        for n, data in enumerate(files)
    ]
    grouped_df = contents.group_unknown_formats(
        spark, make_archive(blobs=blobs).folder.uri
    )
    assert rows_of(grouped_df, "sha256", "format_group", "n_files") == sorted(
        (name, name[:-2], len(groups[name[:-2]])) for name, _ in blobs
    )


def test_shared_bytes_are_assigned_to_lowest_hash_even_with_unique_trailer(
    spark, like_a_cluster, make_archive
):
    rng = random.Random(16)
    # Synthetic files and formats: three files share a header, and a fourth contains all three bodies.
    blobs = []
    for header, part, combined_key in [
        (b"\xc0\xff\xee\x01", "b", "a"),
        (b"\xc1\xff\x77\xaa", "c", "d"),
    ]:
        bodies = [rng.randbytes(30) + bytes(8) for _ in range(3)]
        blobs += [
            (f"{part}{n}", header + body + bytes(99)) for n, body in enumerate(bodies)
        ]
        blobs.append((combined_key, b"\x99" + b"".join(bodies)))
    grouped_df = contents.group_unknown_formats(
        spark, make_archive(blobs=blobs).folder.uri
    )
    assert rows_of(grouped_df, "sha256", "format_group") == sorted(
        (name, "C1FF77AA" if name.startswith("c") else "sparse") for name, _ in blobs
    )
