"""A small synthetic archive in which most rows cover an edge case."""

import random
from datetime import date, datetime, timedelta
from functools import partial

from samplelake.settings import DAY
from tests.brute_force import ALPHABET
from tests.helpers import PENDING_TIMESTAMP, NOW, sample, sha256, epoch_to_datetime


def make_pe_executable(magic, header_offset=64):
    header = b"MZ".ljust(60, b"\0") + header_offset.to_bytes(4, "little")
    return header.ljust(min(header_offset, 200), b"\0") + b"PE\0\0" + bytes(20) + magic


CONTENTS = [
    b"",
    b"\0",
    b"x",
    b"MZ",
    make_pe_executable(b"\x0b\x01"),
    make_pe_executable(b"\x0b\x02", 128),
    make_pe_executable(b"\x0b"),
    make_pe_executable(b"\x0b\x01", 2**32 - 1),
    make_pe_executable(b"\x0b\x01", 2**31 - 2),
    b"\x7fELF\x02",
    b"\x7fEL",
    b"PK\x03\x04",
    b"%PDF-1.7",
    b"%PDF",
    b"\x1f\x8b",
    b"\x89PNG\r\n",
    b"\xff\xd8\xff\xe0",
    b"GIF89a",
    b"<!DocType HTML>",
    b"<HTML>\xc3\xa9",
    b"<html>\0",
    b" <html>",
    b"\xef\xbb\xbf<html>",
    b"<?xml ?>",
    b"<?XML ?>",
    "naïve 😀".encode(),
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf4\x90\x80\x80",
    b"caf\xe9",
    b'see HTTP://A.example/x"y http://a.example/1\xffhttp://a.example/1 https:// http://?q <https://new.test:8>',
    b"http://b.example/http://c.example/ 'hTTps://b.example'\0",
]

SOURCES = [
    "http://a.example/1",
    "http://a.example/1 ",
    "HTTP://A.EXAMPLE:81/2",
    "https://b.example/?next=http://c.example/",
    "://?then://c.example",
    "http://bücher.example/\n",
    "http://\u212a.example/",
    "ftp://c.example",
    "free 'text'",
    "",
    "http://hashdepot.example/x",
    "http://d.example/?from=hashdepot",
    "http://HASHDEPOT.example/",
    *(f"http://host{i}.example/" for i in range(12)),
]

TYPES = [
    "PE32",
    "PE32",
    "PE32 ",
    "pe32",
    "data",
    "data",
    "",
    "-",
    None,
    None,
    "Other",
    'a"b\\',
    "ELF",
    "Zip",
]
ENDPOINTS = ["search", "search", "Search", "search ", "sök", "", None, "fetch"]

# Timestamps at and around the jobs' cutoffs.
TIMESTAMPS = [
    NOW - days * DAY + offset
    for days in (0, 1, 2, 30, 90, 365, 500)
    for offset in (-1, 0, 1, 43_200)
]


def generate_related_hashes(rng, n):
    """Generate ssdeep hashes related by duplication, mutation or block size doubling, mixed with invalid values."""

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(ALPHABET) * rng.choice([0, 1, 1, 5])
            + text[pos + rng.randrange(6) :]
        )[:64]

    def random_signature(length):
        return "".join(rng.choices(ALPHABET, k=length))

    hashes = [
        (3, "", ""),
        (3, "", ""),
        (0, "ABCDEFGH", "ABCDEFGH"),
        (0, "ABCDEFGH", ""),
        (2, "x", "ABCDEFGH"),
    ]
    while len(hashes) < n:
        block_size, fine, coarse = rng.choice(hashes[-6:])
        hashes.append(
            rng.choice(
                [
                    (block_size, fine, coarse),
                    (block_size, mutate(fine), coarse),
                    (block_size, mutate(mutate(fine)), mutate(coarse)),
                    (block_size, mutate(mutate(fine)), mutate(coarse)),
                    (block_size, fine, random_signature(9)),
                    (2 * block_size, mutate(coarse), random_signature(12)),
                    (
                        rng.choice([3, 6, 12, 96]),
                        random_signature(rng.randint(5, 64)),
                        random_signature(rng.randint(5, 32)),
                    ),
                ]
            )
        )
    hash_strings = [
        f"{rng.choice(['', '', '0'])}{block_size}:{fine}:{coarse}"
        for block_size, fine, coarse in hashes
    ]
    return [
        rng.choice([text] * 20 + [None, "", text + "\n", text + ',"a.exe"', text[2:]])
        for text in hash_strings
    ]


def generate_catalog(rng, contents):
    def maybe_corrupt(digest):
        return rng.choice(
            [digest] * 12
            + [digest.upper(), digest[:-1], digest + "\n", "", "É" + digest[1:]]
        )

    samples = []
    for id, ssdeep in zip(
        rng.sample(range(1, 200), 120), generate_related_hashes(rng, 120)
    ):
        row = sample(
            id,
            rng.choice(contents[::2]) if rng.random() < 0.6 else None,
            added=rng.choice(TIMESTAMPS),
            pending=rng.choice([0, 0, 0, 1, 1, 2]),
            ftype=rng.choice(TYPES),
            ssdeep=ssdeep,
            size=rng.choice([None, None, 0, -5, 7, 7 * 10**9]),
        )
        md5 = rng.choice([row[1]] * 8 + ["a" * 32])
        samples.append((id, *map(maybe_corrupt, (md5, *row[2:4])), *row[4:]))
    return samples


def generate_store_listing(rng, samples):
    objects = {"": 1, "abc/": 0, "f" * 64: 3}
    for digest in [row[3].lower() for row in samples[:90]]:
        canonical_key = f"{digest[:3]}/{digest[3:6]}/{digest[6:9]}/{digest}"
        keys = [
            canonical_key,
            canonical_key,
            canonical_key.upper(),
            f"z/\u00a0{digest}\t\n",
            digest,
            f"{canonical_key}.tmp",
            f"é/{digest}/",
        ]
        objects |= {key: rng.choice([0, 7, 7, 9]) for key in rng.sample(keys, 2)}
    return list(objects.items())


def generate_queue_tables(rng, contents):
    # The last timestamp does not exist in time zones that start daylight saving time that night.
    times = [
        None,
        PENDING_TIMESTAMP,
        epoch_to_datetime(0),
        epoch_to_datetime(NOW - 3600),
        epoch_to_datetime(NOW - 3601),
        datetime(2025, 3, 9, 2, 30),
    ]
    random_time = partial(
        rng.choice, times + [epoch_to_datetime(ts) for ts in TIMESTAMPS[:14]]
    )
    tasks = [
        (
            id,
            rng.choice(SOURCES[:14]),
            random_time(),
            rng.choice([PENDING_TIMESTAMP, random_time()]),
            random_time(),
            0,
        )
        for id in rng.sample(range(1, 400), 300)
    ]
    statuses = [200] * 9 + [None, 399, 400, 599, 600]
    errors = [None] * 9 + ["", "timeout"]
    responses = [
        (id, rng.choice(statuses), rng.choice([None, *contents]), rng.choice(errors))
        for id in rng.sample(range(1, 400), 300)
    ]
    urls = [
        None,
        " ",
        "http://new.test/a",
        "http://NEW.test/b",
        "http://other.test",
        *SOURCES[:10],
    ]
    submissions = [
        (
            seq,
            rng.choice([None, *contents, *[contents[-1]] * 20]),
            rng.choice(urls),
            rng.choice(TIMESTAMPS),
        )
        for seq in rng.sample(range(-5, 300), 150)
    ]
    return {
        "url_tasks": tasks,
        "responses": responses + responses[:40],
        "submissions": submissions + submissions[:20],
    }


def generate_api_log_tables(rng):
    def random_endpoint_and_user():
        return rng.choice(ENDPOINTS), rng.choice(
            [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99]
        )

    offsets = [0, 0, 59, 60, 1_800, 3_601, 86_399, 86_400]
    calls = [
        (rng.choice(TIMESTAMPS) + rng.choice(offsets), *random_endpoint_and_user())
        for _ in range(600)
    ]
    burst = [(NOW - 300 + i * 4, "search", 2) for i in range(160)]
    days = [date(2024, 8, 10) + timedelta(n) for n in range(45)] + [
        date(2025, 7, 24),
        date(2025, 8, 4),
    ]
    daily_counts = [
        (rng.choice(days), *random_endpoint_and_user(), rng.choice([1, 1, 2, 40]))
        for _ in range(300)
    ]
    null_timestamp_calls = [(None, "search", 1), (None, None, None)]
    return {
        "api_calls": calls + burst + null_timestamp_calls,
        "api_calls_daily": daily_counts + daily_counts[:5],
    }


def generate_export_listing(rng):
    files = {
        "hashdepot.current.txt": 1,
        "2025-8-21/hashdepot_fileList.2025-8-21.txt": 1,
        "x/hashes.txt": 1,
    }
    for i, day in enumerate(
        sorted({epoch_to_datetime(ts).date() for ts in TIMESTAMPS})
    ):
        list_names = [
            f"hashdepot_fileList.{day}{suffix}.txt"
            for suffix in (".all", "", ".sha1", ".sha256")
        ]
        file_names = [*list_names, "hashes.txt"][: (5, 4, 5, 2, 0)[i % 5]] + [
            f"{list_names[3]}.tmp"
        ]
        files |= {f"{day}/{name}": rng.choice(TIMESTAMPS) for name in file_names}
    return list(files.items())


def tables():
    rng = random.Random(7)
    contents = CONTENTS + [rng.randbytes(rng.randint(1, 900)) for _ in range(25)]
    corrupt_blobs = [
        (sha256(b"lost"), None),
        (sha256(b"cut"), b"cu"),
        (sha256(b"up").upper(), b"up"),
        ("../x", b"x"),
    ]
    blobs = [(sha256(content), content) for content in contents] + corrupt_blobs
    contents += [content[:-20] + b"changed" for content in contents[-8:]]

    samples = generate_catalog(rng, contents)
    rows = {
        "samples": samples,
        "blobs": blobs,
        "objects": generate_store_listing(rng, samples),
    }
    rows |= (
        generate_queue_tables(rng, contents)
        | generate_api_log_tables(rng)
        | {"export_files": generate_export_listing(rng)}
    )
    sources = [
        (
            rng.choice([rng.randint(1, 190), 7]),
            rng.choice(SOURCES),
            rng.choice(TIMESTAMPS),
        )
        for _ in range(260)
    ]
    addresses = [None, "", " ", "192.0.2.1", "192.0.2.1", "192.0.2.1 ", "2001:db8::1"]
    users = [
        (id, rng.choice([None, 0, *TIMESTAMPS]), rng.choice(addresses))
        for id in [*range(1, 7), *range(10, 50)]
    ]
    cache = [
        ("total_samples", "1", 5),
        ("total_bytes", None, None),
        ("banner", "héllo", None),
    ]
    return rows | {
        "sample_sources": sources + sources[:9],
        "users": users,
        "stats_cache": cache,
    }
