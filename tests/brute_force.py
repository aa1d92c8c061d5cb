"""Brute-force reference implementations for testing algorithms that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
UINT32_MODULUS = 2**32


def file_type(data):
    if data is None:
        return None
    if not data:
        return "empty"
    if data.startswith(b"MZ"):
        pe_offset = int.from_bytes(data[60:64], "little")
        if len(data) >= 64 and data[pe_offset : pe_offset + 4] == b"PE\0\0":
            return {b"\x0b\x01": "PE32", b"\x0b\x02": "PE32+"}.get(
                data[pe_offset + 24 : pe_offset + 26], "MS-DOS"
            )
        return "MS-DOS"
    magic_numbers = {
        b"\x7fELF": "ELF",
        b"PK\x03\x04": "Zip",
        b"%PDF-": "PDF",
        b"\x1f\x8b": "gzip",
        b"\x89PNG": "PNG",
        b"\xff\xd8\xff": "JPEG",
        b"GIF8": "GIF",
    }
    for prefix, name in magic_numbers.items():
        if data.startswith(prefix):
            return name
    if 0 in data or data.decode(errors="ignore").encode() != data:
        return "data"
    if data.lower().startswith((b"<!doctype html", b"<html")):
        return "HTML"
    if data.startswith(b"<?xml"):
        return "XML"
    return "ASCII" if data.isascii() else "Unicode"


def fuzzy_hash(data):
    if data is None:
        return None
    rolling_hashes, shift_hash = [], 0
    for offset, byte in enumerate(data):
        shift_hash = (shift_hash * 32 ^ byte) % UINT32_MODULUS
        reversed_window = data[max(offset - 6, 0) : offset + 1][::-1]
        rolling_hashes.append(
            (
                shift_hash
                + sum((8 - lag) * value for lag, value in enumerate(reversed_window))
            )
            % UINT32_MODULUS
        )

    def find_boundaries(block_size):
        return [
            offset + 1
            for offset, rolling_hash in enumerate(rolling_hashes)
            if rolling_hash % block_size == block_size - 1
        ]

    def hash_chunk(chunk):
        state = 0x28021967
        for byte in chunk:
            state = (state * 0x01000193 ^ byte) % UINT32_MODULUS
        return ALPHABET[state % 64]

    def build_signature(block_size, limit):
        boundaries = find_boundaries(block_size)
        ends = boundaries[:limit] + (
            [len(data)]
            if rolling_hashes and rolling_hashes[-1]
            else boundaries[limit:][-1:]
        )
        return "".join(
            hash_chunk(data[start:end]) for start, end in zip([0, *ends], ends)
        )

    block_size = 3
    while 64 * block_size < len(data):
        block_size *= 2
    while block_size > 3 and len(find_boundaries(block_size)) < 32:
        block_size //= 2
    return f"{block_size}:{build_signature(block_size, 63)}:{build_signature(2 * block_size, 31)}"


def parse_fuzzy_hash(text):
    match = re.fullmatch(
        r"([0-9]{1,10}):([A-Za-z0-9+/]{0,64}):([A-Za-z0-9+/]{0,64})", text or ""
    )
    return match and (
        int(match[1]),
        *(re.sub(r"(.)\1{3,}", r"\1\1\1", part) for part in match.groups()[1:]),
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                previous_row[j - 1]
                if left_char == right_char
                else 1 + min(previous_row[j], row[-1])
            )
    return row[-1]


def score(left_hash, right_hash):
    if left_hash == right_hash:
        return 100
    best_score = 0
    for left_block_size, left in (
        (left_hash[0], left_hash[1]),
        (2 * left_hash[0], left_hash[2]),
    ):
        for right_block_size, right in (
            (right_hash[0], right_hash[1]),
            (2 * right_hash[0], right_hash[2]),
        ):
            if left_block_size == right_block_size and any(
                left[offset : offset + 7] in right for offset in range(len(left) - 6)
            ):
                scaled_distance = (
                    64 * edit_distance(left, right) // (len(left) + len(right))
                )
                best_score = max(
                    best_score,
                    min(
                        100 - 100 * scaled_distance // 64,
                        left_block_size // 3 * min(len(left), len(right)),
                    ),
                )
    return best_score


def compute_similarity_scores(hashes):
    """Return the nonzero similarity scores by id pair, given a mapping from id to fuzzy hash string."""
    parsed_hashes = sorted(
        (key, parse_fuzzy_hash(text))
        for key, text in hashes.items()
        if parse_fuzzy_hash(text)
    )
    scores = {
        (a, b): score(left_hash, right_hash)
        for (a, left_hash), (b, right_hash) in combinations(parsed_hashes, 2)
    }
    return {pair: value for pair, value in scores.items() if value}


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def page_rank(nodes, weights):
    """Compute each node's PageRank, given edge weights keyed by ``(source, target)``."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(250):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        next_ranks = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weights[source]
        ranks = next_ranks
    return ranks


def extract_host(source):
    match = re.search(r"://([A-Za-z0-9.-]*)", source or "")
    return (match[1].lower() or None) if match else None


def entropy(data):
    return -sum(
        count / len(data) * math.log2(count / len(data))
        for count in Counter(data).values()
    )
