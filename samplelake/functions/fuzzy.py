"""Context-triggered piecewise hashes and their similarity score.

The method is Kornblum's, "Identifying almost identical files using context triggered piecewise hashing"
(2006): a rolling hash cuts a file into pieces at places that depend only on nearby bytes, and each piece
gives one character, so a local edit changes few characters. Neither the hash nor its edit distance can be
stated with built-in expressions; both run as NumPy operations over whole Arrow batches.
"""

from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, least
from pyspark.sql.types import IntegerType, StringType

# Parameters of the ssdeep hash format.
WINDOW = 7
MIN_BLOCK = 3
SIGNATURE_LENGTH = 64
PIECE_SEED = 0x28021967
PIECE_PRIME = 0x01000193
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_SIGNATURE = f"[{ALPHABET.decode()}]{{0,{SIGNATURE_LENGTH}}}"
_WELL_FORMED = rf"\A[0-9]{{1,10}}:{_SIGNATURE}:{_SIGNATURE}\z"

# Bytes handled by one NumPy call: enough to hide the call's overhead, few enough to stay in cache.
_STRIDE = 1 << 17


def fuzzy_hash(content: str) -> Column:
    """The hash ``blocksize:signature:signature`` of a binary value; null only if it is null."""
    return arrow_udf(hash_contents, StringType())(expr(content))


def is_fuzzy_hash(text: str) -> Column:
    """Whether text is wholly a well-formed fuzzy hash."""
    return expr(f"{text} RLIKE r'{_WELL_FORMED}'")


def with_hash_parts(rows: DataFrame) -> DataFrame:
    """Keep rows with a well-formed ``ssdeep`` and split it into ``block``, ``fine`` and ``coarse``.

    ``fine`` is the signature at the block size and ``coarse`` the one at twice that. Runs of one character
    say little about a file, so they are shortened to three.
    """
    signatures = (
        r"regexp_replace(substring_index(ssdeep, ':', -2), r'(?s)(.)\1\1\1+', '$1$1$1')"
    )
    return (
        rows.filter(is_fuzzy_hash("ssdeep"))
        .selectExpr(
            "*",
            "try_cast(substring_index(ssdeep, ':', 1) AS BIGINT) AS block",
            f"substring_index({signatures}, ':', 1) AS fine",
            f"substring_index({signatures}, ':', -1) AS coarse",
        )
        .drop("ssdeep")
    )


def max_signature_score(block: str, length: str) -> Column:
    """The highest score for signatures of this length: short ones at small block sizes prove little."""
    return expr(f"CAST(least(100, ({block} div {MIN_BLOCK}) * {length}) AS INT)")


def signature_score(block: str, first: str, second: str) -> Column:
    """The similarity, from 0 to 100, of two signatures of one block size."""
    similarity = arrow_udf(similarities, IntegerType())(expr(first), expr(second))
    return least(
        similarity,
        max_signature_score(block, f"least(length({first}), length({second}))"),
    )


def similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    """For each pair of signatures, 100 less their insert-and-delete distance in percent of their joint length.

    Signatures without ``WINDOW`` consecutive characters in common get 0. A signature fits one 64-bit word, so the
    longest common subsequence takes one addition per character (Hyyrö, "Bit-parallel LCS-length computation
    revisited", 2004).
    """
    left, left_lengths = _character_matrix(first, padding=" ")
    right, right_lengths = _character_matrix(second, padding="!")
    unmatched = np.full(len(left), np.iinfo(np.uint64).max)
    # Row n marks where on the left a common stretch of n + 1 characters ends.
    stretches = np.zeros((WINDOW, len(left)), np.uint64)
    has_window = np.zeros(len(left), np.uint64)
    for position in range(right_lengths.max(initial=0)):
        equal = np.packbits(left == right[:, position, None], bitorder="little").view(
            "<u8"
        )
        stretches[1:], stretches[0] = (stretches[:-1] << 1) & equal, equal
        has_window |= stretches[-1]
        matches = unmatched & equal
        unmatched = (unmatched + matches) | (unmatched - matches)
    joint = np.maximum(left_lengths + right_lengths, 1)
    distance = joint - 2 * np.bitwise_count(~unmatched)
    percent = 100 * (SIGNATURE_LENGTH * distance // joint) // SIGNATURE_LENGTH
    return pa.array(np.where(has_window, 100 - percent, 0), pa.int32())


def _character_matrix(
    signatures: pa.Array, padding: str
) -> tuple[np.ndarray, np.ndarray]:
    padded = pc.ascii_rpad(signatures, SIGNATURE_LENGTH, padding)
    matrix = np.frombuffer(
        padded.buffers()[2], np.uint8, len(padded) * SIGNATURE_LENGTH
    )
    return matrix.reshape(-1, SIGNATURE_LENGTH), pc.binary_length(signatures).to_numpy()


def hash_contents(contents: pa.Array) -> pa.Array:
    """Hash a batch of files, with working arrays of about one stride whatever their sizes."""
    hashes = {}
    for files in _batch_files(contents):
        first, *_ = together = list(files.values())
        hashes.update(
            zip(
                files,
                (
                    [_hash_in_chunks(first)]
                    if len(first) > _STRIDE
                    else _hash_batch(together)
                ),
            )
        )
    return pa.array(map(hashes.get, range(len(contents))), pa.string())


def _batch_files(contents: pa.Array) -> Iterator[dict[int, pa.Buffer]]:
    """Gather small files, by row number, into groups of about one stride. Large files stay alone."""
    files, size = {}, 0
    for row, value in enumerate(contents):
        if (content := value.as_buffer()) is None:
            continue
        if files and size + len(content) > _STRIDE:
            yield files
            files, size = {}, 0
        files[row] = content
        size += len(content)
    if files:
        yield files


def _hash_in_chunks(content: pa.Buffer) -> str:
    """Hash one large file. Of each strength only the first few cuts and the last can end a piece, and are kept."""
    data, cuts, strengths = (
        np.frombuffer(content, np.uint8),
        np.empty(0, np.int64),
        np.empty(0, np.uint8),
    )
    for start in range(0, len(data), _STRIDE):
        before = data[start - WINDOW : start] if start else np.zeros(WINDOW, np.uint8)
        strength, is_live = _compute_trigger_levels(
            np.concatenate([before, data[start : start + _STRIDE]])
        )
        found = np.flatnonzero(strength[WINDOW:])
        cuts, strengths = np.append(cuts, start + found), np.append(
            strengths, strength[WINDOW + found]
        )
        order = np.argsort(strengths, kind="stable")
        ranked = strengths[order]
        is_kept = np.ones(len(order), bool)
        late = ranked[SIGNATURE_LENGTH:-1]
        is_kept[SIGNATURE_LENGTH:-1] = (late != ranked[: len(late)]) | (
            late != ranked[SIGNATURE_LENGTH + 1 :]
        )
        kept = np.sort(order[is_kept])
        cuts, strengths = cuts[kept], strengths[kept]

    def signature(level: int, limit: int) -> str:
        bounds = _piece_bounds(
            0, len(data), cuts[strengths > level], limit, is_live[-1]
        )
        return bytes(
            ALPHABET[_piece_hash(data[start:end])] for start, end in pairwise(bounds)
        ).decode()

    level, _ = _choose_block_level(strengths, len(data))
    fine = signature(level, SIGNATURE_LENGTH - 1)
    coarse = signature(level + 1, SIGNATURE_LENGTH // 2 - 1)
    return f"{MIN_BLOCK << level}:{fine}:{coarse}"


def _piece_hash(piece: np.ndarray) -> int:
    """The low six bits of one piece's FNV hash, which is carried from stride to stride."""
    state = PIECE_SEED % len(ALPHABET)
    for start in range(0, len(piece), _STRIDE):
        part = piece[start : start + _STRIDE]
        (state,) = _piece_hashes(
            np.pad(part, (0, 8 - len(part) % 8)), np.array([0, 0, len(part)]), state
        )
    return state


def _hash_batch(files: list[pa.Buffer]) -> list[str]:
    """Hash files laid end to end. A window of zeros before each one resets the rolling hash."""
    gap = bytes(WINDOW)
    joined = gap.join([b"", *files, b""])
    data = np.frombuffer(joined + bytes(-len(joined) % 8), np.uint8)
    strength, is_live = _compute_trigger_levels(data)

    blocks, fine, coarse = [], [], []
    start = WINDOW
    for content in files:
        end = start + len(content)
        level, cuts = _choose_block_level(strength[start:end], len(content))
        coarse_cuts = cuts[strength[start + cuts] > level + 1]
        blocks.append(MIN_BLOCK << level)
        fine.append(
            _piece_bounds(start, end, cuts, SIGNATURE_LENGTH - 1, is_live[end - 1])
        )
        coarse.append(
            _piece_bounds(
                start, end, coarse_cuts, SIGNATURE_LENGTH // 2 - 1, is_live[end - 1]
            )
        )
        start = end + WINDOW
    return [
        f"{b}:{s}:{t}"
        for b, s, t in zip(
            blocks, _build_signatures(data, fine), _build_signatures(data, coarse)
        )
    ]


def _compute_trigger_levels(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: for how many of the block sizes 3, 6, 12, ... a cut follows it, and if the roll is not 0."""
    strength = np.zeros(len(data), np.uint8)
    is_live = np.zeros(len(data), bool)
    for start in range(WINDOW - 1, len(data), _STRIDE):
        recent = data[start - WINDOW + 1 : start + _STRIDE].astype(np.uint32)
        weighted, mixed = np.zeros((2, len(recent) - WINDOW + 1), np.uint32)
        for age in range(WINDOW):
            aged = recent[WINDOW - 1 - age : len(recent) - age]
            weighted += aged * (WINDOW + 1 - age)
            mixed ^= aged << (5 * age)
        roll = weighted + mixed
        # The remainder by 3 * 2^k is the highest possible if that by 3 is 2 and the low k bits are all set.
        strength[start : start + _STRIDE] = np.bitwise_count(roll ^ (roll + 1)) * (
            roll - roll // 3 * 3 == 2
        )
        is_live[start : start + _STRIDE] = roll != 0
    return strength, is_live


def _choose_block_level(strength: np.ndarray, n_bytes: int) -> tuple[int, np.ndarray]:
    """The number of times the smallest block size is doubled for a file, and the cuts at that size."""
    level = (max(n_bytes - 1, 0) // (MIN_BLOCK * SIGNATURE_LENGTH)).bit_length()
    while (
        len(cuts := (strength > level).nonzero()[0]) < SIGNATURE_LENGTH // 2
        and level > 0
    ):
        level -= 1
    return level, cuts


def _piece_bounds(
    start: int, end: int, cuts: np.ndarray, limit: int, ends_live: bool
) -> list[int]:
    """A file's start, then the end of each of its pieces."""
    bounds = [start, *(cuts[:limit] + (start + 1)).tolist()]
    if ends_live:
        bounds.append(end)
    elif len(cuts) > limit:
        bounds.append(start + int(cuts[-1]) + 1)
    return bounds


def _build_signatures(data: np.ndarray, bounds_by_file: list[list[int]]) -> list[str]:
    """One character per piece."""
    pieces = _piece_hashes(
        data, np.fromiter(chain([0], *bounds_by_file), np.int64), PIECE_SEED
    )
    text = np.frombuffer(ALPHABET, np.uint8)[pieces].tobytes().decode()
    firsts = accumulate(map(len, bounds_by_file), initial=0)
    return [text[first : following - 1] for first, following in pairwise(firsts)]


def _piece_hashes(data: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """The low six bits of the FNV hash between each two bounds after the first, which is 0.

    What a step of FNV flips in one bit depends only on the byte and on lower bits. A running XOR of the
    flips therefore settles one more bit of the state at every position, and six of them settle all.
    """
    lengths = np.diff(bounds, append=len(data))
    seed = np.uint8(seed & 0xFF)
    prime = np.uint8(PIECE_PRIME & 0xFF)
    flipped = _exclusive_prefix_xor(data)
    for _ in range(5):
        state = flipped ^ np.repeat(flipped[bounds] ^ seed, lengths)
        flipped = _exclusive_prefix_xor(state * prime ^ state ^ data)
    return (flipped[bounds[1:-1]] ^ flipped[bounds[2:]] ^ seed) % len(ALPHABET)


def _exclusive_prefix_xor(values: np.ndarray) -> np.ndarray:
    """For each byte, the XOR of all bytes before it, computed eight bytes at a time."""
    words = values.view("<u8").copy()
    for shift in (8, 16, 32):
        words ^= words << shift
    words[1:] ^= np.bitwise_xor.accumulate(words[:-1] >> 56) * 0x0101010101010101
    return words.view(np.uint8) ^ values
