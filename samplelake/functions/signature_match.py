"""Match files against a collection of format signatures, each of which may have several tests.

Each signature is indexed by its most selective fixed-offset test, the one shared by the fewest signatures. A file is
probed once per indexed byte range. Only the resulting candidates, plus the few signatures with no fixed-offset test,
are evaluated in full.
"""

from collections import Counter, defaultdict
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Maximum number of signatures serialized with each task. Complete collections contain tens of thousands.
MAX_SIGNATURES = 500_000


class Test(NamedTuple):
    """A check that ``magic`` occurs at ``position`` (from the end if negative) or up to ``slack`` bytes later."""

    position: int
    magic: bytes
    slack: int

    def holds(self, content: bytes) -> bool:
        start = self.position + (len(content) if self.position < 0 else 0)
        return (
            content.find(
                self.magic, max(start, 0), max(start + self.slack + len(self.magic), 0)
            )
            >= 0
        )


class Signature(NamedTuple):
    """A format signature. Ordered by ``n_bytes`` first, so ``max`` picks the match that tests the most bytes."""

    n_bytes: int
    description: str
    tests: tuple[Test, ...]


def finished(signatures: DataFrame) -> DataFrame:
    """Keep complete signatures: those with at least one test, where every test has a position and magic bytes."""
    is_complete = "size(tests) > 0 AND forall(tests, test -> test.position IS NOT NULL AND length(test.magic) > 0)"
    return signatures.filter(is_complete).select("description", "tests")


def best_signature(content: str, signatures: DataFrame) -> Column:
    """Return the description of the matching signature that tests the most bytes, or null if none matches.

    The signatures must fit in memory. Use ``operators.signatures.with_best_signature`` for collections of any size.
    """
    index, unindexed = _index_signatures(
        list(map(_parse_signature, finished(signatures).toArrow().to_pylist()))
    )

    def find_best_match(file: bytes) -> str | None:
        candidates = (
            by_magic.get(file[start:end], ())
            for (start, end), by_magic in index.items()
            if start < len(file)
        )
        matches = (
            sig
            for sig in chain(unindexed, *candidates)
            if all(test.holds(file) for test in sig.tests)
        )
        return max(matches, default=(0, None))[1]

    def match_signatures(files: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_match(file.as_py() or b"") for file in files], pa.string()
        )

    return arrow_udf(match_signatures, "string")(expr(content))


def _parse_signature(row: dict) -> Signature:
    tests = tuple(
        Test(test["position"], test["magic"], max(test["slack"] or 0, 0))
        for test in row["tests"]
    )
    return Signature(sum(len(test.magic) for test in tests), row["description"], tests)


def _index_signatures(signatures: list[Signature]) -> tuple[dict, list[Signature]]:
    """Index signatures by the byte range and magic prefix of their most selective fixed-offset test.

    Return the index and the signatures that have no fixed-offset test.
    """
    test_counts = Counter(test for signature in signatures for test in signature.tests)
    index, unindexed = defaultdict(dict), []
    for signature in signatures:
        if fixed_tests := [test for test in signature.tests if not test.slack]:
            position, magic, _ = min(fixed_tests, key=test_counts.get)
            prefix = magic[: 4 if len(magic) >= 4 else 1]
            index[position, position + len(prefix) or None].setdefault(
                prefix, []
            ).append(signature)
        else:
            unindexed.append(signature)
    return index, unindexed
