"""Match each file to its best signature, for signature sets of any size.

Small signature sets are sent to every task to avoid shuffling files. Larger sets are matched with a join:
each signature is indexed by its rarest fixed-offset test and joined to the file bytes at that offset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from samplelake.functions import signature_match
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize


def with_best_signature(files: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``signature``, the description of the matching signature with the most magic bytes, or null if none match.

    A signature matches when ``content`` passes all of its tests. Files are identified by ``sha256``. Signatures
    without tests, or with a test that lacks a position or magic bytes, never match.
    """
    valid_signatures = signature_match.finished(signatures)
    if valid_signatures.count() <= signature_match.MAX_SIGNATURES:
        return files.withColumn(
            "signature", signature_match.best_signature("content", valid_signatures)
        )
    return files.join(
        _match_by_join(files.select("sha256", "content"), valid_signatures),
        "sha256",
        "left",
    )


def _match_by_join(files: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the ``sha256`` and best ``signature`` of each file with at least one match."""
    index = _build_signature_index(signatures)
    fixed_offset = index.filter("lead IS NOT NULL")
    variable_offset = index.filter("lead IS NULL").select("description", "tests")
    byte_ranges = materialize(
        fixed_offset.selectExpr("position", "length(lead) AS width").distinct()
    )
    probes = files.join(
        byte_ranges,
        expr("position BETWEEN -length(content) AND length(content) - width"),
    ).selectExpr(
        "sha256", "position", f"{_byte_slice_sql('position', 'width')} AS lead"
    )
    index_hits = skew_join(
        probes, fixed_offset, ["position", "lead"], "sha256", "inner"
    )
    candidates = (
        index_hits.select("sha256", *variable_offset.columns)
        .join(files, "sha256")
        .unionByName(files.crossJoin(variable_offset))
    )

    search_window = _byte_slice_sql(
        "test.position", "greatest(test.slack, 0) + length(test.magic)"
    )
    matches = candidates.filter(
        f"forall(tests, test -> contains({search_window}, test.magic))"
    )
    n_bytes = "aggregate(tests, 0L, (n, test) -> n + length(test.magic))"
    return matches.groupBy("sha256").agg(
        expr(f"max(struct({n_bytes}, description)).description AS signature")
    )


def _build_signature_index(signatures: DataFrame) -> DataFrame:
    """Index signatures by the ``position`` and prefix (``lead``) of their rarest fixed-offset test, or null if none."""
    with_ids = materialize(
        signatures.withColumn("signature_no", monotonically_increasing_id())
    )
    fixed_tests = with_ids.selectExpr("signature_no", "inline(tests)").filter(
        "coalesce(slack, 0) <= 0"
    )
    prefixes = fixed_tests.selectExpr(
        "signature_no",
        "position",
        "substr(magic, 1, if(length(magic) >= 4, 4, 1)) AS lead",
    )
    prefix_counts = prefixes.groupBy("position", "lead").agg(expr("count(*) AS n"))
    with_counts = skew_join(
        prefixes, prefix_counts, ["position", "lead"], "signature_no", "inner"
    )
    rarest = with_counts.groupBy("signature_no").agg(
        expr("min(struct(n, position, lead)) AS rarest")
    )
    index = with_ids.join(rarest, "signature_no", "left")
    return materialize(
        index.select("description", "tests", "rarest.position", "rarest.lead")
    )


def _byte_slice_sql(position: str, width: str) -> str:
    """Build SQL that extracts ``width`` bytes starting at ``position``, clamped to the bounds of ``content``."""
    # Use decimals to avoid overflow, since a position or slack may be the maximum integer value.
    start = f"CAST({position} AS DECIMAL(20)) + if({position} < 0, length(content), 0)"
    lower, upper = (
        f"int(least(greatest({bound}, 0), length(content)))"
        for bound in (start, f"{start} + {width}")
    )
    return f"substr(content, {lower} + 1, {upper} - {lower})"
