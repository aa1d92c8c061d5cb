"""Content-based file format detection. Contents are inspected map-side, so they are never shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from samplelake.functions.byte_profile import byte_profile
from samplelake.functions.byte_sketch import byte_sketch
from samplelake.functions.filetypes import file_type
from samplelake.functions.fuzzy import fuzzy_hash
from samplelake.operators.intake import drop_empty_payloads
from samplelake.operators.ordering import with_row_number
from samplelake.operators.signatures import with_best_signature
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize

# Descriptions of the file types that a signature alone cannot identify.
RULE_DESCRIPTIONS = {
    "PE32": "PE32 executable for MS Windows",
    "PE32+": "PE32+ executable for MS Windows",
    "MS-DOS": "MS-DOS executable",
    "HTML": "HTML document",
    "XML": "XML document",
    "ASCII": "ASCII text",
    "Unicode": "Unicode text in UTF-8",
}

# Step size of the coarse shared-prefix search. The result is refined byte by byte around the last matching step.
_STEP_BYTES = 16

# A file is not a near-duplicate if it owns at least this fraction of its distinct byte shingles.
_MIN_OWNED_SHARE = 0.25


def classify_file_types(blobs: DataFrame) -> DataFrame:
    """Return each blob's ``ftype``, using the catalog's classification."""
    return blobs.select("sha256", file_type("content").alias("ftype"))


def fuzzy_hash_blobs(blobs: DataFrame) -> DataFrame:
    """Compute each blob's ``ssdeep`` fuzzy hash."""
    return blobs.select("sha256", fuzzy_hash("content").alias("ssdeep"))


def payload_entropy(blobs: DataFrame) -> DataFrame:
    """Compute the byte entropy of each non-empty blob. Values near 8 bits indicate packed or encrypted content."""
    profiled = drop_empty_payloads(blobs).withColumn("profile", byte_profile("content"))
    return profiled.selectExpr(
        "sha256",
        "bigint(length(content)) AS n_bytes",
        "profile.n_distinct",
        "profile.entropy",
        "profile.printable_share",
    )


def describe_formats(blobs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each blob's ``description`` from its best matching signature, with the first word as ``format``.

    Files with no matching signature fall back to the catalog's rules for executables and text. No shuffle is
    needed unless the signature set is too large to ship with every task.
    """
    matched = with_best_signature(
        blobs.withColumn("by_rules", _describe_by_rules("content")), signatures
    )
    described = matched.selectExpr(
        "sha256", "coalesce(signature, by_rules) AS description"
    )
    return described.selectExpr(
        "sha256",
        r"regexp_extract(description, r'(?U)[^\s,]+', 0) AS format",
        "description",
    )


def _describe_by_rules(content_col: str) -> Column:
    """Map the catalog file type to a description, with extra checks for padded HTML and ISO-8859 text."""
    as_latin_1 = f"decode({content_col}, 'ISO-8859-1')"
    descriptions = create_map(
        *(lit(text) for pair in RULE_DESCRIPTIONS.items() for text in pair)
    )
    ftype = file_type(content_col)
    is_padded_html = expr(
        rf"{as_latin_1} RLIKE r'(?i)\A(\xEF\xBB\xBF)?\s*<(!doctype html|html)'"
    )
    is_latin_1_text = expr(rf"NOT {as_latin_1} RLIKE r'[^\s\x20-\x7E\xA0-\xFF]'")
    return (
        when(is_padded_html, RULE_DESCRIPTIONS["HTML"])
        .when((ftype == "data") & is_latin_1_text, "ISO-8859 text")
        .otherwise(coalesce(try_element_at(descriptions, ftype), ftype))
    )


def group_unknown_formats(
    blobs: DataFrame,
    signatures: DataFrame | None = None,
    min_files: int = 3,
    header_bytes: int = 1024,
) -> DataFrame:
    """Cluster blobs of the generic type ``data`` that match no signature, for an analyst to label.

    A file's ``magic`` group is the longest prefix, up to ``header_bytes``, that it shares with far more files than
    expected by chance. Near-duplicates, which have matching suffixes and share most of their content, count as one
    file. Formats with a common prefix therefore split where their headers diverge, and each group name is a
    candidate signature. The remaining files are grouped by ``texture``, a class based on whole-file byte statistics.

    Returns each file's ``format_group``, its ``basis``, the group's ``n_files`` and the file's ``entropy``.
    """
    texture_sql = """CASE WHEN profile.zero_share BETWEEN 0.4 AND 0.5 AND profile.printable_share >= 0.4
                          THEN 'wide text'
                      WHEN profile.printable_share >= 0.85 THEN 'text-like'
                      WHEN profile.zero_share >= 0.2 THEN 'sparse'
                      WHEN profile.entropy >= 0.85 * log2(least(length(content), 256)) THEN 'random-like'
                      ELSE 'structured' END"""
    unknown = blobs.filter(file_type("content") == "data")
    if signatures is not None:
        unknown = with_best_signature(unknown, signatures).filter("signature IS NULL")
    suffix_sql = "if(length(content) < 64, content, concat(substr(content, -48, 8), substr(content, -16, 8)))"
    unknown = unknown.withColumns(
        {"profile": byte_profile("content"), "sketch": byte_sketch("content")}
    ).selectExpr(
        "sha256",
        f"substr(content, 1, {header_bytes}) AS header",
        f"xxhash64({suffix_sql}) AS ending",
        "sketch",
        f"{texture_sql} AS texture",
        "profile.entropy",
    )
    # Files explode to one row per shingle and prefix, so replace the long hash with an order-preserving surrogate key.
    file_numbers = with_row_number(blobs.select("sha256").distinct(), ["sha256"]).toDF(
        "sha256", "file_no"
    )
    # Use sort-merge joins for per-file tables, since a broadcast would collect them in a single process.
    unknown = materialize(unknown.join(file_numbers.hint("merge"), "sha256", "left"))
    files = unknown.join(_assign_originals(unknown).hint("merge"), "file_no", "left")
    files = materialize(
        files.selectExpr("file_no", "header", "xxhash64(ending, original) AS family")
    )
    coarse_prefixes = _find_shared_prefixes(
        files, f"sequence(0, length(header), {_STEP_BYTES})", min_files
    )
    candidates = files.join(
        coarse_prefixes.groupBy("file_no")
        .agg(F.max("length").alias("reach"))
        .hint("merge"),
        "file_no",
    )
    candidates = candidates.withColumn(
        "header", expr(f"substr(header, 1, reach + {_STEP_BYTES})")
    )
    lengths_sql = f"sequence(greatest(reach - {_STEP_BYTES}, 1), least(reach + {_STEP_BYTES}, length(header)))"
    # Files diverge after the header ends, so accept a prefix only if enough files still match on its last byte.
    is_header = f"n >= {min_files} + floor(before / 256 + 5 * sqrt(before / 256)) AND (length = 2 OR 8 * n >= before)"
    headers = (
        _find_shared_prefixes(materialize(candidates), lengths_sql, min_files)
        .withColumn(
            "before", expr("lag(n) OVER (PARTITION BY file_no ORDER BY length)")
        )
        .filter(is_header)
        .groupBy("file_no")
        .agg(F.max("length").alias("length"))
    )
    grouped = materialize(
        unknown.join(headers.hint("merge"), "file_no", "left").selectExpr(
            "sha256",
            "coalesce(hex(substr(header, 1, length)), texture) AS format_group",
            "if(length IS NULL, 'texture', 'magic') AS basis",
            "entropy",
        )
    )
    group_sizes = grouped.groupBy("format_group").agg(expr("count(*) AS n_files"))
    with_sizes = skew_join(grouped, group_sizes, ["format_group"], "sha256", "inner")
    return with_sizes.select("sha256", "format_group", "basis", "n_files", "entropy")


def _assign_originals(files: DataFrame) -> DataFrame:
    """Assign each file an ``original``: itself if it owns enough of its sketch, else the owner of the largest share.

    A byte shingle is owned by the first file, in hash order, whose sketch contains it. A file with a unique suffix
    forms its own family regardless of its original, so it can own shingles but is excluded from the lookup.
    """
    shared_suffixes = materialize(
        files.groupBy("ending").count().filter("count > 1").select("ending")
    )
    candidates = skew_join(files, shared_suffixes, ["ending"], "file_no", "left_semi")
    shingles, probes = (
        df.selectExpr("file_no", "explode(sketch) AS run") for df in (files, candidates)
    )
    shingle_stats = shingles.groupBy("run").agg(
        expr("min(file_no) AS owner"), expr("count(*) AS n")
    )
    owners = materialize(shingle_stats.filter("n > 1").select("run", "owner"))
    with_owners = skew_join(probes, owners, ["run"], "file_no").selectExpr(
        "file_no", "coalesce(owner, file_no) AS owner"
    )
    owner_counts = with_owners.groupBy("file_no", "owner").agg(expr("count(*) AS n"))
    is_original = f"sum(if(owner = file_no, n, 0)) >= {_MIN_OWNED_SHARE} * sum(n)"
    return owner_counts.groupBy("file_no").agg(
        expr(f"if({is_original}, file_no, max(struct(n, owner)).owner) AS original")
    )


def _find_shared_prefixes(
    files: DataFrame, lengths_sql: str, min_files: int
) -> DataFrame:
    """Count the near-duplicate families sharing each file's prefix per ``length``, keeping ``n >= min_files``."""
    prefixes = files.selectExpr("*", f"explode({lengths_sql}) AS length").selectExpr(
        "file_no", "length", "family", "xxhash64(substr(header, 1, length)) AS opening"
    )
    shared = (
        prefixes.groupBy("opening")
        .agg(count_distinct("family").alias("n"))
        .filter(f"n >= {min_files}")
    )
    return skew_join(prefixes, shared, ["opening"], "file_no", "inner")
