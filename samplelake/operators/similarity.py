"""Fuzzy hash similarity: similar pairs, best matches, family clustering and lineage.

Two signatures can only have a nonzero score if they have the same block size and share a 7-gram, so an
equi-join on block size and n-gram finds every candidate. Four optimizations keep that join small:

* Hashes, and signatures where possible, are deduplicated before comparison.
* Only numeric columns are shuffled. Signatures are joined back afterwards, for distinct candidates only.
* A common substring produces a candidate only at its first n-gram.
* Hot n-grams, shared by many signatures, are split into tiles that run in separate tasks.

In this module, ``key`` is the numeric id of a distinct hash, and (``block``, ``key``) identifies a signature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from samplelake.functions.fuzzy import (
    MIN_BLOCK,
    WINDOW,
    fuzzy_hash,
    max_signature_score,
    signature_score,
    with_hash_parts,
)
from samplelake.operators.graph import connected_components, find_forest_roots
from samplelake.operators.intake import drop_empty_payloads
from samplelake.operators.sifting import bloom_prefilter
from samplelake.operators.skew import (
    TILE_ROWS,
    Tiling,
    skew_join,
    plan_tiles,
    tiled_join,
    materialize_for_size_stats,
)
from samplelake.sources.scratch import materialize
from samplelake.sources.tasks import repartition_for_parallelism

FAMILY_SCORE = 70

_HASH_COLUMNS = ["block", "fine", "coarse"]
_SIGNATURE_COLUMNS = ["block", "signature"]
_IS_MATCH_START = "(a.lead_in = 0 OR a.lead_in <> b.lead_in)"


def similar_pairs(samples: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return all sample pairs (``id_a`` < ``id_b``) with similar stored hashes and their ``score`` from 1 to 100."""
    hashes, members = _distinct_hashes(samples, expr("min(id) AS key"))
    n_tiles = f"ceil(n / {tile_rows})"
    signatures = _explode_signatures(hashes, "key", f"{n_tiles} AS tiles")
    fuzzy_matches = (
        _compare_signatures(signatures, signatures, "a.key < b.key", tile_rows)
        .selectExpr(
            "key_a", "a.tiles AS tiles_a", "key_b", "b.tiles AS tiles_b", "score"
        )
        .groupBy("key_a", "tiles_a", "key_b", "tiles_b")
        .agg(expr("max(score) AS score"))
        .filter("score > 0")
    )
    exact_matches = hashes.filter("n > 1").selectExpr(
        "key", n_tiles, "key", n_tiles, "100"
    )

    # Expand each hash pair into all of its sample pairs, tile by tile.
    pairs = fuzzy_matches.union(exact_matches).selectExpr(
        "*", "explode(sequence(0, tiles_a - 1)) AS tile_a"
    )
    pairs = pairs.selectExpr(
        "key_a",
        "tile_a",
        "key_b",
        "explode(sequence(0, tiles_b - 1)) AS tile_b",
        "score",
    )
    members = materialize_for_size_stats(
        members.selectExpr("key", f"pmod(xxhash64(id), {n_tiles}) AS tile", "id")
    )
    return (
        repartition_for_parallelism(pairs, "key_a", "tile_a", "key_b", "tile_b")
        .join(members.toDF("key_a", "tile_a", "one"), ["key_a", "tile_a"])
        .join(members.toDF("key_b", "tile_b", "other"), ["key_b", "tile_b"])
        .filter("key_a <> key_b OR one < other")
        .selectExpr(
            "least(one, other) AS id_a", "greatest(one, other) AS id_b", "score"
        )
    )


def match_submissions(
    submissions: DataFrame, blobs: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the most similar blob and the number of similar blobs for each distinct payload not yet stored."""
    submitted = drop_empty_payloads(submissions).select("seq", "content")
    new_seqs = materialize(
        submitted.groupBy(expr("sha2(content, 256) AS sha256"))
        .agg(expr("min(seq) AS seq"))
        .join(blobs.select("sha256"), "sha256", "left_anti")
        .select("seq")
    )
    prefiltered = bloom_prefilter(submitted, new_seqs, "seq").selectExpr(
        "*", "sha2(content, 256) AS sha256"
    )
    # After the union, blobs are the rows with a null seq.
    files = prefiltered.unionByName(
        drop_empty_payloads(blobs), allowMissingColumns=True
    )
    hashed = with_hash_parts(
        materialize(
            files.select("seq", "sha256", fuzzy_hash("content").alias("ssdeep"))
        )
    )
    hashed = hashed.join(new_seqs, "seq", "left_semi").union(
        hashed.filter("seq IS NULL")
    )
    hashes = materialize(
        hashed.groupBy(*_HASH_COLUMNS)
        .agg(
            expr("count(seq) > 0 AS is_submitted"),
            expr("count_if(seq IS NULL) AS n_blobs"),
            expr("min(sha256) FILTER (WHERE seq IS NULL) AS blob"),
        )
        .withColumn("key", monotonically_increasing_id())
    )

    probes = hashes.filter("is_submitted")
    stored = _explode_signatures(hashes.filter("n_blobs > 0"), "key", "blob", "n_blobs")
    best_matches = (
        _compare_signatures(
            _explode_signatures(probes, "key"), stored, "a.key <> b.key", tile_rows
        )
        .select("a.key", "b.blob", "b.n_blobs", "score")
        .union(probes.filter("n_blobs > 0").selectExpr("key", "blob", "n_blobs", "100"))
        .groupBy("key", "blob", "n_blobs")
        .agg(expr("max(score) AS score"))
        .filter("score > 0")
        .groupBy("key")
        .agg(
            expr("min(struct(-score, blob)).blob AS best_sha256"),
            expr("max(score) AS score"),
            expr("sum(n_blobs) AS n_similar"),
        )
    )
    return skew_join(
        hashed.filter("seq IS NOT NULL").distinct(),
        probes.join(best_matches, "key"),
        _HASH_COLUMNS,
        "seq",
    ).selectExpr(
        "sha256",
        "best_sha256",
        "coalesce(score, 0) AS score",
        "coalesce(n_similar, 0) AS n_similar",
    )


def cluster_families(
    samples: DataFrame, min_score: int = FAMILY_SCORE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster samples into families: the connected components of hash pairs scoring at least ``min_score``."""
    hashes, members = _distinct_hashes(
        samples, expr("min(id) AS key"), expr("min(added) AS added")
    )
    hash_signatures = _explode_signatures(hashes, "key").filter(
        max_signature_score("block", "length(signature)") >= min_score
    )
    signatures, duplicates = _distinct_signatures(
        hash_signatures, expr("min(key) AS key")
    )
    edges = _spanning_edges(signatures, min_score, tile_rows).union(
        duplicates.select("holder", "key")
    )

    labelled = materialize_for_size_stats(
        _with_component(hashes.select("key", "n", "added"), edges)
    )
    summaries = labelled.groupBy("component").agg(
        expr("min(key) AS family_id"),
        expr("sum(n) AS family_size"),
        expr("min(added) AS family_first_added"),
    )
    by_hash = skew_join(
        labelled.select("key", "component"), summaries, ["component"], "key", "inner"
    )
    return skew_join(members, by_hash, ["key"], "id", "inner").select(
        "id", *summaries.columns[1:]
    )


def _spanning_edges(signatures: DataFrame, min_score: int, tile_rows: int) -> DataFrame:
    """Return enough edges to preserve the connected components of the similarity graph at ``min_score``.

    A large family of near-duplicates would need a quadratic number of comparisons. To avoid this, signatures
    sharing a hot n-gram are first compared with a single representative. Members of the largest resulting
    component are then compared only with signatures outside that component.
    """

    def build_edges(candidates: DataFrame) -> DataFrame:
        scored = _score_candidates(candidates, signatures, signatures)
        return scored.filter(f"score >= {min_score}").selectExpr(
            "key_a AS a", "key_b AS b"
        )

    postings = _build_postings(signatures)
    tiling = _plan_posting_tiles(postings, postings, tile_rows)
    if not tiling.has_crowded_keys:
        return build_edges(
            _find_candidate_pairs(postings, postings, "a.key < b.key", tiling)
        )

    hot_grams = materialize_for_size_stats(tiling.keys.filter("left_tiles > 1"))
    hot_postings = materialize(
        skew_join(postings, hot_grams, ["gram"], "key", "left_semi")
    )
    representatives = hot_postings.groupBy("gram").agg(
        expr("min_by(key, xxhash64(key)) AS key_b")
    )
    initial_edges = materialize(
        build_edges(
            skew_join(
                hot_postings, representatives, ["gram"], "key", "inner"
            ).withColumnRenamed("key", "key_a")
        )
    )

    labelled = _build_postings(
        materialize(_with_component(signatures, initial_edges)), "component"
    )
    largest_components = materialize(
        skew_join(labelled, hot_grams, ["gram"], "key", "left_semi")
        .groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(expr("max(struct(count, component)).component AS largest"))
    )
    all_postings = skew_join(labelled, largest_components, ["gram"], "key").selectExpr(
        *labelled.columns, "component <=> largest AS is_settled"
    )
    unresolved = all_postings.filter("NOT is_settled")
    pair_filter = "a.component <> b.component AND (b.is_settled OR a.key < b.key)"
    tiling = _plan_posting_tiles(unresolved, all_postings, tile_rows)
    return initial_edges.union(
        build_edges(
            _find_candidate_pairs(unresolved, all_postings, pair_filter, tiling)
        )
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "key")
    return df.join(components, "key", "left").withColumn(
        "component", expr("coalesce(component, key)")
    )


def build_lineage(samples: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Assign each sample its most similar earlier sample as parent, and resolve its root ancestor.

    Only the earliest sample with a given hash or signature can be a parent through it, so only those are compared.
    """
    hashes, members = _distinct_hashes(samples, *_earliest_sample_aggregates("id"))
    by_hash = hashes.select("key", "added").join(
        _find_best_parents(hashes, tile_rows), "key", "left"
    )
    parents = materialize(
        skew_join(members, by_hash, ["key"], "id", "inner")
        .selectExpr(
            "id",
            f"least(best, if(id = key, NULL, {_choice('100', 'added', 'key')})) AS choice",
        )
        .selectExpr("id", "choice.parent_id", "-choice.rank AS score")
    )
    roots = find_forest_roots(
        parents.filter("parent_id IS NOT NULL").selectExpr(
            "id AS node", "parent_id AS parent"
        )
    )
    return parents.join(roots.withColumnRenamed("node", "id"), "id", "left").selectExpr(
        *parents.columns, "coalesce(root, id) AS root_id", "coalesce(depth, 0) AS depth"
    )


def _find_best_parents(hashes: DataFrame, tile_rows: int) -> DataFrame:
    """Find the ``best`` parent candidate for each hash's earliest sample, whose id is the hash's ``key``.

    If a hash shares a signature with an earlier hash, its candidates include that hash and the signature's best parent.
    Postings include the full signature here, so each tile scores its pairs locally and emits only the best.
    """
    signatures, duplicates = _distinct_signatures(
        _explode_signatures(hashes, "key", "added"), *_earliest_sample_aggregates("key")
    )
    postings = _build_postings(signatures, "signature", "added")
    parents = materialize(
        tiled_join(
            postings,
            postings,
            "gram",
            _plan_posting_tiles(postings, postings, tile_rows),
            "key",
        )
        .filter(
            f"{_IS_MATCH_START} AND a.block = b.block AND struct(a.added, a.key) < struct(b.added, b.key)"
        )
        .withColumn("score", signature_score("a.block", "a.signature", "b.signature"))
        .groupBy("b.block", "b.key")
        .agg(expr(f"min({_choice('score', 'a.added', 'a.key')}) AS relative"))
        .filter("relative.rank < 0")
    )
    inherited = (
        skew_join(duplicates, parents, ["block", "key"], "holder")
        .withColumn("ceiling", max_signature_score("block", "length(signature)"))
        .selectExpr("holder", f"least(relative, {_choice('ceiling', 'added', 'key')})")
    )
    return (
        parents.select("key", "relative")
        .union(inherited)
        .groupBy("key")
        .agg(expr("min(relative) AS best"))
    )


def _earliest_sample_aggregates(id_column: str) -> list[Column]:
    return [
        expr(f"min(struct(added, {id_column})).{id_column} AS key"),
        expr("min(added) AS added"),
    ]


def _choice(score: str, added: str, parent_id: str) -> str:
    """Build a SQL struct for a parent candidate. The best sorts first: highest score, then earliest."""
    return f"struct(-{score} AS rank, {added} AS added, {parent_id} AS parent_id)"


def _distinct_hashes(
    samples: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid hashes with their sample count ``n``, and the ``key`` and ``n`` per sample ``id``.

    ``aggregates`` must select one of each hash's sample ids as its ``key``.
    """
    hashed = with_hash_parts(samples.select("id", "added", "ssdeep"))
    hashes = materialize(
        hashed.groupBy(*_HASH_COLUMNS).agg(expr("count(*) AS n"), *aggregates)
    )
    shared = materialize_for_size_stats(
        hashes.filter("n > 1").select(*_HASH_COLUMNS, "key", "n")
    )
    duplicates = materialize_for_size_stats(
        skew_join(hashed, shared, _HASH_COLUMNS, "id", "inner").select("id", "key", "n")
    )
    return hashes, duplicates.union(
        hashes.filter("n = 1").selectExpr("key AS id", "key", "n")
    )


def _distinct_signatures(
    hash_signatures: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate signatures, using ``aggregates`` to select one hash containing each signature as its ``key``.

    The second DataFrame repeats the signature's row for every other hash (``holder``) that contains it.
    """
    signatures = materialize(
        hash_signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
            expr("count(*) AS n"), *aggregates
        )
    )
    shared = materialize_for_size_stats(signatures.filter("n > 1"))
    duplicates = skew_join(
        hash_signatures.selectExpr(*_SIGNATURE_COLUMNS, "key AS holder"),
        shared,
        _SIGNATURE_COLUMNS,
        "holder",
        "inner",
    )
    return signatures, materialize_for_size_stats(duplicates.filter("holder <> key"))


def _explode_signatures(hashes: DataFrame, *columns: str) -> DataFrame:
    """Explode each hash into its two signatures and their block sizes, dropping those that always score 0."""
    signatures = hashes.selectExpr(
        *columns, "stack(2, block, fine, 2 * block, coarse) AS (block, signature)"
    )
    return signatures.filter(f"block >= {MIN_BLOCK} AND length(signature) >= {WINDOW}")


def _compare_signatures(
    left: DataFrame, right: DataFrame, pair_filter: str, tile_rows: int
) -> DataFrame:
    """Return the distinct candidate pairs (``a``, ``b``) that satisfy ``pair_filter``, with their ``score``."""
    left_postings = _build_postings(left)
    right_postings = left_postings if right is left else _build_postings(right)
    tiling = _plan_posting_tiles(left_postings, right_postings, tile_rows)
    return _score_candidates(
        _find_candidate_pairs(left_postings, right_postings, pair_filter, tiling),
        left,
        right,
    )


def _build_postings(signatures: DataFrame, *columns: str) -> DataFrame:
    """Emit one posting per signature n-gram, hashed with the block size, along with the preceding character or 0."""
    positions = signatures.selectExpr(
        "*",
        "binary(signature) AS bytes",
        f"explode(sequence(1, length(signature) - {WINDOW - 1})) AS at",
    )
    return positions.selectExpr(
        f"xxhash64(block, substr(bytes, at, {WINDOW})) AS gram",
        "if(at = 1, 0, ascii(string(substr(bytes, at - 1, 1)))) AS lead_in",
        "block",
        "key",
        *columns,
    )


def _plan_posting_tiles(left: DataFrame, right: DataFrame, tile_rows: int) -> Tiling:
    """Plan join tiles for only the n-grams that can start a common substring, typically about 1% of them."""
    can_start_match = (
        "min(key) < max(key) AND (min(lead_in) = 0 OR min(lead_in) < max(lead_in))"
    )
    return plan_tiles(left, right, "gram", tile_rows, having=can_start_match)


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, pair_filter: str, tiling: Tiling
) -> DataFrame:
    pairs = tiled_join(left, right, "gram", tiling, "key")
    match_starts = pairs.filter(f"{_IS_MATCH_START} AND {pair_filter}")
    return match_starts.selectExpr("a.block", "a.key AS key_a", "b.key AS key_b")


def _score_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Score distinct candidate pairs. False positives from n-gram hash collisions drop out of the join or score 0."""
    return (
        candidates.select("block", "key_a", "key_b")
        .distinct()
        .join(
            left.selectExpr("block", "key AS key_a", "struct(*) AS a"),
            ["key_a", "block"],
        )
        .join(
            right.selectExpr("block", "key AS key_b", "struct(*) AS b"),
            ["key_b", "block"],
        )
        .withColumn("score", signature_score("block", "a.signature", "b.signature"))
    )
