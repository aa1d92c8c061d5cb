"""Catalog data quality checks and repairs: invalid rows, duplicates and hash collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from samplelake.functions.digests import DIGEST_LENGTHS, is_digest
from samplelake.functions.fuzzy import is_fuzzy_hash
from samplelake.functions.text import ascii_lower
from samplelake.operators.skew import skew_join, materialize_for_size_stats
from samplelake.sources.scratch import materialize


def find_duplicate_ids(samples: DataFrame) -> DataFrame:
    """Map each duplicate's ``removed_id`` to ``surviving_id``, the lowest id with the same sha256, ignoring case.

    Duplicates are usually rare. Materializing them gives Spark accurate size statistics, so joins against
    them can avoid shuffling the catalog.
    """
    hashes = samples.select("id", ascii_lower("sha256").alias("sha256"))
    groups = hashes.groupBy("sha256").agg(
        expr("min(id) AS surviving_id"), expr("count(*) AS n_rows")
    )
    duplicate_groups = materialize_for_size_stats(
        groups.filter("n_rows > 1").drop("n_rows")
    )
    members = skew_join(hashes, duplicate_groups, ["sha256"], "id", "inner")
    return materialize(
        members.filter("id <> surviving_id").selectExpr(
            "id AS removed_id", "surviving_id"
        )
    )


def with_rule_violations(samples: DataFrame, now: int) -> DataFrame:
    """Add a ``rules`` array listing the validation rules each row violates. It is empty for valid rows."""
    violations = {f"bad_{kind}": ~is_digest(kind, kind) for kind in DIGEST_LENGTHS} | {
        "duplicate_sha256": expr("surviving_id IS NOT NULL"),
        "future_added": expr(f"added > {now}"),
        "bad_pending": expr("pending NOT IN (0, 1)"),
        "negative_size": expr("size < 0"),
        "bad_ssdeep": expr("ssdeep <> ''") & ~is_fuzzy_hash("ssdeep"),
    }
    rules = array_compact(
        array(*(when(condition, rule) for rule, condition in violations.items()))
    )
    duplicates = find_duplicate_ids(samples).withColumnRenamed("removed_id", "id")
    return samples.join(duplicates, "id", "left").select(
        *samples.columns, rules.alias("rules")
    )


def merge_samples(samples: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate the catalog by lowercase sha256, shuffling only the rows listed in ``duplicates``.

    The lowest id is kept. File type, fuzzy hash and size each take the first non-null value, ordered by id
    with finished rows first.
    """
    samples = samples.withColumn("sha256", ascii_lower("sha256"))
    affected_ids = duplicates.selectExpr(
        "explode(array(removed_id, surviving_id)) AS id"
    ).distinct()
    merged = (
        samples.join(affected_ids, "id", "left_semi")
        .groupBy("sha256")
        .agg(
            *(expr(f"min({name}) AS {name}") for name in ("id", "added", "pending")),
            *(
                expr(f"min_by({name}, id) AS {name}")
                for name in ("md5", "sha1", "counter")
            ),
            *(
                expr(
                    f"min_by({name}, struct(pending, id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
                )
                for name in ("ftype", "ssdeep", "size")
            ),
        )
    )
    return samples.join(affected_ids, "id", "left_anti").unionByName(merged)


def remap_source_ids(sources: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap sources from removed ids to surviving ids, keeping the earliest row per id and source."""
    joined = skew_join(
        sources,
        duplicates.withColumnRenamed("removed_id", "id"),
        ["id"],
        "source, added",
    )
    return joined.groupBy(expr("coalesce(surviving_id, id) AS id"), "source").agg(
        expr("min(added) AS added")
    )


def summarize_merge(
    merged: DataFrame, remapped_sources: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the merged catalog with each sample's original row count (``n_rows``) and source count (``n_sources``)."""
    row_counts = duplicates.groupBy(expr("surviving_id AS id")).agg(
        expr("count(*) + 1 AS n_rows")
    )
    source_counts = remapped_sources.groupBy("id").agg(expr("count(*) AS n_sources"))
    return (
        merged.join(row_counts, "id", "left")
        .join(source_counts, "id", "left")
        .fillna({"n_rows": 1, "n_sources": 0})
        .select(
            "id",
            "sha256",
            "n_rows",
            "added",
            "pending",
            "ftype",
            "ssdeep",
            "size",
            "n_sources",
        )
    )


def weak_hash_collisions(samples: DataFrame) -> DataFrame:
    """Find md5 and sha1 digests shared by more than one distinct file, ignoring case."""
    digests = samples.select(
        "id", *(ascii_lower(kind).alias(kind) for kind in DIGEST_LENGTHS)
    )
    valid_digests = {
        kind: when(is_digest(kind, kind), col(kind)) for kind in ("md5", "sha1")
    }
    return (
        digests.withColumns(valid_digests)
        .unpivot(["id", "sha256"], list(valid_digests), "kind", "digest")
        .filter("digest IS NOT NULL")
        .groupBy("kind", "digest")
        .agg(
            expr("count(DISTINCT sha256) AS n_files"),
            expr("count(*) AS n_rows"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
        )
        .filter("n_files > 1")
    )
