"""Reconcile the catalog with the object store's listing and blob contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from samplelake.functions.digests import (
    hash_in_key,
    is_digest,
    object_key,
    with_digests,
)
from samplelake.functions.text import ascii_lower
from samplelake.operators.intake import assign_sample_ids, highest_id
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize


def parse_object_keys(objects: DataFrame) -> DataFrame:
    """Add the ``sha256`` parsed from each object key, or null if it has none."""
    return objects.withColumn("sha256", hash_in_key("key"))


def listed_sizes(objects: DataFrame) -> DataFrame:
    """Return the listed ``size`` of each hash. If a hash has several keys, use the first in byte order."""
    sizes = (
        parse_object_keys(objects)
        .groupBy("sha256")
        .agg(expr("min_by(size, key) AS size"))
    )
    return sizes.filter("sha256 IS NOT NULL")


def fill_size_gaps(samples: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the samples with a null size, backfilled from the listing where possible, with an ``outcome``."""
    missing_sizes = samples.filter("size IS NULL").drop("size")
    return skew_join(missing_sizes, listed_sizes(objects), ["sha256"], "id").selectExpr(
        *samples.columns, "if(size IS NULL, 'still_null', 'filled') AS outcome"
    )


def apply_sizes(samples: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Merge ``fill_size_gaps`` output into the full catalog, with ``outcome``. Rows with a size are not shuffled."""
    return (
        samples.filter("size IS NOT NULL")
        .selectExpr("*", "'kept' AS outcome")
        .unionByName(backfilled)
    )


def reconcile_object_store(samples: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each hash in the catalog or listing as orphaned, missing, misplaced, mismatched in size, or ok.

    Uses a union and one aggregation instead of a join, so duplicate hashes on either side cause no fan-out.
    """
    cataloged = samples.select(
        ascii_lower("sha256").alias("sha256"), "id", expr("size AS catalog_size")
    )
    listed = parse_object_keys(objects).withColumn(
        "is_proper", col("key") == object_key("sha256")
    )
    return (
        cataloged.unionByName(listed.drop("key"), allowMissingColumns=True)
        .groupBy("sha256")
        .agg(
            expr("count(id) AS n_samples"),
            expr("count(size) AS n_objects"),
            expr("min(catalog_size) AS least_size"),
            expr("max(catalog_size) AS greatest_size"),
            expr("max(size) FILTER (WHERE is_proper) AS stored_size"),
            expr("coalesce(sum(size) FILTER (WHERE NOT is_proper), 0) AS stray_bytes"),
        )
        .filter(is_digest("sha256", "sha256"))
        .selectExpr(
            "sha256",
            """CASE WHEN n_samples = 0 THEN 'orphan' WHEN n_objects = 0 THEN 'missing'
                    WHEN stored_size IS NULL THEN 'misplaced'
                    WHEN least_size <> stored_size OR greatest_size <> stored_size THEN 'size_mismatch'
                    ELSE 'ok' END AS status""",
            "n_samples",
            "n_objects",
            "stored_size",
            "stray_bytes",
        )
    )


def compute_blob_digests(blobs: DataFrame) -> DataFrame:
    """Return each blob's ``stored_as`` name, digests and size, dropping the content to avoid shuffling it."""
    return with_digests(blobs.selectExpr("sha256 AS stored_as", "content")).drop(
        "content"
    )


def verify_blob_integrity(blob_digests: DataFrame, samples: DataFrame) -> DataFrame:
    """Validate computed blob digests against stored names and catalog rows, ignoring case."""
    cataloged = (
        samples.select(
            *(ascii_lower(digest).alias(digest) for digest in ("sha256", "md5", "sha1"))
        )
        .groupBy(expr("sha256 AS name"))
        .agg(
            expr("min(struct(md5, sha1)) AS lowest"),
            expr("max(struct(md5, sha1)) AS highest"),
        )
    )
    return (
        blob_digests.withColumn("name", ascii_lower("stored_as"))
        .join(cataloged, "name", "left")
        .selectExpr(
            "stored_as AS sha256",
            "sha256 AS actual_sha256",
            "size AS n_bytes",
            """CASE WHEN size IS NULL THEN 'unreadable' WHEN sha256 <> name THEN 'corrupt'
                    WHEN lowest IS NULL THEN 'uncatalogued'
                    WHEN lowest <> struct(md5, sha1) OR highest <> lowest THEN 'catalog_mismatch'
                    ELSE 'ok' END AS status""",
        )
    )


def adopt_orphan_blobs(
    blob_digests: DataFrame, samples: DataFrame, now: int
) -> DataFrame:
    """Build pending catalog rows for non-empty orphan blobs whose content hash matches their stored name."""
    cataloged = samples.select(ascii_lower("sha256").alias("stored_as")).distinct()
    orphans = materialize(blob_digests.join(cataloged, "stored_as", "left_anti"))
    valid_orphans = orphans.filter("size > 0 AND sha256 = stored_as").select(
        "md5", "sha1", "sha256"
    )
    return assign_sample_ids(valid_orphans, ["sha256"], highest_id(samples)).selectExpr(
        "id",
        "md5",
        "sha1",
        "sha256",
        f"CAST({now} AS BIGINT) AS added",
        "0 AS counter",
        "1 AS pending",
        "CAST(NULL AS STRING) AS ftype",
        "CAST(NULL AS STRING) AS ssdeep",
        "CAST(NULL AS BIGINT) AS size",
    )
