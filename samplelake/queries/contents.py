"""Queries over stored files and their contents."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.digests import object_key
from samplelake.operators import enrichment, formats, inventory
from samplelake.operators.skew import skew_join
from samplelake.plans import enrichment as enrichment_jobs
from samplelake.plans import loading, maintenance, repair, summaries
from samplelake.queries.common import (
    AS_OF,
    SQL_FILE_TYPE,
    SQL_HASH_IN_KEY,
    sql_lower,
    sql_object_key,
    table,
    tables,
    trial_archive,
)
from samplelake.sources.archive import Archive
from samplelake.sources.signatures import read_signatures


def pending_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return samples pending enrichment."""
    return enrichment.get_pending_samples(table(spark, folder, "samples")).select(
        "id", "md5", "sha256"
    )


PENDING_SAMPLES_SQL = "SELECT id, md5, sha256 FROM samples WHERE pending = 1"


def read_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each pending sample's blob is readable, and its size in bytes."""
    archive = Archive(spark, folder)
    pending_df = enrichment.get_pending_samples(archive.read("samples"))
    blobs_df = enrichment_jobs.read_sample_contents(archive, pending_df)
    sizes_df = blobs_df.selectExpr("sha256", "length(content) AS n")
    return skew_join(pending_df, sizes_df, ["sha256"], "id").selectExpr(
        "id", "sha256", "n IS NOT NULL AS found", "bigint(n) AS n_bytes"
    )


READ_BLOBS_SQL = """
SELECT id, sha256, content IS NOT NULL AS found, octet_length(content) AS n_bytes
FROM samples LEFT JOIN blobs USING (sha256) WHERE pending = 1
"""


def enrich_pending_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich pending samples from their file contents and return the catalog with each row's outcome."""
    return enrichment_jobs.enrich_pending_samples(trial_archive(spark, folder)).rows


def retype_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Reclassify processed samples with a missing or generic file type, and return their old and new types."""
    return enrichment_jobs.retype_catalog(trial_archive(spark, folder)).rows


RETYPE_CATALOG_SQL = f"""
SELECT id, ftype AS old_ftype, new_ftype, new_ftype IS DISTINCT FROM ftype AS changed
FROM samples JOIN (SELECT sha256, {SQL_FILE_TYPE} AS new_ftype FROM blobs) USING (sha256)
WHERE pending = 0 AND coalesce(ftype, '') IN ('', '-', 'data') AND new_ftype <> 'empty'
"""


def classify_file_types(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each stored file's type from its content."""
    return formats.classify_file_types(table(spark, folder, "blobs"))


CLASSIFY_FILE_TYPES_SQL = f"SELECT sha256, {SQL_FILE_TYPE} AS ftype FROM blobs"


def describe_file_formats(
    spark: SparkSession, folder: str, signatures: str | None = None
) -> DataFrame:
    """Identify each stored file's format using built-in and archive signatures, plus an optional ``signatures`` CSV."""
    blobs_df, archive_signatures_df = tables(spark, folder, "blobs", "signatures")
    return formats.describe_formats(
        blobs_df,
        read_signatures(spark, signatures).unionByName(
            archive_signatures_df.drop("id")
        ),
    )


def group_unknown_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored files of unknown type by header bytes, falling back to byte distribution."""
    return formats.group_unknown_formats(table(spark, folder, "blobs"))


def describe_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each donated specimen's format using the archive's ``signatures`` table."""
    return formats.describe_formats(*tables(spark, folder, "specimens", "signatures"))


def group_unknown_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Group specimens with no match in the ``signatures`` table by header bytes or byte distribution."""
    return formats.group_unknown_formats(
        *tables(spark, folder, "specimens", "signatures")
    )


def index_file_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Index the printable strings in all stored files, and return each string's frequency and first-seen time."""
    return summaries.index_file_strings(trial_archive(spark, folder)).rows


INDEX_FILE_STRINGS_SQL = r"""
WITH runs AS (
    SELECT sha256, unnest(regexp_extract_all(bytes, '( [2-6].| 7[^F]){4,}')) AS run
    FROM (SELECT sha256, regexp_replace(hex(content), '..', ' \0', 'g') AS bytes FROM blobs)
)
SELECT decode(unhex(replace(run, ' ', ''))) AS text, count(DISTINCT sha256) AS n_files, count(*) AS n_times,
       min(sha256) AS example_sha256, min(added) AS first_seen
FROM runs LEFT JOIN (SELECT sha256, min(added) AS added FROM samples GROUP BY sha256) USING (sha256)
GROUP BY run
"""


def fuzzy_hash_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fuzzy hash of each stored file."""
    return formats.fuzzy_hash_blobs(table(spark, folder, "blobs"))


def payload_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the byte entropy of each stored file to help detect packed or encrypted content."""
    return formats.payload_entropy(table(spark, folder, "blobs"))


PAYLOAD_ENTROPY_SQL = """
WITH bytes AS (SELECT sha256, unnest(regexp_extract_all(hex(content), '..')) AS byte FROM blobs),
shares AS (
    SELECT sha256, byte, count(*) AS n, n / sum(n) OVER (PARTITION BY sha256) AS p FROM bytes GROUP BY sha256, byte
)
SELECT sha256, sum(n)::BIGINT AS n_bytes, count(*)::INTEGER AS n_distinct, sum(p * log2(1 / p)) AS entropy,
       sum(if(byte IN ('09', '0A', '0D') OR byte BETWEEN '20' AND '7E', n, 0)) / sum(n) AS printable_share
FROM shares GROUP BY sha256
"""


def store_and_list_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Write blobs to a content-addressed store, then list and hash the stored objects."""
    return loading.store_blobs(trial_archive(spark, folder)).rows


STORE_AND_LIST_BLOBS_SQL = f"""
SELECT {sql_object_key("sha256")} AS key, octet_length(content) AS size, sha256(content) AS content_sha256
FROM blobs WHERE content IS NOT NULL AND regexp_full_match(sha256, '[0-9a-f]{{64}}')
"""


def object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical object key for each sample."""
    return table(spark, folder, "samples").select(
        "id", object_key("sha256").alias("key")
    )


OBJECT_KEYS_SQL = f"SELECT id, {sql_object_key('sha256')} AS key FROM samples"


def parse_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object store listing with the SHA-256 parsed from each key, or null if there is none."""
    return inventory.parse_object_keys(table(spark, folder, "objects"))


PARSE_OBJECT_KEYS_SQL = f"SELECT key, size, {SQL_HASH_IN_KEY} AS sha256 FROM objects"


def backfill_sample_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill null sizes from the object store listing, and return each sample's size and outcome."""
    return maintenance.backfill_sample_sizes(trial_archive(spark, folder)).rows


BACKFILL_SAMPLE_SIZES_SQL = f"""
SELECT id, coalesce(size, listed) AS size,
       CASE WHEN size IS NOT NULL THEN 'kept' WHEN listed IS NOT NULL THEN 'filled'
            ELSE 'still_null' END AS outcome
FROM samples
LEFT JOIN (SELECT sha256, arg_min(size, key) AS listed FROM ({PARSE_OBJECT_KEYS_SQL}) GROUP BY sha256)
    USING (sha256)
"""


def backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return dry-run counts for the size backfill: objects seen, rows updated and rows still null."""
    samples_df, objects_df = tables(spark, folder, "samples", "objects")
    backfill_df = inventory.fill_size_gaps(samples_df, objects_df)
    counts_df = backfill_df.selectExpr(
        "count(size) AS updated", "count_if(size IS NULL) AS still_null"
    )
    return counts_df.select(
        objects_df.selectExpr("count(*)").scalar().alias("seen"), "*"
    )


BACKFILL_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM objects) AS seen, count(*) FILTER (outcome = 'filled') AS updated,
       count(*) FILTER (outcome = 'still_null') AS still_null
FROM ({BACKFILL_SAMPLE_SIZES_SQL})
"""


def reconcile_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hash's reconciliation status: missing, orphan, misplaced, size mismatch or OK."""
    return inventory.reconcile_object_store(
        *tables(spark, folder, "samples", "objects")
    )


RECONCILE_STORE_SQL = f"""
WITH listed AS (
    SELECT sha256, count(*) AS n_objects, max(size) FILTER (key = {sql_object_key("sha256")}) AS stored_size,
           sum(size) AS all_bytes
    FROM ({PARSE_OBJECT_KEYS_SQL}) WHERE sha256 IS NOT NULL GROUP BY sha256
), cataloged AS (
    SELECT lower(sha256) AS sha256, count(*) AS n_samples, list(size) AS sizes
    FROM samples WHERE regexp_full_match(sha256, '[0-9a-fA-F]{{64}}') GROUP BY 1
)
SELECT sha256,
       CASE WHEN n_samples IS NULL THEN 'orphan' WHEN n_objects IS NULL THEN 'missing'
            WHEN stored_size IS NULL THEN 'misplaced'
            WHEN list_unique(list_append(sizes, stored_size)) > 1 THEN 'size_mismatch' ELSE 'ok' END AS status,
       coalesce(n_samples, 0) AS n_samples, coalesce(n_objects, 0) AS n_objects, stored_size,
       (coalesce(all_bytes, 0) - coalesce(stored_size, 0))::BIGINT AS stray_bytes
FROM cataloged FULL JOIN listed USING (sha256)
"""


def verify_blob_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Rehash every stored file to detect corruption and catalog digests that do not match the content."""
    archive = Archive(spark, folder)
    return inventory.verify_blob_integrity(
        repair.hash_stored_files(archive), archive.read("samples")
    )


VERIFY_BLOB_INTEGRITY_SQL = f"""
WITH catalog AS (
    SELECT {sql_lower("sha256")} AS name, {sql_lower("md5")} AS md5, {sql_lower("sha1")} AS sha1 FROM samples
), actual AS (
    SELECT sha256, sha256(content) AS actual_sha256, octet_length(content) AS n_bytes,
           md5(content) AS md5, sha1(content) AS sha1
    FROM blobs
)
SELECT sha256, actual_sha256, n_bytes,
       CASE WHEN n_bytes IS NULL THEN 'unreadable' WHEN actual_sha256 <> {sql_lower("sha256")} THEN 'corrupt'
            WHEN NOT EXISTS (FROM catalog WHERE name = actual_sha256) THEN 'uncatalogued'
            WHEN EXISTS (FROM catalog c WHERE name = actual_sha256 AND (c.md5 <> a.md5 OR c.sha1 <> a.sha1))
                THEN 'catalog_mismatch'
            ELSE 'ok' END AS status
FROM actual a
"""


def adopt_orphan_blobs(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Register valid files left uncataloged by an interrupted ingestion, and return the new catalog rows."""
    return repair.adopt_orphan_blobs(trial_archive(spark, folder), now).rows


ADOPT_ORPHAN_BLOBS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM samples) + row_number() OVER (ORDER BY sha256) AS id,
       md5(content) AS md5, sha1(content) AS sha1, sha256, {AS_OF}::BIGINT AS added, 1 AS pending
FROM blobs
WHERE octet_length(content) > 0 AND sha256(content) = sha256
  AND sha256 NOT IN (SELECT {sql_lower("sha256")} FROM samples)
"""
