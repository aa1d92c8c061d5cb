"""Enrich catalog rows with metadata derived from their stored content.

Only rows that need enrichment are joined, each distinct file is processed once regardless of how many rows
reference it, and the rest of the catalog passes through without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from samplelake.functions.filetypes import file_type, is_informative
from samplelake.functions.fuzzy import fuzzy_hash
from samplelake.operators.skew import skew_join

# Maps each column updated by enrichment to the SQL expression for its new value.
_ENRICHED_VALUES = {
    "pending": "0",
    "ftype": "found_ftype",
    "ssdeep": "found_ssdeep",
    "size": "found_size",
}


def get_pending_samples(samples: DataFrame) -> DataFrame:
    """Return the rows pending enrichment."""
    return samples.filter("pending = 1")


def enrich(pending: DataFrame, blobs: DataFrame) -> DataFrame:
    """Attempt to populate the file type, fuzzy hash and size of pending rows, and add the ``outcome``.

    The outcome is ``enriched``, ``missing`` or ``empty``. The last two leave the row unchanged for a later retry.
    Every row in ``blobs`` is processed, so it should contain few files beyond those the pending rows reference.
    """
    blob_metadata = blobs.select(
        "sha256",
        file_type("content").alias("found_ftype"),
        fuzzy_hash("content").alias("found_ssdeep"),
        expr("CAST(length(content) AS BIGINT) AS found_size"),
    )
    classified = skew_join(pending, blob_metadata, ["sha256"], "id").selectExpr(
        "*",
        "CASE WHEN found_size IS NULL THEN 'missing' WHEN found_size = 0 THEN 'empty' ELSE 'enriched' END outcome",
    )
    return classified.withColumns(
        {
            name: expr(f"if(outcome = 'enriched', {value}, {name})")
            for name, value in _ENRICHED_VALUES.items()
        }
    ).select(*pending.columns, "outcome")


def merge_enrichment_attempts(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Return the full catalog with ``outcome``, given the ``enrich`` results for all its pending rows."""
    return (
        samples.filter("pending <> 1")
        .selectExpr("*", "'not_pending' AS outcome")
        .unionByName(results)
    )


def apply_enrichment(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Return the pending rows that have a successful ``enrich`` result, with their updated values."""
    updates = results.filter("outcome = 'enriched'").select("id", *_ENRICHED_VALUES)
    return (
        get_pending_samples(samples)
        .drop(*_ENRICHED_VALUES)
        .join(updates, "id")
        .select(*samples.columns)
    )


def get_untyped_samples(samples: DataFrame) -> DataFrame:
    """Return the processed rows that have no informative file type."""
    return samples.filter(_is_untyped())


def with_new_file_type(untyped: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``new_ftype``: the ``ftype`` detected for each row's ``sha256``, or null for missing or empty content."""
    return skew_join(
        untyped,
        types.selectExpr("sha256", "nullif(ftype, 'empty') AS new_ftype"),
        ["sha256"],
        "id",
    )


def apply_types(samples: DataFrame, type_updates: DataFrame) -> DataFrame:
    """Return the full updated catalog, given the ``with_new_file_type`` results for all its untyped rows."""
    updated = type_updates.withColumn("ftype", expr("coalesce(new_ftype, ftype)")).drop(
        "new_ftype"
    )
    return samples.filter(~_is_untyped()).unionByName(updated)


def _is_untyped() -> Column:
    return expr("pending = 0") & ~is_informative("ftype")
