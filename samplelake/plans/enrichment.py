"""Jobs that enrich catalog rows from their stored file contents."""

from pyspark.sql import DataFrame

from samplelake.operators import enrichment, formats
from samplelake.operators.sifting import bloom_prefilter
from samplelake.plans.result import JobResult, commit_job
from samplelake.sources.archive import Archive, Replace, Upsert
from samplelake.sources.scratch import ObservedMetrics, materialize
from samplelake.sources.signatures import read_signatures
from samplelake.sources.store import read_blobs
from samplelake.sources.tables import conform_to_schema


def read_sample_contents(
    archive: Archive,
    samples: DataFrame,
    store_only: bool = False,
    blobs: DataFrame | None = None,
) -> DataFrame:
    """Read the contents of ``samples`` from the ``blobs`` table, falling back to key lookups in the file store.

    The result may include extra blobs. Contents are never shuffled, however many are requested. Pass ``blobs`` to
    scan only a known subset of the table.
    """
    hashes = samples.select("sha256").distinct()
    stores = archive.stores()
    if store_only or not archive.has("blobs"):
        return read_blobs(hashes, *stores)

    candidates = bloom_prefilter(
        archive.read("blobs") if blobs is None else blobs, samples, "sha256"
    )
    if not stores:
        return candidates
    return candidates.unionByName(
        read_blobs(hashes.join(candidates, "sha256", "left_anti"), *stores)
    )


def enrich_pending_samples(archive: Archive, store_only: bool = False) -> JobResult:
    """Enrich pending samples with file type, fuzzy hash and size. Samples without usable content stay pending."""
    samples = archive.read("samples")
    pending = enrichment.get_pending_samples(samples)
    observed = ObservedMetrics(
        enrichment.enrich(pending, read_sample_contents(archive, pending, store_only)),
        enriched="count_if(outcome = 'enriched')",
        still_pending="count_if(outcome <> 'enriched')",
    )
    catalog = enrichment.merge_enrichment_attempts(samples, materialize(observed.rows))
    commit_job(
        archive,
        "enrich_pending_samples",
        archive.write(Replace("samples", catalog)),
        observed.values,
    )
    return JobResult(conform_to_schema(catalog, "enrichments"), observed.values)


def apply_enrichments(archive: Archive) -> JobResult:
    """Upsert the streaming enrichment results for pending samples into the catalog."""
    enriched = enrichment.apply_enrichment(
        archive.read("samples"), archive.read("enrichments")
    )
    observed = ObservedMetrics(enriched, enriched="count(*)")
    written_paths = archive.write(Upsert("samples", observed.rows))
    commit_job(archive, "apply_enrichments", written_paths, observed.values)
    return JobResult(enriched, observed.values)


def retype_catalog(
    archive: Archive, by_signatures: bool = False, signatures: str | None = None
) -> JobResult:
    """Reclassify processed samples whose file type is uninformative and whose content is available.

    Args:
        by_signatures: Use the format signatures, which cover far more types than the catalog's rules.
        signatures: CSV files with additional signatures.
    """
    samples = archive.read("samples")
    untyped = enrichment.get_untyped_samples(samples)
    blobs = read_sample_contents(archive, untyped)
    if by_signatures or signatures:
        file_types = formats.describe_formats(
            blobs, read_signatures(archive.spark, signatures)
        ).drop("description")
    else:
        file_types = formats.classify_file_types(blobs)
    is_changed = "new_ftype IS DISTINCT FROM ftype"
    observed = ObservedMetrics(
        enrichment.with_new_file_type(untyped, file_types.toDF("sha256", "ftype")),
        examined="count(new_ftype)",
        changed=f"count_if(new_ftype IS NOT NULL AND {is_changed})",
    )
    reclassified = materialize(observed.rows)
    written_paths = archive.write(
        Replace("samples", enrichment.apply_types(samples, reclassified))
    )
    commit_job(archive, "retype_catalog", written_paths, observed.values)
    examined = reclassified.filter("new_ftype IS NOT NULL")
    result_df = examined.selectExpr(
        "id", "ftype AS old_ftype", "new_ftype", f"{is_changed} AS changed"
    )
    return JobResult(result_df, observed.values)
