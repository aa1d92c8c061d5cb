"""Streaming ingestion and enrichment. State is stored in the archive's tables, so it never expires."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from samplelake.operators import downloads, enrichment, intake
from samplelake.operators.skew import is_broadcastable
from samplelake.plans.enrichment import read_sample_contents, enrich_pending_samples
from samplelake.plans.intake import log_downloads, ingest_files
from samplelake.settings import SITE_NAME
from samplelake.sources.archive import Append, Archive, Upsert, WrittenPaths
from samplelake.sources.scratch import materialize
from samplelake.streaming.history import AppendOnlyTableCache
from samplelake.streaming.runner import commit_each_batch

# Key in ``Archive.notes`` for the catalog's maximum id when the live archive first started.
_LIVE_START_ID_KEY = "live archive follows id"

# A batch whose blobs span more files than this falls back to a full table scan.
_MAX_NAMED_FILES = 10_000


def ingest_submissions(
    archive: Archive, submissions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest submissions, deduplicating both their contents and their sources."""
    return commit_each_batch(
        archive,
        "ingest_submissions",
        submissions,
        _BatchIngestor(archive).submissions,
        every=every,
    )


def ingest_downloads(
    archive: Archive,
    responses: DataFrame,
    every: str | None = None,
    site: str = SITE_NAME,
    now: int | None = None,
) -> StreamingQuery:
    """Ingest download results and close their tasks. Each batch uses the current time unless ``now`` is set.

    Redelivered responses are ignored because their tasks are already closed.
    """
    return commit_each_batch(
        archive,
        "ingest_downloads",
        responses,
        _BatchIngestor(archive, site, now).downloads,
        every=every,
    )


def enrich_pending(
    archive: Archive, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich pending catalog rows as they arrive, and upsert the results by id into ``enrichments``.

    The ``apply_enrichments`` job merges the results into the catalog. Rows without usable content stay
    pending and are retried by the ``enrich_pending_samples`` job. If the ``blobs`` table is large, each batch
    reads only the files that contain its blobs.
    """
    blob_file_cache = AppendOnlyTableCache(archive, "blobs", "sha256", "file")

    def read_pruned_blobs(pending_df: DataFrame) -> DataFrame | None:
        if not archive.has("blobs") or is_broadcastable(
            blobs_df := archive.read("blobs")
        ):
            return None
        matching_files_df = (
            blob_file_cache.near(pending_df)
            .join(pending_df, "sha256", "left_semi")
            .select("file")
            .distinct()
        )
        files = [row.file for row in matching_files_df.take(_MAX_NAMED_FILES + 1)]
        if len(files) > _MAX_NAMED_FILES:
            return blobs_df
        return (
            blobs_df.filter(col("_metadata.file_path").isin(files))
            if files
            else blobs_df.limit(0)
        )

    def write_batch(pending_df: DataFrame) -> WrittenPaths:
        contents = read_sample_contents(
            archive, pending_df, blobs=read_pruned_blobs(pending_df)
        )
        return archive.write(
            Upsert("enrichments", enrichment.enrich(pending_df, contents))
        )

    return commit_each_batch(
        archive,
        "enrich_pending",
        enrichment.get_pending_samples(samples),
        write_batch,
        every=every,
    )


def run_live_archive(
    archive: Archive,
    arrivals: DataFrame,
    every: str | None = None,
    site: str = SITE_NAME,
    now: int | None = None,
) -> StreamingQuery:
    """Ingest submissions and downloads into one catalog, and enrich the new rows from their stored content.

    ``arrivals`` has the columns of both tables, and each row is either a submission or a download. Each batch
    commits its submissions, downloads and enrichment in that order, so the three never race. Rows that were
    already pending are enriched on the first start.
    """
    archive.refresh()
    if _LIVE_START_ID_KEY not in archive.notes:
        enrich_pending_samples(archive)
        archive.commit(
            {},
            {_LIVE_START_ID_KEY: intake.highest_id(archive.read("samples")).first().id},
        )
    ingestor = _BatchIngestor(archive, site, now)

    def enrich_new_rows(_: DataFrame) -> WrittenPaths:
        pending_df = enrichment.get_pending_samples(archive.read("samples")).filter(
            f"id > {archive.notes[_LIVE_START_ID_KEY]}"
        )
        return archive.write(
            Upsert(
                "samples",
                enrichment.enrich(
                    pending_df,
                    read_sample_contents(archive, pending_df, store_only=True),
                ),
            )
        )

    return commit_each_batch(
        archive,
        "run_live_archive",
        arrivals,
        lambda batch_df: ingestor.submissions(batch_df.filter("seq IS NOT NULL")),
        lambda batch_df: ingestor.downloads(batch_df.filter("task_id IS NOT NULL")),
        enrich_new_rows,
        every=every,
    )


class _BatchIngestor:
    """Micro-batch ingestion steps and the table caches they use for lookups."""

    def __init__(self, archive: Archive, site: str = SITE_NAME, now: int | None = None):
        self._archive = archive
        self._site = site
        self._now = now
        self._samples = AppendOnlyTableCache(archive, "samples", "sha256", "id")
        self._sources = AppendOnlyTableCache(archive, "sample_sources", "source", "id")
        self._submitted = AppendOnlyTableCache(archive, "submission_log", "seq")

    def submissions(self, batch_df: DataFrame) -> WrittenPaths:
        processed_df = self._submitted.near(batch_df)
        receipts_df = self._resolve(
            intake.build_submission_arrivals(batch_df).join(
                processed_df, "seq", "left_anti"
            )
        )
        return ingest_files(
            self._archive, receipts_df, batch_df, Append("submission_log", receipts_df)
        )[0]

    def downloads(self, batch_df: DataFrame) -> WrittenPaths:
        now = int(time.time()) if self._now is None else self._now
        tasks_df = self._archive.read_keys(
            "url_tasks", batch_df.selectExpr("task_id AS id")
        )
        receipts_df = self._resolve(
            downloads.build_download_arrivals(
                tasks_df, batch_df, now, self._site, answered_only=True
            )
        )
        task_upsert = Upsert(
            "url_tasks", downloads.set_task_timestamps(receipts_df, now)
        )
        contents_df = batch_df.selectExpr("task_id AS seq", "content")
        return ingest_files(
            self._archive,
            receipts_df,
            contents_df,
            task_upsert,
            log_downloads(receipts_df),
        )[0]

    def _resolve(self, arrivals: DataFrame) -> DataFrame:
        """Build receipts. Ids of deleted samples that still have sources are not reused, to avoid inheriting their history."""
        arrivals = materialize(arrivals)
        max_id_df = intake.highest_id(
            self._samples.highest_id(), self._sources.highest_id()
        )
        return intake.build_receipts(
            arrivals,
            self._samples.near(arrivals),
            self._sources.near(arrivals),
            max_id_df,
        )
