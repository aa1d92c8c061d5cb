"""Streaming jobs that incrementally update statistics, alerts and feeds."""

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from samplelake.functions.text import host_of
from samplelake.operators import provenance, retention, statistics, usage
from samplelake.operators.skew import skew_join
from samplelake.session import session_settings
from samplelake.sources.archive import Append, Archive, Upsert, WrittenPaths
from samplelake.sources.scratch import materialize
from samplelake.streaming.history import AppendOnlyTableCache
from samplelake.streaming.runner import commit_each_batch

# Every state partition is checkpointed after each batch, and one row per year and type needs very few partitions.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def count_api_calls(
    archive: Archive, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add incoming calls to the daily usage table, and quarantine those without a timestamp.

    Each batch rewrites only the affected weeks. Calls counted here must not also be stored in
    ``api_calls``, or the rollup would double-count them.
    """

    def write_batch(batch_df: DataFrame) -> WrittenPaths:
        counts_df = retention.count_calls_daily(batch_df.filter("ts IS NOT NULL"))
        return archive.write(
            Upsert("api_calls_daily", counts_df, retention.merge_daily_counts),
            Append("undated_api_calls", batch_df.filter("ts IS NULL")),
        )

    return commit_each_batch(
        archive, "count_api_calls", calls, write_batch, every=every
    )


def track_catalog_figures(
    archive: Archive, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts, byte totals and timestamps per year and type in ``catalog_figures``."""

    def write_batch(updates_df: DataFrame) -> WrittenPaths:
        return archive.write(Upsert("catalog_figures", updates_df))

    stats_df = statistics.catalog_figures(samples)
    with session_settings(samples.sparkSession, _SMALL_STATE_SETTINGS):
        return commit_each_batch(
            archive,
            "track_catalog_figures",
            stats_df,
            write_batch,
            every=every,
            output_mode="update",
        )


def alert_on_bursts(
    archive: Archive,
    calls: DataFrame,
    every: str | None = None,
    threshold: int = usage.BURST_CALLS,
) -> StreamingQuery:
    """Upsert a row into ``burst_alerts`` for each user and ten-minute window with more than ``threshold`` calls.

    Counts are stored by day in the ``window_calls`` table rather than in streaming state. Late calls are
    therefore always counted, and each batch reads and rewrites only the affected days.
    """

    def write_batch(batch_df: DataFrame) -> WrittenPaths:
        counts_df = materialize(usage.window_calls(batch_df))
        totals_df = usage.merge_window_calls(
            archive.read_keys("window_calls", counts_df), counts_df
        )
        alerts_df = totals_df.filter(f"n_calls > {threshold}")
        return archive.write(
            Upsert("window_calls", totals_df), Upsert("burst_alerts", alerts_df)
        )

    return commit_each_batch(
        archive, "alert_on_bursts", calls, write_batch, every=every
    )


def watch_new_hosts(
    archive: Archive, submissions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``new_hosts`` feed of hosts that deliver files and were unknown when the stream started."""
    known_hosts_cache = AppendOnlyTableCache(
        copy(archive), "sample_sources", "host", host=host_of("source")
    )
    sightings_cache = AppendOnlyTableCache(
        archive, "new_host_sightings", "sha256", "host", "seq"
    )

    def write_batch(batch_df: DataFrame) -> WrittenPaths:
        incoming_df = materialize(provenance.host_submissions(batch_df))
        unknown_hosts_df = skew_join(
            incoming_df,
            known_hosts_cache.near(incoming_df).distinct(),
            ["host"],
            "seq",
            "left_anti",
        )
        prior_sightings_df = sightings_cache.near(incoming_df)
        new_sightings_df = materialize(
            unknown_hosts_df.join(prior_sightings_df, "seq", "left_anti")
        )
        hosts_df = provenance.update_host_feed(
            archive.read_keys("new_hosts", new_sightings_df.select("host").distinct()),
            new_sightings_df,
            prior_sightings_df,
        )
        return archive.write(
            Append("new_host_sightings", new_sightings_df),
            Upsert("new_hosts", hosts_df),
        )

    return commit_each_batch(
        archive, "watch_new_hosts", submissions, write_batch, every=every
    )
