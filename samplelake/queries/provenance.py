"""Queries for sample provenance."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.operators import provenance
from samplelake.queries.common import AS_OF, sql_host, table, tables
from samplelake.settings import DAY

_HOSTED_CTE = f"hosted AS (SELECT *, {sql_host('source')} AS host FROM sample_sources WHERE host IS NOT NULL)"


def _read_host_sample_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return provenance.host_sample_first_seen(table(spark, folder, "sample_sources"))


def sample_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's first source, first and last seen times, and distinct source and host counts."""
    return provenance.sample_provenance(
        *tables(spark, folder, "samples", "sample_sources")
    )


SAMPLE_PROVENANCE_SQL = f"""
SELECT id, count(DISTINCT source) AS n_sources, count(DISTINCT {sql_host("source")}) AS n_hosts,
       first(source ORDER BY s.added, source) AS first_source, min(s.added) AS first_seen,
       max(s.added) AS last_seen
FROM samples LEFT JOIN sample_sources s USING (id) GROUP BY id
"""


def source_host_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each host that has served samples, for use in building blocklists."""
    return provenance.host_profiles(*tables(spark, folder, "sample_sources", "samples"))


SOURCE_HOST_PROFILE_SQL = f"""
WITH {_HOSTED_CTE}, types AS (
    SELECT host, ftype, count(DISTINCT id) AS n FROM hosted JOIN samples USING (id)
    WHERE ftype NOT IN ('', '-', 'data') GROUP BY host, ftype
), reach AS (SELECT id, count(DISTINCT host) AS n_hosts FROM hosted GROUP BY id)
SELECT host, count(DISTINCT source) AS n_urls, count(DISTINCT id) AS n_samples,
       count(DISTINCT id) FILTER (n_hosts = 1) AS n_exclusive, min(added) AS first_seen, max(added) AS last_seen,
       (SELECT first(ftype ORDER BY n DESC, ftype) FROM types t WHERE t.host = h.host) AS top_ftype
FROM hosted h JOIN reach USING (id) GROUP BY host
"""


def url_payload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payload version history of each source that has served more than one file."""
    return provenance.payload_history(table(spark, folder, "sample_sources"))


URL_PAYLOAD_HISTORY_SQL = """
SELECT source, id, row_number() OVER in_order AS version, valid_from, lead(valid_from) OVER in_order AS valid_to
FROM (SELECT source, id, min(added) AS valid_from FROM sample_sources GROUP BY source, id)
WINDOW in_order AS (PARTITION BY source ORDER BY valid_from, id)
QUALIFY count(*) OVER (PARTITION BY source) > 1
"""


def host_spread_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return host-to-host propagation edges with sample counts and time lags."""
    return provenance.host_propagation_edges(
        _read_host_sample_first_seen(spark, folder)
    )


HOST_SPREAD_EDGES_SQL = f"""
WITH {_HOSTED_CTE}, lags AS (
    SELECT first(host) OVER in_order AS origin_host, host AS later_host, seen - first(seen) OVER in_order AS lag
    FROM (SELECT id, host, min(added) AS seen FROM hosted GROUP BY id, host)
    WINDOW in_order AS (PARTITION BY id ORDER BY seen, host)
)
SELECT origin_host, later_host, count(*) AS n_samples, min(lag) AS min_lag, avg(lag) AS mean_lag
FROM lags WHERE origin_host <> later_host GROUP BY ALL
"""


def distribution_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of hosts linked by shared samples."""
    return provenance.distribution_networks(_read_host_sample_first_seen(spark, folder))


def host_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hosts by how much sample propagation originates from them."""
    return provenance.host_rank(_read_host_sample_first_seen(spark, folder))


def pivot_distances(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Return the hop distance to each sample reachable from the last day's samples through shared hosts."""
    samples, sources = tables(spark, folder, "samples", "sample_sources")
    return provenance.pivot_distances(
        samples, provenance.host_sample_first_seen(sources), now - DAY
    )


def embedded_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Extract URLs embedded in stored files, with the number of known samples served by each URL's host."""
    return provenance.extract_embedded_urls(
        *tables(spark, folder, "blobs", "sample_sources")
    )


# URLs are matched against the hex-encoded content, with a space after each byte.
EMBEDDED_URLS_SQL = rf"""
WITH {_HOSTED_CTE}, found AS (
    SELECT sha256, unnest(regexp_extract_all(
        regexp_replace(hex(content), '..', '\0 ', 'g'),
        '[46]8 [57]4 [57]4 [57]0 (?:[57]3 )?3A 2F 2F (?:(?:2[^027]|3[^CE]|[456].|7[^F]) )+')) AS spaced
    FROM blobs
), urls AS (
    SELECT sha256, decode(unhex(replace(spaced, ' ', ''))) AS url, count(*) AS n_times, {sql_host("url")} AS host
    FROM found GROUP BY sha256, url
)
SELECT *, (SELECT count(DISTINCT id) FROM hosted h WHERE h.host = u.host) AS host_samples FROM urls u
"""
