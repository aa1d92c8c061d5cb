"""Sample provenance: sources, their hosts, and file propagation between hosts.

The data is heavily skewed: a single sample or host may account for a third of all source rows. Hosts are
therefore linked through one representative host per sample, never by enumerating all pairs of a sample's hosts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from samplelake.functions.filetypes import is_informative
from samplelake.functions.text import host_of, extract_urls
from samplelake.operators.graph import connected_components, bfs_through_hubs, page_rank
from samplelake.operators.intake import drop_empty_payloads
from samplelake.operators.ordering import with_row_number_and_lead
from samplelake.operators.skew import skew_join, materialize_for_size_stats
from samplelake.sources.scratch import materialize


def with_host(sources: DataFrame) -> DataFrame:
    """Add each source's ``host``, which is null for free text."""
    return sources.withColumn("host", host_of("source"))


def host_sample_first_seen(sources: DataFrame) -> DataFrame:
    """Return the ``first_seen`` time of each distinct (``id``, ``host``) pair. The result is materialized."""
    pairs = (
        with_host(sources).groupBy("id", "host").agg(expr("min(added) AS first_seen"))
    )
    return materialize(pairs).filter("host IS NOT NULL")


def sample_provenance(samples: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each sample's source and host counts, first source, and first and last seen times."""
    source_stats = (
        with_host(sources)
        .groupBy("id", "host")
        .agg(
            expr("count(DISTINCT source) AS n_sources"),
            expr("min(struct(added, source)) AS first"),
            expr("max(added) AS last_seen"),
        )
        .groupBy("id")
        .agg(
            expr("sum(n_sources) AS n_sources"),
            expr("count(host) AS n_hosts"),
            expr("min(first) AS first"),
            expr("max(last_seen) AS last_seen"),
        )
    )
    return samples.join(source_stats, "id", "left").selectExpr(
        "id",
        "coalesce(n_sources, 0) AS n_sources",
        "coalesce(n_hosts, 0) AS n_hosts",
        "first.source AS first_source",
        "first.added AS first_seen",
        "last_seen",
    )


def host_profiles(sources: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each host's URL, sample and exclusive sample counts, active period, and most common file type."""
    sightings = host_sample_first_seen(sources)
    file_types = samples.filter(is_informative("ftype")).select("id", "ftype")
    by_sample = (
        sightings.groupBy("id")
        .agg(expr("count(*) AS n_hosts"))
        .join(file_types, "id", "left")
    )
    sample_stats = (
        skew_join(sightings, by_sample, ["id"], "host")
        .groupBy("host", "ftype")
        .agg(expr("count(*) AS n"), expr("count_if(n_hosts = 1) AS n_exclusive"))
        .groupBy("host")
        .agg(
            expr("sum(n) AS n_samples"),
            expr("sum(n_exclusive) AS n_exclusive"),
            expr(
                "min(struct(-n, ftype)) FILTER (WHERE ftype IS NOT NULL) AS commonest"
            ),
        )
    )
    url_stats = (
        with_host(sources)
        .groupBy("host")
        .agg(
            expr("count(DISTINCT source) AS n_urls"),
            expr("min(added) AS first_seen"),
            expr("max(added) AS last_seen"),
        )
    )
    return url_stats.join(sample_stats, "host").selectExpr(
        "host",
        "n_urls",
        "n_samples",
        "n_exclusive",
        "first_seen",
        "last_seen",
        "commonest.ftype AS top_ftype",
    )


def payload_history(sources: DataFrame) -> DataFrame:
    """For sources that served multiple samples, return each sample as a ``version`` with its validity interval."""
    first_seen = sources.groupBy("source", "id").agg(expr("min(added) AS valid_from"))
    return (
        with_row_number_and_lead(
            first_seen, "source", ["valid_from", "id"], "valid_from"
        )
        .filter("position > 1 OR next_value IS NOT NULL")
        .selectExpr(
            "source",
            "id",
            "position AS version",
            "valid_from",
            "next_value AS valid_to",
        )
    )


def host_propagation_edges(sightings: DataFrame) -> DataFrame:
    """Build edges from each sample's origin host to its later hosts, with sample count and lag per host pair."""
    origins = sightings.groupBy("id").agg(
        expr("min(struct(first_seen, host)) AS origin")
    )
    return (
        skew_join(sightings, origins, ["id"], "host", "inner")
        .filter("host <> origin.host")
        .groupBy(expr("origin.host AS origin_host"), expr("host AS later_host"))
        .agg(
            expr("count(*) AS n_samples"),
            expr("min(first_seen - origin.first_seen) AS min_lag"),
            expr("avg(first_seen - origin.first_seen) AS mean_lag"),
        )
    )


def distribution_networks(sightings: DataFrame) -> DataFrame:
    """Group hosts that are directly or transitively connected by shared samples.

    Each host uses its lowest sample id as its node id and is linked to the lowest node serving each of its samples.
    """
    hosts = materialize(sightings.groupBy("host").agg(expr("min(id) AS node")))
    sample_nodes = skew_join(sightings, hosts, ["host"], "id", "inner").select(
        "id", "node"
    )
    anchors = materialize(sample_nodes.groupBy("id").agg(expr("min(node) AS anchor")))
    edges = (
        skew_join(sample_nodes, anchors, ["id"], "node", "inner")
        .selectExpr("node AS a", "anchor AS b")
        .distinct()
    )
    components = connected_components(edges)

    def with_component(df: DataFrame, salt_by: str) -> DataFrame:
        joined = skew_join(df, components, ["node"], salt_by)
        return joined.withColumn("component", expr("coalesce(component, node)"))

    sample_counts = anchors.groupBy(expr("anchor AS node")).agg(expr("count(*) AS n"))
    networks = (
        with_component(
            hosts.unionByName(sample_counts, allowMissingColumns=True), "host"
        )
        .groupBy("component")
        .agg(
            expr("min(host) AS network"),
            expr("count(host) AS n_hosts"),
            expr("sum(n) AS n_samples"),
        )
    )
    members = skew_join(
        with_component(hosts, "host"), networks, ["component"], "host", "inner"
    )
    return members.select("host", "network", "n_hosts", "n_samples")


def host_rank(sightings: DataFrame) -> DataFrame:
    """Compute PageRank over hosts, with edges from each host to the origin hosts of its samples."""
    edges = host_propagation_edges(sightings).selectExpr(
        "later_host AS source", "origin_host AS target", "n_samples AS weight"
    )
    return page_rank(sightings.selectExpr("host AS node").distinct(), edges).toDF(
        "host", "rank"
    )


def pivot_distances(samples: DataFrame, sightings: DataFrame, since: int) -> DataFrame:
    """Return the hop count of every sample reachable via shared hosts from samples added at or after ``since``."""
    start_nodes = samples.filter(f"added >= {since}").selectExpr("id AS node")
    reached = bfs_through_hubs(
        sightings.selectExpr("id AS node", "host AS hub"), start_nodes
    )
    return reached.toDF("id", "hops", "start_id")


def extract_embedded_urls(blobs: DataFrame, sources: DataFrame) -> DataFrame:
    """Extract the URLs embedded in each blob, with the number of known samples served by each URL's host."""
    urls = (
        blobs.select("sha256", explode(extract_urls("content")).alias("url"))
        .groupBy("sha256", "url")
        .agg(expr("count(*) AS n_times"))
        .withColumn("host", host_of("url"))
    )
    sample_counts = (
        with_host(sources)
        .groupBy("host")
        .agg(expr("count(DISTINCT id) AS host_samples"))
    )
    return skew_join(
        materialize_for_size_stats(urls),
        materialize_for_size_stats(sample_counts),
        ["host"],
        "sha256, url",
    ).selectExpr(*urls.columns, "coalesce(host_samples, 0) AS host_samples")


def host_submissions(submissions: DataFrame) -> DataFrame:
    """Return the distinct non-empty submissions whose source URL has a ``host``."""
    return (
        drop_empty_payloads(submissions)
        .withColumn("host", host_of("source_url"))
        .filter("host IS NOT NULL")
        .selectExpr(
            "seq", "host", "source_url", "submitted_at", "sha2(content, 256) AS sha256"
        )
        .distinct()
    )


def update_host_feed(
    feed: DataFrame, new_submissions: DataFrame, prior_submissions: DataFrame
) -> DataFrame:
    """Merge ``new_submissions`` into the per-host feed without recounting a host's files in ``prior_submissions``."""
    first_submission = expr("min(struct(submitted_at, seq, source_url)) AS first")
    known_files = prior_submissions.selectExpr(
        "host", "sha256", "0 AS n_files"
    ).distinct()
    by_file = new_submissions.groupBy("host", "sha256").agg(
        first_submission, expr("count(*) AS n_submissions")
    )
    return (
        by_file.join(known_files, ["host", "sha256"], "left")
        .selectExpr("host", "first", "n_submissions", "coalesce(n_files, 1) AS n_files")
        .union(
            feed.selectExpr(
                "host",
                "struct(first_seen, first_seq, first_url)",
                "n_submissions",
                "n_files",
            )
        )
        .groupBy("host")
        .agg(
            F.min("first").alias("first"),
            *(F.sum(name).alias(name) for name in ("n_submissions", "n_files")),
        )
        .selectExpr(
            "host",
            "first.submitted_at AS first_seen",
            "first.source_url AS first_url",
            "n_submissions",
            "n_files",
            "first.seq AS first_seq",
        )
    )
