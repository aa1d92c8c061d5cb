"""Content-addressed ingestion: deduplicate incoming files, assign sample ids and detect new sources.

Contents are hashed map-side. Only fingerprints are shuffled, and duplicates are pre-aggregated before the
shuffle, so a file submitted a billion times costs little more than hashing it each time.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from samplelake.functions.digests import with_digests
from samplelake.functions.filetypes import file_type
from samplelake.functions.times import utc_day
from samplelake.operators.ordering import with_row_number
from samplelake.operators.sifting import bitmap_filter_in_chunks
from samplelake.operators.skew import skew_join, prefilter_by_keys
from samplelake.sources.scratch import materialize


def drop_empty_payloads(df: DataFrame) -> DataFrame:
    """Drop rows whose ``content`` is null or empty."""
    return df.filter("length(content) > 0")


def fingerprint(df: DataFrame, wanted: str = "length(content) > 0") -> DataFrame:
    """Replace ``content`` with its ``md5``, ``sha1``, ``sha256`` and ``ftype``, all null unless ``wanted`` is true."""
    masked = df.withColumn("content", expr(f"CASE WHEN {wanted} THEN content END"))
    return (
        with_digests(masked)
        .withColumn("ftype", file_type("content"))
        .drop("content", "size")
    )


def build_submission_arrivals(submissions: DataFrame) -> DataFrame:
    """Return one fingerprinted arrival per ``seq``. An empty ``source_url`` becomes a null source."""
    arrivals = submissions.selectExpr(
        "seq",
        "content",
        "nullif(source_url, '') AS source",
        "submitted_at AS arrived_at",
    )
    return fingerprint(arrivals).distinct()


def highest_id(*tables: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``id`` across the tables, or 0 if there is none."""
    ids = reduce(DataFrame.union, (table.select("id") for table in tables))
    return ids.agg(expr("coalesce(max(id), 0) AS id"))


def assign_sample_ids(
    df: DataFrame, order_by: Sequence[str], last_id: DataFrame
) -> DataFrame:
    """Add consecutive ``id`` values in the given order, starting after ``last_id``."""
    return (
        with_row_number(df, order_by)
        .withColumn("id", col("position") + last_id.scalar())
        .drop("position")
    )


def resolve_arrivals(
    arrivals: DataFrame, samples: DataFrame, sources: DataFrame
) -> DataFrame:
    """Resolve arrivals against the catalog, returning a receipt with the ingestion outcome of each.

    Args:
        arrivals: One row per ``seq`` with ``source``, ``arrived_at`` and a fingerprint. Other columns pass
            through.

    Returns:
        The arrivals with ``novelty`` (``empty``, ``known``, ``new`` for the first occurrence of unknown content, or
        ``repeat``), ``sample_id``, and ``source_added`` for the first occurrence of a new (sample, source) pair.
        The result is materialized to keep all downstream writes consistent.
    """
    return build_receipts(materialize(arrivals), samples, sources, highest_id(samples))


def build_receipts(
    arrivals: DataFrame, samples: DataFrame, sources: DataFrame, last_id: DataFrame
) -> DataFrame:
    """Build receipts for materialized arrivals, assigning new ids after ``last_id``.

    ``samples`` and ``sources`` may be subsets, but must include every row that matches an arrival.
    """
    contents = _identify_contents(arrivals, samples, last_id)
    resolved = skew_join(arrivals, contents, ["sha256"], "seq").selectExpr(
        *arrivals.columns,
        "sample_id",
        """CASE WHEN sha256 IS NULL THEN 'empty' WHEN is_known THEN 'known'
                WHEN seq = first_seq THEN 'new' ELSE 'repeat' END AS novelty""",
    )
    existing_sources = prefilter_by_keys(
        sources, contents.selectExpr("sample_id AS id"), "id"
    )
    receipts = resolved.join(
        _first_new_source_arrivals(resolved, existing_sources), "seq", "left"
    )
    return materialize(receipts.fillna(False, "source_added"))


def _identify_contents(
    arrivals: DataFrame, samples: DataFrame, last_id: DataFrame
) -> DataFrame:
    """Return ``first_seq``, ``is_known`` and ``sample_id`` for each distinct content hash in the arrivals."""
    cataloged = prefilter_by_keys(samples, arrivals, "sha256").select("sha256", "id")
    contents = (
        arrivals.filter("sha256 IS NOT NULL")
        .select("sha256", "seq")
        .unionByName(cataloged, allowMissingColumns=True)
        .groupBy("sha256")
        .agg(expr("min(seq) AS first_seq"), expr("min(id) AS known_id"))
        .filter("first_seq IS NOT NULL")
        .selectExpr("*", "known_id IS NOT NULL AS is_known")
    )
    # Sort unknown contents first so that newly assigned ids have no gaps.
    return assign_sample_ids(contents, ["is_known", "first_seq"], last_id).selectExpr(
        "sha256", "first_seq", "is_known", "coalesce(known_id, id) AS sample_id"
    )


def _first_new_source_arrivals(resolved: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the first ``seq`` of each (sample, source) pair that is not yet in ``sources``."""
    sightings = resolved.filter("sample_id IS NOT NULL AND source IS NOT NULL")
    return (
        sightings.selectExpr("sample_id AS id", "source", "seq")
        .unionByName(sources.select("id", "source"), allowMissingColumns=True)
        .groupBy("id", "source")
        .agg(expr("min(seq) AS seq"), expr("bool_and(seq IS NOT NULL) AS source_added"))
        .filter("source_added")
        .select("seq", "source_added")
    )


def new_samples(receipts: DataFrame) -> DataFrame:
    """Build the catalog rows to insert from receipts. They stay pending until enrichment completes them."""
    return receipts.filter("novelty = 'new'").selectExpr(
        "sample_id AS id",
        "md5",
        "sha1",
        "sha256",
        "arrived_at AS added",
        "0 AS counter",
        "1 AS pending",
        "ftype",
        "CAST(NULL AS STRING) AS ssdeep",
        "CAST(NULL AS BIGINT) AS size",
    )


def new_sources(receipts: DataFrame) -> DataFrame:
    """Build the ``sample_sources`` rows to insert from receipts."""
    return receipts.filter("source_added").selectExpr(
        "sample_id AS id", "source", "arrived_at AS added"
    )


def new_blobs(receipts: DataFrame, contents: DataFrame) -> Iterator[DataFrame]:
    """Yield chunks of ``sha256`` and ``content`` to store, selected by the ``seq`` of each new file's first arrival."""
    for chunk in bitmap_filter_in_chunks(
        contents, receipts.filter("novelty = 'new'"), "seq"
    ):
        yield chunk.selectExpr("sha2(content, 256) AS sha256", "content")


def count_contents(submissions: DataFrame) -> DataFrame:
    """Return the ``sha256`` and ``n_submissions`` of each distinct non-empty payload."""
    by_content = drop_empty_payloads(submissions).groupBy(
        expr("sha2(content, 256) AS sha256")
    )
    return by_content.agg(expr("count(DISTINCT seq) AS n_submissions"))


def logged_contents(submission_log: DataFrame) -> DataFrame:
    """Summarize the log per content hash: submission count, whether it was already ``known``, and new sources."""
    return (
        submission_log.filter("novelty <> 'empty'")
        .groupBy("sha256")
        .agg(
            expr("min(seq) AS first_seq"),
            expr("count(*) AS n_submissions"),
            expr("bool_and(novelty = 'known') AS known"),
            expr("min(sample_id) AS sample_id"),
            expr("count_if(source_added) AS n_new_sources"),
        )
    )


def lookup_sample_ids(
    probes: DataFrame, samples: DataFrame, digest_col: str
) -> DataFrame:
    """Add ``id_by_<digest_col>``: the lowest id of a sample whose digest exactly matches the probe's, or null."""
    ids = (
        prefilter_by_keys(samples, probes, digest_col)
        .groupBy(digest_col)
        .agg(expr(f"min(id) AS id_by_{digest_col}"))
    )
    return skew_join(probes, ids, [digest_col], ", ".join(probes.columns)).select(
        *probes.columns, f"id_by_{digest_col}"
    )


def identify_submissions(submissions: DataFrame, samples: DataFrame) -> DataFrame:
    """Resolve each submission to catalog ids by md5 and by sha256. The ids can differ on an md5 collision."""
    probes = materialize(
        with_digests(submissions).select("seq", "md5", "sha256").distinct()
    )
    by_sha256 = lookup_sample_ids(
        probes.select("seq", "sha256"), samples, "sha256"
    ).drop("sha256")
    return lookup_sample_ids(probes, samples, "md5").join(by_sha256, "seq")


def intake_savings(submissions: DataFrame, samples: DataFrame) -> DataFrame:
    """Report daily counts of empty, new and duplicate submissions, with bytes stored and saved by deduplication."""
    arrivals = materialize(
        with_digests(submissions)
        .withColumn("day", utc_day("submitted_at"))
        .selectExpr("seq", "day", "sha256", "coalesce(size, 0) AS size")
        .distinct()
    )
    known_hashes = (
        prefilter_by_keys(samples, arrivals, "sha256").select("sha256").distinct()
    )
    new_contents = (
        arrivals.filter("size > 0")
        .groupBy("sha256")
        .agg(expr("min_by(day, seq) AS day"), expr("max(size) AS size"))
        .join(known_hashes, "sha256", "left_anti")
    )
    return (
        arrivals.select("day", "size")
        .unionByName(
            new_contents.selectExpr("day", "size AS new_size"), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(
            expr("count_if(size = 0) AS n_empty"),
            expr("count(new_size) AS n_new"),
            expr("count_if(size > 0) - count(new_size) AS n_duplicate"),
            expr("coalesce(sum(new_size), 0) AS bytes_stored"),
            expr("sum(size) - coalesce(sum(new_size), 0) AS bytes_saved"),
        )
    )
