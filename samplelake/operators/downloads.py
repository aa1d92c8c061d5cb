"""Download queue operations: select pending tasks, classify responses and mark tasks as finished."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, contains, expr, lit, when

from samplelake.functions.times import epoch_seconds, utc_time
from samplelake.operators.intake import fingerprint
from samplelake.operators.ordering import with_row_number
from samplelake.operators.skew import skew_join
from samplelake.settings import HOUR, MAX_DOWNLOAD_BYTES, SITE_NAME

# Sentinel the queue stores for a timestamp that has not been set yet.
UNSET_TIMESTAMP = "TIMESTAMP_NTZ '1970-01-01 00:00:01'"

IS_PENDING = f"(started_at <=> {UNSET_TIMESTAMP})"
IS_FINISHED = f"(started_at > {UNSET_TIMESTAMP} AND finished_at > {UNSET_TIMESTAMP})"

# Whether an outcome is terminal. Failures are terminal too and are not retried.
IS_HANDLED = "(outcome NOT IN ('not_pending', 'awaiting'))"


def get_pending_url_tasks(tasks: DataFrame) -> DataFrame:
    """Return tasks that no worker has started. A null start time does not count as pending."""
    return tasks.filter(IS_PENDING)


def flag_self_references(tasks: DataFrame, site: str = SITE_NAME) -> DataFrame:
    """Add ``is_self``: whether the URL contains the site name and may therefore be a self-reference."""
    return tasks.withColumn("is_self", contains("url", lit(site)))


def next_url_tasks(tasks: DataFrame, site: str = SITE_NAME) -> DataFrame:
    """Return pending tasks with their queue ``position``, numbered by ascending id."""
    pending = with_row_number(get_pending_url_tasks(tasks).select("id", "url"), ["id"])
    return flag_self_references(pending, site).select(
        "id", "position", "url", "is_self"
    )


def tasks_to_fetch(
    tasks: DataFrame, responses: DataFrame, site: str = SITE_NAME
) -> DataFrame:
    """Return the ``task_id`` and ``url`` of pending tasks without a response, excluding self-references."""
    external_tasks = flag_self_references(get_pending_url_tasks(tasks), site).filter(
        "NOT is_self"
    )
    fetched_ids = responses.select("task_id").distinct()
    return external_tasks.selectExpr("id AS task_id", "url").join(
        fetched_ids, "task_id", "left_anti"
    )


def classify_responses(
    responses: DataFrame, max_bytes: int = MAX_DOWNLOAD_BYTES
) -> DataFrame:
    """Add each response's ``outcome``: the first matching rejection reason, or ``accepted``."""
    return responses.selectExpr(
        "*",
        f"""CASE WHEN error IS NOT NULL OR status IS NULL THEN 'fetch_error'
                 WHEN status BETWEEN 400 AND 599 THEN 'http_error'
                 WHEN length(content) > {max_bytes} THEN 'too_large'
                 WHEN length(content) > 0 THEN 'accepted'
                 ELSE 'empty' END AS outcome""",
    )


def build_download_arrivals(
    tasks: DataFrame,
    responses: DataFrame,
    now: int,
    site: str = SITE_NAME,
    max_bytes: int = MAX_DOWNLOAD_BYTES,
    answered_only: bool = False,
) -> DataFrame:
    """Build an ingestion record for each pending task, with its ``outcome`` and, if accepted, its fingerprint.

    Self-referencing tasks get the outcome ``self``, and tasks without a response get ``awaiting``.
    Response bodies are classified and hashed before the join, so they are never shuffled.
    """
    classified = classify_responses(responses, max_bytes).selectExpr(
        "task_id AS id", "outcome", "content"
    )
    fingerprinted = fingerprint(classified, wanted="outcome = 'accepted'").distinct()
    pending = flag_self_references(get_pending_url_tasks(tasks), site)
    return pending.join(
        fingerprinted, "id", "inner" if answered_only else "left"
    ).selectExpr(
        *tasks.columns,
        "CASE WHEN is_self THEN 'self' ELSE coalesce(outcome, 'awaiting') END AS outcome",
        *(
            f"CASE WHEN NOT is_self THEN {column} END AS {column}"
            for column in ("md5", "sha1", "sha256", "ftype")
        ),
        "id AS seq",
        "nullif(url, '') AS source",
        f"CAST({now} AS BIGINT) AS arrived_at",
    )


def set_task_timestamps(tasks: DataFrame, now: int) -> DataFrame:
    """Set the start and finish time of every task with a terminal ``outcome``."""
    completed_at = when(expr(IS_HANDLED), utc_time(str(now)))
    return tasks.withColumns(
        {
            column: coalesce(completed_at, column)
            for column in ("started_at", "finished_at")
        }
    )


def apply_task_outcomes(tasks: DataFrame, outcomes: DataFrame, now: int) -> DataFrame:
    """Return the full updated queue, given all pending tasks with their ``outcome``. Other rows are not shuffled."""
    history = tasks.filter(f"NOT {IS_PENDING}").selectExpr(
        "*", "'not_pending' AS outcome"
    )
    return set_task_timestamps(outcomes, now).unionByName(
        history, allowMissingColumns=True
    )


def requeue_stranded_tasks(
    tasks: DataFrame, now: int, timeout_seconds: int = HOUR
) -> DataFrame:
    """Reset unfinished tasks that started more than ``timeout_seconds`` ago, and add a ``requeued`` flag."""
    is_unfinished = expr(
        f"started_at > {UNSET_TIMESTAMP} AND coalesce(finished_at = {UNSET_TIMESTAMP}, true)"
    )
    is_timed_out = coalesce(
        is_unfinished & (epoch_seconds("started_at") < now - timeout_seconds),
        lit(False),
    )
    return tasks.withColumn("requeued", is_timed_out).withColumns(
        {
            column: expr(f"if(requeued, {UNSET_TIMESTAMP}, {column})")
            for column in ("started_at", "finished_at")
        }
    )


def get_downloaded_samples(download_log: DataFrame) -> DataFrame:
    """Return the ``id`` and distinct URL count (``n_sources``) of each sample added by a logged download."""
    return (
        download_log.filter("outcome = 'accepted'")
        .groupBy(expr("sample_id AS id"))
        .agg(
            expr("bool_or(novelty = 'new') AS is_new"),
            expr("count(DISTINCT url) AS n_sources"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def logged_outcomes(download_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each logged task's outcome, and whether its content and source were known before the log began."""
    new_samples = download_log.filter("novelty = 'new'").selectExpr(
        "sample_id", "true AS is_new"
    )
    recorded_sources = sources.selectExpr(
        "id AS sample_id", "source AS url", "true AS was_recorded"
    ).distinct()
    preexisting_sources = recorded_sources.join(
        download_log.filter("source_added"), ["sample_id", "url"], "left_anti"
    )
    flagged_log = skew_join(download_log, new_samples, ["sample_id"], "task_id")
    return skew_join(
        flagged_log, preexisting_sources, ["sample_id", "url"], "task_id"
    ).selectExpr(
        "task_id",
        "outcome",
        "sha256",
        "if(outcome = 'accepted', is_new IS NULL, NULL) AS known",
        "sample_id",
        "if(outcome = 'accepted', was_recorded IS NOT NULL, NULL) AS source_known",
    )
