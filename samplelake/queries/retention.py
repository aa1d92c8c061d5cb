"""Queries for data retention and routine maintenance."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.operators import retention
from samplelake.plans import maintenance
from samplelake.queries.catalog import API_CALLS_ALL_TIME_SQL
from samplelake.queries.common import AS_OF, sql_day, table, tables, trial_archive
from samplelake.queries.contents import BACKFILL_SAMPLE_SIZES_SQL
from samplelake.settings import DAY, PER_USER_CALL_DAYS, RAW_CALL_DAYS


def scrub_inactive_users(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Clear the IP addresses of users who have not logged in for 90 days and return all users."""
    return maintenance.scrub_inactive_users(trial_archive(spark, folder), now).rows


SCRUB_INACTIVE_USERS_SQL = """
SELECT id, last_login, if(scrubbed, '', last_login_ip_address) AS last_login_ip_address, scrubbed
FROM (SELECT *, (last_login < 1748174400 AND last_login_ip_address <> '') IS TRUE AS scrubbed FROM users)
"""


def expire_raw_calls(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Return the raw API calls retained after a rollup."""
    return retention.drop_expired_raw_calls(
        table(spark, folder, "api_calls"), now - RAW_CALL_DAYS * DAY
    )


EXPIRE_RAW_CALLS_SQL = "SELECT * FROM api_calls WHERE (ts < 1753358400) IS NOT TRUE"


def rollup_calls_daily(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Aggregate calls older than 30 days into daily counts."""
    expired_calls = retention.calls_before(
        table(spark, folder, "api_calls"), now - RAW_CALL_DAYS * DAY
    )
    return retention.count_calls_daily(expired_calls)


ROLLUP_CALLS_DAILY_SQL = f"""
SELECT {sql_day("ts")} AS day, endpoint, user_id, count(*) AS call_count
FROM api_calls WHERE ts < 1753358400 GROUP BY ALL
"""


def merge_daily_counts(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Merge calls older than 30 days into the daily counts, with one row per day, endpoint and user."""
    calls, daily_counts = tables(spark, folder, "api_calls", "api_calls_daily")
    expired_calls = retention.calls_before(calls, now - RAW_CALL_DAYS * DAY)
    return retention.merge_daily_counts(
        daily_counts, retention.count_calls_daily(expired_calls)
    )


MERGE_DAILY_COUNTS_SQL = f"""
SELECT day, endpoint, user_id, sum(call_count)::BIGINT AS call_count
FROM (FROM api_calls_daily UNION ALL {ROLLUP_CALLS_DAILY_SQL}) GROUP BY ALL
"""


def expire_user_days(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Return the daily rows that are within the per-user retention period or have a null ``user_id``."""
    return retention.drop_expired_user_days(
        table(spark, folder, "api_calls_daily"), now - PER_USER_CALL_DAYS * DAY
    )


EXPIRE_USER_DAYS_SQL = (
    "SELECT * FROM api_calls_daily WHERE day >= DATE '2024-08-23' OR user_id IS NULL"
)


def collapse_daily_calls(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Return the daily table with rows older than 365 days aggregated into daily totals per endpoint."""
    daily_counts = table(spark, folder, "api_calls_daily")
    return retention.collapse_daily_calls(daily_counts, now - PER_USER_CALL_DAYS * DAY)


COLLAPSE_DAILY_CALLS_SQL = """
SELECT day, endpoint, CASE WHEN day >= DATE '2024-08-23' THEN user_id END AS user_id,
       sum(call_count)::BIGINT AS call_count, count(user_id) FILTER (day < DATE '2024-08-23') AS n_collapsed
FROM api_calls_daily GROUP BY 1, 2, 3
"""


def rollup_api_calls(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Run the two-tier API log rollup and return the updated daily table and counts of the remaining raw calls."""
    return maintenance.roll_up_api_calls(trial_archive(spark, folder), now).rows


ROLLUP_API_CALLS_SQL = f"""
SELECT 'daily' AS tier, day, endpoint, CASE WHEN day >= DATE '2024-08-23' THEN user_id END AS user_id,
       sum(call_count)::BIGINT AS call_count
FROM ({MERGE_DAILY_COUNTS_SQL}) GROUP BY 2, 3, 4
UNION ALL
SELECT 'raw', {sql_day("ts")}, endpoint, user_id, count(*) FROM ({EXPIRE_RAW_CALLS_SQL}) GROUP BY 2, 3, 4
"""


def nightly_maintenance(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Run the four nightly jobs in order and return metrics on their changes."""
    return maintenance.nightly_maintenance(trial_archive(spark, folder), now).rows


NIGHTLY_MAINTENANCE_SQL = f"""
WITH sizes AS ({BACKFILL_SAMPLE_SIZES_SQL}), first_tier AS ({ROLLUP_CALLS_DAILY_SQL}),
second_tier AS (FROM ({MERGE_DAILY_COUNTS_SQL}) WHERE day < DATE '2024-08-23' AND user_id IS NOT NULL)
SELECT metric, coalesce(n, 0)::BIGINT AS n FROM (VALUES
    ('users_scrubbed', (SELECT count(*) FROM ({SCRUB_INACTIVE_USERS_SQL}) WHERE scrubbed)),
    ('objects_seen', (SELECT count(*) FROM objects)),
    ('sizes_filled', (SELECT count(*) FROM sizes WHERE outcome = 'filled')),
    ('sizes_still_null', (SELECT count(*) FROM sizes WHERE outcome = 'still_null')),
    ('tier1_removed', (SELECT sum(call_count) FROM first_tier)),
    ('tier1_summaries', (SELECT count(*) FROM first_tier)),
    ('tier2_removed', (SELECT count(*) FROM second_tier)),
    ('tier2_summaries', (SELECT count(DISTINCT (day, endpoint)) FROM second_tier)),
    ('stats_refreshed', 7),
    ('total_bytes', (SELECT sum(size) FROM sizes)),
    ('api_calls_all_time', ({API_CALLS_ALL_TIME_SQL}))
) metrics(metric, n)
"""


def anonymize_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the IDs of deleted accounts from the usage tables and return daily counts of affected calls."""
    return maintenance.anonymize_deleted_users(trial_archive(spark, folder)).rows


ANONYMIZE_DELETED_USERS_SQL = f"""
WITH usage AS (
    SELECT 'raw' AS tier, {sql_day("ts")} AS day, user_id, 1 AS n FROM api_calls
    UNION ALL SELECT 'daily', day, user_id, call_count FROM api_calls_daily
)
SELECT tier, day, sum(n)::BIGINT AS calls,
       sum(if(user_id IS NOT NULL AND id IS NULL, n, 0))::BIGINT AS calls_anonymized,
       sum(if(id IS NULL, n, 0))::BIGINT AS calls_without_user
FROM usage LEFT JOIN users ON id = user_id GROUP BY tier, day
"""
