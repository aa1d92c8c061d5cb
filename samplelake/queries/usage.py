"""Queries for API usage analytics."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.operators import sketches, usage
from samplelake.plans import summaries
from samplelake.queries.common import AS_OF, SQL_USAGE, table, tables, trial_archive


def _read_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.combined_usage(*tables(spark, folder, "api_calls", "api_calls_daily"))


def api_usage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return call counts per day and endpoint, combining the raw log with its rollups."""
    return usage.usage_history(_read_usage(spark, folder))


API_USAGE_HISTORY_SQL = f"""
WITH {SQL_USAGE}, days AS (
    SELECT day, endpoint, sum(calls)::BIGINT AS calls,
           sum(if(user_id IS NULL, calls, 0))::BIGINT AS calls_without_user
    FROM usage GROUP BY day, endpoint
)
SELECT *, (SELECT sum(calls) FROM days o
           WHERE o.endpoint IS NOT DISTINCT FROM d.endpoint AND o.day BETWEEN d.day - 6 AND d.day
          )::BIGINT AS calls_7d
FROM days d
"""


def top_api_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten users by call count, with each user's most-called endpoint."""
    return usage.top_users(_read_usage(spark, folder))


TOP_API_USERS_SQL = f"""
WITH {SQL_USAGE}, by_endpoint AS (
    SELECT date_trunc('month', day)::DATE AS month, user_id, endpoint, sum(calls) AS n FROM usage GROUP BY ALL
), by_user AS (
    SELECT month, user_id, sum(n)::BIGINT AS calls, calls / sum(calls) OVER (PARTITION BY month) AS share,
           any_value(endpoint ORDER BY n DESC, endpoint) AS top_endpoint
    FROM by_endpoint GROUP BY month, user_id
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY calls DESC, user_id)::INTEGER AS position,
       user_id, calls, share, top_endpoint
FROM by_user WHERE user_id IS NOT NULL QUALIFY position <= 10
"""


def api_peak_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's peak call counts over one-minute and 24-hour windows, for setting rate limits."""
    return usage.peak_rates(table(spark, folder, "api_calls"))


API_PEAK_RATES_SQL = """
WITH spans AS (
    SELECT user_id, ts, count(*) OVER (by_user RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS in_minute,
           count(*) OVER (by_user RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS in_day
    FROM api_calls WHERE ts IS NOT NULL AND user_id IS NOT NULL
    WINDOW by_user AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, count(*) AS n_calls,
       max(in_minute) AS peak_minute, first(ts ORDER BY in_minute DESC, ts) AS peak_minute_start,
       max(in_day) AS peak_day, first(ts ORDER BY in_day DESC, ts) AS peak_day_start
FROM spans GROUP BY user_id
"""


def api_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's raw calls, starting a new session after more than 30 minutes of inactivity."""
    return usage.sessionize(table(spark, folder, "api_calls"))


API_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS after_pause
    FROM api_calls WHERE ts IS NOT NULL AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM paused
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_calls,
       count(DISTINCT endpoint) AS n_endpoints
FROM numbered GROUP BY user_id, session
"""


def api_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts, plus new users, for each day."""
    return usage.active_users(_read_usage(spark, folder))


API_ACTIVE_USERS_SQL = f"""
WITH {SQL_USAGE}, active AS (
    SELECT DISTINCT user_id, day AS seen, min(day) OVER (PARTITION BY user_id) AS first_seen
    FROM usage WHERE user_id IS NOT NULL
), days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS users_1d,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
FROM days LEFT JOIN active ON seen BETWEEN day - 29 AND day GROUP BY day
"""


def api_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by first active month."""
    return usage.retention_cohorts(_read_usage(spark, folder))


API_RETENTION_COHORTS_SQL = f"""
WITH {SQL_USAGE}, cohorts AS (
    SELECT user_id, date_trunc('month', min(day))::DATE AS cohort, count(*) OVER (PARTITION BY cohort) AS size
    FROM usage WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort, date_diff('month', cohort, date_trunc('month', day))::INTEGER AS months_since,
       count(DISTINCT user_id) AS n_users, n_users / max(size) AS retention
FROM usage JOIN cohorts USING (user_id) GROUP BY cohort, months_since
"""


def api_usage_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with at least 10x a user's baseline call count, which may indicate a leaked key or runaway script."""
    return usage.usage_spikes(_read_usage(spark, folder))


API_USAGE_SPIKES_SQL = f"""
WITH {SQL_USAGE}, days AS (SELECT user_id, day, sum(calls)::BIGINT AS calls FROM usage GROUP BY ALL)
SELECT d.user_id, d.day, d.calls, list(h.calls ORDER BY h.calls)[(count(*) + 1) // 2] AS usual,
       count(*)::INTEGER AS n_days
FROM days d JOIN days h ON h.user_id = d.user_id AND h.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.user_id, d.day, d.calls HAVING n_days >= 5 AND d.calls >= 10 * usual
"""


def shared_login_addresses(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Return IP addresses shared by multiple recently active accounts, with their combined call counts."""
    return usage.shared_login_addresses(
        *tables(spark, folder, "users", "api_calls"), now
    )


SHARED_LOGIN_ADDRESSES_SQL = """
SELECT last_login_ip_address AS address, count(DISTINCT id) AS n_users, min(id) AS first_user_id,
       count(DISTINCT user_id) AS n_callers, count(user_id) AS n_calls
FROM users LEFT JOIN api_calls ON user_id = id
WHERE last_login >= 1748174400 AND last_login_ip_address <> ''
GROUP BY address HAVING n_users > 1
"""


def approx_distinct_api_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write a user cardinality sketch per day and endpoint, then estimate monthly distinct users from them."""
    return summaries.summarize_api_users(trial_archive(spark, folder)).rows


def approx_heavy_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Find (user, endpoint) pairs that account for at least 0.2% of raw calls, using bounded memory."""
    return sketches.heavy_hitters(table(spark, folder, "api_calls"))
