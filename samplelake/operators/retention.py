"""Data retention: API log rollups and removal of personally identifiable information (PII)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from samplelake.functions.times import epoch_to_date, utc_day
from samplelake.operators.skew import skew_join
from samplelake.settings import DAY, LOGIN_ADDRESS_DAYS

DAILY_KEY = ("day", "endpoint", "user_id")


def count_calls_daily(calls: DataFrame) -> DataFrame:
    """Aggregate raw calls into counts per day, endpoint and user."""
    return (
        calls.withColumn("day", utc_day("ts"))
        .groupBy(*DAILY_KEY)
        .agg(expr("count(*) AS call_count"))
    )


def calls_before(calls: DataFrame, cutoff: int) -> DataFrame:
    """Return the raw calls older than ``cutoff``, which are eligible for rollup."""
    return calls.filter(f"ts < {cutoff}")


def drop_expired_raw_calls(calls: DataFrame, cutoff: int) -> DataFrame:
    """Drop the calls selected by ``calls_before``. Calls with a null timestamp are kept."""
    return calls.filter(f"ts >= {cutoff} OR ts IS NULL")


def merge_daily_counts(daily: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` counts to the daily table, returning one row per key. Null key values compare as equal."""
    return (
        daily.unionByName(delta)
        .groupBy(*DAILY_KEY)
        .agg(expr("sum(call_count) AS call_count"))
    )


def is_expired_user_day(cutoff: int) -> Column:
    """Return a predicate matching daily rows that have a user id and predate the cutoff's UTC date."""
    return expr(f"day < DATE '{epoch_to_date(cutoff)}' AND user_id IS NOT NULL")


def drop_expired_user_days(daily: DataFrame, cutoff: int) -> DataFrame:
    """Drop expired per-user rows, keeping the daily rows that a rollup does not collapse."""
    return daily.filter(~is_expired_user_day(cutoff))


def collapse_daily_calls(daily: DataFrame, cutoff: int, *measures: Column) -> DataFrame:
    """Aggregate expired per-user rows into daily endpoint totals. ``n_collapsed`` counts the rows merged into each."""
    return (
        daily.withColumn("is_expired", is_expired_user_day(cutoff))
        .groupBy("day", "endpoint", expr("if(is_expired, NULL, user_id) AS user_id"))
        .agg(
            expr("sum(call_count) AS call_count"),
            expr("count_if(is_expired) AS n_collapsed"),
            *measures,
        )
    )


def roll_up(
    calls: DataFrame, daily: DataFrame, raw_cutoff: int, user_cutoff: int
) -> DataFrame:
    """Apply both retention tiers to the daily table: merge in expired raw calls, then collapse expired per-user rows.

    Each row includes rollup metrics: ``n_raw_calls`` and the resulting ``n_summaries`` from the first tier,
    and ``n_collapsed`` from the second.
    """
    expired_calls = calls_before(calls, raw_cutoff).withColumn("day", utc_day("ts"))
    first_tier = (
        expired_calls.selectExpr(*DAILY_KEY, "1L AS call_count", "true AS is_raw")
        .union(daily.selectExpr(*DAILY_KEY, "call_count", "false"))
        .groupBy(*DAILY_KEY)
        .agg(
            expr("sum(call_count) AS call_count"),
            expr("count_if(is_raw) AS n_raw_calls"),
        )
    )
    return collapse_daily_calls(
        first_tier,
        user_cutoff,
        expr("sum(n_raw_calls) AS n_raw_calls"),
        expr("count_if(n_raw_calls > 0) AS n_summaries"),
    )


def scrub_inactive_users(
    users: DataFrame, now: int, retention_days: int = LOGIN_ADDRESS_DAYS
) -> DataFrame:
    """Clear the IP address of users whose last login is older than ``retention_days`` and add a ``scrubbed`` flag."""
    should_scrub = (
        f"last_login < {now - retention_days * DAY} AND last_login_ip_address <> ''"
    )
    return users.selectExpr(
        "*", f"coalesce({should_scrub}, false) AS scrubbed"
    ).withColumn(
        "last_login_ip_address", expr("if(scrubbed, '', last_login_ip_address)")
    )


def deleted_user_ids(calls: DataFrame, daily: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values in the usage tables that have no matching account."""
    referenced_ids = (
        calls.select("user_id")
        .union(daily.select("user_id"))
        .filter("user_id IS NOT NULL")
        .distinct()
    )
    return referenced_ids.join(
        users.selectExpr("id AS user_id"), "user_id", "left_anti"
    )


def anonymize_user_ids(usage: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Set ``user_id`` to null for the given ids, which must be distinct, and add an ``anonymized`` flag."""
    flags = user_ids.selectExpr("user_id", "true AS anonymized")
    flagged = skew_join(usage, flags, ["user_id"], ", ".join(usage.columns)).fillna(
        False, "anonymized"
    )
    return flagged.withColumn("user_id", expr("if(anonymized, NULL, user_id)"))


def anonymized_per_day(calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Count total, anonymized and null-user calls per tier and day. Both inputs come from ``anonymize_user_ids``."""
    raw = (
        calls.withColumn("day", utc_day("ts"))
        .drop("ts")
        .selectExpr("*", "1L AS call_count", "'raw' AS tier")
    )
    return (
        raw.unionByName(daily.selectExpr("*", "'daily' AS tier"))
        .groupBy("tier", "day")
        .agg(
            expr("sum(call_count) AS calls"),
            expr("sum(if(anonymized, call_count, 0)) AS calls_anonymized"),
            expr("sum(if(user_id IS NULL, call_count, 0)) AS calls_without_user"),
        )
    )


def pii_rows_per_day(users: DataFrame, calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Count total rows, rows with PII (an IP address or user id) and total calls per ``table_name`` and ``day``."""
    has_user_id = col("user_id").isNotNull()
    combined = (
        users.select(
            lit("users"),
            utc_day("last_login"),
            col("last_login_ip_address") != "",
            lit(0),
        )
        .union(calls.select(lit("api_calls"), utc_day("ts"), has_user_id, lit(1)))
        .union(daily.select(lit("api_calls_daily"), "day", has_user_id, "call_count"))
        .toDF("table_name", "day", "is_personal", "calls")
    )
    return combined.groupBy("table_name", "day").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(is_personal) AS n_personal"),
        expr("sum(calls) AS calls"),
    )
