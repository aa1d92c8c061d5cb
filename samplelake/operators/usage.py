"""API usage analytics over the raw log and its daily rollups.

The data is skewed: one user may make a third of all calls. Every analysis therefore pre-aggregates calls into time
buckets map-side, so that a user's window partition is bounded by the time range rather than by call volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from samplelake.functions.times import utc_day
from samplelake.settings import DAY, LOGIN_ADDRESS_DAYS, WEEK
from samplelake.sources.scratch import materialize

SESSION_GAP_SECONDS = 1_800

BURST_WINDOW_SECONDS = 600
BURST_STEP_SECONDS = 300
BURST_CALLS = 100

_HAS_TS_AND_USER = "ts IS NOT NULL AND user_id IS NOT NULL"


def combined_usage(calls: DataFrame, daily_calls: DataFrame) -> DataFrame:
    """Union timestamped raw calls with the daily rollups as ``day``, ``endpoint``, ``user_id`` and ``calls``."""
    raw_calls = calls.filter("ts IS NOT NULL").withColumn("day", utc_day("ts"))
    return raw_calls.selectExpr("day", "endpoint", "user_id", "1L AS calls").union(
        daily_calls.selectExpr("day", "endpoint", "user_id", "call_count")
    )


def usage_history(usage: DataFrame) -> DataFrame:
    """Return total calls, calls without a user and a rolling seven-day total per day and endpoint."""
    window_7d = "OVER (PARTITION BY endpoint ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return (
        usage.groupBy("day", "endpoint")
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(if(user_id IS NULL, calls, 0)) AS calls_without_user"),
        )
        .selectExpr("*", f"sum(calls) {window_7d} AS calls_7d")
    )


def top_users(usage: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top users by call count, with their share of its calls and their most-called endpoint.

    Spark applies the top-N limit within each task before shuffling by month for the final ranking.
    """
    monthly = usage.selectExpr(
        "trunc(day, 'month') AS month", "endpoint", "user_id", "calls"
    )
    ranked_users = (
        monthly.filter("user_id IS NOT NULL")
        .groupBy("month", "user_id", "endpoint")
        .agg(expr("sum(calls) AS calls"))
        .groupBy("month", "user_id")
        .agg(
            expr("sum(calls) AS calls"),
            expr(
                "min(struct(-calls, endpoint)) FILTER (WHERE endpoint IS NOT NULL) AS favourite"
            ),
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY month ORDER BY calls DESC, user_id) AS position",
        )
        .filter(f"position <= {top_n}")
    )
    # Safe to broadcast: there is only one row per month.
    month_totals = broadcast(
        monthly.groupBy("month").agg(expr("sum(calls) AS month_calls"))
    )
    return ranked_users.join(month_totals, "month").selectExpr(
        "month",
        "position",
        "user_id",
        "calls",
        "calls / month_calls AS share",
        "favourite.endpoint AS top_endpoint",
    )


def peak_rates(calls: DataFrame) -> DataFrame:
    """Return each user's peak call count in any 60 seconds and any 24 hours, with the earliest start of each peak.

    Per-second counts are partitioned by user and week with a one-day lookahead, so a window partition has at most
    691,200 rows. Interval counts are differences of running sums; a sliding frame would be quadratic.
    """
    spans = {"minute": 60, "day": DAY}
    window_sql = "OVER (PARTITION BY user_id, week ORDER BY ts {} BETWEEN UNBOUNDED PRECEDING AND {})"
    prior_calls = f"sum(n) {window_sql.format('ROWS', 'CURRENT ROW')} - n"
    return (
        calls.filter(_HAS_TS_AND_USER)
        .groupBy("user_id", "ts")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"explode(sequence(floor((ts - {DAY}) / {WEEK}), floor(ts / {WEEK}))) AS week",
        )
        .selectExpr(
            "*",
            *(
                f"sum(n) {window_sql.format('RANGE', f'{seconds - 1} FOLLOWING')} - ({prior_calls}) AS in_{span}"
                for span, seconds in spans.items()
            ),
        )
        .filter(f"week = floor(ts / {WEEK})")
        .groupBy("user_id")
        .agg(
            expr("sum(n) AS n_calls"),
            *(
                expr(f"max(struct(in_{span} AS n, -ts AS earliness)) AS best_{span}")
                for span in spans
            ),
        )
        .selectExpr(
            "user_id",
            "n_calls",
            "best_minute.n AS peak_minute",
            "-best_minute.earliness AS peak_minute_start",
            "best_day.n AS peak_day",
            "-best_day.earliness AS peak_day_start",
        )
    )


def sessionize(calls: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each user's calls into sessions separated by more than ``gap_seconds`` of inactivity.

    Calls in the same fixed time bucket of ``gap_seconds`` always share a session, so sessions are built from
    buckets. With the default gap, a user has at most 48 buckets per day regardless of call volume.
    """
    endpoint_buckets = materialize(
        calls.filter(_HAS_TS_AND_USER)
        .groupBy("user_id", expr(f"floor(ts / {gap_seconds}) AS slot"), "endpoint")
        .agg(expr("min(ts) AS begins"), expr("max(ts) AS ends"), expr("count(*) AS n"))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    session_buckets = (
        endpoint_buckets.groupBy("user_id", "slot")
        .agg(expr("min(begins) AS begins"), expr("max(ends) AS ends"))
        .selectExpr(
            "*",
            f"if(begins - lag(ends) {user_window} <= {gap_seconds}, NULL, begins) AS opens_session",
        )
        .selectExpr("user_id", "slot", f"max(opens_session) {user_window} AS first_ts")
    )
    return (
        endpoint_buckets.join(session_buckets, ["user_id", "slot"])
        .groupBy("user_id", "first_ts")
        .agg(
            expr("max(ends) AS last_ts"),
            expr("sum(n) AS n_calls"),
            expr("count(DISTINCT endpoint) AS n_endpoints"),
        )
    )


def active_users(usage: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and new users, for every day of the history.

    An active day counts for its user until the span ends or their next active day, whichever comes first. This
    takes one +1 and one -1 delta per span, instead of exploding each row across 30 days.
    """
    spans = (1, 7, 30)
    user_window = "OVER (PARTITION BY user_id ORDER BY day_no)"
    deltas = [f"struct(day_no, {span} AS span, 1 AS step)" for span in spans]
    deltas += [
        f"struct(least(day_no + {span}, next_no) AS day_no, {span} AS span, -1 AS step)"
        for span in spans
    ]
    # Span 0 counts the new users.
    deltas += ["struct(day_no, 0 AS span, int(is_first) AS step)"]
    daily_deltas = (
        usage.filter("user_id IS NOT NULL")
        .selectExpr("user_id", "unix_date(day) AS day_no")
        .distinct()
        .selectExpr(
            "day_no",
            f"lead(day_no) {user_window} AS next_no",
            f"row_number() {user_window} = 1 AS is_first",
        )
        .selectExpr(f"inline(array({', '.join(deltas)}))")
        .groupBy("day_no")
        .agg(
            *(
                expr(f"sum(if(span = {span}, step, 0)) AS change_{span}")
                for span in (0, *spans)
            )
        )
    )
    # The unpartitioned windows below are safe: there is at most one row per day.
    day_window = "OVER (ORDER BY day_no)"
    return (
        daily_deltas.selectExpr(
            "day_no",
            "change_0 AS new_users",
            f"lead(day_no) {day_window} AS next_change",
            *(f"sum(change_{span}) {day_window} AS users_{span}d" for span in spans),
        )
        .selectExpr("*", "max(if(users_1d > 0, day_no, NULL)) OVER () AS last_active")
        .filter("day_no <= last_active")
        .selectExpr("*", "explode(sequence(day_no, next_change - 1)) AS each_no")
        .selectExpr(
            "date_from_unix_date(each_no) AS day",
            *(f"users_{span}d" for span in spans),
            "if(each_no = day_no, new_users, 0) AS new_users",
        )
    )


def retention_cohorts(usage: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first call."""
    months_since = "12 * (year(month) - year(cohort)) + month(month) - month(cohort)"
    return (
        usage.filter("user_id IS NOT NULL")
        .selectExpr("user_id", "trunc(day, 'month') AS month")
        .distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY user_id) AS cohort")
        .groupBy("cohort", expr(f"{months_since} AS months_since"))
        .agg(expr("count(*) AS n_users"))
        .selectExpr(
            "*", "n_users / max(n_users) OVER (PARTITION BY cohort) AS retention"
        )
    )


def usage_spikes(
    usage: DataFrame,
    factor: int = 10,
    lookback_days: int = 28,
    min_active_days: int = 5,
) -> DataFrame:
    """Find the days on which a user's calls were at least ``factor`` times the median of their recent active days."""
    window = f"""OVER (PARTITION BY user_id ORDER BY unix_date(day)
                       RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    return (
        usage.filter("user_id IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(expr("sum(calls) AS calls"))
        .selectExpr("*", f"collect_list(calls) {window} AS history")
        .filter(f"size(history) >= {min_active_days}")
        .selectExpr(
            "user_id",
            "day",
            "calls",
            "get(sort_array(history), int((size(history) - 1) div 2)) AS usual",
            "size(history) AS n_days",
        )
        .filter(f"calls >= {factor} * usual")
    )


def window_calls(calls: DataFrame) -> DataFrame:
    """Return the call count and the first and last call times per user and sliding window."""
    last_start = f"ts - pmod(ts, {BURST_STEP_SECONDS})"
    starts = ", ".join(
        f"{last_start} - {offset}"
        for offset in range(0, BURST_WINDOW_SECONDS, BURST_STEP_SECONDS)
    )
    return (
        calls.filter(_HAS_TS_AND_USER)
        .selectExpr("user_id", "ts", f"explode(array({starts})) AS window_start")
        .groupBy("user_id", "window_start")
        .agg(
            expr("count(*) AS n_calls"),
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
        )
    )


def merge_window_calls(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two ``window_calls`` results into one row per user and window."""
    grouped = earlier.unionByName(later).groupBy("user_id", "window_start")
    return grouped.agg(
        expr("sum(n_calls) AS n_calls"),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
    )


def shared_login_addresses(
    users: DataFrame,
    calls: DataFrame,
    now: int,
    lookback_days: int = LOGIN_ADDRESS_DAYS,
) -> DataFrame:
    """Find login IP addresses shared by multiple recently active accounts, and count those accounts' raw calls."""
    recent_users = users.filter(
        f"last_login >= {now - lookback_days * DAY} AND last_login_ip_address <> ''"
    )
    call_counts = calls.groupBy(expr("user_id AS id")).agg(expr("count(*) AS n"))
    return (
        recent_users.join(call_counts, "id", "left")
        .groupBy(expr("last_login_ip_address AS address"))
        .agg(
            expr("count(*) AS n_users"),
            expr("min(id) AS first_user_id"),
            expr("count(n) AS n_callers"),
            expr("coalesce(sum(n), 0) AS n_calls"),
        )
        .filter("n_users > 1")
    )
