"""Download queue history metrics: latency, backlog and sample yield per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from samplelake.functions.times import epoch_seconds, utc_time
from samplelake.operators.downloads import IS_FINISHED, UNSET_TIMESTAMP
from samplelake.operators.ordering import with_row_number_and_lead
from samplelake.operators.skew import (
    skew_join,
    prefilter_by_keys,
    materialize_for_size_stats,
)
from samplelake.settings import HOUR
from samplelake.sources.scratch import materialize, materialize_with_metric

PERCENTILES = (50, 95)

# Columns identifying a finished task's URL and time interval.
INTERVAL_KEY = ("url", "began", "ended")

_TIME_BUCKET_KEY = ("url", "scale", "tick")

# Bucket width for cumulative histogram counts. Any range of 32-bit timestamps has at most this many buckets.
_HISTOGRAM_BUCKET_SECONDS = 1 << 16


def queue_latency(tasks: DataFrame) -> DataFrame:
    """Compute exact percentiles of task wait and run times, in seconds, per creation day.

    Percentiles are derived from a histogram to avoid sorting or collecting all tasks of a high-volume day.
    """
    has_valid_times = f"started_at > {UNSET_TIMESTAMP} AND created_at <= started_at AND started_at <= finished_at"
    durations = "'wait', bigint(started_at - created_at), 'run', bigint(finished_at - started_at)"
    dated_tasks = tasks.filter("created_at IS NOT NULL").selectExpr(
        "*", "CAST(created_at AS DATE) AS day"
    )
    histogram = (
        dated_tasks.filter(has_valid_times)
        .selectExpr("day", f"stack(2, {durations}) AS (phase, seconds)")
        .groupBy("day", "phase", "seconds")
        .agg(expr("count(*) AS n"))
    )
    percentile_exprs = (
        expr(
            f"min(seconds) FILTER (WHERE phase = '{phase}' AND 100 * n_up_to >= {rank} * n_all) AS {phase}_p{rank}"
        )
        for phase in ("wait", "run")
        for rank in PERCENTILES
    )
    cumulative = _with_cumulative_counts(histogram, ["day", "phase"])
    percentiles = cumulative.groupBy("day").agg(
        expr("max(n_all) AS n_timed"), *percentile_exprs
    )
    daily_counts = dated_tasks.groupBy("day").agg(expr("count(*) AS n_tasks"))
    return daily_counts.join(percentiles, "day", "left").fillna(0, "n_timed")


def _with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's running total (``n_up_to``) and total (``n_all``) from a histogram of ``n`` by ``seconds``.

    Sums are computed in two levels, within and across buckets, so no window partition exceeds 65,536 rows.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    bucketed = histogram.withColumn(
        "band", expr(f"seconds div {_HISTOGRAM_BUCKET_SECONDS}")
    )
    bucket_totals = (
        bucketed.groupBy(*keys, "band")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            *keys,
            "band",
            f"sum(n) OVER ({partition_clause} ORDER BY band) - n AS in_lower_bands",
            f"sum(n) OVER ({partition_clause}) AS n_all",
        )
    )
    return (
        bucketed.selectExpr(
            "*", f"sum(n) OVER ({partition_clause}, band ORDER BY seconds) AS in_band"
        )
        .join(bucket_totals, [*keys, "band"])
        .selectExpr(*keys, "seconds", "in_lower_bands + in_band AS n_up_to", "n_all")
    )


def queue_backlog(tasks: DataFrame, start: int, end: int) -> DataFrame:
    """Count waiting and open tasks at each hour from ``start`` to ``end``, inclusive.

    Each task emits a +1 and a -1 delta per phase, regardless of duration. The counts are their running sums.
    """
    last_hour = (end - start) // HOUR
    task_times = tasks.filter(
        "created_at IS NOT NULL AND started_at IS NOT NULL"
    ).select(
        epoch_seconds("created_at").alias("created"),
        epoch_seconds(f"nullif(started_at, {UNSET_TIMESTAMP})").alias("started"),
        epoch_seconds(f"nullif(finished_at, {UNSET_TIMESTAMP})").alias("finished"),
    )

    def ceil_hour_sql(column: str) -> str:
        """Build SQL that rounds a timestamp up to an hour index. Nulls (not yet occurred) map past the last hour."""
        return f"greatest(0, coalesce(ceil(({column} - {start}) / {HOUR}), {last_hour + 1}))"

    deltas = (
        task_times.selectExpr(
            "stack(2, true, created, started, false, started, finished) AS (waits, since, until)"
        )
        .selectExpr(
            "waits",
            f"{ceil_hour_sql('since')} AS up",
            f"{ceil_hour_sql('until')} AS down",
        )
        .filter("up < down")
        .selectExpr("waits", "stack(2, up, 1, down, -1) AS (hour_no, step)")
        .filter(f"hour_no <= {last_hour}")
    )
    hour_spine = tasks.sparkSession.range(last_hour + 1).selectExpr("true", "id", "0")
    # Aggregation leaves one row per hour, so the unpartitioned window is bounded by the period length.
    return (
        deltas.union(hour_spine)
        .groupBy("hour_no")
        .agg(
            expr("sum(if(waits, step, 0)) AS waiting"),
            expr("sum(if(waits, 0, step)) AS open"),
        )
        .select(
            utc_time(f"{start} + hour_no * {HOUR}").alias("hour"),
            expr("sum(waiting) OVER (ORDER BY hour_no) AS n_waiting"),
            expr("sum(open) OVER (ORDER BY hour_no) AS n_open"),
        )
    )


def finished_task_intervals(tasks: DataFrame) -> DataFrame:
    """Return finished tasks with their start and finish times in epoch seconds as ``began`` and ``ended``."""
    return tasks.filter(IS_FINISHED).withColumns(
        {"began": epoch_seconds("started_at"), "ended": epoch_seconds("finished_at")}
    )


def aggregate_sources_by_interval(
    intervals: DataFrame, sources: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute partial aggregates per distinct ``INTERVAL_KEY``, covering each matching source row exactly once.

    A direct range join between a hot URL's tasks and source rows would be quadratic. Instead, source rows are
    pre-aggregated into time buckets (``tick``) of 1, 64, 4,096, ... seconds, and intervals are split into whole
    buckets. Each interval joins to at most a few hundred buckets, regardless of its duration or its URL's volume.
    """
    ranges, scales = materialize_with_metric(
        _split_into_bucket_ranges(intervals), "collect_set(scale)"
    )
    buckets = (
        _explode_time_buckets(sources, scales)
        .groupBy(*_TIME_BUCKET_KEY)
        .agg(*aggregates)
    )
    return (
        ranges.selectExpr(
            "*",
            "explode(sequence(shiftright(first, 6), shiftright(beyond - 1, 6))) AS cell",
        )
        .join(
            buckets.selectExpr("*", "shiftright(tick, 6) AS cell"),
            ["url", "scale", "cell"],
        )
        .filter("tick >= first AND tick < beyond")
        .drop("cell", "first", "beyond")
    )


def count_repeats_by_interval(intervals: DataFrame, sightings: DataFrame) -> DataFrame:
    """Count sightings whose sample is served again by the same URL within the interval.

    Returns ``n_repeats`` per distinct ``INTERVAL_KEY`` and time bucket. Each bucket has a histogram of next-occurrence
    times, and an interval looks up the cumulative count at its end time. This costs one row per bucket, regardless of
    how many samples recur. ``sightings`` must contain distinct source rows.
    """
    keyed = sightings.selectExpr("struct(source, id) AS served", "added")
    with_next = with_row_number_and_lead(keyed, "served", ["added"], "added").filter(
        "next_value IS NOT NULL"
    )
    repeats = materialize(
        with_next.selectExpr("served.source", "added", "next_value AS seconds")
    )

    candidates = prefilter_by_keys(
        intervals, repeats.selectExpr("source AS url"), "url"
    )
    matched = aggregate_sources_by_interval(candidates, repeats, count("*")).select(
        *_TIME_BUCKET_KEY, "began", "ended"
    )
    matched, scales = materialize_with_metric(matched, "collect_set(scale)")
    increments = _explode_time_buckets(repeats, scales).selectExpr(
        *_TIME_BUCKET_KEY, "seconds", "1 AS n"
    )
    interval_ends = matched.selectExpr(*_TIME_BUCKET_KEY, "ended AS seconds", "0 AS n")
    histogram = (
        increments.union(interval_ends)
        .groupBy(*_TIME_BUCKET_KEY, "seconds")
        .agg(expr("sum(n) AS n"))
    )
    totals = _with_cumulative_counts(histogram, _TIME_BUCKET_KEY).selectExpr(
        *_TIME_BUCKET_KEY, "seconds AS ended", "n_up_to AS n_repeats"
    )
    return skew_join(matched, totals, [*_TIME_BUCKET_KEY, "ended"], "began", "inner")


def _explode_time_buckets(sources: DataFrame, scales: Sequence[int]) -> DataFrame:
    """Explode each source row into one row per ``scale``, adding its ``url`` and time bucket index (``tick``)."""
    exploded = sources.withColumn(
        "scale", explode(lit(list(scales)).cast("array<int>"))
    )
    return exploded.withColumns(
        {"url": col("source"), "tick": expr("shiftright(added, scale)")}
    )


def _split_into_bucket_ranges(intervals: DataFrame) -> DataFrame:
    """Split intervals into ranges ``[first, beyond)`` of 2^``scale``-second buckets, coarser toward the middle."""

    def start_sql(scale: str) -> str:
        return f"(shiftright(began - 1, {scale}) + 1)"

    def end_sql(scale: str) -> str:
        return f"shiftright(ended + 1, {scale})"

    def uses_scale_sql(scale: str) -> str:
        return f"{end_sql(scale)} - {start_sql(scale)} >= 3"

    full_range = f"array(struct({start_sql('scale')}, {end_sql('scale')}))"
    head = f"struct({start_sql('scale')}, 64 * {start_sql('scale + 6')})"
    tail = f"struct(64 * {end_sql('scale + 6')}, {end_sql('scale')})"
    return (
        intervals.select(*INTERVAL_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(0, 30, 6)) AS scale")
        .filter(f"scale = 0 OR {uses_scale_sql('scale')}")
        .selectExpr(
            "*",
            f"inline(if({uses_scale_sql('scale + 6')}, array({head}, {tail}), {full_range})) AS (first, beyond)",
        )
        .filter("first < beyond")
    )


def task_yield(tasks: DataFrame, sources: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify each finished task's result as ``new_sample``, ``new_source`` (of a known sample) or ``nothing``.

    An interval's distinct sample count is its sightings minus those whose sample recurs before the interval ends.
    Both are counted per time bucket to avoid joining tasks to individual sightings.
    """
    intervals = finished_task_intervals(tasks).select("id", *INTERVAL_KEY)
    sightings = materialize(sources.select("source", "id", "added").distinct())
    bucket_stats = aggregate_sources_by_interval(
        intervals,
        skew_join(
            sightings,
            samples.selectExpr("id", "added AS cataloged"),
            ["id"],
            "source, added",
        ),
        expr("count(*) AS n"),
        expr("min(id) AS sample_id"),
        expr("max(if(cataloged <= added, cataloged, NULL)) AS cataloged_before"),
        expr("min(if(cataloged >= added, cataloged, NULL)) AS cataloged_after"),
    )
    recurring = sightings.groupBy("source", "id").count().filter("count > 1")
    recurring, n_recurring = materialize_with_metric(recurring, "count(*)")
    if n_recurring:
        repeats = count_repeats_by_interval(
            intervals,
            skew_join(sightings, recurring, ["source", "id"], "added", "left_semi"),
        )
        bucket_stats = bucket_stats.unionByName(
            repeats.selectExpr(*INTERVAL_KEY, "-n_repeats AS n"),
            allowMissingColumns=True,
        )
    yields = bucket_stats.groupBy(*INTERVAL_KEY).agg(
        expr("sum(n) AS n_samples"),
        expr("min(sample_id) AS sample_id"),
        expr(
            "bool_or(cataloged_before >= began OR cataloged_after <= ended) AS any_new"
        ),
    )
    return skew_join(
        intervals, materialize_for_size_stats(yields), INTERVAL_KEY, "id"
    ).selectExpr(
        "id AS task_id",
        "CASE WHEN n_samples IS NULL THEN 'nothing' WHEN any_new THEN 'new_sample' ELSE 'new_source' END AS result",
        "coalesce(n_samples, 0) AS n_samples",
        "sample_id",
    )
