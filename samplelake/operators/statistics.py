"""Catalog statistics. All use map-side partial aggregation, so skew in file type or date does not matter."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    trunc,
    when,
    year,
)

from samplelake.functions.filetypes import UNINFORMATIVE_TYPES, is_informative
from samplelake.functions.text import ascii_json_string
from samplelake.functions.times import utc_day
from samplelake.sources.scratch import materialize

TOP_FILE_TYPES = 8
REMAINDER_TYPE = "Other"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def catalog_totals(aggregates: DataFrame) -> DataFrame:
    """Roll up ``catalog_figures`` into sample and byte totals and the upload time range, each defaulting to 0."""
    return aggregates.selectExpr(
        "coalesce(sum(n_samples), 0) AS total_samples",
        "coalesce(min(earliest_upload), 0) AS earliest_upload",
        "coalesce(max(latest_upload), 0) AS latest_upload",
        "coalesce(sum(n_bytes), 0) AS total_bytes",
    )


def uploads_by_year(aggregates: DataFrame) -> DataFrame:
    """Roll up ``catalog_figures`` into a sample count (``cnt``) per UTC year (``yr``)."""
    return aggregates.groupBy("yr").agg(expr("sum(n_samples) AS cnt"))


def file_type_breakdown(
    aggregates: DataFrame, top_n: int = TOP_FILE_TYPES
) -> DataFrame:
    """Rank the top file types in ``catalog_figures`` as ``position``, ``ftype`` and ``cnt``, plus a remainder row.

    Uninformative types are dropped after the limit is applied, so fewer than ``top_n`` types may be returned.
    """
    counts = aggregates.groupBy("ftype").agg(expr("sum(n_samples) AS cnt"))
    total = counts.selectExpr("coalesce(sum(cnt), 0)").scalar()
    top_types = (
        counts.orderBy(desc("cnt"), asc_nulls_last("ftype"))
        .limit(top_n)
        .filter(
            f"ftype IS NULL OR ftype NOT IN {(*UNINFORMATIVE_TYPES, REMAINDER_TYPE)}"
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(-cnt, ftype IS NULL, ftype, cnt))) AS ranked"
            ),
            expr("coalesce(sum(cnt), 0) AS counted"),
        )
    )
    entries = f"""array_append(transform(ranked, type -> struct(type.ftype, type.cnt)),
                               struct('{REMAINDER_TYPE}' AS ftype, total - counted AS cnt))"""
    return (
        top_types.withColumn("total", total)
        .selectExpr(f"posexplode({entries}) AS (place, entry)")
        .selectExpr("place + 1 AS position", "entry.*")
    )


def api_calls_all_time(calls: DataFrame, daily_calls: DataFrame) -> DataFrame:
    """Return one row with the total number of API calls across the raw log and the daily rollups."""
    counts = calls.selectExpr("1L AS call_count").union(
        daily_calls.select("call_count")
    )
    return counts.selectExpr("coalesce(sum(call_count), 0) AS api_calls_all_time")


def encode_stats(
    samples: DataFrame, calls: DataFrame, daily_calls: DataFrame
) -> DataFrame:
    """Return the statistics page's seven entries as ``name`` and ``value`` (a decimal number or a JSON object)."""
    aggregates = materialize(catalog_figures(samples))
    entries = [
        _unpivot_stats(catalog_totals(aggregates)),
        _unpivot_stats(api_calls_all_time(calls, daily_calls)),
        _to_json_stat(
            "uploads_by_year",
            uploads_by_year(aggregates),
            "yr",
            ascii_json_string("string(yr)"),
        ),
        _to_json_stat(
            "file_type_breakdown",
            file_type_breakdown(aggregates),
            "position",
            ascii_json_string("coalesce(ftype, 'null')"),
        ),
    ]
    return reduce(DataFrame.union, entries)


def _unpivot_stats(stats: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{name}', string({name})" for name in stats.columns)
    return stats.selectExpr(f"stack({len(stats.columns)}, {pairs}) AS (name, value)")


def _to_json_stat(
    name: str, counts: DataFrame, order_by: str, key: Column
) -> DataFrame:
    """Serialize a small set of counts as one JSON object with its members sorted by ``order_by``."""
    members = (
        f"listagg(concat(key, ': ', cnt), ', ') WITHIN GROUP (ORDER BY {order_by})"
    )
    return counts.withColumn("key", key).selectExpr(
        f"'{name}' AS name", f"concat('{{', coalesce({members}, ''), '}}') AS value"
    )


def catalog_figures(samples: DataFrame) -> DataFrame:
    """Compute the base aggregates for the catalog statistics, per year and file type. Supports streaming input."""
    return samples.groupBy(year(utc_day("added")).alias("yr"), "ftype").agg(
        expr("count(*) AS n_samples"),
        expr("count_if(pending = 1) AS n_pending"),
        expr("coalesce(sum(size), 0) AS n_bytes"),
        expr("min(added) AS earliest_upload"),
        expr("max(added) AS latest_upload"),
    )


def catalog_growth(samples: DataFrame) -> DataFrame:
    """Count samples and bytes per month and file type, with running totals. Uninformative types are grouped as null."""
    monthly = samples.groupBy(
        trunc(utc_day("added"), "month").alias("month"),
        when(is_informative("ftype"), col("ftype")).alias("ftype"),
    ).agg(
        expr("count(*) AS n_samples"),
        expr("count_if(size IS NULL) AS n_unsized"),
        expr("coalesce(sum(size), 0) AS n_bytes"),
    )
    # Safe to broadcast: there is only one row per month.
    month_totals = broadcast(
        monthly.groupBy("month").agg(expr("sum(n_samples) AS month_samples"))
    )
    cumulative_window = "OVER (PARTITION BY ftype ORDER BY month)"
    return monthly.join(month_totals, "month").selectExpr(
        *monthly.columns,
        f"sum(n_samples) {cumulative_window} AS total_samples",
        f"sum(n_bytes) {cumulative_window} AS total_bytes",
        "n_samples / month_samples AS share",
    )


def size_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of file size per type, using mergeable sketches."""
    return (
        samples.filter("size >= 0")
        .groupBy("ftype")
        .agg(
            expr("count(*) AS n_samples"),
            expr(
                f"percentile_approx(size, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS sizes"
            ),
            expr("max(size) AS max_size"),
        )
        .selectExpr(
            "ftype",
            "n_samples",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
            "max_size",
        )
    )
