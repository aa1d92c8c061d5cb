"""Forecast daily API calls per endpoint as a linear trend in weekly totals times day-of-week seasonality.

The fit uses the full history with exponentially decaying weekly weights. Weighted least squares needs only a few
sums per endpoint, so fitting is a single aggregation, and days without calls need no rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Weight of each week relative to the following one, giving a half-life of about 34 weeks.
_WEEKLY_DECAY = 0.98

# Minimum weeks of history to fit a trend. With fewer, the slope would be mostly noise.
_WEEKS_FOR_TREND = 8


def forecast_load(usage: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return a daily ``forecast`` for ``days`` days from ``start``, for each endpoint with earlier usage.

    For evaluation, the result includes the ``actual`` calls and a seasonal naive ``baseline``: the same weekday
    in the week before ``start``. The forecast is fitted only on usage before ``start``.
    """
    daily = (
        usage.filter("endpoint IS NOT NULL")
        .groupBy("endpoint", expr(f"datediff(day, DATE '{start}') AS day_no"))
        .agg(expr("sum(calls) AS calls"))
        .filter(f"day_no < {days}")
        .selectExpr("*", "pmod(day_no, 7) AS weekday", "int(floor(day_no / 7)) AS week")
        .selectExpr(
            "*", f"if(day_no < 0, calls * pow({_WEEKLY_DECAY}, -week), 0) AS weighted"
        )
    )
    by_weekday = ", ".join(
        f"sum(if(weekday = {weekday}, weighted, 0))" for weekday in range(7)
    )
    sums = daily.groupBy("endpoint").agg(
        expr("min(week) AS first_week"),
        expr("sum(weighted) AS sum_y"),
        expr("sum(weighted * week) AS sum_xy"),
        expr(f"array({by_weekday}) AS by_weekday"),
        expr(
            "map_from_entries(collect_list(struct(day_no, calls)) FILTER (WHERE week >= -1)) AS recent"
        ),
    )

    def weighted_sum(term: str) -> str:
        return f"aggregate(sequence(first_week, -1), 0D, (total, x) -> total + {term} * pow({_WEEKLY_DECAY}, -x))"

    slope = "try_divide(sum_w * sum_xy - sum_x * sum_y, sum_w * sum_xx - sum_x * sum_x)"
    weekly_total = "(sum_y - slope * sum_x) / sum_w + slope * (day_no div 7)"
    return (
        sums.filter("first_week < 0")
        .selectExpr(
            "*",
            f"{weighted_sum('1')} AS sum_w",
            f"{weighted_sum('x')} AS sum_x",
            f"{weighted_sum('pow(x, 2)')} AS sum_xx",
        )
        .selectExpr("*", f"if(-first_week >= {_WEEKS_FOR_TREND}, {slope}, 0) AS slope")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day_no")
        .selectExpr(
            "endpoint",
            f"date_add(DATE '{start}', day_no) AS day",
            "coalesce(try_element_at(recent, day_no), 0) AS actual",
            "coalesce(try_element_at(recent, day_no % 7 - 7), 0) AS baseline",
            f"greatest(0D, ({weekly_total}) * try_divide(by_weekday[day_no % 7], sum_y)) AS forecast",
        )
    )
