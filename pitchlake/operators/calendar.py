"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.keys import date_key

# The date range covered by the warehouse. The end date is exclusive.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)


def in_calendar(date_expr: str) -> str:
    """Return a SQL predicate that checks whether a date is in the default calendar range."""
    return f"({date_expr} >= DATE '{CALENDAR_START}' AND {date_expr} < DATE '{CALENDAR_END}')"


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, with one row per day from ``start`` to ``end`` (exclusive).

    Standard weeks start on Sunday and ISO weeks on Monday, which is day 1. The ``prior_year_`` week
    columns are offset by 364 days to align weekdays; the month columns are offset by 12 months.
    """
    dates_df = spark.range(0, (end - start).days, numPartitions=1)
    dates_df = dates_df.selectExpr(f"date_add(DATE '{start}', int(id)) AS date_day")
    prior_year_date = "add_months(date_day, -12)"
    prior_year_same_weekday = "date_sub(date_day, 364)"
    return dates_df.selectExpr(
        f"{date_key('date_day')} AS date_key",
        "date_day",
        "date_sub(date_day, 1) AS prior_date_day",
        "date_add(date_day, 1) AS next_date_day",
        f"{prior_year_date} AS prior_year_date_day",
        f"{prior_year_same_weekday} AS prior_year_over_year_date_day",
        "weekday(date_day) + 1 AS day_of_week",
        "date_format(date_day, 'EEEE') AS day_of_week_name",
        "date_format(date_day, 'EEE') AS day_of_week_name_short",
        "day(date_day) AS day_of_month",
        "dayofyear(date_day) AS day_of_year",
        *_week_columns("date_day", ""),
        *_week_columns(prior_year_same_weekday, "prior_year_"),
        "month(date_day) AS month_of_year",
        "date_format(date_day, 'MMMM') AS month_name",
        "date_format(date_day, 'MMM') AS month_name_short",
        *_period_columns("date_day", "month", 1),
        *_period_columns(prior_year_date, "month", 1, "prior_year_"),
        "quarter(date_day) AS quarter_of_year",
        *_period_columns("date_day", "quarter", 3),
        "year(date_day) AS year_number",
        *_period_columns("date_day", "year", 12),
    )


def _week_columns(date_expr: str, prefix: str) -> list[str]:
    return [
        f"date_sub({date_expr}, dayofweek({date_expr}) - 1) AS {prefix}week_start_date",
        f"date_add({date_expr}, 7 - dayofweek({date_expr})) AS {prefix}week_end_date",
        f"int((dayofyear({date_expr}) - 1) div 7 + 1) AS {prefix}week_of_year",
        f"date_sub({date_expr}, weekday({date_expr})) AS {prefix}iso_week_start_date",
        f"date_add({date_expr}, 6 - weekday({date_expr})) AS {prefix}iso_week_end_date",
        f"weekofyear({date_expr}) AS {prefix}iso_week_of_year",
    ]


def _period_columns(
    date_expr: str, period: str, months: int, prefix: str = ""
) -> list[str]:
    period_start = f"trunc({date_expr}, '{period}')"
    return [
        f"{period_start} AS {prefix}{period}_start_date",
        f"date_sub(add_months({period_start}, {months}), 1) AS {prefix}{period}_end_date",
    ]
