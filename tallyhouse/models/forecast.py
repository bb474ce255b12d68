"""Forecast daily transaction counts as trend times weekday seasonality times product share.

Individual currency-and-type series are too sparse to show a pattern, so the trend and the weekday
factors are fitted on their sum.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    median,
    struct,
    try_divide,
    weekday,
    when,
)

from tallyhouse.analytics.volume import PRODUCT_KEYS
from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.dates import period_starts
from tallyhouse.sources.scratch import materialize

_BASELINE_DAYS = 28
# An age variance below this means a single day of data, where any slope is just rounding error.
_MIN_SPREAD = 1e-3


def forecast_counts(
    facts: DataFrame, cutoff: date, horizon: int = 14, half_life_days: float = 90
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff`` per currency and type from all facts up to it.

    The trend and the shares use exponential decay weights with a half-life of ``half_life_days``.
    The result has ``forecast_count``, ``actual_count`` and a naive ``baseline_count``, the mean of
    the last 28 days.
    """
    end_date = lit(cutoff + timedelta(days=horizon))
    daily_counts = materialize(
        facts.filter(col("event_date") <= end_date)
        .groupBy(*PRODUCT_KEYS, "event_date")
        .count(),
        "daily-counts",
    )
    age = datediff(lit(cutoff), "event_date")
    history = daily_counts.filter(age >= 0)
    weight = F.pow(0.5, age / half_life_days)
    weighted_count = F.sum(weight * col("count"))
    recent_count = count_or_zero(F.sum(when(age < _BASELINE_DAYS, col("count"))))
    products = history.groupBy(*PRODUCT_KEYS).agg(
        (recent_count / _BASELINE_DAYS).alias("baseline_count"),
        weighted_count.alias("weighted_count"),
    )
    share = try_divide("weighted_count", history.agg(weighted_count).scalar())
    model = col("model")
    trend = model["level"] + model["slope"] * (age - model["centre"])
    forecast = (
        share * trend * coalesce(model["factors"][weekday("event_date")], lit(1.0))
    )
    return (
        products.withColumn(
            "model", _fit_seasonal_trend(history, cutoff, weight).scalar()
        )
        .withColumn(
            "event_date", explode(period_starts(date_add(lit(cutoff), 1), end_date))
        )
        .join(daily_counts, [*PRODUCT_KEYS, "event_date"], "left")
        .select(
            *PRODUCT_KEYS,
            "event_date",
            count_or_zero("count").alias("actual_count"),
            "baseline_count",
            greatest(forecast, lit(0.0)).alias("forecast_count"),
        )
    )


def _fit_seasonal_trend(
    daily_counts: DataFrame, cutoff: date, weight: Column
) -> DataFrame:
    """Fit weekday ``factors`` and a linear trend in age (``slope``, ``level`` at ``centre``).

    The result is a single struct. Factors are medians, and outliers relative to the weekly mean
    are excluded from the trend, so the model is robust to outages and spikes.
    """
    date_spine = daily_counts.agg(F.min("event_date").alias("first")).select(
        explode(period_starts(col("first"), lit(cutoff))).alias("event_date")
    )
    count = col("count")
    age = datediff(lit(cutoff), "event_date")
    daily_totals = (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(
            age.alias("age"),
            weekday("event_date").alias("weekday"),
            weight.alias("weight"),
        )
        .agg(count_or_zero(F.sum(count)).alias("count"))
        .withColumn("week_mean", avg(count).over(Window.partitionBy(expr("age div 7"))))
        .withColumn(
            "factor",
            median(try_divide(count, "week_mean")).over(Window.partitionBy("weekday")),
        )
    )
    deseasonalized = try_divide(count, "factor")
    is_inlier = try_divide(deseasonalized, "week_mean").between(0.5, 2)
    inlier_weight = when(is_inlier, col("weight"))
    age = col("age").cast("double")

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(inlier_weight * value), F.sum(inlier_weight))

    age_variance = weighted_mean(age * age) - weighted_mean(age) ** 2
    slope = (
        weighted_mean(age * deseasonalized)
        - weighted_mean(age) * weighted_mean(deseasonalized)
    ) / age_variance
    return daily_totals.agg(
        struct(
            map_from_entries(collect_set(struct("weekday", "factor"))).alias("factors"),
            when(age_variance > _MIN_SPREAD, slope).otherwise(0.0).alias("slope"),
            weighted_mean(deseasonalized).alias("level"),
            weighted_mean(age).alias("centre"),
        )
    )
