"""Hourly message volume forecast for the coming week, used as a monitoring baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.numbers import floor_div, total
from rosterflow.functions.times import timestamp_ntz_lit, time_bucket_index
from rosterflow.operators.frames import union_by_name
from rosterflow.session import materialize
from rosterflow.sources.tables import read_positions

_HOUR = timedelta(hours=1)
_HOURS_PER_WEEK = 7 * 24

# Exponential decay for the trend fit: the weight of a week relative to the following week.
_WEEKLY_DECAY = 0.8


def message_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 25)
) -> DataFrame:
    """Forecast hourly volume for the week beginning at `start`, alongside actual and previous-week volumes.

    The forecast is the extrapolated weekly total times each hour's seasonal share, and uses only
    data from before `start`. All steps after the hourly count process only a few rows per week.
    """
    hour_offset = time_bucket_index(F.col("msg_ts"), _HOUR) - time_bucket_index(
        timestamp_ntz_lit(start), _HOUR
    )
    counts = read_positions(spark, data_dir).groupBy(hour_offset.alias("hour")).count()
    hourly_counts = materialize(
        counts.select(
            floor_div(F.col("hour"), _HOURS_PER_WEEK).alias("week"),
            F.pmod("hour", _HOURS_PER_WEEK).alias("slot"),
            "count",
        ).withColumn("week_total", F.sum("count").over(Window.partitionBy("week")))
    )
    week, count = F.col("week"), F.col("count")
    past_weeks = hourly_counts.filter(week < 0).select("week", "week_total").distinct()
    slots = (
        union_by_name(hourly_counts, spark.range(_HOURS_PER_WEEK).toDF("slot"))
        .groupBy("slot")
        .agg(
            total(F.when(week == 0, count)).alias("actual"),
            total(F.when(week == -1, count)).alias("week_before"),
            total(F.when(week < 0, count)).alias("seen"),
            total(F.when(week < 0, count / F.col("week_total") * count)).alias(
                "seen_squares"
            ),
        )
        .withColumn("past", _fit_trend(past_weeks).scalar())
    )
    return _with_weekly_share(slots).select(
        (timestamp_ntz_lit(start) + F.lit(_HOUR) * F.col("slot")).alias("hour_start"),
        "actual",
        "week_before",
        F.zeroifnull(F.col("past.next_total") * F.col("share")).alias("predicted"),
    )


def _fit_trend(weekly_totals: DataFrame) -> DataFrame:
    """Fit a weighted linear regression, returning one struct with the number of past `weeks` and the `next_total`.

    Weeks are weighted by volume to limit the effect of an outlier timestamp or a partial first week.
    """
    x = F.col("week")
    y = F.col("week_total").cast("double")
    weight = y * F.pow(_WEEKLY_DECAY, -x)

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    slope = F.try_divide(covariance, weighted_mean(x * x) - weighted_mean(x) ** 2)
    explained_variance = slope * covariance
    residual_variance = (
        weighted_mean(y * y) - weighted_mean(y) ** 2 - explained_variance
    )
    noise = F.when(
        F.count("*") > 2, residual_variance / F.greatest(F.count("*") - 2, F.lit(1))
    )
    next_total = weighted_mean(y) - F.zeroifnull(
        slope * _shrinkage_factor(explained_variance, noise)
    ) * weighted_mean(x)
    return weekly_totals.agg(
        F.struct(
            F.count("*").alias("weeks"),
            F.greatest(next_total, F.lit(0.0)).alias("next_total"),
        )
    )


def _with_weekly_share(slots: DataFrame) -> DataFrame:
    """Add each hour's `share` of the weekly volume.

    The observed share is shrunk towards a smoothed estimate (day-of-week share times hour-of-day share),
    keeping only the part of the difference that exceeds week-to-week noise.
    """
    week_window = Window.partitionBy()
    observed = F.col("observed")
    smoothed = F.col("smooth")
    historical_total = F.col("all_seen")
    weekday_share = F.sum(observed).over(
        Window.partitionBy(floor_div(F.col("slot"), 24))
    )
    hour_share = F.sum(observed).over(Window.partitionBy(F.col("slot") % 24))
    variance = F.try_divide(
        F.try_divide("seen_squares", historical_total) - observed**2,
        F.col("past.weeks") - 1,
    )
    observed_weight = _shrinkage_factor(
        F.sum((observed - smoothed) ** 2).over(week_window),
        F.sum(variance).over(week_window),
    )
    return (
        slots.withColumn("all_seen", F.sum("seen").over(week_window))
        .withColumn("observed", F.try_divide("seen", historical_total))
        .withColumn("smooth", weekday_share * hour_share)
        .withColumn("share", smoothed + observed_weight * (observed - smoothed))
    )


def _shrinkage_factor(squared_effect: Column, noise: Column) -> Column:
    """Return the fraction of a squared effect that exceeds noise, clamped to [0, 1], or 0 if the noise is null."""
    return F.least(
        F.greatest(1 - F.try_divide(noise, squared_effect), F.lit(0.0)), F.lit(1.0)
    )
