"""Audience size forecasting and anomaly detection.

The model multiplies a rolling baseline by a day-of-week seasonal factor. It needs no tuning, adapts
to a promotion within four days, and is robust to single-day outliers. The input has one row per
segment and day, so window partitions stay small regardless of source data volume.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.segments import Rule
from cohortmail.sources.local import lookup

HORIZON_DAYS = 28
BASELINE_WINDOW_DAYS = 7

# A size is anomalous if it deviates by more than this many robust standard deviations, on top of
# a tolerance relative to the expected size.
ANOMALY_Z_THRESHOLD = 3.5
RELATIVE_TOLERANCE = 0.1

_MAD_TO_STDDEV = 1.4826


def _anscombe_transform(size: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts approximately unit variance."""
    return 2 * F.sqrt(size + 3 / 8)


def _inverse_anscombe(transformed: Column) -> Column:
    return F.greatest(F.pow(F.greatest(transformed, F.lit(0)) / 2, 2) - 3 / 8, F.lit(0))


def forecast_sizes(
    sizes: DataFrame, rules: Mapping[str, Rule], today: date
) -> DataFrame:
    """Add expected sizes, prediction intervals and anomaly flags to daily audience sizes.

    `sizes` must have `run_date`, `segment` and `n_rows`, with no missing days. `is_settled` is true
    once the cohort's activation day has ended. Settled sizes are compared with a forecast from the
    preceding week and flagged `is_unusual` if outside `low` to `high`. For unsettled days, `n_rows`
    counts only advance orders and `expected` is the forecast.
    """
    size = F.col("n_rows")
    is_settled = F.col("is_settled")
    expected = F.col("expected")
    age_by_segment = {segment: rule.age_days for segment, rule in rules.items()}
    activation_date = F.date_sub(
        "run_date", lookup(age_by_segment, F.col("segment"), "int")
    )
    segment_window = Window.partitionBy("segment").orderBy("run_date")

    week_window = segment_window.rowsBetween(-3, 3)
    is_full_week = F.count_if(is_settled).over(week_window) == 7
    seasonal_ratio = F.when(
        is_full_week, F.try_divide(size, F.avg(size).over(week_window))
    )
    weekday_window = Window.partitionBy("segment", F.dayofweek("run_date"))
    # Trim outliers so holidays and spikes do not distort the seasonal factor. A pseudo-observation
    # of 1 keeps the factor positive, and close to 1 when there is little history.
    p10, p90 = (
        F.percentile("to_week", quantile).over(weekday_window)
        for quantile in (0.1, 0.9)
    )
    trimmed_ratio = F.when(F.col("to_week").between(p10, p90), F.col("to_week"))
    ratio_sum = F.coalesce(F.sum("usual").over(weekday_window), F.lit(0))
    seasonal_factor = (ratio_sum + 1) / (F.count("usual").over(weekday_window) + 1)

    baseline_window = segment_window.rowsBetween(-BASELINE_WINDOW_DAYS, -1)
    rolling_median = F.percentile(size / F.col("pattern"), 0.5).over(baseline_window)
    baseline = F.when(
        F.count_if(is_settled).over(baseline_window) == BASELINE_WINDOW_DAYS,
        rolling_median,
    )

    abs_error = F.when(
        is_settled, F.abs(_anscombe_transform(size) - _anscombe_transform(expected))
    )
    robust_stddev = (
        F.percentile(abs_error, 0.5).over(Window.partitionBy("segment"))
        * _MAD_TO_STDDEV
    )
    margin = F.col("margin")
    lower_bound = _inverse_anscombe(
        _anscombe_transform(expected * (1 - RELATIVE_TOLERANCE)) - margin
    )
    upper_bound = _inverse_anscombe(
        _anscombe_transform(expected * (1 + RELATIVE_TOLERANCE)) + margin
    )

    def clamp_to_advance_orders(estimate: Column) -> Column:
        min_size = F.when(is_settled, 0).otherwise(size)
        return F.when(expected.isNotNull(), F.round(F.greatest(estimate, min_size), 1))

    return (
        sizes.withColumn("is_settled", activation_date < today)
        .withColumn("to_week", seasonal_ratio)
        .withColumn("usual", trimmed_ratio)
        .withColumn("pattern", seasonal_factor)
        .withColumn("level", baseline)
        .withColumn(
            "expected",
            F.last("level", ignorenulls=True).over(segment_window) * F.col("pattern"),
        )
        .withColumn("margin", ANOMALY_Z_THRESHOLD * F.greatest(robust_stddev, F.lit(1)))
        .select(
            "run_date",
            "segment",
            size,
            is_settled,
            clamp_to_advance_orders(expected).alias("expected"),
            clamp_to_advance_orders(lower_bound).alias("low"),
            clamp_to_advance_orders(upper_bound).alias("high"),
        )
        .withColumn(
            "is_unusual", is_settled & ~size.between(F.col("low"), F.col("high"))
        )
        .fillna(False, "is_unusual")
    )
