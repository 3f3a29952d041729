"""As-of join: match each row to the latest event for its key at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.functions.times import MICROS_PER_MINUTE, period_start

TIME_BUCKET_MINUTES = 10


def _with_time_bucket(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    time_bucket = period_start(F.col(time_col), TIME_BUCKET_MINUTES * MICROS_PER_MINUTE)
    non_null = df.filter(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
    return non_null.withColumn("slice", time_bucket)


def join_as_of(
    df: DataFrame, events: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Add `event`: the latest event for the row's key at or before its timestamp, or null.

    Both DataFrames must have `key_col` and `time_col`, and `events` must be unique on that pair.
    `event` is a struct of the event's timestamp and its other non-key columns.

    A window partitioned by key alone would sort a hot key's entire history in one task, so
    timestamps are bucketed. One window forward-fills within each bucket; a second, over one row
    per bucket, supplies the latest event from earlier buckets.
    """
    value_cols = [name for name in events.columns if name not in (key_col, time_col)]
    timeline = union_all(
        [
            events.select(
                key_col, time_col, F.struct(time_col, *value_cols).alias("event")
            ),
            df.select(key_col, time_col),
        ]
    )
    latest = F.max("event")
    per_timestamp = (
        _with_time_bucket(timeline, key_col, time_col)
        .groupBy(key_col, "slice", time_col)
        .agg(latest.alias("event"))
    )

    bucket_window = Window.partitionBy(key_col, "slice").orderBy(time_col)
    forward_filled = per_timestamp.withColumn("event", latest.over(bucket_window))

    prior_buckets_window = (
        Window.partitionBy(key_col)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = per_timestamp.groupBy(key_col, "slice").agg(latest.alias("event"))
    prior_events = per_bucket.select(
        key_col, "slice", latest.over(prior_buckets_window).alias("carried")
    )

    matches = forward_filled.join(prior_events, [key_col, "slice"], "left")
    matches = matches.select(
        key_col, time_col, F.coalesce("event", "carried").alias("event")
    )
    return df.join(matches, [key_col, time_col], "left")
