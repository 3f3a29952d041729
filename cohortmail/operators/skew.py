"""Skew mitigation for hot join keys and heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortmail.session import set_defaults

FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Make a join side eligible for AQE skew join optimization without changing its rows.

    Spark splits a hot key across tasks only if both sides come directly from a shuffle. A side
    that was just grouped or joined on the join key is not reshuffled, which silently leaves the
    other side's hot key in a single task. The `coalesce` here merges no partitions, but discards
    the known output partitioning. A side that turns out to be small is still broadcast.

    Spark also needs FORCE_SKEW_JOIN_CONF, which allows an extra shuffle to handle skew. It is
    enabled here unless the session already sets it. Set it to false for evenly distributed,
    bucketed tables.
    """
    spark = df.sparkSession
    set_defaults(spark, {FORCE_SKEW_JOIN_CONF: "true"})
    if spark.conf.get(FORCE_SKEW_JOIN_CONF).lower() == "false":
        return df
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late a duplicate arrives.

    Streaming `dropDuplicates` shuffles every duplicate to the task that holds that row's state,
    so each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
