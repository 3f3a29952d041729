"""Streaming order counts by activation date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ZONE
from cohortmail.functions.times import run_time
from cohortmail.operators.eligibility import get_welcome_orders
from cohortmail.operators.skew import deduplicate_stream
from cohortmail.sources.folders import Folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.stored import StoredTable
from cohortmail.streaming.job import StreamJob


def cohort_count_job(
    subscriptions: DataFrame, job_dir: Folder, zone: str = ZONE
) -> StreamJob:
    """Count distinct orders, and those too late for step one, by activation date and order type.

    An order is no longer late once an on-time row arrives for it. To avoid retractions, each order
    is counted once in the total and at most once as on time. The late count is the difference
    between the two.
    """
    cohort_key = ["activation_date", "order_type"]
    on_time = F.col("as_timely")
    is_late = F.col("loaded_at") > run_time(F.date_add("activation_date", 1), zone)
    on_time_flags = F.when(is_late, F.lit([False])).otherwise(F.lit([False, True]))
    orders = get_welcome_orders(subscriptions).withColumn(
        "as_timely", F.explode(on_time_flags)
    )
    counts = (
        deduplicate_stream(orders.select(*cohort_key, "order_id", on_time))
        .groupBy(cohort_key)
        .agg(
            F.count_if(~on_time).alias("n_orders"),
            (F.count_if(~on_time) - F.count_if(on_time)).alias("n_late"),
        )
    )
    counts_table = StoredTable(
        job_dir / "counts", create_local_df(job_dir.spark, [], counts.schema.toDDL())
    )

    def write_counts(batch_df: DataFrame, _batch_id: int) -> None:
        counts_table.replace(batch_df)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_counts)
    return StreamJob(writer, job_dir / "checkpoint", counts_table.read)
