"""Reports that compare a day's audiences with the endpoint store.

`catalog` is the daily catalog: one row per segment with its `project_id` and `send_token`. Its
size is validated at load time, so it is safe to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.functions.text import strip
from cohortmail.operators.endpoints import (
    get_endpoints_for_sends,
    aggregate_opt_outs_by_address,
)


def _get_segment_addresses(sends: DataFrame) -> DataFrame:
    return sends.select("segment", strip(F.col("email")).alias("address"))


def reconcile(sends: DataFrame, endpoints: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each segment's addresses as matched, missing (not stored) or unexpected (not due)."""
    expected_df = _get_segment_addresses(sends).withColumn("is_stored", F.lit(False))
    stored_df = get_endpoints_for_sends(endpoints, catalog).select(
        "segment", "address", F.lit(True).alias("is_stored")
    )
    state = (
        F.when(F.bool_and("is_stored"), "unexpected")
        .when(F.bool_or("is_stored"), "matched")
        .otherwise("missing")
    )
    return (
        union_all([expected_df, stored_df])
        .groupBy("segment", "address")
        .agg(state.alias("state"), F.count_if("is_stored").alias("n_stored"))
    )


def find_opted_out_recipients(
    sends: DataFrame, ledger: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return recipients who have ever opted out in their segment's project.

    A later import does not clear an opt-out, since every export marks everyone as not opted out.
    """
    return (
        _get_segment_addresses(sends)
        .join(F.broadcast(catalog.select("segment", "project_id")), "segment")
        .join(aggregate_opt_outs_by_address(ledger), ["project_id", "address"])
        .select("segment", "address", "n_tokens", "last_imported_at")
        .distinct()
    )
