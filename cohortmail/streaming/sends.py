"""Streaming jobs that update the send queue as orders and bounces arrive.

Each batch is upserted into a table that merges a send's rows with `max` or `min`. The result is
therefore independent of batch order, and replaying a batch after a restart is idempotent.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.functions.text import greeting
from cohortmail.operators import eligibility
from cohortmail.operators.audience import SEND_KEY, select_sends
from cohortmail.operators.pruning import prune_lines_by_order_range
from cohortmail.parallel import run_concurrently
from cohortmail.segments import Rule
from cohortmail.sources.buckets import bucket_count, has_skewed_bucket, write_bucketed
from cohortmail.sources.folders import Folder, materialize, create_scratch_folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.sizing import tune_shuffle_partitions
from cohortmail.sources.stored import KeyedTable
from cohortmail.sources.tables import Sources
from cohortmail.streaming.job import StreamJob

_SEND_SCHEMA = "run_date date, segment string, email string"

# `mail` is set once an order qualifies for the send, and `exempt_mail` once one qualifies through a
# contact that the exclusion cannot match. An excluded send keeps its entry because the order it
# suppresses may arrive in a later batch.
_ENTRY_SCHEMA = (
    f"{_SEND_SCHEMA}, mail struct<greeting:string>, exempt_mail struct<greeting:string>, "
    "excluded boolean"
)

# The queue is stored per activation and exploded into send entries on read. `steps` is a JSON array
# of the matched rules and exclusions; it has low cardinality, so it compresses well.
_START_KEY = ("email", "activation_date", "is_exempt", "steps")
_START_SCHEMA = "email string, activation_date date, is_exempt boolean, steps string, greeting string"
_STEPS_SCHEMA = "array<struct<segment:string,age:int,excluded:boolean>>"


class _StaticJoinSide[T]:
    """The static side of a stream-static join, materialized lazily and deleted after the run."""

    def __init__(self, spark: SparkSession, materialize_fn: Callable[[Folder], T]):
        self._scratch = create_scratch_folder(spark, "stream")
        self.read = cache(lambda: materialize_fn(self._scratch))

    @contextmanager
    def scope(self) -> Iterator[None]:
        try:
            yield
        finally:
            self.read.cache_clear()
            self._scratch.remove()


def _materialize_lines_and_users(sources: Sources, scratch: Folder) -> list[DataFrame]:
    """Materialize brand order lines and mailable users, bucketed by join key unless skewed."""
    users = eligibility.get_mailable_users(sources, ["name"])
    users = eligibility.exclude_bounced(users, sources.hard_bounces).select(
        "user_id",
        "email",
        (F.col("raw_email") != F.col("email")).alias("is_exempt"),
        greeting(F.col("name")).alias("greeting"),
    )
    lines = eligibility.get_brand_order_lines(sources.order_lines).dropna(
        subset=["order_id", "user_id"]
    )
    n_buckets = bucket_count(sources.order_lines, sources.contacts, sources.users)

    def materialize_by_key(
        df: DataFrame, join_key: str, *source_dfs: DataFrame
    ) -> DataFrame:
        if any(
            has_skewed_bucket(source_df, join_key, n_buckets)
            for source_df in source_dfs
        ):
            return materialize(df.distinct().sortWithinPartitions(join_key), scratch)
        return write_bucketed(df, join_key, n_buckets, scratch)

    actions = [
        partial(materialize_by_key, lines, "order_id", sources.order_lines),
        partial(materialize_by_key, users, "user_id", sources.contacts, sources.users),
    ]
    return run_concurrently(sources.spark, actions)


def _collect_matching_steps(rules: Mapping[str, Rule]) -> Column:
    """Aggregate the rules and exclusions matched by any order line in a group into a JSON array."""
    steps = [
        F.when(
            F.bool_or(condition.type_test.passes() & condition.code_test.passes()),
            json.dumps(
                {
                    "segment": key,
                    "age": rule.age_days,
                    "excluded": condition is not rule,
                }
            ),
        )
        for key, rule in rules.items()
        for condition in (rule, rule.exclusion)
        if condition is not None
    ]
    return F.concat(F.lit("["), F.concat_ws(",", *steps), F.lit("]"))


def _aggregate_max_greeting(starts: DataFrame) -> DataFrame:
    return starts.groupBy(*_START_KEY).agg(F.max("greeting").alias("greeting"))


def _merge_starts(starts: DataFrame) -> DataFrame:
    """Merge activations, partitioned by email so merging their sends needs no further shuffle.

    Batches are pre-aggregated to a few rows per email and date, so placeholders cannot cause skew.
    """
    return _aggregate_max_greeting(starts.repartition("email"))


def _explode_send_entries(starts: DataFrame) -> DataFrame:
    mail = F.when(~F.col("excluded"), F.struct("greeting"))
    return starts.select("*", F.inline(F.from_json("steps", _STEPS_SCHEMA))).select(
        F.date_add("activation_date", "age").alias("run_date"),
        "segment",
        "email",
        mail.alias("mail"),
        F.when(F.col("is_exempt"), mail).alias("exempt_mail"),
        "excluded",
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    # Grouping by email first keeps each address's sends adjacent, so they compress much better.
    sends = entries.groupBy("email", "run_date", "segment")
    return sends.agg(
        *[F.max(name).alias(name) for name in ("mail", "exempt_mail", "excluded")]
    )


def send_queue_job(
    sources: Sources, rules: Mapping[str, Rule], job_dir: Folder
) -> StreamJob:
    """Enqueue all past and future sends for each order. `sources.subscriptions` must be a stream.

    Order lines and users are materialized once per run and bucketed by join key, so each batch
    shuffles only the rows derived from its own orders.
    """
    spark = job_dir.spark
    tune_shuffle_partitions(*vars(sources).values())
    static_side = _StaticJoinSide(spark, partial(_materialize_lines_and_users, sources))
    queue = KeyedTable(
        job_dir / "starts", create_local_df(spark, [], _START_SCHEMA), _merge_starts
    )
    # For backward compatibility, also read queues stored in the older one-entry-per-send format.
    legacy_queue = KeyedTable(
        job_dir / "queue", create_local_df(spark, [], _ENTRY_SCHEMA), _merge_entries
    )

    def enqueue_sends(batch_df: DataFrame, _batch_id: int) -> None:
        lines, users = static_side.read()
        recipients = (
            batch_df.distinct()
            .join(prune_lines_by_order_range(lines, batch_df), "order_id")
            .groupBy("user_id", "activation_date")
            .agg(_collect_matching_steps(rules).alias("steps"))
            .filter(F.col("steps") != "[]")
        )
        queue.upsert(_aggregate_max_greeting(recipients.join(users, "user_id")))

    def read_queued_sends() -> DataFrame:
        entries = _explode_send_entries(queue.read())
        if legacy_queue.is_written():
            entries = entries.unionByName(legacy_queue.read())
        mail = F.when(F.col("excluded"), F.col("exempt_mail")).otherwise(F.col("mail"))
        sends = _merge_entries(entries).filter(mail.isNotNull())
        return sends.select(*SEND_KEY, mail.greeting.alias("greeting"))

    orders = eligibility.get_welcome_orders(sources.subscriptions)
    orders = orders.select("order_id", "activation_date", "subscription_type")
    writer = orders.writeStream.foreachBatch(enqueue_sends)
    return StreamJob(
        writer, job_dir / "checkpoint", read_queued_sends, static_side.scope
    )


def _get_earliest_bounce(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        F.min("first_bounced_at").alias("first_bounced_at")
    )


def cancellation_job(
    sources: Sources, rules: Mapping[str, Rule], today: date, job_dir: Folder
) -> StreamJob:
    """Cancel sends to bounced addresses from today on. `sources.hard_bounces` must be a stream."""
    sources_without_bounces = replace(
        sources, hard_bounces=create_local_df(job_dir.spark, [], "destination string")
    )
    sends = select_sends(sources_without_bounces, rules, Days(first=today))
    pending = _StaticJoinSide(job_dir.spark, partial(materialize, sends))
    cancellations = KeyedTable(
        job_dir / "cancellations",
        create_local_df(
            job_dir.spark, [], f"{_SEND_SCHEMA}, first_bounced_at timestamp"
        ),
        lambda df: _get_earliest_bounce(df, *SEND_KEY),
    )

    def cancel_sends(batch_df: DataFrame, _batch_id: int) -> None:
        cancellations.upsert(
            _get_earliest_bounce(batch_df, "email").join(pending.read(), "email")
        )

    bounces = sources.hard_bounces.select("destination", "bounced_at")
    writer = bounces.toDF("email", "first_bounced_at").writeStream.foreachBatch(
        cancel_sends
    )
    return StreamJob(writer, job_dir / "checkpoint", cancellations.read, pending.scope)
