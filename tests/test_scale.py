"""Test the query plan properties that let jobs scale to large and skewed tables."""

import re
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmail.cli import discover_queries
from cohortmail.dates import TODAY, YESTERDAY, Days
from cohortmail.operators import eligibility
from cohortmail.operators.audience import select_audience
from cohortmail.operators.queries import all_segments
from cohortmail.operators.skew import FORCE_SKEW_JOIN_CONF
from cohortmail.operators.sql_audience import select_by_sql
from cohortmail.plans.daily import get_stored_endpoints
from cohortmail.plans.queries import RENEWALS_SQL
from cohortmail.plans.workspace import Workspace
from cohortmail.segments import WELCOME_RULES, Rule
from cohortmail.sources.catalog import build_daily_catalog
from cohortmail.sources.snapshots import load_snapshot
from cohortmail.sources.tables import SOURCE_TABLES, Tables
from tests.support import Subscribers, to_multiset, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_executed_plan(df).partition("\n+- == Initial Plan ==")[0]


def get_skew_join_keys(df) -> set[str]:
    return set(
        re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)", get_final_adaptive_plan(df))
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_segments",
        "eligible_lines",
        "audience_sizes",
        "segment_overlap",
        "segment_members",
        "eligibility_funnel",
        "bounce_attribution",
        "run_gates",
    ],
)
def test_plan_requires_no_broadcast_cross_join_or_python_udf(spark, small_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(discover_queries()[name](spark, small_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)


def count_table_scans(plan: str) -> Counter:
    """Count scans per source table, excluding the check for null bounce destinations."""
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    full_scans = [
        scan for scan in scans if "PushedFilters: [IsNull(destination)]" not in scan
    ]
    return Counter(
        t for t in SOURCE_TABLES for scan in full_scans if f"{t}.parquet" in scan
    )


@pytest.mark.parametrize("extra", [{}, NO_BROADCAST_CONF])
def test_all_segments_share_one_join_of_source_tables(spark, small_dir, extra):
    with settings(spark, extra):
        plan = get_final_adaptive_plan(all_segments(spark, small_dir))
    assert count_table_scans(plan) == Counter(SOURCE_TABLES)
    assert "GreaterThanOrEqual(activated_at,2024-01-30T00:00)" in plan
    assert "loaded_at" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "audience_sizes",
        "endpoint_reconciliation",
        "mail_pressure",
        "missed_day_catch_up",
        "opt_out_conflicts",
        "segment_overlap",
        "sequence_progress",
        "skipped_steps",
    ],
)
def test_audience_report_scans_each_source_table_once(spark, small_dir, name):
    plan = get_final_adaptive_plan(discover_queries()[name](spark, small_dir))
    assert count_table_scans(plan) == Counter(SOURCE_TABLES)


def count_scanned_rows(df, table_name: str) -> int:
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    [scan] = [
        s
        for s in map(leaves.apply, range(leaves.size()))
        if f"{table_name}.parquet" in str(s)
    ]
    return scan.metrics().apply("numOutputRows").value()


def test_single_day_selection_prunes_partitions_and_row_groups(spark, tmp_path, folder):
    subscribers = Subscribers()
    for age in range(400):
        subscribers.add(500 - age, age=age)
    tables = Tables(spark, subscribers.write(tmp_path))
    lines_path = tables.path("order_lines")
    pq.write_table(pq.read_table(lines_path), lines_path, row_group_size=10)
    partitioned_subscriptions = load_snapshot(
        tables, folder, TODAY
    ).sources.subscriptions
    sources = replace(tables.sources, subscriptions=partitioned_subscriptions)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        audience = select_audience(
            sources, {"new": Rule(0), "old": Rule(31)}, Days.only(TODAY)
        )
        assert {row.email for row in audience.collect()} == {
            "u500@example.com",
            "u469@example.com",
        }
        assert count_scanned_rows(audience, "subscriptions") == 62
        assert count_scanned_rows(audience, "order_lines") == 20


def get_shuffle_row_counts(df) -> list[int]:
    """Return the row count written by each distinct shuffle, with broadcast joins disabled."""

    def walk_plan(node):
        children = node.children()
        yield node
        for child in map(children.apply, range(children.size())):
            yield from walk_plan(child)

    with settings(
        df.sparkSession, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


@pytest.fixture
def hundred_days(spark, tmp_path):
    """Build sources with 100 renewals per day for 100 days, with IDs increasing over time."""
    subscribers = Subscribers()
    for user_id in range(10_000):
        subscribers.add(user_id, age=99 - user_id // 100, order_type="RENOVACION")
    return Tables(spark, subscribers.write(tmp_path)).sources


@pytest.mark.parametrize(
    ("days", "n_due"),
    [(Days.only(TODAY), 100), (Days(YESTERDAY, TODAY), 200), (Days(TODAY), 400)],
)
def test_full_shuffles_are_limited_to_one_each_for_contacts_and_users(
    hundred_days, days, n_due
):
    row_counts = get_shuffle_row_counts(
        select_audience(hundred_days, {"B3": Rule(3)}, days)
    )
    assert [n_rows for n_rows in row_counts if n_rows > n_due] == [10_000, 10_000]


def test_sql_example_fully_shuffles_each_table_at_most_once(hundred_days):
    row_counts = get_shuffle_row_counts(
        select_by_sql(hundred_days, RENEWALS_SQL, TODAY)
    )
    assert [n_rows for n_rows in row_counts if n_rows > 100] == [10_000] * 3


@pytest.mark.parametrize("name", ["endpoint_reconciliation", "run_checklist"])
def test_single_day_report_pushes_down_token_filter(spark, small_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, small_dir))
    [scan] = [line for line in plan.splitlines() if "endpoints.parquet" in line]
    assert "In(send_token" in scan.partition("PushedFilters")[2]


def replicate_row(df, n_rows=60_000, **overrides):
    """Replicate a single-row DataFrame `n_rows` times; column overrides can use the index `id`."""
    [row] = df.select([F.col(name).cast("string") for name in df.columns]).collect()
    literals = {name: F.lit(row[name]).cast(dtype) for name, dtype in df.dtypes}
    return (
        df.sparkSession.range(0, n_rows, 1, 16)
        .withColumns(literals | overrides)
        .drop("id")
    )


@pytest.fixture
def one_subscriber(spark, tmp_path):
    subscribers = Subscribers().add(1, age=2, codes=["DIGITAL_CON_CLUB"])
    return Tables(
        spark, subscribers.write(tmp_path, hard_bounces=[{"destination": "x"}])
    ).sources


def test_skew_join_splits_hot_order_and_recipient_keys(spark, one_subscriber):
    row_id = F.col("id")
    sources = replace(
        one_subscriber,
        subscriptions=replicate_row(one_subscriber.subscriptions, order_id=row_id),
        order_lines=replicate_row(
            one_subscriber.order_lines,
            order_id=F.when(row_id % 3 == 0, 1).otherwise(row_id),
            recipient_id=F.when(row_id % 3 == 1, 1).otherwise(row_id),
        ),
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert get_skew_join_keys(eligibility.eligible_lines(sources)) == {
            "order_id",
            "user_id",
        }


def test_skew_join_splits_hot_placeholder_address(spark, one_subscriber):
    row_id = F.col("id")
    address = F.when(row_id % 3 == 0, "none@x").otherwise(F.concat(row_id, F.lit("@x")))
    code = F.when(row_id % 2 == 0, "DIGITAL_CON_CLUB").otherwise("DIGITAL_IMPRESO")
    sources = replace(
        one_subscriber,
        contacts=replicate_row(one_subscriber.contacts, user_id=row_id, email=address),
        users=replicate_row(
            one_subscriber.users, user_id=row_id, name=F.md5(row_id.cast("string"))
        ),
        order_lines=replicate_row(
            one_subscriber.order_lines, recipient_id=row_id, product_code=code
        ),
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        audience = select_audience(sources, WELCOME_RULES, Days.only(TODAY))
        assert get_skew_join_keys(audience) == {"email", "struct"}


def test_duplicate_source_rows_do_not_cause_join_fan_out(one_subscriber):
    duplicated_sources = replace(
        one_subscriber,
        **{name: replicate_row(df) for name, df in vars(one_subscriber).items()},
    )
    assert (
        select_audience(duplicated_sources, WELCOME_RULES, Days.only(TODAY)).count()
        == 1
    )
    assert eligibility.eligible_lines(duplicated_sources).count() == 1


def test_bucketed_user_join_avoids_shuffle_without_forced_skew_join(spark, small_dir):
    sources = Tables(spark, small_dir).sources
    bucketed_tables = {}
    for name in ("contacts", "users"):
        getattr(sources, name).write.bucketBy(8, "user_id").saveAsTable(
            f"bucketed_{name}"
        )
        bucketed_tables[name] = spark.table(f"bucketed_{name}")
    with settings(spark, NO_BROADCAST_CONF | {FORCE_SKEW_JOIN_CONF: "false"}):
        mailable_users = eligibility.get_mailable_users(
            replace(sources, **bucketed_tables), ["name"]
        )
        assert "Exchange" not in get_executed_plan(mailable_users)
    assert to_multiset(mailable_users) == to_multiset(
        eligibility.get_mailable_users(sources, ["name"])
    )


def test_daily_token_filter_is_pushed_below_endpoint_merge(spark, small_dir):
    workspace = Workspace(Tables(spark, small_dir))
    workspace.endpoints.upsert(workspace.tables["endpoints"])
    plan = get_executed_plan(
        get_stored_endpoints(
            workspace, build_daily_catalog(spark, workspace.tables.segments, TODAY)
        )
    )
    assert plan.count("FileScan") == plan.count("PushedFilters: [In(send_token") == 2
