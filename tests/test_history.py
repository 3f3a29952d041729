"""Tests for shuffle behavior in order history and replay. All people and addresses are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cohortmail.dates import HISTORY, TODAY
from cohortmail.operators import history
from cohortmail.segments import Rule
from cohortmail.sources.tables import Tables
from cohortmail.statements import get_statement
from tests.support import Subscribers, assert_matches_sql, to_multiset, settings, utc
from tests.test_scale import (
    NO_BROADCAST_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    get_final_adaptive_plan,
    replicate_row,
    get_shuffle_row_counts,
)

THREE_STEP_RULES = {str(age): Rule(age) for age in (1, 2, 3)}


def replay_history(sources):
    history_df = history.order_history(sources.subscriptions)
    return history.replay_audiences(sources, history_df, THREE_STEP_RULES, HISTORY)


@pytest.fixture
def hundred(spark, tmp_path):
    subscribers = Subscribers()
    for user_id in range(100):
        subscribers.add(user_id)
    bounces = [{"destination": "u1@example.com", "bounced_at": utc("2024-01-30 12:00")}]
    return Tables(spark, subscribers.write(tmp_path, hard_bounces=bounces)).sources


def test_unskewed_orders_are_shuffled_once(hundred):
    assert get_shuffle_row_counts(history.order_history(hundred.subscriptions)) == [100]


def test_hot_key_order_is_excluded_from_main_shuffle(hundred):
    row_id = F.col("id")
    hot_order_df = replicate_row(
        hundred.subscriptions.filter("order_id = 0"),
        n_rows=6000,
        order_id=F.lit(-1).cast("bigint"),
        loaded_at=F.timestamp_seconds(row_id * 3600),
        status=F.floor(row_id / 5).cast("string"),
    )
    loads_df = hundred.subscriptions.unionByName(hot_order_df)
    assert get_shuffle_row_counts(history.order_history(loads_df))[0] == 100
    versions_df = (
        history.order_history(loads_df)
        .filter("order_id = -1")
        .select("version_no", "status")
    )
    assert to_multiset(versions_df) == to_multiset((n + 1, str(n)) for n in range(1200))


@pytest.mark.parametrize("is_hot", ["true", "false", "order_id % 2 = 0"])
def test_history_is_unchanged_by_hot_key_splitting_and_ignores_null_order_ids(
    spark, tangled_dir, monkeypatch, is_hot
):
    monkeypatch.setattr(history, "_in_hot_group", lambda _: F.expr(is_hot))
    loads_df = Tables(spark, tangled_dir)["subscriptions"]
    loads_df = loads_df.union(loads_df).unionByName(
        loads_df.drop("order_id"), allowMissingColumns=True
    )
    assert_matches_sql(
        history.order_history(loads_df),
        get_statement("subscription_history"),
        tangled_dir,
    )


def test_replay_shuffles_one_row_per_recipient_not_per_send(hundred):
    assert max(get_shuffle_row_counts(replay_history(hundred))) == 100


def test_bounce_suppresses_later_sends_for_all_contacts_sharing_address(
    spark, tmp_path
):
    subscribers = (
        Subscribers().add(1).add(1).add(2, email=" U1@Example.com", name="eva")
    )
    subscribers.add(3, email="u1@example.com").add(4).add(5).add(6, email=None).add(
        7, email=""
    )
    early_ts = utc("2024-01-29 12:00")
    late_ts = utc("2024-01-30 12:00")
    bounce_events = [
        *[("u1@example.com", ts) for ts in (late_ts, early_ts, early_ts)],
        *[("u4@example.com", ts) for ts in (late_ts, None)],
        *[(address, None) for address in ("U5@example.com", "", None)],
    ]
    bounces = [
        {"destination": address, "bounced_at": ts} for address, ts in bounce_events
    ]
    sources = Tables(spark, subscribers.write(tmp_path, hard_bounces=bounces)).sources
    expected_sends = [
        (1, 1, "Ana"),
        (1, 1, "Eva"),
        (1, 5, "Ana"),
        (2, 5, "Ana"),
        (3, 5, "Ana"),
    ]
    assert to_multiset(replay_history(sources)) == to_multiset(
        (TODAY - timedelta(3 - age), str(age), f"u{user_id}@example.com", f"{name}; ")
        for age, user_id, name in expected_sends
    )


def test_placeholder_address_triggers_skew_join_with_bounces(spark, hundred):
    row_id = F.col("id")
    address = F.when(row_id % 3 == 0, "u1@example.com").otherwise(
        F.concat(row_id, F.lit("@x"))
    )
    contacts_df = replicate_row(
        hundred.contacts.filter("user_id = 0"), user_id=row_id, email=address
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = get_final_adaptive_plan(
            replay_history(replace(hundred, contacts=contacts_df))
        )
    [join_node] = [
        line for line in plan.splitlines() if "Join" in line and "[destination" in line
    ]
    assert "skew=true" in join_node
