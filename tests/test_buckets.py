"""Tests for bucketed source tables. All people and addresses are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pytest

from cohortmail.dates import TODAY, Days
from cohortmail.operators import sql_audience
from cohortmail.plans.queries import RENEWALS_SQL
from cohortmail.sources import buckets
from cohortmail.sources.tables import Tables
from tests.support import Subscribers, to_multiset
from tests.test_scale import get_shuffle_row_counts


@pytest.fixture
def renewals():
    """Build subscriber data with 10 renewals per day over 50 days."""
    subscribers = Subscribers()
    for subscriber_id in range(500):
        subscribers.add(subscriber_id, age=subscriber_id % 50, order_type="RENOVACION")
    return subscribers


def test_daily_sql_file_runs_avoid_full_table_shuffle(
    spark, tmp_path, renewals, monkeypatch
):
    tables = Tables(spark, renewals.write(tmp_path))
    daily_dfs = []
    original_select = sql_audience.select_by_sql

    def select_spy(*args):
        daily_dfs.append(df := original_select(*args))
        return df

    monkeypatch.setattr(sql_audience, "select_by_sql", select_spy)
    segments = [replace(tables.segments[0], sql_file=str(RENEWALS_SQL))]
    days = Days(TODAY - timedelta(2), TODAY)
    assert sql_audience.select_catalog(tables.sources, segments, days).count() == 30
    assert [max(get_shuffle_row_counts(df)) for df in daily_dfs] == [10, 10, 10]


def test_bucketing_preserves_duplicates_and_null_ids_without_leaking_tables(
    spark, tmp_path, renewals
):
    renewals.add(1, age=1, order_type="RENOVACION").add(None).add(None)
    data_dir = renewals.write(tmp_path)
    tables_before = spark.catalog.listTables()
    unbucketed = Tables(spark, data_dir).sources
    bucketed = buckets.BucketedTables(spark, data_dir).sources
    for table_name, df in vars(unbucketed).items():
        assert to_multiset(getattr(bucketed, table_name)) == to_multiset(df)
    assert buckets.bucket_sources(bucketed) is bucketed
    assert spark.catalog.listTables() == tables_before


def test_table_with_hot_key_is_not_bucketed(spark, tmp_path, renewals, monkeypatch):
    monkeypatch.setattr(buckets, "HOT_BUCKET_ROWS", 1000)
    monkeypatch.setattr(buckets, "bucket_count", lambda *tables: 8)
    unbucketed = Tables(
        spark, renewals.add(0, codes=["OTRO"] * 5000).write(tmp_path)
    ).sources
    bucketed = buckets.bucket_sources(unbucketed)
    assert bucketed.order_lines is unbucketed.order_lines
    assert bucketed.users is not unbucketed.users
