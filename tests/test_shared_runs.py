"""Test source scans shared across run dates and jobs. All names and addresses are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import product

import pytest

from cohortmail.dates import AS_OF, TODAY, YESTERDAY, Days
from cohortmail.operators import sql_audience
from cohortmail.operators.eligibility import Options
from cohortmail.operators.registry import AUDIENCE_JOB
from cohortmail.operators.sql_audience import (
    select_by_sql,
    select_catalog,
    select_days_by_sql,
    build_shared_selection,
)
from cohortmail.plans.queries import RENEWALS_SQL
from cohortmail.plans.selection import backfill, find_missed_sends
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.schemas import SchemaError
from cohortmail.sources.tables import Tables
from tests.support import Subscribers, to_multiset, make_catalog_row, settings
from tests.test_scale import get_final_adaptive_plan, count_table_scans

DAYS = Days(TODAY - timedelta(4), TODAY, skipped=frozenset([TODAY - timedelta(2)]))
DUE_CONTACTS_SQL = "contacts JOIN subscriptions ON user_id = order_id WHERE date(activated_at) = :run_date - 7"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build several days of renewals with duplicates, null IDs and strings, and an ID on two days."""
    subscribers = Subscribers().add(10).add(11, age=4).add(12, age=7)
    for user_id, age, overrides in [
        (1, 7, {}),
        (1, 7, {}),
        (1, 8, {"name": "ANA"}),
        (2, 7, {"email": None}),
        (3, 8, {"name": None, "email": ""}),
        (4, 9, {}),
        (5, 7, {"activated_at": None}),
        (6, 11, {"recipient_id": None}),
        (None, 7, {}),
    ]:
        subscribers.add(user_id, age=age, order_type="RENOVACION", **overrides)
    data_dir = subscribers.write(
        tmp_path_factory.mktemp("renewals"),
        segment_catalog=[
            make_catalog_row("file", age_days=3),
            make_catalog_row("rule", age_days=3),
        ],
        run_attempts=[{"job": AUDIENCE_JOB, "started_at": AS_OF.now - timedelta(4)}],
    )
    return Tables(spark, data_dir)


def build_sql_file_segment(tables, sql_file=RENEWALS_SQL):
    return replace(tables.segments[0], sql_file=str(sql_file))


def collect_daily_runs(tables, sql_file):
    audiences_by_day = {
        day: select_by_sql(tables.sources, sql_file, day) for day in DAYS
    }
    return [(day, *row) for day, df in audiences_by_day.items() for row in df.collect()]


def test_shared_sql_run_scans_each_table_once(spark, tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_final_adaptive_plan(
            select_days_by_sql(tables.sources, RENEWALS_SQL, list(DAYS))
        )
    assert count_table_scans(plan) == Counter(
        ["subscriptions", "order_lines", "contacts", "users"]
    )


def test_shared_run_preserves_nulls_and_removes_duplicates(tables):
    audience = select_catalog(tables.sources, [build_sql_file_segment(tables)], DAYS)
    name_variant_rows = product([YESTERDAY, TODAY], ["u1@example.com"], ["ana", "ANA"])
    expected = [*name_variant_rows, (TODAY, None, "ana"), (YESTERDAY, "", None)]
    assert to_multiset(audience.drop("segment")) == to_multiset(expected)
    run_dirs = {
        file.rpartition("/")[0]
        for file in audience.inputFiles()
        if "/audiences-" in file
    }
    assert len(run_dirs) == 1


@pytest.mark.parametrize(
    "query",
    [
        f"SELECT string(count(*)) AS address, max(email) AS name FROM {DUE_CONTACTS_SQL}",
        f"SELECT email AS address, '' AS name FROM {DUE_CONTACTS_SQL} ORDER BY address DESC LIMIT 2",
        r"""
        -- It's only :run_date outside comments, texts and names that counts. /* Here too.
        SELECT concat(r'\', '{\' :run_date}', " :run_date") AS NAME,
            /* it's */ ` :run_date` AS address
        FROM (SELECT string(:run_date) AS ` :run_date`);
        """,
    ],
)
def test_shared_run_matches_separate_daily_runs(tables, tmp_path, query):
    (sql_file := tmp_path / "audience.sql").write_text(query)
    shared_audience = select_days_by_sql(tables.sources, sql_file, list(DAYS))
    assert to_multiset(shared_audience) == to_multiset(
        collect_daily_runs(tables, sql_file)
    )


def test_falls_back_to_daily_runs_when_sql_cannot_share_a_run(tables, tmp_path):
    (sql_file := tmp_path / "audience.sql").write_text(
        f"SELECT '' AS address, name FROM users SEMI JOIN (SELECT * FROM {DUE_CONTACTS_SQL}) USING (user_id)"
    )
    audience = select_catalog(
        tables.sources, [build_sql_file_segment(tables, sql_file)], DAYS
    )
    assert (
        to_multiset(audience.drop("segment"))
        == to_multiset(collect_daily_runs(tables, sql_file))
        != to_multiset([])
    )


def test_shared_run_rejects_extra_columns(tables, tmp_path):
    (sql_file := tmp_path / "audience.sql").write_text(
        "SELECT '' AS address, * FROM users"
    )
    with pytest.raises(SchemaError, match="address and name"):
        select_catalog(tables.sources, [build_sql_file_segment(tables, sql_file)], DAYS)


def test_jobs_reuse_shared_selection(tables, monkeypatch):
    sources = tables.sources
    segments = [build_sql_file_segment(tables), tables.segments[1]]
    attempts = tables["run_attempts"]
    days = Days(TODAY - timedelta(4), TODAY)

    def run_jobs(shared):
        table = Workspace(tables).audiences
        return [
            to_multiset(
                select_catalog(sources, segments, Days.only(TODAY), shared=shared)
            ),
            to_multiset(find_missed_sends(sources, segments, attempts, AS_OF, shared)),
            to_multiset(
                find_missed_sends(sources, segments, attempts.limit(0), AS_OF, shared)
            ),
            to_multiset(
                backfill(
                    sources, segments, Days(YESTERDAY, TODAY), table, shared=shared
                )
            ),
        ]

    expected = run_jobs(None)
    shared = build_shared_selection(sources, segments, days)
    for selector in ("select_audience", "select_by_sql"):
        monkeypatch.setattr(
            sql_audience, selector, lambda *_: pytest.fail("selected again")
        )
    assert run_jobs(shared) == expected
    assert [bool(rows) for rows in expected] == [True, True, False, True]

    base_kwargs = {
        "sources": sources,
        "segments": segments,
        "days": days,
        "options": Options(),
    }
    for overrides in (
        {"sources": replace(sources, users=sources.users.limit(0))},
        {"segments": segments[1:]},
        {"days": Days(TODAY, TODAY + timedelta(1))},
        {"days": Days(TODAY)},
        {"options": Options(one_per_address=True)},
    ):
        assert not shared.covers(**base_kwargs | overrides)
