from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortmail.dates import AS_OF, Clock
from cohortmail.operators.registry import AUDIENCE_JOB, LOAD_JOB, get_last_run
from cohortmail.plans.daily import NOT_RUN_YET, DailyJob, Step
from cohortmail.plans.delivery import record_run
from cohortmail.plans.queries import RunStopped
from cohortmail.plans.workspace import Workspace
from cohortmail.reports.queries import (
    opt_out_conflicts,
    recurring_resends,
    run_checklist,
)
from cohortmail.sources.exports import StagingArea
from cohortmail.sources.schemas import SchemaError
from cohortmail.sources.snapshots import new_snapshot
from cohortmail.sources.tables import Tables
from tests.support import (
    Subscribers,
    to_multiset,
    make_catalog_row,
    digest,
    list_data_files,
    utc,
    write_tables,
)

CATALOG = [
    make_catalog_row(key, age_days=age)
    for key, age in {"B3": 3, "B4": 4, "C30": 30}.items()
]
LOAD_JOB_STATE = {"job": LOAD_JOB, "last_run_at": utc("2024-01-31 07:00")}
AUDIENCE_JOB_STATE_TODAY = {"job": AUDIENCE_JOB, "last_run_at": utc("2024-01-31 08:00")}
NOON = "2024-01-31T15:00:00.000Z"


def token(segment_key):
    return digest(f"2024-01-31|paso {segment_key}")


@pytest.fixture
def site(spark, tmp_path):
    """Return a setup function that writes the input tables and returns a Workspace factory."""

    def prepare(registry=(LOAD_JOB_STATE,), **tables):
        campaigns = [{**row, "is_paused": False, "tokens": ["old"]} for row in CATALOG]
        subscribers = (
            Subscribers()
            .add(1)
            .add(2, email="u1@example.com", name="zoe")
            .add(3, age=4)
        )
        data_dir = subscribers.write(
            tmp_path,
            segment_catalog=CATALOG,
            campaigns=campaigns,
            run_registry=registry,
            **tables,
        )
        return lambda: Workspace(Tables(spark, data_dir), str(tmp_path / "out"))

    return prepare


def read_campaign_states(workspace):
    rows = workspace.campaigns.read().collect()
    return {row.campaign_id: (row.is_paused, row.tokens) for row in rows}


def assert_day_is_complete(workspace):
    assert to_multiset(
        workspace.endpoints.read().select("send_token", "address", "greeting")
    ) == to_multiset(
        [
            (token("B3"), "u1@example.com", "Zoe;"),
            (token("B4"), "u3@example.com", "Ana;"),
        ]
    )
    assert workspace.endpoints.read().select("imported_at").distinct().count() == 1
    assert read_campaign_states(workspace) == {
        "cmp-B3": (False, [token("B3")]),
        "cmp-B4": (False, [token("B4")]),
        "cmp-C30": (True, ["old"]),
    }
    assert to_multiset(workspace.definitions.read().select("segment")) == to_multiset(
        [("B3",), ("B4",)]
    )
    assert workspace.archive.read().count() == 3
    assert list_data_files(workspace.staging.folder.path) == []


def test_run_writes_all_outputs(site):
    open_workspace, steps = site(), []
    report = DailyJob(open_workspace(), on_step=steps.append).start(AS_OF)

    assert steps == list(Step)
    assert to_multiset(report.to_frame()) == to_multiset(
        [
            ("B3", "scheduled", 2, False, token("B3"), 1, NOON, None),
            ("B4", "scheduled", 1, False, token("B4"), 1, NOON, None),
            ("C30", "paused", 0, False, token("C30"), 0, None, None),
        ]
    )
    assert_day_is_complete(open_workspace())
    entry_df = (
        open_workspace()
        .registry.read()
        .filter(f"job = '{AUDIENCE_JOB}'")
        .drop("elapsed")
    )
    assert to_multiset(entry_df) == to_multiset(
        [
            (
                AUDIENCE_JOB,
                "PySpark",
                AS_OF.now,
                "Diaria",
                utc("2024-02-01 08:16"),
                "3 recipients",
            )
        ]
    )


def test_checklist_passes_only_after_run_and_recurring_resends_are_reported(
    spark, site
):
    workspace = site()()
    data_dir = workspace.tables.data_dir
    out_dir = workspace.root.path

    def get_check_results():
        return to_multiset(
            run_checklist(spark, data_dir, AS_OF.today, out_dir=out_dir).select(
                "passed"
            )
        )

    assert get_check_results() == to_multiset([(False,)] * 3)
    DailyJob(workspace).start(AS_OF)
    assert get_check_results() == to_multiset([(True,)] * 3)
    assert to_multiset(
        recurring_resends(spark, data_dir, out_dir=out_dir)
    ) == to_multiset(
        [(campaign, utc("2024-02-29 15:00"), 1) for campaign in ("cmp-B3", "cmp-B4")]
    )


def test_run_can_restart_after_interruption_at_any_step(site):
    open_workspace = site()
    for minutes, last_step in enumerate(list(Step)[:-1]):

        def interrupt_run(step, last_step=last_step):
            if step == last_step:
                raise RunStopped

        with pytest.raises(RunStopped):
            DailyJob(open_workspace(), on_step=interrupt_run).start(
                Clock(AS_OF.now + timedelta(minutes=minutes))
            )
        assert (
            get_last_run(open_workspace().registry.read()).first().last_run_at is None
        )
        has_staged_files = bool(list_data_files(open_workspace().staging.folder.path))
        assert has_staged_files == (last_step in (Step.EXPORTED, Step.IMPORTED))

    assert DailyJob(open_workspace()).start(Clock(utc("2024-01-31 08:46"))).recorded
    assert_day_is_complete(open_workspace())


@pytest.mark.parametrize(
    ("registry", "test_mode", "verdict"),
    [
        ([], False, "upstream_stale"),
        ([{"job": LOAD_JOB}], True, "upstream_stale"),
        (
            [{**LOAD_JOB_STATE, "last_run_at": utc("2024-01-31 02:59")}],
            True,
            "upstream_stale",
        ),
        ([{**LOAD_JOB_STATE, "job": LOAD_JOB.upper()}], False, "upstream_stale"),
        (
            [LOAD_JOB_STATE, {"job": AUDIENCE_JOB}, AUDIENCE_JOB_STATE_TODAY],
            False,
            "already_ran",
        ),
    ],
)
def test_blocked_run_writes_nothing(site, registry, test_mode, verdict):
    workspace = site(registry)()
    report = DailyJob(workspace).start(AS_OF, test_mode)
    assert (report.verdict, report.recorded) == (verdict, False)
    expected = [(row["segment"], "blocked", *[None] * 6) for row in CATALOG]
    assert to_multiset(report.to_frame()) == to_multiset(expected)
    assert not Path(workspace.root.path).exists()


def test_job_runs_once_per_local_day_and_only_after_upstream_load(site):
    open_workspace = site()

    def run_at(now):
        return DailyJob(open_workspace()).start(Clock(utc(now)))

    start_times = ["2024-01-31 08:16", "2024-02-01 02:59", "2024-02-01 03:00"]
    assert [run_at(now).verdict for now in start_times] == [
        "run",
        "already_ran",
        "upstream_stale",
    ]
    record_run(open_workspace().registry, LOAD_JOB, Clock(utc("2024-02-01 15:10")))
    assert [o.n_recipients for o in run_at("2024-02-01 15:16").outcomes] == [0, 2, 0]
    assert open_workspace().endpoints.read().count() == 3


def test_test_mode_reruns_without_updating_registry(site):
    open_workspace = site([LOAD_JOB_STATE, AUDIENCE_JOB_STATE_TODAY])
    report = DailyJob(open_workspace()).start(
        Clock(utc("2024-01-31 16:00")), test_mode=True
    )
    [scheduled] = report.to_frame().filter("segment = 'B3'").collect()
    assert scheduled.start_time == "2024-01-31T16:30:00.000Z"
    assert_day_is_complete(open_workspace())
    assert not report.recorded
    assert not open_workspace().registry.folder.exists()


def test_invalid_fallback_recipients_are_counted_but_quarantined(site):
    workspace = site(
        fallback_recipients=[{"email": " Desk@Example.com "}, {"name": "nobody"}]
    )()
    report_df = DailyJob(workspace).start(AS_OF).to_frame().filter("segment = 'C30'")
    assert to_multiset(report_df) == to_multiset(
        [("C30", "scheduled", 2, True, token("C30"), 1, NOON, None)]
    )
    [rejected] = workspace.quarantine.read().collect()
    assert rejected.reason == "bad_address"
    assert '"nobody"' in rejected.csv_text


@pytest.mark.parametrize(
    ("query", "error"),
    [
        ("SELECT email AS address, nickname AS name FROM contacts", "nickname"),
        (
            "SELECT email AS address, string(1 / (user_id - 3)) AS name FROM contacts",
            "DIVIDE_BY_ZERO",
        ),
        (None, "No such file"),
    ],
)
def test_query_failure_does_not_block_other_segments(site, tmp_path, query, error):
    workspace = site(fallback_recipients=[{"email": "desk@example.com"}])()
    if query:
        (tmp_path / "B4.sql").write_text(query)
    (tmp_path / "C30.sql").write_text(
        "SELECT max(email) AS address, 'x' AS name FROM contacts"
    )
    rule_segment, *other_segments = workspace.tables.segments
    sql_segments = [
        replace(segment, sql_file=str(tmp_path / f"{segment.key}.sql"))
        for segment in other_segments
    ]
    report = DailyJob(workspace, [rule_segment, *sql_segments]).start(AS_OF)

    outcomes = [(outcome.status, outcome.n_recipients) for outcome in report.outcomes]
    assert outcomes == [("scheduled", 2), ("failed", None), ("scheduled", 1)]
    assert error in report.outcomes[1].error
    assert read_campaign_states(workspace)["cmp-B4"] == (False, ["old"])
    assert to_multiset(
        workspace.endpoints.read().select("send_token", "address")
    ) == to_multiset(
        [(token("B3"), "u1@example.com"), (token("C30"), "u3@example.com")]
    )
    assert to_multiset(get_last_run(workspace.registry.read())) == to_multiset(
        [(AS_OF.now,)]
    )


def corrupt_staged_export(workspace, segment_key):
    """Return a step callback that adds a malformed CSV file to a segment's staged export."""

    def on_step(step):
        if step == Step.EXPORTED:
            Path(workspace.staging.segments()[segment_key], "cut.csv").write_text(
                "not\nan export"
            )

    return on_step


def test_retry_delivers_only_failed_segments_and_is_idempotent(site):
    open_workspace = site()
    retry_clock = Clock(utc("2024-01-31 16:00"))
    workspace = open_workspace()
    assert DailyJob(workspace).retry(retry_clock).verdict == NOT_RUN_YET
    report = DailyJob(workspace, on_step=corrupt_staged_export(workspace, "B4")).start(
        AS_OF
    )
    assert [outcome.status for outcome in report.outcomes] == [
        "scheduled",
        "failed",
        "paused",
    ]
    assert "cut.csv" in workspace.outcomes.read().filter("segment = 'B4'").first().error
    assert read_campaign_states(workspace)["cmp-B4"] == (False, ["old"])
    assert report.recorded and workspace.endpoints.read().count() == 1

    report = DailyJob(open_workspace()).retry(retry_clock)
    assert [outcome.n_recipients for outcome in report.outcomes] == [2, 1, 0]
    assert to_multiset(
        workspace.campaigns.read().select("campaign_id", "schedule.start_time")
    ) == to_multiset(
        [("cmp-B3", NOON), ("cmp-B4", "2024-01-31T16:30:00.000Z"), ("cmp-C30", None)]
    )
    assert to_multiset(workspace.definitions.read().select("label")) == to_multiset(
        [("paso B3 2024-01-31 05:16:00",), ("paso B4 2024-01-31 13:00:00",)]
    )
    assert to_multiset(workspace.archive.read().select("segment")) == {
        ("B3",): 2,
        ("B4",): 1,
    }
    assert to_multiset(workspace.endpoints.read().select("imported_at")) == to_multiset(
        [(AS_OF.now,), (retry_clock.now,)]
    )
    assert list_data_files(workspace.staging.folder.path) == []

    files_before = list_data_files(workspace.root.path)
    assert (
        DailyJob(open_workspace()).retry(Clock(utc("2024-01-31 17:00"))).outcomes
        == report.outcomes
    )
    assert list_data_files(workspace.root.path) == files_before


def test_export_failure_does_not_block_other_segments(site, monkeypatch):
    workspace = site()()
    original_stage = StagingArea.stage

    def fail_on_b3(staging, records_df):
        if not records_df.filter("segment = 'B3'").isEmpty():
            raise OSError("no room for B3")
        return original_stage(staging, records_df)

    monkeypatch.setattr(StagingArea, "stage", fail_on_b3)
    report = DailyJob(workspace).start(AS_OF)
    assert [outcome.error for outcome in report.outcomes] == [
        "no room for B3",
        None,
        None,
    ]
    assert to_multiset(workspace.archive.read().select("address")) == to_multiset(
        [("u3@example.com",)]
    )
    assert read_campaign_states(workspace)["cmp-B4"] == (False, [token("B4")])


def test_run_recorded_only_in_snapshot_blocks_rerun(site):
    workspace = site()()
    with new_snapshot(workspace.snapshots, AS_OF.today) as snapshot:
        write_tables(Path(snapshot.data_dir), run_registry=[AUDIENCE_JOB_STATE_TODAY])
    assert DailyJob(workspace, from_snapshot=True).start(AS_OF).verdict == "already_ran"


def test_opt_out_conflict_is_reported_after_endpoint_is_overwritten(spark, site):
    endpoint = {
        "address": "u1@example.com",
        "project_id": "project-1",
        "send_token": "old",
    }
    rows = [
        {**endpoint, "opt_out": "ALL", "imported_at": utc("2024-01-01")},
        {**endpoint, "opt_out": "NONE", "imported_at": utc("2024-01-02")},
    ]
    workspace = site(endpoints=rows)()
    DailyJob(workspace).start(AS_OF)
    assert workspace.endpoints.read().filter("opt_out = 'ALL'").isEmpty()
    conflicts_df = opt_out_conflicts(
        spark, workspace.tables.data_dir, out_dir=workspace.root.path
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [("B3", "u1@example.com", 1, utc("2024-01-01"))]
    )


def test_null_bounce_address_pauses_all_segments_and_is_logged(site, caplog):
    report = DailyJob(site(hard_bounces=[{}])()).start(AS_OF)
    assert {outcome.status for outcome in report.outcomes} == {"paused"}
    assert "1 bounce entries have no address" in caplog.text


def test_missing_source_column_fails_run_before_any_write(site, tmp_path):
    workspace = site()()
    source_path = tmp_path / "subscriptions.parquet"
    pq.write_table(pq.read_table(source_path).drop_columns("status"), source_path)
    with pytest.raises(SchemaError, match="subscriptions.status"):
        DailyJob(workspace).start(AS_OF)
    assert not Path(workspace.root.path).exists()
