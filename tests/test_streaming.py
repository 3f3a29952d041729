from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cohortmail.cli import main
from cohortmail.dates import AS_OF, TODAY
from cohortmail.functions.times import MICROS_PER_DAY
from cohortmail.operators.endpoints import ENDPOINT_SUMMARY_COLUMNS
from cohortmail.plans.delivery import selected_days
from cohortmail.plans.workspace import Workspace
from cohortmail.segments import WELCOME_RULES
from cohortmail.sources.exports import HEADER_LINE
from cohortmail.sources.folders import Folder
from cohortmail.sources.tables import Tables
from cohortmail.statements import get_statement
from cohortmail.streaming.cohorts import cohort_count_job
from cohortmail.streaming.endpoints import (
    JOIN_KEY,
    NUM_SALTS,
    bounce_match_job,
    import_job,
    prepare_join_sides,
)
from cohortmail.streaming.inbox import Inbox
from cohortmail.streaming.job import STATE_STORE_SETTINGS
from cohortmail.streaming.sends import cancellation_job, send_queue_job
from cohortmail.streaming.streams import Streams
from tests.support import (
    Subscribers,
    assert_matches_sql,
    to_multiset,
    make_catalog_row,
    list_data_files,
    utc,
    write_table,
)
from tests.tangled import generate_random_tables


def run_import(tables, home, staged_records):
    job = import_job(staged_records, Workspace(tables, home.path))
    return job.catch_up().select(ENDPOINT_SUMMARY_COLUMNS)


def run_queue(tables, home, **streams):
    return send_queue_job(
        replace(tables.sources, **streams), tables.rules, home
    ).catch_up()


def run_cancellations(tables, home, **streams):
    sources = replace(tables.sources, **streams)
    return cancellation_job(sources, tables.rules, TODAY, home).catch_up()


def run_counts(_tables, home, subscriptions):
    return cohort_count_job(subscriptions, home).catch_up()


def run_matches(_tables, home, endpoints, hard_bounces):
    return bounce_match_job(endpoints, hard_bounces, home).catch_up()


JOBS = {
    "stream_endpoint_import": (run_import, ["staged_records"]),
    "stream_send_queue": (run_queue, ["subscriptions"]),
    "stream_bounce_cancellations": (run_cancellations, ["hard_bounces"]),
    "stream_cohort_counts": (run_counts, ["subscriptions"]),
    "stream_bounced_endpoints": (run_matches, ["endpoints", "hard_bounces"]),
}


def write_inbox_file(inbox, table, name, rows):
    write_table(Path(inbox.folder.path) / f"{name}.parquet", table, rows)


def delete_last_commit(home):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for file in Path(home.path).glob("*checkpoint/commits/*"):
        file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent_with_replayed_batch_and_duplicate_rows(
    spark, tangled_dir, folder, name
):
    (run_job, streaming_tables), rows_by_table = JOBS[name], generate_random_tables(
        seed=1
    )
    inboxes = {
        table: Inbox(folder / "inbox" / table, table) for table in streaming_tables
    }

    def write_and_run(batch_name, offsets):
        for table, inbox in inboxes.items():
            batch_rows = [
                row for offset in offsets for row in rows_by_table[table][offset::3]
            ]
            write_inbox_file(inbox, table, batch_name, batch_rows)
        streams = {table: inbox.stream() for table, inbox in inboxes.items()}
        return run_job(Tables(spark, tangled_dir), folder, **streams)

    write_and_run("first", offsets=(2, 1))
    delete_last_commit(folder)
    assert_matches_sql(
        write_and_run("second", offsets=(1, 0)), get_statement(name), tangled_dir
    )


@pytest.mark.parametrize("print_first", [False, True])
def test_print_order_suppresses_club_email_regardless_of_arrival_order(
    spark, tmp_path, folder, print_first
):
    subscribers = Subscribers().add(1, age=2, codes=["DIGITAL_CON_CLUB"])
    subscribers.add(2, age=2, codes=["DIGITAL_IMPRESO"], email="u1@example.com")
    tables = Tables(spark, subscribers.write(tmp_path))
    inbox = Inbox(folder / "inbox", "subscriptions")
    sources = replace(tables.sources, subscriptions=inbox.stream())
    job = send_queue_job(sources, {"B2b": WELCOME_RULES["B2b"]}, folder)

    queue_sizes = []
    query = job.follow(every="0 seconds")
    try:
        for order_id in (2, 1) if print_first else (1, 2):
            inbox.deliver(tables["subscriptions"].filter(f"order_id = {order_id}"))
            query.processAllAvailable()
            queue_sizes.append(job.result().count())
    finally:
        query.stop()
    assert queue_sizes == ([0, 0] if print_first else [1, 0])


def test_on_time_row_removes_order_from_late_count(spark, folder):
    inbox = Inbox(folder / "inbox", "subscriptions")
    deadline = utc("2024-01-31 08:16")
    arrivals = [("late", deadline + timedelta(seconds=1), 1), ("timely", deadline, 0)]
    for name, loaded_at, n_late in arrivals:
        rows = Subscribers().add(1, age=1, loaded_at=loaded_at).tables["subscriptions"]
        write_inbox_file(inbox, "subscriptions", name, rows)
        counts_df = cohort_count_job(inbox.stream(), folder).catch_up()
        assert to_multiset(counts_df) == to_multiset(
            [(TODAY - timedelta(1), "NUEVO", 1, n_late)]
        )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_cleanup_deletes_only_managed_files_after_successful_import(
    spark, tangled_dir, folder, monkeypatch
):
    streams = Streams(Workspace(Tables(spark, tangled_dir), folder.path), AS_OF)
    inbox = streams.replay("staged_records").inbox("staged_records")
    write_inbox_file(inbox, "staged_records", "from-elsewhere", [])
    pending_files = list_data_files(inbox.folder.path)

    def raise_storage_error(*_args):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", raise_storage_error)
        with pytest.raises(StreamingQueryException, match="storage is unavailable"):
            streams.endpoint_import().catch_up()
    assert list_data_files(inbox.folder.path) == pending_files

    restarted = Streams(Workspace(Tables(spark, tangled_dir), folder.path), AS_OF)
    endpoints_df = (
        restarted.endpoint_import().catch_up().select(ENDPOINT_SUMMARY_COLUMNS)
    )
    assert_matches_sql(endpoints_df, get_statement("endpoint_import"), tangled_dir)
    assert [file.name for file in list_data_files(inbox.folder.path)] == [
        "from-elsewhere.parquet"
    ]
    assert len((folder / "import_checkpoint" / "commits").names()) > 1


def test_cli_deletes_only_imported_files(spark, tangled_dir, folder):
    streams = Streams(Workspace(Tables(spark, tangled_dir), folder.path), AS_OF)
    streams.replay("staged_records", "hard_bounces")
    assert (
        main(["stream", "endpoint_import", "--data", tangled_dir, "--out", folder.path])
        == 0
    )
    assert not list_data_files(streams.inbox("staged_records").folder.path)
    assert list_data_files(streams.inbox("hard_bounces").folder.path)


def test_queued_exports_are_imported_and_deleted_once_fully_written(
    spark, tmp_path, folder
):
    catalog = [
        make_catalog_row(key, age_days=3, project_id=f"in {key}")
        for key in ("a/b=c %41+", "")
    ]
    data_dir = (
        Subscribers()
        .add(1, name='a"b,\\\r\nc')
        .write(tmp_path, segment_catalog=catalog)
    )
    workspace = Workspace(Tables(spark, data_dir), folder.path)
    queue = Streams(workspace, AS_OF).exports
    latest_staged_at = AS_OF.now + timedelta(microseconds=1)
    with selected_days(workspace, [TODAY]) as [day]:
        for staged_at in (latest_staged_at, AS_OF.now):
            queue.stage(day.records(), staged_at)
    # Simulate a truncated file and a file that is still being written.
    (list_data_files(queue.ready.path)[0].parent / "cut.csv").write_text(
        HEADER_LINE + '"EMAIL","cut'
    )
    in_progress_file = Path(folder.path, "export_queue/writing/part.csv")
    in_progress_file.write_text(HEADER_LINE + '"EMAIL","half')

    endpoints_df = Streams(workspace, AS_OF).export_import().catch_up()
    assert to_multiset(
        endpoints_df.select("project_id", "greeting", "imported_at")
    ) == to_multiset(
        (row["project_id"], 'A"B,\\\r\nC;', latest_staged_at) for row in catalog
    )
    [rejected] = workspace.quarantine.read().collect()
    assert rejected.reason == "malformed" and "cut" in rejected.csv_text
    assert list_data_files(f"{folder.path}/export_queue") == [in_progress_file]


def test_salting_spreads_skewed_address_across_state_keys(spark):
    skewed_df = spark.range(4000).selectExpr(
        "'none@x' AS address",
        "'none@x' AS destination",
        "'p' AS project_id",
        "'t' AS send_token",
        "timestamp_seconds(id) AS imported_at",
        "timestamp_seconds(0) AS bounced_at",
    )
    imports_df, bounces_df = prepare_join_sides(
        skewed_df, skewed_df, MICROS_PER_DAY, NUM_SALTS
    )
    key_counts = [
        row["count"]
        for row in imports_df.join(bounces_df, JOIN_KEY)
        .groupBy(JOIN_KEY)
        .count()
        .collect()
    ]
    assert sum(key_counts) == 4000
    assert max(key_counts) < 1.2 * 4000 / NUM_SALTS


def test_job_cleans_up_materialized_static_join_side(
    spark, tangled_dir, folder, tmp_path, monkeypatch
):
    # Use an isolated directory because other processes may share the session's checkpoint directory.
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "cohortmail.sources.folders._shared_root", lambda _: str(scratch_dir)
    )
    streams = Streams(Workspace(Tables(spark, tangled_dir), folder.path), AS_OF)
    assert not streams.replay("subscriptions").send_queue().catch_up().isEmpty()
    assert list(scratch_dir.iterdir()) == []
