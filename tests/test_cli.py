import json

import pytest

from cohortmail.cli import EXIT_SEGMENT_FAILED, EXIT_TRY_LATER, main
from tests.support import Subscribers, to_multiset, make_catalog_row, write_table


@pytest.fixture
def run(spark, tmp_path):
    subscribers = Subscribers().add(1).add(2, name="ANA", email="u1@example.com")
    data_dir = subscribers.write(tmp_path / "in")
    return lambda *args: main(
        [*map(str, args), "--data", data_dir, "--now", "2024-01-31T08:16Z"]
    )


def write_catalog_file(tmp_path, *rows):
    (tmp_path / "catalog.json").write_text(json.dumps(rows))
    return tmp_path / "catalog.json"


def test_daily_pipeline_end_to_end(spark, run, tmp_path, capsys):
    out_args = ("--out", tmp_path / "out")
    assert run("daily", "--from-snapshot", *out_args) == EXIT_TRY_LATER
    assert "blocked" in capsys.readouterr().out

    assert run("query", "load_sources", *out_args) == 0
    assert run("record", *out_args) == 0
    save_args = ("--save", tmp_path / "report")
    assert (
        run("daily", "--from-snapshot", "--one-per-address", *save_args, *out_args) == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).filter(
        "status = 'scheduled'"
    )
    assert to_multiset(report_df.select("segment", "n_recipients")) == to_multiset(
        [("B3", 1)]
    )

    invalid_catalog = write_catalog_file(
        tmp_path, make_catalog_row("X", age_days=1, sql_file="missing.sql")
    )
    assert run("daily", "--catalog", invalid_catalog, *out_args) == 0
    assert (
        run("daily", "--catalog", invalid_catalog, "--test-mode", *out_args)
        == EXIT_SEGMENT_FAILED
    )


def test_query_uses_date_range_from_arguments(spark, run, tmp_path):
    run(
        "query",
        "audience_backfill",
        "--first",
        "2024-01-29",
        "--save",
        tmp_path / "result",
    )
    segments_df = (
        spark.read.parquet(str(tmp_path / "result")).select("segment").distinct()
    )
    assert to_multiset(segments_df) == to_multiset([("A1",), ("B3",)])


def test_query_rejects_unsupported_options(run):
    with pytest.raises(SystemExit, match="takes no selection options"):
        run("query", "latest_runs", "--one-per-address")


def test_impact_reports_changes_for_proposed_catalog(spark, run, tmp_path):
    proposed_catalog = write_catalog_file(tmp_path, make_catalog_row("B3", age_days=2))
    run("impact", "--catalog", proposed_catalog, "--save", tmp_path / "result")
    impact_df = spark.read.parquet(str(tmp_path / "result")).filter(
        "n_added + n_removed > 0"
    )
    assert to_multiset(impact_df) == to_multiset([("A1", 0, 0, 1), ("B3", 0, 1, 1)])


def test_stream_resumes_after_history_replay(spark, run, tmp_path):
    out_args = ("--out", tmp_path / "out")
    run("query", "stream_cohort_counts", *out_args)
    new_subscriptions = Subscribers().add(2).add(3).tables["subscriptions"]
    write_table(
        tmp_path / "out/inbox/subscriptions/new.parquet",
        "subscriptions",
        new_subscriptions,
    )
    run("stream", "cohort_counts", "--save", tmp_path / "result", *out_args)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")).select("n_orders")
    ) == to_multiset([(3,)])
