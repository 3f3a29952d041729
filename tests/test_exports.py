from pathlib import Path
from random import Random

import pytest

from cohortmail.dates import TODAY
from cohortmail.plans import queries
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.exports import FIELDS, HEADER_LINE, ExportArchive, StagingArea
from cohortmail.sources.local import create_local_df
from cohortmail.sources.tables import Tables
from cohortmail.statements import get_statement
from tests.support import (
    Subscribers,
    to_multiset,
    make_catalog_row,
    list_data_files,
    run_sql,
)

RECORD_SCHEMA = ", ".join(f"{name} string" for name in ("segment", *FIELDS))


def test_export_matches_expected_csv_bytes(spark, tmp_path, folder):
    catalog = [make_catalog_row("A1", display_name="1 de 7 segmentoA", age_days=1)]
    subscribers = Subscribers().add(1, age=1, email="Ana@Example.com\t", name='"ana"')
    subscribers.add(2, age=1, email="ana@example.com", name=None)
    data_dir = subscribers.write(tmp_path, segment_catalog=catalog)
    queries.staged_export(spark, data_dir, out_dir=folder.path)

    [file] = list_data_files(f"{folder.path}/staged/segment=A1")
    header, *records, trailing_text = file.read_bytes().decode().split("\n")
    assert header == (
        '"ChannelType","Address","OptOut","Attributes.md5","Attributes.nombre",'
        '"Attributes.incluirEnEnvio"'
    )
    assert sorted(records) == [
        f'"EMAIL","ana@example.com","NONE","cdb9d6a1dddc375a09cc83e3001598dc",{greeting},'
        '"e837cb809d9b1062b0490c901efb8423"'
        for greeting in ('"""Ana"";"', '""')
    ]
    assert trailing_text == ""


def test_arbitrary_text_round_trips_through_staging_and_archive(spark, folder):
    rng, characters = (
        Random(3),
        '"",\\\n\r\0\t a#\'é🌻\x85\N{ZERO WIDTH NO-BREAK SPACE}',
    )

    def make_random_field():
        return "".join(rng.choices(characters, k=rng.randint(0, 5)))

    segments = ["A1", "007", "a/b=c %41", ""]
    rows = [
        (rng.choice(segments), *(make_random_field() for _ in FIELDS))
        for _ in range(5000)
    ]
    rows += [("A1", *[""] * len(FIELDS)), ("A1", *['long"\n' * 300_000] * len(FIELDS))]
    records_df = create_local_df(spark, rows, RECORD_SCHEMA)

    staged = StagingArea(folder).stage(records_df)
    assert sorted(staged.by_segment) == sorted(segments)
    assert to_multiset(staged.read()) == to_multiset(rows)
    ExportArchive(folder / "archive").keep(records_df, TODAY)
    assert to_multiset(ExportArchive(folder / "archive").read()) == to_multiset(
        [(TODAY, *row) for row in rows]
    )


def test_staged_file_with_mismatched_header_is_rejected(spark, folder):
    staged = StagingArea(folder).stage(
        create_local_df(spark, [("A1", *FIELDS)], RECORD_SCHEMA)
    )
    swapped_header = HEADER_LINE.replace('"Address","OptOut"', '"OptOut","Address"')
    Path(staged.by_segment["A1"].path, "edited.csv").write_text(swapped_header * 2)
    with pytest.raises(Exception, match="edited.csv"):
        staged.read().collect()


def test_newly_empty_segment_leaves_no_stale_staged_file(spark, tmp_path, folder):
    first_dir = Subscribers().add(1).add(2, age=4).write(tmp_path / "first")
    second_dir = Subscribers().add(3).write(tmp_path / "second")
    queries.export_manifest(spark, first_dir, out_dir=folder.path)
    [entry] = queries.export_manifest(spark, second_dir, out_dir=folder.path).collect()

    [file] = list_data_files(f"{folder.path}/staged")
    assert (entry.segment, entry.n_records, Path(entry.path)) == ("B3", 1, file.parent)
    assert entry.n_bytes == file.stat().st_size
    assert "u3@example.com" in file.read_text()


def test_pending_export_is_preserved_when_superseded(spark, folder):
    first_df, second_df = (
        create_local_df(spark, [(key, *FIELDS)], RECORD_SCHEMA) for key in ("A1", "B1")
    )
    [file] = list_data_files(StagingArea(folder).stage(first_df).folder.path)
    original_bytes = file.read_bytes()
    staging = StagingArea(folder)

    staged = staging.stage(second_df)
    assert to_multiset(staged.read()) == to_multiset(second_df)
    staged.remove()
    assert to_multiset(staging.stage(second_df).read()) == to_multiset(second_df)
    assert [path.read_bytes() for path in list_data_files(staging.superseded.path)] == [
        original_bytes
    ]
    assert len(staging.superseded.names()) == 1


@pytest.mark.parametrize(
    ("used_before", "name"), [(True, "_notes.txt"), (False, "segment=theirs")]
)
def test_staging_does_not_overwrite_unmanaged_files(spark, folder, used_before, name):
    staging = StagingArea(folder)
    empty_df = create_local_df(spark, [], RECORD_SCHEMA)
    if used_before:
        staging.stage(empty_df)
    staging.folder.mark(name)
    with pytest.raises(FileExistsError, match=name):
        staging.stage(empty_df)
    assert name in staging.folder.names()


def test_archive_persists_after_staging_cleanup(spark, tmp_path, folder):
    data_dir = Subscribers().add(1).write(tmp_path)
    archive_df = queries.audit_export(
        spark, data_dir, days_back=[0], out_dir=folder.path
    )
    assert archive_df.count() == 1
    assert list_data_files(f"{folder.path}/staged") == []


def test_rejected_records_are_quarantined_once_with_raw_text(
    spark, tangled_dir, folder
):
    first_result, rerun_result = (
        to_multiset(queries.endpoint_import(spark, tangled_dir, folder.path))
        for _ in range(2)
    )
    assert first_result == rerun_result
    expected = run_sql(
        f"""SELECT DISTINCT staged_records.*, verdict
        FROM ({get_statement("staged_record_check")}) JOIN staged_records USING (file_name, record_no)
        WHERE verdict <> 'ok'""",
        tangled_dir,
    )
    quarantine = Workspace(Tables(spark, tangled_dir), folder.path).quarantine
    assert to_multiset(quarantine.read()) == to_multiset(expected.to_pylist())
    assert len(set(expected["verdict"].to_pylist())) == 5


@pytest.mark.parametrize(
    "job", [queries.endpoint_purge, queries.campaign_update, queries.registry_upsert]
)
def test_job_is_idempotent(spark, tangled_dir, folder, job):
    first_result, rerun_result = (
        to_multiset(job(spark, tangled_dir, out_dir=folder.path)) for _ in range(2)
    )
    assert first_result == rerun_result
