from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortmail.dates import TODAY
from cohortmail.segments import WELCOME_RULES, get_rules_by_segment
from cohortmail.sources import catalog
from cohortmail.sources.schemas import ACTIVATION_MONTH, SchemaError
from cohortmail.sources.snapshots import load_snapshot, read_snapshot
from cohortmail.sources.tables import SOURCE_TABLES, Tables
from tests.support import Subscribers, to_multiset, make_catalog_row, write_tables

EXAMPLE_CATALOG = Path(__file__).parents[1] / "examples" / "welcome_catalog.json"


def test_snapshot_preserves_all_rows_and_values(spark, tangled_dir, folder):
    tables = Tables(spark, tangled_dir)
    load_snapshot(tables, folder, TODAY)
    snapshot = read_snapshot(folder, TODAY)
    for table_name, snapshot_df in zip(
        SOURCE_TABLES, snapshot.validated(*SOURCE_TABLES), strict=True
    ):
        assert to_multiset(snapshot_df.drop(ACTIVATION_MONTH)) == to_multiset(
            tables[table_name]
        )


def test_rerun_overwrites_same_day_snapshot(spark, tmp_path, folder):
    for user_id in (1, 2):
        data_dir = Subscribers().add(user_id).write(tmp_path / str(user_id))
        load_snapshot(Tables(spark, data_dir), folder, TODAY)
    assert to_multiset(read_snapshot(folder, TODAY)["users"]) == to_multiset(
        [(2, "ana", "N")]
    )


@pytest.mark.parametrize(
    ("users", "problem"),
    [
        ({"user_id": [1], "name": ["a"]}, "users.person_type is missing"),
        (
            {"user_id": ["1"], "name": ["a"], "person_type": ["N"]},
            "users.user_id is string",
        ),
        (
            {"user_id": [1], "name": ["a"], "person_type": [3]},
            "users.person_type is bigint",
        ),
    ],
)
def test_load_fails_on_schema_mismatch(spark, tmp_path, folder, users, problem):
    tables = Tables(spark, write_tables(tmp_path))
    pq.write_table(pa.table(users), tables.path("users"))
    with pytest.raises(SchemaError, match=problem):
        load_snapshot(tables, folder, TODAY)
    assert not folder.exists()


def test_accepts_narrower_numeric_types_and_extra_columns(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    users = {
        "NAME": ["a"],
        "age": [3],
        "person_type": ["N"],
        "user_id": pa.array([1], pa.int16()),
    }
    pq.write_table(pa.table(users), tables.path("users"))
    [validated_df] = tables.validated("users")
    assert validated_df.dtypes == [
        ("user_id", "bigint"),
        ("name", "string"),
        ("person_type", "string"),
    ]
    assert to_multiset(validated_df) == to_multiset([(1, "a", "N")])


def test_example_catalog_matches_welcome_rules(spark):
    assert (
        get_rules_by_segment(catalog.read_catalog_file(spark, str(EXAMPLE_CATALOG)))
        == WELCOME_RULES
    )


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([make_catalog_row("A", age_days=1)] * 2, "repeats A"),
        ([make_catalog_row("A", template=None)], "has no template, age_days"),
        (
            [
                make_catalog_row(str(n), age_days=n)
                for n in range(catalog.MAX_SEGMENTS + 1)
            ],
            "more than",
        ),
    ],
    ids=["repeated", "incomplete", "too long"],
)
def test_rejects_invalid_catalog(spark, tmp_path, rows, problem):
    tables = Tables(spark, write_tables(tmp_path, segment_catalog=rows))
    with pytest.raises(ValueError, match=problem):
        catalog.load_segments(tables["segment_catalog"])
