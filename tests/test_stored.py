from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortmail.dates import TODAY, Days
from cohortmail.plans.queries import audience_backfill
from cohortmail.plans.workspace import Workspace
from cohortmail.sources import folders
from cohortmail.sources.local import create_local_df
from cohortmail.sources.stored import DatePartitionedTable, KeyedTable, StoredTable
from cohortmail.sources.tables import Tables
from tests.support import to_multiset, settings

DATED_SCHEMA = "run_date date, note string"


def build_key_value_frame(spark, *rows):
    return create_local_df(spark, rows, "key string, value int")


def build_failing_frame(spark):
    value = F.when(F.col("id") == 99, F.raise_error("write interrupted")).otherwise(1)
    return spark.range(100).select(F.lit("a").alias("key"), value.alias("value"))


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def day(offset):
    return TODAY + timedelta(offset)


def test_table_can_be_overwritten_from_its_own_data(spark, folder):
    table = StoredTable(folder, build_key_value_frame(spark, ("a", 1)))
    for _ in range(2):
        table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert to_multiset(StoredTable(folder).read()) == to_multiset([("a", 3)])


def test_failed_write_preserves_last_committed_version(spark, folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()
    StoredTable(folder).replace(build_key_value_frame(spark, ("a", 1)))
    with pytest.raises(Exception, match="write interrupted"):
        StoredTable(folder).replace(build_failing_frame(spark))
    build_key_value_frame(spark, ("never committed", 0)).write.parquet(
        (folder / "version=3").path
    )
    assert to_multiset(StoredTable(folder).read()) == to_multiset([("a", 1)])
    assert to_multiset(
        StoredTable(folder).replace(build_key_value_frame(spark, ("b", 2)))
    ) == to_multiset([("b", 2)])


def test_upserts_merge_consistently_across_compaction(spark, folder):
    def open_table():
        return KeyedTable(
            folder,
            build_key_value_frame(spark, ("a", 1), ("a", 5)),
            greatest,
            max_changes=2,
        )

    assert to_multiset(open_table().read_merged()) == to_multiset([("a", 5)])
    expected = {"a": 5}
    for key, value in [("b", 2), ("b", 2), ("a", 3), ("a", 9), ("b", 1)]:
        open_table().upsert(build_key_value_frame(spark, (key, value)))
        expected[key] = max(value, expected.get(key, 0))
        assert to_multiset(open_table().read()) == to_multiset(expected.items())
    commit_types = [name.partition("_")[2] for name in (folder / "_commits").names()]
    assert commit_types == ["changes", "changes", "full", "changes", "changes"]


def test_small_upserts_do_not_compact_large_table(spark, folder):
    initial_rows = [(str(n), n) for n in range(100)]
    table = KeyedTable(
        folder, build_key_value_frame(spark, *initial_rows), greatest, max_changes=2
    )
    for n in range(4):
        table.upsert(build_key_value_frame(spark, (str(n), 500)))
    assert to_multiset(table.read()) == to_multiset(
        [(key, 500 if n < 4 else n) for key, n in initial_rows]
    )
    assert not any(name.endswith("full") for name in (folder / "_commits").names())


def test_replace_days_overwrites_partitions_even_without_new_rows(spark, folder):
    table = DatePartitionedTable(folder, DATED_SCHEMA)
    assert table.read().isEmpty()
    old_df = create_local_df(spark, [(day(n), "old") for n in range(4)], DATED_SCHEMA)
    table.replace_days(old_df, Days(day(0), day(3)))
    table.replace_days(
        create_local_df(spark, [(day(1), "new")], DATED_SCHEMA), Days(day(1), day(2))
    )
    assert to_multiset(table.read()) == to_multiset(
        [(day(0), "old"), (day(1), "new"), (day(3), "old")]
    )
    assert to_multiset(table.read(Days(first=day(2)))) == to_multiset([(day(3), "old")])
    with pytest.raises(ValueError, match="unbroken range"):
        table.replace_days(old_df, Days(first=day(0)))


def test_overlapping_backfills_match_single_run(spark, tangled_dir, folder):
    for first, last in [(-2, 0), (-5, -2)]:
        audience_backfill(spark, tangled_dir, Days(day(first), day(last)), folder.path)
    stored_df = Workspace(Tables(spark, tangled_dir), folder.path).audiences.read()
    assert to_multiset(stored_df) == to_multiset(
        audience_backfill(spark, tangled_dir, Days(day(-5), day(0)))
    )


def test_temporary_folder_uses_session_checkpoint_dir(spark, tmp_path):
    (tmp_path / "somebody-elses").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {folders.CHECKPOINT_DIR_CONF: str(tmp_path)}):
            with folders.temporary_folder(spark, "test") as scratch_dir:
                assert folders.materialize(spark.range(3), scratch_dir).count() == 3
                assert Path(scratch_dir.path).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["somebody-elses"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_CONF):
        folders.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
