from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cohortmail.dates import AS_OF, TODAY, YESTERDAY, Days
from cohortmail.operators.queries import all_segments
from cohortmail.operators.registry import AUDIENCE_JOB, LOAD_JOB
from cohortmail.operators.sql_audience import select_by_sql
from cohortmail.plans import queries
from cohortmail.plans.queries import sql_file_segment
from cohortmail.reports.queries import segment_overlap
from cohortmail.sources.schemas import SchemaError
from cohortmail.sources.tables import Tables
from tests.support import Subscribers, to_multiset, make_catalog_row, digest


@pytest.fixture
def select(spark, tmp_path):
    sources = Tables(spark, Subscribers().add(1).add(2, age=4).write(tmp_path)).sources

    def run_query(query):
        (tmp_path / "audience.sql").write_text(query, encoding="utf-8")
        return select_by_sql(sources, tmp_path / "audience.sql", TODAY)

    return run_query


def test_sql_file_can_reference_source_tables_and_run_date(spark, select):
    views = spark.catalog.listTables()
    audience = select("""
        -- Columns in any order; braces and semicolons in texts stay.
        SELECT '{año};' AS NAME, email AS address
        FROM contacts JOIN subscriptions ON user_id = order_id
        WHERE datediff(:run_date, CAST(activated_at AS DATE)) = 4; -- the end
    """)
    assert to_multiset(audience) == to_multiset([("u2@example.com", "{año};")])
    assert spark.catalog.listTables() == views


@pytest.mark.parametrize(
    "columns",
    [
        "email AS address",
        "email, email AS name",
        "user_id AS address, email AS name",
        "email AS address, email AS name, email",
    ],
)
def test_rejects_invalid_output_schema(select, columns):
    with pytest.raises(SchemaError, match="address and name"):
        select(f"SELECT {columns} FROM contacts")


def test_rejects_sql_command_without_executing_it(spark, select):
    with pytest.raises(AnalysisException):
        select("CREATE TEMPORARY VIEW left_behind AS SELECT 1")
    assert not spark.catalog.tableExists("left_behind")


def test_uses_fallback_recipients_for_empty_result(spark, tmp_path):
    fallback_rows = [{"email": " Desk@Example.com\t", "name": " the DESK "}, {}]
    data_dir = Subscribers().add(1).write(tmp_path, fallback_recipients=fallback_rows)
    token = digest("2024-01-31|renovados")
    assert to_multiset(sql_file_segment(spark, data_dir)) == to_multiset(
        [
            ("desk@example.com", "the DESK", digest("desk@example.com"), token),
            ("", "", digest(""), token),
        ]
    )


def test_all_catalog_jobs_include_sql_file_segments(spark, tmp_path, caplog):
    subscribers = Subscribers().add(1)
    for age in (7, 8):
        subscribers.add(age, age=age, order_type="RENOVACION", email=f" U{age}@x")
    data_dir = subscribers.write(
        tmp_path,
        segment_catalog=[
            make_catalog_row("rule", age_days=3),
            make_catalog_row("file", age_days=3),
        ],
        run_registry=[{"job": LOAD_JOB, "last_run_at": AS_OF.now}],
        run_attempts=[{"job": AUDIENCE_JOB, "started_at": AS_OF.now - timedelta(1)}],
    )
    catalog_path = f"{data_dir}/segment_catalog.parquet"
    sql_files = [[None, str(queries.RENEWALS_SQL)]]
    pq.write_table(
        pq.read_table(catalog_path).append_column("sql_file", sql_files), catalog_path
    )

    today_rows = [
        (TODAY, "rule", "u1@example.com", "Ana; "),
        (TODAY, "file", " U7@x", "ana"),
    ]
    missed_row = (YESTERDAY, "file", " U8@x", "ana")
    assert to_multiset(all_segments(spark, data_dir)) == to_multiset(today_rows)
    assert to_multiset(queries.missed_day_catch_up(spark, data_dir)) == to_multiset(
        [(*missed_row, 1)]
    )
    backfilled = queries.audience_backfill(spark, data_dir, Days(YESTERDAY, TODAY))
    assert to_multiset(backfilled) == to_multiset([*today_rows, missed_row])
    for job in (queries.campaign_plan, queries.daily_run):
        recipient_counts = job(spark, data_dir).select("segment", "n_recipients")
        assert to_multiset(recipient_counts) == to_multiset([("rule", 1), ("file", 1)])
    assert "left out" not in caplog.text

    segment_overlap(spark, data_dir)
    assert "left out, as SQL files define them: file" in caplog.text
