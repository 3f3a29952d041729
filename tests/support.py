"""Helpers for building test tables and comparing results. All people and addresses are synthetic."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime, time, timedelta
from hashlib import md5
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import TODAY
from cohortmail.segments import WELCOME_RULES
from cohortmail.sources.schemas import TABLE_SCHEMAS

SCHEDULE_FIELDS = ("start_time", "end_time", "frequency", "zone_label")
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    TABLE_SCHEMAS["campaigns"]["schedule"]: pa.struct(
        [(name, pa.string()) for name in SCHEDULE_FIELDS]
    ),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def digest(text: str) -> str:
    return md5(text.encode()).hexdigest()


def to_quoted_csv(*fields: str) -> str:
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def make_catalog_row(key: str, **overrides) -> dict:
    return {
        "segment": key,
        "display_name": f"paso {key}",
        "project_id": "project-1",
        "segment_id": f"seg-{key}",
        "campaign_id": f"cmp-{key}",
        "template": f"template-{key}",
        **overrides,
    }


WELCOME_CATALOG = [
    make_catalog_row(key, **asdict(rule)) for key, rule in WELCOME_RULES.items()
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[spark_type])
            for name, spark_type in TABLE_SCHEMAS[table_name].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path.

    Omitted tables are written empty, except the catalog, which defaults to `WELCOME_CATALOG`.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("segment_catalog", WELCOME_CATALOG)
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


class Subscribers:
    """Builder for subscriber source rows that pass every eligibility check by default."""

    def __init__(self):
        self.tables = defaultdict(list)

    def add(
        self, subscriber_id: int, age=3, at=time(10), codes=("OTRO",), **overrides
    ) -> "Subscribers":
        row = {
            "user_id": subscriber_id,
            "order_id": subscriber_id,
            "recipient_id": subscriber_id,
            "name": "ana",
            "person_type": "N",
            "email": f"u{subscriber_id}@example.com",
            "is_active": "Y",
            "is_default": "Y",
            "contact_type": "03",
            "product": "PLAN PRODUCTO_MARCA",
            "doc_state": "CO",
            "status": "ACTIVO",
            "order_type": "NUEVO",
            "subscription_type": "NORMAL",
            "activated_at": datetime.combine(TODAY - timedelta(age), at),
            **overrides,
        }
        for table_name in ("users", "contacts", "subscriptions"):
            self.tables[table_name].append(row)
        self.tables["order_lines"] += [{**row, "product_code": code} for code in codes]
        return self

    def write(self, folder: Path, **extra_tables: list[dict]) -> str:
        return write_tables(folder, **self.tables, **extra_tables)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset of tuples, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_normalize_value, rows))


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> Counter:
    expected = run_sql(query, data_dir)
    actual = to_multiset(result_df)
    assert result_df.columns == expected.column_names
    assert actual == to_multiset(expected.to_pylist())
    return actual


def list_data_files(path: str | Path) -> list[Path]:
    """List data files under `path` recursively, excluding Spark marker and checksum files."""
    return sorted(
        file for file in Path(path).rglob("[!._]*") if file.is_file() and file.suffix
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str | None]) -> Iterator[None]:
    """Temporarily override the Spark session config. A value of None unsets the key."""

    def apply_conf(conf: dict[str, str | None]) -> None:
        for key, value in conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)
