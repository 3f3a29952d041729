"""Input table schemas. All columns are nullable and any table may contain duplicate rows."""

from pyspark.sql import DataFrame

TABLE_SCHEMAS = {
    "contacts": {
        "user_id": "bigint",
        "email": "string",
        "is_active": "string",
        "is_default": "string",
        "contact_type": "string",
    },
    "users": {"user_id": "bigint", "name": "string", "person_type": "string"},
    "order_lines": {
        "order_id": "bigint",
        "recipient_id": "bigint",
        "product": "string",
        "product_code": "string",
    },
    "subscriptions": {
        "order_id": "bigint",
        "doc_state": "string",
        "activated_at": "timestamp_ntz",
        "status": "string",
        "order_type": "string",
        "subscription_type": "string",
        "loaded_at": "timestamp",
    },
    "hard_bounces": {"destination": "string", "bounced_at": "timestamp"},
    "segment_catalog": {
        "segment": "string",
        "display_name": "string",
        "project_id": "string",
        "segment_id": "string",
        "campaign_id": "string",
        "template": "string",
        "age_days": "int",
        "only_type": "string",
        "barred_types": "array<string>",
        "only_code": "string",
        "barred_code": "string",
        "unless_code": "string",
    },
    "fallback_recipients": {"email": "string", "name": "string"},
    "staged_records": {
        "file_name": "string",
        "record_no": "bigint",
        "project_id": "string",
        "staged_at": "timestamp",
        "csv_text": "string",
    },
    "endpoints": {
        "address": "string",
        "project_id": "string",
        "send_token": "string",
        "channel_type": "string",
        "opt_out": "string",
        "email_md5": "string",
        "greeting": "string",
        "imported_at": "timestamp",
    },
    "campaigns": {
        "campaign_id": "string",
        "project_id": "string",
        "name": "string",
        "template": "string",
        "is_paused": "boolean",
        "schedule": "struct<start_time:string,end_time:string,frequency:string,zone_label:string>",
        "segment_id": "string",
        "tokens": "array<string>",
    },
    "run_registry": {
        "job": "string",
        "language": "string",
        "last_run_at": "timestamp",
        "elapsed": "string",
        "frequency": "string",
        "next_run_at": "timestamp",
        "comment": "string",
    },
    "run_attempts": {
        "attempt_id": "bigint",
        "job": "string",
        "upstream_job": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "test_mode": "boolean",
        "language": "string",
        "frequency": "string",
        "comment": "string",
    },
}

# Optional partition column for subscriptions: `activated_at` truncated to the first of the month.
ACTIVATION_MONTH = "activation_month"

# Types that can be losslessly upcast to a declared type. Numbers are never accepted as strings,
# since a contact type of 3 is not '03', and `timestamp` is never accepted as `timestamp_ntz`.
_UPCASTABLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
}


class SchemaError(ValueError):
    """Raised when a table or query result has a missing column or an incompatible column type."""


def get_schema_ddl(table: str) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in TABLE_SCHEMAS[table].items()
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the table's declared columns, keeping the partition column if present.

    Raises:
        SchemaError: if any columns are missing or incompatible; lists each with its table.
    """
    df = lowercase_column_names(df)
    actual_types = dict(df.dtypes)
    errors = []
    for name, dtype in TABLE_SCHEMAS[table].items():
        if name not in actual_types:
            errors.append(f"{table}.{name} is missing")
        elif actual_types[name] not in {
            dtype,
            "void",
            *_UPCASTABLE_TYPES.get(dtype, ()),
        }:
            errors.append(f"{table}.{name} is {actual_types[name]}, expected {dtype}")
    if errors:
        raise SchemaError("; ".join(errors))
    casts = [
        f"CAST(`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in TABLE_SCHEMAS[table].items()
    ]
    return df.selectExpr(
        *casts, *(name for name in actual_types if name == ACTIVATION_MONTH)
    )
