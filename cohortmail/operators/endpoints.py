"""Endpoints: recipients in the delivery system's record format, and endpoint store operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Clock
from cohortmail.functions.text import (
    parse_csv_record,
    format_csv_record,
    export_address,
    format_greeting,
    is_email,
)
from cohortmail.functions.times import CAMPAIGN_MONTHS, add_local_months
from cohortmail.operators.eligibility import get_bounced_addresses
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.exports import FIELDS, HEADER_LINE
from cohortmail.sources.schemas import TABLE_SCHEMAS

# Delivery system codes. Exports always use NOT_OPTED_OUT, so that value is not proof of consent.
EMAIL_CHANNEL = "EMAIL"
NOT_OPTED_OUT = "NONE"
OPTED_OUT = "ALL"

ACCEPTED = "ok"
SEND_KEY = ["project_id", "send_token"]
ENDPOINT_KEY = [*SEND_KEY, "address"]
ENDPOINT_SUMMARY_COLUMNS = [*ENDPOINT_KEY, "greeting", "opt_out", "imported_at"]


def to_endpoints(recipients: DataFrame) -> DataFrame:
    """Map `email`, `greeting` and `send_token` to the six export fields, keeping other columns."""
    passthrough_cols = [
        name for name in recipients.columns if name not in ("email", *FIELDS)
    ]
    address = export_address(F.col("email"))
    fields = {
        "channel_type": F.lit(EMAIL_CHANNEL),
        "address": address,
        "opt_out": F.lit(NOT_OPTED_OUT),
        "email_md5": F.md5(address),
        "greeting": format_greeting(F.col("greeting")),
    }
    return recipients.withColumns(fields).select(*passthrough_cols, *FIELDS)


def record_text() -> Column:
    """Serialize the six export fields as a CSV record, without the line terminator."""
    return format_csv_record(map(F.col, FIELDS))


def compute_export_sizes(records: DataFrame) -> DataFrame:
    """Count records, characters and bytes per segment export. Sizes include a single header."""
    lines = records.select(
        "segment", F.concat(record_text(), F.lit("\n")).alias("line")
    )
    return lines.groupBy("segment").agg(
        F.count("*").alias("n_records"),
        (F.sum(F.length("line")) + len(HEADER_LINE)).alias("n_chars"),
        (F.sum(F.octet_length("line")) + len(HEADER_LINE.encode())).alias("n_bytes"),
    )


def add_validation_verdict(records: DataFrame) -> DataFrame:
    """Add `verdict`: the first rejection reason, or "ok". Null fields indicate a parse failure."""
    verdict = (
        F.when(F.col("channel_type").isNull(), "malformed")
        .when(F.col("channel_type") != EMAIL_CHANNEL, "bad_channel")
        .when(~is_email(F.col("address")), "bad_address")
        .when(F.col("email_md5") != F.md5("address"), "bad_md5")
        .when(~F.col("send_token").rlike(r"\A[0-9a-f]{32}\z"), "bad_token")
        .otherwise(ACCEPTED)
    )
    return records.withColumn("verdict", verdict)


def validate_records(staged_records: DataFrame) -> DataFrame:
    """Drop header rows from raw staged records, then add the six parsed fields and a `verdict`."""
    # Wrapping the expression in a generator parses the text only once. With a plain column, a
    # downstream filter would re-parse it for every field it references.
    parsed = F.explode(F.array(parse_csv_record(F.col("csv_text"), len(FIELDS))))
    records = staged_records.filter(F.col("record_no") != 0).withColumn(
        "fields", parsed
    )
    fields = {name: F.col("fields")[index] for index, name in enumerate(FIELDS)}
    return add_validation_verdict(records.withColumns(fields).drop("fields"))


def get_accepted_endpoints(validated_records: DataFrame) -> DataFrame:
    """Return the accepted records in the endpoint store's schema."""
    accepted = validated_records.filter(F.col("verdict") == ACCEPTED)
    return accepted.withColumnRenamed("staged_at", "imported_at").select(
        *TABLE_SCHEMAS["endpoints"]
    )


def get_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return the rejected records in the staging schema, with the rejection `reason`."""
    rejected = validated_records.filter(F.col("verdict") != ACCEPTED)
    return rejected.select(
        *TABLE_SCHEMAS["staged_records"], F.col("verdict").alias("reason")
    )


def latest_endpoints(endpoints: DataFrame) -> DataFrame:
    """Return the latest import per project, token and address, breaking ties by greatest values."""
    sort_key = F.struct(
        "imported_at", "greeting", "opt_out", "channel_type", "email_md5"
    )
    latest = endpoints.groupBy(ENDPOINT_KEY).agg(F.max(sort_key).alias("winner"))
    return latest.select(*ENDPOINT_KEY, "winner.*")


def extract_opt_outs(endpoints: DataFrame) -> DataFrame:
    """Return the opted-out endpoints as entries for `merge_opt_outs`."""
    time_cols = [
        F.col("imported_at").alias(f"{bound}_imported_at")
        for bound in ("first", "last")
    ]
    return endpoints.filter(F.col("opt_out") == OPTED_OUT).select(
        *ENDPOINT_KEY, *time_cols
    )


def _import_time_range_aggs() -> list[Column]:
    first = "first_imported_at"
    last = "last_imported_at"
    return [F.min(first).alias(first), F.max(last).alias(last)]


def merge_opt_outs(entries: DataFrame) -> DataFrame:
    """Merge entries by project, token and address, keeping the first and last import times."""
    return entries.groupBy(ENDPOINT_KEY).agg(*_import_time_range_aggs())


def aggregate_opt_outs_by_address(entries: DataFrame) -> DataFrame:
    """Count distinct opted-out tokens per project and address, with first and last import times."""
    n_tokens = F.count_distinct("send_token").alias("n_tokens")
    return entries.groupBy("project_id", "address").agg(
        n_tokens, *_import_time_range_aggs()
    )


def get_endpoints_for_sends(endpoints: DataFrame, sends: DataFrame) -> DataFrame:
    """Join endpoints by project and token to a day's catalog rows, already checked for size."""
    # The token filter is pushed down to the scan, so earlier days are never merged or shuffled.
    tokens = [row.send_token for row in sends.select("send_token").collect()]
    return endpoints.filter(F.col("send_token").isin(tokens)).join(
        F.broadcast(sends), SEND_KEY
    )


def explode_campaign_tokens(campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and distinct `send_token` in its stored filter."""
    return campaigns.withColumn("send_token", F.explode(F.array_distinct("tokens")))


def get_campaign_members(campaigns: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the addresses matching each campaign's filter, with their endpoint row counts."""
    filters = explode_campaign_tokens(campaigns).select(
        "campaign_id", "segment_id", "is_paused", *SEND_KEY
    )
    return (
        endpoints.join(filters, SEND_KEY)
        .groupBy("campaign_id", "address", "segment_id", "is_paused")
        .agg(F.count("*").alias("n_endpoints"))
    )


def drop_obsolete_endpoints(
    endpoints: DataFrame, campaigns: DataFrame, hard_bounces: DataFrame, clock: Clock
) -> DataFrame:
    """Drop bounced addresses, and imports older than CAMPAIGN_MONTHS that no campaign references.

    Opt-outs are always retained, because the delivery system needs them to track unsubscribes.
    """
    removable = F.col("opt_out") != OPTED_OUT
    cutoff = add_local_months(F.lit(clock.now), -CAMPAIGN_MONTHS, clock.zone)
    referenced = (
        explode_campaign_tokens(campaigns)
        .select(*SEND_KEY, F.lit(True).alias("is_listed"))
        .distinct()
    )
    bounced = get_bounced_addresses(hard_bounces, normalize=True).toDF("bounced")
    return (
        endpoints.join(prepare_for_skew_join(referenced), SEND_KEY, "left")
        .filter(
            ~removable
            | (F.col("imported_at") >= cutoff)
            | F.col("is_listed").isNotNull()
        )
        .join(
            prepare_for_skew_join(bounced),
            removable & (F.col("address") == F.col("bounced")),
            "left_anti",
        )
        .select(endpoints.columns)
    )
