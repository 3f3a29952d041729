"""Streaming jobs that import staged records and match imported endpoints to bounces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.text import normalize_email
from cohortmail.functions.times import MICROS_PER_HOUR, period_start
from cohortmail.operators.endpoints import ENDPOINT_KEY, validate_records
from cohortmail.operators.skew import deduplicate_stream
from cohortmail.plans.delivery import import_records
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.folders import Folder
from cohortmail.streaming.job import StreamJob

BOUNCE_WINDOW_HOURS = 72
NUM_SALTS = 8
JOIN_KEY = ["address", "period", "salt"]


def import_job(staged_records: DataFrame, workspace: Workspace) -> StreamJob:
    """Upsert each batch of raw records into the endpoint store and quarantine invalid ones."""

    def import_batch(batch_df: DataFrame, _batch_id: int) -> None:
        import_records(workspace, validate_records(batch_df))

    writer = staged_records.writeStream.foreachBatch(import_batch)
    return StreamJob(
        writer, workspace.root / "import_checkpoint", workspace.endpoints.read_merged
    )


def prepare_join_sides(
    endpoints: DataFrame, hard_bounces: DataFrame, window_micros: int, n_salts: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate imports and bounces and add JOIN_KEY so each matching pair joins exactly once.

    The key includes a time period of `window_micros` microseconds, so an import is compared with
    bounces from two periods rather than the full history. Salting reduces skew from placeholder
    addresses within a period: each import gets one salt, and bounces are replicated to all salts.
    """
    import_period = period_start(F.col("imported_at"), window_micros)
    imports = deduplicate_stream(endpoints.select(*ENDPOINT_KEY, "imported_at"))
    imports = imports.withColumn(
        "salt", F.pmod(F.hash(*imports.columns), F.lit(n_salts))
    )
    imports = imports.withColumn(
        "period", F.explode(F.array(import_period, import_period + window_micros))
    )

    address = normalize_email(F.col("destination")).alias("address")
    bounces = deduplicate_stream(hard_bounces.dropna().select(address, "bounced_at"))
    bounces = bounces.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return imports, bounces.withColumn(
        "period", period_start(F.col("bounced_at"), window_micros)
    )


def bounce_match_job(
    endpoints: DataFrame,
    hard_bounces: DataFrame,
    job_dir: Folder,
    window_hours: int = BOUNCE_WINDOW_HOURS,
    n_salts: int = NUM_SALTS,
) -> StreamJob:
    """Stream-stream join each import to bounces for its address within the next `window_hours`.

    The state store depends on `window_hours` and `n_salts`, so keep them fixed for a `job_dir`.
    """
    window_micros = window_hours * MICROS_PER_HOUR
    imports, bounces = prepare_join_sides(
        endpoints, hard_bounces, window_micros, n_salts
    )
    delay_micros = F.unix_micros("bounced_at") - F.unix_micros("imported_at")
    matches = (
        imports.join(bounces, JOIN_KEY)
        .filter(delay_micros.between(0, window_micros))
        .select(*ENDPOINT_KEY, "imported_at", "bounced_at")
    )
    output_path = (job_dir / "matches").path
    return StreamJob(
        matches.writeStream.format("parquet").option("path", output_path),
        job_dir / "checkpoint",
        lambda: job_dir.spark.read.schema(matches.schema).parquet(output_path),
    )
