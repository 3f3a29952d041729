"""Streaming import of the pipeline's own CSV exports."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.operators.endpoints import record_text, add_validation_verdict
from cohortmail.plans.delivery import import_records
from cohortmail.plans.workspace import Workspace
from cohortmail.segments import Segment
from cohortmail.sources.exports import stream_exports, write_export
from cohortmail.sources.folders import Folder
from cohortmail.sources.local import lookup
from cohortmail.streaming.inbox import (
    FILES_PER_BATCH,
    clearing,
    create_file_stream_reader,
)
from cohortmail.streaming.job import StreamJob

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_SPARK_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"


def _parse_staged_at(file_name: Column) -> Column:
    export_name = F.split_part(file_name, F.lit("/"), F.lit(-3))
    return F.to_timestamp(
        F.substring_index(export_name, "-", 1), _SPARK_TIMESTAMP_FORMAT
    )


class ExportQueue:
    """A queue of exports pending import, each in its own directory to prevent overwrites."""

    def __init__(self, folder: Folder):
        self._writing = folder / "writing"
        self.ready = folder / "ready"
        self.ready.create()

    def stage(self, records: DataFrame, staged_at: datetime) -> None:
        """Write the records as CSV partitioned by `segment` and publish the export atomically."""
        export_dir = self._writing.new_child(
            staged_at.astimezone(UTC).strftime(_TIMESTAMP_FORMAT)
        )
        write_export(records, export_dir)
        export_dir.move_into(self.ready)

    def checked_stream(self, segments: Sequence[Segment]) -> DataFrame:
        """Stream pending records with validation verdicts, in the `validate_records` format."""
        project_ids = {segment.key: segment.project_id for segment in segments}
        metadata_cols = {
            "project_id": lookup(project_ids, F.col("segment"), "string"),
            "record_no": F.lit(None).cast("bigint"),
            "staged_at": _parse_staged_at(F.col("file_name")),
            "csv_text": F.coalesce("damaged_text", record_text()),
        }
        records = stream_exports(
            create_file_stream_reader(self.ready.spark, FILES_PER_BATCH), self.ready
        )
        is_unknown_segment = F.col("project_id").isNull()
        verdict = F.when(is_unknown_segment, "unknown_segment").otherwise(
            F.col("verdict")
        )
        return add_validation_verdict(records.withColumns(metadata_cols)).withColumn(
            "verdict", verdict
        )


def export_import_job(queue: ExportQueue, workspace: Workspace) -> StreamJob:
    """Upsert queued exports into the endpoint store and quarantine invalid records."""

    def import_batch(batch_df: DataFrame, _batch_id: int) -> None:
        import_records(workspace, batch_df)

    return StreamJob(
        queue.checked_stream(workspace.tables.segments).writeStream.foreachBatch(
            import_batch
        ),
        workspace.root / "export_checkpoint",
        workspace.endpoints.read_merged,
        scope=partial(clearing, queue.ready),
    )
