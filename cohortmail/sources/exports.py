"""Staging and archiving of endpoint records as CSV exports."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cohortmail.dates import ALL_DAYS, Days
from cohortmail.sources.folders import Folder, OwnFolder
from cohortmail.sources.stored import DatePartitionedTable

# The attribute that holds the send token, and each field's header in the delivery system's
# import format, in column order.
TOKEN_ATTRIBUTE = "incluirEnEnvio"
HEADERS = {
    "channel_type": "ChannelType",
    "address": "Address",
    "opt_out": "OptOut",
    "email_md5": "Attributes.md5",
    "greeting": "Attributes.nombre",
    "send_token": "Attributes.incluirEnEnvio",
}
FIELDS = tuple(HEADERS)
HEADER_LINE = ",".join(f'"{header}"' for header in HEADERS.values()) + "\n"

# By default Spark escapes quotes with a backslash, trims values, and rewrites line breaks and
# drops NULs inside them. A multiline CSV file is not splittable and is read by a single task,
# hence the limit on records per file.
_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
}

_FIELD_SCHEMA = ", ".join(f"`{header}` string" for header in HEADERS.values())
_FILE_SCHEMA = f"segment string, {_FIELD_SCHEMA}"
_SEGMENT_PREFIX = "segment="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MARKERS = ("_SUCCESS", "._SUCCESS.crc")
_WRITER_FILES = (*_MARKERS, "_temporary")
_CLAIM_MARKER = "_staging_claimed"


def _with_headers(records: DataFrame) -> DataFrame:
    return records.select("segment", *FIELDS).withColumnsRenamed(HEADERS)


def _as_records(csv_df: DataFrame) -> DataFrame:
    """Rename CSV headers back to field names and restore empty strings that were read as null."""
    records = csv_df.withColumnsRenamed({HEADERS[name]: name for name in FIELDS})
    return records.fillna("", ["segment", *FIELDS])


def write_export(records: DataFrame, folder: Folder) -> None:
    """Append the export fields as CSV files partitioned by `segment`."""
    writer = _with_headers(records).write.partitionBy("segment").options(**_CSV_OPTIONS)
    writer.csv(folder.path, mode="append")


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def stream_exports(reader: DataStreamReader, folder: Folder) -> DataFrame:
    """Stream `segment`, `file_name` and the export fields from CSV files arriving in a folder.

    Corrupt records do not fail the stream: they have null fields and raw text in `damaged_text`.
    """
    permissive_options = {
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
        "columnNameOfCorruptRecord": "damaged_text",
    }
    reader = reader.schema(f"{_FIELD_SCHEMA}, damaged_text string")
    reader = reader.options(**_CSV_OPTIONS | permissive_options)
    file_path = F.col("_metadata.file_path")
    # The segment key is percent-encoded twice: in the partition folder name and in the file URI.
    key = _percent_decode(
        _percent_decode(
            F.regexp_extract(file_path, f"/{_SEGMENT_PREFIX}([^/]*)/[^/]*$", 1)
        )
    )
    metadata_cols = {
        "segment": F.nullif(key, F.lit(_NULL_PARTITION)),
        "file_name": file_path,
    }
    field_cols = {
        name: F.when(F.col("damaged_text").isNull(), F.col(name)) for name in FIELDS
    }
    return _as_records(reader.csv(folder.path).withColumns(metadata_cols)).withColumns(
        field_cols
    )


@dataclass(frozen=True)
class StagedExport:
    """The output of one `stage` call: a partition folder for each non-empty segment."""

    folder: Folder
    by_segment: dict[str, OwnFolder]

    def read(self) -> DataFrame:
        """Read `segment` and the export fields from the staged files.

        A corrupt file fails the read, unless a filter on `segment` prunes its partition.
        """
        csv_df = self.folder.spark.read.options(**_CSV_OPTIONS).csv(
            self.folder.path, _FILE_SCHEMA
        )
        return _as_records(csv_df).select("segment", *FIELDS)

    def remove(self) -> None:
        for folder in self.by_segment.values():
            folder.remove()


class StagingArea:
    """Manages the exports pending import, stored at `<root>/staged/segment=<key>`."""

    def __init__(self, root: Folder):
        self._root = root
        self.folder = root / "staged"
        self.superseded = root / "superseded"

    def segments(self) -> dict[str, str]:
        """Return the path of each staged export, keyed by segment."""
        return {
            unquote(name.removeprefix(_SEGMENT_PREFIX))
            .replace(_NULL_PARTITION, ""): (self.folder / name)
            .path
            for name in self.folder.names()
            if name.startswith(_SEGMENT_PREFIX)
        }

    def _claim(self) -> None:
        is_claimed = (self._root / _CLAIM_MARKER).exists()
        expected = (_SEGMENT_PREFIX, *_WRITER_FILES) if is_claimed else ()
        if unexpected := [
            name for name in self.folder.names() if not name.startswith(expected)
        ]:
            raise FileExistsError(
                f"{self.folder.path} holds other files: {', '.join(unexpected)}"
            )
        if not is_claimed:
            self._root.mark(_CLAIM_MARKER)

    def _set_aside(self) -> None:
        if any(name not in _MARKERS for name in self.folder.names()):
            backup_folder = self.superseded.new_child("export")
            backup_folder.create()
            self.folder.move_into(backup_folder)

    def stage(self, records: DataFrame) -> StagedExport:
        """Write the records partitioned by `segment`, replacing the previous export.

        Leftover files may never have been imported, so they are moved to `superseded`.

        Raises:
            FileExistsError: if the folder contains anything that this class did not write.
        """
        self._claim()
        self._set_aside()
        write_export(records, self.folder)
        folders = {
            key: OwnFolder(self.folder.spark, path)
            for key, path in self.segments().items()
        }
        return StagedExport(self.folder, folders)


class ExportArchive:
    """An archive of exports in the same CSV format, partitioned by run date and segment."""

    def __init__(self, folder: Folder):
        schema = f"run_date date, {_FILE_SCHEMA}"
        self._table = DatePartitionedTable(
            folder, schema, "csv", _CSV_OPTIONS, subfolders=["segment"]
        )

    def keep(
        self, records: DataFrame, run_date: date, beside: Collection[str] = ()
    ) -> None:
        """Overwrite the `run_date` partition, retaining existing rows of segments in `beside`."""
        if beside:
            retained_df = self.read(Days.only(run_date)).filter(
                F.col("segment").isin(*beside)
            )
            records = records.unionByName(retained_df.drop("run_date"))
        archive_df = _with_headers(records).withColumn("run_date", F.lit(run_date))
        self._table.replace_days(archive_df, Days.only(run_date))

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        return _as_records(self._table.read(days))
