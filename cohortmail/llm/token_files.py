"""Flat binary files of fixed-width token ids, with a separator after each document.

These files have no index, so document boundaries are found by scanning. Each block is searched for
the separator independently. A prefix scan over the block summaries then gives each block the
number of preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmail.llm.arrays import pack_bytes, pack_lists, unpack_lists
from cohortmail.llm.frames import Columns, map_batches, map_partitions, materialise

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store ids."""

    separator: int
    dtype: str = "<u2"

    def __post_init__(self) -> None:
        self.stored(np.array([self.separator]))

    @property
    def width(self) -> int:
        return np.dtype(self.dtype).itemsize

    def stored(self, ids: np.ndarray) -> np.ndarray:
        converted = ids.astype(self.dtype)
        if (converted != ids).any():
            raise ValueError(f"an id does not fit the type {self.dtype}")
        return converted


def write_token_files(
    encoded_df: DataFrame, path: str, token_format: TokenFormat
) -> None:
    """Write each row's `token_ids` and a separator, in order, to one new file per partition.

    A null list is written as an empty document. The write fails if the ids contain the separator,
    since that would split the document.
    """

    def to_bytes(batch: pa.RecordBatch) -> Columns:
        ids, offsets = unpack_lists(batch["token_ids"])
        if (ids == token_format.separator).any():
            raise ValueError(f"a document holds the separator {token_format.separator}")
        return [pack_bytes(token_format.stored(ids), offsets)]

    # The text writer copies bytes verbatim, and Latin-1 allows arbitrary bytes in `lineSep`.
    separator = token_format.stored(np.array([token_format.separator])).tobytes()
    binary_df = map_batches(encoded_df.select("token_ids"), to_bytes, "value binary")
    writer = binary_df.select(F.col("value").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    )
    writer.text(path, compression="none", lineSep=separator.decode("latin-1"))


def _list_blocks(
    spark: SparkSession, path: str, width: int, block_tokens: int
) -> DataFrame:
    """Return each block's `file` and token range [`first`, `end`), using only file metadata."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    error_message = F.concat(
        F.lit("a token file ends in the middle of an id: "), "path"
    )
    n_tokens = F.when(F.col("length") % width == 0, F.expr(f"length div {width}"))
    file_sizes_df = files_df.filter(F.col("length") > 0).select(
        F.col("_metadata.file_path").alias("file"),
        n_tokens.otherwise(F.raise_error(error_message)).alias("file_tokens"),
    )
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens)
    )
    blocks_df = file_sizes_df.withColumn("first", F.explode(block_starts))
    return blocks_df.withColumn(
        "end", F.least(F.col("first") + block_tokens, "file_tokens")
    )


def _find_document_ends(blocks_df: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Return the document end offsets (`ends`) and their summary for each block that has any."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            file = block["file"]
            start = block["first"]
            end = block["end"]
            file_system, file_path = FileSystem.from_uri(
                file.replace("s3a://", "s3://", 1)
            )
            with file_system.open_input_file(file_path) as source:
                raw = source.read_at(
                    (end - start) * token_format.width, start * token_format.width
                )
            is_sep = (
                np.frombuffer(raw, token_format.dtype, end - start)
                == token_format.separator
            )
            ends = start + np.flatnonzero(is_sep)
            if end == block["file_tokens"] and not is_sep[-1]:
                ends = np.append(ends, end)
            if len(ends):
                summary = file, block["file_tokens"], start, len(ends), ends[-1]
                yield *([value] for value in summary), pack_lists(
                    ends, np.array([0, len(ends)])
                )

    schema = "file string, file_tokens long, first long, n_ends long, last_end long, ends array<long>"
    n_blocks = blocks_df.count()
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(n_blocks, n_cores), n_blocks // BLOCKS_PER_TASK)
    return map_partitions(blocks_df.repartition(n_tasks), scan_blocks, schema)


def count_document_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files under `path`.

    `path` must be readable by PyArrow. Each row has the `file`, the zero-based `document_no` within
    it, the `start` token offset and `n_tokens`, excluding the separator. Ids after a file's last
    separator form a document with `terminated` set to false. Each task loads only one block at a
    time, regardless of file or document size.

    Consecutive separators produce an empty document, and duplicate documents each get a row. Empty
    files and directories produce no rows. A file truncated in the middle of an id raises an error.
    """
    blocks_df = _list_blocks(spark, path, token_format.width, block_tokens)
    ends_df = materialise(_find_document_ends(blocks_df, token_format))
    prefix_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = ends_df.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(prefix_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(prefix_window), F.lit(-1)).alias(
            "end_before"
        ),
    )

    def build_document_struct(end, index):
        prev_end = F.when(index == 0, F.col("end_before")).otherwise(
            F.get("ends", index - 1)
        )
        return F.struct(
            (F.col("n_before") + index).alias("document_no"),
            (prev_end + 1).alias("start"),
            (end - prev_end - 1).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )

    joined_df = ends_df.join(prefix_df, ["file", "first"])
    return joined_df.select(
        "file", F.inline(F.transform("ends", build_document_struct))
    )
