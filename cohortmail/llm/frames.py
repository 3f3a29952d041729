"""Running array code over a DataFrame in batches of bounded size, and storing the steps between."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmail.llm.arrays import chunk_by_size, flag_run_starts
from cohortmail.session import set_defaults
from cohortmail.sources.folders import Folder, materialize

Columns = Sequence[np.ndarray | pa.Array | list]

MAX_ARROW_BATCH_BYTES = 8 << 20
MAX_BATCH_TEXT_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    set_defaults(spark, {_ARROW_BATCH_BYTES_CONF: str(MAX_ARROW_BATCH_BYTES)})


def _split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from (batch[chunk] for chunk in chunk_by_size(sizes, limit))
        elif batch.num_rows:
            yield batch


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_text: int = MAX_BATCH_TEXT_BYTES,
) -> DataFrame:
    """The columns that `transform` yields from each partition's batches, in the schema's order.

    No batch is empty, and none holds more than `max_text` bytes of `text` unless it is one row.
    Spark's own limit on a batch is lowered to TRANSFER_BYTES unless the session has set one.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(_split_batches_by_text_size(batches, max_text)):
            yield pa.record_batch(list(columns), schema=fields)
        pa.default_memory_pool().release_unused()

    run.__name__ = transform.__name__
    return rows.mapInArrow(run, struct)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_text: int = MAX_BATCH_TEXT_BYTES,
) -> DataFrame:
    """Like `map_partitions`, for a transformation that looks at one batch at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(transform, batches)

    each.__name__ = transform.__name__
    return map_partitions(rows, each, schema, max_text)


def map_groups(
    rows: DataFrame,
    key: str,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, with batches that are sorted by the long `key` and hold whole groups.

    Unlike a grouped UDF this pays nothing per group. The caller must have bounded their size.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unfinished = []
        for batch in batches:
            last = np.flatnonzero(flag_run_starts(batch[key].to_numpy()))[-1]
            if last:
                yield transform(pa.concat_batches([*unfinished, batch[:last]]))
                unfinished = []
            unfinished.append(batch[last:])
        if unfinished:
            yield transform(pa.concat_batches(unfinished))

    each.__name__ = transform.__name__
    return map_partitions(rows.repartition(key).sortWithinPartitions(key), each, schema)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name like the given one that no column of `rows` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_computed_columns(
    rows: DataFrame,
    inputs: dict[str, Column],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_text: int = MAX_BATCH_TEXT_BYTES,
) -> DataFrame:
    """The rows with the columns that `compute` derives, row for row, from batches of `inputs`.

    They replace any columns of the same names. Only the inputs leave the JVM.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    names = list(inputs)
    fields = to_arrow_schema(struct)

    def run(*columns: pa.Array) -> pa.Array:
        batches = _split_batches_by_text_size(
            [pa.record_batch(list(columns), names)], max_text
        )
        parts = [
            pa.record_batch(list(compute(batch)), schema=fields) for batch in batches
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_batches(parts).to_struct_array()

    run.__name__ = compute.__name__
    # Marked as nondeterministic only so that the optimiser never evaluates it twice.
    function = F.arrow_udf(run, struct).asNondeterministic()
    result = unique_column_name(rows, "computed")
    computed = rows.withColumn(result, function(*inputs.values()))
    return computed.withColumns(
        {name: F.col(result)[name] for name in struct.names}
    ).drop(result)


def materialise(
    rows: DataFrame,
    scratch: Folder | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the rows into shared storage, and free the shuffle files that went into them.

    `settings` hold meanwhile, wherever the session has not chosen.
    """
    spark = rows.sparkSession
    changed = set_defaults(spark, {_SHUFFLE_CLEANUP_CONF: "true", **(settings or {})})
    try:
        return materialize(rows, scratch)
    finally:
        for key in changed:
            spark.conf.unset(key)
