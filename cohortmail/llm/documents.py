"""Shared helpers for document DataFrames, which have at least `doc_id` and `text` columns."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "text_hash"]

_NULL_ID_SENTINEL = (1 << 63) - 1


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def doc_key_columns() -> list[Column]:
    """Return the DOC_KEY columns, used to join results back to their documents.

    `doc` is the document id, with null replaced by a sentinel that sorts last. The text hash
    distinguishes rows that share an id, so ids need not be unique.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.xxhash64(text_bytes()).alias("text_hash")]


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id` (long), `text` (binary) and `extra_columns` to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text"), *extra_columns
    )


def transform_preserving_columns(
    docs: DataFrame,
    input_columns: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and return its rows with only the original columns of `docs`.

    Columns not in `input_columns` are temporarily renamed so that `transform` cannot overwrite them.
    """
    input_columns = {name.lower() for name in input_columns}
    names = [
        name if name.lower() in input_columns else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*names)).select(names).toDF(*docs.columns)
