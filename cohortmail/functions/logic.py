"""Helpers for combining a variable number of conditions, bitmasks or DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, or false if there are none.

    Builds a balanced tree to limit depth, since Spark traverses expressions recursively.
    """
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def bitwise_or(masks: Iterable[Column]) -> Column:
    """Return the bitwise OR of the masks as a bigint."""
    return reduce(lambda a, b: a.bitwiseOR(b), masks, F.lit(0).cast("bigint"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
