"""Small DataFrames and lookup expressions built from configuration."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan as a local relation.

    Unlike creating it from a plain list, using Arrow gives Spark exact size statistics and avoids
    starting a Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def lookup(mapping: Mapping[str, object], key: Column, value_type: str) -> Column:
    """Look up `key` in a small mapping, returning null if it is absent."""
    map_col = F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    return F.try_element_at(map_col, key)
