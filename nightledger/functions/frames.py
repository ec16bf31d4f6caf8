"""Small literal tables (days, runs, the file listing) built inside the JVM.

Handed over as one Arrow table, they plan as local relations and never start Python workers,
unlike DataFrames created from Python lists."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema) -> DataFrame:
    """A DataFrame of a few literal rows with the given schema (DDL string or StructType)."""
    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    arrow = to_arrow_schema(st)
    columns = [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(arrow)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema=arrow), st)
