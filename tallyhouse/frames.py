"""Helpers for creating, combining and ranking DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so its tasks need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_time_spine(
    spark: SparkSession, name: str, times: Iterable[datetime | int]
) -> DataFrame:
    """Create one row per timestamp so reports can include periods with no activity."""
    return create_small_df(spark, [(time,) for time in times], f"{name} timestamp")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def top_k(df: DataFrame, measure: Column | str, k: int, tie: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` descending, breaking ties by ``tie`` ascending."""
    return df.orderBy(F.desc(measure), tie).limit(k)


def record_key(keys: Sequence[str]) -> Column:
    """Concatenate key columns into one string so tables with different keys can share a report."""
    return F.concat_ws("|", *keys).alias("record_key")
