"""Helpers for creating, conforming, unioning and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name, dtype):
        if source_types.get(name) == dtype:
            return name
        return (
            (col(name) if name in source_types else lit(None)).cast(dtype).alias(name)
        )

    return df.select([conform_column(field.name, field.dataType) for field in schema])


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as job counts, without a Python worker."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scanned table has at least one partition per core, shuffling only if it has fewer."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
