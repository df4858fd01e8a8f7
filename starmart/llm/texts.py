"""Apply a Python function to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import find_equal_runs, lengths_to_offsets

SLICE_BYTES = 1 << 20
# Per-row overhead added to each value's size, so that a slice of tiny texts also has a bounded row count.
ROW_BYTES = 256


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text_bytes``, used to identify exact duplicates."""
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def decode_texts(values: pa.Array) -> list[str]:
    """Decode ``text_bytes`` values to strings, replacing invalid UTF-8 with U+FFFD."""
    return [data.decode("utf-8", "replace") for data in values.to_pylist()]


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to pass them through a job without name collisions."""
    return struct(*map(quoted, df.columns)).alias("row")


def passthrough_columns(
    keep: Iterable[str], result_names: Iterable[str]
) -> list[Column]:
    """Return the columns in ``keep`` that are not replaced by a result column."""
    reserved_names = {name.lower() for name in result_names}
    return [quoted(name) for name in keep if name.lower() not in reserved_names]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that their last column (binary or list) holds at most ``size`` plus one value."""
    for batch in batches:
        values = batch.columns[-1]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = lengths_to_offsets(lengths.to_numpy() + ROW_BYTES)[:-1]
        for start, length in zip(*find_equal_runs(offsets // size)):
            yield batch.slice(start, length)


def map_values(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence[Sequence]],
    result_ddl: str,
    keep: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``inputs`` as Arrow arrays, and return the ``keep`` columns plus its results.

    ``result_ddl`` is the schema of the result columns. The last input must not be null, and determines
    how ``slice_batches`` splits the rows. No shuffle is needed.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough = passthrough_columns(keep, result_schema.names)
    n_passthrough = len(passthrough)
    output_schema = StructType(
        [*df.select(*passthrough).schema.fields, *result_schema.fields]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            columns = func(*batch.columns[n_passthrough:])
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(columns, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *arrays], names=output_schema.names
            )

    aliased = [
        column.alias(f"column{i}") for i, column in enumerate([*passthrough, *inputs])
    ]
    return df.select(*aliased).mapInArrow(map_batches, output_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[str]], Sequence[Sequence]],
    result_ddl: str,
    keep: Sequence[str],
    text_col: str = "text",
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``map_values`` over one text column, decoded to Python strings."""
    inputs = [text_bytes(text_col)]
    return map_values(
        df, inputs, lambda data: func(decode_texts(data)), result_ddl, keep, slice_size
    )


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a reproducible random sample of distinct rows for model fitting.

    The sample has at most ``max_rows`` rows and ``max_bytes`` of ``text_col``. Only hashes and sizes are
    sorted, and a text that exceeds the remaining budget is skipped, never truncated.
    """
    keyed = df.select(
        xxhash64(*df.columns).alias("key"), struct(*df.columns).alias("row")
    )
    sizes = keyed.select("key", F.length(text_bytes(f"row.{text_col}"))).distinct()
    sampled_keys, remaining_bytes = [], max_bytes
    for key, size in sizes.orderBy("key").take(max_rows):
        if size <= remaining_bytes:
            sampled_keys.append(key)
            remaining_bytes -= size
    keys = df.sparkSession.createDataFrame(
        pa.table({"key": pa.array(sampled_keys, pa.int64())})
    )
    return (
        keyed.join(broadcast(keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
