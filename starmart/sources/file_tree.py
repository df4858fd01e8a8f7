"""List and read all files under a directory, regardless of name or modification time.

Spark's built-in file sources skip names that start with a dot or an underscore, which would silently
drop a delivery such as ``_resent/postings.csv``. Tasks therefore list and open files directly with
PyArrow. The task closures do not reference this package, so it need not be installed on the executors.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    pmod,
    posexplode,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.operators.shaping import create_local_dataframe
from starmart.schemas import BIGINT, STRING, build_schema
from starmart.storage import materialize, qualify_path

FILES = build_schema(file_path=STRING, size=BIGINT)
# The driver lists the top levels of a tree until there are this many subtrees per core to distribute.
SUBTREES_PER_CORE = 4


def resolve_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and the path within it."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{location}")


class FileTree:
    """A directory tree or single file at ``root``. ``file_path`` is relative to it, or to a file's parent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.file_system, path = resolve_file_system(spark, root)
        self.top = self.file_system.get_file_info(path)
        if self.top.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"there is no file or folder {root}")
        self.prefix = (
            path.rpartition("/")[0] if self.top.is_file else path.rstrip("/")
        ) + "/"

    def find(self, patterns: Sequence[str]) -> DataFrame:
        """Return a snapshot of ``file_path`` and ``size`` for non-empty files matching any glob pattern."""
        file_system = self.file_system
        prefix = self.prefix
        schema = to_arrow_schema(FILES)

        def filter_files(entries: Iterable[fs.FileInfo]) -> pa.RecordBatch:
            files = [
                {"file_path": entry.path.removeprefix(prefix), "size": entry.size}
                for entry in entries
                if entry.is_file
                and entry.size
                and any(map(partial(fnmatchcase, entry.base_name), patterns))
            ]
            return pa.RecordBatch.from_pylist(files, schema)

        def list_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder in batch["folder"].to_pylist():
                    yield filter_files(
                        file_system.get_file_info(
                            fs.FileSelector(folder, recursive=True)
                        )
                    )

        num_cores, entries = self.spark.sparkContext.defaultParallelism, [self.top]
        folders = _get_folder_paths(entries)
        while 0 < len(folders) < SUBTREES_PER_CORE * num_cores:
            children = [
                entry
                for path in folders
                for entry in file_system.get_file_info(fs.FileSelector(path))
            ]
            entries, folders = entries + children, _get_folder_paths(children)
        files_df = self.spark.createDataFrame(pa.table(filter_files(entries)), FILES)
        if not folders:
            return files_df
        subtrees_df = create_local_dataframe(
            self.spark, zip(folders), build_schema(folder=STRING)
        )
        return materialize(subtrees_df.mapInArrow(list_subtrees, FILES).union(files_df))

    def contents(self, files_df: DataFrame, total_bytes: int) -> DataFrame:
        """Read each small file into one ``file_path``, ``content`` row. ``total_bytes`` is their total size."""
        file_system = self.file_system
        prefix = self.prefix

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch["file_path"].to_pylist():
                    with file_system.open_input_file(prefix + path) as file:
                        yield pa.record_batch(
                            {"file_path": [path], "content": [file.read()]}
                        )

        # Assign files round-robin in size order so each task reads about the same number of bytes.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            total_bytes // self._split_bytes(),
        )
        sorted_df = files_df.sortWithinPartitions(desc("size"), "file_path")
        partition_id = pmod(
            monotonically_increasing_id() % 2**33 + spark_partition_id(), num_partitions
        ).cast("int")
        repartitioned_df = sorted_df.withColumn("turn", partition_id).repartitionById(
            num_partitions, col("turn")
        )
        contents_df = repartitioned_df.mapInArrow(
            read_partition, "file_path string, content binary"
        )
        return contents_df.withColumn("content", col("content").cast("string"))

    def lines(self, files_df: DataFrame, total_bytes: int) -> DataFrame:
        """Read files of any size as one row per ``line``, with ``split_start`` and ``line_no`` as sort keys.

        A split is a byte range containing the lines that start in it. A leading byte order mark is stripped.
        """
        file_system = self.file_system
        prefix = self.prefix
        split_bytes = self._split_bytes()

        def read_split(file_path: str, split_start: int) -> Iterator[pa.RecordBatch]:
            with io.BufferedReader(
                file_system.open_input_file(prefix + file_path)
            ) as file:
                file.seek(max(split_start - 1, 0))
                offset = split_start + (len(file.readline()) - 1 if split_start else 0)
                first_line = 0
                while (
                    remaining_bytes := split_start + split_bytes - offset
                ) > 0 and file.peek(1):
                    chunk = (
                        file.read(min(remaining_bytes, 1 << 20) - 1) + file.readline()
                    )
                    without_bom = (
                        chunk
                        if offset
                        else chunk.removeprefix("\N{BYTE ORDER MARK}".encode())
                    )
                    row = [
                        [file_path],
                        [split_start],
                        [first_line],
                        [without_bom.removesuffix(b"\n")],
                    ]
                    yield pa.record_batch(
                        row, names=["file_path", "split_start", "first_line", "text"]
                    )
                    offset, first_line = offset + len(chunk), first_line + chunk.count(
                        b"\n"
                    )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for split in batch.to_pylist():
                    yield from read_split(**split)

        return (
            files_df.selectExpr(
                "file_path",
                f"explode(sequence(0, size - 1, {split_bytes})) AS split_start",
            )
            .repartition(total_bytes // split_bytes + 1)
            .mapInArrow(
                read_partition,
                "file_path string, split_start long, first_line long, text binary",
            )
            .select(
                "*",
                posexplode(F.split(col("text").cast("string"), "\n")).alias(
                    "place", "line"
                ),
            )
            .selectExpr(
                "file_path", "split_start", "first_line + place AS line_no", "line"
            )
        )

    def _split_bytes(self) -> int:
        return self.spark._jconf.filesMaxPartitionBytes()


def _get_folder_paths(entries: Iterable[fs.FileInfo]) -> list[str]:
    return [entry.path for entry in entries if entry.type == fs.FileType.Directory]
