"""Shared storage utilities: scratch space for intermediate tables, and replaceable outputs.

Paths are resolved through the Hadoop FileSystem API, so any storage Spark can write to is supported.
Only folders created by this process are ever deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.session import map_concurrently, session_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"
EXPORT_MARKER = "_STARMART"
SUCCESS_MARKER = "_SUCCESS"
VERSION_NAME = re.compile(r"v([0-9]{9}).*")
# Maximum number of partitions a task writes concurrently before it falls back to sorting its rows.
OPEN_PARTITIONS = 8

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(hadoop_path)
    )


def _delete_managed_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, outside of one, the application.
    """
    name = f"starmart-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/{name}"
    )
    file_system.mkdirs(hadoop_path)
    folder = file_system.makeQualified(hadoop_path).toString()
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. They must not be read afterwards."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            _delete_managed_folder(spark, folder)


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to skip inference. The result is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def stream_parquet(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Stream the Parquet files under ``folder`` as they arrive, regardless of modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(folder, recursiveFileLookup=True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table, in scratch space by default, and read it back.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, enables column
    pruning, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return read_parquet(spark, rows.schema, path)


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """``materialize`` a step of a long job and clean up its shuffle files immediately.

    Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    with session_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        return materialize(rows, path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """``materialize`` a few tables concurrently."""
    return map_concurrently(tables[0].sparkSession, materialize, tables)


@contextmanager
def replacing(spark: SparkSession, folder: str, own_names: str) -> Iterator[str]:
    """Yield a staging folder whose contents replace the output in ``folder`` if the block succeeds.

    The output is placed directly in ``folder`` for any reader, and a failed write leaves it unchanged. The
    previous output moves to ``_superseded``, which Spark ignores. Output names must match the regex
    ``own_names``; a folder that contains anything else, or was written by another tool, is rejected.
    """
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/{EXPORT_MARKER}")
    names = list_child_names(spark, folder)
    is_output_name = re.compile(own_names).fullmatch
    previous_names = [name for name in names if not name.startswith(("_", "."))]
    for name in previous_names:
        if not (
            EXPORT_MARKER in names
            and is_output_name(name)
            or VERSION_NAME.fullmatch(name)
        ):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of an earlier export"
            )

    def move(entries: list[str], source: str, target: str) -> None:
        for entry in entries:
            src, dst = (
                _resolve_hadoop_path(spark, f"{parent}/{entry}")[1]
                for parent in (source, target)
            )
            if not (
                file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)
            ):
                raise OSError(f"cannot move {entry} from {source} to {target}")

    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = f"{folder}/_staging-{run_id}"
    try:
        yield staging
    except BaseException:
        _delete_managed_folder(spark, staging)
        raise
    file_system.create(marker, True).close()
    # Move the success marker first and recreate it last, so readers that wait for it never see mixed output.
    move(
        [SUCCESS_MARKER] * (SUCCESS_MARKER in names) + previous_names,
        folder,
        f"{folder}/_superseded/{run_id}",
    )
    move(
        list(filter(is_output_name, list_child_names(spark, staging))), staging, folder
    )
    file_system.create(
        _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")[1], False
    ).close()
    _delete_managed_folder(spark, staging)


class VersionedFolder:
    """An output that is replaced atomically by publishing a new version.

    Each version is a subfolder (``v000000001``, ``v000000002`` and so on) that is committed only once its
    marker file exists. Readers therefore see either the old or the new data, never a mix; a job can
    read the version it replaces; and a failed write loses no data. Assumes a single writer at a
    time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: list[str] = []

    def _names(self) -> dict[int, str]:
        """Map version numbers to folder names in ascending order, including uncommitted versions."""
        matches = map(VERSION_NAME.fullmatch, list_child_names(self.spark, self.root))
        return {int(match[1]): match[0] for match in matches if match}

    def versions(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for name in reversed(self._names().values()):
            if exists(self.spark, f"{self.root}/{name}/{COMPLETE_MARKER}"):
                yield f"{self.root}/{name}"

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    @contextmanager
    def publish(self, suffix: str = "") -> Iterator[str]:
        """Yield the folder for the next version and commit it if the block succeeds."""
        next_version = max(self._names(), default=0) + 1
        folder = f"{self.root}/v{next_version:09d}{suffix}"
        yield folder
        file_system, marker = _resolve_hadoop_path(
            self.spark, f"{folder}/{COMPLETE_MARKER}"
        )
        file_system.create(marker, False).close()
        self._published.append(folder)

    def discard_own_versions(self, keep: Collection[str]) -> None:
        """Delete the versions published by this instance, except those in ``keep``."""
        for folder in [folder for folder in self._published if folder not in keep]:
            _delete_managed_folder(self.spark, folder)
            self._published.remove(folder)


def publish_table(rows: DataFrame, root: str) -> DataFrame:
    """Publish ``rows`` as a new Parquet version of the ``VersionedFolder`` at ``root`` and read it back."""
    with VersionedFolder(rows.sparkSession, root).publish() as version:
        return materialize(rows, version)


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of the Parquet table at ``root``."""
    version = VersionedFolder(spark, root).current()
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    return spark.read.parquet(version)


class PartitionedTable:
    """A Parquet table that supports overwriting individual partitions, leaving the others untouched.

    Each write publishes a version containing only the overwritten partitions. Each partition is read
    from the latest version that contains it.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._folder = VersionedFolder(spark, root)

    def replace_partitions(
        self,
        rows: DataFrame,
        carry_over: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Each task writes one file per partition it holds.

        ``carry_over`` receives the written rows and returns additional rows to append to those partitions.
        """
        self._folder.discard_own_versions(keep=self._live_partitions())
        with self._folder.publish() as folder:
            self._write(rows, folder, "error")
            if carry_over:
                self._write(
                    carry_over(read_parquet(self.spark, self.schema, folder)),
                    folder,
                    "append",
                )

    def _write(self, rows: DataFrame, folder: str, mode: str) -> None:
        with session_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS
        ):
            rows.select(self.schema.fieldNames()).write.partitionBy(
                self.partition_by
            ).parquet(folder, mode)

    def read(self) -> DataFrame:
        version_dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", version)
            .parquet(*partitions)
            for version, partitions in self._live_partitions().items()
        ]
        return reduce(
            DataFrame.unionByName, version_dfs, read_parquet(self.spark, self.schema)
        )

    def _live_partitions(self) -> dict[str, list[str]]:
        """Return the paths of the current partitions, grouped by version."""
        paths_by_version, seen = {}, set()
        for version in self._folder.versions():
            if (
                names := {
                    name
                    for name in list_child_names(self.spark, version)
                    if "=" in name
                }
                - seen
            ):
                paths_by_version[version] = [
                    f"{version}/{name}" for name in sorted(names)
                ]
                seen |= names
        return paths_by_version
