"""Restore a directory tree from an archive table with one file per row."""

from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row

from starmart.operators.shaping import ensure_min_partitions
from starmart.sources.file_tree import resolve_file_system


def unpack_files(archive_df: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` as UTF-8 to its ``file_path`` under ``root``.

    Tasks write the files directly because Spark's writers generate their own file names. The writes
    are idempotent, so task retries are safe.
    """
    file_system, base_path = resolve_file_system(archive_df.sparkSession, root)

    def write_partition(rows: Iterable[Row]) -> None:
        for file_path, content in rows:
            relative_path = PurePosixPath(file_path)
            if relative_path.is_absolute() or ".." in relative_path.parts:
                raise ValueError(f"{file_path!r} would lie outside the folder")
            file_system.create_dir(str(base_path / relative_path.parent))
            with file_system.open_output_stream(
                str(base_path / relative_path), compression=None
            ) as file:
                file.write(content)

    ensure_min_partitions(
        archive_df.selectExpr("file_path", "binary(file_text)")
    ).foreachPartition(write_partition)
