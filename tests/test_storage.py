from pathlib import Path

import pytest

from starmart import storage
from starmart.schemas import INT, STRING, build_schema
from starmart.session import capped_setting, map_concurrently
from tests.builders import read_tree, make_df
from tests.compare import assert_rows


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = local(storage.create_scratch_folder(spark, "test"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.is_dir() and folder.parent == local(checkpoint_dir)


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.starmart.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        storage.create_scratch_folder(spark, "test")


def test_scratch_scope_removes_only_its_own_folders_on_failure(spark):
    existing_df = storage.materialize(spark.range(2))
    with pytest.raises(ZeroDivisionError), storage.scratch_scope(spark):
        folders = map_concurrently(
            spark, lambda label: storage.create_scratch_folder(spark, label), "ab"
        )
        raise ZeroDivisionError
    assert not any(local(folder).exists() for folder in folders)
    assert_rows(existing_df, [(0,), (1,)])


def test_publish_table_can_replace_its_source_table(spark, tmp_path):
    (tmp_path / "vital notes.txt").write_text("not ours")
    original_df = storage.publish_table(spark.range(3), str(tmp_path))
    storage.publish_table(original_df.filter("id > 1"), str(tmp_path))
    assert_rows(storage.read_table(spark, str(tmp_path)), [(2,)])
    assert original_df.count() == 3 and (tmp_path / "vital notes.txt").exists()


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, str(tmp_path))
    storage.publish_table(spark.range(1), str(tmp_path))
    with pytest.raises(ZeroDivisionError), storage.VersionedFolder(
        spark, str(tmp_path)
    ).publish() as version_path:
        spark.range(5).write.parquet(version_path)
        raise ZeroDivisionError
    assert storage.read_table(spark, str(tmp_path)).count() == 1
    assert storage.publish_table(spark.range(2), str(tmp_path)).count() == 2


def test_writer_discards_only_its_own_versions(spark, tmp_path):
    previous_writer, writer = (
        storage.VersionedFolder(spark, str(tmp_path)) for _ in range(2)
    )
    for folder in (previous_writer, writer, writer, writer):
        with folder.publish():
            pass
    writer.discard_own_versions(keep=[writer.current()])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000000001",
        "v000000004",
    ]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = storage.PartitionedTable(
        spark, str(tmp_path), build_schema(id=INT, month=STRING), "month"
    )
    assert_rows(table.read(), [])
    table.replace_partitions(
        make_df(spark, "id int, month string", (1, "01"), (2, "02"), (3, "a/b"))
    )
    files_before = read_tree(tmp_path)
    table.replace_partitions(
        make_df(spark, "id int, month string", (4, "02"), (5, "03"))
    )
    table.replace_partitions(make_df(spark, "id int, month string", (6, "03")))
    assert_rows(table.read(), [(1, "01"), (3, "a/b"), (4, "02"), (6, "03")])
    assert files_before.items() <= read_tree(tmp_path).items()


def test_capped_setting_is_restored_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with capped_setting(spark, configured_key, 50), capped_setting(
        spark, unset_key, 50
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "50",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda divisor: row_counts.append(spark.range(6 // divisor).count()),
            [0, 2, 3],
        )
    assert sorted(row_counts) == [2, 3]
