"""Tests for versioned tables and CSV folder storage: lossless round trips and state after a failed write."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkbars.session import changed_settings
from sparkbars.sources.bar_folder import list_files, read_files, write_files
from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.scratch import (
    CHECKPOINT_SETTING,
    write_bucketed_scratch_table,
    new_scratch_folder,
    write_scratch_table,
    get_checkpoint_dir,
    run_stages,
)
from sparkbars.sources.stored_table import IdempotencyKey, StoredTable
from sparkbars.sources.tables import split_into_batches, load_table
from tests.builders import table
from tests.comparing import assert_same_rows, collect_column

FIELDS = "id bigint, name string"


@pytest.fixture(params=["whole", "partitioned"])
def stored(request, spark, tmp_path):
    result = StoredTable(
        spark,
        str(tmp_path / "a table"),
        F.col("id") % 2 if request.param == "partitioned" else None,
    )
    result.replace(table(spark, [(1, "one"), (2, "two")], FIELDS))
    return result


def test_failed_write_preserves_previous_version(spark, stored):
    failing_df = spark.range(100).withColumn(
        "name", F.when(F.col("id") < 99, "new").otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        stored.replace(failing_df)
    assert collect_column(stored.read(), "name", "id") == ["one", "two"]


def test_append_with_idempotency_key_is_applied_once(spark, stored):
    for batch_id in (0, 0, 1, 0, 1):
        stored.append(
            table(spark, [(3 + batch_id, "more")], FIELDS),
            IdempotencyKey("writer", batch_id),
        )
    assert collect_column(stored.read(), "id", "id") == [1, 2, 3, 4]


def test_upsert_preserves_snapshot_isolation(spark, stored):
    snapshot_df = stored.read()
    stored.upsert(table(spark, [(2, "TWO"), (4, "four")], FIELDS), ["id"])
    assert collect_column(stored.read(), "name", "id") == ["one", "TWO", "four"]
    assert collect_column(snapshot_df, "name", "id") == ["one", "two"]


def test_merge_rewrites_only_affected_partitions_and_can_empty_them(spark, tmp_path):
    target_table = StoredTable(spark, str(tmp_path), F.col("id") % 2)
    original_files = set(
        target_table.replace(
            table(spark, [(1, "one"), (2, "two")], FIELDS)
        ).inputFiles()
    )
    target_table.merge(
        table(spark, [(2, "two")], FIELDS),
        lambda existing_df, deletes_df: existing_df.subtract(deletes_df),
    )
    assert collect_column(target_table.read(), "name") == ["one"]
    assert set(target_table.read().inputFiles()) < original_files


def test_accumulate_compacts_at_max_pieces(spark, stored):
    def compact(df):
        return df.groupBy("id").agg(F.max("name").alias("name"))

    row_counts = []
    for batch_id in (0, 1, 1, 2, 2, 3):
        stored.accumulate(
            table(spark, [(1, f"v{batch_id}")], FIELDS),
            compact,
            IdempotencyKey("feed", batch_id),
            max_pieces=3,
        )
        row_counts.append(stored.read().count())
    assert row_counts == [3, 4, 4, 2, 2, 3]
    assert collect_column(compact(stored.read()), "name", "id") == ["v3", "two"]


def test_read_sees_writes_from_another_table_instance(spark, stored):
    assert stored.read().count() == 2
    for _ in range(2):
        StoredTable(spark, stored.path).append(table(spark, [(3, "three")], FIELDS))
    assert stored.read().count() == 4


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    missing_table = StoredTable(spark, str(tmp_path))
    assert missing_table.read(FIELDS).isEmpty()
    with pytest.raises(FileNotFoundError):
        missing_table.read()


@pytest.fixture(params=["mounted", "hadoop"])
def folder(request, spark, tmp_path):
    """Return a nonexistent folder in `tmp_path`, as a local path or a ViewFS URI that needs the session's Hadoop config."""
    if request.param == "mounted":
        return str(tmp_path / "bar folder")
    mount_table = f"view{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data/bar folder"


def test_write_files_overwrites_only_specified_files(spark, folder, tmp_path):
    schema = "file_name string, file_text string"
    assert list_files(spark, folder).isEmpty()
    write_files(
        table(
            spark,
            [("A.csv", "old\n"), ("B.csv", "kept\n"), ("C.csv", "emptied\n")],
            schema,
        ),
        folder,
    )
    written_df = write_files(
        table(spark, [("A.csv", "new é"), ("C.csv", "")], schema), folder
    )

    assert collect_column(written_df, "file_name", "file_name") == ["A.csv", "C.csv"]
    on_disk = {
        path.name: path.read_text()
        for path in (tmp_path / "bar folder").iterdir()
        if path.suffix != ".crc"
    }
    assert on_disk == {"A.csv": "new é", "B.csv": "kept\n", "C.csv": ""}
    assert collect_column(read_files(spark, folder), "file_text", "file_name") == [
        "new é",
        "kept\n",
    ]


def test_files_with_arbitrary_names_round_trip(spark, odd_dir, folder, tmp_path):
    files_df = load_table(spark, odd_dir, "bar_files").union(
        table(spark, [("../up.csv", "x")], "a string, b string")
    )
    write_files(files_df, folder)

    assert [path.name for path in tmp_path.iterdir()] == ["bar folder"]
    assert_same_rows(list_files(spark, folder), files_df.select("file_name"))
    assert_same_rows(
        read_files(spark, folder),
        files_df.where("file_name LIKE '%.csv' AND file_text <> ''"),
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "test")
    second = new_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(get_checkpoint_dir(spark))


def test_overlapping_config_overrides_restore_original_on_last_exit(spark):
    config_key = "spark.sql.debug.maxToStringFields"
    original = spark.conf.get(config_key)
    overrides = [changed_settings(spark, {config_key: "77"}) for _ in range(2)]
    for override in overrides:
        override.__enter__()
    for override, expected in zip(overrides, ("77", original)):
        override.__exit__(None, None, None)
        assert spark.conf.get(config_key) == expected


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("dominant", [0, 100, 199])
def test_skewed_arrival_key_still_yields_three_nonempty_batches(spark, dominant):
    df = table(
        spark, [(arrival, "") for arrival in [*range(200), *[dominant] * 5000]], FIELDS
    )
    batch_sizes = [
        df.where(batch_filter).count()
        for batch_filter in split_into_batches(df, F.col("id"), 3).values()
    ]
    assert len(batch_sizes) == 3 and min(batch_sizes) > 0 and sum(batch_sizes) == 5200


@pytest.mark.parametrize(
    "first, last", [(1, 2), (1, 255), (1, 256), (1, 1000), (700, 1000)]
)
def test_finds_latest_version_without_directory_listing(
    spark, tmp_path, monkeypatch, first, last
):
    """Versions before `first` are omitted to simulate retention cleanup. Listing is allowed only if some are missing."""
    writer = StoredTable(spark, str(tmp_path / "table"))
    for name in ("old", "new"):
        writer.replace(table(spark, [(1, name)], FIELDS))
    versions_dir = tmp_path / "table" / "_versions"
    old_manifest, new_manifest = (
        path.read_text() for path in sorted(versions_dir.glob("*.json"))
    )
    versions_dir.rename(tmp_path / "written")
    versions_dir.mkdir()
    for version in range(first, last + 1):
        (versions_dir / f"{version:012d}.json").write_text(
            new_manifest if version == last else old_manifest
        )
    if first == 1:
        monkeypatch.delattr(HadoopPath, "names")
    assert collect_column(StoredTable(spark, writer.path).read(), "name") == ["new"]


def test_run_stages_deletes_only_its_intermediate_tables(spark):
    def exists_in_storage(df):
        return HadoopPath(spark, df.inputFiles()[0]).exists()

    source_df = write_scratch_table(spark.range(10), "source")
    stage_dfs = []
    report_dfs = []

    def double_ids(df):
        assert not any(map(exists_in_storage, stage_dfs[1:]))
        stage_dfs.extend(
            [
                df,
                write_scratch_table(df, "working"),
                write_bucketed_scratch_table(df, "bucketed", "id"),
            ]
        )
        report_dfs.append(
            StoredTable(spark, new_scratch_folder(spark, "report")).replace(df)
        )
        return stage_dfs[-1].selectExpr("2 * id AS id")

    result_df = run_stages(source_df, [("first", double_ids), ("second", double_ids)])
    downstream_df = write_scratch_table(result_df, "later")
    assert collect_column(result_df, "id", "id") == list(range(0, 40, 4))
    assert not any(map(exists_in_storage, stage_dfs[1:]))
    assert all(map(exists_in_storage, [source_df, downstream_df, *report_dfs]))


def test_failed_stage_preserves_its_input_table(spark):
    stage_inputs = []

    def fail(df):
        stage_inputs.append(df)
        raise OSError("made up for the test")

    with pytest.raises(OSError, match="made up"):
        run_stages(spark.range(3), [("first", lambda df: df), ("second", fail)])
    assert stage_inputs[0].count() == 3
