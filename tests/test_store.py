"""Tests for table commits and the shared staging directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gasboard.sinks.store import Append, Replace, Store
from gasboard.streaming.batches import KeyedTable
from gasboard.workspace import materialize, shared_root, temporary_stages
from tests.builders import assert_same_rows


def rows(spark, *records):
    return spark.createDataFrame(records, "part int, text string")


def test_draft_is_visible_only_after_publish(spark, store):
    store.commit(Append("a", rows(spark, (1, "old"))))
    draft = store.stage(Append("a", rows(spark, (1, "new"))), Append("b", rows(spark)))
    assert draft.read("a").count() == 2
    assert draft.read_added("a").collect() == [(1, "new")]
    for reader in (store, Store(spark, store.root)):
        assert reader.read("a").collect() == [(1, "old")]
        assert not reader.has("b")

    store.publish(draft)
    assert Store(spark, store.root).read("a").count() == 2
    assert Store(spark, store.root).read("b").dtypes == [
        ("part", "int"),
        ("text", "string"),
    ]


def test_failed_write_leaves_tables_unchanged(spark, store):
    store.commit(Replace("a", rows(spark, (1, "old"))))
    failing_df = rows(spark, (1, "x")).withColumn(
        "text", F.raise_error("stop").cast("string")
    )
    with pytest.raises(PySparkException, match="stop"):
        store.commit(Replace("a", rows(spark, (1, "new"))), Replace("b", failing_df))
    assert Store(spark, store.root).read("a").collect() == [(1, "old")]


def test_replaces_only_specified_partitions_without_deleting_files(
    spark, store, tmp_path
):
    store.commit(
        Replace("a", rows(spark, (1, "kept"), (2, "old"), (3, "emptied")), "part")
    )
    untouched_files = store.read("a", [1]).inputFiles()
    paths_before = set(tmp_path.rglob("*"))
    store.commit(Replace("a", rows(spark, (2, "new")), "part", partitions=[2, 3]))
    assert_same_rows(store.read("a"), [(1, "kept"), (2, "new")])
    assert store.read("a", [1]).inputFiles() == untouched_files
    assert paths_before < set(tmp_path.rglob("*"))


def test_in_memory_dataframe_is_written_correctly_to_two_tables(spark, store):
    arrow_table = pa.table(
        {"given": [list(range(start, start + 50)) for start in range(2000)]}
    )
    df = spark.createDataFrame(arrow_table).withColumn(
        "copy", F.transform("given", lambda n: n + 0)
    )
    store.commit(Append("a", df), Append("b", df))
    assert [store.read(table).filter("given != copy").count() for table in "ab"] == [
        0,
        0,
    ]


def test_rejects_conflicting_commit_from_second_writer(spark, store):
    second_writer = Store(spark, store.root)
    store.commit(Append("a", rows(spark, (1, "first"))))
    with pytest.raises(FileExistsError):
        second_writer.commit(Append("a", rows(spark, (1, "second"))))
    assert Store(spark, store.root).read("a").collect() == [(1, "first")]


def test_append_rejects_schema_mismatch(spark, store):
    store.commit(Append("a", rows(spark, (1, "x"))))
    with pytest.raises(ValueError, match="does not fit"):
        store.commit(Append("a", spark.range(1)))


def test_replaced_and_uncommitted_writes_are_listed_as_unused(spark, store):
    store.commit(Replace("a", rows(spark, (1, "replaced"))))
    store.stage(Append("a", rows(spark, (1, "abandoned"))))
    store.commit(Replace("a", rows(spark, (1, "current")), "part"))
    unused_df = spark.read.parquet(*store.unused_folders("a"))
    assert_same_rows(unused_df, [(1, "replaced"), (1, "abandoned")])


def test_compaction_keeps_commit_record_small_without_data_loss(
    spark, store, monkeypatch
):
    monkeypatch.setattr("gasboard.sinks.store.WRITES_PER_MERGE", 2)
    keyed_table = KeyedTable("keyed", ["part"])
    for i in range(9):
        batch_df = spark.sql(f"SELECT {i % 2} AS part, '{i}' AS text")
        draft = store.stage(
            Append("all", batch_df, "part"), keyed_table.upsert(batch_df, store)
        )
        store.publish(draft.compacted({keyed_table.name: keyed_table.current}))
    assert_same_rows(store.read("all"), [(i % 2, str(i)) for i in range(9)])
    assert len(store.read("all").inputFiles()) == store.read("keyed").count() == 3
    assert_same_rows(keyed_table.read(store).drop("changed_in"), [(0, "8"), (1, "7")])


def test_staging_uses_shared_dir_and_job_cleans_up_only_its_own_files(spark):
    def create_staged_file():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file.removeprefix("file://"))

    file_before = create_staged_file()
    with temporary_stages():
        temp_file = create_staged_file()
        assert temp_file.exists()
    file_after = create_staged_file()
    assert file_before.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert [file.exists() for file in (file_before, temp_file, file_after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
