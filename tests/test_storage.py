from contextlib import nullcontext
from datetime import date
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from fieldpost import commits
from fieldpost.concurrency import run_concurrently
from fieldpost.schema import MissingColumnsError
from fieldpost.sinks.batches import BatchTable, KeyedTable
from fieldpost.sinks.outbox import read_outbox, write_outbox
from fieldpost.sinks.task_files import open_writable_task_folder
from fieldpost.storage import (
    HadoopPath,
    materialize,
    scratch_scope,
    publish_table,
    read_published,
    get_shared_dir,
)
from tests.support import make_df, collect_sorted_rows

LAST_WEEK = date(2025, 1, 24)
THIS_WEEK = date(2025, 1, 31)


def make_messages_df(spark, *keys):
    rows = [(key, "a@example.com", 1, "send") for key in keys]
    return make_df(
        spark,
        "group_key string, to_addr string, n_rows bigint, disposition string",
        rows,
    )


def test_materialize_writes_to_shared_dir(spark):
    root = str(HadoopPath(spark, get_shared_dir(spark))).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(2)).inputFiles()
    assert not any(HadoopPath(spark, path).exists() for path in scoped_files)
    assert outer_df.count() == 1


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_publish_table_backs_up_previous_version(spark, out):
    publish_table(spark.range(1), f"{out}/table")
    assert collect_sorted_rows(publish_table(spark.range(5, 6), f"{out}/table")) == [
        (5,)
    ]
    [backup_dir] = (out / "_replaced/table").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(backup_dir))) == [(0,)]


def test_publish_interrupted_between_renames_keeps_previous_version_readable(
    spark, out, monkeypatch
):
    publish_table(spark.range(1), f"{out}/table")
    original_move_to = HadoopPath.move_to

    def interrupt_before_second_rename(source, target):
        if target.name == "table":
            raise KeyboardInterrupt
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopPath, "move_to", interrupt_before_second_rename)
        publish_table(spark.range(2), f"{out}/table")
    assert read_published(spark, f"{out}/table").count() == 1
    assert publish_table(spark.range(3), f"{out}/table").count() == 3


def test_outbox_rerun_overwrites_only_its_partition_even_with_empty_input(spark, out):
    for report, as_of in [("rep", LAST_WEEK), ("rep", THIS_WEEK), ("area", THIS_WEEK)]:
        write_outbox(make_messages_df(spark, "1"), str(out), report, as_of)
    write_outbox(make_messages_df(spark, "2"), str(out), "rep", THIS_WEEK)
    write_outbox(make_messages_df(spark), str(out), "area", THIS_WEEK)
    outbox_df = read_outbox(spark, str(out))
    assert collect_sorted_rows(outbox_df, "report", "as_of", "group_key") == [
        ("rep", LAST_WEEK, "1"),
        ("rep", THIS_WEEK, "2"),
    ]


@pytest.mark.parametrize("one_process", [True, False])
def test_concurrent_staged_commits_do_not_lose_writes(
    spark, out, monkeypatch, one_process
):
    if not one_process:
        monkeypatch.setattr(commits, "_finishing", nullcontext())

    def commit_versions(name):
        for version in range(10):
            with commits.staged_commit(spark, str(out), [f"{out}/{name}"]) as [
                staging_dir
            ]:
                HadoopPath(spark, f"{staging_dir}/version").write_text(str(version))

    run_concurrently(spark, *(partial(commit_versions, name) for name in "abc"))
    assert [(out / name / "version").read_text() for name in "abc"] == ["9"] * 3


def test_failed_outbox_write_keeps_previous_data_and_leaves_no_temp_files(spark, out):
    write_outbox(make_messages_df(spark, "1"), str(out), "rep", THIS_WEEK)
    with pytest.raises(SparkRuntimeException, match="broken"):
        write_outbox(
            make_messages_df(spark, "2").withColumn("subject", raise_error("broken")),
            str(out),
            "rep",
            THIS_WEEK,
        )
    with pytest.raises(MissingColumnsError, match="n_rows, to_addr"):
        write_outbox(
            make_messages_df(spark, "2").drop("to_addr", "n_rows"),
            str(out),
            "rep",
            THIS_WEEK,
        )
    assert collect_sorted_rows(read_outbox(spark, str(out)), "group_key") == [("1",)]
    assert [path.name for path in (out / "report=rep").iterdir()] == [
        "as_of=2025-01-31"
    ]


def test_failed_task_leaves_no_partial_file(spark, tmp_path):
    output_dir = tmp_path / "with space & 100%"
    with open_writable_task_folder(spark, str(output_dir)) as task_folder:
        with pytest.raises(ConnectionError), task_folder.create("a.xlsx") as stream:
            stream.write(b"half")
            raise ConnectionError
        with task_folder.create("b.xlsx") as first_attempt, task_folder.create(
            "b.xlsx"
        ) as second_attempt:
            first_attempt.write(b"whole")
            second_attempt.write(b"whole")
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == {
        "b.xlsx": b"whole"
    }


def test_batch_table_write_is_idempotent(spark, out):
    table = BatchTable(spark, str(out), "id bigint")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_last())
        == []
    )
    for batch_id in (2, 10, 10):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert collect_sorted_rows(table.read()) == [(2, 2), (10, 10)]
    assert collect_sorted_rows(table.read(before=10)) == [(2, 2)]
    assert collect_sorted_rows(table.read_last()) == [(10,)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, out):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(out), schema, ["key"], fold_every=2)
    table.write(0, make_df(spark, schema, [("a", 1), ("b", 1), ("c", 1)]))
    for _ in range(2):
        table.write(
            1,
            make_df(spark, schema, [("a", None)]),
            replacing=table.read(before=1).filter("key != 'c'"),
        )
    table.write(2, make_df(spark, schema, [("b", 3)]))
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", None), ("c", 1)]
    assert collect_sorted_rows(table.read()) == [("a", None), ("b", 3), ("c", 1)]
    assert collect_sorted_rows(
        table.read(only=make_df(spark, "key string", [("c",)]))
    ) == [("c", 1)]


def test_keyed_table_reads_compacted_segments_and_preserves_deletes(spark, out):
    schema, expected = "key bigint, value bigint", {}
    table = KeyedTable(spark, str(out), schema, ["key"], fold_every=2)
    for batch_id in range(7):
        table.write(
            batch_id,
            make_df(spark, schema, [(batch_id, batch_id)]),
            replacing=make_df(spark, "key bigint", [(batch_id - 4,)]),
        )
        expected[batch_id] = batch_id
        expected.pop(batch_id - 4, None)
    assert dict(collect_sorted_rows(table.read())) == expected
    segments = {"/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert segments == {"folded_2/batch=3", "folded_1/batch=5", "changes/batch=6"}
