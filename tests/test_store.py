from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from greengold.sources.files import Folder
from greengold.sources.scratch import scratch_path, get_checkpoint_dir
from greengold.sources.sinks import (
    TooFewRowsError,
    append_metrics,
    append_once,
    replace_table,
    sync_table,
    upsert_table,
)
from greengold.sources.store import Commit, ConcurrentWriteError, Store
from tests.helpers import AS_OF, ago, row_multiset


@pytest.fixture
def store(spark, make_source, target):
    return Store(spark, make_source(pdf_url=[{"url": "from the source"}]), target)


@pytest.fixture
def rows(spark):
    return lambda values, columns="k, v": spark.sql(
        f"SELECT * FROM VALUES {values} AS given({columns})"
    )


def test_read_falls_back_to_source_until_table_is_written(store):
    urls_df = store.read("pdf_url")
    assert row_multiset(urls_df, "url") == row_multiset(["from the source"])
    replace_table(store, "pdf_url", urls_df.replace("from the source", "stored"), AS_OF)
    assert row_multiset(store.read("pdf_url"), "url") == row_multiset(["stored"])
    assert row_multiset(store.read("pdf_url", before=AS_OF), "url") == row_multiset(
        ["from the source"]
    )


def test_reads_source_from_catalog_namespace(spark, rows):
    rows("('u', true, 'ignored')", "url, is_pdf, note").createOrReplaceGlobalTempView(
        "pdf_url"
    )
    assert row_multiset(
        Store(spark, "catalog:global_temp").read("pdf_url")
    ) == row_multiset([("u", True, None, None)])


def test_failed_commit_rolls_back_and_removes_staged_files(store, rows, target):
    replace_table(store, "one", rows("('a', 1)"), ago(days=1))
    with pytest.raises(PySparkException), store.commit(AS_OF) as commit:
        commit.replace("one", rows("('b', 2)"))
        commit.append(
            "two", rows("('c', 0)").selectExpr("k", "raise_error('lost') = v AS v")
        )
    assert row_multiset(store.read("one")) == row_multiset([("a", 1)])
    assert not store.has("two")
    assert len(list(Path(target).glob("*/commit=*"))) == 1


def test_uncommitted_files_from_killed_run_are_ignored(spark, store, rows, target):
    Commit(spark, Folder(spark, target), AS_OF).append("series", rows("('lost', 1)"))
    append_metrics(store, "series", rows("('kept', 2)"), AS_OF)
    assert row_multiset(
        Store(spark, store.source, target).read("series")
    ) == row_multiset([(AS_OF, "kept", 2)])


def test_concurrent_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(ConcurrentWriteError), store.commit(ago(hours=1)) as slow_commit:
        slow_commit.replace("one", rows("('slow', 1)"))
        replace_table(store, "one", rows("('fast', 2)"), AS_OF)
    assert row_multiset(store.read("one"), "k") == row_multiset(["fast"])


def test_append_is_idempotent_on_retry(store, rows):
    append_metrics(store, "series", rows("('a', 1)"), ago(hours=1))
    append_metrics(store, "series", rows("('a', 2)"), AS_OF)
    assert row_multiset(
        append_metrics(store, "series", rows("('a', 3)"), AS_OF), "v"
    ) == row_multiset([2])
    assert row_multiset(store.read("series"), "v") == row_multiset([1, 2])


def test_replace_partitions_preserves_other_partitions(store, rows):
    for run_id, values in (
        ("first", "('a', 1), ('b', 2)"),
        ("second", "('b', 3), ('c', 4)"),
    ):
        with store.commit(run_id) as commit:
            commit.replace_partitions("parts", rows(values), "k")
    assert row_multiset(store.read("parts")) == row_multiset(
        [("a", 1), ("b", 3), ("c", 4)]
    )
    assert store.partitions("parts") == {"a", "b", "c"}
    (superseded_path,) = store.superseded("parts")
    assert ".first." in superseded_path and superseded_path.endswith("/k=b")


@pytest.mark.parametrize("partition_by", [None, "k"])
def test_compaction_preserves_appended_rows(store, rows, monkeypatch, partition_by):
    monkeypatch.setattr("greengold.sources.store.MAX_APPENDS", 3)
    for i in range(7):
        with store.commit(ago(hours=-i)) as commit:
            commit.append("log", rows(f"('{'ab'[i % 2]}', {i})"), partition_by)
    log_df = store.read("log")
    assert row_multiset(log_df, "k", "v") == row_multiset(zip("abababa", range(7)))
    assert len({path.partition("commit=")[2][:9] for path in log_df.inputFiles()}) == 3
    assert (store.count_writes("log"), len(store.superseded("log"))) == (7, 6)
    assert row_multiset(store.read("log", before=ago(hours=-4)), "v") == row_multiset(
        range(4)
    )
    assert row_multiset(
        append_once(store, "log", rows("('a', 99)"), AS_OF), "v"
    ) == row_multiset([0]), "a retry finds its rows"


def test_replace_below_min_rows_leaves_table_unchanged(store, rows):
    replace_table(store, "guarded", rows("('a', 1), ('b', 2)"), ago(days=1), min_rows=2)
    with pytest.raises(TooFewRowsError):
        replace_table(store, "guarded", rows("('c', 3)"), AS_OF, min_rows=2)
    assert row_multiset(store.read("guarded"), "k") == row_multiset("ab")


def test_upsert_overwrites_with_nulls_and_sync_deletes_absent_keys(store, rows):
    replace_table(
        store, "counts", rows("('a', 1, 'x'), ('b', 2, 'y')", "k, v, note"), ago(days=2)
    )
    upserted_df = upsert_table(
        store, "counts", rows("('b', NULL), ('c', 4)"), ["k"], ago(days=1)
    )
    assert row_multiset(upserted_df) == row_multiset(
        [("a", 1, "x"), ("b", None, "y"), ("c", 4, None)]
    )
    synced_df = sync_table(store, "counts", rows("('b', 3), ('d', 5)"), ["k"], AS_OF)
    assert row_multiset(synced_df) == row_multiset([("b", 3, "y"), ("d", 5, None)])


@pytest.mark.parametrize("values", ["('a', 1), ('a', 2)", "('a', 1), (NULL, 2)"])
def test_upsert_rejects_duplicate_and_null_keys(store, rows, values):
    with pytest.raises(PySparkException, match="Null or repeated key"):
        upsert_table(store, "counts", rows(values), ["k"], AS_OF)
    assert not store.has("counts")


def test_folder_discards_only_paths_it_staged(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.draft("kept")
    with pytest.raises(KeyError):
        folder.discard("kept")
    assert (tmp_path / "kept").exists()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)
