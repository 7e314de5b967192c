from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull

from starsift.common import filesystem, scratch
from starsift.common.settings import create_local_table
from starsift.plans.publish import publish_table
from starsift.plans.reclaim import reclaim_storage, storage_audit
from starsift.schemas import REVIEW_TOPICS
from starsift.sources import warehouse as storage
from starsift.sources.warehouse import MissingTable, Warehouse
from tests.support import rows


@pytest.fixture
def table(spark):
    return lambda *pairs: create_local_table(spark, pairs, "key string, value int")


def test_staged_tables_are_invisible_until_committed(warehouse, table):
    warehouse.replace("a", table(("old", 1)))
    snapshot_df = warehouse.read("a")
    staged = warehouse.stage_all({"a": table(("new", 2)), "b": table(("new", 3))})
    assert rows(warehouse.read("a")) == [("old", 1)]
    with pytest.raises(MissingTable):
        warehouse.read("b")

    warehouse.commit(replace=staged.values(), progress={"job": 7})
    assert rows(warehouse.read("a")) + rows(warehouse.read("b")) == [
        ("new", 2),
        ("new", 3),
    ]
    assert warehouse.progress("job") == 7
    assert rows(snapshot_df) == [("old", 1)]


def test_upserts_and_deletes_apply_by_key_in_commit_order(warehouse, table):
    def commit_changes(*pairs):
        staged = warehouse.stage_changes("t", table(*pairs), ["key"], isnull("value"))
        warehouse.commit(add=[staged])

    warehouse.replace(
        "t", table(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5))
    )
    commit_changes(("a", 6), ("b", None), (None, 7), ("d", 8))
    commit_changes(("d", 9), ("d", 10), ("e", None))
    warehouse.commit(add=[warehouse.stage("t", table(("b", 11)))])

    expected = [(None, 7), ("a", 6), ("b", 11), ("c", 4), ("c", 4), ("d", 9), ("d", 10)]
    assert rows(warehouse.read("t")) == expected

    warehouse.compact("t")
    assert warehouse.pending_changes("t") == 0
    assert rows(warehouse.read("t")) == expected


def test_each_changeset_uses_its_own_merge_key(warehouse, table):
    warehouse.replace("t", table(("a", 1), ("b", 2), ("c", 3)))
    warehouse.commit(add=[warehouse.stage_changes("t", table(("a", 2)), ["key"])])
    warehouse.commit(add=[warehouse.stage_changes("t", table(("d", 2)), ["value"])])
    assert rows(warehouse.read("t")) == [("c", 3), ("d", 2)]


def test_split_write_stages_all_tables_including_empty_ones(warehouse, table):
    columns_by_table = {"keys": ["key"], "values": ["value"], "unused": ["key"]}
    staged = warehouse.stage_split(
        table(("keys", 1), ("values", 2)), col("key"), columns_by_table
    )
    warehouse.commit(replace=staged.values())
    assert [rows(warehouse.read(name)) for name in columns_by_table] == [
        [("keys",)],
        [(2,)],
        [],
    ]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    filesystem.create_text_file(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.create_text_file(spark, path, "second")
    latest_path = filesystem.find_last_path(spark, f"{tmp_path}/*.json")
    assert filesystem.read_text(spark, latest_path) == "first"


def test_publish_rejects_and_reports_duplicate_and_null_keys(spark, warehouse):
    def publish_tags(*tags):
        return publish_table(
            warehouse, REVIEW_TOPICS, create_local_table(spark, tags, REVIEW_TOPICS.ddl)
        )

    assert publish_tags(("A", "U", "price")).accepted
    rejected = publish_tags(("A", "U", "odor"), ("A", "U", "odor"), (None, "U", "odor"))
    assert rejected.problems == [
        "keys with more than one row: 1",
        "rows without asin: 1",
    ]
    assert rows(warehouse.read(REVIEW_TOPICS.name)) == [("A", "U", "price")]
    assert publish_tags().accepted
    assert rows(warehouse.read(REVIEW_TOPICS.name)) == []


def test_reader_sees_commits_from_another_writer(spark, warehouse, table):
    reader = Warehouse(spark, warehouse.location)
    assert "t" not in reader
    for value in (1, 2, 3):
        warehouse.replace("t", table(("a", value)))
    assert rows(reader.read("t")) == [("a", 3)]


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    preexisting_df = scratch.materialize(spark.range(1))
    with scratch.temporary_tables(spark):
        temp_files = scratch.materialize(preexisting_df).inputFiles()
    assert temp_files and not any(Path.from_uri(file).exists() for file in temp_files)
    assert rows(preexisting_df) == [(0,)]


def test_scratch_path_uses_session_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": "hdfs://shared/checkpoints/"})
    assert scratch.new_scratch_path(session, "table").startswith(
        "hdfs://shared/checkpoints/starsift"
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(session, "table")


def test_compaction_limits_folder_count_and_preserves_commit_order(
    warehouse, table, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_APPENDED_FOLDERS", 4)
    for value in range(12):
        warehouse.commit(add=[warehouse.stage("t", table(("a", value)))])
        if value == 5:
            warehouse.commit(
                add=[warehouse.stage_changes("t", table(("a", -1)), ["key"])]
            )
        warehouse.keep_compact("t")
        assert len(warehouse.folders("t")) <= 4
    assert rows(warehouse.read("t")) == [("a", value) for value in (-1, *range(6, 12))]


def test_reclaim_deletes_only_superseded_folders_from_current_run(spark, shop):
    inherited_path = Path(shop.path(shop.folders("review_topics")[0]))
    tags_df = shop.read("review_topics")
    shop.replace("review_topics", tags_df.filter("asin = 'A1'"))
    shop.commit(
        add=[
            shop.stage_changes(
                "review_topics", tags_df.filter("topic = 'price'"), ["asin"]
            )
        ]
    )
    uncommitted = shop.stage("other", tags_df)
    live_rows = rows(shop.read("review_topics"))

    assert rows(reclaim_storage(shop), "freed") == [
        (False,),
        (False,),
        (True,),
        (True,),
    ]
    assert inherited_path.exists() and shop.read_staged(uncommitted).count() == 9
    assert rows(shop.read("review_topics")) == live_rows
    assert rows(reclaim_storage(shop), "freed") == [(False,), (False,)]
    counts = rows(
        storage_audit(shop, ["review_topics"]), "asin", "live_rows", "stored_rows"
    )
    assert counts == [("A1", 3, 3 + 7), ("A9", 1, 1 + 2)]


def test_reclaim_deletes_only_superseded_output_of_split_write(warehouse, table):
    columns_by_table = {"keys": ["key"], "values": ["value"]}
    staged = warehouse.stage_split(
        table(("keys", 1), ("values", 2)), col("key"), columns_by_table
    )
    warehouse.commit(replace=staged.values())
    warehouse.replace("keys", table())
    assert rows(reclaim_storage(warehouse), "folder", "freed") == [
        (staged["keys"].folder, True)
    ]
    assert rows(warehouse.read("values")) == [(2,)]
