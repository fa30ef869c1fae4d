from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from almanac.session import shared_folder
from almanac.sources.warehouse import Table, Warehouse
from tests.support import collect_sorted_rows

SCHEMA = "key string, value int"
LOG_TABLE = Table("log", SCHEMA)
STATE_TABLE = Table("state", SCHEMA, key=("key",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, SCHEMA)


def test_write_appends_to_table_without_key(spark, root, rows):
    assert collect_sorted_rows(Warehouse(spark, root).read(LOG_TABLE)) == []
    for _ in range(2):
        Warehouse(spark, root).write(LOG_TABLE, rows(("a", 1)))
    assert collect_sorted_rows(
        Warehouse(spark, root, log=rows(("a", 0))).read(LOG_TABLE)
    ) == [("a", 0), ("a", 1), ("a", 1)]


def test_upsert_replaces_all_existing_rows_with_same_key(spark, root, rows):
    warehouse = Warehouse(
        spark, root, state=rows(("a", 1), ("a", 2), ("b", 3), ("b", 3))
    )
    warehouse.write(STATE_TABLE, rows(("a", 4), ("c", 5)))
    warehouse.for_run("next").write(STATE_TABLE, rows(("c", 6), ("c", 7)))
    assert collect_sorted_rows(warehouse.read(STATE_TABLE)) == [
        ("a", 4),
        ("b", 3),
        ("b", 3),
        ("c", 6),
        ("c", 7),
    ]


def test_restarted_run_reuses_committed_write_and_pre_run_snapshot(spark, root, rows):
    Warehouse(spark, root, "first").write(LOG_TABLE, rows(("a", 1)))
    Warehouse(spark, root, "second").write(LOG_TABLE, rows(("b", 2)))
    restarted = Warehouse(spark, root, "second")
    assert collect_sorted_rows(restarted.write(LOG_TABLE, rows(("c", 3)))) == [("b", 2)]
    assert collect_sorted_rows(restarted.read_before_run(LOG_TABLE)) == [("a", 1)]
    assert collect_sorted_rows(restarted.read(LOG_TABLE)) == [("a", 1), ("b", 2)]


def test_partial_write_is_not_visible_to_readers(spark, root, rows):
    warehouse = Warehouse(spark, root, state=rows(("a", 1)))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "'b' AS key", "if(id < 7, id, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(STATE_TABLE, failing_df)
    assert collect_sorted_rows(warehouse.read(STATE_TABLE)) == [("a", 1)]
    warehouse.replace(STATE_TABLE, rows(("b", 2)))
    assert collect_sorted_rows(warehouse.read(STATE_TABLE)) == [("b", 2)]


def test_upsert_compaction_preserves_all_rows_including_seed_rows(
    spark, root, rows, monkeypatch
):
    monkeypatch.setattr("almanac.sources.warehouse.MAX_PENDING_UPSERTS", 2)
    for value, key in enumerate("abac"):
        Warehouse(spark, root).write(STATE_TABLE, rows((key, value)))
    seeded_warehouse = Warehouse(spark, root, state=rows(("b", 9), ("z", 9)))
    assert collect_sorted_rows(seeded_warehouse.read(STATE_TABLE)) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
        ("z", 9),
    ]
    assert len(seeded_warehouse.superseded(STATE_TABLE)) == 3


def test_log_compaction_bounds_directory_count_and_rarely_rewrites_old_rows(
    spark, root, rows, monkeypatch
):
    monkeypatch.setattr("almanac.sources.warehouse.MAX_PENDING_UPSERTS", 2)
    for value in range(12):
        Warehouse(spark, root).write(LOG_TABLE, rows(("a", value)).coalesce(1))
    log_df = Warehouse(spark, root).read(LOG_TABLE)
    assert collect_sorted_rows(log_df) == [("a", value) for value in range(12)]
    assert len({Path(file).parent for file in log_df.inputFiles()}) <= 2
    assert len(list(Path(root, "log").glob("*~since1~*"))) < len(
        list(Path(root, "log").glob("*~since*"))
    )


def test_tombstone_hides_key_until_it_is_written_again(spark, root, rows):
    table = Table("state", SCHEMA, key=("key",), removal="value IS NULL")
    for pairs in ([("a", 1), ("b", 2)], [("a", None), ("b", None)], [("b", 3)]):
        Warehouse(spark, root).write(table, rows(*pairs))
    assert collect_sorted_rows(Warehouse(spark, root).read(table)) == [("b", 3)]


def test_cluster_mode_rejects_root_inaccessible_to_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("almanac.session._is_local", lambda _: False)
    Warehouse(spark, str(tmp_path / "shared"))
    assert list((tmp_path / "shared").iterdir()) == []

    def plan_read_then_delete_file(reader, path, original_read=DataFrameReader.text):
        df = original_read(reader, path)
        Path(path.removeprefix("file:"), "0").unlink()
        return df

    monkeypatch.setattr(DataFrameReader, "text", plan_read_then_delete_file)
    with pytest.raises(RuntimeError, match="every executor"):
        Warehouse(spark, str(tmp_path / "private"))


def test_root_path_supports_special_characters(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "50% [a] {b} é"))
    warehouse.write(LOG_TABLE, rows(("a", 1)))
    assert collect_sorted_rows(warehouse.for_run("next").read(LOG_TABLE)) == [("a", 1)]


def test_rejects_path_traversal_in_run_id(spark, root):
    with pytest.raises(ValueError, match="run id"):
        Warehouse(spark, root, "../x")


def test_root_defaults_to_subdirectory_of_checkpoint_dir(spark):
    assert Path(Warehouse(spark).root.removeprefix("file:")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
