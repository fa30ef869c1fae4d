from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PythonException

from almanac.sources import object_files
from almanac.sources.folders import RemoteFolder
from almanac.sources.object_files import list_files, read_files, write_files
from almanac.sources.object_store import ObjectStore, with_etag
from almanac.sources.warehouse import Warehouse
from tests.support import (
    read_all_files,
    make_input_df,
    md5,
    collect_sorted_rows,
    stored,
)

FILES = {
    "a/dataset/empty.csv": b"",
    "a/dataset/_x.csv": b"\x00\xff\xfe",
    "a/dataset/.y.csv": b"a\r\nb",
    "Île 住/dataset/50%_+#[a]{b}*.csv": b"1",
    "b/c/d/e/f/g/h.csv.gz": b"not really compressed",
}
INDEX_COLUMNS = ("bucket", "object_key", "etag", "size")


def objects(spark, files, bucket="main"):
    return spark.createDataFrame(
        [(bucket, *file) for file in files.items()],
        "bucket string, object_key string, content binary",
    )


def test_files_round_trip_byte_for_byte(spark, tmp_path):
    folder = str(tmp_path)
    assert {
        error
        for *_, error in collect_sorted_rows(write_files(objects(spark, FILES), folder))
    } == {None}
    assert read_all_files(tmp_path) == {
        f"main/{key}": content for key, content in FILES.items()
    }
    assert collect_sorted_rows(
        read_files(list_files(spark, folder), folder)
    ) == collect_sorted_rows(objects(spark, FILES))


def test_write_files_prevents_path_traversal(spark, tmp_path):
    folder = tmp_path / "deep" / "store"
    unsafe_df = objects(
        spark, {"../../x": b"1", "/x": b"2", "x/": b"3", "x" * 700: b"4"}, bucket=".."
    )
    write_files(unsafe_df, str(folder)).collect()
    assert len(read_all_files(tmp_path)) == len(read_all_files(folder)) == 4
    assert collect_sorted_rows(
        read_files(list_files(spark, str(folder)), str(folder))
    ) == collect_sorted_rows(unsafe_df)


def test_failed_write_is_reported_and_leaves_no_partial_files(spark, tmp_path):
    (tmp_path / "main" / "taken").mkdir(parents=True)
    write_results = collect_sorted_rows(
        write_files(objects(spark, {"free": b"1", "taken": b"2"}), str(tmp_path))
    )
    assert write_results == [
        ("main", "free", None),
        ("main", "taken", "write_failed: Is a directory"),
    ]
    assert read_all_files(tmp_path) == {"main/free": b"1"}


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    writes_df = write_files(objects(spark, FILES), str(tmp_path))
    results_df = writes_df.mapInArrow(fail_first_attempt, writes_df.schema)
    assert collect_sorted_rows(results_df) == sorted(
        ("main", key, None) for key in FILES
    )
    assert read_all_files(tmp_path) == {
        f"main/{key}": content for key, content in FILES.items()
    }


def test_listing_continues_when_tasks_reach_folder_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(object_files, "_FOLDERS_IN_FIRST_PASS", 1)
    monkeypatch.setattr(object_files, "_FOLDERS_PER_TASK", 1)
    write_files(objects(spark, FILES), str(tmp_path)).collect()
    assert collect_sorted_rows(list_files(spark, str(tmp_path))) == sorted(
        ("main", key) for key in FILES
    )


def test_remote_folder_operations_on_arrow_filesystem(tmp_path):
    folder = RemoteFolder(
        fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "store"
    )
    folder.create()
    list(folder.each(folder.put, FILES, map(pa.py_buffer, FILES.values())))
    assert read_all_files(tmp_path / "store") == FILES
    assert list(folder.each(folder.get, FILES)) == list(FILES.values())
    assert sorted(folder.children("")) == [("a", True), ("b", True), ("Île 住", True)]

    folder.require_room("c/moved")
    for _ in range(2):
        folder.move_in("store/a/dataset/.y.csv", "c/moved")
    assert folder.get("c/moved") == FILES["a/dataset/.y.csv"]
    for conflicting_path in ("c", "c/moved/below"):
        with pytest.raises(OSError, match="same name"):
            folder.require_room(conflicting_path)


def test_written_objects_override_inherited_objects(spark, root):
    inherited_df = make_input_df(
        spark, "stored_objects", [stored("kept", b"old"), stored("replaced", b"old")]
    )
    store = ObjectStore(Warehouse(spark, root, stored_objects=inherited_df))
    store.put(with_etag(objects(spark, {"replaced": b"new", "added": b""})))

    expected = [("added", b""), ("kept", b"old"), ("replaced", b"new")]
    keys_df = objects(
        spark, dict.fromkeys(["added", "kept", "replaced", "absent"])
    ).drop("content")
    assert collect_sorted_rows(store.objects(), "object_key", "content") == expected
    assert (
        collect_sorted_rows(store.fetch(keys_df), "object_key", "content") == expected
    )
    assert collect_sorted_rows(store.index(), *INDEX_COLUMNS) == [
        ("main", key, f'"{md5(content)}"', len(content)) for key, content in expected
    ]


def test_scan_rebuilds_index_from_files(spark, root):
    def make_index_rows(files):
        return sorted(
            ("main", key, f'"{md5(content)}"', len(content))
            for key, content in files.items()
        )

    inherited_df = make_input_df(
        spark,
        "stored_objects",
        [stored("kept", b"old"), stored("a/dataset/empty.csv", b"old")],
    )
    store = ObjectStore(Warehouse(spark, root, stored_objects=inherited_df))
    write_files(objects(spark, FILES), store.folder).collect()
    assert collect_sorted_rows(store.scan(), *INDEX_COLUMNS) == make_index_rows(FILES)
    assert collect_sorted_rows(store.index(), *INDEX_COLUMNS) == make_index_rows(
        {"kept": b"old", **FILES}
    )


def test_scan_fails_on_unreadable_file(spark, root):
    bucket = Path(root, "store", "main")
    bucket.mkdir(parents=True)
    (bucket / "broken.csv").symlink_to(bucket / "nowhere")
    with pytest.raises(PythonException, match="broken.csv"):
        ObjectStore(Warehouse(spark, root)).scan()
