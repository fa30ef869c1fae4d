"""Tests for probing specific keys directly in the object store."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from almanac.plans.sync import probe_store_keys_job
from almanac.sources.object_store import ObjectStore, scan_objects_job, with_etag
from almanac.sources.warehouse import Warehouse
from tests.support import (
    make_download,
    read_all_files,
    make_input_df,
    md5,
    multipart,
    restart_until_done,
    collect_sorted_rows,
    stored,
)


def make_object_key(name):
    return f"a/dataset/{name}.csv"


def objects(spark, *names):
    return make_input_df(
        spark,
        "stored_objects",
        [stored(make_object_key(name), b"old") for name in names],
    )


def test_probe_corrects_only_probed_index_entries_and_is_idempotent(
    spark, root, inputs
):
    names = [
        "_added",
        ".empty",
        "absent",
        "altered",
        "damaged",
        "deleted",
        "inherited",
        "intact",
    ]
    inherited_objects = [
        stored(make_object_key("damaged"), b"old", size=99),
        stored(make_object_key("deleted"), b"older still"),
        stored(make_object_key("inherited"), b"old", etag=f'"{multipart(b"old")}"'),
    ]
    data_dir = inputs(
        [make_download("a", name, b"old") for name in [*names, "INTACT", "p/../x"]],
        stored_objects=inherited_objects,
    )
    ObjectStore(Warehouse(spark, root)).put(
        with_etag(objects(spark, "altered", "deleted", "intact", "unasked"))
    )
    bucket_dir = Path(root, "store/main")
    for name, content in {
        "_added": b"old",
        ".empty": b"",
        "altered": b"new",
        "unasked": b"new",
    }.items():
        (bucket_dir / make_object_key(name)).write_bytes(content)
    (bucket_dir / make_object_key("deleted")).unlink()
    (bucket_dir / "would-fail-a-listing").symlink_to(bucket_dir / "nowhere")
    files_before = read_all_files(bucket_dir)

    result = restart_until_done(
        lambda: probe_store_keys_job(spark, data_dir, root, "first")
    )
    assert collect_sorted_rows(
        result, "asset_name", "finding", "size", "change_type"
    ) == [
        (".empty", "unindexed", 0, "modified"),
        ("INTACT", "confirmed", 3, "unchanged"),
        ("_added", "unindexed", 3, "unchanged"),
        ("absent", "absent", None, "new"),
        ("altered", "outdated", 3, "modified"),
        ("damaged", "outdated", 3, "unchanged"),
        ("deleted", "vanished", None, "new"),
        ("inherited", "confirmed", 3, "unchanged"),
        ("intact", "confirmed", 3, "unchanged"),
    ]
    assert set(
        collect_sorted_rows(probe_store_keys_job(spark, data_dir, root), "finding")
    ) == {("absent",), ("confirmed",)}
    assert read_all_files(bucket_dir) == files_before
    assert collect_sorted_rows(
        ObjectStore.over(spark, data_dir, root).objects(),
        "object_key",
        "etag",
        "size",
        "content",
    ) == [
        (make_object_key(".empty"), f'"{md5(b"")}"', 0, b""),
        (make_object_key("_added"), f'"{md5(b"old")}"', 3, b"old"),
        (make_object_key("altered"), f'"{md5(b"new")}"', 3, b"new"),
        (make_object_key("damaged"), f'"{md5(b"old")}"', 3, b"old"),
        (make_object_key("inherited"), f'"{multipart(b"old")}"', 3, b"old"),
        (make_object_key("intact"), f'"{md5(b"old")}"', 3, b"old"),
        (make_object_key("unasked"), f'"{md5(b"old")}"', 3, b"new"),
    ]


def test_scan_by_keys_omits_missing_objects(spark, root, inputs, tmp_path):
    ObjectStore(Warehouse(spark, root)).put(
        with_etag(objects(spark, "asked", "unasked"))
    )
    objects(spark, "asked", "asked", "missing").write.parquet(str(tmp_path / "keys"))
    result = scan_objects_job(spark, inputs([]), root, keys=str(tmp_path / "keys"))
    assert collect_sorted_rows(result) == [
        ("main", make_object_key("asked"), 3, f'"{md5(b"old")}"')
    ]


def test_probe_does_not_treat_io_errors_as_missing_objects(spark, root):
    ObjectStore(Warehouse(spark, root)).put(with_etag(objects(spark, "x")))
    object_path = Path(root, "store/main", make_object_key("x"))
    object_path.unlink()
    object_path.symlink_to(object_path)
    with pytest.raises(PythonException, match="x.csv"):
        ObjectStore(Warehouse(spark, root)).probe(objects(spark, "x"))
    Path(root, "store").rename(Path(root, "unmounted"))
    with pytest.raises(FileNotFoundError, match="no store"):
        ObjectStore(Warehouse(spark, root)).probe(objects(spark, "x"))
    assert ObjectStore(Warehouse(spark, root)).index().count() == 1
