"""Test fencing of crashed, superseded and restarted runs, including failed moves and unreleased uploads."""

from pathlib import Path

import pytest
from almanac.plans.sync import sync_sources_job
from almanac.sources.object_store import ObjectStore, scan_objects_job, with_etag
from almanac.sources.turns import FencingToken, acquire_fencing_token
from almanac.sources.warehouse import Warehouse
from tests.support import (
    make_download,
    read_all_files,
    make_input_df,
    md5,
    collect_sorted_rows,
    crash_before_commit,
    crash_before_write,
    stored,
)

X = "a/dataset/x.csv"
Y = "a/dataset/y.csv"
Z = "a/dataset/z.csv"


def read_verified_store(spark, root):
    """Return the store's files after asserting that they match the index."""
    files = read_all_files(Path(root, "store", "main"))
    index = dict(
        collect_sorted_rows(
            ObjectStore(Warehouse(spark, root)).index(), "object_key", "etag"
        )
    )
    assert index == {key: f'"{md5(content)}"' for key, content in files.items()}
    return files


def put(warehouse, files):
    objects = make_input_df(
        warehouse.spark, "stored_objects", [stored(*file) for file in files.items()]
    )
    return ObjectStore(warehouse).put(with_etag(objects))


def test_run_reuses_its_fencing_token_and_detects_when_superseded(spark, root):
    tokens = [
        acquire_fencing_token(Warehouse(spark, f"{root}, {{odd}}", run_id))
        for run_id in ("z", "z", "a", "z", "a")
    ]
    assert tokens == [
        FencingToken(1, True),
        FencingToken(1, True),
        FencingToken(2, True),
        FencingToken(1, False),
        FencingToken(2, True),
    ]


def test_stale_run_cannot_overwrite_newer_write_even_if_content_was_reverted(
    spark, root
):
    put(Warehouse(spark, root), {X: b"A"})
    acquire_fencing_token(stale_warehouse := Warehouse(spark, root))
    for content in (b"C", b"A"):
        put(Warehouse(spark, root), {X: content})
    assert collect_sorted_rows(
        put(stale_warehouse, {X: b"B", Y: b"B"}), "object_key", "error"
    ) == [(X, "superseded"), (Y, None)]
    assert read_verified_store(spark, root) == {X: b"A", Y: b"B"}


def test_moved_but_unindexed_file_is_not_treated_as_unchanged(spark, root, inputs):
    put(Warehouse(spark, root), {X: b"A"})
    downloads = [make_download("a", "x", b"B")]
    crash_before_commit(
        "moves", lambda: sync_sources_job(spark, inputs(downloads), root, "week-0")
    )
    assert Path(root, "store/main", X).read_bytes() == b"B"
    data_dir = inputs([*downloads, make_download("a", "x", b"A", week=1)])
    assert collect_sorted_rows(sync_sources_job(spark, data_dir, root), "uploaded") == [
        (True,)
    ]
    assert sync_sources_job(spark, data_dir, root, "week-0").isEmpty()
    assert read_verified_store(spark, root) == {X: b"A"}


def test_scan_does_not_supersede_crashed_run(spark, root, inputs):
    put(Warehouse(spark, root), {X: b"A"})
    data_dir = inputs([make_download("a", "x", b"B")])
    crash_before_write(
        "moves", lambda: sync_sources_job(spark, data_dir, root, "stopped")
    )
    scan_objects_job(spark, data_dir, root)
    sync_sources_job(spark, data_dir, root, "stopped")
    assert read_verified_store(spark, root) == {X: b"B"}
