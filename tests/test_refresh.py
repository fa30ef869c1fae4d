"""Tests for the state persisted by the refresh and related jobs across reruns and interruptions."""

import json
from pathlib import Path

import pytest
from almanac.plans.sync import (
    STOPPED_DATASETS,
    sync_sources_job,
    write_changed_objects_job,
)
from almanac.sources.warehouse import Warehouse
from tests.support import (
    make_dataset,
    make_download,
    read_all_files,
    collect_sorted_rows,
)


def test_sync_skips_datasets_with_key_collisions(spark, root, inputs):
    nested_downloads = [
        make_download("n", "p/m/dataset/x", b"outer"),
        make_download("n/dataset/m", "x", b"inner"),
    ]
    data_dir = inputs(
        [
            make_download("a", "x", b"1"),
            make_download("a", "p/x.csv/y", b"2"),
            *nested_downloads,
        ]
    )
    assert sync_sources_job(spark, data_dir, root).isEmpty()
    assert collect_sorted_rows(
        Warehouse(spark, root).read(STOPPED_DATASETS), "dataset_name", "stop_reason"
    ) == [
        ("a", "write_failed: Is a directory"),
        ("n", "key_clash"),
        ("n/dataset/m", "key_clash"),
    ]
    assert read_all_files(Path(root, "store")) == {}


def test_sync_records_stopped_datasets_and_is_idempotent(spark, root, inputs):
    assets = [("a", "x"), ("shared", "x"), ("shared", "X"), ("unsafe", "a/../b")]
    data_dir = inputs(
        [make_download(*asset, b"1") for asset in assets]
        + [make_download("down", "x", None)]
    )
    assert collect_sorted_rows(
        sync_sources_job(spark, data_dir, root), "object_key", "uploaded"
    ) == [("a/dataset/x.csv", True)]
    assert collect_sorted_rows(
        Warehouse(spark, root).read(STOPPED_DATASETS), "dataset_name", "stop_reason"
    ) == [
        ("down", "no_payload"),
        ("shared", "shared_key"),
        ("unsafe", "unsafe_key"),
    ]
    assert sync_sources_job(spark, data_dir, root).isEmpty()
    assert read_all_files(Path(root, "store")) == {"main/a/dataset/x.csv": b"1"}


def test_changed_objects_are_written_despite_other_failures_in_dataset(
    spark, root, inputs
):
    data_dir = inputs([make_download("a", "x", b""), make_download("a", "y", None)])
    for action in ("uploaded", "skipped"):
        assert collect_sorted_rows(
            write_changed_objects_job(spark, data_dir, root), "asset_name", "action"
        ) == [
            ("x", action),
            ("y", "failed"),
        ]
    assert read_all_files(Path(root, "store")) == {"main/a/dataset/x.csv": b""}
