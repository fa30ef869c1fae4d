"""Tests for staged releases, rebuilding historical snapshots and rollbacks."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from almanac.plans.rollback import rollback_datasets_job
from almanac.plans.staged_release import STAGES, StagedRelease, staged_release_job
from almanac.sources.ledger import CHANGE_SETS, IMPORT_JOBS, REVISION_ASSETS, REVISIONS
from almanac.sources.object_files import write_files
from almanac.sources.object_store import ObjectStore
from almanac.sources.snapshots import MANIFESTS
from almanac.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    at,
    make_change_set,
    corrupt_content,
    make_dataset,
    make_download,
    read_all_files,
    read_finalized_snapshots,
    make_input_df,
    multipart,
    make_product,
    restart_until_done,
    revision,
    collect_sorted_rows,
    stored,
    write_tables,
)

X, Y = "a/dataset/x.csv", "a/dataset/y.csv"


@pytest.fixture
def one_change(spark, tmp_path):
    tables = {
        "dataset_catalog": [make_dataset("a")],
        "products": [make_product()],
        "downloads": [
            make_download("a", "x", b"new"),
            make_download("a", "y", b"same"),
        ],
        "stored_objects": [stored(X, b"old"), stored(Y, b"same")],
    }
    return write_tables(tmp_path / "in", tables)


@pytest.fixture
def two_weeks(spark, tmp_path):
    """Dataset 'a' has changed since its first revision, and one original file now exists only under another object key.

    The first revision of 'b' references a file whose content is no longer available from any source.
    """
    contents = [
        ("a0", X, b"first"),
        ("a0", Y, b"swapped"),
        ("a1", X, b"swapped"),
        ("a1", Y, b"second"),
    ]
    contents += [
        ("b0", "b/1", b"first"),
        ("b0", "b/2", b"gone"),
        ("b1", "b/1", b"first"),
    ]
    revision_assets = [
        stored(key, data, revision_id=id_, etag=f'"{multipart(data)}"')
        for id_, key, data in contents
    ]
    tables = {
        "dataset_catalog": [make_dataset("a"), make_dataset("b")],
        "products": [make_product()],
        "revisions": [
            revision(f"{name}{week}", name, week) for name in "ab" for week in (0, 1)
        ],
        "change_sets": [
            make_change_set(f"{name}{week}", week) for name in "ab" for week in (0, 1)
        ],
        "revision_assets": revision_assets * 2,
        "downloads": [
            make_download("a", "x", b"first", week, download_id=week)
            for week in (-1, 0, 0, 1)
        ],
        "stored_objects": [stored(X, b"swapped"), stored(Y, b"second")],
    }
    return write_tables(tmp_path / "in", tables)


def test_stages_run_individually_and_record_jobs_before_copying(
    spark, root, one_change
):
    warehouse = Warehouse(spark, root)
    with pytest.raises(ValueError, match="'upload' hasn't been run"):
        staged_release_job(spark, one_change, root, "r", ["open"])
    tables = (REVISIONS, IMPORT_JOBS, MANIFESTS, CHANGE_SETS)
    for stage, n_written in zip(STAGES, (0, 1, 2, 3, 3, 4)):
        [row] = staged_release_job(spark, one_change, root, "r", [stage]).collect()
        assert [warehouse.has_writes(table) for table in tables] == [
            index < n_written for index in range(4)
        ]
        assert Path(root, "snapshots").exists() == (n_written >= 3)
        assert row.outcome == ("published" if stage == "publish" else "under_way")
    assert (row.job_num, row.n_assets, row.n_bytes) == (1, 2, 7)
    assert collect_sorted_rows(warehouse.read(IMPORT_JOBS), "job_id") == [(row.job_id,)]


def test_staged_release_publishes_once_across_restarts(spark, root, one_change):
    result = restart_until_done(
        lambda: staged_release_job(spark, one_change, root, "r"), writes_per_life=5
    )
    assert collect_sorted_rows(result, "n_bytes", "outcome") == [(7, "published")]
    assert read_finalized_snapshots(Warehouse(spark, root)) == [{X: b"new", Y: b"same"}]
    assert Warehouse(spark, root).read(CHANGE_SETS).count() == 1


def test_rejected_upload_blocks_release_of_entire_dataset(spark, root):
    warehouse = Warehouse(spark, root)
    catalog_df = make_input_df(spark, "dataset_catalog", [make_dataset("a")])
    products_df = make_input_df(spark, "products", [make_product()])
    downloads_df = make_input_df(
        spark,
        "downloads",
        [make_download("a", "x", b"1"), make_download("a", "y", b"large")],
    )
    release = StagedRelease(
        warehouse,
        catalog_df,
        downloads_df,
        products_df,
        refusal=F.when(F.col("size") > 1, "Too large"),
    )
    assert collect_sorted_rows(release.run()) == [
        ("a", 1, None, 2, None, "store_failed")
    ]
    assert read_all_files(Path(root, "store")) == {}
    assert (
        ObjectStore(warehouse).index().isEmpty() and warehouse.read(REVISIONS).isEmpty()
    )


def test_rollback_restores_and_publishes_old_files_once_across_restarts(
    spark, root, two_weeks
):
    result = restart_until_done(
        lambda: rollback_datasets_job(spark, two_weeks, root, "r", at(0)),
        writes_per_life=4,
    )
    assert collect_sorted_rows(result) == [
        ("a", "a0", "published", 2, 2),
        ("b", "b0", "bytes_lost", 2, 0),
    ]
    rerun_result = rollback_datasets_job(
        spark, two_weeks, root, moment=at(0), only=["a"]
    )
    assert collect_sorted_rows(rerun_result) == [("a", "a0", "up_to_date", 2, 0)]

    warehouse = Warehouse(spark, root)
    old_files = {X: b"first", Y: b"swapped"}
    assert read_all_files(Path(root, "store", "main")) == old_files
    assert read_finalized_snapshots(warehouse) == [old_files]
    etags = [(key, f'"{multipart(content)}"') for key, content in old_files.items()]
    assert (
        collect_sorted_rows(warehouse.read(REVISION_ASSETS), "object_key", "etag")
        == etags
    )
    assert warehouse.read(CHANGE_SETS).count() == 1


def test_rollback_does_not_read_content_of_other_datasets(spark, root, tmp_path):
    tables = {
        "dataset_catalog": [make_dataset("a"), make_dataset("b")],
        "products": [make_product()],
        "revisions": [revision("a0", "a"), revision("a1", "a", 1)],
        "change_sets": [make_change_set("a0")],
        "revision_assets": [
            stored(X, b"old", revision_id="a0"),
            stored(X, b"new", revision_id="a1"),
        ],
    }
    content_tables = {
        "downloads": [
            make_download("a", "x", b"old"),
            make_download("b", "x", b"other"),
        ],
        "stored_objects": [stored(X, b"new"), stored("b/dataset/x.csv", b"other")],
    }
    for name, rows in {**tables, **content_tables}.items():
        (tmp_path / f"{name}.parquet").mkdir()
        for index, row in enumerate(rows):
            pq.write_table(
                make_arrow_table(name, [row]),
                tmp_path / f"{name}.parquet/{index}.parquet",
            )
    for name in content_tables:
        corrupt_content(tmp_path / f"{name}.parquet/1.parquet")
    result = rollback_datasets_job(spark, str(tmp_path), root, moment=at(0), only=["a"])
    assert collect_sorted_rows(result) == [("a", "a0", "published", 1, 1)]


def test_rollback_resolves_shared_object_key_to_newer_revision(spark, root, inputs):
    content_by_revision = {"a0": b"older", "b1": b"newer", "a2": b"", "b2": b""}
    data_dir = inputs(
        [make_download("a", "x", b"older"), make_download("b", "x", b"newer")],
        revisions=[revision(id_, id_[0], int(id_[1])) for id_ in content_by_revision],
        change_sets=[make_change_set(id_, int(id_[1])) for id_ in content_by_revision],
        revision_assets=[
            stored(X, content, revision_id=id_)
            for id_, content in content_by_revision.items()
        ],
        stored_objects=[stored(X, b"newer")],
    )
    result = rollback_datasets_job(spark, data_dir, root, moment=at(1))
    assert collect_sorted_rows(result) == [
        ("a", "a0", "published", 1, 1),
        ("b", "b1", "published", 1, 0),
    ]
    assert collect_sorted_rows(
        ObjectStore.over(spark, data_dir, root).objects(), "content"
    ) == [(b"newer",)]
    assert sorted(
        files[X] for files in read_finalized_snapshots(Warehouse(spark, root))
    ) == [b"newer", b"older"]


def test_staged_files_are_sharded_across_subfolders(spark, tmp_path):
    staging_dir = tmp_path / "staging"
    objects_df = make_input_df(
        spark, "stored_objects", [stored(X, b"x"), stored(Y, b"y")]
    )
    for _ in range(2):
        staging_dir.mkdir(exist_ok=True)
        os.utime(staging_dir, (0, 0))
        assert (
            collect_sorted_rows(
                write_files(objects_df, str(tmp_path / "store"), str(staging_dir)),
                "error",
            )
            == [(None,)] * 2
        )
    assert (
        staging_dir.stat().st_mtime == 0
    ), "with its subfolders in place, the folder itself was written to"
    assert sorted(read_all_files(staging_dir).values()) == [b"x", b"y"]
