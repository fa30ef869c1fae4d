"""Tests for the jobs that resume, repair and clean up after earlier runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from almanac.plans.catalog_edits import REJECTED_EDITS, apply_catalog_edits_job
from almanac.plans.purge import purge_abandoned_revisions_job
from almanac.plans.recovery import recover_unpublished_changes_job, resume_refresh_job
from almanac.plans.repair import repair_store_objects_job
from almanac.sources.ledger import (
    CHANGE_SETS,
    IMPORT_JOBS,
    JOB_EVENTS,
    REVISION_ASSETS,
    REVISIONS,
)
from almanac.sources.object_store import ObjectStore
from almanac.sources.snapshots import MANIFESTS, SnapshotStore
from almanac.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    Stopped,
    assert_same_rows,
    at,
    make_dataset,
    make_download,
    dying_before,
    read_all_files,
    read_finalized_snapshots,
    make_input_df,
    make_import_job,
    multipart,
    make_product,
    restart_until_done,
    revision,
    collect_sorted_rows,
    settings,
    get_shuffle_keys,
    stored,
    write_tables,
)

LEDGER_TABLES = (REVISIONS, IMPORT_JOBS, JOB_EVENTS, REVISION_ASSETS, CHANGE_SETS)


def poll(job_id, state):
    return {"job_id": job_id, "seq": 7, "observed_at": at(0), "state": state}


def copy(revision_id, key, content):
    return stored(key, content, revision_id=revision_id)


def create_snapshots(warehouse, revision_ids):
    """Create a single-file snapshot per revision, using the revision ID as both job ID and file content."""
    jobs_df = make_input_df(
        warehouse.spark,
        "import_jobs",
        [
            make_import_job(revision_id, revision_id, "x")
            for revision_id in revision_ids
        ],
    )
    SnapshotStore(warehouse).copy(
        jobs_df,
        jobs_df.selectExpr("*", "inline(assets)", "binary(job_id) AS content"),
        None,
    )


def open_warehouse(spark, data_dir, root):
    return Warehouse.over(
        spark,
        data_dir,
        root,
        None,
        "stored_objects",
        *(table.name for table in LEDGER_TABLES),
    )


@pytest.fixture
def stopped_run(spark, tmp_path):
    """Revision 'ra' has a failed job that would succeed on retry; 'rb' has a stalled job with a missing object."""
    return write_tables(
        tmp_path / "in",
        {
            "products": [make_product()],
            "stored_objects": [stored("x", b"X"), stored("y", b"Y")],
            "revisions": [
                revision("ra", "a", finalized=False),
                revision("rb", "b", finalized=None),
            ],
            "import_jobs": [
                make_import_job("done", "ra", "x"),
                make_import_job("failed", "ra", "y"),
                make_import_job("silent", "rb", "x", "lost"),
            ],
            "job_events": [
                poll("done", "COMPLETED"),
                poll("failed", "ERROR"),
                poll("silent", "WAITING"),
            ],
            "revision_assets": [copy("ra", "x", b"X"), copy("ra", "y", b"")],
        },
    )


def test_resume_retries_only_incomplete_jobs_and_publishes_once(
    spark, root, stopped_run
):
    first_result = restart_until_done(
        lambda: resume_refresh_job(spark, stopped_run, root, "resume"),
        writes_per_life=2,
    )
    assert collect_sorted_rows(first_result) == [
        ("a", "ra", 1, 2, "published"),
        ("b", "rb", 1, 0, "import_failed"),
    ]
    assert collect_sorted_rows(resume_refresh_job(spark, stopped_run, root))[0] == (
        "a",
        "ra",
        0,
        2,
        "already_published",
    )

    warehouse = open_warehouse(spark, stopped_run, root)
    assert read_finalized_snapshots(warehouse) == [{"y": b"Y"}]
    assert collect_sorted_rows(
        warehouse.read(REVISION_ASSETS), "object_key", "size"
    ) == [("x", 1), ("y", 1)]
    assert collect_sorted_rows(
        warehouse.read(JOB_EVENTS), "job_id", "seq", "state"
    ) == [
        ("done", 7, "COMPLETED"),
        ("failed", 1, "COMPLETED"),
        ("silent", 7, "WAITING"),
    ]
    assert collect_sorted_rows(warehouse.read(REVISIONS), "finalized", "comment") == [
        (True, "Revision Updates v2024-01-05"),
        (None, None),
    ]
    assert collect_sorted_rows(warehouse.read(CHANGE_SETS), "revision_id") == [("ra",)]


def test_recovery_publishes_stored_content_once(spark, root, tmp_path):
    tables = {
        "dataset_catalog": [make_dataset("a")],
        "products": [make_product()],
        "asset_sources": [{"source_id": 1, "dataset_name": "a"}],
        "stored_objects": [stored("a/dataset/a.csv", b"new", etag="wrong")],
        "revisions": [revision("r", "a", week=5000)],
        "revision_assets": [copy("r", "a/dataset/a.csv", b"old")],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    first_result = restart_until_done(
        lambda: recover_unpublished_changes_job(spark, data_dir, root, "recover"),
        writes_per_life=3,
    )
    assert collect_sorted_rows(first_result) == [("a", "r", 1, 1, 1, "published")]
    assert recover_unpublished_changes_job(spark, data_dir, root).isEmpty()
    assert read_finalized_snapshots(Warehouse(spark, root)) == [
        {"a/dataset/a.csv": b"new"}
    ]
    assert Warehouse(spark, root).read(CHANGE_SETS).count() == 1
    assert not Path(root, "store").exists()


def test_repair_rewrites_only_corrupt_objects_and_preserves_etags(
    spark, root, tmp_path
):
    objects = [
        stored("damaged", b"go", etag=f'"{multipart(b"good")}"'),
        stored("hopeless", b"?", etag='"x"'),
        stored("intact", b"good"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        {"stored_objects": objects, "downloads": [make_download("a", "x", b"good")]},
    )
    assert collect_sorted_rows(
        repair_store_objects_job(spark, data_dir, root), "action"
    ) == [("no_donor",), ("restored",)]
    assert collect_sorted_rows(
        repair_store_objects_job(spark, data_dir, root), "action"
    ) == [("no_donor",)]
    assert read_all_files(Path(root, "store")) == {"main/damaged": b"good"}
    assert collect_sorted_rows(
        ObjectStore(open_warehouse(spark, data_dir, root)).index(), "object_key", "etag"
    ) == [(row["object_key"], row["etag"]) for row in objects]


@pytest.mark.parametrize("table", ["job_events", "import_jobs", "revisions"])
def test_new_purge_completes_interrupted_purge(spark, root, tmp_path, table):
    revisions = [
        revision("abandoned", "a", 0, finalized=False),
        revision("good", "a", 1),
        revision("newest", "a", 1, finalized=False),
    ]
    revision_ids = [row["revision_id"] for row in revisions]
    tables = {
        "revisions": revisions,
        "import_jobs": [
            make_import_job(revision_id, revision_id, "x")
            for revision_id in revision_ids
        ],
        "job_events": [poll(revision_id, "ERROR") for revision_id in revision_ids],
        "revision_assets": [
            copy(revision_id, "x", b"X") for revision_id in revision_ids
        ],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    warehouse = open_warehouse(spark, data_dir, root)
    create_snapshots(warehouse, revision_ids)

    with dying_before(lambda folder: f"/{table}/" in folder), pytest.raises(Stopped):
        purge_abandoned_revisions_job(spark, data_dir, root)
    assert [
        purge_abandoned_revisions_job(spark, data_dir, root).count() for _ in range(2)
    ] == [1, 0]
    for purged_table in (
        REVISIONS,
        IMPORT_JOBS,
        JOB_EVENTS,
        REVISION_ASSETS,
        MANIFESTS,
    ):
        assert [
            row[0] for row in collect_sorted_rows(warehouse.read(purged_table))
        ] == ["good", "newest"]


def test_purge_soft_deletes_snapshot_without_rewriting_files(spark, root, tmp_path):
    revisions = [
        revision("abandoned", "a", finalized=False),
        revision("good", "a", 1),
        revision("other", "b"),
    ]
    data_dir = write_tables(tmp_path / "in", {"revisions": revisions})
    create_snapshots(Warehouse(spark, root), ["abandoned", "good", "other"])
    files_before = read_all_files(Path(root, "snapshots"))

    purge_abandoned_revisions_job(spark, data_dir, root)
    assert read_all_files(Path(root, "snapshots")) == files_before
    with settings(spark, LARGE_DATA_CONF):
        files_df = SnapshotStore(Warehouse(spark, root)).files()
        assert "content" not in get_shuffle_keys(files_df)
        assert collect_sorted_rows(files_df, "content") == [(b"good",), (b"other",)]


def test_apply_catalog_edits_is_idempotent(spark, root, awkward_dir):
    first_result = apply_catalog_edits_job(spark, awkward_dir, root)
    assert_same_rows(apply_catalog_edits_job(spark, awkward_dir, root), first_result)
    rejected_edits = collect_sorted_rows(
        Warehouse(spark, root).read(REJECTED_EDITS), "edit_id", "reason"
    )
    assert len(dict(rejected_edits)) == len(rejected_edits)
    assert {reason for _, reason in rejected_edits} == {
        "unknown_action",
        "unknown_setting",
    }
