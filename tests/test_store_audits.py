"""Tests for auditing and repairing file-backed objects, including very large and missing files."""

from pathlib import Path

import pytest

from almanac.plans.repair import repair_store_objects_job
from almanac.reports.store import audit_store_tags_job, sample_store_audit_job
from almanac.sources.object_store import ObjectStore
from almanac.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_download,
    read_all_files,
    make_input_df,
    md5,
    multipart,
    collect_sorted_rows,
    stored,
)


def add_index_entries(spark, root, objects):
    ObjectStore(Warehouse(spark, root)).add_to_index(
        make_input_df(spark, "stored_objects", objects)
    )


def test_file_backed_audit_matches_table_backed_audit(spark, root, inputs):
    small_content = bytes(range(256)) * 200
    large_content = bytes(range(251)) * 40_000
    objects = [
        stored("empty", b"", etag=f'"{multipart(b"")}"'),
        stored("large", large_content, etag=f'"{multipart(large_content)}"'),
        stored(
            "large in small parts",
            large_content,
            etag=f'"{multipart(large_content, 25_600)}"',
        ),
        stored("plain", small_content),
        stored(
            "shouted",
            small_content,
            etag=multipart(small_content, 1024).upper(),
            size=1,
        ),
        stored(
            "unknown parts", small_content, etag=f'"{multipart(small_content, 1025)}"'
        ),
    ]
    data_dir = inputs([], stored_objects=objects)
    ObjectStore(Warehouse(spark, root)).put(
        make_input_df(spark, "stored_objects", objects)
    )

    result = audit_store_tags_job(spark, data_dir, root).toArrow()
    assert_same_rows(result, audit_store_tags_job(spark, data_dir))
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        ("empty", "multipart", 8 * 2**20, False, True),
        ("large", "multipart", 8 * 2**20, False, True),
        ("large in small parts", "multipart", 25_600, True, True),
        ("plain", "plain", None, False, True),
        ("shouted", "multipart", 1024, True, False),
        ("unknown parts", "mismatch", None, False, True),
    ]


def test_audits_file_exceeding_binary_column_size_limit(spark, root, inputs):
    # Size and MD5 checksum of 2 GiB of zero bytes.
    size = 2**31
    checksum = "a981130cf2b7e09f4686dc273cf7187e"
    Path(root, "store/main").mkdir(parents=True)
    with open(Path(root, "store/main/huge"), "wb") as file:
        file.truncate(size)
    add_index_entries(
        spark, root, [stored("huge", b"", etag=f'"{checksum}"', size=size)]
    )
    assert collect_sorted_rows(
        audit_store_tags_job(spark, inputs([]), root), "verdict", "size_ok"
    ) == [("plain", True)]


def test_missing_files_are_reported_counted_and_restored(spark, root, inputs):
    objects = [
        stored(name, name.encode())
        for name in ("altered", "intact", "lost", "lost for good")
    ]
    data_dir = inputs(
        [make_download("a", "a", content) for content in (b"altered", b"lost")]
    )
    ObjectStore(Warehouse(spark, root)).put(
        make_input_df(spark, "stored_objects", objects[:2])
    )
    add_index_entries(spark, root, objects[2:])
    Path(root, "store/main/altered").write_bytes(b"other")

    assert collect_sorted_rows(
        audit_store_tags_job(spark, data_dir, root),
        "object_key",
        "verdict",
        "false_change",
        "size_ok",
    ) == [
        ("altered", "mismatch", False, False),
        ("intact", "plain", False, True),
        ("lost", "vanished", False, False),
        ("lost for good", "vanished", False, False),
    ]
    assert collect_sorted_rows(
        sample_store_audit_job(spark, data_dir, root, one_in=1), "n_sampled", "n_faulty"
    ) == [(4, 3)]
    assert collect_sorted_rows(
        repair_store_objects_job(spark, data_dir, root), "object_key", "action", "md5"
    ) == [
        ("altered", "restored", md5(b"altered")),
        ("lost", "restored", md5(b"lost")),
        ("lost for good", "no_donor", None),
    ]
    assert read_all_files(Path(root, "store/main")) == {
        name: name.encode() for name in ("altered", "intact", "lost")
    }


@pytest.mark.parametrize(
    "job", [audit_store_tags_job, sample_store_audit_job, repair_store_objects_job]
)
def test_unmounted_store_raises_instead_of_reporting_missing_files(
    spark, root, inputs, job
):
    add_index_entries(spark, root, [stored("somewhere", b"content")])
    with pytest.raises(FileNotFoundError, match="no store"):
        job(spark, inputs([]), root)
