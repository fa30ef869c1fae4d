"""Check that reading series files in blocks gives the same results as reading whole files."""

from pathlib import Path

import pytest
from pyarrow import fs

from almanac.series.loading import (
    SERIES_LINES,
    load_series_files_job,
    normalize_csv_headers_job,
)
from almanac.sources.folders import RemoteFolder
from almanac.sources.line_blocks import LargeFiles, with_file_sizes
from almanac.sources.object_store import ObjectStore
from almanac.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    read_all_files,
    make_input_df,
    collect_sorted_rows,
    get_shuffle_keys,
    stored,
)

LINES = b"".join(b"20%02d-01-01,%d.5\n" % (year, year) for year in range(30))
# Synthetic test files, some intentionally malformed.
FILES = {
    "plain.csv": b"DATE,Permit Count\n" + LINES,
    "windows.csv": b"\xef\xbb\xbfDATE,A\r\n" + LINES.replace(b"\n", b"\r\n\r\n"),
    "long lines.csv": ("DATE," + "ä" * 90 + "\n" + "€" * 30_000 + "\nDATE,B\n").encode()
    + LINES[:-1],
    "late fault.csv": b"DATE,A\n" + LINES + b"\xff\n" + LINES + b"\xfe",
    "early fault.csv": b"DATE,\xff\n" + LINES,
    "no header.csv": LINES + b"DATE,A\n" * 30,
    "small.csv": b"DATE,A",
    "empty.csv": b"",
}


@pytest.fixture
def data_dir(spark, root, inputs):
    """Write the test files to the object store at ``root`` and return an input directory containing them as rows."""
    objects = [stored(key, content) for key, content in FILES.items()]
    ObjectStore(Warehouse(spark, root)).put(
        make_input_df(spark, "stored_objects", objects)
    )
    # This index entry has no backing file, so the job would fail if it tried to open it.
    ObjectStore(Warehouse(spark, root)).add_to_index(
        make_input_df(spark, "stored_objects", [stored("bundle.zip", b"zip")])
    )
    return inputs([], stored_objects=objects)


def test_blockwise_load_matches_whole_file_load(spark, root, data_dir, tmp_path):
    whole_file_root = str(tmp_path / "whole")
    reports = load_series_files_job(spark, data_dir, root, block_bytes=23)
    assert_same_rows(reports, load_series_files_job(spark, data_dir, whole_file_root))
    assert_same_rows(
        *(Warehouse(spark, path).read(SERIES_LINES) for path in (root, whole_file_root))
    )
    assert collect_sorted_rows(
        reports.filter("n_loaded > 0"), "n_loaded", "n_quarantined"
    ) == [(30, 0), (30, 0), (30, 2)]


def test_blockwise_copy_matches_whole_file_copy(spark, root, data_dir, tmp_path):
    copies = normalize_csv_headers_job(spark, data_dir, root, block_bytes=23)
    assert_same_rows(
        copies, normalize_csv_headers_job(spark, data_dir, str(tmp_path / "whole"))
    )
    assert read_all_files(Path(root, "delivery")) == read_all_files(
        tmp_path / "whole/delivery"
    )
    assert (
        Path(root, "delivery/main/plain.csv").read_bytes()
        == b"date,permit_count\n" + LINES
    )
    assert read_all_files(Path(root, "store/main")) == FILES


def test_remote_file_is_split_on_line_boundaries_without_shuffling_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "almanac.sources.line_blocks.open_folder",
        lambda path: RemoteFolder(fs.LocalFileSystem(), path),
    )
    (tmp_path / "main").mkdir()
    (tmp_path / "main/text").write_bytes(b"abc\n\nd\nefghijkl\nm")
    files = with_file_sizes(
        spark.sql("SELECT 'main' AS bucket, 'text' AS object_key"), str(tmp_path)
    )
    large_files = LargeFiles(files, str(tmp_path), block_bytes=4)

    blocks = large_files.read(large_files.blocks())
    assert "content" not in get_shuffle_keys(blocks)
    assert [row[1] for row in collect_sorted_rows(blocks, "start", "content")] == [
        b"abc\n",
        b"\nd\nefghijkl\n",
        b"",
        b"",
        b"m",
    ]
